"""Five-stage pipeline that turns raw documents into token files for language-model training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables. Its output is materialized to Parquet and read back as the next stage's ``docs``, so losing
an executor recomputes at most part of one stage. All stages but the last return documents.

Every stage accepts empty input, nulls in any column and texts of any length, and passes extra
columns through regardless of their names. Duplicate rows are removed by the near-duplicate stage
and treated as separate documents by the others.

    spark-submit corpus_pipeline.py TABLES TOKEN_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from matchcast.llm.corpus import Corpus
from matchcast.llm.curriculum import (
    STANDARD_SCHEDULES,
    apply_training_order,
    plan_mix,
    assign_schedules_round_robin,
)
from matchcast.llm.decontamination import drop_contaminated
from matchcast.llm.frames import materialize
from matchcast.llm.near_duplicates import drop_near_duplicates
from matchcast.llm.queries import token_report
from matchcast.llm.token_store import TokenStore, storage_sort_keys
from matchcast.llm.toxicity import drop_toxic, learn_lexicon
from matchcast.session import build_session
from matchcast.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labelled documents.

    Documents scoring exactly at the threshold are dropped. Null texts are kept.
    """
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(docs, learn_lexicon(corpus.documents(), corpus.training_labels()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at similarity >= 0.8, keeping each group's lowest id and all texts with no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote ten words of a benchmark item. Null texts stay.

    The whole document goes, because the text around a quoted question often holds its answer.
    """
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, in curriculum order.

    Ties in position are broken by id. Texts with no words are dropped.
    """
    return apply_training_order(
        docs, plan_mix(docs, assign_schedules_round_robin(docs, STANDARD_SCHEDULES))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids in training order, then read them back for a per-row report.

    Without ``token_dir``, files go to the shared scratch directory and last for this run only.
    """
    store = TokenStore(spark, token_dir or new_scratch_path(spark, "tokens"))
    return token_report(store.write(docs, order=storage_sort_keys()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``; return ``doc_id, start, n_tokens, ids_crc32`` per copy."""
    docs = Corpus(spark, sf_dir).documents()
    *document_stages, (_, output_stage) = STAGES
    for name, stage in document_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return output_stage(spark, docs, sf_dir, token_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("token_folder", help="new folder for the token files")
    arguments = parser.parse_args()
    report = run(build_session(), arguments.tables, arguments.token_folder)
    report.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
