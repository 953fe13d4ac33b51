"""Queries that run each corpus operator on a full table, with one row per document or vector."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm.boilerplate import remove_boilerplate
from matchcast.llm.corpus import Corpus, is_held_out
from matchcast.llm.curriculum import (
    STANDARD_SCHEDULES,
    plan_mix,
    assign_schedules_round_robin,
)
from matchcast.llm.decontamination import find_contamination
from matchcast.llm.fill_in_middle import fill_in_middle, restore_text
from matchcast.llm.frames import materialize
from matchcast.llm.near_duplicates import MatchingConfig, group_near_duplicates
from matchcast.llm.quality_classifier import classify_quality
from matchcast.llm.quality_rules import evaluate_quality_rules
from matchcast.llm.repeated_passages import remove_repeated_passages
from matchcast.llm.sharding import write_shards
from matchcast.llm.token_counts import TokenCountCache
from matchcast.llm.token_store import TokenStore
from matchcast.llm.toxicity import THRESHOLD, learn_lexicon, score_toxicity
from matchcast.llm.vector_codes import compress_vectors
from matchcast.operators.joins import join_lookup
from matchcast.sources.scratch import new_scratch_path

N_SHARDS = 8
GOOD_FROM = 0.7
CONTEXT_TOKENS = 1024


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each text."""
    return remove_boilerplate(Corpus(spark, data_dir).documents()).selectExpr(
        "doc_id", "n_lines", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document in a 5:2:1 mix, ordered by first training position."""
    docs = Corpus(spark, data_dir).documents()
    plan = plan_mix(docs, assign_schedules_round_robin(docs, STANDARD_SCHEDULES))
    report = plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "size(positions) AS epochs",
        "get(positions, 0) AS first_position",
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts as random-access token files, then read them back and summarise them."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    return token_report(store.write(Corpus(spark, data_dir).documents()))


def token_report(store: TokenStore) -> DataFrame:
    """Return each stored document's start offset, token count and token id checksum."""
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a lexicon learned from the training labels."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    lexicon = learn_lexicon(docs, corpus.training_labels())
    return _with_predictions(score_toxicity(docs, lexicon), THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a model whose only labels are the positives in the training split."""
    corpus = Corpus(spark, data_dir)
    trusted = corpus.training_labels().filter("quality = 1")
    scores, model = classify_quality(corpus.documents(), trusted)
    return _with_predictions(scores.withColumn("prior", F.lit(model.prior)), GOOD_FROM)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each text after removing the 200-byte substrings that occur more than once."""
    return remove_repeated_passages(Corpus(spark, data_dir).documents()).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at similarity 0.85, and whether it is kept."""
    docs = Corpus(spark, data_dir).documents()
    return group_near_duplicates(docs, MatchingConfig(similarity=0.85)).drop("text_key")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards with equal row counts, and list their contents."""
    docs = Corpus(spark, data_dir).documents()
    return write_shards(docs, new_scratch_path(spark, "shards"), N_SHARDS).selectExpr(
        "record.doc_id",
        "octet_length(coalesce(record.text, '')) + 1L AS size",
        "crc32(coalesce(record.text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    return evaluate_quality_rules(Corpus(spark, data_dir).documents()).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word runs of benchmark items, and of which."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents(), corpus.benchmark()).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes and tokens, starting from an empty cache."""
    cache = TokenCountCache(spark, new_scratch_path(spark, "token-counts"))
    result = cache.count(Corpus(spark, data_dir).documents())
    return result.rows.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings with eight 16-entry codebooks, reporting error per vector and label."""
    encoded, codebooks = compress_vectors(
        Corpus(spark, data_dir).embeddings(), carry=["label"]
    )
    encoded = materialize(encoded, "vector-codes")
    label_errors = encoded.groupBy("carried").agg(F.sum("error").alias("label_error"))
    codebooks_csv = ",".join(map(str, codebooks.ravel().tolist()))
    return join_lookup(encoded, label_errors, ["carried"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's split points for fill-in-the-middle training, with result digests."""
    return fill_in_middle(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    other_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *other_cols
    )
