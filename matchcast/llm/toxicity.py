"""Toxicity: learn a weighted lexicon from labelled documents, and score a corpus with it."""

import dataclasses
import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm.arrays import mix64
from matchcast.llm.frames import doc_id, materialize, text
from matchcast.llm.lexicon import (
    EXCEPTIONS,
    LexiconHits,
    Lexicon,
    extract_normalized_words,
)
from matchcast.llm.tasks import map_partitions, split_batches, make_text_udf
from matchcast.llm.texts import Texts, Words, make_word_translation_table

MAX_EXAMPLES = 16_000
THRESHOLD = 0.3

# Model assumptions: one in _TERMS_PER_TOXIC_TERM terms is toxic, and a toxic term is
# _ENRICHMENT_RATIO times more frequent in toxic documents. Other terms are independent of class.
_TERMS_PER_TOXIC_TERM = 10_000
_ENRICHMENT_RATIO = 100
_MIN_WEIGHT = 0.1
_SHORTEST_STEM, _LONGEST_STEM = 4, 8


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id, score, n_words, n_hits`` for every row, without a shuffle.

    Scores range from 0 to 1 and depend only on the text. Texts with no lexicon hits, including null
    and empty texts, score 0. Invalid UTF-8 acts as a word separator, and long texts are not
    truncated. Duplicate rows and rows with null ids are scored normally. Other columns are
    ignored, and empty input returns no rows.
    """
    scored = _make_scoring_udf(docs.sparkSession, lexicon)(text()).alias("scored")
    return docs.select(doc_id(), scored).select("doc_id", "scored.*")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows that score below ``threshold``, with all columns. Null texts are retained."""
    return docs.filter(
        _make_scoring_udf(docs.sparkSession, lexicon)(text())["score"] < threshold
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Learn terms, weights, exceptions and score calibration from ``labels`` (``doc_id, toxic``).

    Up to ``max_examples`` labelled documents are sampled by id hash. Their vocabulary bounds the
    lexicon size, so terms and exceptions are not capped. Curated ``known_terms`` are added.

    The weight of a word or stem is the probability that it is toxic, given its distinct context
    counts in toxic and clean examples. Counting distinct contexts stops duplicates of a toxic page
    from inflating the weights of its benign words. A stem requires evidence from several words,
    and a clearly benign word that matches a stem becomes an exception. The calibration curve is
    fitted on leave-one-out scores.

    Null labels and ids are ignored. Rows are deduplicated by id, and an id with conflicting labels
    is treated as toxic. Nothing is learned unless both classes are present.
    """
    known_terms = dict(known_terms or {})
    examples = _sample_labelled_examples(docs, labels, max_examples)
    words = materialize(_context_counts(examples), "word-contexts")
    n_toxic, n_clean = words.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic or not n_clean:
        return Lexicon(known_terms, tuple(exceptions))

    # Log-likelihood ratio (LLR) that each clean or toxic context adds to a term's toxicity log-odds.
    clean_llr = math.log((n_toxic + n_clean) / (_ENRICHMENT_RATIO * n_toxic + n_clean))
    toxic_llr = clean_llr + math.log(_ENRICHMENT_RATIO)
    evidence = F.col("toxic") * toxic_llr + F.col("clean") * clean_llr
    is_benign = evidence < -math.log(_TERMS_PER_TOXIC_TERM)
    candidates = _compute_term_log_odds(
        words.filter(~is_benign).withColumn("evidence", evidence)
    )
    candidates = candidates.filter(
        F.col("log_odds") > math.log(_MIN_WEIGHT) + clean_llr
    )
    term_log_odds = dict(candidates.orderBy(F.desc("log_odds"), "term").collect())

    def compute_weights(held_out_llr: float = 0.0) -> dict[str, float]:
        learned = {
            term: _sigmoid(logit - held_out_llr)
            for term, logit in term_log_odds.items()
        }
        return {
            term: w for term, w in learned.items() if w >= _MIN_WEIGHT
        } | known_terms

    stems = [term for term in compute_weights() if term.endswith("*")]
    false_positives = (
        words.filter(is_benign)
        .filter(F.exists(_word_stems(), lambda stem: stem.isin(stems)))
        .filter(
            ~F.col("word").isin(
                [" ".join(extract_normalized_words(term)) for term in known_terms]
            )
        )
        .orderBy(F.desc("clean"), "word")
    )
    exceptions = (*exceptions, *(row.word for row in false_positives.collect()))
    leave_one_out = Lexicon(compute_weights(clean_llr), exceptions), Lexicon(
        compute_weights(toxic_llr), exceptions
    )
    return _calibrate_lexicon(
        Lexicon(compute_weights(), exceptions), examples, leave_one_out
    )


def _make_scoring_udf(
    spark: SparkSession, lexicon: Lexicon
) -> Callable[[Column], Column]:
    def score(texts: pa.Array) -> list[list]:
        doc_hits = [lexicon.find(doc) for doc in _decode_texts(texts)]
        n_words, n_hits, _ = zip(*doc_hits, strict=True)
        return [list(map(lexicon.probability, doc_hits)), n_words, n_hits]

    return make_text_udf(spark, score, "score double, n_words long, n_hits long")


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def _sigmoid(log_odds: float) -> float:
    return 0.5 + 0.5 * math.tanh(log_odds / 2)


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy(doc_id())
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select(doc_id(), text()).join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "is_toxic").agg(
        F.max("text").alias("text")
    )
    return materialize(deduplicated.drop("doc_id"), "toxicity-examples")


def _context_counts(examples: DataFrame) -> DataFrame:
    """Count the distinct contexts (previous and next word) of each ``word``, per class."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches):
            # A dot is never a normalized word, so it is a safe sentinel for document boundaries.
            normalized = [
                " ".join([".", *extract_normalized_words(doc), "."])
                for doc in _decode_texts(batch["text"])
            ]
            words = Words.of(
                Texts.of(pa.array(normalized)), make_word_translation_table(b" ")
            )
            hashes = words.hashes()
            context_hashes = (mix64(np.roll(hashes, 1)) + np.roll(hashes, -1)).astype(
                np.int32
            )
            is_toxic = np.repeat(
                batch["is_toxic"].to_numpy(zero_copy_only=False), words.counts
            )
            yield [words.column(), context_hashes, is_toxic]

    return (
        map_partitions(
            examples, extract_contexts, "word string, context int, is_toxic boolean"
        )
        .filter("word != '.'")
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if("is_toxic").alias("toxic"),
            F.count_if(~F.col("is_toxic")).alias("clean"),
        )
    )


def _word_stems() -> Column:
    word = F.col("word")
    lengths = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    stems = (
        F.when(F.length(word) > n, F.concat(word.substr(1, n), F.lit("*")))
        for n in lengths
    )
    return F.array_compact(F.array(*stems))


def _compute_term_log_odds(words: DataFrame) -> DataFrame:
    """Compute ``log_odds`` per word and stem, excluding each stem's strongest supporting word."""
    terms = words.withColumn(
        "term", F.explode(F.array_append(_word_stems(), F.col("word")))
    )
    total_evidence = F.expr(
        "sum(evidence) - if(term LIKE '%*', greatest(max(evidence), 0), 0)"
    )
    log_odds = F.round(total_evidence - math.log(_TERMS_PER_TOXIC_TERM), 6)
    return terms.groupBy("term").agg(log_odds.alias("log_odds"))


def _calibrate_lexicon(
    lexicon: Lexicon, examples: DataFrame, leave_one_out: Sequence[Lexicon]
) -> Lexicon:
    """Calibrate scores by Platt scaling, scoring each class with its leave-one-out lexicon."""

    def compute_density(texts: pa.Array, is_toxic: pa.Array) -> list[list]:
        labelled = zip(_decode_texts(texts), is_toxic.to_pylist(), strict=True)
        doc_hits: list[LexiconHits] = [
            leave_one_out[label].find(doc) for doc, label in labelled
        ]
        return [[hits.density for hits in doc_hits]]

    density_udf = make_text_udf(
        examples.sparkSession, compute_density, "density double"
    )
    samples = examples.select(
        "is_toxic", density_udf("text", "is_toxic")["density"]
    ).toArrow()
    is_toxic = samples[0].to_numpy()
    sqrt_density = np.sqrt(samples[1].to_numpy())
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    target = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([sqrt_density, np.ones(len(sqrt_density))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-9 * np.eye(2)
        coefs += np.linalg.solve(hessian, features.T @ (target - probs))
    slope, intercept = coefs.round(6).tolist()
    return (
        dataclasses.replace(lexicon, slope=slope, intercept=intercept)
        if slope > 0
        else lexicon
    )
