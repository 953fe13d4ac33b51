"""Cached token counting: each distinct text is encoded once per tokenizer version.

A corpus is recounted after every change to its filters, and most texts are unchanged between runs.
The cache is a Parquet table of ``digest, n_tokens``, partitioned by tokenizer digest. Documents are
looked up by content digest, and only distinct cache misses are encoded. Each call scans the cache
once and prefilters it with a Bloom filter of the input digests to reduce the shuffle.
"""

import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm.frames import join_to_documents, doc_id, materialize, text
from matchcast.llm.tasks import map_partitions, split_batches
from matchcast.llm.texts import Texts
from matchcast.llm.token_store import DEFAULT_VOCABULARY
from matchcast.llm.tokenizing import worker_encoder
from matchcast.operators.joins import join_lookup
from matchcast.sources.files import HadoopDirectory

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"
_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

# Part of every tokenizer digest. Update it to invalidate the cache when a change may affect counts.
_COUNTING_RULES = "valid UTF-8, whole texts, no added special tokens"

# Bloom filter size in 64-bit words, independent of corpus size.
_BLOOM_FILTER_WORDS = 1 << 16


class TokenCountResult(NamedTuple):
    """``doc_id, n_bytes, n_tokens`` for every row, and the number of distinct cache misses."""

    rows: DataFrame
    n_encoded: int


class TokenCountCache:
    """Persistent token count cache for one tokenizer. Several tokenizers can share a directory."""

    def __init__(
        self, spark: SparkSession, cache_dir: str, vocabulary: str | None = None
    ):
        """Open the cache for a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

        Defaults to the byte-level BPE in ``TOKENIZER_DIR``. Changing the file contents or the
        library release produces a new ``version``, and counts are not shared between versions.
        """
        if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass a vocabulary file, or name its folder in TOKENIZER_DIR"
            )
        path = Path(
            vocabulary or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        )
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path.name} is neither a .json nor a .model vocabulary")
        self.spark = spark
        self._library = _LIBRARY_BY_EXTENSION[path.suffix]
        self._definition = path.read_bytes()
        header = (
            f"{self._library} {metadata.version(self._library)}; {_COUNTING_RULES}\n"
        )
        self.version = hashlib.sha256(header.encode() + self._definition).hexdigest()
        self._folder, self._partition = (
            HadoopDirectory(spark, cache_dir),
            f"tokenizer={self.version}",
        )

    def entries(self, lookup_digests: DataFrame | None = None) -> DataFrame:
        """Return the cached ``digest, n_tokens`` rows. Concurrent runs may write duplicates.

        If ``lookup_digests`` is given, entries whose ``digest`` is not in it may be filtered out.
        """
        if not self._folder.has(self._partition):
            return self.spark.range(0).selectExpr(
                "binary(NULL) AS digest", "id AS n_tokens"
            )
        cached = self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(
            self._folder.child(self._partition)
        )
        return (
            cached
            if lookup_digests is None
            else _apply_bloom_filter(cached, lookup_digests)
        )

    def count(self, docs: DataFrame) -> TokenCountResult:
        """Count the tokens in every row and append the counts of uncached texts to the cache.

        Normalization does not affect counts: null text is treated as empty (zero tokens), and
        invalid UTF-8 becomes U+FFFD. Texts are neither truncated nor padded. Identical texts are
        encoded once, while duplicate rows and rows with null ids each get a count. Other columns
        are ignored, and empty input returns no rows. An interrupted run stores nothing.
        """
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        contents = docs.select(
            doc_id(),
            F.octet_length(text()).cast("long").alias("n_bytes"),
            F.make_valid_utf8(text()).alias("text"),
        ).select("*", digest)
        digests = materialize(contents.drop("text"), "text-digests")
        unique_digests = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        cached = (
            self.entries(digests)
            .groupBy("digest")
            .agg(F.max("n_tokens").alias("n_tokens"))
        )
        lookups = materialize(
            unique_digests.join(cached, "digest", "left"), "cache-lookups"
        )
        counts = lookups.select("digest", "n_tokens").dropna()
        misses = lookups.filter("n_tokens IS NULL")
        if n_misses := misses.count():
            new_counts = materialize(
                self._encode(_fetch_uncached_texts(misses, contents)), "fresh-counts"
            )
            new_counts.write.parquet(self._folder.child(self._partition), mode="append")
            counts = counts.union(new_counts.distinct())
        doc_counts = join_lookup(digests, counts.hint("merge"), ["digest"])
        return TokenCountResult(
            doc_counts.select("doc_id", "n_bytes", "n_tokens"), n_misses
        )

    def _encode(self, texts: DataFrame) -> DataFrame:
        library = self._library
        definition = self.spark.sparkContext.broadcast(self._definition)

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            counter = _load_token_counter(library, definition.value)
            seen = set()
            for batch in split_batches(batches):
                row_by_digest = {
                    digest: i for i, digest in enumerate(batch["digest"].to_pylist())
                }
                if new_rows := [
                    i for digest, i in row_by_digest.items() if digest not in seen
                ]:
                    seen.update(row_by_digest)
                    yield [
                        batch["digest"].take(new_rows),
                        counter(batch["text"].take(new_rows)),
                    ]

        return map_partitions(texts, count_tokens, _CACHE_ENTRY_SCHEMA)


def _fetch_uncached_texts(misses: DataFrame, contents: DataFrame) -> DataFrame:
    """Return ``digest, text`` for each cache miss's representative row and any duplicates of it.

    A Bloom filter of the misses is applied first, so a run with a high hit rate shuffles almost no
    text. The join key includes ``doc_id`` to avoid skew from frequently repeated texts.
    """
    join_key = F.struct("digest", "doc_id").alias("key")
    candidates = _apply_bloom_filter(contents, misses).select(join_key, "text")
    return join_to_documents(
        candidates, misses.select(join_key), "key", "left_semi"
    ).select("key.digest", "text")


def _apply_bloom_filter(df: DataFrame, lookup_digests: DataFrame) -> DataFrame:
    """Prefilter ``df``, without shuffling it, using a Bloom filter of ``lookup_digests``.

    The filter has a fixed size. It saturates at a few million digests, when almost all rows pass.
    """
    word_index = F.pmod(F.xxhash64("digest"), F.lit(_BLOOM_FILTER_WORDS)).alias("word")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(digest, {n}) & 63)" for n in range(3))
    )
    bloom = lookup_digests.groupBy(word_index).agg(F.bit_or(bitmask).alias("set_bits"))
    probed = df.select("*", word_index, bitmask.alias("bits")).join(
        F.broadcast(bloom), "word"
    )
    return probed.filter("set_bits & bits = bits").select(df.columns)


@functools.lru_cache(maxsize=1)
def _load_token_counter(
    library: str, definition: bytes
) -> Callable[[pa.Array], np.ndarray]:
    if library == "tokenizers":
        encoder = worker_encoder(definition.decode())
        return lambda texts: np.diff(encoder.encode(Texts.of(texts))[1])
    processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return lambda texts: np.array(
        [len(processor.encode(doc)) for doc in texts.to_pylist()]
    )
