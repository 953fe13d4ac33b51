"""Benchmark decontamination: find test items inside training documents with FM-indexes.

Each task indexes its own shards of the corpus and searches them for the benchmark's n-grams, so the
corpus is never shuffled. Words are compared by value, not by hash.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm import arrays
from matchcast.llm.fm_index import FmIndex
from matchcast.llm.frames import SPANS_TYPE, doc_id, materialize, text
from matchcast.llm.tasks import make_text_udf
from matchcast.llm.texts import Texts, Words, make_word_translation_table
from matchcast.sources.shipping import ship_package

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_WORD_TRANSLATION_TABLE = make_word_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_RESULT_SCHEMA = f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>"


class SearchConfig(NamedTuple):
    """The n-gram length, the corpus bytes per index, and the benchmark bytes per broadcast.

    A benchmark larger than ``block_bytes`` is split into blocks, with one corpus pass per block.
    """

    window_words: int = WINDOW_WORDS
    shard_bytes: int = SHARD_BYTES
    block_bytes: int = BLOCK_BYTES


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find benchmark matches and return ``doc_id, n_words, n_hit, spans, item_ids`` per row.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII alphanumeric and non-ASCII
    characters, with A-Z lowercased. An n-gram is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter. Every word inside a matched n-gram counts as a hit. ``spans``
    are the half-open byte ranges of maximal runs of hits, and ``item_ids`` are the ids of the
    matched items, as sorted strings.

    Null and empty texts have no words, in either input. Items that share an id are listed once, and
    an item with a null id produces hits but is not listed. Duplicate documents get identical
    results. A text larger than the shard size gets its own shard. Other columns are ignored, an
    empty corpus returns no rows, and an empty benchmark matches nothing.
    """
    results = _search_all_blocks(docs.select(doc_id(), text()), benchmark, config)
    return results.select("row.doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark n-gram, preserving all columns."""
    return (
        _search_all_blocks(docs, benchmark, config)
        .filter("found.n_hit = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove matched spans from the text, preserving all rows and columns. Null text stays null."""
    text_bytes = F.col("row.text").cast("binary")
    spans = F.col("found.spans")
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text_bytes))
    segments = F.zip_with(
        starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
    )
    clean_text = F.when(
        text_bytes.isNotNull(), F.array_join(segments.cast("array<string>"), "")
    )
    results = _search_all_blocks(docs, benchmark, config)
    return results.select(
        F.col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


class _Phrases(NamedTuple):
    """A benchmark block, stored as dictionary-encoded words with n-grams as ranges over them."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Phrases":
        words = Words.of(Texts.of(items["text"]), _WORD_TRANSLATION_TABLE)
        encoded = words.column().dictionary_encode()
        n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_indices = arrays.offsets_to_parent_indices(
            arrays.lengths_to_offsets(n_windows)
        )
        return cls(
            vocabulary=encoded.dictionary,
            words=encoded.indices.to_numpy(),
            starts=arrays.ranges(words.offsets[:-1], n_windows),
            lengths=np.minimum(words.counts, window_words)[item_indices],
            items=item_indices,
            item_ids=items["item_id"].combine_chunks(),
        )


def _search_all_blocks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return each input ``row`` with its matches across all benchmark blocks in ``found``."""
    items = benchmark.select(F.col("item_id").cast("string"), text()).distinct()
    (n_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    n_blocks = max(1, math.ceil((n_bytes or 0) / config.block_bytes))
    rows = docs.select(F.struct("*").alias("row"))
    previous_cols = []
    for block in range(n_blocks):
        if block:
            rows = materialize(rows, "partly-searched")
            previous_cols = ["found.spans", "found.item_ids"]
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        rows = rows.withColumn(
            "found", _search_block(block_items, config, previous_cols)
        )
    return rows


def _search_block(
    items: DataFrame, config: SearchConfig, previous_cols: list[str]
) -> Column:
    spark = items.sparkSession
    ship_package(spark)
    phrases = spark.sparkContext.broadcast(
        _Phrases.of(items.toArrow(), config.window_words)
    )

    def search_shard(column: pa.Array, *previous_results: pa.ListArray) -> list:
        texts = Texts.of(column)
        words = Words.of(texts, _WORD_TRANSLATION_TABLE)
        hits = [_find_hits(words, phrases.value)]
        if previous_results:
            hits.append(_restore_previous_hits(texts, words, *previous_results))
        return _summarise_hits(texts, words, hits)

    return make_text_udf(spark, search_shard, _RESULT_SCHEMA, config.shard_bytes)(
        "row.text", *previous_cols
    )


class _Hits(NamedTuple):
    """Matched word ranges in a shard, and a table of matching ``doc, item_id`` pairs."""

    starts: np.ndarray
    ends: np.ndarray
    items: pa.Table


def _find_hits(words: Words, phrases: _Phrases) -> _Hits:
    """Index the shard, search for all n-grams, and locate each distinct n-gram that matches."""
    encoded = words.column().dictionary_encode()
    index = FmIndex(encoded.indices.to_numpy() + 1, words.offsets)
    shard_word_ids = pc.index_in(
        phrases.vocabulary, value_set=encoded.dictionary
    ).fill_null(-1)
    symbols = (shard_word_ids.to_numpy() + 1)[phrases.words]
    first_rows, counts = index.search(symbols, phrases.starts, phrases.lengths)

    matched = np.flatnonzero(counts)
    dedup_keys = first_rows[matched] << 32 | phrases.lengths[matched]
    _, first_indices, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    distinct = matched[first_indices]
    starts = index.locate(arrays.ranges(first_rows[distinct], counts[distinct]))
    phrase_indices = np.repeat(np.arange(len(distinct)), counts[distinct])

    phrase_docs = _distinct_rows(
        phrase=phrase_indices, doc=_word_to_doc_indices(words, starts)
    )
    phrase_items = _distinct_rows(
        phrase=inverse, item_id=phrases.item_ids.take(phrases.items[matched])
    )
    items = phrase_docs.join(phrase_items, "phrase", use_threads=False).select(
        ["doc", "item_id"]
    )
    return _Hits(starts, starts + phrases.lengths[distinct][phrase_indices], items)


def _restore_previous_hits(
    texts: Texts, words: Words, spans: pa.ListArray, item_ids: pa.ListArray
) -> _Hits:
    """Rebuild the hits of previous benchmark blocks from their byte spans and item ids."""

    def get_doc_indices(lists: pa.ListArray) -> np.ndarray:
        return arrays.offsets_to_parent_indices(lists.offsets.to_numpy())

    doc_starts = texts.offsets[get_doc_indices(spans)]
    bounds = spans.flatten().flatten()
    starts, ends = (
        np.searchsorted(words.starts, doc_starts + bound.to_numpy()) for bound in bounds
    )
    items = pa.table({"doc": get_doc_indices(item_ids), "item_id": item_ids.flatten()})
    return _Hits(starts, ends, items)


def _summarise_hits(texts: Texts, words: Words, hits: list[_Hits]) -> list:
    n_docs = len(texts.lengths)
    starts, ends, items = zip(*hits, strict=True)
    starts = np.concatenate(starts)
    ends = np.concatenate(ends)
    doc_indices, starts, ends = arrays.merge_spans(
        _word_to_doc_indices(words, starts), starts, ends
    )
    offsets = arrays.parent_indices_to_offsets(doc_indices, n_docs)
    doc_starts = texts.offsets[doc_indices]
    start_bytes = words.starts[starts] - doc_starts
    end_bytes = words.ends[ends - 1] - doc_starts
    spans = arrays.to_span_array(start_bytes, end_bytes, offsets)

    items = pa.concat_tables(items).drop_null()
    items = _distinct_rows(doc=items["doc"], item_id=items["item_id"])
    items = items.sort_by([("doc", "ascending"), ("item_id", "ascending")])
    item_offsets = arrays.parent_indices_to_offsets(items["doc"].to_numpy(), n_docs)
    item_ids = arrays.to_list_array(items["item_id"].combine_chunks(), item_offsets)
    return [words.counts, arrays.list_sums(ends - starts, offsets), spans, item_ids]


def _word_to_doc_indices(words: Words, word_indices: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, word_indices, "right") - 1


def _distinct_rows(**columns) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
