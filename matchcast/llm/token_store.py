"""Store a tokenized corpus in compressed binary files with random access to individual tokens.

A store is a directory. ``segments/`` contains ``.dac`` files, each holding directly addressable
codes for consecutive documents, and ``index/`` is a Parquet table that records their order.
A segment is a single-row, uncompressed Arrow file, so a trainer can memory-map its arrays. On
remote storage, token lookups fetch only the pages they need.

Each task attempt writes uniquely named files, and only files in the committed index are read, so
executor loss cannot corrupt the store. Executors access the directory through ``pyarrow.fs``.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from matchcast.llm.direct_codes import DirectCodes
from matchcast.llm.frames import doc_id, materialize, text
from matchcast.llm.paged_files import PagedArray, PagedFile
from matchcast.llm.tasks import map_partitions, split_batches
from matchcast.llm.texts import Texts
from matchcast.llm.tokenizing import worker_encoder
from matchcast.operators.joins import join_lookup
from matchcast.operators.numbering import with_running_total
from matchcast.session import get_shuffle_partitions
from matchcast.sources.files import HadoopDirectory

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SEGMENT_TOKENS = 1 << 21

_BATCH_BYTES = 4 << 20
_INDEX_SCHEMA = "file string, start long, n_tokens long, n_documents long"


class Segment(NamedTuple):
    """Contents of one segment file: document ids, their token offsets and the encoded tokens."""

    doc_ids: pa.Array
    offsets: np.ndarray
    codes: DirectCodes

    def write(self, uri: str) -> None:
        """Write the segment as a new file."""
        arrays = {
            "doc_ids": self.doc_ids,
            "offsets": self.offsets,
        } | self.codes.arrays()
        row = pa.record_batch(
            {name: to_list_array(a, [0, len(a)]) for name, a in arrays.items()}
        )
        filesystem, path = _locate(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, row.schema
        ) as writer:
            writer.write(row)

    @classmethod
    def open(cls, uri: str) -> "Segment":
        """Open a segment, memory-mapping local files and downloading remote ones."""
        filesystem, path = _locate(uri)
        with filesystem.open_input_file(path) as source:
            row = pa.ipc.open_file(source).get_batch(0)
        arrays = {name: row[name].values.to_numpy() for name in row.schema.names[1:]}
        return cls(
            row["doc_ids"].values, arrays["offsets"], DirectCodes.from_arrays(arrays)
        )

    @classmethod
    def read_at(cls, uri: str, positions: np.ndarray) -> np.ndarray:
        """Read the token ids at ``positions`` without loading the whole segment."""
        filesystem, path = _locate(uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            return cls.open(uri).codes.at(positions)
        with filesystem.open_input_file(path) as source:
            paged_file = PagedFile(source)
            _, *columns = paged_file.lists().items()
            arrays = {name: PagedArray(paged_file, values) for name, values in columns}
            return DirectCodes.from_arrays(arrays).at(positions)


class TokenStore:
    """Reader and writer for the tokenized corpus stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self._segments = f"{self.folder.qualified()}/segments"

    def write(
        self,
        docs: DataFrame,
        vocabulary: str | None = None,
        eos_id: int = 0,
        order: Sequence[Column | str] = ("doc_id",),
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> "TokenStore":
        """Tokenize each text, append ``eos_id``, and write the documents sorted by ``order``.

        ``vocabulary`` is a ``tokenizers`` file, by default the byte-level BPE in ``TOKENIZER_DIR``.
        It is read on the driver and broadcast to the executors. The store must not already exist.

        Null or empty text is stored as just ``eos_id``, and invalid UTF-8 as U+FFFD. Nulls sort
        first, ties are broken by text hash, and duplicate rows are preserved. Documents are never
        split across files, regardless of length. Other columns are not stored, and empty input
        produces an empty store.
        """
        if self.folder.has("index"):
            raise FileExistsError(f"{self.folder.path} already holds tokens")
        if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass a vocabulary file, or name its folder in TOKENIZER_DIR"
            )
        vocabulary = (
            vocabulary or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        )
        definition = self.spark.sparkContext.broadcast(
            Path(vocabulary).read_text("utf-8")
        )
        segments_dir = self._segments

        def write_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            segments = _encode(batches, definition.value, eos_id, segment_tokens)
            for i, (partition_id, segment) in enumerate(segments):
                name = f"{partition_id:06d}-{i:05d}-{uuid.uuid4().hex[:12]}.dac"
                segment.write(f"{segments_dir}/{name}")
                yield [
                    [partition_id],
                    [i],
                    [name],
                    segment.offsets[-1:],
                    [len(segment.doc_ids)],
                ]

        n_partitions = get_shuffle_partitions(self.spark)
        # The last key does not affect the order, but lets duplicate rows span range partitions.
        sort_by = [*order, F.xxhash64(text()), doc_id(), F.spark_partition_id()]
        sort_keys = [f"key_{n}" for n in range(len(sort_by))]
        sorted_docs = (
            docs.select(doc_id(), text(), *sort_by)
            .toDF("doc_id", "text", *sort_keys)
            .repartitionByRange(n_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr(
                "spark_partition_id() AS part",
                "doc_id",
                "make_valid_utf8(text) AS text",
            )
        )
        schema = "part int, number int, file string, n_tokens long, n_documents long"
        manifest = materialize(
            map_partitions(sorted_docs, write_segments, schema), "segments"
        )
        with_totals, _ = with_running_total(
            manifest, "n_tokens", ["part", "number"], n_partitions - 1, "through"
        )
        index = with_totals.selectExpr(
            "file", "through - n_tokens AS start", "n_tokens", "n_documents"
        )
        index.write.parquet(self.folder.child("index"))
        return self

    def index(self) -> DataFrame:
        """Return one row per segment: ``file, start, n_tokens, n_documents``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self.folder.child("index"))

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

        The ids are little-endian unsigned 32-bit integers and include the EOS token.
        """
        segments_dir = self._segments

        def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                doc_ids, offsets, codes = Segment.open(
                    f"{segments_dir}/{entry['file']}"
                )
                ids = codes.decode(offsets[-1]).astype("<u4", copy=False)
                packed_ids = Texts(ids.view(np.uint8), offsets * ids.itemsize).column()
                yield [
                    doc_ids,
                    entry["start"] + offsets[:-1],
                    np.diff(offsets),
                    packed_ids,
                ]

        files = self.index().repartition(get_shuffle_partitions(self.spark), "file")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(files, read_segments, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each stream ``position``, dropping out-of-range positions."""
        segments_dir = self._segments

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                batch_positions = batch["position"].to_numpy()
                starts = batch["start"].to_numpy()
                first_rows = np.flatnonzero(run_start_mask(starts))
                for row, run in zip(
                    first_rows, np.split(batch_positions, first_rows[1:]), strict=True
                ):
                    ids = Segment.read_at(
                        f"{segments_dir}/{batch['file'][row]}", run - starts[row]
                    )
                    yield [run, ids.astype(np.int64)]

        first_bucket = f"start div {SEGMENT_TOKENS}"
        last_bucket = f"(start + n_tokens) div {SEGMENT_TOKENS}"
        bucketed_index = self.index().selectExpr(
            "*", f"explode(sequence({first_bucket}, {last_bucket})) AS cell"
        )
        lookups = positions.selectExpr(
            "bigint(position)", f"position div {SEGMENT_TOKENS} AS cell"
        )
        matched = (
            join_lookup(lookups, bucketed_index, ["cell"], "inner")
            .filter("position >= start AND position < start + n_tokens")
            .sortWithinPartitions("position")
        )
        return map_partitions(matched, read_tokens, "position long, token_id long")


def storage_sort_keys() -> list[Column]:
    """Return sort keys that preserve row order from sorted part files or other ordered input."""
    file = F.input_file_name()
    return [
        F.length(file),
        file,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def _encode(
    batches: Iterator[pa.RecordBatch], definition: str, eos_id: int, segment_tokens: int
) -> Iterator[tuple[int, Segment]]:
    """Tokenize documents and buffer them into segments, yielding ``(partition_id, segment)``."""
    doc_ids, lengths, tokens = [], [], []

    def flush() -> Segment:
        offsets = lengths_to_offsets(np.concatenate(lengths))
        segment = (
            pa.concat_arrays(doc_ids),
            offsets,
            DirectCodes.encode(np.concatenate(tokens)),
        )
        for buffer in (doc_ids, lengths, tokens):
            buffer.clear()
        return Segment(*segment)

    for batch in split_batches(batches, min(_BATCH_BYTES, 2 * segment_tokens)):
        partition_id = batch["part"][0].as_py()
        ids, offsets = worker_encoder(definition).encode(Texts.of(batch["text"]))
        doc_ids.append(batch["doc_id"])
        lengths.append(np.diff(offsets) + 1)
        tokens.append(np.insert(ids, offsets[1:], eos_id))
        if sum(map(len, tokens)) >= segment_tokens:
            yield partition_id, flush()
    if tokens:
        yield partition_id, flush()


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
