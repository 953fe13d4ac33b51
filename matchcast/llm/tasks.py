"""Running NumPy and Arrow code inside Spark tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchcast.llm.texts import slices_by_size
from matchcast.sources.shipping import ship_package

# Working arrays take some tens of times the bytes of the text that they describe.
BATCH_BYTES = 1 << 20


def make_text_udf(
    spark: SparkSession,
    describe: Callable[..., Sequence],
    fields: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Make a column function of a text and any further columns that returns a struct.

    ``describe`` gets Arrow columns with at most ``batch_bytes`` of text, or one longer text, and
    returns one array for each of ``fields``. Only its arguments leave the JVM.
    """
    ship_package(spark)
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def describe_texts(*columns: pa.Array) -> pa.Array:
        parts = [
            _record_batch(describe(*(column[rows] for column in columns)), schema)
            for rows in slices_by_size(columns[0], batch_bytes)
        ]
        return pa.concat_batches(parts).to_struct_array()

    return F.arrow_udf(describe_texts, struct)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    fields: str,
) -> DataFrame:
    """Hand each partition's batches to ``work``, which yields one array for each of ``fields``."""
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_record_batch(columns, schema) for columns in work(batches))

    run.__name__ = work.__name__
    return rows.mapInArrow(run, struct)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most ``batch_bytes`` of ``text``, or one longer text."""
    for batch in batches:
        for rows in slices_by_size(batch["text"], batch_bytes):
            yield batch[rows]


def rebatch_by_row_count(
    batches: Iterable[pa.RecordBatch], n_rows: float
) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows; the last may have fewer."""
    gathered = []
    for batch in batches:
        gathered.append(batch)
        while sum(map(len, gathered)) >= n_rows:
            table = pa.Table.from_batches(gathered)
            yield table[:n_rows]
            gathered = table[n_rows:].to_batches()
    if any(map(len, gathered)):
        yield pa.Table.from_batches(gathered)


def _record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
        for column, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
