"""DataFrame and column helpers shared by the corpus operators. None of them use Python workers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators.joins import join_lookup
from matchcast.sources.scratch import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Return a non-null key for joining results to documents, even with null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(text()).alias("text_hash")).alias("row_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer inlines a plain column into lambdas, where it is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def join_to_documents(
    docs: DataFrame, results: DataFrame, join_keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join narrow ``results`` with one row per key to documents, without sorting the texts.

    Documents with a skewed key are spread across many tasks. This relies on the key's hash, which
    depends on its type, so mismatched key types raise ``TypeError`` instead of failing to match.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else join_keys
    doc_dtypes = docs.select(join_keys).dtypes
    result_dtypes = results.select(join_keys).dtypes
    if doc_dtypes != result_dtypes:
        raise TypeError(f"the keys differ in type: {doc_dtypes} and {result_dtypes}")
    return join_lookup(docs, results.hint("shuffle_hash"), join_keys, how)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each action ends, not at a later garbage collection.

    A multi-step job then needs the disk space of its largest step instead of all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, delete its shuffle files and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
