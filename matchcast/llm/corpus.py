"""Readers for the corpus jobs' input tables, and the train/holdout split of their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.sources.files import HadoopDirectory

# A single file of this size benefits from several cores, but usually has one row group and is
# therefore read by one task.
_SINGLE_ROW_GROUP_SIZE_RANGE = range(4 << 20, 128 << 20)


class Corpus:
    """A read-only folder with one ``<name>.parquet`` file or folder for each table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id, text, lang, source`` and any additional columns."""
        docs = self._read("documents")
        if len(docs.inputFiles()) == 1:
            if (
                HadoopDirectory(self.spark, self._path("documents")).size_in_bytes()
                in _SINGLE_ROW_GROUP_SIZE_RANGE
            ):
                return docs.repartition(
                    self.spark.sparkContext.defaultParallelism, "doc_id"
                )
        return docs

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: ``item_id, text``."""
        return self._read("benchmark")

    def embeddings(self) -> DataFrame:
        """Read the floating-point embedding vectors: ``vec_id, embedding, label``."""
        return self._read("embeddings")

    def labels(self) -> DataFrame:
        """Read the binary (0/1) labels for a subset of documents: ``doc_id, quality, toxic``."""
        return self._read("labels")

    def training_labels(self) -> DataFrame:
        """Return the labels that are not in the holdout set."""
        return self.labels().filter(~is_held_out())

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are for evaluation only."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
