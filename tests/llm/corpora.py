"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key row_hash record key score kept size target position positions bucket shard slot "
    "identity copy node root group found spans n_words line_hash site features trusted part start"
).split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ché ñö".split()


def generate_text(seed, n_words):
    """Generate a deterministic, seed-specific sequence of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def document(doc_id, text, lang="en", source="web"):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_documents(first_id=9000):
    """Build rows with nulls in each column, empty, blank and long texts, and duplicate rows and ids."""
    ids = iter(range(first_id, first_id + 100))
    duplicate_row = document(next(ids), generate_text("twice", 60))
    duplicate_id = next(ids)
    return [
        document(next(ids), None),
        document(next(ids), None),
        document(next(ids), ""),
        document(next(ids), " \t\n\r\n "),
        document(next(ids), "one"),
        document(next(ids), "nul\0byte no-break em 😀 漢字  Two  spaces \n"),
        document(next(ids), generate_text("long", 60_000)),
        document(next(ids), "x" * 70_000),
        document(next(ids), generate_text("no language", 40), lang=None),
        document(next(ids), generate_text("no source", 40), source=None),
        document(None, generate_text("no id", 50)),
        document(None, None, None, None),
        document(-(2**62), generate_text("negative", 30)),
        duplicate_row,
        duplicate_row,
        document(duplicate_id, generate_text("first use", 45)),
        document(duplicate_id, generate_text("second use", 55)),
    ]


def create_documents_df(spark, rows, n_parts=3):
    """Create a documents DataFrame with ``n_parts`` partitions and extra conflicting columns."""
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))
    return docs.repartition(n_parts).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def add_conflicting_columns(rows):
    """Return the rows with the extra columns that :func:`create_documents_df` adds."""
    return [row | dict.fromkeys(CONFLICTING_COLUMNS, "extra") for row in rows]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()
