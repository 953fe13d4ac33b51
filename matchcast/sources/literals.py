"""Build small DataFrames from driver-side values, such as the rows of a report."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a local relation from ``rows``, using Arrow to bypass Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .selectExpr(*[cast_to(field, "NULL") for field in schema])
        .where("false")
    )


def cast_to(field: StructField, expression: str) -> str:
    """Return SQL that casts ``expression`` to the field's type, aliased to the field's name."""
    return f"cast({expression} AS {field.dataType.simpleString()}) AS `{field.name}`"
