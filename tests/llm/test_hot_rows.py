"""Data skew tests: a heavily duplicated row must not be processed by a single task."""

import pytest

from matchcast.llm.boilerplate import remove_boilerplate
from matchcast.llm.frames import join_to_documents
from matchcast.llm.quality_rules import drop_low_quality, evaluate_quality_rules
from matchcast.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import create_documents_df, document, generate_text
from tests.support import get_final_plan, settings

N_COPIES = 2000

# Disable broadcast joins and lower the AQE thresholds so a partition of a few KB can count as skewed.
_LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def mostly_one_row(spark):
    unique_rows = [
        document(n, f"Accept cookies\n{generate_text(n, 30)}", source=f"site{n}")
        for n in range(20)
    ]
    hot_row = document(99, "Accept cookies\n" + f"{generate_text('copied', 40)} " * 2)
    with settings(spark, _LOW_THRESHOLD_CONF):
        yield create_documents_df(spark, unique_rows + [hot_row] * N_COPIES, n_parts=8)


@pytest.mark.parametrize("operator", [remove_boilerplate, remove_repeated_passages])
def test_duplicate_rows_are_cleaned_across_multiple_tasks(mostly_one_row, operator):
    rows = (
        operator(mostly_one_row)
        .selectExpr("spark_partition_id() AS task", "*")
        .collect()
    )
    duplicates = [row for row in rows if row.doc_id == 99]
    assert len(duplicates) == N_COPIES
    assert all(row[1:] == duplicates[0][1:] for row in duplicates)
    assert len({row.task for row in duplicates}) >= 4


def test_low_quality_duplicates_are_dropped_with_skew_join(mostly_one_row):
    filtered_df = drop_low_quality(
        mostly_one_row, evaluate_quality_rules(mostly_one_row)
    )
    assert {row.doc_id for row in filtered_df.collect()} == set(range(20))
    assert "skew=true" in get_final_plan(filtered_df)


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="differ in type"):
        join_to_documents(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )
