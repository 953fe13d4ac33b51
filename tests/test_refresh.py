"""Refreshing the feature table after a large batch does not shuffle its stored rows."""

import pyarrow.parquet as pq
import pytest

from matchcast.plans import refresh
from matchcast.plans.features import TRAINING_FEATURES
from matchcast.plans.model_data import ROW_KEY
from matchcast.queries import features_sql
from matchcast.queries.features import refresh_training_features
from matchcast.sources.spec import TableSpec
from matchcast.sources.table import Table
from tests.support import assert_rows_equal, run_duckdb_query, get_table_scan_stats


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_large_batch_skips_player_history_lookup_and_feature_shuffle(
    spark, request, monkeypatch, tables
):
    data = request.getfixturevalue(tables)
    monkeypatch.setattr(refresh, "LEAST_SWEEPING_ROWS", 1)
    monkeypatch.setattr(
        refresh, "career_tails", lambda *_: pytest.fail("careers were traced")
    )
    changes_df = refresh_training_features(spark, data.folder)
    assert_rows_equal(
        changes_df, run_duckdb_query(data, features_sql.REFRESH_TRAINING_FEATURES)
    )
    assert [shuffled for _, shuffled in get_table_scan_stats(changes_df)] == [
        False,
        False,
    ]


def test_rejects_feature_table_not_grouped_by_match(spark, tmp_path):
    Table(spark, tmp_path, TableSpec(TRAINING_FEATURES, ROW_KEY))
    with pytest.raises(ValueError, match="older format"):
        refresh.open_feature_table(spark, tmp_path)


def test_feature_table_uses_zstd_compression(spark, tmp_path):
    df = spark.range(50).selectExpr(
        "string(id div 10) AS match_id", "md5(string(id)) AS puuid"
    )
    assert (
        refresh.open_feature_table(spark, tmp_path)
        .replace(df.to(TRAINING_FEATURES))
        .count()
        == 50
    )
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in tmp_path.rglob("*.parquet")
    ]
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"}
