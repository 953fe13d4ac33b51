"""End-to-end CLI tests, from input tables to predictions and query results."""

import pytest

from matchcast import cli
from matchcast.plans.refresh import open_feature_table
from matchcast.queries import crawl_sql, features_sql, scans, serving_sql, store_sql
from matchcast.sources.json_lines import LIVE_FEED, MATCH_FEED, RANK_FEED
from matchcast.sources.store import Store
from matchcast.streaming.serving import LivePredictions
from tests.support import assert_rows_equal, run_duckdb_query


def run(command):
    cli.main(command.split())


@pytest.fixture(scope="module")
def landing(odd):
    return scans.write_landing_files(odd, MATCH_FEED, RANK_FEED, LIVE_FEED)


def test_pipeline_from_load_to_prediction(spark, odd, landing, tmp_path, capsys):
    data_arg = f"--data {odd.folder}"
    store_arg = f"--store {tmp_path}/s"
    bundle_arg = f"--bundle {tmp_path}/b"
    for command in ("load", "ingest", "backfill-ranks"):
        run(f"{command} {data_arg} {store_arg}")
    run(f"compact {store_arg}")
    run(f"features {store_arg} --table {tmp_path}/features")
    expected = run_duckdb_query(odd, features_sql.LANDING_TO_FEATURES)
    assert_rows_equal(
        open_feature_table(spark, f"{tmp_path}/features").read().select(*expected[0]),
        expected,
    )

    run(
        f"train {store_arg} {bundle_arg} --max-rounds 1 --latest-rank --resume {tmp_path}/fit"
    )
    run(
        f"promote {store_arg} {bundle_arg} --max-rounds 1 --output {tmp_path}/decisions"
    )
    assert spark.read.parquet(f"{tmp_path}/decisions").select("promoted").collect() == [
        (False,)
    ]
    run(f"predict {data_arg} {bundle_arg} --player nobody x")
    assert "Account not found" in capsys.readouterr().out
    run(f"predict {data_arg} {bundle_arg} --output {tmp_path}/answers")
    requests = run_duckdb_query(odd, serving_sql.RESOLVE_ACCOUNTS)
    assert spark.read.parquet(f"{tmp_path}/answers").count() == len(requests)

    stream_args = (
        f"--landing {landing} --table {tmp_path}/scores --progress {tmp_path}/progress"
    )
    run(f"stream-score {data_arg} {bundle_arg} {stream_args}")
    match_ids_df = (
        scans.scan_live_lines(spark, odd.folder).select("match_id").distinct()
    )
    assert_rows_equal(
        LivePredictions(spark, f"{tmp_path}/scores").read().select("match_id"),
        match_ids_df,
    )


def test_batch_and_streaming_ingest_produce_same_participants(spark, landing, tmp_path):
    run(f"ingest-files --landing {landing} --store {tmp_path}/batch")
    run(
        f"stream-ingest --landing {landing} --store {tmp_path}/stream --progress {tmp_path}/p"
    )
    assert_rows_equal(
        *(
            Store(spark, tmp_path / mode).participants.read()
            for mode in ("batch", "stream")
        )
    )


def test_archived_history_persists_across_runs(spark, odd, tmp_path):
    path_args = f"--data {odd.folder} --store {tmp_path}/store"
    run(f"archive {path_args}")
    run(f"history {path_args} --output {tmp_path}/answers")
    expected = run_duckdb_query(odd, crawl_sql.LOOKUP_PLAYER_HISTORY)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/answers"), expected)


def test_runs_query_by_name(spark, odd, tmp_path):
    run(f"query current_rank --data {odd.folder} --output {tmp_path}/ranks")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/ranks"),
        run_duckdb_query(odd, store_sql.CURRENT_RANK),
    )
    with pytest.raises(SystemExit):
        run(f"query no_such_query --data {odd.folder}")
