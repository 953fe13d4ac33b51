"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from matchcast.operators.joins import BROADCAST_ROWS, Bounded, join_lookup
from matchcast.operators.sides import POINTS, compare_sides
from matchcast.operators.skew import MIN_SLICE_SETTING
from matchcast.operators.timeline import Timeline, with_preceding_top_n
from matchcast.plans import features, form, live
from matchcast.queries import features as feature_queries
from matchcast.schemas import PLAYER_RANKS, RANKED_MATCHES
from matchcast.sources.dataset import HistoryTables
from matchcast.sources.literals import create_empty_df
from tests.support import get_final_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_skewed_player_without_game_times_is_split_across_partitions(spark):
    participants_df = spark.range(60_000).selectExpr(
        "string(id) AS match_id",
        "if(id % 3 = 0, 'hidden', string(id div 9)) AS puuid",
        "100 AS team_id",
        "1 AS champion_id",
        "'TOP' AS team_position",
        "1 AS win",
    )
    history = HistoryTables(
        participants_df,
        create_empty_df(spark, RANKED_MATCHES),
        create_empty_df(spark, PLAYER_RANKS),
    )
    many_partitions_conf = {
        MIN_SLICE_SETTING: 100,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, many_partitions_conf):
        rated_df = features.PlayerTimelines(history).rated_seats()
        partition_sizes = (
            rated_df.groupBy(F.spark_partition_id()).agg(F.sum("winrate")).collect()
        )
    assert sum(size for _, size in partition_sizes) > 55_000
    assert max(size for _, size in partition_sizes) < 4_500


def test_thousands_of_slices_keep_plan_small_and_result_exact(spark):
    events_df = spark.range(140_000).selectExpr("'hidden' AS key", "id AS at")
    timeline = Timeline("key", ["at"], sample=events_df)
    df = timeline.carry_last(timeline.assign(events_df), 1)
    df = timeline.own_rows(
        df.withColumn("before", F.lag("at", 1, -1).over(timeline.window))
    )
    delta_counts_df = df.groupBy(F.col("at") - F.col("before")).count()
    assert len(get_final_plan(delta_counts_df)) < 50_000
    assert delta_counts_df.collect() == [(1, 140_000)]


def test_join_lookup_enables_aqe_skew_join_against_aggregate(spark):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(100_000).groupBy(F.expr("id div 2 AS key")).count()
    checksum = F.sum("count") + F.sum("id")
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partitions_conf):
        assert "skew=true" not in get_final_plan(
            skewed_df.join(lookup_df, "key", "left").agg(checksum)
        )
        assert "skew=true" in get_final_plan(
            join_lookup(skewed_df, lookup_df, ["key"]).agg(checksum)
        )


@pytest.mark.parametrize("bound", [BROADCAST_ROWS, BROADCAST_ROWS + 1])
def test_broadcasts_only_within_row_threshold(spark, bound):
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = spark.range(9).join(
            Bounded(spark.range(3), bound).broadcast_if_small(), "id"
        )
        assert ("BroadcastExchange" in get_final_plan(joined_df)) == (
            bound <= BROADCAST_ROWS
        )


def test_training_features_shuffle_once_by_player_and_once_by_match(sample):
    plan = get_final_plan(features.training_features(sample.history()))
    assert sorted(extract_shuffle_keys(plan)) == ["match_id", "puuid"]
    assert plan.count("Sort [") == 2
    assert "kills" not in plan and "Python" not in plan


def test_team_average_inputs_are_projected_after_match_shuffle(spark):
    participants_df = spark.range(0, 100, 1, 2).selectExpr(
        "id div 10 AS game",
        "id AS seat",
        "100 + id % 2 * 100 AS team_id",
        "id AS league_points",
    )
    result_df = compare_sides(participants_df, "game", "seat", [POINTS])
    post_shuffle, pre_shuffle = get_final_plan(result_df).split(
        "Exchange hashpartitioning"
    )
    assert "= 100)" in post_shuffle and "= 100)" not in pre_shuffle
    assert set(result_df.select("team_id", "lp_diff").collect()) == {
        (100, -1),
        (200, 1),
    }


def test_game_ids_with_common_prefix_sort_by_numeric_key_first(spark):
    participants_df = spark.range(0, 100, 1, 2).selectExpr(
        "concat('NW1_50000000', nullif(id div 10, 0)) AS game",
        "id AS seat",
        "100 + id % 2 * 100 AS team_id",
        "id AS league_points",
    )
    result_df = compare_sides(participants_df, "game", "seat", [POINTS])
    plan = get_final_plan(result_df)
    assert re.search(r"Sort \[\w+#\d+L ASC NULLS FIRST, game#", plan)
    assert extract_shuffle_keys(plan) == ["game"]
    team_averages = dict(result_df.select("seat", "team_avg_points").collect())
    assert team_averages == {i: i // 10 * 10 + 4 + i % 2 for i in range(100)}


def test_recent_matches_limits_before_shuffle_and_prunes_columns(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_final_plan(form.get_recent_matches(sample.match_payloads))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "puuid:string" in plan and "championName" not in plan


@pytest.mark.parametrize(
    "name", ["training_features", "rolling_winrate", "numeric_features"]
)
def test_sliced_plan_scans_each_table_once(spark, sample, name):
    with settings(
        spark, {MIN_SLICE_SETTING: 100, "spark.sql.maxMetadataStringLength": 10_000}
    ):
        plan = get_final_plan(getattr(feature_queries, name)(spark, sample.folder))
    assert "hot-events" in plan
    assert (
        plan.count("participants.parquet") == plan.count("ranked_matches.parquet") == 1
    )
    assert plan.count("player_ranks.parquet") <= 1


def test_as_of_participant_enrichment_uses_single_window(sample):
    rosters_df = live.get_latest_rosters(sample.live_games)
    plan = get_final_plan(
        live.enrich_participants_as_of(
            rosters_df, sample.rank_payloads, sample.match_payloads
        )
    )
    assert plan.count("Window [") == 1


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_top_n_matches_window_result_for_any_arrow_batch_size(spark, batch_rows):
    events_df = spark.range(400).selectExpr(
        "nullif(pmod(hash(id, 1), 12), 0) AS key",
        "id AS at",
        "if(id % 3 = 0, NULL, named_struct('time', nullif(hash(id, 2) % 4, 0), "
        "'name', get(array('a', 'B', 'é', ''), hash(id, 3) % 4), 'won', id % 2 = 0)) AS value",
    )
    timeline = Timeline("key", ["at"], None)
    predicate = F.expr("at % 5 < 2")
    events_df = timeline.assign(events_df)
    expected_df = with_preceding_top_n(
        events_df, "value", 4, timeline.window, "best"
    ).filter(predicate)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = timeline.greatest_at(
            events_df, predicate, "value", 4, "best"
        ).collect()
    assert (
        sorted(actual, key=lambda row: row.at)
        == expected_df.drop("value").orderBy("at").collect()
    )
