"""Examples are distributed to shards in batches, in an order that depends only on row contents."""

import gc
import weakref
from dataclasses import replace

import numpy as np

from matchcast.models.boosting import fit_boosted
from matchcast.models.settings import BoostingConfig
from matchcast.models.shards import Shards, Tally
from matchcast.models.training import fit_with_early_stopping_on_test
from matchcast.sources.scratch import checkpoint_rdd
from tests.support import with_read_counter, settings


def test_sharding_duplicate_keys_is_independent_of_partitioning(toy):
    train_df = toy.train.union(toy.train.withColumn("signal", toy.rows["noise"]))
    shards = Shards.deal(train_df, toy.test, toy.encoder)
    repartitioned = Shards.deal(
        train_df.repartition(5), toy.test.repartition(3), toy.encoder
    )
    assert shards.fingerprint() == repartitioned.fingerprint()
    sizes = np.array(shards.table.selectExpr("n_fit", "length(won)").collect())
    assert sizes.sum(axis=0).tolist() == [14_400, 16_200]


def test_training_and_validation_rows_are_binned_in_one_scan(toy):
    df, n_read = with_read_counter(toy.rows)
    examples = replace(toy, rows=df)
    is_validation = examples.is_validation
    n_before = n_read.value
    actual = examples.validated_shards
    # Two of the three scans compute the bin boundaries.
    assert n_read.value - n_before == 3 * toy.rows.count()
    expected = Shards.deal(
        toy.train.filter(~is_validation), toy.train.filter(is_validation), toy.encoder
    )
    assert (actual.fingerprint(), actual.binning) == (
        expected.fingerprint(),
        expected.binning,
    )


def test_training_and_test_rows_are_binned_in_one_scan(toy):
    (df, n_read), config = with_read_counter(toy.rows), BoostingConfig(
        max_rounds=3, depth=2
    )
    actual = fit_with_early_stopping_on_test(replace(toy, rows=df), config)
    # Two of the three scans compute the bin boundaries.
    assert n_read.value == 3 * toy.rows.count()
    expected = fit_boosted(toy.train, toy.test, toy.encoder, config)
    assert (actual.rounds, actual.model.binning) == (
        expected.rounds,
        expected.model.binning,
    )


def test_sharding_drops_rows_with_null_split_condition(toy):
    is_holdout = toy.rows["noise"] > 80
    expected = Shards.deal(
        toy.rows.filter(~is_holdout), toy.rows.filter(is_holdout), toy.encoder
    )
    assert (
        Shards.deal_divided(toy.rows, is_holdout, toy.encoder).fingerprint()
        == expected.fingerprint()
    )


def test_partition_count_uses_default_parallelism_not_shuffle_partitions(spark, toy):
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        shards = Shards.deal(toy.train, toy.test, toy.encoder)
    expected = min(shards.n_shards, spark.sparkContext.defaultParallelism)
    assert shards.table.rdd.getNumPartitions() == expected


def test_margins_are_computed_once_and_reused_across_passes(spark, toy):
    shards = Shards.deal(toy.train, toy.test, toy.encoder)
    n_calls = spark.sparkContext.accumulator(0)

    def compute_margins(shard):
        n_calls.add(1)
        return np.full((1, len(shard.won)), float(shard.number))

    updated_shards = shards.with_margins(compute_margins)
    for _ in range(2):
        stats = updated_shards.tally(
            lambda shard: Tally(np.array([shard.n_fit]), shard.margins.max(axis=1))
        )
        assert (stats.sums.tolist(), stats.peaks.tolist()) == (
            [7200],
            [shards.n_shards - 1],
        )
    assert n_calls.value == shards.n_shards and updated_shards.stored.isCheckpointed()


def test_checkpoint_releases_reference_to_parent_rdd(spark):
    parent_rdd = checkpoint_rdd(spark, spark.sparkContext.parallelize([-1, -2, -3], 2))
    child_rdd = checkpoint_rdd(spark, parent_rdd.map(abs))
    parent_ref = weakref.ref(parent_rdd)
    del parent_rdd
    gc.collect()
    assert parent_ref() is None and child_rdd.collect() == [1, 2, 3]
