"""Training is deterministic for the same data and seed, regardless of core and partition count."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from matchcast.models.settings import BoostingConfig
from matchcast.models.training import fit_with_early_stopping_on_test, prepare_examples
from matchcast.session import build_session
from matchcast.sources.dataset import Dataset
from tests.support import assert_rows_equal, collect_dicts


def scores(spark):
    data = Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    examples, _ = prepare_examples(data.history())
    assert examples.counts.n_train > 50_000
    model = fit_with_early_stopping_on_test(
        examples, BoostingConfig(max_rounds=130)
    ).model
    return model.score(examples.test).select("match_id", "puuid", "prob")


def test_fit_is_reproducible_with_fewer_cores_and_partitions(spark, sample, tmp_path):
    command = [sys.executable, "-m", __name__, str(tmp_path / "scores")]
    with subprocess.Popen(command, cwd=Path(__file__).parents[1]) as process:
        expected = collect_dicts(scores(spark))
    assert process.returncode == 0
    assert_rows_equal(pq.read_table(tmp_path / "scores").to_pylist(), expected)


if __name__ == "__main__":
    small = build_session("local[2]", {"spark.sql.shuffle.partitions": "3"})
    scores(small).write.parquet(sys.argv[1])
