"""Tests for keyed tables: atomic, idempotent writes and shuffle-free reads."""

import re
from types import SimpleNamespace

import pytest

from matchcast.schemas import INT, STRING, record
from matchcast.sources import table as table_module
from matchcast.sources.buckets import BUCKETS_SETTING
from matchcast.sources.files import ManifestLog
from matchcast.sources.literals import create_local_df
from matchcast.sources.scratch import new_scratch_path, get_checkpoint_dir
from matchcast.sources.spec import TableSpec
from matchcast.sources.table import Table
from tests.support import get_final_plan, count_rows_on_disk, settings, stopped_at
from tests.worlds import write_rows

SPEC = TableSpec(record(name=STRING, value=INT), ("name",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "values", SPEC)


@pytest.fixture
def rows(spark):
    return lambda **values: create_local_df(spark, values.items(), SPEC.schema)


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def test_new_table_is_empty_and_reopening_preserves_rows(spark, table, rows):
    assert table.read().dtypes == [("name", "string"), ("value", "int")]
    assert collect_sorted_tuples(table.read()) == []
    table.insert(rows(a=1))
    assert collect_sorted_tuples(Table(spark, table.folder, SPEC).read()) == [("a", 1)]


def test_reopening_with_different_key_raises(spark, table):
    with pytest.raises(ValueError, match="another key"):
        Table(spark, table.folder, TableSpec(SPEC.schema, ("value",)))


def test_insert_skips_existing_keys_and_returns_new_rows(table, rows):
    table.insert(rows(a=1))
    table.merge(rows(b=1))
    assert collect_sorted_tuples(table.insert(rows(a=2, b=2, c=2))) == [("c", 2)]
    version = table.version
    assert collect_sorted_tuples(table.insert(rows(c=3))) == []
    assert (table.version, collect_sorted_tuples(table.read())) == (
        version,
        [("a", 1), ("b", 1), ("c", 2)],
    )


def test_merge_upserts_rows_with_snapshot_isolation(table, rows):
    table.insert(rows(a=1, b=1))
    snapshot_df, version = table.read(), table.version
    table.merge(rows(a=9, c=9))
    table.merge(rows(a=None))
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 1)]
    assert collect_sorted_tuples(table.read()) == [("a", None), ("b", 1), ("c", 9)]
    assert collect_sorted_tuples(table.matching(rows(a=0, z=0))) == [("a", None)]
    table.compact()
    assert collect_sorted_tuples(table.written_since(version)) == [
        ("a", None),
        ("c", 9),
    ]


def test_uncommitted_write_is_not_visible(table, rows):
    with stopped_at("values"):
        table.insert(rows(a=1))
    assert collect_sorted_tuples(table.read()) == []
    assert (
        collect_sorted_tuples(table.insert(rows(a=2)))
        == collect_sorted_tuples(table.read())
        == [("a", 2)]
    )


def test_append_skips_already_committed_batch(table, rows):
    table.append(rows(a=1), {"batch": 0})
    table.append(rows(), {"batch": 1})
    table.append(rows(a=1), {"batch": 0})
    assert (table.marks, collect_sorted_tuples(table.read())) == (
        {"batch": 1},
        [("a", 1)],
    )


def test_merge_writes_only_changed_rows(spark, rows, tmp_path):
    max_spec = TableSpec(SPEC.schema, SPEC.key, totals={"value": "max"})
    table = Table(spark, tmp_path / "it's 100% ${rising}", max_spec)
    table.append(rows(a=5, b=5, c=5, d=5))
    assert collect_sorted_tuples(table.merge(rows(a=0, c=9, e=9))) == [
        ("c", 9),
        ("e", 9),
    ]
    assert collect_sorted_tuples(table.read()) == [
        ("a", 5),
        ("b", 5),
        ("c", 9),
        ("d", 5),
        ("e", 9),
    ]
    version = table.version
    assert (collect_sorted_tuples(table.merge(rows(a=5))), table.version) == (
        [],
        version,
    )
    assert count_rows_on_disk(table) == 4 + 2


def test_offer_with_lower_priority_row_has_no_effect(spark, rows, tmp_path):
    table = Table(spark, tmp_path, TableSpec(SPEC.schema, SPEC.key, prefer="value"))
    table.offer(rows(a=5, b=5))
    version = table.version
    table.offer(rows(a=9, b=1))
    assert collect_sorted_tuples(table.read()) == [("a", 5), ("b", 1)]
    assert collect_sorted_tuples(table.written_since(version)) == [("b", 1)]


def test_reads_never_shuffle_and_are_plain_scans_after_compaction(
    spark, table, rows, as_if_huge, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AT_PARTS", 2)
    table.insert(rows(a=0, b=0))
    for batch_id, name in enumerate("cdefg"):
        table.merge(rows(a=batch_id // 3, **{name: batch_id}), {"batch": batch_id})
    assert "Exchange" not in get_final_plan(table.read())
    with settings(spark, {BUCKETS_SETTING: 3}):
        table.compact()
    assert dict(collect_sorted_tuples(table.read())) == dict(
        a=1, b=0, c=0, d=1, e=2, f=3, g=4
    )
    assert table.marks == {"batch": 4} and len(table.read().inputFiles()) <= 3
    plan = get_final_plan(table.read().select("value"))
    assert "ReadSchema: struct<value:int>" in plan
    assert not any(
        operator in plan for operator in ("Exchange", "Aggregate", "Window", "Join")
    )


def test_table_is_readable_without_catalog_entry(spark, table, rows):
    table.append(rows(a=1))
    table.offer(rows(a=2))
    (table_name,) = set(re.findall(r"matchcast_\w+", get_final_plan(table.read())))
    spark.sql(f"DROP TABLE {table_name}")
    assert collect_sorted_tuples(Table(spark, table.folder, SPEC).read()) == [("a", 2)]


def test_key_lookup_handles_special_characters(spark, rows, tmp_path, as_if_huge):
    table = Table(
        spark, tmp_path, TableSpec(SPEC.schema, SPEC.key, looked_up_by="name")
    )
    expected = {"it's": 1, "a\\b\\%": 2, "${spark.app.name}": 3, "": 4, "漢\n😀": 5}
    table.append(rows(other=0, **expected))
    assert (
        dict(collect_sorted_tuples(table.read(rows(**expected).select("name"))))
        == expected
    )


def test_small_appends_are_compacted(spark, table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AT_PARTS", 2)
    for name in "abcde":
        table.append(rows(**{name: 1}))
    assert len(ManifestLog(spark, table.folder).newest()["parts"]) == 3
    assert collect_sorted_tuples(table.read()) == [(name, 1) for name in "abcde"]


def test_base_file_is_never_modified(spark, tmp_path, rows):
    base_path = tmp_path / "base.parquet"
    write_rows(
        [{"name": "a", "value": 1}, {"name": "b", "value": 1}], SPEC.schema, base_path
    )
    original = base_path.read_bytes()
    Table(spark, tmp_path / "table", SPEC, base=str(base_path)).merge(rows(a=2))
    reopened = Table(spark, tmp_path / "table", SPEC)
    reopened.compact()
    assert (collect_sorted_tuples(reopened.read()), base_path.read_bytes()) == (
        [("a", 2), ("b", 1)],
        original,
    )


def test_second_concurrent_commit_fails(spark, tmp_path):
    manifests = ManifestLog(spark, str(tmp_path))
    manifests.publish({"writer": "first"}, after=None)
    with pytest.raises(FileExistsError):
        manifests.publish({"writer": "second"}, after=None)
    assert manifests.newest() == {"writer": "first", "version": 1}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
