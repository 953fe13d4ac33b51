"""A keyed, merge-on-read table with atomic, idempotent, append-only writes.

Rows are stored in a Spark table bucketed by key, and a small manifest tracks committed writes.
An update appends a new row for its key. Duplicates are resolved within each bucket, so neither
reads nor joins with incoming rows shuffle the table. Each table supports one writer at a time.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators.joins import Bounded, filter_by_keys
from matchcast.sources.buckets import (
    BucketedTable,
    get_external_part,
    get_default_num_buckets,
    is_adopted,
    is_large,
)
from matchcast.sources.files import ManifestLog
from matchcast.sources.literals import cast_to
from matchcast.sources.spec import TableSpec

# When the part count reaches twice this value, the smaller half of the parts is compacted.
COMPACT_AT_PARTS = 32

ProgressMarkers = dict[str, int]


class Table:
    """A directory-backed table. Opening creates it if missing and otherwise leaves it unchanged.

    Writes can include ``marks``: named progress markers, such as a streaming batch ID, that are
    committed atomically with the rows. A restarted job reads them to resume, and a write whose
    markers have already been reached is treated as a replay and skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec, base: str | None = None
    ):
        """Open the table. A new one references the Parquet at ``base`` and buckets it lazily."""
        self.spark = spark
        self.folder = str(folder)
        self.spec = spec
        self.key = list(spec.key)
        self.columns = [name for name in spec.schema.names if not name.startswith("_")]
        self._schema = spec.stored_schema
        self._in_buckets = cache(partial(BucketedTable, spark, self.folder, spec))
        self._manifests = ManifestLog(spark, self.folder)
        manifest = self._manifests.newest()
        metadata = {"schema": spec.schema.simpleString(), "key": self.key, "format": 3}
        metadata["grouped_by"] = spec.grouped_by
        if manifest is None:
            initial_state = {
                "parts": get_external_part(spark, base) if base else {},
                "marks": {},
            }
            self._manifests.publish(self._emptied(metadata) | initial_state, after=None)
        elif any(manifest.get(name) != value for name, value in metadata.items()):
            raise ValueError(
                f"{self.folder} holds other columns, another key or an older format"
            )

    @property
    def version(self) -> int:
        """The table version, which increases with every commit of rows or progress markers."""
        return self._manifests.newest()["version"]

    @property
    def marks(self) -> ProgressMarkers:
        """The latest value of each progress marker."""
        return self._manifests.newest()["marks"]

    def has_reached(self, marks: ProgressMarkers | None) -> bool:
        """Return whether these progress markers, or later ones, have been committed."""
        committed = self.marks
        return bool(marks) and all(
            name in committed and committed[name] >= marks[name] for name in marks
        )

    def read(self, pruning_keys: Bounded | DataFrame | None = None) -> DataFrame:
        """Return a snapshot with one row per key, unaffected by later writes.

        ``pruning_keys`` holds a subset of the key columns. It is a hint: rows that match none of
        its values may be skipped.
        """
        return self._stored(self._manifests.newest(), pruning_keys).selectExpr(
            self.columns
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``."""
        keys_df = rows.select(self.key).distinct()
        return self.read(keys_df).join(
            self._files().alongside(keys_df), self.key, "left_semi"
        )

    def absent(
        self,
        rows: DataFrame,
        key: Sequence[str] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Anti-join ``rows`` against the table on its full key, or on the subset ``key``.

        ``among`` holds a subset of the key columns and must cover all their values in ``rows``.
        External rows are copied into buckets only if too many of those values already exist.
        """
        key = list(key or self.key)
        parts = self._manifests.newest()["parts"]
        if is_large(parts):
            among = None if among is None else Bounded.computed(among.distinct())
            if among is not None and not among.is_small and any(map(is_adopted, parts)):
                stored_keys_df = self.read().select(among.rows.columns)
                among = Bounded.computed(filter_by_keys(among.rows, stored_keys_df))
            if among is None or not among.is_small:
                self.bucket_adopted_rows()
        stored_df = self.read(among).selectExpr(*key, "true AS _stored")
        # Spark would push an anti join below the repartition and then shuffle the table.
        joined_df = self._files().alongside(rows).join(stored_df, key, "left")
        return joined_df.filter("_stored IS NULL").drop("_stored")

    def changes(self, rows: DataFrame) -> DataFrame:
        """Return inserts and updates for ``rows`` (one per key), with prior values in ``_old``."""
        self.bucket_adopted_rows()
        manifest = self._manifests.newest()
        value_cols = [name for name in self.spec.schema.names if name not in self.key]
        payload = F.struct(*value_cols, "_version")
        source_df = self._files().alongside(self._stamped(rows, manifest))
        target_df = self._stored(manifest, rows.select(self.key)).select(
            *self.key, payload.alias("_old")
        )
        joined_df = source_df.join(target_df, self.key, "left")
        if not manifest["parts"]:
            return joined_df
        versions_df = joined_df.select(
            *self.key, "_old", F.inline(F.array_compact(F.array(payload, "_old")))
        )
        is_unchanged = " AND ".join(f"{name} <=> _old.{name}" for name in value_cols)
        return self.spec.resolve(versions_df).filter(
            f"_old IS NULL OR NOT ({is_unchanged})"
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the rows inserted or updated after ``version``."""
        manifest = self._manifests.newest()
        old_parts = self._manifests.numbered(version)["parts"]
        is_newer = F.col("_version") > version
        rows = (
            self._files(manifest)
            .scan(_exclude_parts(manifest["parts"], old_parts))
            .filter(is_newer)
        )
        if not manifest["unique"]:
            rows = self._stored(manifest, rows.select(self.key)).filter(is_newer)
        return rows.selectExpr(self.columns)

    def insert(self, rows: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Insert the ``rows`` (one per key) that are :meth:`absent` and return the written rows."""
        return self.append(self.absent(rows, among=among))

    def append(
        self, rows: DataFrame, marks: ProgressMarkers | None = None
    ) -> DataFrame:
        """Append ``rows`` and return them as written. The caller must ensure the keys are new."""
        return self._add(self._manifests.newest(), rows, marks, new=True)

    def offer(self, rows: DataFrame, marks: ProgressMarkers | None = None) -> DataFrame:
        """Blind-append ``rows`` (one per key) to be merged on read, and return them as written."""
        self.bucket_adopted_rows()
        manifest = self._manifests.newest()
        return self._add(manifest, rows, marks, new=not manifest["parts"])

    def merge(self, rows: DataFrame, marks: ProgressMarkers | None = None) -> DataFrame:
        """Upsert ``rows``, writing and returning only the resulting :meth:`changes`."""
        return self.offer(self.changes(rows), marks)

    def replace(
        self, rows: DataFrame, marks: ProgressMarkers | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` (one per key) and ``marks``, and return the rows."""
        manifest = self._manifests.newest()
        return self._rewrite(
            manifest | {"marks": marks or {}}, self._stamped(rows, manifest)
        )

    def compact(self) -> None:
        """Rewrite to one row per key so reads skip merging. Old files are retained for readers."""
        manifest = self._manifests.newest()
        self._rewrite(manifest, self._stored(manifest))

    def bucket_adopted_rows(self) -> None:
        """Copy external rows into buckets. The first update or large batch triggers this too."""
        if any(map(is_adopted, self._manifests.newest()["parts"])):
            self.compact()

    def _add(
        self, manifest: dict, rows: DataFrame, marks: ProgressMarkers | None, new: bool
    ) -> DataFrame:
        storage, new_parts = self._files(manifest), {}
        if not self.has_reached(marks):
            new_parts = storage.write(self._stamped(rows, manifest))
            parts = manifest["parts"] | new_parts
            merged_marks = manifest["marks"] | (marks or {})
            is_unique = manifest["unique"] and (new or not new_parts)
            if new_parts or marks:
                self._commit(
                    manifest
                    | {"parts": parts, "marks": merged_marks, "unique": is_unique}
                )
        return storage.scan(new_parts).selectExpr(self.columns)

    def _rewrite(self, manifest: dict, rows: DataFrame) -> DataFrame:
        manifest = self._emptied(manifest)
        self._commit(manifest | {"parts": self._files(manifest).write(rows)})
        return self.read()

    def _commit(self, manifest: dict) -> None:
        storage = self._files(manifest)
        parts = manifest["parts"]
        if len(parts) >= 2 * COMPACT_AT_PARTS:
            small_parts = _exclude_parts(
                parts, sorted(parts, key=parts.get)[COMPACT_AT_PARTS:]
            )
            parts = _exclude_parts(parts, small_parts) | storage.write(
                self.spec.resolve(storage.scan(small_parts))
            )
        self._manifests.publish(manifest | {"parts": parts}, after=manifest)

    def _stored(
        self, manifest: dict, pruning_keys: Bounded | DataFrame | None = None
    ) -> DataFrame:
        rows = self._files(manifest).scan(manifest["parts"], pruning_keys)
        return rows if manifest["unique"] else self.spec.resolve(rows)

    def _stamped(self, rows: DataFrame, manifest: dict) -> DataFrame:
        """Cast ``rows`` to the on-disk schema and set ``_version`` to the next table version."""
        col_exprs = {name: f"`{name}`" for name in [*self.columns, *rows.columns]}
        col_exprs["_version"] = manifest["version"] + 1
        return rows.selectExpr(
            [cast_to(c, col_exprs.get(c.name, "NULL")) for c in self._schema]
        )

    def _files(self, manifest: dict | None = None) -> BucketedTable:
        return self._in_buckets((manifest or self._manifests.newest())["buckets"])

    def _emptied(self, manifest: dict) -> dict:
        return manifest | {
            "parts": {},
            "unique": True,
            "buckets": get_default_num_buckets(self.spark),
        }


def _exclude_parts(
    parts: Mapping[str, int], excluded: Collection[str]
) -> dict[str, int]:
    return {name: size for name, size in parts.items() if name not in excluded}
