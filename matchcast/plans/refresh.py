"""Incrementally refresh the training feature table so that it matches a full rebuild.

A new or late-arriving game changes its players' rolling win rates in subsequent games and, through
the team means, every other participant's row in those games. A refresh therefore recomputes each
affected player's timeline from the earliest change, finds the participant rows that changed, and
recomputes team comparisons for only those matches. A batch large enough to affect nearly every
match triggers a full recompute instead. In both cases, only new or changed rows are written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchcast.functions.times import MILLIS_PER_SECOND
from matchcast.game import FORM_GAMES
from matchcast.operators.joins import Bounded, join_lookup, filter_by_keys
from matchcast.operators.keyed import top_per_key
from matchcast.operators.sides import PLAYER_STRENGTHS
from matchcast.plans.features import (
    GAME_TIME,
    PARTICIPANT_SCHEMA,
    TRAINING_FEATURES,
    PlayerTimelines,
    training_features,
)
from matchcast.plans.model_data import ROW_KEY
from matchcast.sources.dataset import HistoryTables
from matchcast.sources.literals import create_empty_df
from matchcast.sources.scratch import trigger_cleanup, materialize_to_parquet
from matchcast.sources.spec import TableSpec
from matchcast.sources.store import Store
from matchcast.sources.table import Table

# The team comparison already partitions rows by match, so bucketing them needs no extra shuffle.
FEATURE_TABLE = TableSpec(TRAINING_FEATURES, ROW_KEY, grouped_by="match_id")

# One new participant row can affect ten later games of ten rows each, so a batch of this fraction
# of the table affects most of it. The incremental path, which shuffles rows several times, is then
# no cheaper than a full recompute.
SWEEPING_SHARE = 0.02
LEAST_SWEEPING_ROWS = 10_000

_TAKEN_AT = f"snapshot_ts * {MILLIS_PER_SECOND}"


def open_feature_table(spark: SparkSession, feature_dir: str) -> Table:
    """Open the feature table at ``feature_dir``."""
    return Table(spark, feature_dir, FEATURE_TABLE)


def refresh_features(
    spark: SparkSession, store_dir: str, feature_dir: str
) -> DataFrame:
    """Bring the feature table up to date with the store, and return the rows written.

    The first run for a store builds the full table. Each write records the source table versions
    it reflects, so a repeated or resumed refresh processes only the outstanding changes.
    """
    store = Store(spark, store_dir)
    features = open_feature_table(spark, feature_dir)
    sources = (store.participants, store.ranked_matches, store.player_ranks)
    source_versions = {table.folder: table.version for table in sources}
    processed_versions = features.marks
    if processed_versions == source_versions:
        return create_empty_df(spark, TRAINING_FEATURES)
    history = store.history()
    if processed_versions.keys() != source_versions.keys():
        return features.replace(training_features(history), source_versions)
    changes = HistoryTables(
        *(table.written_since(processed_versions[table.folder]) for table in sources)
    )
    return features.offer(
        _recompute_changed_rows(changes, history, features.read()), source_versions
    )


def _recompute_changed_rows(
    changes: HistoryTables, history: HistoryTables, stored: DataFrame
) -> DataFrame:
    if _is_bulk_change(changes, stored):
        trigger_cleanup(stored.sparkSession)
        return _filter_new_or_changed(training_features(history), stored)
    affected_history, since = career_tails(changes, history, stored)
    timelines = PlayerTimelines(affected_history)
    recomputed = _filter_participants_since(timelines.rated_seats(), since)
    changed = materialize_to_parquet(
        _filter_new_or_changed(recomputed, _filter_participants_since(stored, since)),
        "moved-seats",
    )
    affected_matches = Bounded.computed(
        changed.select("match_id").distinct()
    ).broadcast_if_small()
    existing = stored.join(affected_matches, "match_id", "left_semi")
    unchanged = existing.join(changed, list(ROW_KEY), "left_anti").selectExpr(
        changed.columns
    )
    return _filter_new_or_changed(
        timelines.compare_sides(changed.union(unchanged), PLAYER_STRENGTHS), existing
    )


def _is_bulk_change(changes: HistoryTables, stored: DataFrame) -> bool:
    n_new = sum(
        df.count() for df in (changes.participants, changes.matches, changes.ranks)
    )
    return n_new >= LEAST_SWEEPING_ROWS and n_new >= SWEEPING_SHARE * stored.count()


def career_tails(
    changes: HistoryTables, history: HistoryTables, stored: DataFrame
) -> tuple[HistoryTables, Bounded]:
    """Return the history ``changes`` can affect and each player's earliest change time, ``since``.

    The history includes each player's games and snapshots from that time onward, plus the minimum
    lookback needed to recompute them: the games in the win rate window and one earlier snapshot.
    """
    changed = Bounded.counted(
        materialize_to_parquet(
            _find_changed_participants(changes, history), "changed-seats"
        )
    )
    change_times = changed.rows.selectExpr("puuid", f"{GAME_TIME} AS at")
    change_times = change_times.union(changes.ranks.selectExpr("puuid", _TAKEN_AT))
    since = Bounded.computed(
        change_times.groupBy("puuid").agg(F.min("at").alias("since"))
    )

    unchanged = stored.join(changed.broadcast_if_small(), list(ROW_KEY), "left_anti")
    games = _events_since_with_lookback(
        unchanged, since, [GAME_TIME, "match_id"], FORM_GAMES
    )
    games = materialize_to_parquet(
        games.select(changed.rows.columns).union(changed.rows), "career-tails"
    )
    ranks = materialize_to_parquet(
        _events_since_with_lookback(history.ranks, since, [_TAKEN_AT], 1), "rank-tails"
    )
    matches = games.selectExpr(
        "match_id", "game_creation", "string(NULL) AS game_version"
    )
    return HistoryTables(games, matches.distinct(), ranks), since


def _find_changed_participants(
    changes: HistoryTables, history: HistoryTables
) -> DataFrame:
    """Return new participants, plus those of matches whose creation time has just arrived."""
    retimed = filter_by_keys(history.participants, changes.matches.select("match_id"))
    participants = (
        changes.participants.union(retimed)
        .select(PARTICIPANT_SCHEMA.names)
        .distinct()
        .to(PARTICIPANT_SCHEMA)
    )
    matches = filter_by_keys(history.matches, participants.select("match_id"))
    return join_lookup(
        participants, matches.select("match_id", "game_creation"), ["match_id"]
    )


def _events_since_with_lookback(
    events: DataFrame, since: Bounded, order: list[str], n_lookback: int
) -> DataFrame:
    player_events = join_lookup(events, since.broadcast_if_small(), ["puuid"], "inner")
    is_before = F.expr(f"{order[0]} < since")
    newest_first = [F.expr(sort_key).desc() for sort_key in order]
    lookback = top_per_key(
        player_events.filter(is_before), ["puuid"], newest_first, n_lookback, "place"
    )
    return player_events.filter(~is_before).union(lookback.drop("place")).drop("since")


def _filter_participants_since(participants: DataFrame, since: Bounded) -> DataFrame:
    joined = join_lookup(participants, since.broadcast_if_small(), ["puuid"], "inner")
    return joined.filter(f"{GAME_TIME} >= since").select(participants.columns)


def _filter_new_or_changed(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``rows`` that are missing from ``stored`` or differ from it in their columns."""
    pairs = _pair_with_stored_rows(
        rows, stored, [name for name in rows.columns if name not in ROW_KEY]
    )
    return pairs.filter("NOT new <=> old").selectExpr(*ROW_KEY, "new.*")


def _pair_with_stored_rows(
    rows: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each row's key, its ``columns`` as ``new``, and the stored values, if any, as ``old``.

    A join on the full key would shuffle both inputs even if they are already partitioned by match.
    A window over their union avoids that shuffle. The key columns are aliased first, because a
    union loses partitioning on columns that still have a table qualifier.
    """

    def tag_rows(df: DataFrame, is_new: bool) -> DataFrame:
        values = f"struct({', '.join(columns)}) AS new"
        return df.selectExpr(
            "match_id AS game", "puuid AS seat", values, f"{is_new} AS is_new"
        )

    stored_first = Window.partitionBy("game", "seat").orderBy("is_new")
    running_window = stored_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    old_values = F.when(
        ~F.first("is_new").over(running_window), F.first("new").over(running_window)
    )
    combined = (
        tag_rows(stored, False)
        .union(tag_rows(rows, True))
        .withColumn("old", old_values)
    )
    return combined.filter("is_new").selectExpr(
        "game AS match_id", "seat AS puuid", "new", "old"
    )


def describe_changes(
    previous: DataFrame, written: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return written rows that were ``added``, or ``updated`` in time, win rate, rank or a diff."""
    tracked_columns = (
        "game_creation",
        "winrate",
        "rank",
        "lp_diff",
        "rank_diff",
        "winrate_diff",
    )
    has_changed = " OR ".join(
        f"coalesce(abs({name} - old.{name}) > {tolerance}D, NOT {name} <=> old.{name})"
        for name in tracked_columns
    )
    return (
        _pair_with_stored_rows(written, previous, tracked_columns)
        .select(*ROW_KEY, "new.*", "old")
        .filter(f"old IS NULL OR {has_changed}")
        .selectExpr(
            *ROW_KEY, "if(old IS NULL, 'added', 'updated') AS change", *tracked_columns
        )
    )
