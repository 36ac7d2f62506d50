"""Snapshot change data capture: compare full exports, describe changes, apply them.

``diff_snapshots`` aligns two exports as a full outer join on the key does. A key listed k times
in the older export and m times in the newer gives k * m pairs, as an equi-join does. Each pair
is classified INSERT, DELETE, UPDATE or UNCHANGED with null-safe column comparisons, and the
changed columns and a readable description are built as column expressions, so nothing runs
row by row in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_TYPES = ["INSERT", "DELETE", "UPDATE", "UNCHANGED"]
ARROW = "→"


def _old(c: str) -> str:
    return f"{c}_old"


def _new(c: str) -> str:
    return f"{c}_new"


def differs(c: str) -> Column:
    """True when the old and new value of column ``c`` differ (null equals null)."""
    return ~F.col(_old(c)).eqNullSafe(F.col(_new(c)))


def _classify(compared: Sequence[str]) -> Column:
    any_diff = F.lit(False)
    for c in compared:
        any_diff = any_diff | differs(c)
    return (F.when(F.col("_in_prev").isNull(), F.lit("INSERT"))
            .when(F.col("_in_curr").isNull(), F.lit("DELETE"))
            .when(any_diff, F.lit("UPDATE"))
            .otherwise(F.lit("UNCHANGED")))


def _side(df: DataFrame, keys: Sequence[str], compared: Sequence[str], suffix: str,
          marker: str) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(f"{c}_{suffix}") for c in compared],
                     F.lit(True).alias(marker))


def diff_snapshots(prev: DataFrame, curr: DataFrame, keys: Sequence[str],
                   compared: Sequence[str]) -> DataFrame:
    """Full outer alignment of two exports with ``change_type`` and ``<col>_old``/``<col>_new``.

    The rows of a full outer join on ``keys`` are built from two joins: a left join gives the
    rows of the older export with their partners, and an anti join those only in the newer one
    (null keys never match, so they land there). Adaptive execution splits the left side of
    either join when one key is hot, which it cannot do for a full outer join.
    """
    keys = list(keys)
    old = _side(prev, keys, compared, "old", "_in_prev")
    new = _side(curr, keys, compared, "new", "_in_curr")
    listed_before = old.join(new, on=keys, how="left")
    inserted = new.join(old.select(*keys), on=keys, how="left_anti")
    joined = listed_before.unionByName(inserted, allowMissingColumns=True)
    return joined.withColumn("change_type", _classify(compared))


def changed_columns(compared: Sequence[str]) -> Column:
    """Names of the differing columns joined by ',' for UPDATE pairs, '-' otherwise."""
    names = F.concat_ws(",", *[F.when(differs(c), F.lit(c)) for c in compared])
    return F.when(F.col("change_type") == "UPDATE", names).otherwise(F.lit("-"))


def _printable(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.LongType, T.IntegerType, T.ShortType)):
        text = c.cast("string")
    elif isinstance(kind, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        text = F.format_string("%s", c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def change_details(compared: Sequence[str], types: dict[str, T.DataType]) -> Column:
    """'col:old→new' for each differing column of an UPDATE, joined by ', '.

    INSERT gives 'New record', DELETE 'Deleted record', UNCHANGED '-'. Integers print plainly,
    dates as yyyy-MM-dd and nulls as 'null'.
    """
    parts = [F.when(differs(c), F.concat(F.lit(f"{c}:"), _printable(F.col(_old(c)), types[c]),
                                          F.lit(ARROW), _printable(F.col(_new(c)), types[c])))
             for c in compared]
    return (F.when(F.col("change_type") == "INSERT", F.lit("New record"))
            .when(F.col("change_type") == "DELETE", F.lit("Deleted record"))
            .when(F.col("change_type") == "UPDATE", F.concat_ws(", ", *parts))
            .otherwise(F.lit("-")))


def change_type_order() -> Column:
    """Sort position of a change type: INSERT, DELETE, UPDATE, UNCHANGED."""
    pos = F.lit(len(CHANGE_TYPES))
    for i, name in reversed(list(enumerate(CHANGE_TYPES))):
        pos = F.when(F.col("change_type") == name, F.lit(i)).otherwise(pos)
    return pos


def diff_snapshot_series(snapshots: DataFrame, date_col: str, keys: Sequence[str],
                         compared: Sequence[str]) -> DataFrame:
    """Compare every pair of consecutive snapshot dates in one join.

    Each row of date d is offered as the *previous* side under the next date present, and as
    the *current* side under d itself; one full outer join on (keys, pair date) then aligns all
    consecutive pairs at once. ``date_col`` of the result is the later date of the pair. The
    first date has no earlier snapshot and yields no pairs.
    """
    dates = snapshots.select(date_col).distinct()
    # One row per snapshot date: the window runs over that small table only.
    by_date = Window.orderBy(date_col)
    links = dates.select(F.col(date_col).alias("_d"),
                         F.lead(date_col).over(by_date).alias("_next"),
                         F.lag(date_col).over(by_date).alias("_prev"))
    nexts = links.where(F.col("_next").isNotNull()).select("_d", "_next")
    prev_side = (snapshots.join(nexts, snapshots[date_col] == nexts["_d"])
                 .drop(date_col, "_d").withColumnRenamed("_next", date_col))
    later = links.where(F.col("_prev").isNotNull()).select("_d")
    curr_side = snapshots.join(later, snapshots[date_col] == later["_d"], "left_semi")
    return diff_snapshots(prev_side, curr_side, [date_col, *keys], compared)


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Apply a change table to ``target``.

    ``changes`` holds ``change_type`` and the newer values under ``columns`` (null for DELETE).
    A key with any INSERT, UPDATE or DELETE leaves the target, and every newer row of that key
    is added back (rows of UNCHANGED pairs included, so duplicate keys stay consistent).
    Untouched keys keep their target rows.
    """
    keys = list(keys)
    touched = (changes.where(F.col("change_type") != "UNCHANGED").select(*keys).distinct())
    kept = target.join(touched, keys, "left_anti").select(*keys, *columns)
    added = (changes.where(F.col("change_type") != "DELETE")
             .join(touched, keys, "left_semi").select(*keys, *columns))
    return kept.unionByName(added)


def merge_ordered_changes(table: DataFrame, entries: DataFrame, keys: Sequence[str],
                          sequence: str) -> DataFrame:
    """``table`` brought up to date by ``entries`` of a change log, in whatever order they arrive.

    Both have the same columns: each row is what a log entry left of its key, a deletion included, and
    ``sequence`` is that entry's number. The highest number of a key wins, so entries that come late
    or twice change nothing, and a deleted key stays as a marker that outlives its older entries.
    """
    rest = [c for c in table.columns if c not in keys]
    last = F.max_by(F.struct(*rest), sequence)
    return (table.unionByName(entries).groupBy(*keys).agg(last.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def reduce_to_one_per_key(df: DataFrame, keys: Sequence[str], preference: Sequence[str],
                          columns: Sequence[str]) -> DataFrame:
    """One row per key: the greatest row by ``preference`` columns in order, nulls lowest.

    Struct comparison orders null fields first, so ``max`` prefers non-null values. Rows still
    tied on every preference column are identical in ``columns`` when ``preference`` covers them.
    """
    rest = [c for c in columns if c not in preference]
    best = F.max(F.struct(*[F.col(c) for c in preference], *[F.col(c) for c in rest]))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns]))
