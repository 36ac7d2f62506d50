"""Deduplication operators.

None of them sends every row of a key to one task:

* ``keep_per_key`` ranks rows with ``row_number() == 1``; Spark plans this as a partial
  ``WindowGroupLimit`` before the shuffle, so a hot key arrives as at most one row per input split.
* ``flag_kept_per_key`` must keep every row, so it finds each key's winner with a grouped
  ``min``/``max`` of a unique ordinal (partial aggregation absorbs hot keys) and matches the
  winners back on the ordinal itself, which is unique and spreads evenly whatever the keys.

Null keys form one group, as ``GROUP BY`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of a batch whose keys are sent to all tasks.
BROADCAST_KEYS = 300_000


def _pick(df: DataFrame, keys: Sequence[str], ordinal: str, keep: str) -> DataFrame:
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    chooser = F.min if keep == "first" else F.max
    return df.groupBy(*keys).agg(chooser(ordinal).alias(ordinal)).select(ordinal)


def keep_per_key(df: DataFrame, keys: Sequence[str], ordinal: str, keep: str = "first") -> DataFrame:
    """One row per key: the row with the lowest (``first``) or highest (``last``) ordinal.

    ``ordinal`` must be unique and non-null, e.g. a file line number.
    """
    order = F.col(ordinal).asc() if keep == "first" else F.col(ordinal).desc()
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def flag_kept_per_key(df: DataFrame, keys: Sequence[str], ordinal: str, flag: str = "is_kept",
                      keep: str = "first", where=None) -> DataFrame:
    """Every row of ``df`` with boolean ``flag``: whether it is its key's survivor.

    With ``where`` (a Column), only rows satisfying it compete and can be kept; the others get
    ``False``.
    """
    candidates = df if where is None else df.where(where)
    winners = _pick(candidates, keys, ordinal, keep).withColumn(flag, F.lit(True))
    flagged = df.join(winners, on=ordinal, how="left")
    return flagged.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def known_keys(df: DataFrame, key: str, seen: DataFrame) -> DataFrame:
    """Distinct values of ``key`` in ``df`` that also occur in ``seen``; null counts as a value.

    ``seen`` may be a history far larger than ``df``: while ``df`` has few rows, its keys are sent to
    it, so that only its key column is read and nothing of it is shuffled.
    """
    wanted = df.select(F.col(key).alias("_key")).distinct()
    if df.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    return seen.join(wanted, seen[key].eqNullSafe(wanted["_key"]), "left_semi").select(key).distinct()


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "key_rows") -> DataFrame:
    """Rows per key (null keys as one key); partial aggregation keeps hot keys cheap."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def keep_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs exactly once; every copy of a repeated key is dropped.

    Null keys compare equal to each other. The per-key counts are computed with a partial
    aggregate and joined back null-safely; a hot key meets a single count row, and adaptive
    execution splits its skewed partition.
    """
    singles = key_counts(df, keys, "_rows").where(F.col("_rows") == 1).drop("_rows")
    cond = [df[k].eqNullSafe(singles[k]) for k in keys]
    return df.join(singles, on=cond, how="left_semi")


def distinct_with_copies(df: DataFrame, columns: Sequence[str], name: str = "copies") -> DataFrame:
    """Distinct combinations of ``columns`` with the number of rows holding each.

    ``GROUP BY`` treats nulls as equal and, in Spark, NaN as equal to NaN.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))
