"""Defect injection: spoil a known share of a clean table to exercise cleaning jobs at scale.

Shares are decided per row from a seeded hash of the row's unique ordinal, so the output is the
same for the same seed, needs no global ordering and spreads over any number of tasks. Realised
shares approach the requested rates as the table grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, salt: int, ordinal: str) -> Column:
    """A deterministic value in [0, 1) from (seed, salt, ordinal)."""
    bits = F.xxhash64(F.lit(seed), F.lit(salt), F.col(ordinal)).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / F.lit(float(1 << 53))


def inject_defects(df: DataFrame, ordinal: str,
                   single_kinds: Sequence[Callable[[Column], dict[str, Column]]],
                   all_kinds: dict[str, Column], single_rate: float, all_rate: float,
                   dup_rate: float, seed: int, above: int | None = None) -> DataFrame:
    """Spoil rows and append exact copies.

    A ``single_rate`` share of rows gets one of ``single_kinds`` (kinds in equal shares; each
    maps a [0, 1) draw to ``{column: new value}``, so a kind may choose among columns), a
    disjoint ``all_rate`` share gets every change in ``all_kinds``, and copies of a
    ``dup_rate`` share of the resulting rows are appended with ``ordinal`` = largest ordinal +
    own ordinal, unique and above all others. ``above`` may name a known upper bound of the
    ordinal (for instance from the raw table) to save a pass over ``df``.
    """
    u = uniform(seed, 1, ordinal)
    pick = uniform(seed, 3, ordinal)
    single = u < single_rate
    every = (u >= single_rate) & (u < single_rate + all_rate)
    kind = F.floor(u / F.lit(single_rate) * len(single_kinds))
    changes: dict[str, Column] = {name: F.when(every, value) for name, value in all_kinds.items()}
    for i, spoil in enumerate(single_kinds):
        for name, value in spoil(pick).items():
            previous = changes.get(name, F.lit(None))
            changes[name] = F.when(single & (kind == i) & value.isNotNull(), value).otherwise(previous)
    spoiled = df.withColumns({name: F.coalesce(change, F.col(name))
                              for name, change in changes.items()})
    top = above if above is not None else (df.agg(F.max(ordinal)).first()[0] or 0)
    copies = (spoiled.where(uniform(seed, 2, ordinal) < dup_rate)
              .withColumn(ordinal, F.col(ordinal) + F.lit(top)))
    return spoiled.unionByName(copies)
