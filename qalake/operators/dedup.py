"""Keeping one row per key.

The survivor of a key is chosen with an aggregate, not a window: ``max`` over a
struct of the ordering columns.  Struct comparison is lexicographic with NULL
lowest, which is exactly "each column descending, NULLs last".  Being an
aggregate it runs partially on the map side, so repeated copies of one key
collapse before the shuffle; a key holding a third of all rows costs one row
per map task instead of one giant sort group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SURVIVOR = "__survivor"
_KEY = "__key"
# Repeated keys sent to every executor at most, with the head of one row each; more are joined.
MAX_BROADCAST_KEYS = 1_000_000


def keep_survivor(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
                  ) -> DataFrame:
    """One row per ``keys``: the row that sorts first on ``order``, each descending, NULLs last.

    ``order`` defaults to every non-key column in table order; rows equal on all
    of them are exact repeats and collapse.  All NULL keys form one group.
    Columns keep the input's order.
    """
    keys = list(keys)
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias(_SURVIVOR))
    return agg.select(*[F.col(k) if k in keys else F.col(f"{_SURVIVOR}.`{k}`").alias(k)
                        for k in df.columns])


def keep_survivor_of_wide_rows(df: DataFrame, key: str, order: Sequence[str],
                               wide: Sequence[str]) -> DataFrame:
    """The same rows as :func:`keep_survivor`, without shuffling the rows of unique keys.

    ``wide`` names columns with long values.  A first pass reads only the key and the ordering
    columns before the first wide one, and finds the keys that occur again with the best such
    head of each.  The second pass keeps rows whose key is unique where they are, drops
    rows that lose by their head, and compares whole rows only where that leaves a tie.
    """
    head = []
    for c in order:
        if c in wide:
            break
        head.append(c)
    if not head:
        return keep_survivor(df, [key], order)
    best = F.struct(*[F.col(f"`{c}`") for c in head])
    repeated = (df.groupBy(F.col(f"`{key}`").alias(_KEY))
                .agg(F.count(F.lit(1)).alias("n"), F.max(best).alias(_SURVIVOR))
                .filter("n > 1").drop("n").checkpoint())
    if repeated.count() <= MAX_BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    same_key = F.col(f"`{key}`").eqNullSafe(F.col(_KEY))
    alone = df.join(repeated, same_key, "left_anti")
    tied = df.join(repeated, same_key & best.eqNullSafe(F.col(_SURVIVOR)), "left_semi")
    return alone.unionByName(keep_survivor(tied, [key], order))


def drop_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key; the fast option when any survivor will do."""
    return df.dropDuplicates(list(keys))
