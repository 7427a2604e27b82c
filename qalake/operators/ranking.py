"""Ranking, top-k and exact medians.

Top-k per group filters ``row_number() <= k``; Spark plans that as a group
limit applied before the shuffle as well as after it, so a hot group sends at
most ``k`` rows per map task across the network.  A global top-k is a bounded
take-ordered, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``.

    ``order`` must end in a unique tie-breaker for the ranks to be deterministic.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    The limit runs as a take-ordered on every partition; only the ``k`` winners
    reach the single task that numbers them.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def exact_median(df: DataFrame, groups: Sequence[str], value: str, tiebreak: str,
                 out: str = "median", accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two.

    No group is ranked whole when it is large.  A first aggregate gives each
    group's size and, from quantile summaries, two values bracketing the middle
    within a rank window of a few ``n / accuracy`` rows.  Rows below the bracket
    are only counted; rows inside it are ranked, and their rank plus the count
    below is their position in the group.  Groups of at most ``accuracy`` rows
    are ranked whole, as their brackets would be no narrower.
    """
    margin = 3.0 / accuracy
    stats = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)],
                            accuracy).alias("__b"))
    small = F.col("__n") <= accuracy
    bounded = stats.select(*groups, "__n",
                           F.when(small, F.lit(None)).otherwise(F.col("__b")[0]).alias("__lo"),
                           F.when(small, F.lit(None)).otherwise(F.col("__b")[1]).alias("__hi"))
    rows = df.select(*groups, value, tiebreak).join(bounded, list(groups))
    below_lo = F.col("__lo").isNotNull() & (F.col(value) < F.col("__lo"))
    inside = (F.col("__lo").isNull()
              | ((F.col(value) >= F.col("__lo")) & (F.col(value) <= F.col("__hi"))))
    below = rows.groupBy(*groups).agg(F.count_if(below_lo).alias("__below"))
    w = Window.partitionBy(*groups).orderBy(F.asc(value), F.asc(tiebreak))
    ranked = (rows.filter(inside).join(below, list(groups))
              .withColumn("__pos", F.col("__below") + F.row_number().over(w)))
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor((F.col("__n") + 2) / 2)
    middle = ranked.filter((F.col("__pos") == k1) | (F.col("__pos") == k2))
    return middle.groupBy(*groups).agg(F.avg(value).alias(out))
