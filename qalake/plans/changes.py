"""Adding deliveries to an existing lakehouse, and what they change.

A run may land and curate single years (see :func:`qalake.plans.layers.run_lakehouse`).  As
old versions of tables stay readable, a run's effect is found afterwards by comparing each
table with the version from before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.operators.merge import STAMP, upsert
from qalake.plans.curated import SILVER, curate, new_lake, write_curated
from qalake.plans.gold import GOLD, RESULTS
from qalake.plans.layers import full_metrics, run_concurrently, run_lakehouse
from qalake.sources.raw import FULL_TABLES, RAW_SCHEMAS, read_export_with_year
from qalake.sources.storage import Lake, shared_scratch

METRIC_KEYS = {"post_counts_by_user": ["id"], "vote_stats_per_post": ["post_id"],
               "top_tags": ["tag"], "user_engagement": ["id"],
               "badges_summary": ["user_id", "name"]}
KEYS = {(SILVER, t): ["id"] for t in FULL_TABLES} | {(GOLD, t): k for t, k in METRIC_KEYS.items()}


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values; NULL differs from every text, and equal rows from no equal row."""
    texts = [F.hex(F.col(f"`{c}`").cast("binary")) if c == "reputation" else
             F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.to_json(F.array(*texts), {"ignoreNullFields": "false"}), 256)


def compare_versions(lake: Lake, layer: str, table: str, keys: Sequence[str],
                     before: str | None, after: str) -> tuple[int, int, int, int, int]:
    """Rows of a table before and after, keys added, keys whose row changed, keys removed.

    Keys meet with digests of their rows only, so texts are not shuffled.  Values of the
    split column whose files are the same in both versions are counted, not compared.
    """
    new = lake.read(layer, table, after)
    if before is None:
        rows = new.count()
        return 0, rows, rows, 0, 0
    old = lake.read(layer, table, before)
    was, now = (lake.commit_info(layer, table, v) for v in (before, after))
    total = [old.count(), new.count()]
    if "values" in now:
        same = [v for v, w in now["values"].items() if was["values"].get(v) == w]
        old, new = (df.filter(~F.col(now["by"]).isin(*same)) for df in (old, new))
    columns = [c for c in new.columns if c != STAMP and c in old.columns]

    def digests(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*keys).alias("key"), row_digest(columns).alias(name))

    both = digests(old, "old").join(digests(new, "new"), "key", "full_outer")
    counts = both.agg(F.count_if(F.col("old").isNull()), F.count_if(F.col("old") != F.col("new")),
                      F.count_if(F.col("new").isNull())).first()
    return (*total, *map(int, counts))


def compare_tables(lake: Lake, before: dict[tuple[str, str], str | None]) -> list[tuple]:
    """Layer, name and :func:`compare_versions` of every curated and metric table."""

    def row(layer: str, table: str) -> tuple:
        return layer, table, *compare_versions(lake, layer, table, KEYS[layer, table],
                                               before[layer, table],
                                               lake.current_version(layer, table))

    return run_concurrently([lambda k=k: row(*k) for k in KEYS])


def add_years(lake: Lake, raw_dir: str, years: Sequence[str]) -> DataFrame:
    """Runs the full variant for some file years on a lake; rows added and changed per table."""
    before = {k: lake.current_version(*k) for k in KEYS}
    run_lakehouse(lake.spark, raw_dir, "full", lake, years=years)
    rows = [row[:6] for row in compare_tables(lake, before)]
    return lake.spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, "
                                            "rows_after bigint, added bigint, changed bigint")


def lakehouse_add_year(spark: SparkSession, raw_dir: str, first: Sequence[str] = ("2019", "2020"),
                       later: Sequence[str] = ("2021",)) -> DataFrame:
    """Builds a new lake from the first years, adds the later ones and reports the difference."""
    lake = new_lake(spark, raw_dir, "years")
    run_lakehouse(spark, raw_dir, "full", lake, years=first)
    return add_years(lake, raw_dir, later)


def deleted_posts(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Ids of posts whose last deletion was not undone, and of the answers to them."""
    last = F.max_by("post_history_type_id", F.struct("creation_date", "id")).alias("last")
    gone = (history.filter(F.col("post_history_type_id").isin(12, 13)).groupBy("post_id").agg(last)
            .filter("last = 12").select(F.col("post_id").alias("gone")))
    answers = posts.filter("post_type_id = 2").join(gone, F.col("parent_id") == F.col("gone"),
                                                    "left_semi")
    return gone.union(answers.select("id")).distinct()


def remove_rows(lake: Lake, table: str, gone: DataFrame, columns: Sequence[str]) -> bool:
    """Removes rows of a curated table that name one of the ids ``gone``; whether there were any.

    Only the years that hold such rows are written again.
    """
    rows, info = lake.read(SILVER, table), lake.commit_info(SILVER, table)
    source = {"source": info.get("source")}

    def left(df: DataFrame) -> DataFrame:
        for c in columns:
            df = df.join(gone, F.col(c) == F.col("gone"), "left_anti")
        return df

    named = reduce(DataFrame.union, [
        rows.join(gone, F.col(c) == F.col("gone"), "left_semi").select(info.get("by", c))
        for c in columns])
    if "by" not in info:
        found = not named.isEmpty()
        if found:
            lake.write(left(rows), SILVER, table, info=source)
        return found
    years = {r[0] for r in named.distinct().collect()}
    if years:
        lake.replace_values(left(rows.filter(F.col(info["by"]).isin(*years))), SILVER, table,
                            info["by"], years, source)
    return bool(years)


def remove_deleted_posts(lake: Lake) -> None:
    """Takes deleted posts, and what hangs on them, out of the curated and metric tables.

    Comments, votes and links of deleted posts go with them.  Metric tables are brought in line
    with the curated rows that stay: their values are computed anew and keys without any go.
    """
    gone = deleted_posts(lake.read(SILVER, "posts"), lake.read(SILVER, "posthistory"))
    shared_scratch(lake.spark)
    gone = gone.checkpoint()
    changed = [remove_rows(lake, *t) for t in (
        ("comments", gone, ["post_id"]), ("votes", gone, ["post_id"]),
        ("postlinks", gone, ["post_id", "related_post_id"]), ("posts", gone, ["id"]))]
    if not any(changed):
        return
    curated = {t: lake.read(SILVER, t).drop(STAMP) for t in FULL_TABLES}
    for name, result, keys, _, null_safe in full_metrics(curated):
        fresh = lake.spark.read.parquet(lake.write_version(result, RESULTS, name))
        kept = lake.read(GOLD, name).join(fresh.select(*keys), keys, "left_semi")
        lake.write(upsert(kept, fresh, keys, null_safe=null_safe), GOLD, name)


def lakehouse_remove_deleted(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs the full variant on a new lake, removes deleted posts and reports what went."""
    lake = new_lake(spark, raw_dir, "removal")
    run_lakehouse(spark, raw_dir, "full", lake)
    before = {k: lake.current_version(*k) for k in KEYS}
    remove_deleted_posts(lake)
    rows = [(*row[:4], row[6]) for row in compare_tables(lake, before)]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, "
                                       "rows_after bigint, removed bigint")


def lakehouse_changed_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curates posts of two deliveries with unlike columns into one table.

    Files before 2021 come without content_license, later ones with it but without
    favorite_count.  The table takes in the new column and keeps the old one's values.
    """
    lake = new_lake(spark, raw_dir, "columns")
    posts = read_export_with_year(spark, raw_dir, "posts")
    write_curated(lake, "posts", curate(posts.filter("year < '2021'").drop("content_license")))
    write_curated(lake, "posts", curate(posts.filter("year >= '2021'").drop("favorite_count")))
    columns = [c for c, _ in RAW_SCHEMAS["posts"] if c != "src_file"]
    return lake.read(SILVER, "posts").select(*columns, "year")
