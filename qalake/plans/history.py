"""Posts over time: every delivered version, and the state at a past date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalake.operators.dedup import keep_survivor
from qalake.plans.changes import row_digest
from qalake.plans.curated import CURATED_CTES_SQL, SILVER, load_curated, new_lake
from qalake.sources.raw import RAW_SCHEMAS, read_export_with_year
from qalake.sources.storage import Lake

HISTORY = "posts_history"
POST_COLUMNS = [c for c, _ in RAW_SCHEMAS["posts"] if c != "src_file"]
# Event types of the post history, by what their text sets: first version, edit, rollback.
SETTERS = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}


def next_versions(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Versions of posts after rows of later file years arrived.

    ``current`` holds each post's last version so far (POST_COLUMNS, version, valid_from).
    Per post and year one row counts, chosen as in curation.  It starts a new version if it
    differs from the row before; the version before then ends in its year.  A post has one
    row per year at most here, so no post makes a large group.
    """
    arrived = keep_survivor(rows.select(*POST_COLUMNS, "year"), ["id", "year"]).withColumn(
        "version", F.lit(None).cast("int"))
    if current is not None:
        arrived = arrived.unionByName(current.select(*POST_COLUMNS, "version",
                                                     F.col("valid_from").alias("year")))
    by_year = Window.partitionBy("id").orderBy("year")
    digest, starts = row_digest(POST_COLUMNS), F.col("__digest") != F.col("__before")
    changed = (arrived.withColumn("__digest", digest)
               .withColumn("__before", F.lag("__digest").over(by_year))
               .filter(F.col("__before").isNull() | starts))
    known = F.coalesce(F.first("version").over(by_year), F.lit(1))
    return changed.select(
        *POST_COLUMNS, (known + F.row_number().over(by_year) - 1).cast("int").alias("version"),
        F.col("year").alias("valid_from"), F.lead("year").over(by_year).alias("valid_to"))


def add_versions(lake: Lake, rows: DataFrame) -> None:
    """Adds posts of later file years to the lake's version table.

    The table is split by the year in which versions end, with '' for the open ones, so only
    open versions are read and written again; closed ones are history.
    """
    table = lake.read(SILVER, HISTORY) if lake.exists(SILVER, HISTORY) else None
    current = None if table is None else table.filter("valid_to = ''")
    after = next_versions(current, rows).withColumn("valid_to", F.coalesce("valid_to", F.lit("")))
    years = {r[0] for r in rows.select("year").distinct().collect()}
    if table is not None:
        last = table.agg(F.max("valid_from")).first()[0]
        if last is not None and min(years, default=last) <= last and years:
            raise ValueError(f"rows of {min(years)} arrive after those of {last}")
    lake.replace_values(after, SILVER, HISTORY, "valid_to", years | {""})


def posts_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every delivered version of each post with the file years in which it held.

    The last year arrives after the table was built from the years before.
    """
    lake = new_lake(spark, raw_dir, "history")
    posts = read_export_with_year(spark, raw_dir, "posts")
    last = posts.agg(F.max("year")).first()[0]
    add_versions(lake, posts.filter(F.col("year") < last))
    add_versions(lake, posts.filter(F.col("year") == last))
    return lake.read(SILVER, HISTORY).select(
        *POST_COLUMNS, "version", "valid_from", F.nullif("valid_to", F.lit("")).alias("valid_to"))


def posts_as_of(history: DataFrame, before: str = "2021-01-01") -> DataFrame:
    """Title, body and tags of each post as curated post history had set them before a UTC day.

    A part has the text of the latest event that sets it (ties: highest id), be it NULL, and
    is NULL if none does.
    """
    kinds = [k for setters in SETTERS.values() for k in setters]
    start = F.unix_micros("creation_date") < F.unix_date(F.lit(before).cast("date")) * 86_400_000_000
    events = history.filter(start & F.col("post_history_type_id").isin(*kinds))

    def latest(part: str):
        event = F.struct("creation_date", "id", "text")
        return F.max(F.when(F.col("post_history_type_id").isin(*SETTERS[part]), event)).alias(part)

    found = events.groupBy("post_id").agg(*map(latest, SETTERS), F.count(F.lit(1)).alias("changes"),
                                          F.max("creation_date").alias("last_change"))
    return found.select("post_id", *[F.col(f"{p}.text").alias(p) for p in SETTERS], "changes",
                        "last_change")


def posts_as_of_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every post's title, body and tags at the end of 2020."""
    return posts_as_of(load_curated(spark, raw_dir, "posthistory"))


# --- the same results in SQL (DuckDB), used by the tests ---------------

_PLAIN = ", ".join(POST_COLUMNS)
_ORDER = ", ".join(f'"{c}" DESC NULLS LAST' for c in POST_COLUMNS if c != "id")
POSTS_VERSION_HISTORY_SQL = f"""
WITH r AS (SELECT {_PLAIN}, regexp_extract(src_file, '_(\\d+)/[^/]*$', 1) AS year FROM posts),
y AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id, year ORDER BY {_ORDER}) = 1),
b AS (SELECT *, struct_pack({", ".join(f"{c} := {c}" for c in POST_COLUMNS)}) AS whole FROM y),
c AS (SELECT *, lag(whole) OVER w AS earlier, row_number() OVER w AS n FROM b
      WINDOW w AS (PARTITION BY id ORDER BY year)),
s AS (SELECT * FROM c WHERE n = 1 OR whole IS DISTINCT FROM earlier)
SELECT {_PLAIN}, CAST(row_number() OVER w AS INTEGER) AS version, year AS valid_from,
       lead(year) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY id ORDER BY year)
"""

POSTS_AS_OF_DATE_SQL = CURATED_CTES_SQL + """
, e AS (SELECT *, CASE WHEN post_history_type_id IN (1, 4, 7) THEN 'title'
                       WHEN post_history_type_id IN (2, 5, 8) THEN 'body' ELSE 'tags' END AS part
        FROM c_posthistory
        WHERE post_history_type_id BETWEEN 1 AND 9
          AND creation_date < TIMESTAMPTZ '2021-01-01 00:00:00+00'),
l AS (SELECT * FROM e QUALIFY row_number() OVER (
        PARTITION BY post_id, part ORDER BY creation_date DESC, id DESC) = 1)
SELECT p.post_id, t.text AS title, b.text AS body, g.text AS tags, p.changes, p.last_change
FROM (SELECT post_id, count(*) AS changes, max(creation_date) AS last_change FROM e GROUP BY 1) p
LEFT JOIN l t ON t.post_id = p.post_id AND t.part = 'title'
LEFT JOIN l b ON b.post_id = p.post_id AND b.part = 'body'
LEFT JOIN l g ON g.post_id = p.post_id AND g.part = 'tags'
"""
