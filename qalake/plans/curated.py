"""The curated layer: one row per id for each raw table.

Curation keeps, per id, the row with the greatest file year (as text, '' lowest),
breaking ties by the remaining columns in table order, each descending with
NULLs last; exact repeats collapse.  Curated tables are written with a load
stamp on creation and upserted by id afterwards, so rows already curated and
absent from a later input are kept.

Analytics read curated tables through :func:`load_curated`, which curates a
table when its raw files change and otherwise reads the stored table, so a
query touching three columns of posts reads three columns rather than
re-deduplicating whole rows with their bodies.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.operators.dedup import keep_survivor, keep_survivor_of_wide_rows
from qalake.operators.merge import STAMP, upsert, with_new_columns
from qalake.sources.raw import (
    RAW_SCHEMAS,
    YEARLY_TABLES,
    export_path,
    light_years,
    read_export,
    read_export_with_year,
    read_upload_votes,
)
from qalake.sources.storage import (
    Lake,
    file_signatures,
    lake_root_for,
    shared_scratch,
)

SILVER = "silver"
# Columns of long texts, which are best left where they are.
WIDE_COLUMNS = ("body", "text", "about_me")
# Inputs of upserts, written once and never listed as tables.
BATCHES = "batches"


def curate(df: DataFrame, key: str = "id") -> DataFrame:
    """One survivor row per ``key``: greatest ``year`` first when present, then the
    other columns in table order, each descending with NULLs last."""
    rest = [c for c in df.columns if c not in (key, "year")]
    order = (["year"] if "year" in df.columns else []) + rest
    wide = [c for c in WIDE_COLUMNS if c in df.columns]
    if not wide:
        return keep_survivor(df, [key], order)
    shared_scratch(df.sparkSession)
    return keep_survivor_of_wide_rows(df, key, order, wide)


def raw_for_curation(spark: SparkSession, raw_dir: str, table: str,
                     variant: str = "full") -> DataFrame:
    """Rows that feed one curated table, before deduplication.

    Yearly tables gain ``year`` from their file path and lose ``src_file``.
    The light variant keeps posts of 2020 and 2021 only, and its votes are the
    2021 loader votes plus the hand-placed 2020 copy under the loader's names.
    """
    if table in YEARLY_TABLES:
        df = read_export_with_year(spark, raw_dir, table)
    else:
        df = read_export(spark, raw_dir, table)
    if variant == "light":
        if table == "posts":
            df = light_years(df)
        elif table == "votes":
            df = df.filter(F.col("year") == "2021").unionByName(read_upload_votes(spark, raw_dir))
        else:
            raise ValueError(f"the light variant curates posts and votes, not {table}")
    return df


def curated_in_flight(spark: SparkSession, raw_dir: str, table: str,
                      variant: str = "full") -> DataFrame:
    """A curated table computed straight from the raw export, without writing."""
    return curate(raw_for_curation(spark, raw_dir, table, variant))


def write_curated(lake: Lake, name: str, curated: DataFrame, key: str = "id",
                  source: str | None = None) -> str:
    """Creates the curated table with a load stamp, or upserts into it by ``key``.

    The stamp is written only at creation: updated rows keep theirs and rows inserted later
    carry NULL.  Columns that the table lacks are added, NULL in rows without them; columns
    that the input lacks keep their values.  Tables with a file year are split by it, and an
    upsert writes only the years that had or now have rows of the input.  ``source`` names
    the files behind the input (see :func:`holds_current_files`).  Returns the new version.
    """
    by, info = ("year" if "year" in curated.columns else None), {"source": source}
    if not lake.exists(SILVER, name):
        return lake.write(curated.withColumn(STAMP, F.current_timestamp()), SILVER, name, by, info)
    target = with_new_columns(lake.read(SILVER, name), curated)
    if by is None:
        return lake.write(upsert(target, curated, [key]), SILVER, name, info=info)
    batch = lake.spark.read.schema(curated.schema).parquet(
        lake.write_version(curated, BATCHES, name))
    touched = (target.join(batch.select(key), key, "left_semi").select(by)
               .union(batch.select(by)).distinct())
    years = {row[0] for row in touched.collect()}
    after = upsert(target.filter(F.col(by).isin(*years)), batch, [key])
    return lake.replace_values(after, SILVER, name, by, years, info)


def curated_lake(spark: SparkSession, raw_dir: str, variant: str = "full") -> Lake:
    """The lake of an export, in the namespace of one variant."""
    return Lake(spark, lake_root_for(spark, raw_dir), variant)


def new_lake(spark: SparkSession, raw_dir: str, name: str, variant: str = "full") -> Lake:
    """A lake of its own beside the export's, for jobs that start from nothing."""
    return Lake(spark, f"{lake_root_for(spark, raw_dir)}/{name}-{uuid.uuid4().hex[:8]}", variant)


def raw_signature(spark: SparkSession, raw_dir: str, table: str, variant: str = "full"
                  ) -> str:
    """Fingerprint of the raw files one curated table is built from."""
    sources = [table] + (["votes_upload"] if (variant, table) == ("light", "votes") else [])
    h = hashlib.sha1()
    for t in sources:
        for sig in file_signatures(spark, export_path(raw_dir, t)):
            h.update(f"{t}|{sig}".encode("utf-8"))
    return h.hexdigest()[:16]


def holds_current_files(lake: Lake, table: str, signature: str) -> bool:
    """Whether the last upsert into a curated table came from the files of ``signature``."""
    return lake.commit_info(SILVER, table).get("source") == signature


def load_curated(spark: SparkSession, raw_dir: str, table: str,
                 variant: str = "full") -> DataFrame:
    """The curated table of an export, kept current with the raw files.

    A curated table records the fingerprint of the raw files it last absorbed;
    when the files at the export path change, they are curated and upserted
    before the table is read, so analytics never see a stale table.  The stamp
    column is left out; analytics never depend on load time.
    """
    lake = ensure_curated(spark, raw_dir, table, variant)
    return lake.read(SILVER, table).drop(STAMP)


def ensure_curated(spark: SparkSession, raw_dir: str, table: str, variant: str = "full"
                   ) -> Lake:
    """Curates (creates or upserts) a table unless it already holds the current raw files."""
    lake = curated_lake(spark, raw_dir, variant)
    sig = raw_signature(spark, raw_dir, table, variant)
    if not holds_current_files(lake, table, sig):
        write_curated(lake, table, curated_in_flight(spark, raw_dir, table, variant), source=sig)
    return lake


# --- jobs: curate one table of the export into the lake ------------------

def silver_table_job(spark: SparkSession, raw_dir: str, table: str,
                     variant: str = "full") -> DataFrame:
    """Curates one raw table into the lake and returns the curated table.

    Files already absorbed are not upserted again: that upsert would change
    nothing, and skipping it keeps reruns from writing another full version.
    """
    lake = ensure_curated(spark, raw_dir, table, variant)
    return lake.read(SILVER, table)


def silver_posts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated posts: one row per post id with its file year and load stamp."""
    return silver_table_job(spark, raw_dir, "posts")


def silver_votes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated votes of all yearly files."""
    return silver_table_job(spark, raw_dir, "votes")


def silver_votes_light(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Light-variant votes: 2021 loader votes plus the hand-placed 2020 copy."""
    return silver_table_job(spark, raw_dir, "votes", variant="light")


def silver_comments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated comments of all yearly files."""
    return silver_table_job(spark, raw_dir, "comments")


def silver_posthistory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated post history of all yearly files; long texts kept whole."""
    return silver_table_job(spark, raw_dir, "posthistory")


def silver_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated users; reputation stays raw bytes."""
    return silver_table_job(spark, raw_dir, "users")


def silver_badges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated badge awards."""
    return silver_table_job(spark, raw_dir, "badges")


def silver_postlinks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated post links."""
    return silver_table_job(spark, raw_dir, "postlinks")


def silver_upsert_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curates posts of years before 2021, then upserts the 2021 posts onto them.

    Shows the incremental path: the later year's rows update the ids they share
    with the table (a NULL overwriting a value, the stamp kept), add new ids
    with a NULL stamp, and leave every other row as it was.  The table is
    replaced through a new version, so readers never see a half-written one.
    """
    lake = new_lake(spark, raw_dir, "upsert-batch")
    raw = read_export_with_year(spark, raw_dir, "posts")
    write_curated(lake, "posts", curate(raw.filter(F.col("year") < "2021")))
    write_curated(lake, "posts", curate(raw.filter(F.col("year") == "2021")))
    return lake.read(SILVER, "posts")


# --- the curated selection in SQL (DuckDB), used by the tests ----------

def _curated_select(table: str, source: str | None = None, where: str = "") -> str:
    cols = [n for n, _ in RAW_SCHEMAS[table] if n != "src_file"]
    yearly = any(n == "src_file" for n, _ in RAW_SCHEMAS[table])
    src = source or table
    year = r"regexp_extract(src_file, '_(\d+)/[^/]*$', 1)"
    inner = (f"SELECT {', '.join(cols)}, {year} AS year FROM {src}" if yearly
             else f"SELECT {', '.join(cols)} FROM {src}")
    order = (["year"] if yearly else []) + [c for c in cols if c != "id"]
    order_sql = ", ".join(f'"{c}" DESC NULLS LAST' for c in order)
    out = cols + (["year"] if yearly else [])
    return (f"SELECT {', '.join(out)} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY id ORDER BY {order_sql}) AS rn__ FROM ({inner}) r {where}) "
            f"q WHERE rn__ = 1")


CURATED_POSTS_SQL = _curated_select("posts")
CURATED_VOTES_SQL = _curated_select("votes")
CURATED_COMMENTS_SQL = _curated_select("comments")
CURATED_POSTHISTORY_SQL = _curated_select("posthistory")
CURATED_USERS_SQL = _curated_select("users")
CURATED_BADGES_SQL = _curated_select("badges")
CURATED_POSTLINKS_SQL = _curated_select("postlinks")
LIGHT_CURATED_POSTS_SQL = _curated_select("posts", where="WHERE year IN ('2020', '2021')")
LIGHT_CURATED_VOTES_SQL = _curated_select(
    "votes",
    source=("(SELECT id, post_id, vote_type_id, creation_date, user_id, bounty_amount, src_file "
            "FROM votes WHERE regexp_extract(src_file, '_(\\d+)/[^/]*$', 1) = '2021' "
            "UNION ALL SELECT id, postid, votetypeid, creationdate, userid, bountyamount, "
            "src_file FROM votes_upload) v"),
)

# Views every reference query can start from: the curated tables of both variants.
CURATED_CTES_SQL = (
    f"WITH c_posts AS ({CURATED_POSTS_SQL}), c_votes AS ({CURATED_VOTES_SQL}), "
    f"c_comments AS ({CURATED_COMMENTS_SQL}), c_posthistory AS ({CURATED_POSTHISTORY_SQL}), "
    f"c_users AS ({CURATED_USERS_SQL}), c_badges AS ({CURATED_BADGES_SQL}), "
    f"c_postlinks AS ({CURATED_POSTLINKS_SQL}), l_posts AS ({LIGHT_CURATED_POSTS_SQL}), "
    f"l_votes AS ({LIGHT_CURATED_VOTES_SQL}) "
)
