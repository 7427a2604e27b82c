"""Readers for the raw export and its documented schemas.

The raw export is one Parquet dataset per table, ``<raw_dir>/<table>.parquet``.
Rows of the yearly tables carry ``src_file``, the path of the file they arrived
in; the year a row belongs to is named by that file's directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.columns import dataset_from_path, source_file, year_from_path

YEARLY_TABLES = ("posts", "votes", "comments", "posthistory")
WHOLE_TABLES = ("users", "badges", "postlinks")
FULL_TABLES = YEARLY_TABLES + WHOLE_TABLES
RAW_TABLES = ("posts", "votes", "votes_upload", "comments", "posthistory", "users",
              "badges", "postlinks")

# Documented column names and Spark types of the eight raw tables, in table order.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "posts": [
        ("id", "bigint"), ("post_type_id", "int"), ("accepted_answer_id", "bigint"),
        ("parent_id", "bigint"), ("creation_date", "timestamp"), ("score", "int"),
        ("view_count", "int"), ("body", "string"), ("owner_user_id", "bigint"),
        ("owner_display_name", "string"), ("last_editor_user_id", "bigint"),
        ("last_edit_date", "timestamp"), ("last_activity_date", "timestamp"),
        ("title", "string"), ("tags", "string"), ("answer_count", "int"),
        ("comment_count", "int"), ("favorite_count", "int"), ("closed_date", "timestamp"),
        ("content_license", "string"), ("src_file", "string"),
    ],
    "votes": [
        ("id", "bigint"), ("post_id", "bigint"), ("vote_type_id", "int"),
        ("creation_date", "timestamp"), ("user_id", "bigint"), ("bounty_amount", "int"),
        ("src_file", "string"),
    ],
    "votes_upload": [
        ("id", "bigint"), ("postid", "bigint"), ("votetypeid", "int"),
        ("creationdate", "timestamp"), ("userid", "bigint"), ("bountyamount", "int"),
        ("src_file", "string"),
    ],
    "comments": [
        ("id", "bigint"), ("post_id", "bigint"), ("score", "int"), ("text", "string"),
        ("creation_date", "timestamp"), ("user_id", "bigint"),
        ("user_display_name", "string"), ("src_file", "string"),
    ],
    "posthistory": [
        ("id", "bigint"), ("post_history_type_id", "int"), ("post_id", "bigint"),
        ("revision_guid", "string"), ("creation_date", "timestamp"), ("user_id", "bigint"),
        ("user_display_name", "string"), ("comment", "string"), ("text", "string"),
        ("content_license", "string"), ("src_file", "string"),
    ],
    "users": [
        ("id", "bigint"), ("account_id", "bigint"), ("reputation", "binary"),
        ("creation_date", "timestamp"), ("display_name", "string"),
        ("last_access_date", "timestamp"), ("website_url", "string"), ("location", "string"),
        ("about_me", "string"), ("views", "int"), ("up_votes", "int"), ("down_votes", "int"),
    ],
    "badges": [
        ("id", "bigint"), ("user_id", "bigint"), ("name", "string"), ("date", "timestamp"),
        ("class", "int"), ("tag_based", "boolean"),
    ],
    "postlinks": [
        ("id", "bigint"), ("creation_date", "timestamp"), ("post_id", "bigint"),
        ("related_post_id", "bigint"), ("link_type_id", "int"),
    ],
}

# Spelling of the hand-placed votes copy, mapped to the loader's spelling.
UPLOAD_VOTE_NAMES = {
    "postid": "post_id",
    "votetypeid": "vote_type_id",
    "creationdate": "creation_date",
    "userid": "user_id",
    "bountyamount": "bounty_amount",
}


def schema_ddl(table: str, without: tuple[str, ...] = ()) -> str:
    """DDL string of a raw table's documented schema, for readers that must not infer."""
    return ", ".join(f"`{n}` {t}" for n, t in RAW_SCHEMAS[table] if n not in without)


def export_path(raw_dir: str, table: str) -> str:
    """Path of one table in an export folder."""
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One raw table of the export, as delivered."""
    return spark.read.parquet(export_path(raw_dir, table))


def with_file_year(df: DataFrame, path_col: str = "src_file") -> DataFrame:
    """Adds ``year`` (text) taken from the directory of each row's source file."""
    return df.withColumn("year", year_from_path(path_col))


def with_dataset(df: DataFrame, path_col: str = "src_file") -> DataFrame:
    """Adds ``dataset``, the name of the directory holding each row's source file."""
    return df.withColumn("dataset", dataset_from_path(path_col))


def normalize_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Renames columns to one spelling; refuses renames that would collide."""
    current = list(df.columns)
    target = [renames.get(c, c) for c in current]
    if len(set(target)) != len(target):
        raise ValueError(f"normalizing {current} gives repeated names {target}")
    return df.toDF(*target)


def read_export_with_year(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Yearly table with ``year`` from its source path; ``src_file`` is dropped."""
    return with_file_year(read_export(spark, raw_dir, table)).drop("src_file")


def read_upload_votes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The hand-placed votes copy under the loader's column names, with its year."""
    df = normalize_columns(read_export(spark, raw_dir, "votes_upload"), UPLOAD_VOTE_NAMES)
    return with_file_year(df).drop("src_file")


def read_landed(spark: SparkSession, paths: list[str], table: str | None = None) -> DataFrame:
    """Landed raw datasets with ``year`` recovered from each file's directory name.

    When ``table`` is given the documented schema is declared, so datasets
    that differ in physical types are read alike.
    """
    reader = spark.read
    if table is not None:
        reader = reader.schema(schema_ddl(table, without=("src_file",)))
    df = reader.parquet(*paths)
    return df.withColumn("year", year_from_path(source_file()))


def light_years(df: DataFrame) -> DataFrame:
    """Rows of the light variant's years, 2020 and 2021."""
    return df.filter(F.col("year").isin("2020", "2021"))
