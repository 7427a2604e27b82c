"""Load reports and checks on raw and curated tables.

These size and police curation: which columns arrive empty, how many ids repeat
or conflict, which rows land in a year other than their own, which references
point nowhere, and which raw posts are unfit to curate.  Each report is one
aggregation pass per table; none needs a join of a table with itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.columns import distinct_tag_tokens, utc_year, year_from_path
from qalake.operators.dedup import keep_survivor
from qalake.plans import gold
from qalake.plans.curated import (
    CURATED_CTES_SQL,
    curate,
    curated_lake,
    load_curated,
    write_curated,
)
from qalake.sources.raw import (
    FULL_TABLES,
    RAW_SCHEMAS,
    RAW_TABLES,
    YEARLY_TABLES,
    read_export,
    with_file_year,
)

QUARANTINE = "quarantine"


class SchemaMismatch(RuntimeError):
    """A raw table does not have the documented columns and types."""


# --- schema check --------------------------------------------------------

def schema_report(spark: SparkSession, found: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Compares found column names and types with the documented raw schemas."""
    rows = []
    for table, expected_cols in RAW_SCHEMAS.items():
        expected = dict(expected_cols)
        got = dict(found.get(table, []))
        names = [n for n, _ in expected_cols] + [n for n in got if n not in expected]
        for name in names:
            e, f = expected.get(name), got.get(name)
            status = ("ok" if e == f else "missing" if f is None else "extra" if e is None
                      else "type_mismatch")
            rows.append((table, name, e, f, status))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, "
              "found_type string, status string")


def found_schemas(spark: SparkSession, raw_dir: str,
                  tables: tuple[str, ...] = RAW_TABLES) -> dict[str, list[tuple[str, str]]]:
    """Column names and Spark types of each raw table, read from the file footers."""
    return {t: read_export(spark, raw_dir, t).dtypes for t in tables}


def raw_schema_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw table and column: expected and found type, and whether they agree."""
    return schema_report(spark, found_schemas(spark, raw_dir))


def check_raw_schemas(spark: SparkSession, raw_dir: str,
                      tables: tuple[str, ...] = RAW_TABLES) -> None:
    """Raises before any curation when a raw table's schema is not the documented one."""
    found = found_schemas(spark, raw_dir, tables)
    bad = []
    for table in tables:
        expected = RAW_SCHEMAS[table]
        if dict(found[table]) != dict(expected):
            exp, got = dict(expected), dict(found[table])
            diff = sorted(set(exp.items()) ^ set(got.items()))
            bad.append(f"{table}: {diff}")
    if bad:
        raise SchemaMismatch("raw schema check failed: " + "; ".join(bad))


# --- profiles ------------------------------------------------------------

def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows and NULLs per column of one table, from a single aggregation pass."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                   for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    return one.select(F.lit(table).alias("table_name"), "rows",
                      F.explode(pairs).alias("p")).select(
        "table_name", F.col("p.column_name").alias("column_name"), "rows",
        F.col("p.nulls").alias("nulls"))


def column_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and NULLs of every column of every raw table."""
    parts = [null_profile(read_export(spark, raw_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, table: str, key: str = "id",
                   ignore: tuple[str, ...] = ("src_file",)) -> DataFrame:
    """Repeated ids, exact repeated rows and conflicting ids of one table.

    A chain of aggregations: whole rows (NULLs equal), then rows without the
    ignored columns, then ids.  Each step aggregates partially before its
    shuffle, so many copies of one row cost one row per task.
    """
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    kept = [c for c in df.columns if c not in ignore]
    variants = full.groupBy(*kept).agg(F.sum("__n").alias("__n"),
                                       F.count(F.lit(1)).alias("__rows"))
    ids = variants.groupBy(key).agg(F.sum("__n").alias("n"), F.sum("__rows").alias("d"),
                                    F.count(F.lit(1)).alias("v"))
    return ids.agg(F.lit(table).alias("table_name"),
                   F.sum("n").cast("bigint").alias("rows"),
                   F.count(F.lit(1)).alias("distinct_ids"),
                   F.count_if(F.col("n") > 1).alias("repeated_ids"),
                   (F.sum("n") - F.sum("d")).cast("bigint").alias("exact_repeats"),
                   F.count_if(F.col("v") > 1).alias("conflicting_ids"))


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated ids, exact repeats and conflicting ids of every raw table."""
    parts = [duplicate_keys(read_export(spark, raw_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def late_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows per file year, rows created in another year, and undated rows."""
    year = year_from_path("src_file")
    dated = F.col("creation_date").isNotNull()
    late = dated & ((year == "") | (utc_year("creation_date") != year.try_cast("int")))
    return (df.groupBy(F.lit(table).alias("table_name"), year.alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.count_if(~dated).alias("undated")))


def late_rows_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per yearly table and file year: rows, rows created in another year, undated rows."""
    parts = [late_rows(read_export(spark, raw_dir, t), t) for t in YEARLY_TABLES]
    return reduce(DataFrame.unionByName, parts)


# --- references ------------------------------------------------------------

POST_REFERENCES = (("posts", "accepted_answer_id"), ("posts", "parent_id"),
                   ("votes", "post_id"), ("comments", "post_id"), ("posthistory", "post_id"),
                   ("postlinks", "post_id"), ("postlinks", "related_post_id"))
USER_REFERENCES = (("posts", "owner_user_id"), ("votes", "user_id"), ("comments", "user_id"),
                   ("badges", "user_id"), ("posthistory", "user_id"))


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per referencing column: non-NULL references and those naming no existing row.

    References are first counted per distinct value, so a post named by a
    tenth of all votes meets the id table as one row.
    """
    def refs(pairs):
        parts = [tables[t].filter(F.col(c).isNotNull())
                 .select(F.lit(f"{t}.{c}").alias("reference"), F.col(c).alias("value"))
                 for t, c in pairs]
        return (reduce(DataFrame.unionByName, parts)
                .groupBy("reference", "value").agg(F.count(F.lit(1)).alias("n")))

    def check(pairs, target):
        ids = tables[target].select(F.col("id").alias("value")).distinct().withColumn(
            "found", F.lit(True))
        return refs(pairs).join(ids, "value", "left")

    both = check(POST_REFERENCES, "posts").unionByName(check(USER_REFERENCES, "users"))
    counts = both.groupBy("reference").agg(
        F.sum("n").alias("refs"), F.sum(F.when(F.col("found").isNull(), F.col("n"))).alias("lost"))
    names = both.sparkSession.createDataFrame(
        [(f"{t}.{c}",) for t, c in POST_REFERENCES + USER_REFERENCES], "reference string")
    return names.join(counts, "reference", "left").select(
        "reference", F.coalesce("refs", F.lit(0)).cast("bigint").alias("refs"),
        F.coalesce("lost", F.lit(0)).cast("bigint").alias("orphans"))


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """References from curated tables to posts or users that do not exist."""
    names = ("posts", "votes", "comments", "posthistory", "postlinks", "badges", "users")
    return orphan_counts({t: load_curated(spark, raw_dir, t) for t in names})


# --- row counts per stage ------------------------------------------------------

def _kept_by_metrics(table: str, df: DataFrame) -> DataFrame:
    """Rows of a curated table that the full variant's metrics read."""
    if table == "posts":
        return gold.posts_since_year(df)
    if table == "votes":
        return gold.up_down_votes(df)
    if table == "comments":
        return df.filter(F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
    if table == "users":
        return gold.reputable_users(df)
    if table == "badges":
        return df.filter(F.col("user_id").isNotNull() & F.col("name").isNotNull())
    return df


def row_count_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of each table as read raw, after curation, and as kept by the metric filters.

    The load report of a run, from aggregate jobs only: it shows how much
    deduplication and filtering remove before the metrics see the data.
    """
    parts = []
    for t in FULL_TABLES:
        cur = load_curated(spark, raw_dir, t)
        for stage, df in (("raw", read_export(spark, raw_dir, t)), ("curated", cur),
                          ("kept_by_metrics", _kept_by_metrics(t, cur))):
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(t).alias("table_name"), F.lit(stage).alias("stage"), "rows"))
    return reduce(DataFrame.unionByName, parts)


# --- quarantine ------------------------------------------------------------

def quarantine_reason(df: DataFrame):
    """First broken rule of a raw post, NULL when the row is fit for curation."""
    year = year_from_path("src_file")
    t = F.col("post_type_id")
    return (F.when(year == "", "no_year")
            .when(F.col("creation_date").isNull(), "no_creation_date")
            .when(t.isNull() | (t < 1) | (t > 8), "bad_post_type")
            .when((t == 2) & F.col("parent_id").isNull(), "answer_without_parent")
            .when((t == 1) & (F.col("tags").isNull() | F.col("tags").rlike(r"^\s*$")),
                  "untagged_question"))


def split_posts(raw_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw posts fit for curation, and the quarantined ones with their reason."""
    marked = raw_posts.withColumn("__reason", quarantine_reason(raw_posts))
    clean = marked.filter(F.col("__reason").isNull()).drop("__reason")
    bad = marked.filter(F.col("__reason").isNotNull()).select(
        "id", "src_file", F.col("__reason").alias("reason"))
    return clean, bad


def quarantine_invalid_posts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantines unfit raw posts with their reason and curates the rest.

    Quarantined rows go to the lake's quarantine table; the rows fit for
    curation are curated (by the usual survivor rule) into the ``checked``
    namespace of the lake.  Returns the quarantined rows.
    """
    clean, bad = split_posts(read_export(spark, raw_dir, "posts"))
    lake = curated_lake(spark, raw_dir)
    lake.write(bad, QUARANTINE, "posts")
    write_curated(lake.scoped("checked"), "posts", curate(with_file_year(clean).drop("src_file")))
    return lake.read(QUARANTINE, "posts")


# --- the same results in SQL (DuckDB), used by the tests ---------------

def _null_profile_sql() -> str:
    parts = []
    for t, cols in RAW_SCHEMAS.items():
        for c, _ in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) - count(\"{c}\") AS nulls FROM {t}")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()


def _duplicate_key_sql() -> str:
    parts = []
    for t, cols in RAW_SCHEMAS.items():
        kept = ", ".join(f'"{c}"' for c, _ in cols if c != "src_file")
        parts.append(f"""SELECT '{t}' AS table_name, count(*) AS rows,
  count(DISTINCT id) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM {t} GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT {kept} FROM {t}) GROUP BY id
                         HAVING count(*) > 1)) AS conflicting_ids
FROM {t}""")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEY_REPORT_SQL = _duplicate_key_sql()

LATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, y AS year, count(*) AS rows,
  CAST(sum(CASE WHEN creation_date IS NOT NULL AND (y = '' OR
       year(creation_date AT TIME ZONE 'UTC') <> TRY_CAST(y AS INTEGER)) THEN 1 ELSE 0 END)
       AS BIGINT) AS late_rows,
  CAST(sum(CASE WHEN creation_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS undated
FROM (SELECT *, regexp_extract(src_file, '_(\\d+)/[^/]*$', 1) AS y FROM {t}) x GROUP BY y"""
    for t in YEARLY_TABLES)

ORPHAN_REFERENCES_SQL = CURATED_CTES_SQL + ", r AS (" + "\nUNION ALL\n".join(
    [f"SELECT 'posts.{c}' AS reference, {c} AS v, 'p' AS k FROM c_{t} WHERE {c} IS NOT NULL"
     .replace("'posts.", f"'{t}.") for t, c in POST_REFERENCES]
    + [f"SELECT '{t}.{c}', {c}, 'u' FROM c_{t} WHERE {c} IS NOT NULL" for t, c in USER_REFERENCES]
) + """)
SELECT reference, count(*) AS refs,
       CAST(sum(CASE WHEN (k = 'p' AND v NOT IN (SELECT id FROM c_posts))
                       OR (k = 'u' AND v NOT IN (SELECT id FROM c_users WHERE id IS NOT NULL))
                     THEN 1 ELSE 0 END) AS BIGINT) AS orphans
FROM r GROUP BY reference
"""

QUARANTINE_INVALID_POSTS_SQL = r"""
SELECT id, src_file, reason FROM (
  SELECT id, src_file, CASE
    WHEN regexp_extract(src_file, '_(\d+)/[^/]*$', 1) = '' THEN 'no_year'
    WHEN creation_date IS NULL THEN 'no_creation_date'
    WHEN post_type_id IS NULL OR post_type_id < 1 OR post_type_id > 8 THEN 'bad_post_type'
    WHEN post_type_id = 2 AND parent_id IS NULL THEN 'answer_without_parent'
    WHEN post_type_id = 1 AND (tags IS NULL OR regexp_matches(tags, '^\s*$'))
      THEN 'untagged_question'
  END AS reason FROM posts) q
WHERE reason IS NOT NULL
"""

_KEPT_BY_METRICS_SQL = {
    "posts": "year >= '2020' AND score IS NOT NULL AND owner_user_id IS NOT NULL",
    "votes": "post_id IS NOT NULL AND vote_type_id IN (2, 3)",
    "comments": "post_id IS NOT NULL AND user_id IS NOT NULL",
    "posthistory": "TRUE",
    "users": ("id IS NOT NULL AND TRY_CAST(regexp_replace(decode(reputation), '[^0-9]', '', 'g')"
              " AS BIGINT) > 0"),
    "badges": "user_id IS NOT NULL AND name IS NOT NULL",
    "postlinks": "TRUE",
}

ROW_COUNT_AUDIT_SQL = CURATED_CTES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'raw' AS stage, count(*) AS rows FROM {t}\n"
    f"UNION ALL SELECT '{t}', 'curated', count(*) FROM c_{t}\n"
    f"UNION ALL SELECT '{t}', 'kept_by_metrics', count(*) FROM c_{t} WHERE {cond}"
    for t, cond in _KEPT_BY_METRICS_SQL.items())


# --- spelling variants ---------------------------------------------------------

def tag_spelling_variants(posts: DataFrame) -> DataFrame:
    """Tags of curated questions that differ only by letter case.

    One row per spelling in a group of two or more spellings with the same
    lower-case form: the form, the spelling, questions carrying it, and the
    number of spellings of the form.  Spellings are counted per form after a
    per-(form, spelling) aggregation, so a popular tag is one row by then.
    """
    t = (posts.filter(F.col("post_type_id") == 1)
         .select(F.explode(distinct_tag_tokens("tags")).alias("tag"))
         .groupBy(F.lower("tag").alias("tag_key"), "tag")
         .agg(F.count(F.lit(1)).alias("questions")))
    forms = (t.groupBy("tag_key").agg(F.count(F.lit(1)).alias("spellings"))
             .filter(F.col("spellings") > 1))
    return t.join(forms, "tag_key").select("tag_key", "tag", "questions", "spellings")


def badge_name_variants(badges: DataFrame) -> DataFrame:
    """Badge names that differ only by case or surrounding spaces.

    One row per name in a group of two or more names with the same trimmed
    lower-case form: the form, the name as stored, awards, distinct users, and
    the number of names of the form.
    """
    b = (badges.filter(F.col("name").isNotNull())
         .groupBy(F.lower(F.trim("name")).alias("name_key"), "name")
         .agg(F.count(F.lit(1)).alias("awards"), F.count_distinct("user_id").alias("users")))
    forms = (b.groupBy("name_key").agg(F.count(F.lit(1)).alias("names"))
             .filter(F.col("names") > 1))
    return b.join(forms, "name_key").select("name_key", "name", "awards", "users", "names")


def tag_spelling_variants_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tag_spelling_variants(load_curated(spark, raw_dir, "posts"))


def badge_name_variants_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return badge_name_variants(load_curated(spark, raw_dir, "badges"))


TAG_SPELLING_VARIANTS_SQL = CURATED_CTES_SQL + """
, t AS (SELECT lower(tag) AS tag_key, tag, count(*) AS questions FROM (
          SELECT unnest(list_distinct(list_filter(list_transform(string_split(tags, '<'),
                 lambda x: trim(replace(x, '>', ''), ' ')), lambda x: length(x) > 1))) AS tag
          FROM c_posts WHERE post_type_id = 1) q
        GROUP BY 1, 2),
f AS (SELECT tag_key, count(*) AS spellings FROM t GROUP BY 1 HAVING count(*) > 1)
SELECT t.tag_key, t.tag, t.questions, f.spellings FROM t JOIN f USING (tag_key)
"""

BADGE_NAME_VARIANTS_SQL = CURATED_CTES_SQL + """
, b AS (SELECT lower(trim(name, ' ')) AS name_key, name, count(*) AS awards,
               count(DISTINCT user_id) AS users
        FROM c_badges WHERE name IS NOT NULL GROUP BY 1, 2),
f AS (SELECT name_key, count(*) AS names FROM b GROUP BY 1 HAVING count(*) > 1)
SELECT b.name_key, b.name, b.awards, b.users, f.names FROM b JOIN f USING (name_key)
"""


# --- corrections across years ----------------------------------------------------

def correction_report(raw_posts: DataFrame) -> DataFrame:
    """Posts that arrive again in a later year's file, and how many came back changed.

    Per (first file year, last file year) of an id seen in two or more dated
    years: ids, corrected (the last year's row differs from the first year's
    in some column), and the mean score change over ids with both scores.
    Each id's year rows are reduced by the curation rule first, so repeated
    copies in one file year count once.
    """
    rows = with_file_year(raw_posts).drop("src_file").filter(F.col("year") != "")
    cols = [c for c in rows.columns if c not in ("id", "year")]
    per_year = keep_survivor(rows, ["id", "year"], cols)
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    spans = (per_year.groupBy("id")
             .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                  F.min_by(packed, "year").alias("first"), F.max_by(packed, "year").alias("last"))
             .filter(F.col("first_year") != F.col("last_year")))
    change = (F.col("last.score") - F.col("first.score")).cast("double")
    return (spans.groupBy("first_year", "last_year")
            .agg(F.count(F.lit(1)).alias("ids"),
                 F.count_if(~F.col("first").eqNullSafe(F.col("last"))).alias("corrected"),
                 F.avg(change).alias("avg_score_change")))


def correction_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return correction_report(read_export(spark, raw_dir, "posts"))


def _correction_sql() -> str:
    cols = [n for n, _ in RAW_SCHEMAS["posts"] if n not in ("id", "src_file")]
    order = ", ".join(f'"{c}" DESC NULLS LAST' for c in cols)
    packed = "{" + ", ".join(f"'{c}': \"{c}\"" for c in cols) + "}"
    return f"""
WITH r AS (SELECT *, regexp_extract(src_file, '_(\\d+)/[^/]*$', 1) AS year FROM posts),
y AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, year ORDER BY {order}) AS rn
                     FROM r WHERE year <> '') q WHERE rn = 1),
s AS (SELECT id, min(year) AS first_year, max(year) AS last_year,
             arg_min({packed}, year) AS f, arg_max({packed}, year) AS l
      FROM y GROUP BY id HAVING min(year) <> max(year))
SELECT first_year, last_year, count(*) AS ids,
       CAST(sum(CASE WHEN f IS DISTINCT FROM l THEN 1 ELSE 0 END) AS BIGINT) AS corrected,
       avg(CAST(l.score - f.score AS DOUBLE)) AS avg_score_change
FROM s GROUP BY 1, 2
"""


CORRECTION_REPORT_SQL = _correction_sql()
