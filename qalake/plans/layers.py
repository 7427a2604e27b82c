"""Layer jobs and end-to-end runs: raw landing, curation, metrics.

A run lands the raw export as raw datasets (one per table and file year),
curates them into keyed tables, then refreshes the metric tables, each stage
starting only after the previous one succeeded.  Every table write is a new
committed version, and a run records each finished table under a run id
derived from its input files, so a run stopped partway resumes where it stopped
and ends with the same tables as an uninterrupted one.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.columns import dataset_from_path, year_from_path
from qalake.operators.merge import STAMP
from qalake.plans import gold
from qalake.plans.curated import (
    SILVER,
    curate,
    curated_lake,
    ensure_curated,
    holds_current_files,
    new_lake,
    raw_for_curation,
    raw_signature,
    write_curated,
)
from qalake.plans.quality import check_raw_schemas
from qalake.sources.raw import (
    FULL_TABLES,
    RAW_SCHEMAS,
    UPLOAD_VOTE_NAMES,
    WHOLE_TABLES,
    YEARLY_TABLES,
    export_path,
    normalize_columns,
    read_export,
)
from qalake.sources.storage import (
    MAX_RECORDS_PER_FILE,
    Lake,
    file_signatures,
    list_names,
)

RAW = "raw"
# Independent tables of one stage written at the same time.
PARALLEL_TABLES = 4
LIGHT_TABLES = ("posts", "votes")
_YEAR_OF_DATASET = re.compile(r"_(\d+)$")


class StageFailed(RuntimeError):
    """A stage of a run failed; earlier stages' tables stay readable."""


class StopRequested(RuntimeError):
    """A run was asked to stop after a given table."""


def _report(spark: SparkSession, rows: list[tuple], cols: str) -> DataFrame:
    return spark.createDataFrame(rows, cols)


def run_concurrently(tasks: list[Callable[[], object]], workers: int = PARALLEL_TABLES
                     ) -> list[object]:
    """Runs independent table jobs from a few driver threads; results in task order.

    Spark schedules jobs submitted from separate threads side by side, so small
    tables do not leave the cluster idle while one table is written.  Every
    task runs to its end; the first failure, in task order, is then raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    for f in futures:
        if f.exception() is not None:
            raise f.exception()
    return [f.result() for f in futures]


# --- raw landing -----------------------------------------------------------

def land_by_dataset(lake: Lake, df: DataFrame, dataset: F.Column, table: str) -> dict[str, int]:
    """Lands rows of ``table`` as raw datasets named by ``dataset``, in one pass over the input.

    Rows are written once, partitioned by dataset, into a staging folder in the
    lake, and counted per dataset in one job over the staged files; each
    partition folder is then committed as the new version of its dataset,
    replacing earlier contents whole.  Each dataset records the table it belongs to, as its
    name need not tell; one folder cannot hold files of two tables.  Returns rows landed per
    dataset.
    """
    staging = f"{lake.root.rstrip('/')}/{lake.namespace}/_staging/{uuid.uuid4().hex}"
    (df.withColumn("__dataset", dataset).drop("src_file")
     .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("__dataset").parquet(staging))
    columns = df.drop("src_file").schema.add("__dataset", "string")
    counts = {str(r[0]): int(r[1]) for r in lake.spark.read.schema(columns).parquet(staging)
              .groupBy(F.col("__dataset").cast("string")).count().collect()}
    landed = {}
    for part in list_names(lake.spark, staging):
        if not part.startswith("__dataset="):
            continue
        name = unquote(part.split("=", 1)[1])
        owner = lake.commit_info(RAW, name).get("table", table)
        if owner != table:
            raise ValueError(f"folder {name} holds files of {owner} and of {table}")
        lake.adopt(f"{staging}/{part}", RAW, name, {"table": table})
        landed[name] = counts.get(name, 0)
    return landed


def land_whole(lake: Lake, df: DataFrame, name: str) -> dict[str, int]:
    """Lands a table without years as one dataset; returns its rows."""
    path = lake.write(df.drop("src_file") if "src_file" in df.columns else df, RAW, name,
                      info={"table": name})
    return {name: lake.spark.read.parquet(path).count()}


def landed_report(spark: SparkSession, landed: dict[str, int]) -> DataFrame:
    """Rows landed per dataset, as a DataFrame."""
    return _report(spark, sorted(landed.items()), "dataset string, rows bigint")


def ingest_full(lake: Lake, raw_dir: str,
                on_table: Callable[[str, dict[str, int]], None] | None = None,
                years: Sequence[str] | None = None) -> dict[str, int]:
    """Lands the seven raw tables: yearly tables per file directory, others whole.

    With ``years`` only files of these years are landed from the yearly tables.
    """
    spark = lake.spark

    def land(t: str) -> dict[str, int]:
        df = read_export(spark, raw_dir, t)
        if t in YEARLY_TABLES and years is not None:
            df = df.filter(year_from_path("src_file").isin(*years))
        names = (land_by_dataset(lake, df, dataset_from_path("src_file"), t)
                 if t in YEARLY_TABLES else land_whole(lake, df, t))
        if on_table:
            on_table(t, names)
        return names

    landed: dict[str, int] = {}
    for names in run_concurrently([lambda t=t: land(t) for t in FULL_TABLES]):
        landed.update(names)
    return landed


def ingest_light(lake: Lake, raw_dir: str,
                 on_table: Callable[[str, dict[str, int]], None] | None = None
                 ) -> dict[str, int]:
    """Lands posts of 2020-2021, loader votes of 2021 and the hand-placed 2020 votes.

    The hand-placed copy is renamed to the loader's spelling before landing,
    so both vote datasets read back under one set of names.
    """
    spark = lake.spark
    ds = dataset_from_path("src_file")
    posts = read_export(spark, raw_dir, "posts").filter(ds.isin("posts_2020", "posts_2021"))
    votes = read_export(spark, raw_dir, "votes").filter(ds == "votes_2021")
    upload = normalize_columns(read_export(spark, raw_dir, "votes_upload"), UPLOAD_VOTE_NAMES)
    def land(t: str, df: DataFrame, dataset: F.Column) -> dict[str, int]:
        names = land_by_dataset(lake, df, dataset, t.removesuffix("_upload"))
        if on_table:
            on_table(t, names)
        return names

    landed: dict[str, int] = {}
    jobs = (("posts", posts, ds), ("votes", votes, ds),
            ("votes_upload", upload, F.lit("votes_2020")))
    for names in run_concurrently([lambda j=j: land(*j) for j in jobs]):
        landed.update(names)
    return landed


def raw_ingest_full(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lands the full variant's raw datasets and reports rows landed per dataset."""
    lake = curated_lake(spark, raw_dir, "full")
    return landed_report(spark, ingest_full(lake, raw_dir))


def raw_ingest_light(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lands the light variant's raw datasets and reports rows landed per dataset."""
    lake = curated_lake(spark, raw_dir, "light")
    return landed_report(spark, ingest_light(lake, raw_dir))


def read_landed_table(lake: Lake, table: str, years: Sequence[str] | None = None) -> DataFrame:
    """A raw table read back from its landed datasets, with ``year`` from each name.

    Known columns have their documented types.  Columns that only some datasets have are
    kept and NULL in the others.  ``years`` limits the datasets read.
    """
    if table in WHOLE_TABLES:
        return lake.read(RAW, table)
    types = {n: t for n, t in RAW_SCHEMAS[table] if n != "src_file"}
    parts = []
    for n in lake.tables(RAW):
        m = _YEAR_OF_DATASET.search(n)
        year = m.group(1) if m else ""
        if lake.commit_info(RAW, n).get("table") != table or (years is not None and year not in years):
            continue
        df = lake.read(RAW, n)
        parts.append(df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types
                                 else F.col(f"`{c}`") for c in df.columns])
                     .withColumn("year", F.lit(year)))
    if not parts:
        raise FileNotFoundError(f"no landed datasets for {table}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


# --- curated layer -----------------------------------------------------------

@dataclass
class RunContext:
    """Where a run writes, and what it already finished under its run id."""

    lake: Lake
    run_id: str
    stop_after: tuple[str, str] | None = None

    def done(self, layer: str, name: str) -> dict | None:
        return self.lake.done_info(self.run_id, layer, name)

    def finish(self, layer: str, name: str, rows: int) -> None:
        self.lake.mark_done(self.run_id, layer, name, {"rows": int(rows)})
        if self.stop_after == (layer, name):
            raise StopRequested(f"stopped after {layer}.{name}")


def _table_rows(lake: Lake, layer: str, name: str) -> int:
    return lake.read(layer, name).count()


def silver_layer(ctx: RunContext, sources: dict[str, Callable[[], DataFrame]],
                 signatures: dict[str, str]) -> list[tuple]:
    """Curates each table in turn; the first failure stops the layer.

    ``signatures`` name the files behind each table; tables whose last upsert came from the
    same files are not upserted again.
    """
    out = []
    for name, make in sources.items():
        info = ctx.done(SILVER, name)
        if info is None:
            try:
                if not holds_current_files(ctx.lake, name, signatures[name]):
                    write_curated(ctx.lake, name, curate(make()), source=signatures[name])
                rows = _table_rows(ctx.lake, SILVER, name)
            except Exception as e:
                raise StageFailed(f"curating {name} failed: {e}") from e
            ctx.finish(SILVER, name, rows)
        else:
            rows = info["rows"]
        out.append((name, rows))
    return out


def _export_sources(spark: SparkSession, raw_dir: str, variant: str
                    ) -> dict[str, Callable[[], DataFrame]]:
    tables = FULL_TABLES if variant == "full" else LIGHT_TABLES
    return {t: (lambda t=t: raw_for_curation(spark, raw_dir, t, variant)) for t in tables}


def _landed_sources(lake: Lake, variant: str, years: Sequence[str] | None = None
                    ) -> dict[str, Callable[[], DataFrame]]:
    tables = FULL_TABLES if variant == "full" else LIGHT_TABLES
    return {t: (lambda t=t: read_landed_table(lake, t, years)) for t in tables}


def _signatures(spark: SparkSession, raw_dir: str, variant: str,
                years: Sequence[str] | None = None) -> dict[str, str]:
    chosen = "" if years is None else f" of {','.join(sorted(years))}"
    return {t: raw_signature(spark, raw_dir, t, variant) + (chosen if t in YEARLY_TABLES else "")
            for t in (FULL_TABLES if variant == "full" else LIGHT_TABLES)}


def _silver_report(spark: SparkSession, raw_dir: str, variant: str) -> DataFrame:
    ctx = RunContext(curated_lake(spark, raw_dir, variant), f"adhoc-{uuid.uuid4().hex}")
    rows = silver_layer(ctx, _export_sources(spark, raw_dir, variant),
                        _signatures(spark, raw_dir, variant))
    return _report(spark, rows, "table_name string, rows bigint")


def silver_layer_full(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curates all seven raw tables of the export; rows per curated table."""
    return _silver_report(spark, raw_dir, "full")


def silver_layer_light(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curates the light variant's posts and votes; rows per curated table."""
    return _silver_report(spark, raw_dir, "light")


# --- metric layer --------------------------------------------------------------

Metric = tuple[str, DataFrame, list[str], list[str], bool]


def full_metrics(c: dict[str, DataFrame]) -> list[Metric]:
    """(table, result, keys, curated inputs, null-safe keys) of the full variant."""
    posts = c["posts"]
    return [
        ("post_counts_by_user", gold.post_counts_by_user(gold.posts_since_year(posts)), ["id"],
         ["posts"], False),
        ("vote_stats_per_post", gold.vote_stats_per_post(c["votes"]), ["post_id"], ["votes"],
         False),
        ("top_tags", gold.top_tag_sets(posts), ["tag"], ["posts"], False),
        ("user_engagement", gold.user_engagement(c["users"], posts, c["comments"], c["votes"],
                                                 c["badges"]), ["id"],
         ["users", "posts", "comments", "votes", "badges"], False),
        ("badges_summary", gold.badges_summary(c["badges"]), ["user_id", "name"], ["badges"],
         False),
    ]


def _light_metrics(c: dict[str, DataFrame]) -> list[Metric]:
    """(table, result, keys, curated inputs, null-safe keys) of the light variant."""
    posts, votes = c["posts"], c["votes"]
    return [
        ("post_counts_by_user", gold.post_counts_by_user(gold.posts_in_year(posts)), ["id"],
         ["posts"], False),
        ("top_tags", gold.top_tags(posts), ["tag"], ["posts"], False),
        ("user_engagement", gold.user_activity(posts, votes), ["id"], ["posts", "votes"], True),
        ("trending_topics_by_month", gold.trending_topics_by_month(posts), ["month", "tag"],
         ["posts"], False),
    ]


def gold_layer(ctx: RunContext, variant: str) -> list[tuple]:
    """Computes each metric once from the curated tables and merges it into its table.

    See :func:`qalake.plans.gold.publish_metric`: results are staged, counted
    from their files and merged, and merges from unchanged inputs are skipped.
    """
    lake = ctx.lake
    tables = FULL_TABLES if variant == "full" else LIGHT_TABLES
    curated = {t: lake.read(SILVER, t).drop(STAMP) for t in tables}
    metrics = full_metrics(curated) if variant == "full" else _light_metrics(curated)

    def refresh(name: str, result: DataFrame, keys: list[str], inputs: list[str],
                null_safe: bool) -> tuple:
        info = ctx.done(gold.GOLD, name)
        if info is not None:
            return name, info["rows"]
        try:
            rows = gold.publish_metric(lake, name, result, keys, inputs, null_safe)
        except Exception as e:
            raise StageFailed(f"refreshing {name} failed: {e}") from e
        ctx.finish(gold.GOLD, name, rows)
        return name, rows

    return run_concurrently([lambda m=m: refresh(*m) for m in metrics])


def _ensure_silver(spark: SparkSession, raw_dir: str, variant: str) -> Lake:
    """The variant's lake with every curated table holding the export's current files."""
    for t in (FULL_TABLES if variant == "full" else LIGHT_TABLES):
        ensure_curated(spark, raw_dir, t, variant)
    return curated_lake(spark, raw_dir, variant)


def gold_layer_full(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refreshes the five full-variant metric tables; rows of each new result."""
    lake = _ensure_silver(spark, raw_dir, "full")
    rows = gold_layer(RunContext(lake, f"adhoc-{uuid.uuid4().hex}"), "full")
    return _report(spark, rows, "table_name string, rows bigint")


def gold_layer_light(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refreshes the four light-variant metric tables; rows of each new result."""
    lake = _ensure_silver(spark, raw_dir, "light")
    rows = gold_layer(RunContext(lake, f"adhoc-{uuid.uuid4().hex}"), "light")
    return _report(spark, rows, "table_name string, rows bigint")


# --- end-to-end runs -------------------------------------------------------------

def input_fingerprint(spark: SparkSession, raw_dir: str, tables: tuple[str, ...]) -> str:
    """Identifies an export by its files' names, sizes and modification times."""
    h = hashlib.sha1(raw_dir.rstrip("/").encode("utf-8"))
    for t in tables:
        for sig in file_signatures(spark, export_path(raw_dir, t)):
            h.update(sig.encode("utf-8"))
    return h.hexdigest()[:16]


def run_lakehouse(spark: SparkSession, raw_dir: str, variant: str = "full",
                  lake: Lake | None = None, stop_after: tuple[str, str] | None = None,
                  years: Sequence[str] | None = None) -> DataFrame:
    """Runs raw landing, curation and metrics for one variant, resuming if interrupted.

    Finished tables are recorded under a run id derived from the input files;
    running again over the same input skips them and reports what they
    reported, so a stopped run completes to the same tables.  ``stop_after``
    halts the run once the named (layer, table) is finished.  ``years`` limits the full
    variant's yearly tables to files of these years, given as text; earlier runs' years stay
    in the lake, and later years have to be added after earlier ones.
    """
    if years is not None and (variant != "full" or not years):
        raise ValueError("only the full variant takes years, one at least")
    lake = lake or curated_lake(spark, raw_dir, variant)
    inputs = FULL_TABLES if variant == "full" else ("posts", "votes", "votes_upload")
    run_id = f"run-{input_fingerprint(spark, raw_dir, inputs)}"
    ctx = RunContext(lake, run_id if years is None else f"{run_id}-{'-'.join(sorted(years))}",
                     stop_after)
    check_raw_schemas(spark, raw_dir, inputs)
    report: list[tuple] = []

    raw_done = ctx.done(RAW, "_all")
    if raw_done is None:
        def landed(table: str, names: dict[str, int]) -> None:
            for n, rows in names.items():
                ctx.finish(RAW, n, rows)
        try:
            datasets = sorted(ingest_full(lake, raw_dir, landed, years) if variant == "full"
                              else ingest_light(lake, raw_dir, landed))
        except StopRequested:
            raise
        except Exception as e:
            raise StageFailed(f"raw landing failed: {e}") from e
        lake.mark_done(ctx.run_id, RAW, "_all", {"datasets": datasets})
    else:
        datasets = raw_done["datasets"]
    report += [("raw", d, ctx.done(RAW, d)["rows"]) for d in datasets]
    report += [("silver", n, r) for n, r in silver_layer(
        ctx, _landed_sources(lake, variant, years), _signatures(spark, raw_dir, variant, years))]
    report += [("gold", n, r) for n, r in gold_layer(ctx, variant)]
    return _report(spark, report, "layer string, table_name string, rows bigint")


def lakehouse_full_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The full variant end to end: landing, seven curated tables, five metric tables."""
    return run_lakehouse(spark, raw_dir, "full")


def lakehouse_light_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The light variant end to end: landing, curated posts and votes, four metric tables."""
    return run_lakehouse(spark, raw_dir, "light")


def lakehouse_restart_after_stop(spark: SparkSession, raw_dir: str,
                                 stop_after: tuple[str, str] = (SILVER, "comments")
                                 ) -> DataFrame:
    """Stops a full run after one curated table, then resumes it to the end.

    Runs in a lake of its own, so the resumed run starts from exactly the
    stopped state; the report equals that of one uninterrupted run.
    """
    lake = new_lake(spark, raw_dir, "restart")
    try:
        run_lakehouse(spark, raw_dir, "full", lake, stop_after=stop_after)
    except StopRequested:
        pass
    return run_lakehouse(spark, raw_dir, "full", lake)


# --- SQL over the layers ---------------------------------------------------------

def register_layers(lake: Lake) -> list[str]:
    """Exposes every curated and metric table of a lake as ``<layer>_<table>`` views."""
    views = []
    for layer in (SILVER, gold.GOLD):
        for name in lake.tables(layer):
            views.append(lake.register(layer, name, f"{layer}_{name}"))
    return views


ENGAGED_USERS_SQL = """
SELECT u.id, u.display_name, e.total_posts, e.total_comments, e.total_votes, e.total_badges,
       coalesce(p.num_questions, 0) AS questions_since_2020,
       coalesce(p.num_answers, 0) AS answers_since_2020
FROM gold_user_engagement e
JOIN silver_users u ON u.id = e.id
LEFT JOIN gold_post_counts_by_user p ON p.id = e.id
"""


def adhoc_sql_over_layers(spark: SparkSession, raw_dir: str, sql: str = ENGAGED_USERS_SQL
                          ) -> DataFrame:
    """Runs an analyst's SQL over the full variant's curated and metric tables.

    The default query lists engaged users with their names and post counts,
    joining a curated table with two metric tables.
    """
    lake = _ensure_silver(spark, raw_dir, "full")
    if not all(lake.exists(gold.GOLD, t) for t in ("user_engagement", "post_counts_by_user")):
        gold_layer(RunContext(lake, f"adhoc-{uuid.uuid4().hex}"), "full")
    register_layers(lake)
    return spark.sql(sql)
