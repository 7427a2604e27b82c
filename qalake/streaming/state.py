"""Exactly-once state for streaming jobs that keep lake tables current.

A streaming job reads arriving raw files with Structured Streaming and, in
``foreachBatch``, rewrites the state tables it maintains.  Spark may hand the
same batch id over again after a failure, so every batch first consults a
batch log: an applied batch is skipped, and state is always read from the
table versions the last logged batch produced, never from whatever a failed
attempt left behind.  The log entry is written only after all of a batch's
versions are complete, which makes each batch all-or-nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from qalake.functions.columns import year_from_path
from qalake.operators.dedup import keep_survivor
from qalake.sources.raw import export_path, schema_ddl
from qalake.sources.storage import (
    Lake,
    is_directory,
    list_names,
    path_exists,
    read_text,
    write_text,
)


def read_table_stream(spark: SparkSession, raw_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving files of one raw table as a stream, with the documented schema.

    A table stored as a folder is watched as such; a table stored as one file
    in the export folder is watched through a file-name filter on that folder.
    """
    # By default files much older than the newest one would be ignored.
    reader = spark.readStream.schema(schema_ddl(table)).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = export_path(raw_dir, table)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(raw_dir)


class BatchLog:
    """Applied batches of one streaming job and the state versions each produced."""

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.name = name
        self.base = f"{lake.root.rstrip('/')}/{lake.namespace}/_streams/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    def last(self) -> dict | None:
        entries = [n for n in list_names(self.lake.spark, f"{self.base}/batches")
                   if n.endswith(".json")]
        if not entries:
            return None
        return json.loads(read_text(self.lake.spark, f"{self.base}/batches/{entries[-1]}"))

    def tables(self) -> dict[str, str]:
        last = self.last()
        return dict(last["tables"]) if last else {}

    def applied(self, batch_id: int) -> bool:
        last = self.last()
        return last is not None and batch_id <= last["batch"]

    def record(self, batch_id: int, tables: dict[str, str]) -> None:
        path = f"{self.base}/batches/{batch_id:012d}.json"
        if not path_exists(self.lake.spark, path):
            write_text(self.lake.spark, path, json.dumps({"batch": batch_id, "tables": tables}))

    def read(self, table: str) -> DataFrame | None:
        path = self.tables().get(table)
        return self.lake.spark.read.parquet(path) if path else None


Handler = Callable[[BatchLog, DataFrame, int], dict[str, DataFrame]]


def run_until_caught_up(stream: DataFrame, log: BatchLog, handler: Handler) -> BatchLog:
    """Processes every file available now, batch by batch, then stops.

    ``handler`` receives the log (to read current state) and the batch, and
    returns the state tables to write.  Written versions are recorded in the
    log and then made current.
    """
    lake = log.lake

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if log.applied(batch_id):
            return
        batch = batch.persist()
        try:
            outputs = handler(log, batch, batch_id)
            tables = log.tables()
            for name, df in outputs.items():
                tables[name] = lake.write_version(df, log.name, name)
            log.record(batch_id, tables)
            for name in outputs:
                lake.commit_version(tables[name], log.name, name)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", log.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log


def merge_survivors(current: DataFrame | None, batch: DataFrame, key: str = "id"
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Folds a batch into a survivor-per-key table.

    Returns the table afterwards, the previous rows of the batch's keys and
    their new survivors.  Survivor choice is the curation rule (greatest year,
    then the other columns descending), which is associative, so any split of
    the input into batches ends in the same table.
    """
    order = (["year"] if "year" in batch.columns else []) + [
        c for c in batch.columns if c not in (key, "year")]
    incoming = keep_survivor(batch, [key], order)
    if current is None:
        return incoming, incoming.limit(0), incoming
    keys = incoming.select(key)
    old = current.join(keys, key, "left_semi")
    new = keep_survivor(old.unionByName(incoming), [key], order)
    after = current.join(keys, key, "left_anti").unionByName(new)
    return after, old, new


def replace_keys(current: DataFrame | None, affected: DataFrame, recomputed: DataFrame,
                 keys: list[str]) -> DataFrame:
    """A keyed aggregate with the rows of ``affected`` keys replaced by ``recomputed``."""
    if current is None:
        return recomputed
    return current.join(affected, keys, "left_anti").unionByName(recomputed)


def with_year(df: DataFrame) -> DataFrame:
    """Adds the file year of each arriving row and drops its source path."""
    return df.withColumn("year", year_from_path("src_file")).drop("src_file")

