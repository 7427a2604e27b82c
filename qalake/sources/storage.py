"""Layered tables on shared storage, replaced whole and switched atomically.

A table lives at ``<root>/<namespace>/<layer>/<name>/``.  Every write goes to a
fresh version directory next to the live one; only when Spark has committed
all of its files does a small commit marker appear in ``_commits/``.  Readers
take the newest marker, so a table is either the old version or the new one,
never a half-written mix, and a job stopped mid-write leaves the previous
version readable.  Old versions are kept: a lazy DataFrame built before a swap
still reads the files it was planned against.

A table split by a column keeps its files per value, and its commit marker lists
which write each value was last written by, so a write replaces single values
and leaves the files of all others where they are.

Nothing here depends on the file system kind: paths go through Hadoop's
FileSystem, so the same code serves local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMMITS = "_commits"
DATA = "data"
WRITE = "__write"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
LAKE_ROOT_CONF = "spark.qalake.lake.root"
# Rows per written file at most, so no task writes one huge file.
MAX_RECORDS_PER_FILE = 1_000_000


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jpath = _jvm(spark).org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_signatures(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of each file under ``path``, nested folders included."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        found.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return sorted(found)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a new small file whole: written under a temporary name, then renamed.

    Existing files are never replaced; writing one twice is an error.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = _jvm(spark).org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = _jvm(spark).java.io.BufferedReader(
            _jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def shared_scratch(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up in local mode when missing.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; in local
    mode a private temporary folder is taken when nothing is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current)
    conf = sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return str(sc.getCheckpointDir())
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="qalake-checkpoints-"))
    return str(sc.getCheckpointDir())


def lake_root_for(spark: SparkSession, raw_dir: str) -> str:
    """Lake folder for one raw export.

    ``spark.qalake.lake.root`` names the lake's base when set; otherwise it lies in
    the shared checkpoint folder.  Each export gets its own lake, so curating
    one export never upserts into the tables of another.
    """
    base = spark.conf.get(LAKE_ROOT_CONF, None) or f"{shared_scratch(spark)}/lakes"
    tag = hashlib.sha1(raw_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/lake-{tag}"


def _value_folder(by: str, value: str) -> str:
    """Folder of one value, as Spark names it; an empty text has Spark's folder for NULL."""
    return f"{by}={quote(value) if value else NO_VALUE}"


@dataclass
class Lake:
    """Tables of one lake, grouped by namespace (variant) and layer."""

    spark: SparkSession
    root: str
    namespace: str = "full"

    def scoped(self, namespace: str) -> Lake:
        return Lake(self.spark, self.root, namespace)

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}/{layer}/{name}"

    def current_version(self, layer: str, name: str) -> str | None:
        commits = [n for n in list_names(self.spark, f"{self.table_dir(layer, name)}/{COMMITS}")
                   if n.startswith("v")]
        if not commits:
            return None
        return f"{self.table_dir(layer, name)}/{commits[-1]}"

    def tables(self, layer: str) -> list[str]:
        """Names of the committed tables of a layer."""
        base = f"{self.root.rstrip('/')}/{self.namespace}/{layer}"
        return [n for n in list_names(self.spark, base)
                if any(c.startswith("v") for c in list_names(self.spark, f"{base}/{n}/{COMMITS}"))]

    def adopt(self, directory: str, layer: str, name: str, info: dict | None = None) -> str:
        """Commits an already written directory as the table's next version.

        The directory is moved next to the table's other versions, then the
        commit marker makes it visible; a crash in between leaves the old
        version current.
        """
        tdir, version = self.table_dir(layer, name), self._next_version(layer, name)
        fs, src = _fs(self.spark, directory)
        dst = _jvm(self.spark).org.apache.hadoop.fs.Path(f"{tdir}/{version}")
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise OSError(f"could not move {directory} into {tdir}")
        self.commit_version(f"{tdir}/{version}", layer, name, info)
        return f"{tdir}/{version}"

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def commit_info(self, layer: str, name: str, version: str | None = None) -> dict:
        """What was recorded with a version, the current one by default; empty for none."""
        version = version or self.current_version(layer, name)
        if version is None:
            return {}
        marker = f"{self.table_dir(layer, name)}/{COMMITS}/{version.rsplit('/', 1)[1]}"
        return json.loads(read_text(self.spark, marker) or "{}")

    def read(self, layer: str, name: str, version: str | None = None) -> DataFrame:
        """The table as of one of its versions, the current one by default.

        Tables split by a column get back their columns' order and types, and filters on
        that column prune files.
        """
        version = version or self.current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"table {self.namespace}.{layer}.{name} does not exist")
        info = self.commit_info(layer, name, version)
        if "values" not in info:
            return self.spark.read.parquet(version)
        schema = StructType.fromJson(info["schema"])
        if not info["values"]:
            return self.spark.createDataFrame([], schema)
        by, data = info["by"], f"{self.table_dir(layer, name)}/{DATA}"
        folders = [f"{data}/{_value_folder(by, v)}/{WRITE}={w}" for v, w in info["values"].items()]
        files = StructType([*schema.fields, StructField(WRITE, StringType())])
        df = self.spark.read.schema(files).option("basePath", data).parquet(*folders)
        return df.select(*[F.coalesce(F.col(by), F.lit("")).alias(by) if c == by else F.col(f"`{c}`")
                           for c in schema.names])

    def _next_version(self, layer: str, name: str) -> str:
        tdir = self.table_dir(layer, name)
        taken = [n for n in [*list_names(self.spark, tdir), *list_names(
            self.spark, f"{tdir}/{COMMITS}")] if n.startswith("v")]
        return f"v{max([int(n[1:9]) for n in taken], default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"

    def write_version(self, df: DataFrame, layer: str, name: str) -> str:
        """Writes ``df`` as a new, not yet visible version; returns its path."""
        path = f"{self.table_dir(layer, name)}/{self._next_version(layer, name)}"
        (df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .parquet(path))
        return path

    def replace_values(self, df: DataFrame, layer: str, name: str, by: str,
                       values: set[str] | None = None, info: dict | None = None) -> str:
        """Writes ``df`` in place of all rows with one of ``values`` in the text column ``by``.

        Without ``values`` it replaces the whole table.  Files of other values stay, and
        read NULL in columns that are new in ``df``.  NULL in ``by`` reads back as ''.
        """
        version = self._next_version(layer, name)
        data = f"{self.table_dir(layer, name)}/{DATA}"
        (df.withColumn(WRITE, F.lit(version)).write.mode("append")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(by, WRITE).parquet(data))
        kept = {} if values is None else {
            v: w for v, w in self.commit_info(layer, name).get("values", {}).items()
            if v not in values}
        folders = [n for n in list_names(self.spark, data) if n.startswith(f"{by}=")
                   and path_exists(self.spark, f"{data}/{n}/{WRITE}={version}")]
        new = [unquote(n.split("=", 1)[1]) for n in folders]
        if set(new) & set(kept):
            raise ValueError(f"rows with values that are to stay: {set(new) & set(kept)}")
        written = {"" if v == NO_VALUE else v: version for v in new}
        path = f"{self.table_dir(layer, name)}/{version}"
        self.commit_version(path, layer, name, (info or {}) | {
            "schema": json.loads(df.schema.json()), "by": by, "values": kept | written})
        return path

    def commit_version(self, path: str, layer: str, name: str, info: dict | None = None) -> None:
        """Makes a written version the table's current one and records ``info`` with it."""
        version = path.rstrip("/").rsplit("/", 1)[1]
        marker = f"{self.table_dir(layer, name)}/{COMMITS}/{version}"
        if not path_exists(self.spark, marker):
            write_text(self.spark, marker, json.dumps(info) if info else "")

    def write(self, df: DataFrame, layer: str, name: str, by: str | None = None,
              info: dict | None = None) -> str:
        """Writes ``df`` as the table's next version and switches readers to it."""
        if by:
            return self.replace_values(df, layer, name, by, info=info)
        path = self.write_version(df, layer, name)
        self.commit_version(path, layer, name, info)
        return path

    # -- run markers: which tables a run has already finished ---------------

    def mark_done(self, run_id: str, layer: str, name: str, info: dict) -> None:
        path = f"{self.root.rstrip('/')}/{self.namespace}/_runs/{run_id}/{layer}.{name}.json"
        if not path_exists(self.spark, path):
            write_text(self.spark, path, json.dumps(info))

    def done_info(self, run_id: str, layer: str, name: str) -> dict | None:
        path = f"{self.root.rstrip('/')}/{self.namespace}/_runs/{run_id}/{layer}.{name}.json"
        text = read_text(self.spark, path)
        return json.loads(text) if text else None

    def register(self, layer: str, name: str, view: str | None = None) -> str:
        """Exposes the current version as a temporary view for SQL."""
        view = view or f"{self.namespace}_{layer}_{name}"
        self.read(layer, name).createOrReplaceTempView(view)
        return view
