"""Names for a lake's curated and metric tables in Spark's catalog.

A lake keeps its tables in a folder that outlasts every session.  :func:`open_lake` needs
only that folder: it creates the namespaces ``silver`` and ``gold`` and one name per table,
so that any session can list, describe and query them.  With a shared metastore the names
last as well; without one each session opens the lake anew, which reads no data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.plans.curated import SILVER, new_lake
from qalake.plans.gold import GOLD
from qalake.plans.layers import run_lakehouse
from qalake.sources.storage import DATA, NO_VALUE, WRITE, Lake

OWNER = "qalake.lake"
FILES = "_files"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _free_name(spark: SparkSession, name: str, kind: str) -> None:
    """Drops an earlier name of a lake's table; files stay.  Others' tables are an error."""
    if not spark.catalog.tableExists(name):
        return
    owner = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if OWNER not in owner:
        raise ValueError(f"{name} is not a table of a lake")
    spark.sql(f"DROP {kind} {name}")


def name_table(lake: Lake, layer: str, table: str) -> None:
    """Names the current version of one table ``<layer>.<table>``.

    A table split by a column becomes a view over an external table in ``<layer>_files``
    that lists the files of each value, since an empty text cannot be a value there.
    """
    spark, name = lake.spark, f"{layer}.`{table}`"
    owned = f"TBLPROPERTIES ('{OWNER}' = {_quoted(lake.root)})"
    info = lake.commit_info(layer, table)
    if "values" not in info:
        _free_name(spark, name, "TABLE")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION "
                  f"{_quoted(lake.current_version(layer, table))} {owned}")
        return
    files, by = f"{layer}{FILES}.`{table}`", info["by"]
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}{FILES}")
    _free_name(spark, name, "VIEW")
    _free_name(spark, files, "TABLE")
    schema = lake.read(layer, table).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    data = f"{lake.table_dir(layer, table)}/{DATA}"
    spark.sql(f"CREATE TABLE {files} ({columns}, `{WRITE}` string) USING parquet "
              f"PARTITIONED BY (`{by}`, `{WRITE}`) LOCATION {_quoted(data)} {owned}")
    for value, write in info["values"].items():
        folder = f"{data}/{by}={value or NO_VALUE}/{WRITE}={write}"
        spark.sql(f"ALTER TABLE {files} ADD PARTITION (`{by}` = {_quoted(value) if value else 'null'}, "
                  f"`{WRITE}` = {_quoted(write)}) LOCATION {_quoted(folder)}")
    listed = ", ".join(f"coalesce(`{by}`, '') AS `{by}`" if c == by else f"`{c}`"
                       for c in schema.names)
    spark.sql(f"CREATE VIEW {name} {owned} AS SELECT {listed} FROM {files}")


def open_lake(spark: SparkSession, root: str, variant: str = "full") -> list[str]:
    """Names every curated and metric table in the lake's folder; returns the names.

    Names of a lake opened before now stand for this one's tables.  Open the lake again to
    see what later runs wrote.
    """
    lake, names = Lake(spark, root, variant), []
    for layer in (SILVER, GOLD):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
        for table in lake.tables(layer):
            name_table(lake, layer, table)
            names.append(f"{layer}.{table}")
    return names


def described_tables(spark: SparkSession, namespaces: tuple[str, ...] = (SILVER, GOLD)
                     ) -> DataFrame:
    """One row per column of every table that the catalog lists, with its type and the table's rows."""
    parts = []
    for namespace in namespaces:
        for table in spark.catalog.listTables(namespace):
            if table.isTemporary:
                continue
            name = f"{namespace}.`{table.name}`"
            columns = F.array(*[F.struct(F.lit(c.name).alias("column_name"),
                                         F.lit(c.dataType).alias("data_type"))
                                for c in spark.catalog.listColumns(name)])
            parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("table_rows")).select(
                F.lit(namespace).alias("namespace"), F.lit(table.name).alias("table_name"),
                F.inline(columns), "table_rows"))
    return reduce(DataFrame.union, parts)


def lakehouse_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs the full variant on a new lake and describes its tables as another session finds them.

    The other session gets nothing but the lake's folder.
    """
    lake = new_lake(spark, raw_dir, "catalog")
    run_lakehouse(spark, raw_dir, "full", lake)
    later = spark.newSession()
    open_lake(later, lake.root)
    found = described_tables(later)
    # The counts are few rows; they come back in the caller's session.
    return spark.createDataFrame(found.collect(), found.schema)
