"""Shared helpers of the text operators: per-text Arrow functions, names and scratch."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from qalake.sources.storage import shared_scratch

# Rows turned into Python objects at a time.
ROWS_AT_A_TIME = 256
# Makes Spark delete a query's shuffle files when it ends, not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8_texts(batch: pa.Array) -> Iterator[bytes | None]:
    """The texts of one Arrow batch as UTF-8 bytes, a few rows in memory at a time."""
    for start in range(0, len(batch), ROWS_AT_A_TIME):
        yield from batch.slice(start, ROWS_AT_A_TIME).cast(pa.binary()).to_pylist()


def small_slices(batch: pa.Array, size: int) -> Iterator[pa.Array]:
    """Slices of a batch of texts with about ``size`` bytes, or one longer text, each."""
    start, total = 0, 0
    for at, n in enumerate(pc.binary_length(batch).to_pylist()):
        if at > start and total + (n or 0) > size:
            yield batch.slice(start, at - start)
            start, total = at, 0
        total += n or 0
    yield batch.slice(start)


def batch_function(compute: Callable[[pa.Array], Iterable], returns: DataType,
                   size: int | None = None) -> Callable:
    """Column function that hands each Arrow batch of texts to ``compute``.

    ``compute`` yields one value per text, a tuple of the fields' values for a
    struct.  The function is marked non-deterministic so that Spark evaluates it
    once per row, even where its result is both filtered and returned.  With ``size``, texts
    are handed over and returned in slices of about so many bytes.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if size:
            batches = (part for batch in batches for part in small_slices(batch, size))
        for batch in batches:
            values = list(compute(batch))
            if isinstance(returns, StructType):
                columns = [pa.array([v[i] for v in values], to_arrow_type(f.dataType))
                           for i, f in enumerate(returns)]
                yield pa.StructArray.from_arrays(columns, names=returns.names)
            else:
                yield pa.array(values, to_arrow_type(returns))

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, returns).asNondeterministic()


def text_function(measure: Callable[[bytes | None], object], returns: DataType) -> Callable:
    """Column function applying ``measure`` to the UTF-8 bytes of each text (None for NULL)."""
    return batch_function(lambda batch: map(measure, utf8_texts(batch)), returns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column(df: DataFrame, name: str) -> Column:
    """The column called exactly ``name``, dots and all."""
    return df[f"`{name}`"]


def cut(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns it without its lineage."""
    shared_scratch(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``cut``, but as a compressed table, which takes far less disk for many rows.

    The shuffle files behind the table are deleted once it is written.
    """
    spark = df.sparkSession
    path = f"{shared_scratch(spark)}/stored-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
