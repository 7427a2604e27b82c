"""Keyed upserts expressed as DataFrame joins.

Parquet tables cannot run ``MERGE INTO``, so an upsert is a full outer join of
target and source on the key: matched rows take the source's values, new keys
are inserted, target rows without a match are kept.  The caller writes the
result as a new table version (see :mod:`qalake.sources.storage`), so readers
switch from the old version to the new one in one step.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAMP = "load_date"
_IN_SOURCE = "__in_source"
_IN_TARGET = "__in_target"

# Other names under which a source may deliver a key of the target.
KEY_SPELLINGS = {"id": ("owner_user_id", "user_id")}


class MergeError(ValueError):
    """A merge that cannot be carried out as asked."""


def with_target_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``source`` with its key columns named as in the target.

    A key that the source lacks may have one of its KEY_SPELLINGS there.  Anything else is an
    error: a column whose name merely resembles the key is never taken for it.
    """
    for key in keys:
        spellings = [key] if key in source.columns else [
            c for c in KEY_SPELLINGS.get(key, ()) if c in source.columns]
        if key not in target.columns or len(spellings) != 1:
            raise MergeError(f"no single column for merge key {key!r}: source {source.columns}, "
                             f"target {target.columns}")
        source = source.withColumnRenamed(spellings[0], key)
    return source


def shared_columns(source: DataFrame, target: DataFrame, keys: Sequence[str],
                   stamp: str = STAMP) -> list[str]:
    """Columns the merge writes: those both sides have, minus the stamp.

    Raises when no non-key column is shared, since such a merge could only
    insert keys and never update anything.
    """
    tgt = set(target.columns)
    shared = [c for c in source.columns if c in tgt and c != stamp]
    if not [c for c in shared if c not in keys]:
        raise MergeError(
            f"source {source.columns} shares no column with target {target.columns}")
    return shared


def with_new_columns(target: DataFrame, source: DataFrame, stamp: str = STAMP) -> DataFrame:
    """``target`` with the columns that only ``source`` has, NULL in every row, before the stamp."""
    known = {c.lower() for c in target.columns}
    new = [F.lit(None).cast(f.dataType).alias(f.name) for f in source.schema
           if f.name.lower() not in known]
    return target.select(*[F.col(f"`{c}`") for c in target.columns if c != stamp], *new,
                         *[c for c in target.columns if c == stamp])


def _key_condition(keys: Sequence[str], null_safe: bool) -> Column:
    parts = []
    for k in keys:
        t, s = F.col(f"t.`{k}`"), F.col(f"s.`{k}`")
        parts.append(t.eqNullSafe(s) if null_safe else t == s)
    return reduce(lambda a, b: a & b, parts)


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Fails like SQL MERGE when several source rows carry one key."""
    dup = (source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count())
    if dup:
        raise MergeError(f"source has several rows for one value of {list(keys)}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], *,
           null_safe: bool = False, stamp: str = STAMP, stamp_inserts: bool = False,
           check_unique: bool = False) -> DataFrame:
    """Merges ``source`` into ``target`` on ``keys`` and returns the table afterwards.

    Matched rows take every shared column from the source, a source NULL
    overwriting a target value; rows only in the source are inserted; rows only
    in the target are kept.  Target-only columns, the stamp included, keep
    their value and are NULL on inserted rows unless ``stamp_inserts`` asks for
    the current time.  NULL keys never match unless ``null_safe``.
    """
    keys = list(keys)
    missing = [k for k in keys if k not in source.columns or k not in target.columns]
    if missing:
        raise MergeError(f"merge keys {missing} missing from source or target")
    shared = shared_columns(source, target, keys, stamp)
    if check_unique:
        assert_unique_keys(source, keys)
    s = source.select(*shared).withColumn(_IN_SOURCE, F.lit(True)).alias("s")
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    joined = t.join(s, _key_condition(keys, null_safe), "full_outer")
    in_src = F.col(f"s.{_IN_SOURCE}").isNotNull()
    types = dict(target.dtypes)
    out = []
    for c in target.columns:
        tc = F.col(f"t.`{c}`")
        if c in shared:
            out.append(F.when(in_src, F.col(f"s.`{c}`").cast(types[c])).otherwise(tc).alias(c))
        elif c == stamp and stamp_inserts:
            out.append(F.when(F.col(f"t.{_IN_TARGET}").isNull(),
                              F.current_timestamp()).otherwise(tc).alias(c))
        else:
            out.append(tc.alias(c))
    return joined.select(*out)
