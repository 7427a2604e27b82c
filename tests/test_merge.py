"""Keyed upserts, merge-key resolution and survivor deduplication."""

import datetime as dt

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qalake.operators.dedup import keep_survivor
from qalake.operators.merge import MergeError, upsert, with_target_keys

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(df, order=("id", "v")):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, x) for x in r))


def test_upsert_edge_cases(spark):
    target = spark.createDataFrame([(1, "a", T0), (2, "b", T0), (None, "n", T0)],
                                   "id int, v string, load_date timestamp")
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "id int, v string")
    out = upsert(target, source, ["id"])
    got = _rows(out)
    t0 = T0.replace(tzinfo=None)
    assert got == _rows(spark.createDataFrame(
        [(1, "a", t0), (2, None, t0), (3, "c", None), (None, "n", t0), (None, "m", None)],
        "id int, v string, load_date timestamp"))


def test_upsert_null_safe_matches_null_keys(spark):
    target = spark.createDataFrame([(None, "n", T0)], "id int, v string, load_date timestamp")
    source = spark.createDataFrame([(None, "m")], "id int, v string")
    got = upsert(target, source, ["id"], null_safe=True).collect()
    assert len(got) == 1 and got[0]["v"] == "m" and got[0]["load_date"] is not None


def test_upsert_keeps_target_only_columns_and_types(spark):
    target = spark.createDataFrame([(1, 10, "x")], "id int, n bigint, extra string")
    source = spark.createDataFrame([(1, 11, "ignored"), (2, 5, "ignored")],
                                   "id int, n int, other string")
    out = upsert(target, source, ["id"])
    assert dict(out.dtypes)["n"] == "bigint"
    assert _rows(out) == [(1, 11, "x"), (2, 5, None)]


def test_upsert_rejects_sources_without_shared_columns(spark):
    target = spark.createDataFrame([(1, 1)], "id int, a int")
    source = spark.createDataFrame([(1, 1)], "id int, b int")
    with pytest.raises(MergeError):
        upsert(target, source, ["id"])


def test_upsert_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, 1)], "id int, a int")
    source = spark.createDataFrame([(1, 2), (1, 3)], "id int, a int")
    with pytest.raises(MergeError):
        upsert(target, source, ["id"], check_unique=True)


def test_keys_are_matched_by_their_known_names(spark):
    def columns(source, target, key):
        tables = [spark.createDataFrame([(1, 2)], f"{c} int, n int") for c in (source, target)]
        return with_target_keys(*tables, [key]).columns

    for source in ("id", "owner_user_id", "user_id"):
        assert columns(source, "id", "id") == ["id", "n"]
    for source, target, key in (("post_id", "id", "id"), ("id", "post_id", "id"), ("x", "tag", "tag")):
        with pytest.raises(MergeError):
            columns(source, target, key)


keys = st.integers(min_value=0, max_value=6)
vals = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(keys, vals, max_size=6), source=st.dictionaries(keys, vals,
                                                                            max_size=6))
def test_upsert_equals_sql_merge(spark, target, source):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (id INTEGER, v VARCHAR)")
    con.execute("CREATE TABLE s (id INTEGER, v VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?)", list(target.items()))
    if source:
        con.executemany("INSERT INTO s VALUES (?, ?)", list(source.items()))
    con.execute("MERGE INTO t USING s ON t.id = s.id WHEN MATCHED THEN UPDATE SET v = s.v "
                "WHEN NOT MATCHED THEN INSERT VALUES (s.id, s.v)")
    expected = sorted(con.sql("SELECT * FROM t").fetchall(), key=lambda r: r[0])
    t = spark.createDataFrame(list(target.items()), "id int, v string")
    s = spark.createDataFrame(list(source.items()), "id int, v string")
    got = sorted((tuple(r) for r in upsert(t, s, ["id"]).collect()), key=lambda r: r[0])
    assert got == expected


def test_upsert_rerun_changes_nothing(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    s = spark.createDataFrame([(2, "z"), (3, "c")], "id int, v string")
    once = upsert(t, s, ["id"])
    assert _rows(upsert(once, s, ["id"])) == _rows(once)


def test_survivor_rule_and_input_order(spark):
    rows = [(1, "2020", 5, "x"), (1, "2021", 1, None), (1, "2021", 1, "a"), (2, "", None, "q"),
            (2, "", 3, None), (2, "", 3, None), (None, "2019", 1, "n"), (None, "2020", 0, "m")]
    df = spark.createDataFrame(rows, "id int, year string, s int, t string")
    expected = [(1, "2021", 1, "a"), (2, "", 3, None), (None, "2020", 0, "m")]
    for parts in (1, 3):
        got = keep_survivor(df.repartition(parts), ["id"], ["year", "s", "t"])
        assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(expected, key=str)
    shuffled = df.orderBy(F.rand(7))
    got = keep_survivor(shuffled, ["id"], ["year", "s", "t"])
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(expected, key=str)


def _python_survivors(rows):
    """Per id, the row first under (year, a, b) each descending with NULLs last."""
    best = {}
    for r in rows:
        key = tuple((v is not None, v) for v in r[1:])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted((v[1] for v in best.values()), key=str)


row = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["", "2019", "2020"]),
                st.one_of(st.none(), st.integers(-2, 2)), st.one_of(st.none(), st.sampled_from(
                    ["x", "y", "xy"])))


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=30), parts=st.integers(1, 5))
def test_survivor_matches_rule_for_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "id int, year string, a int, b string").repartition(parts)
    got = sorted((tuple(r) for r in keep_survivor(df, ["id"], ["year", "a", "b"]).collect()),
                 key=str)
    assert got == _python_survivors(rows)
