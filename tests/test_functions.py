"""Column expressions: tag tokens, reputation cleaning, file years, UTC fields."""

import datetime as dt

from pyspark.sql import functions as F

from qalake.functions.columns import (
    dataset_from_path,
    digits_to_long,
    iso_weekday,
    month_name_es,
    tag_tokens,
    utc_date,
    utc_hour,
    utc_year_month,
    year_from_path,
)


def test_tag_tokens(spark):
    rows = [("<python><c><c++>",), ("<go><go>",), ("< sql >",), ("|a|b|",), ("<r>",), ("",),
            (None,), ("<a> <bb>",), ("<Java><java>",)]
    df = spark.createDataFrame(rows, "tags string")
    got = [r[0] for r in df.select(tag_tokens("tags")).collect()]
    assert got == [["python", "c++"], ["go", "go"], ["sql"], ["|a|b|"], [], [], None, ["bb"],
                   ["Java", "java"]]


def test_digits_to_long(spark):
    raw = [b"1,234", b"-5", b"1.5k", b"0", b"abc", None, b"9" * 20, b" 42 ", b"", b"n/a",
           b"9" * 18]
    df = spark.createDataFrame([(r,) for r in raw], "reputation binary")
    got = [r[0] for r in df.select(digits_to_long("reputation")).collect()]
    assert got == [1234, 5, 15, 0, None, None, None, 42, None, None, int("9" * 18)]


def test_year_and_dataset_from_path(spark):
    paths = ["bronze/posts_2020/a.parquet", "bronze/posts_old/a.parquet",
             "bronze/reload_3/posts_2020/f.parquet", "/x_7/posts_old/a.parquet",
             "bronze/a_1_2021/f.parquet"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [tuple(r) for r in df.select(year_from_path("p"), dataset_from_path("p")).collect()]
    assert got == [("2020", "posts_2020"), ("", "posts_old"), ("2020", "posts_2020"),
                   ("", "posts_old"), ("2021", "a_1_2021")]


def test_utc_fields_ignore_session_time_zone(spark):
    ts = dt.datetime(2021, 1, 3, 23, 30, tzinfo=dt.timezone.utc)  # a Sunday, 23:30 UTC
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date("ts"), utc_hour("ts"), iso_weekday("ts"),
                        utc_year_month("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (dt.date(2021, 1, 3), 23, 7, "2021-01")


def test_month_names(spark):
    df = spark.range(0, 14).select(F.col("id").cast("int").alias("m"))
    got = [r[0] for r in df.select(month_name_es("m")).collect()]
    assert got[0] is None and got[13] is None
    assert got[1] == "Enero" and got[12] == "Diciembre" and got[9] == "Septiembre"
