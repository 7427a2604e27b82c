"""The corpus pipeline over the odd tables and over an empty one."""

import corpus_pipeline
from qalake.llm.texts import free_name


def test_stages_keep_columns_and_clean_documents(spark, odd):
    raw = spark.read.parquet(f"{odd}/documents.parquet")
    docs = raw
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, odd).persist()
        assert kept.columns == raw.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    assert docs.filter("n_chars != char_length(text)").count() == 0
    assert docs.filter(r"size(regexp_extract_all(text, '\\S+', 0)) < 50").count() == 0


def test_no_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").filter("doc_id < -1")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0, name


def test_free_names_ignore_case(spark):
    assert free_name(spark.createDataFrame([(1, 2)], "Kept int, kept_ int"), "kept") == "kept__"
