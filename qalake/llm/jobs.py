"""The text operators with production settings, each over its whole table.

Every job takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.llm import (
    alignment,
    contamination,
    credentials,
    html_text,
    language_model,
    licenses,
    lines,
    mixture,
    personal_data,
    quality,
    simhash,
    tokens,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it is benchmark text and from which items."""
    found = contamination.find_contamination(table(spark, folder, "documents"),
                                             table(spark, folder, "benchmark"))
    items = F.col("contamination.items")
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit",
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        "contamination.contaminated", "contamination.longest")


def token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                 limit: int = 2048) -> DataFrame:
    """Per document, its bytes, its exact number of tokens, and whether they exceed a limit."""
    docs = table(spark, folder, "documents")
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_counter(docs, file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), F.col("component").alias("component_id"))


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its measures and whether the weighted rules keep it."""
    scored = quality.score_quality(table(spark, folder, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed"]
    return scored.select("doc_id", *[f"quality.{m}" for m in measures],
                         quality.keeps(F.col("quality")).alias("kept"), "quality.p_good")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many credentials of each known form it holds, and where all are."""
    return list_spans(credentials.find_credentials(table(spark, folder, "documents")),
                      list(credentials.FORMS))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data of each known form it holds, and where all is."""
    return list_spans(personal_data.find_personal_data(table(spark, folder, "documents")),
                      list(personal_data.FORMS))


def list_spans(found: DataFrame, forms: list[str]) -> DataFrame:
    """Counts per form, a digest of the spans of these forms, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.stop.cast("string"))), ",")

    known = F.filter("spans", lambda s: s.kind.isin(forms))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in forms],
                        F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licence passages in it and the licence that fits best."""
    found = licenses.find_licenses(table(spark, folder, "documents"))
    best = F.array_max(F.transform("licenses", lambda f: F.struct(f.dice, f.license)))
    return found.select("doc_id", "licenses", best.license.alias("license"), best.dice.alias("dice"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of lines and the places of those that repeat earlier ones."""
    return lines.count_repeated_lines(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, the main text without menus, adverts and the like."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.main_text_column(F.col("html")).alias("text")
                        ).withColumn("n_chars", F.char_length("text").cast("long"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how often it is drawn for the mixture, on average and in fact."""
    mixed = mixture.mix_documents(table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "mix.*")


def likeness_to_good_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its losses under a model of documents labelled good and one of all.

    The lower ``difference`` is, the more a document reads like good ones.
    """
    docs = table(spark, folder, "documents")
    good = table(spark, folder, "labels").filter("quality = 1 and toxic = 0").select("doc_id")
    scored = language_model.score_likeness(docs, good)
    return scored.select("doc_id", "loss.*", (F.col("loss.target_loss") - F.col(
        "loss.background_loss")).alias("difference"))


def token_alignment(spark: SparkSession, folder: str, a_file: str | None = None,
                    b_file: str | None = None) -> DataFrame:
    """Per document, how the tokens of two tokenizers overlap and how common those overlaps are."""
    tokenizers = os.environ.get("TOKENIZER_DIR", "")
    aligned = alignment.align_tokens(
        table(spark, folder, "documents"), a_file or os.path.join(tokenizers, "byte_bpe_50k.json"),
        b_file or os.path.join(tokenizers, "piece_bpe_32k.model"))
    groups = F.col("alignment.groups")
    facts = aligned.select(
        "doc_id", *[f"alignment.{c}" for c in ("n_a", "n_b", "n_groups", "n_links")],
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
        F.struct(*[f"alignment.{c}" for c in ("link_a", "link_b", "link_n")]).alias("links"))
    return alignment.weigh_links(facts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
