"""Rows for the tests of text operators: random prose, made up, with odd cases."""

import random

from pyspark.sql import SparkSession

WORDS = ["the", "of", "and", "river", "Stone", "été", "naïve", "über", "x1", "a-b", "don't",
         "ALPHA", "beta,", "gamma.", "42", "straße"]
ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "\x1c\x85 \xa0 x", "İSTANBUL ΣΊΣΥΦΟΣ é",
             "½ ² ³ ª º", "日本語 text 😀", "<|endoftext|> inside", "a" * 3000, "w " * 20_000]


def prose(seed: int, n: int) -> str:
    """``n`` random words, some of them followed by a line break."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "  ", "\n"]) for _ in range(n))


def documents(spark: SparkSession, texts: list):
    """A table of the texts with ids, a repeated row and columns whose names may clash."""
    rows = [(i, t, "quality", None) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, quality string, contamination string"
    return spark.createDataFrame([*rows, *rows[:1]], schema).repartition(3)


def no_documents(spark: SparkSession):
    return documents(spark, ["x"]).filter("doc_id < 0")
