"""Token counts against the tokenizer encoding every whole text."""

import os

from tokenizers import Tokenizer

from qalake.llm import tokens
from tests.llm.rows import ODD_TEXTS, documents, no_documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_the_tokenizer(spark, sf001):
    real = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    letters = "".join(map(chr, range(32, 0x250))) + "".join(map(chr, range(0x2000, 0x20d0)))
    texts = [*ODD_TEXTS, *real, *(prose(i, 50) for i in range(20)), letters, " ".join(letters),
             "it's we'LL 'Sound '' 's_x_", "<|ENDOFTEXT|>", "ab " * 200_000]
    docs = documents(spark, texts)
    counted = docs.select("text", tokens.token_counter(docs, FILE).alias("n")).collect()
    plain = Tokenizer.from_file(FILE)
    assert len(counted) == len(texts) + 1
    for text, n in counted:
        assert n == len(plain.encode(text or "", add_special_tokens=False).ids), text[:80]


def test_rare_pieces_are_encoded_by_the_workers(spark):
    docs = documents(spark, [prose(i, 50) for i in range(20)])
    assert len(tokens.frequent_pieces(docs.select("text"), size=3)) == 3
    empty = no_documents(spark)
    assert empty.select(tokens.token_counter(empty, FILE)).count() == 0
