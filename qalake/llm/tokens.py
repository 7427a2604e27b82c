"""Exact token counts of whole texts without encoding every text.

A byte-pair tokenizer encodes each pre-token (a run of letters, a digit, a run of
symbols) on its own, so a text's count is the sum of its pre-tokens' lengths.  Two
tiers hold those lengths: a table of the most frequent pre-tokens, broadcast to all
workers, and a cache in each worker for the rest, which encodes a pre-token when it
is first met.  No pre-token is shuffled; only each partition's bounded list of
frequent ones is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from qalake.llm.texts import column, text_function, utf8_texts

# Pre-tokens of lower-cased text, for the letters that COMMON lets through.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-ſ]+|[0-9]"
                    r"|[^\sa-z0-9\xaa\xb5\xba\xdf-\xf6\xf8-ſ]+")
# Anything but text that is already in NFC, lower-cases letter by letter and splits by
# PIECES: special tokens, control characters, other scripts, fractions, superscripts.
UNCOMMON = re.compile(r"<\|(?:start|end)oftext\|>"
                      r"|[^\t-\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ſ"
                      r"‐-‧‰-⁞₠-₿]")
SEGMENT = 1 << 18
TABLE_SIZE = 50_000
CACHE_SIZE = 500_000


def segments(text: str, size: int = SEGMENT) -> Iterator[str]:
    """Cuts a long text before spaces, where no pre-token can span the cut."""
    start = 0
    while len(text) - start > size:
        stop = text.find(" ", start + size)
        if stop < 0:
            break
        yield text[start:stop]
        start = stop
    yield text[start:]


class EncodedLengths(dict):
    """Token counts of pre-tokens, encoded when first asked for; emptied when full."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) >= CACHE_SIZE:
            self.clear()
        self[piece] = n
        return n


@lru_cache(maxsize=2)
def worker_cache(tokenizer_json: str) -> EncodedLengths:
    """This worker's cache, which outlives single tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return EncodedLengths(tokenizer)


def count_tokens(text: str, frequent: dict[str, int], rare: EncodedLengths) -> int:
    """Tokens of a whole text; uncommon characters leave the splitting to the tokenizer."""
    total = 0
    for part in segments(text):
        if UNCOMMON.search(part):
            total += len(rare.tokenizer.encode(part, add_special_tokens=False).ids)
            continue
        pieces = PIECES.findall(part.lower())
        lengths = list(map(frequent.get, pieces, repeat(0)))
        total += sum(lengths)
        if 0 in lengths:
            total += sum(rare[p] for p, n in zip(pieces, lengths, strict=True) if not n)
    return total


def _heaviest(counts: Counter, keep: int) -> Counter:
    """At most ``keep`` entries, all lowered by the largest count that goes.

    Each cut of c takes c from more than ``keep`` entries, so over n pre-tokens no
    count is lowered by more than n / keep: whatever is more frequent stays.
    """
    floor = sorted(counts.values(), reverse=True)[keep]
    return Counter({p: n - floor for p, n in counts.items() if n > floor})


def frequent_pieces(texts: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """The most frequent pre-tokens of a one-column table of texts, at most ``size``.

    Every text is counted.  A partition passes on its ``size`` heaviest pre-tokens at
    most, and those of them that it met more than once in 100,000.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        seen = 0
        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                for part in segments((text or b"").decode()):
                    pieces = PIECES.findall(part.lower())
                    seen += len(pieces)
                    counts.update(pieces)
                if len(counts) > 8 * size:
                    counts = _heaviest(counts, size)
        if len(counts) > size:
            counts = _heaviest(counts, size)
        kept = [(p, n) for p, n in counts.items() if n * 100_000 > seen and len(p) <= 100]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in kept], pa.string()),
             pa.array([n for _, n in kept], pa.int64())], names=["piece", "n"])

    top = (texts.mapInArrow(summarise, "piece string, n bigint")
           .groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size))
    return [row.piece for row in top.collect()]


def token_counter(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """Column with the number of tokens of ``text``, as the tokenizer's library counts them.

    Special tokens' strings inside a text count as the library takes them by default;
    none are added.  NULL and empty texts have no tokens.  The file must lower-case and
    split as ``word_bpe`` tokenizers do (see PIECES); it is read on the driver only.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    rare = worker_cache(spec)
    pieces = frequent_pieces(docs.select(column(docs, text)))
    encoded = rare.tokenizer.encode_batch(pieces, add_special_tokens=False)
    shared = docs.sparkSession.sparkContext.broadcast(
        (spec, {p: len(e.ids) for p, e in zip(pieces, encoded, strict=True)}))

    def measure(value: bytes | None) -> int:
        tokenizer_json, frequent = shared.value
        return count_tokens((value or b"").decode(), frequent, worker_cache(tokenizer_json))

    return text_function(measure, LongType())(column(docs, text))
