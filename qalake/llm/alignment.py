"""Which tokens of two tokenizers cover the same stretches of text.

Both token sequences cut a text at byte offsets.  Merging the two lists of ends gives every
pair of overlapping tokens, and the ends they share cut the text into groups that both
sides fill exactly.  The merge runs over many texts at once, divided along its path into
pieces of equal work however long single texts are: a binary search on each diagonal finds
where a piece starts in both lists, and the groups that cross pieces are put together after.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from qalake.llm.texts import batch_function, column, free_name, stored

ALIGNMENT = StructType([
    *[StructField(n, LongType(), False) for n in ("n_a", "n_b", "n_groups", "n_links")],
    StructField("groups", StringType(), False),
    *[StructField(n, ArrayType(IntegerType(), False), False) for n in ("link_a", "link_b", "link_n")],
])
# A space at either end or after other white space.
IRREGULAR = re.compile(r"\A |\s | \Z")
# Ends merged by one piece.
PIECE = 1 << 16
# Bytes of known words, 100 more for each, at which a worker forgets them.
CACHE_SIZE = 50_000_000
# Bytes of text aligned together; their tokens take some fifty times as much memory.
TEXT_AT_A_TIME = 1_000_000
# Links sent to all workers at most; the others are joined.
FREQUENT_LINKS = 500_000


def byte_of_symbol() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a subword piece; <0xHH> is one byte and U+2581 a space."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def words(text: str) -> list[str]:
    """Parts of a text, to be joined by spaces, that both tokenizers encode on their own.

    Neither has tokens that go on over a space after a visible character.  Texts with other
    white space around spaces stay whole.
    """
    if IRREGULAR.search(text):
        return [text]
    return text.split(" ")


class Side:
    """Tokens of known words on one side, as one long array and each word's place in it."""

    def __init__(self, token_bytes: list[bytes]):
        self.bytes = token_bytes
        self.sizes = np.array(list(map(len, token_bytes)), np.int64)
        self.ids, self.stops = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def learn(self, tokens: list[list[int]], raw: list[bytes]) -> np.ndarray:
        """Adds words; returns which of them their tokens spell."""
        ids = np.fromiter(chain.from_iterable(tokens), np.int64)
        stops = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))
        ends = np.append(0, np.cumsum(self.sizes[ids]))[stops]
        self.stops = np.append(self.stops, len(self.ids) + stops)
        self.ids = np.append(self.ids, ids)
        joined = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        if joined == b"".join(raw):
            return ends == np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        return np.array([b"".join(map(self.bytes.__getitem__, t)) == r
                         for t, r in zip(tokens, raw, strict=True)])

    def tokens(self, words: np.ndarray, text: np.ndarray, n_texts: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words one after the other, and how many each text has."""
        sizes = self.stops[words + 1] - self.stops[words]
        shift = self.stops[words] - (np.cumsum(sizes) - sizes)
        ids = self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]
        return ids, np.bincount(text, sizes, n_texts).astype(np.int64)


class Encoders:
    """Both tokenizers with the tokens of words that were met before."""

    def __init__(self, a_json: str, b_model: bytes):
        self.a_tokenizer = Tokenizer.from_str(a_json)
        self.a_tokenizer.encode_special_tokens = True
        self.a_tokenizer.no_truncation()
        self.a_tokenizer.no_padding()
        self.b_tokenizer = SentencePieceProcessor(model_proto=b_model)
        byte = byte_of_symbol()
        symbols = [self.a_tokenizer.id_to_token(i) or ""
                   for i in range(self.a_tokenizer.get_vocab_size())]
        self.vocabularies = (
            [bytes(byte.get(c, 0) for c in s) for s in symbols],
            [piece_bytes(self.b_tokenizer.id_to_piece(i)) for i in range(len(self.b_tokenizer))])
        # Text of each token in a group: a's inside and last ones, b's inside and last ones.
        self.written = np.array([f"{i}{mark}" for size, marks in zip(
            map(len, self.vocabularies), (",|", ",;"), strict=True) for mark in marks
            for i in range(size)], object)
        self.forget()

    def forget(self) -> None:
        self.a, self.b = map(Side, self.vocabularies)
        self.places: dict[str, int] = {}
        self.spelled = np.zeros(0, bool)
        self.characters = 0

    def learn(self, new: list[str]) -> None:
        """Encodes words, each with a space in front."""
        spaced = [" " + w for w in new]
        raw = [w.encode() for w in spaced]
        a = self.a_tokenizer.encode_batch_fast(spaced, add_special_tokens=False)
        same = self.a.learn([e.ids for e in a], raw)
        same &= self.b.learn(self.b_tokenizer.encode(new, num_threads=1), raw)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)),
                               strict=True))
        self.spelled = np.append(self.spelled, same)
        self.characters += sum(map(len, raw)) + 100 * len(new)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Token ids of all texts on both sides, and how many each text has of either.

        Texts have none if the tokens of one side do not spell them.
        """
        if self.characters > CACHE_SIZE:
            self.forget()
        parts = [words(t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        flat = list(chain.from_iterable(parts))
        places = list(map(self.places.get, flat))
        if None in places:
            self.learn(list({w for w, k in zip(flat, places, strict=True) if k is None}))
            places = map(self.places.__getitem__, flat)
        places = np.fromiter(places, np.int64, len(flat))
        text = np.repeat(np.arange(len(texts)), sizes)
        bad = np.bincount(text, ~self.spelled[places], len(texts)) > 0
        places, text = places[~bad[text]], text[~bad[text]]
        a, n_a = self.a.tokens(places, text, len(texts))
        b, n_b = self.b.tokens(places, text, len(texts))
        return a, b, n_a, n_b


@lru_cache(maxsize=2)
def worker_encoders(a_json: str, b_model: bytes) -> Encoders:
    """This worker's encoders, which outlive single tasks."""
    return Encoders(a_json, b_model)


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> list[tuple[int, ...]]:
    """Cuts the merge of two ascending arrays into pieces (from a, to a, from b, to b).

    Diagonal d of the merge path holds all ways to take d ends in total; binary search finds
    how many of them come from ``a``.  An end in both arrays is never cut apart.
    """
    d = np.arange(0, len(a) + len(b), size)
    low, high = np.maximum(d - len(b), 0), np.minimum(d, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        first = open_ & (a[np.minimum(middle, len(a) - 1)]
                         <= b[np.clip(d - middle - 1, 0, len(b) - 1)])
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, d - low
    apart = (i > 0) & (j < len(b)) & (a[i - 1] == b[np.minimum(j, len(b) - 1)])
    i, j = [*i.tolist(), len(a)], [*(j + apart).tolist(), len(b)]
    return list(zip(i, i[1:], j, j[1:], strict=False))


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, ...]:
    """Overlapping tokens by their ends: places in a, places in b, and shared ends of each."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    a_shared, b_shared = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for i, i_end, j, j_end in merge_pieces(a, b, size) if len(a) else []:
        x, y = a[i:i_end], b[j:j_end]
        # The stretch before an end belongs to the tokens that end there or next.
        in_b, in_a = np.searchsorted(y, x), np.searchsorted(x, y)
        a_shared[i:i_end] = np.append(y, -1)[in_b] == x
        b_shared[j:j_end] = np.append(x, -1)[in_a] == y
        only_b = ~b_shared[j:j_end]
        left += [np.arange(i, i_end), i + in_a[only_b]]
        right += [j + in_b, np.arange(j, j_end)[only_b]]
    return np.concatenate(left), np.concatenate(right), a_shared, b_shared


def written_order(a_shared: np.ndarray, b_shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of both sides when each group lists a's tokens, then b's."""
    a_stops, b_stops = np.flatnonzero(a_shared) + 1, np.flatnonzero(b_shared) + 1
    a_group, b_group = np.cumsum(a_shared) - a_shared, np.cumsum(b_shared) - b_shared
    b_before = np.concatenate([[0], b_stops])
    return (np.arange(len(a_shared)) + b_before[a_group],
            np.arange(len(b_shared)) + a_stops[b_group])


def align_texts(texts: list[str | None], encoders: Encoders, size: int = PIECE) -> Iterator[tuple]:
    """One value of ALIGNMENT per text."""
    a, b, n_a, n_b = encoders.encode(texts)
    # Texts follow each other without gaps, so the ends of each are shared.
    i, j, a_shared, b_shared = overlaps(np.cumsum(encoders.a.sizes[a]),
                                        np.cumsum(encoders.b.sizes[b]), size)
    row = np.repeat(np.arange(len(texts)), n_a)
    na, nb = len(encoders.a.sizes), len(encoders.b.sizes)
    links, n = np.unique((row[i] * na + a[i]) * nb + b[j], return_counts=True)
    first = np.searchsorted(links, np.arange(len(texts) + 1) * na * nb).tolist()
    link_a, link_b, n = ((links // nb % na).astype(np.int32), (links % nb).astype(np.int32),
                         n.astype(np.int32))
    at_a, at_b = written_order(a_shared, b_shared)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[at_a] = a + na * a_shared
    codes[at_b] = 2 * na + b + nb * b_shared
    stops = np.cumsum(n_a + n_b).tolist()
    groups = np.bincount(row[a_shared], minlength=len(texts)).tolist()
    for k, (size_a, size_b) in enumerate(zip(n_a.tolist(), n_b.tolist(), strict=True)):
        part = slice(first[k], first[k + 1])
        text = "".join(encoders.written[codes[stops[k] - size_a - size_b:stops[k]]].tolist())
        yield (size_a, size_b, groups[k], size_a + size_b - groups[k], text[:-1],
               link_a[part], link_b[part], n[part])


def align_tokens(docs: DataFrame, a_file: str, b_file: str, text: str = "text",
                 into: str = "alignment") -> DataFrame:
    """``docs`` with a struct column ``into`` that aligns the tokens of two tokenizers.

    ``a_file`` holds a byte-level BPE (.json) that splits before spaces, ``b_file`` a
    subword model (.model); both are read on the driver.  Texts are read with a space in
    front, and special tokens' strings in them are plain text.  ``groups`` lists the groups in order, as in
    ``a1,a2|b1;a3|b2,b3``; link_a, link_b and link_n say how often two tokens overlap.
    NULL and empty texts, and texts that one side cannot spell, have no tokens: counts of 0,
    '' and empty arrays.  Rows are aligned one by one; repeated rows get equal results.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def compute(batch: pa.Array) -> Iterator[tuple]:
        return align_texts(batch.to_pylist(), worker_encoders(*shared.value))

    align = batch_function(compute, ALIGNMENT, TEXT_AT_A_TIME)
    return docs.withColumn(into, align(column(docs, text)))


def weigh_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """Per row, how common its links are in the whole table; replaces ``links`` by counts.

    ``links`` is a struct of link_a, link_b and link_n.  A link's count is how often its two
    tokens overlap in all rows.  ``n_best`` counts links than which none with the same second
    token is more frequent, ``count_sum`` adds up the counts; rows without links have zeros.
    Frequent pairs of tokens, FREQUENT_LINKS at most, are looked up in a table that every
    worker has.  The others are joined by pair; none of them is frequent, so none is hot.
    """
    row, keep = free_name(aligned, "row"), [c for c in aligned.columns if c != links]
    rows = stored(aligned.withColumn(row, F.monotonically_increasing_id()))
    each = rows.select(column(rows, row).alias("row"), F.inline(F.arrays_zip(*[
        column(rows, links)[f].alias(f) for f in ("link_a", "link_b", "link_n")]))).select(
        "row", (F.shiftleft(F.col("link_a").cast("long"), 32) + F.col("link_b")).alias("pair"),
        F.col("link_n").alias("n"))
    total = stored(each.groupBy("pair").agg(F.sum("n").alias("count")))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = total.groupBy(second.alias("b")).agg(F.max("count").alias("highest"))
    total = total.withColumn("b", second).join(highest, "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    least = frequent_from(total.select("count"), FREQUENT_LINKS)
    frequent = F.broadcast(total.filter(F.col("count") >= least))
    rare = total.filter(F.col("count") < least)
    measures = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    sums = (each.join(frequent, "pair").groupBy("row").agg(*measures).unionByName(
        each.join(frequent, "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*measures))
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return rows.join(sums, column(rows, row) == sums.row, "left").select(
        *[column(rows, c) for c in keep],
        *[F.coalesce(sums[c], F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])


def frequent_from(counts: DataFrame, most: int) -> int:
    """The least count from which on at most ``most`` rows remain; counts up to a factor of 1.1."""
    step = F.floor(F.log(F.col("count").cast("double")) / F.log(F.lit(1.1))).cast("int")
    bins = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, 1 << 62
    for b in bins:
        total += b["count"]
        if total > most:
            break
        least = math.ceil(1.1 ** b.step - 1e-9)
    return least
