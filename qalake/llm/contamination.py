"""Benchmark decontamination with suffix arrays over the training texts.

Each task builds suffix arrays over the words of its share of the documents and
binary-searches every window of the benchmark in them.  The matching suffixes are the
places where a passage occurs word for word, so a document's longest verbatim stretches
and their positions come out directly.  The benchmark is broadcast in blocks of bounded
size; documents are neither shuffled nor joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from qalake.llm.texts import batch_function, column, free_name, utf8_texts

WINDOW = 13
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20
SPAN = StructType([StructField("start", LongType(), False), StructField("stop", LongType(), False)])
FOUND = StructType([StructField("n_words", LongType(), False),
                    StructField("spans", ArrayType(SPAN, False), False),
                    StructField("items", ArrayType(StringType(), False), False)])
# Lower-cases A-Z; keeps digits, letters and all bytes beyond ASCII; the rest separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
             for c in range(256))


@dataclass
class Passages:
    """The windows of a block of benchmark items, in numbers of their own vocabulary."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray  # one row each, filled up with 0
    lengths: np.ndarray
    items: list[list[str]]  # the items that hold each window


def passages(items: list[tuple[str, str]], window: int = WINDOW) -> Passages:
    """Distinct windows of the items; an item of fewer words is one window."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], dict[str, None]] = {}
    for item, text in items:
        words = text.encode().translate(FOLD).split()
        ids = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words)
        for start in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(ids[start:start + window], {})[item] = None
    windows = np.zeros((len(found), window), np.int64)
    for row, ids in zip(windows, found, strict=True):
        row[:len(ids)] = ids
    return Passages(vocabulary, windows, np.array([len(w) for w in found], np.int64),
                    [list(v) for v in found.values()])


def suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``ids`` in the order of their suffixes, compared over ``depth`` numbers.

    The first sort compares as many numbers as fit into 62 bits; each further one
    doubles that by pairing a suffix's rank with the rank of the suffix behind it.
    """

    def ahead(values: np.ndarray, by: int) -> np.ndarray:
        moved = np.zeros_like(values)
        moved[:max(len(values) - by, 0)] = values[by:]
        return moved

    bits = max(int(ids.max(initial=0)).bit_length(), 1)
    covered = max(min(62 // bits, depth), 1)
    key = ids.copy()
    for k in range(1, covered):
        key = (key << bits) | ahead(ids, k)
    while True:
        order = np.argsort(key)
        if covered >= depth:
            return order
        in_order = key[order]
        rank = np.empty_like(key)
        rank[order] = np.cumsum(np.concatenate([[1], in_order[1:] != in_order[:-1]]))
        key = (rank << 31) | ahead(rank, covered)
        covered *= 2


def compare(ids: np.ndarray, at: np.ndarray, windows: np.ndarray,
            lengths: np.ndarray) -> np.ndarray:
    """-1, 0 or 1: whether the suffixes at ``at`` sort before, start with or sort after windows."""
    sign = np.zeros(len(at), np.int64)
    for k in range(windows.shape[1]):
        open_ = np.flatnonzero((sign == 0) & (k < lengths))
        if not len(open_):
            break
        sign[open_] = np.sign(ids[at[open_] + k] - windows[open_, k])
    return sign


def search(ids: np.ndarray, order: np.ndarray, windows: np.ndarray, lengths: np.ndarray,
           after: bool) -> np.ndarray:
    """Binary search for all windows at once: the first suffix not before (or ``after``) each."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live]) // 2
        sign = compare(ids, order[middle], windows[live], lengths[live])
        before = (sign < 0) | (after & (sign == 0))
        low[live[before]] = middle[before] + 1
        high[live[~before]] = middle[~before]
    return low


def scan_shard(texts: list[bytes | None], known: Passages) -> Iterator[tuple]:
    """For each text: its words, the stretches [start, stop) that occur in items, those items."""
    number = known.vocabulary.get
    parts, starts = [], [0]
    for text in texts:
        words = (text or b"").translate(FOLD).split()
        part = np.zeros(len(words) + 1, np.int64)  # the 0 behind a text ends every match
        part[:-1] = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        parts.append(part)
        starts.append(starts[-1] + len(part))
    depth = known.windows.shape[1]
    ids = np.concatenate([*parts, np.zeros(depth, np.int64)])
    total = starts[-1]
    order = suffix_array(ids, depth)
    first = search(ids, order, known.windows, known.lengths, after=False)
    inside = np.flatnonzero(first < len(order))
    hit = inside[compare(ids, order[first[inside]], known.windows[inside],
                         known.lengths[inside]) == 0]
    last = search(ids, order, known.windows[hit], known.lengths[hit], after=True)

    edges = np.zeros(total + 1, np.int64)
    items: dict[int, set[str]] = {}
    bounds = np.array(starts)
    for window, low, high in zip(hit, first[hit], last, strict=True):
        places = order[low:high]
        np.add.at(edges, places, 1)
        np.add.at(edges, places + known.lengths[window], -1)
        for text in np.unique(np.searchsorted(bounds, places, "right") - 1):
            items.setdefault(int(text), set()).update(known.items[window])
    covered = np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8)
    turns = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
    owner = np.searchsorted(bounds, turns[:, 0], "right") - 1
    spans: dict[int, list[dict]] = {}
    for text, (start, stop) in zip(owner.tolist(), turns.tolist(), strict=True):
        spans.setdefault(text, []).append({"start": start - starts[text],
                                           "stop": stop - starts[text]})
    for i, part in enumerate(parts):
        yield len(part) - 1, spans.get(i, []), sorted(items.get(i, ()))


def find_passages(known: Passages | None, spark) -> Column:
    """Column function that scans texts for one block of the benchmark."""
    shared = spark.sparkContext.broadcast(known)

    def scan(batch: pa.Array) -> Iterator[tuple]:
        shard, size = [], 0
        for text in utf8_texts(batch):
            shard.append(text)
            size += len(text or b"")
            if size >= SHARD_BYTES:
                yield from scan_shard(shard, shared.value)
                shard, size = [], 0
        if shard:
            yield from scan_shard(shard, shared.value)

    return batch_function(scan, FOUND)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item: str = "item_id", item_text: str = "text",
                       into: str = "contamination", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into``.

    Its fields: ``n_words``; ``n_hit``, words inside a benchmark window; ``longest``, the
    longest such stretch in words; ``spans``, all stretches as [start, stop) in words;
    ``items``, the benchmark items found, sorted as strings; ``contaminated``, whether at
    least 5% of the words are hit.

    The benchmark is split into blocks of about ``block_bytes`` that are searched one
    after the other, however large it is.  NULL texts have no words; items without an id
    count as hits but are not listed; repeated rows are each scanned.
    """
    items = benchmark.select(F.coalesce(column(benchmark, item).cast("string"), F.lit(""))
                             .alias("item"), column(benchmark, item_text).alias("text"))
    items = items.filter(F.col("text").isNotNull())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    out, parts = docs, []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        parts.append(free_name(out, f"{into}_{block}"))
        scan = find_passages(passages([tuple(r) for r in rows], window), docs.sparkSession)
        out = out.withColumn(parts[-1], scan(column(docs, text)))
    found = [column(out, p) for p in parts]
    spans = F.array_sort(F.flatten(F.array(*[f.spans for f in found])))
    if blocks > 1:
        spans = join_spans(spans)
    out = out.withColumn(into, F.struct(
        found[0].n_words.alias("n_words"), spans.alias("spans"),
        F.array_remove(F.array_sort(F.array_distinct(
            F.flatten(F.array(*[f["items"] for f in found])))), "").alias("items")))
    length = F.transform(column(out, into).spans, lambda s: s.stop - s.start)
    hit = F.aggregate(length, F.lit(0).cast("long"), lambda a, n: a + n)
    m = column(out, into)
    return out.withColumn(into, F.struct(
        m.n_words.alias("n_words"), hit.alias("n_hit"),
        F.coalesce(F.array_max(length), F.lit(0).cast("long")).alias("longest"),
        m.spans.alias("spans"), m["items"].alias("items"),
        ((hit > 0) & (20 * hit >= m.n_words)).alias("contaminated"))).drop(*parts)


def join_spans(spans: Column) -> Column:
    """Merges sorted stretches that overlap or touch."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last.start.alias("start"), F.greatest(last.stop, s.stop).alias("stop"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1)).stop < s.start)
        return F.when(apart, F.concat(done, F.array(s))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents of which less than 5% is benchmark text, columns unchanged."""
    into = free_name(docs, "contamination")
    scanned = find_contamination(docs, benchmark, text, into=into)
    return scanned.filter(~column(scanned, into).contaminated).select(
        *[column(scanned, c) for c in docs.columns])
