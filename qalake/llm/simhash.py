"""Near-duplicates by SimHash fingerprints and a generalised pigeonhole search.

Texts get 64-bit fingerprints that differ in few bits when the texts share most of their
word shingles.  To find all fingerprints within a few bits of each other, correlated bits
are put into the same part of the fingerprint, and each part gets its own threshold: if
the thresholds plus one add up to the allowed distance plus one, two such fingerprints
are within the threshold in at least one part.  Dynamic programming picks the thresholds
with the least estimated work, so crowded parts are probed less and selective ones more.

Exact copies share a fingerprint and are one vertex of the search.  Of different 64-bit
fingerprints, at most 128 can lie within three bits of each other, so even a large group of
near copies yields few links per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from qalake.llm.texts import column, cut, free_name, text_function
from qalake.operators.graph import connected_components

BITS = 64
SEED = 42
# Ways to cut the fingerprint, as groups of four parts of 16 bits each.
LAYOUTS = [[[0], [1], [2], [3]], [[0], [1], [2, 3]], [[0, 1], [2, 3]]]
# Work of sending one probe through the shuffle, in comparisons of two fingerprints.
PROBE_COST = 50


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it is set in
    over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = list(map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64, len(grams))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(grams), bitorder="little").view(np.int64)[0])


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often bits i and j are both set, over all rows of a one-column table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()),
                                          pa.array(both.ravel().astype(np.int64))],
                                         names=["cell", "n"])

    rows = prints.mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS)
    for cell, n in rows:
        both[cell] = n
    return both.reshape(BITS, BITS)


def group_bits(both: np.ndarray, n: int, parts: int = 4) -> list[list[int]]:
    """Equal parts of the fingerprint that hold the bits which correlate most."""
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tied = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(tied, 0)
    left, groups = list(range(BITS)), []
    for _ in range(parts):
        group = [max(left, key=lambda b: tied[b, left].max())]
        left.remove(group[0])
        while len(group) < BITS // parts:
            group.append(max(left, key=lambda b: tied[b, group].mean()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Least-cost thresholds that plus one add up to ``total``; -1 leaves a part out.

    ``costs[i][k]`` is the work of giving part i the threshold k - 1.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for (used, (cost, chosen)), (k, more) in product(best.items(), enumerate(part)):
            if used + k <= total and cost + more < grown.get(used + k, (np.inf,))[0]:
                grown[used + k] = (cost + more, [*chosen, k - 1])
        best = grown
    return best[total]


def plan_probes(groups: list[list[int]], same: list[float], share: np.ndarray, n: int,
                distance: int) -> list[tuple[list[int], int]]:
    """Parts to probe as (bits, threshold), with the least estimated work.

    ``same`` holds the measured share of pairs that agree in each group of bits and
    ``share`` how often each bit is set.  Each further differing bit is taken to be as
    likely as its frequency says.
    """
    plans = []
    for layout in LAYOUTS:
        parts, costs = [], []
        for members in layout:
            bits = [b for g in members for b in groups[g]]
            differ = np.clip(2 * share[bits] * (1 - share[bits]), 1e-6, 0.5)
            ways = np.zeros(distance + 1)  # sums of products of k odds that a bit differs
            ways[0] = 1
            for odds in differ / (1 - differ):
                ways[1:] += ways[:-1] * odds
            agree = float(np.prod([same[g] for g in members]))
            cost = [0.0]
            for k in range(distance + 1):
                probes = sum(comb(len(bits), j) for j in range(k + 1))
                pairs = n * n / 2 * min(agree * ways[:k + 1].sum(), 1.0)
                cost.append(n * (1 + probes) * PROBE_COST + pairs)
            parts.append(bits)
            costs.append(cost)
        total, thresholds = allocate(costs, distance + 1)
        plans.append((total, [(b, t) for b, t in zip(parts, thresholds, strict=True) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs of different fingerprints within ``distance`` bits: (a, b), a < b.

    ``prints`` holds each fingerprint once, as its only column ``fp``.
    """
    n = prints.count()
    both = bit_counts(prints)
    groups = group_bits(both, max(n, 1))
    values = prints.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(g))).alias("value"))
        for i, g in enumerate(groups)])).alias("v")).select("v.*")
    pairs = dict(values.groupBy("part", "value").count()
                 .groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2)).collect())
    same = [pairs.get(i, 0.0) / max(n, 1) ** 2 for i in range(len(groups))]
    plan = plan_probes(groups, same, np.diag(both) / max(n, 1), n, distance)

    def keys(part: int, bits: list[int], flips: int) -> Column:
        """The part's value with up to ``flips`` bits turned."""
        value = F.col("fp").bitwiseAND(F.lit(_mask(bits)).cast("long"))
        masks = F.array(*[F.lit(_mask(c)).cast("long") for k in range(flips + 1) for c in combinations(bits, k)])
        return F.transform(masks, lambda m: F.struct(F.lit(part).alias("part"),
                                                     value.bitwiseXOR(m).alias("value")))

    def keyed(name: str, probe: bool) -> DataFrame:
        parts = [keys(i, bits, t if probe else 0) for i, (bits, t) in enumerate(plan)]
        return prints.select(F.col("fp").alias(name), F.explode(F.concat(*parts)).alias("k")
                             ).select(name, "k.*")

    found = keyed("a", probe=True).join(keyed("b", probe=False), ["part", "value"])
    return found.filter((F.col("a") != F.col("b"))
                        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle: int = 3, distance: int = 3) -> DataFrame:
    """Near-duplicate groups: (key, fingerprint, component), one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and a
    component is named by its smallest key.  Texts without words share the fingerprint 0.
    Rows without a key are fingerprinted but not linked; their component is NULL.
    Keys are whole numbers.
    """
    measure = text_function(lambda t: fingerprint(t, shingle), LongType())
    prints = cut(docs.select(column(docs, key).alias("key"),
                             measure(column(docs, text)).alias("fp")))
    leads = cut(prints.filter(F.col("key").isNotNull())
                .groupBy("fp").agg(F.min("key").alias("lead")))
    links = (close_pairs(leads.select("fp"), distance)
             .join(leads.select(F.col("fp").alias("a"), F.col("lead").alias("src")), "a")
             .join(leads.select(F.col("fp").alias("b"), F.col("lead").alias("dst")), "b"))
    linked = connected_components(links.select("src", "dst")).withColumnRenamed("id", "lead")
    groups = leads.join(linked, "lead", "left").select(
        "fp", F.coalesce("component", "lead").alias("component"))
    return prints.join(groups, "fp", "left").select(
        F.col("key").alias(key), F.col("fp").alias("fingerprint"),
        F.when(F.col("key").isNotNull(), F.col("component")).alias("component"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest key.

    Rows without a key stay, as nothing names them; rows that share a key stay or go
    together.
    """
    groups = group_near_duplicates(docs, text, key, shingle, distance)
    gone = free_name(docs, "gone")
    extra = groups.filter(F.col("component") < column(groups, key)).select(
        column(groups, key).alias(gone)).distinct()
    return docs.join(extra, column(docs, key) == F.col(gone), "left_anti")
