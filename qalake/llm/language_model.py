"""Scores documents by how much better a target model predicts them than a background model.

Both are two-word models over one vocabulary: the target model is counted over the documents
of a chosen domain, the background model over all.  A document's score is the mean difference
of the two losses per word, so general difficulty cancels out and what is left is likeness to
the target.

Two things keep the models comparable.  No document is scored by its own words: its counts are
taken out of both models first, or documents of the target would look like it merely because
they were counted.  And background counts are scaled down to the size of the target, so that
both models are smoothed equally and a target chosen at random gives no preference.

Every word and every pair of words counts, however rare.  Without its own counts, a document
finds nothing in the models for what it alone holds, so only words and pairs of two or more
documents count as known.  Words and pairs are told apart by 64-bit hashes.

Documents are packed into groups of about a million words.  A group counts its different words and
pairs and sends the counts, dealt into ranges of hashes, to be added up with those of all other
groups; the totals come back in the same order.  So a pair costs one entry per group, however
many documents hold it, and no machine has to hold a whole model.  Ranges are added up and groups
are scored in slices, one after another, which divides the disk they take.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from qalake.llm.texts import column, free_name, stored

SMOOTHING = 10.0  # weight of single words against the pairs seen after a word
EDGE = 0  # stands before the first and after the last word of a text
MIX = np.uint64(0x9E3779B97F4A7C15)
WORDS_AT_A_TIME = 1_000_000  # in a group of documents, and in a range of hashes


def words_of(text: Column) -> Column:
    """The words of a text in lower case; none for NULL."""
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents with about WORDS_AT_A_TIME words, or one longer document, in a row each.

    ``words`` are places in ``vocabulary``, the group's different words.  Other columns become lists.
    """
    held, n = [], 0
    for batch in batches:
        for start, stop in cuts(batch["words"].value_lengths().to_numpy(zero_copy_only=False)):
            part = batch.slice(start, stop - start)
            held.append(part)
            n += len(part["words"].flatten())
            if n >= WORDS_AT_A_TIME:
                yield packed(held)
                held, n = [], 0
    if held:
        yield packed(held)


def cuts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts documents of these sizes into stretches of a quarter of WORDS_AT_A_TIME."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        limit = (ends[start - 1] if start else 0) + WORDS_AT_A_TIME // 4
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield start, stop
        start = stop


def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    def joined(name: str) -> pa.Array:
        return pa.concat_arrays([part[name] for part in parts])

    vocabulary, words = np.unique(joined("words").flatten().to_numpy(), return_inverse=True)
    return pa.RecordBatch.from_pydict({
        "rows": in_one_row(joined("row")),
        **{name: in_one_row(joined(name)) for name in parts[0].schema.names
           if name not in ("row", "words")},
        "sizes": in_one_row(joined("words").value_lengths()),
        "vocabulary": in_one_row(pa.array(vocabulary)),
        "words": in_one_row(pa.array(words.astype(np.int32)))})


def in_one_row(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class Group:
    """A packed group: per word its document, place in the vocabulary and pair with the one before.

    ``codes`` are hashes of the vocabulary (even) and then of the different pairs (odd).
    """

    def __init__(self, batch: pa.RecordBatch | pa.Table, at: int):
        def values(name: str) -> np.ndarray:
            return batch[name][at].values.to_numpy(zero_copy_only=False)

        self.rows, self.target, self.sizes = values("rows"), values("target"), values("sizes")
        self.document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        vocabulary = values("vocabulary").view(np.uint64)
        self.words, self.n_words = values("words").astype(np.int64), len(vocabulary)
        # Each text ends with an edge, so the first word of the next one follows an edge too.
        pairs, self.pairs = np.unique(np.roll(self.words, 1) * self.n_words + self.words,
                                      return_inverse=True)
        before, word = vocabulary[pairs // self.n_words], vocabulary[pairs % self.n_words]
        mixed = (before ^ (before >> np.uint64(31))) * MIX + word
        self.codes = np.concatenate([vocabulary & ~np.uint64(1),
                                     (mixed ^ (mixed >> np.uint64(29))) * MIX | np.uint64(1)])

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per code: occurrences in all documents and in the target, and if two documents have it."""
        n, in_target, shared = [], [], []
        for entries, size in ((self.words, self.n_words),
                              (self.pairs, len(self.codes) - self.n_words)):
            n.append(np.bincount(entries, minlength=size))
            in_target.append(np.bincount(entries[self.target[self.document]], minlength=size))
            first, last = np.empty(size, np.int64), np.empty(size, np.int64)
            last[entries] = self.document
            first[entries[::-1]] = self.document[::-1]
            shared.append(first != last)
        return np.concatenate(n), np.concatenate(in_target), np.concatenate(shared)

    def own(self, entries: np.ndarray) -> np.ndarray:
        """How often each word's entry occurs in the word's document."""
        _, at, n = np.unique(self.document * len(self.codes) + entries, return_inverse=True,
                             return_counts=True)
        return n[at]


def count_groups(batches: Iterator[pa.RecordBatch], ranges: int, part: int, slices: int
                 ) -> Iterator[pa.RecordBatch]:
    """The counts of each group by ascending code, a row for each range of codes.

    Only ranges in the given one of all slices.
    """
    for batch in batches:
        for at in range(len(batch)):
            group = Group(batch, at)
            range_of = (group.codes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            order = np.flatnonzero(range_of % np.uint64(slices) == part)
            order = order[np.argsort(group.codes[order])]
            codes = group.codes[order]
            filled, starts = np.unique(range_of[order], return_index=True)
            offsets = pa.array(np.append(starts, len(codes)).astype(np.int32))
            n, in_target, shared = (c[order] for c in group.counts())
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(filled.astype(np.int32)),
                "group": pa.array([batch["group"][at].as_py()] * len(filled), pa.int64()),
                **{name: pa.ListArray.from_arrays(offsets, pa.array(values)) for name, values in (
                    ("codes", codes.view(np.int64)), ("n", n.astype(np.int32)),
                    ("n_target", in_target.astype(np.int32)), ("shared", shared))}})


def add_up(counts: pa.Table) -> pa.Table:
    """For each group's codes of one range, the totals of all groups; 0 if one document has a code.

    ``known_words`` adds up to the number of words that two or more documents have.
    """
    def values(name: str) -> np.ndarray:
        return counts[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

    codes, at = np.unique(values("codes"), return_inverse=True)
    known = np.bincount(at, weights=1 + values("shared")) > 1
    sizes = pc.list_value_length(counts["codes"]).to_numpy()
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    totals = [pa.ListArray.from_arrays(offsets, pa.array(
        (np.bincount(at, weights=values(name)) * known).astype(np.int64)[at]))
        for name in ("n", "n_target")]
    known_words = np.zeros(len(counts), np.int64)
    known_words[0] = np.count_nonzero(known & (codes % 2 == 0))
    return pa.table([counts["group"], counts["range"], *totals, pa.array(known_words)],
                    names=["group", "range", "n", "n_target", "known_words"])


def score_group(documents: pa.Table, totals: pa.Table, every: int, in_target: int,
                vocabulary: int) -> pa.Table:
    """The mean losses of a group's documents under both models, without their own counts."""
    group = Group(documents, 0)
    totals = totals.take(pa.array(np.argsort(totals["range"].to_numpy())))
    target, sizes = group.target[group.document], group.sizes[group.document]
    own_word, own_pair = group.own(group.words), group.own(group.pairs)
    order = np.argsort(group.codes)
    scale = in_target / every

    def total(name: str) -> tuple[np.ndarray, np.ndarray]:
        """The totals of each word and of its pair."""
        by_code = np.empty(len(group.codes), np.int64)
        by_code[order] = totals[name].combine_chunks().flatten().to_numpy()
        return by_code[group.words], by_code[group.n_words:][group.pairs]

    n_word, n_pair = total("n")
    target_word, target_pair = total("n_target")

    def loss(word: np.ndarray, pair: np.ndarray, mass: np.ndarray) -> np.ndarray:
        # A pair's chance is (pair + SMOOTHING * single) / (before + SMOOTHING), with single =
        # (word + 1) / mass.  Each word of a text, its edge included, comes before another once,
        # so it may stand for its predecessor in the sum.
        word, pair = np.where(n_word > 0, word, 0), np.where(n_pair > 0, pair, 0)
        losses = np.log(word + SMOOTHING) - np.log(pair + SMOOTHING * (word + 1) / mass)
        return np.bincount(group.document, weights=losses) / group.sizes

    return pa.table({
        "row": group.rows, "n_words": group.sizes.astype(np.int64) - 1,
        "target_loss": loss(target_word - own_word * target, target_pair - own_pair * target,
                            in_target - sizes * target + vocabulary),
        "background_loss": loss((n_word - own_word) * scale, (n_pair - own_pair) * scale,
                                (every - sizes) * scale + vocabulary)})


def with_target(groups: DataFrame, target: DataFrame) -> DataFrame:
    """Packed groups with ``target``, which tells for each document if it is of the target domain.

    Only the documents' keys are shuffled to look them up, not their words.
    """
    chosen = target.toDF("chosen").filter(F.col("chosen").isNotNull()).distinct()
    found = groups.select("group", F.posexplode("key").alias("at", "key")).join(
        chosen, F.col("key") == F.col("chosen"), "left")
    marks = found.groupBy("group").agg(F.sort_array(F.collect_list(F.struct(
        "at", F.col("chosen").isNotNull().alias("target")))).getField("target").alias("target"))
    return groups.drop("key").join(stored(marks), "group")


def score_likeness(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id",
                   slices: int = 3, into: str = "loss") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, target_loss and background_loss.

    ``target`` lists the keys of the target domain's documents in its only column.  The
    background is all of ``docs``.  Losses are means over a text's words and its end.  NULL texts
    and texts without words have NULL losses.  A repeated row counts as another document.
    More ``slices`` take less disk and more time; results are the same.
    """
    # Rows of equal key and text have equal losses, so they may share a row here.
    row = F.xxhash64(column(docs, key), column(docs, text))
    hashed = docs.filter(column(docs, text).rlike(r"\S")).select(
        row.alias("row"), column(docs, key).alias("key"), F.concat(
            F.transform(words_of(column(docs, text)), lambda w: F.xxhash64(w)),
            F.array(F.lit(EDGE).cast("long"))).alias("words"))
    key_type = docs.schema[key].dataType.simpleString()
    groups = with_target(stored(hashed.mapInArrow(
        pack_documents, f"rows array<long>, key array<{key_type}>, sizes array<int>, "
        "vocabulary array<long>, words array<int>").withColumn(
        "group", F.monotonically_increasing_id())), target)

    def summed(sizes: Column) -> Column:
        return F.coalesce(F.sum(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, n: a + n)),
                          F.lit(0))

    every, in_target = groups.select(summed(F.col("sizes")), summed(F.zip_with(
        "sizes", "target", lambda n, t: F.when(t, n).otherwise(0)))).first()
    ranges = every // WORDS_AT_A_TIME + 1
    totals = reduce(DataFrame.union, [stored(groups.mapInArrow(
        partial(count_groups, ranges=ranges, part=part, slices=slices),
        "range int, group long, codes array<long>, n array<int>, n_target array<int>, "
        "shared array<boolean>").groupBy("range").applyInArrow(
        add_up, "group long, range int, n array<long>, n_target array<long>, known_words long"))
        for part in range(slices)])
    # Words of one document only are as good as unknown; together they count as one.
    vocabulary = (totals.agg(F.sum("known_words")).first()[0] or 0) + 1

    def slice_of(rows: DataFrame, part: int) -> GroupedData:
        return rows.filter(F.pmod(F.xxhash64("group"), F.lit(slices)) == part).groupBy("group")

    means = reduce(DataFrame.union, [stored(
        slice_of(groups, part).cogroup(slice_of(totals, part)).applyInArrow(
            lambda documents, found: score_group(documents, found, every, in_target, vocabulary),
            "row long, n_words long, target_loss double, background_loss double"))
        for part in range(slices)])
    at = free_name(docs, "row")
    means = means.groupBy(F.col("row").alias(f"{at}_")).agg(F.struct(*[
        F.max(c).alias(c) for c in ("n_words", "target_loss", "background_loss")]).alias("means"))
    scored = docs.withColumn(at, row).join(means, F.col(at) == F.col(f"{at}_"), "left")
    return scored.select(*[column(scored, c) for c in docs.columns if c != into], F.struct(
        F.coalesce("means.n_words", F.lit(0).cast("long")).alias("n_words"),
        F.col("means.target_loss"), F.col("means.background_loss")).alias(into))
