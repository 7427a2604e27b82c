"""Removes lines that repeat an earlier line, word for word or nearly.

An exact set-similarity join on the lines' words.  Lines of equal words are merged first.  The
words of each remaining line are dealt into parts by their hashes.  Each word that only one of
two lines has spoils one part at most, so lines that are similar enough share a whole part, and
only such lines are compared.  A part holds several words, so lines seldom share one by chance,
however often each word occurs: the join's work grows with the lines and their similar
versions, not with the frequency of words.

All work is done by DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalake.llm.texts import column, free_name, stored

SIMILARITY = 0.8
GROWTH = 2.0  # how much larger the sets of a level are than those of the one below
SMALL = -1  # the level of sets that differ from similar ones of this level in one word at most
PAIRS_AT_A_TIME = 2_000_000


def split_words(line: Column) -> Column:
    """The words of a line in lower case.  Lines with single spaces only need no pattern."""
    uneven = line.startswith(" ") | line.endswith(" ")
    for gap in ["  ", "\t", "\r", "\f", "\v"]:
        uneven = uneven | line.contains(gap)
    return F.when(uneven, F.split(F.btrim(F.lower(line), F.lit(" \t\r\f\v")), r"\s+")
                  ).otherwise(F.split(F.lower(line), " "))


def has_words(line: Column) -> Column:
    return line.rlike(r"\S")


def lines_with_words(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Lines that aren't blank, with their places (doc, at), where there is a key."""
    lines = docs.filter(column(docs, key).isNotNull()).select(
        column(docs, key).alias("doc"),
        F.posexplode(F.split(column(docs, text), "\n")).alias("at", "line"))
    return lines.filter(has_words(F.col("line")))


def word_codes(line: Column) -> Column:
    """The different words of a line as sorted hashes; bits 32 to 35 are a word's length."""

    def code(word: Column) -> Column:
        length = F.least(F.octet_length(word), F.lit(15)).cast("long")
        return F.xxhash64(word).bitwiseAND(F.lit(~(15 << 32))).bitwiseOR(F.shiftleft(length, 32))

    return F.sort_array(F.array_distinct(F.transform(split_words(line), code)))


def word_numbers(codes: Column) -> Column:
    """The upper half of each code, which is enough to compare two lines."""
    return F.transform(codes, lambda c: F.shiftright(c, 32).cast("int"))


def most_different(both: Column, similarity: float) -> Column:
    """How many words at most are in only one of two similar sets of so many words together."""
    return F.floor(both * ((1 - similarity) / (1 + similarity)) + 1e-9).cast("int")


def smallest_with_two(similarity: float) -> int:
    """The least size of a set for which a similar one, not larger, may differ in two words."""
    return math.ceil((1 + similarity) / max(1 - similarity, 1e-9) - 1e-6)


def with_keys(sets: DataFrame, similarity: float) -> DataFrame:
    """Rows (doc, at, n, level, bits, whole, keys) of word sets (digest, doc, at, words).

    Sets fall into levels by size, and a pair belongs to the level of its larger set; a set has a
    row for each level that it may find similar ones in.  A level has a fixed number of parts,
    into which words are dealt.  Where d words differ, all but d parts are equal, so among the
    first d + 1 parts of each set, in an order common to all, one is equal.  Parts with the most
    letters come first, as they are the rarest.  In the level SMALL, each word is a part.

    ``bits`` tells for each of 64 bits whether an odd number of words falls on it: two sets
    differ in at least as many words.  ``whole`` is a hash of all words.
    """
    least = smallest_with_two(similarity)
    n, level, word = F.col("n"), F.col("level"), F.col("word")
    largest = F.floor(n / similarity + 1e-9)

    def level_of(size: Column) -> Column:
        return F.when(size < least, SMALL).otherwise(
            F.floor(F.log(size / least) / math.log(GROWTH) + 1e-9).cast("int"))

    top = F.ceil(F.pow(F.lit(GROWTH), level + 1) * least + 1e-6)
    n_parts = F.floor(most_different(top * 2, similarity) * 1.25 + 2)
    n_keys = most_different(n + F.least(largest, top), similarity) + 1
    leveled = sets.withColumn("n", F.size("words")).withColumn(
        "level", F.explode(F.sequence(level_of(n), level_of(largest)))).withColumn(
        "n_parts", n_parts)
    line = ["digest", "doc", "at", "n", "level"]
    # The upper bits of a word's number choose its part.
    part = F.when(level == SMALL, word.cast("long")).otherwise(
        F.shiftright((word.cast("long") + (1 << 31)) * F.col("n_parts"), 32))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"),
                          F.shiftright(word, 4).bitwiseAND(F.lit(63)))
    # Sets come dealt by their digest, so neither grouping moves them.
    parts = leveled.select(*line, "n_parts", F.explode("words").alias("word")).groupBy(
        *line, part.alias("part")).agg(
        F.bit_xor(F.xxhash64("word", "level")).alias("key"), F.bit_xor(bit).alias("bits"),
        F.sum(-word.bitwiseAND(F.lit(15))).alias("order"))
    dealt = parts.groupBy(*line).agg(
        F.bit_xor("bits").alias("bits"), F.bit_xor("key").alias("whole"),
        F.sort_array(F.collect_list(F.struct("order", "key"))).alias("parts"),
        F.collect_list("part").alias("filled"))
    empty = F.transform(F.array_except(F.sequence(F.lit(0).cast("long"), n_parts - 1),
                                       F.col("filled")), lambda p: F.xxhash64(p, level))
    keys = F.col("parts.key")
    return dealt.select("doc", "at", "n", "level", "bits", "whole", F.when(
        level == SMALL, keys).when(F.size(keys) >= n_keys, F.slice(
            keys, F.lit(1), n_keys)).otherwise(F.slice(
                F.concat(keys, F.sort_array(empty)), F.lit(1), n_keys)).alias("keys"))


def one_word_more(keyed: DataFrame, similarity: float) -> DataFrame:
    """The later places of similar pairs of small sets, which differ in one word."""
    n = F.col("n")
    small = keyed.filter(F.col("level") == SMALL)
    longer = small.filter((n - 1) >= n * similarity - 1e-9).select(
        F.struct("doc", "at").alias("place"), "whole", F.explode("keys").alias("key")).select(
        "place", F.col("whole").bitwiseXOR(F.col("key")).alias("rest"))
    shorter = small.select(F.struct("doc", "at").alias("other"), F.col("whole").alias("rest"))
    return longer.join(shorter, "rest").select(F.greatest("place", "other").alias("place"))


def may_be_similar(a: Column, b: Column, similarity: float) -> Column:
    """Whether the sizes and bits of two sets allow that they are similar."""
    differ = (a.n + b.n) * ((1 - similarity) / (1 + similarity)) + 1e-9
    return ((F.least(a.n, b.n) >= F.greatest(a.n, b.n) * similarity - 1e-9)
            & (F.bit_count(a.bits.bitwiseXOR(b.bits)) <= differ))


def similar(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The later places of the pairs (a, b) whose lines are similar by their whole word sets.

    Most pairs of long lines that share a part by chance go by their sketches.  The others carry
    word sets through a shuffle, so they are compared in slices of about PAIRS_AT_A_TIME, each of
    which frees its disk before the next.
    """
    pairs = stored(pairs.distinct())
    places = stored(pairs.select(F.explode(F.array("a", "b")).alias("place")).distinct()
                    .select("place.*"))
    # A million places take some 50 MB; beyond that, the lines are shuffled.
    few = places.count() <= 1_000_000
    sets = stored(lines.join(F.broadcast(places) if few else places, ["doc", "at"], "left_semi")
                  .select(F.struct("doc", "at").alias("place"),
                          word_numbers(word_codes(F.col("line"))).alias("words")).distinct())
    pairs = stored(alike_in_sketch(pairs, sets, similarity))
    slices = pairs.count() // PAIRS_AT_A_TIME + 1
    return reduce(DataFrame.union, [similar_slice(
        pairs.filter(F.pmod(F.xxhash64("a", "b"), F.lit(slices)) == i), sets, similarity)
        for i in range(slices)]).distinct()


def sketches(sets: DataFrame) -> DataFrame:
    """Rows (place, n, sketch) of word sets (place, words).

    A sketch tells for each of 256 bits whether an odd number of words falls on it, so two sets
    differ in at least as many words as their sketches in bits.
    """
    word = F.col("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"),
                          F.shiftright(word, 4).bitwiseAND(F.lit(63)))
    quarter = F.shiftright(word, 10).bitwiseAND(F.lit(3))
    # A place has several sets where documents share a key.
    return sets.select("place", F.size("words").alias("n"), F.xxhash64("words").alias("digest"),
                       F.explode("words").alias("word")).groupBy("place", "n", "digest").agg(*[
        F.bit_xor(F.when(quarter == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"q{i}")
        for i in range(4)]).select("place", "n", F.struct("q0", "q1", "q2", "q3").alias("sketch"))


def alike_in_sketch(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sketches allow that they are similar."""
    known = stored(sketches(sets))
    joined = pairs.join(known.toDF("a", "na", "sa"), "a").join(known.toDF("b", "nb", "sb"), "b")
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"sa.q{i}").bitwiseXOR(F.col(f"sb.q{i}")))
                                     for i in range(4)])
    return joined.filter(differ <= (F.col("na") + F.col("nb")) * (
        (1 - similarity) / (1 + similarity)) + 1e-9).select("a", "b").distinct()


def similar_slice(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    joined = (pairs.join(sets.select(F.col("place").alias("a"), F.col("words").alias("wa")), "a")
              .join(sets.select(F.col("place").alias("b"), F.col("words").alias("wb")), "b"))
    common = F.size(F.array_intersect("wa", "wb"))
    union = F.size("wa") + F.size("wb") - common
    return stored(joined.filter(common >= similarity * union - 1e-9)
                  .select(F.col("b").alias("place")).distinct())


def similar_to_earlier(keyed: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Places of lines that are similar to an earlier one of other words.

    ``keyed`` holds each word set at its first place, ``lines`` all lines.  Each line first meets
    only the earliest line of each of its keys.  That settles most versions of a much repeated
    line without pairing them with each other; the lines left open then meet all earlier ones.
    """
    same = Window.partitionBy("key").orderBy("doc", "at")
    rows = keyed.filter(F.col("level") != SMALL).select(
        F.explode("keys").alias("key"), "doc", "at", "n", "bits")
    line, first = F.struct("doc", "at", "n", "bits"), F.col("first")
    shared = rows.select("*", F.row_number().over(same).alias("i"), F.first(line).over(same)
                         .alias("first"), F.lead("n").over(same).isNotNull().alias("more"))
    # The second of a key's lines needs no other than the first.
    shared = stored(shared.filter("i > 1").select(
        "key", line.alias("line"), "first", "i", "more",
        may_be_similar(first, line, similarity).alias("meets")).filter("meets or more or i > 2"))

    def place(of: str) -> Column:
        return F.struct(f"{of}.doc", f"{of}.at")

    settled = similar(shared.filter("meets").select(
        place("first").alias("a"), place("line").alias("b")), lines, similarity)
    left = shared.filter("i > 2").select("key", "i", "line", place("line").alias("place")).join(
        settled, "place", "left_anti").select("key", F.col("i").alias("j"), F.col("line").alias("later"))
    pairs = shared.select("key", "i", "line").join(left, "key").filter(
        (F.col("i") < F.col("j")) & may_be_similar(F.col("line"), F.col("later"), similarity))
    return settled.unionByName(similar(
        pairs.select(place("line").alias("a"), place("later").alias("b")), lines, similarity)
    ).unionByName(one_word_more(keyed, similarity))


def lines_to_keep(docs: DataFrame, text: str = "text", key: str = "doc_id",
                  similarity: float = SIMILARITY) -> DataFrame:
    """Which lines with words stay: (doc, kept), as bits of 64 lines each.

    A line goes if a line before it, by key and then by place in the text, has the same
    words but for a Jaccard similarity of ``similarity``, whether that line stays or not.
    """
    lines = lines_with_words(docs, text, key)
    codes = lines.select("doc", "at", word_codes(F.col("line")).alias("codes"))
    sets = (codes.select(F.xxhash64("codes").alias("digest"), F.struct(
        "doc", "at", word_numbers(F.col("codes")).alias("words")).alias("line"))
        .groupBy("digest").agg(F.min("line").alias("line")).select("digest", "line.*"))
    keyed = stored(with_keys(sets, similarity))
    again = similar_to_earlier(keyed, lines, similarity)
    kept = keyed.select(F.struct("doc", "at").alias("place")).join(
        again, "place", "left_anti").select("place.*")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % 64)
    return (kept.groupBy("doc", F.floor(F.col("at") / 64).cast("int").alias("block"))
            .agg(F.bit_or(bit).alias("bits")).groupBy("doc")
            .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("kept")))


def stays(line: Column, at: Column, kept: Column) -> Column:
    """Whether the line at a place of its text is blank or among those to keep."""
    bits = F.coalesce(F.try_element_at(kept, F.floor(at / 64).cast("int")), F.lit(0).cast("long"))
    return ~has_words(line) | (F.call_function("shiftright", bits, at % 64).bitwiseAND(F.lit(1)) == 1)


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                        similarity: float = SIMILARITY, least_words: int = 0) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, other columns unchanged.

    Blank lines stay, and so does everything in rows without a key.  Rows that share a key
    share their verdicts, so repeated rows stay alike.  A text whose lines all go keeps its
    blank ones only; NULL stays NULL.  Rows whose text loses lines and is left with fewer than
    ``least_words`` words go altogether.
    """
    doc, kept, new = (free_name(docs, name) for name in ("doc", "kept", "new"))
    keep = lines_to_keep(docs, text, key, similarity).toDF(doc, kept)
    joined = docs.join(keep, column(docs, key) == F.col(doc), "left")
    left = F.array_join(F.filter(F.split(column(joined, text), "\n"),
                                 lambda line, at: stays(line, at, F.col(kept))), "\n")
    known = column(joined, key).isNotNull()
    cleaned = joined.withColumn(new, F.when(known, left).otherwise(column(joined, text)))
    if least_words:
        shorter = F.char_length(new) < F.char_length(column(cleaned, text))
        n_words = F.size(F.regexp_extract_all(new, F.lit(r"\S+"), F.lit(0)))
        cleaned = cleaned.filter(~F.coalesce(shorter & (n_words < least_words), F.lit(False)))
    return cleaned.select(*[F.col(new).alias(c) if c == text else F.col(f"`{c}`")
                            for c in docs.columns])


def count_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: its key, its number of lines, and the places of repeated ones."""
    split = F.split(column(docs, text), "\n")
    places = F.filter(F.transform(split, lambda line, at: F.when(has_words(line), at)),
                      lambda at: at.isNotNull())
    rows = docs.select(column(docs, key).alias(key), F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
                       F.coalesce(places, F.array().cast("array<int>")).alias("places"))
    keep = lines_to_keep(docs, text, key, similarity)
    joined = rows.join(keep, column(rows, key) == F.col("doc"), "left")
    known = column(joined, key).isNotNull()
    gone = F.filter("places", lambda at: known & ~stays(F.lit("w"), at, F.col("kept")))
    return joined.select(column(joined, key), "n_lines", gone.alias("repeated"))
