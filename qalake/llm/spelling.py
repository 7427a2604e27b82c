"""Groups spelling variants: rare words one character away from a far more frequent one.

Near words are found by pivotal grams.  All words order their bigrams by rarity, and each
word's prefix holds its rarest three with all that tie with them.  Two pivots that do not
overlap are chosen from the prefix.  One inserted, deleted or replaced character leaves one
pivot unharmed, with all text on the pivot's far side from the change, and the other word
has that bigram in its own prefix.  So pivots are looked up in the prefixes of the other
words, at the same distance from the same end, and few pairs are left to verify.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake.llm.texts import column, stored

LETTERS = "[A-Za-zÀ-ÿ]"
# Up to here, counted from the end next to the pivot, text is compared in one part.
NEAR = 6
KEYS = "key bigint, pivot boolean, last int, word string, n bigint"


def letter_runs(text: Column, least_length: int = 1) -> Column:
    """The runs of Latin letters in a text, from a length on."""
    return F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))


def lower_a_to_z(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other letters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Changing single characters is slow, and most words have none but these.
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def prefix(word: str, ranks: dict[str, int]) -> tuple[int, list[int]]:
    """Rank of the third rarest bigram, and the places of all bigrams up to that rank."""
    order = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(order)[2]
    return last, [i for i, rank in enumerate(order) if rank <= last]


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two places, at least two apart, with the least total cost.

    Goes through the places in order and keeps the cheapest single place that ends before
    the present one.
    """
    best, single, waiting = None, None, None
    for place, cost in zip(places, costs, strict=True):
        # The place before may overlap this one, so it waits for its turn.
        if waiting and waiting[1] <= place - 2:
            single, waiting = min(filter(None, (single, waiting))), None
        if single and (best is None or single[0] + cost < best[0]):
            best = (single[0] + cost, single[1], place)
        single = min(filter(None, (single, waiting)), default=None)
        waiting = (cost, place)
    return best[1:]


def keys(word: str, place: int, from_end: bool, pivot: bool) -> list[int]:
    """What two words share when one bigram and all text on one side of it are the same.

    The change lies on the other side.  Either it comes after NEAR characters, which are
    then the same, or before, and then the rest is.  Lengths differ by at most one; pivots
    ask for all three lengths.
    """
    if from_end:
        word, place = word[::-1], len(word) - 2 - place
    cut = max(NEAR, place + 4)
    found = [f"{from_end:d}{place} {word[:cut]}"]
    for longer in (-1, 0, 1) if pivot else (0,):
        found.append(f"{from_end:d}{place} {word[:place + 2]} {word[cut - longer:]} "
                     f"{len(word) + longer}")
    return [xxhash.xxh64_intdigest(k.encode()) - (1 << 63) for k in found]


def gram_ranks(words: DataFrame) -> dict[str, tuple[int, int]]:
    """Rank by rarity, ties by text, and count of each bigram; the letters bound their number."""
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1),
                        lambda i: F.substring("word", i, 2))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    rows = sorted((r["count"], r.gram) for r in counts)
    return {gram: (rank, n) for rank, (n, gram) in enumerate(rows)}


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, near, near_n) of words exactly one change apart, in both directions.

    ``words`` has distinct words of at least four characters with their counts n.
    """
    shared = words.sparkSession.sparkContext.broadcast(gram_ranks(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {gram: rank for gram, (rank, _) in shared.value.items()}
        costs = {gram: n for gram, (_, n) in shared.value.items()}
        for batch in filter(len, batches):
            rows = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                last, places = prefix(word, ranks)
                first, second = pivots(places, [costs[word[i:i + 2]] for i in places])
                asked = keys(word, first, False, True) + keys(word, second, True, True)
                rows += [(k, True, last, word, n) for k in asked]
                rows += [(k, False, last, word, n) for i in places for end in (False, True)
                         for k in keys(word, i, end, False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.bool_(), pa.int32(), pa.string(), pa.int64()), strict=True)],
                names=["key", "pivot", "last", "word", "n"])

    keyed = stored(words.select("word", "n").mapInArrow(index, KEYS))
    p, q = keyed.filter("pivot").alias("p"), keyed.filter("not pivot").alias("q")
    # Pivots of the word whose prefix ends first are sure to be in the other's prefix.
    ahead = (F.col("p.last") < F.col("q.last")) | (
        (F.col("p.last") == F.col("q.last")) & (F.col("p.word") < F.col("q.word")))
    found = (p.join(q, "key").filter(ahead & (F.levenshtein("p.word", "q.word", 1) == 1))
             .select(F.col("p.word").alias("word"), F.col("p.n").alias("n"),
                     F.col("q.word").alias("near"), F.col("q.n").alias("near_n")).distinct())
    found = stored(found)
    return found.union(found.select("near", "near_n", "word", "n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every word that has a form: the end of its chain of forms.

    Each round doubles the steps that every word has gone.  Forms are ever more frequent,
    so chains are short and end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left")
        if further.filter("next is not null").isEmpty():
            return roots
        roots = stored(further.select("word", F.coalesce("next", "root").alias("root")))


def group_spellings(occurrences: DataFrame, word: str = "word", least_length: int = 7,
                    least_count: int = 2, factor: int = 10) -> DataFrame:
    """Words with their near words and the spelling they are variants of.

    ``occurrences`` has one row per occurrence of a word.  Words count from ``least_length``
    characters (four or more) and ``least_count`` occurrences on; NULL is no word.  Returns
    (word, form, root, n, n_near, form_n): ``form`` is the most frequent near word (ties:
    first in code-point order) if it is at least ``factor`` (two or more) times as frequent;
    ``root`` follows forms to the last one and is the word itself without any.
    """
    if least_length < 4 or factor < 2:
        raise ValueError("words need four characters and forms twice the count")
    counted = (occurrences.select(column(occurrences, word).alias("word"))
               .filter(F.char_length("word") >= least_length)
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count))
    counted = stored(counted)
    first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    near = stored(near_words(counted).groupBy("word").agg(
        F.max("n").alias("n"), F.count(F.lit(1)).alias("n_near"), first.alias("first")))
    is_form = -F.col("first.n") >= factor * F.col("n")
    near = near.select("word", "n_near", F.when(is_form, F.col("first.near")).alias("form"),
                       F.when(is_form, -F.col("first.n")).alias("form_n"))
    roots = follow_forms(near.filter("form is not null"))
    return (counted.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
