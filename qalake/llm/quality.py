"""Document quality by weak supervision: rules vote or abstain, a model weighs them.

No rule decides alone.  Each looks at one property of a text and votes for good (1),
for bad (-1) or abstains (0).  Expectation-maximisation over all documents estimates how
often each rule votes for good and for bad documents, without labels, and a document
stays if its posterior probability of being good reaches a threshold.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from qalake.llm.texts import column, free_name, text_function

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals", "n_marks", "n_common", "n_plain"]
MEASURE_TYPE = StructType([StructField(m, LongType(), False) for m in MEASURES])
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = bytes(range(65, 91))

# Frequent function words of English, German, French and Spanish.
COMMON = """the of and to in that is was for it with as be on by this are or from at a an
der die das und ist ein eine nicht von zu mit auf für den im dem sich des
le la les et est un une des pour dans que qui sur avec du au en pas
el los las y es una por con para del se no lo su""".split()
COMMON_WORDS = frozenset(f.encode() for w in COMMON for f in (w, w.capitalize()))

# Rule: (numerator, denominator, good limit, bad limit); abstains between the limits.
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.01, 0.04),
    "common_words": ("n_common", "n_words", 0.08, 0.03),
    "plain_words": ("n_plain", "n_words", 0.75, 0.60),
    "capitals": ("n_capitals", "word_chars", 0.12, 0.40),
    "exclamations": ("n_marks", "n_words", 0.05, 0.25),
    "long_words": ("word_chars", "n_words", 6.5, 9.0),
    "repeated_words": ("n_repeat_words", "n_words", 0.10, 0.40),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.10, 0.50),
}


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words covered by a run of ``window`` words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    run = ids[:n]
    for k in range(1, window):
        # Renumbering keeps the product of both factors within 64 bits.
        run = np.unique(run, return_inverse=True)[1] if k > 1 else run
        run = run * len(numbers) + ids[k:n + k]
    _, at, count = np.unique(run, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k:n + k] |= count[at] > 1
    return int(covered.sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; all are 0 for NULL and empty texts."""
    raw = text or b""
    decoded = raw.decode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(decoded) - sum(map(decoded.count, SPACES)),
            sum(map(decoded.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(raw) - len(raw.translate(None, CAPITALS)),
            raw.count(b"!"), sum(map(COMMON_WORDS.__contains__, words)),
            sum(map(str.isalpha, decoded.split())))


def votes(measures: Column) -> list[Column]:
    """One column per rule: 1 good, -1 bad, 0 abstains (also where there are no words)."""
    found = []
    for part, whole, good, bad in RULES.values():
        share = measures[part] / F.nullif(measures[whole], F.lit(0))
        rising = good < bad
        found.append(F.when(share >= bad if rising else share <= bad, -1)
                     .when(share <= good if rising else share >= good, 1).otherwise(0))
    return found


def base_failed(measures: Column) -> Column:
    """Texts too short or too repetitive for any other rule to matter."""
    return ((measures.n_words < 50)
            | (100 * measures.n_repeat_words > 50 * measures.n_words))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 1000,
              tolerance: float = 1e-7) -> tuple[float, np.ndarray]:
    """Prior and vote weights by expectation-maximisation over distinct vote patterns.

    Returns the log-odds of a good document before any vote, and per rule the log-odds
    that a vote of -1, 0 or 1 adds.  An abstention adds nothing, and no rule may count
    against its own vote, which settles which of the two classes is the good one.  Starts
    from the share of good votes.
    """
    good = (1 + (patterns > 0).sum(1)) / (2 + (patterns != 0).sum(1))
    good = np.where((patterns < 0).any(1), good / 2, good)
    prior, weights = 0.0, np.zeros((patterns.shape[1], 3))
    for _ in range(rounds):
        accepts = []
        for mass in (good * counts, (1 - good) * counts):
            up, down = mass @ (patterns > 0), mass @ (patterns < 0)
            accepts.append((up + 1) / (up + down + 2))
        for_good, for_bad = np.maximum(accepts[0], accepts[1]), accepts[1]
        weights[:, 0] = np.log((1 - for_good) / (1 - for_bad))
        weights[:, 2] = np.log(for_good / for_bad)
        total = (good * counts).sum()
        prior = math.log((total + 1) / (counts.sum() - total + 1))
        odds = prior + np.take_along_axis(weights, patterns.T + 1, 1).sum(0)
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        moved, good = np.abs(new - good).max(), new
        if moved < tolerance:
            break
    return prior, weights


def score_quality(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: MEASURES, base_failed and p_good.

    Vote counts come from every document with ``base_failed`` false; the driver gets one
    row per distinct pattern of votes, of which there are at most 3 to the number of
    rules.  NULL and empty texts have no words and fail the base rules.  Rows are scored
    one by one, so repeated rows get the same score and other columns are not touched.
    """
    look = text_function(measure, MEASURE_TYPE)
    seen = docs.select(look(column(docs, text)).alias("m")).filter(~base_failed(F.col("m")))
    names = list(RULES)
    rows = (seen.select(*[v.alias(r) for r, v in zip(names, votes(F.col("m")), strict=True)])
            .groupBy(*names).count().collect())
    patterns = np.array([[row[r] for r in names] for row in rows], int).reshape(-1, len(names))
    counts = np.array([row["count"] for row in rows], float)
    odds, weights = fit_votes(patterns, counts) if rows else (0.0, np.zeros((len(names), 3)))
    measured = docs.withColumn(into, look(column(docs, text)))
    m = column(measured, into)
    total = F.lit(odds)
    for rule, vote in enumerate(votes(m)):
        bad, none, good = map(float, weights[rule])
        total += F.when(vote < 0, bad).when(vote > 0, good).otherwise(none)
    return measured.withColumn(into, F.struct(
        *[m[k].alias(k) for k in MEASURES], base_failed(m).alias("base_failed"),
        (1 / (1 + F.exp(-total))).alias("p_good")))


def keeps(quality: Column, threshold: float = 0.5) -> Column:
    """Whether a scored document stays."""
    return ~quality.base_failed & (quality.p_good >= threshold)


def drop_low_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the voting rules keep, columns unchanged."""
    into = free_name(docs, "quality")
    scored = score_quality(docs, text, into)
    return scored.filter(keeps(column(scored, into))).select(
        *[column(scored, c) for c in docs.columns])
