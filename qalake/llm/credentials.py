"""Credentials in texts: known forms, and strings that pass tests of randomness.

Known forms are found by pattern, among them keys whose issuers mark them.  Other long strings in which an encoding shows (hex,
base 32, base 36 or base 64) go through three tests that a random string passes: its
symbols are evenly used (chi-squared), symbols of the upper and lower half of the alphabet
alternate as chance has it (runs), and neighbours do not correlate (serial correlation).
How random a string must look is set per class of length so that few of the strings
reported are expected to be ordinary ones.

All work is done by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake.llm.texts import column, cut

# Kind: pattern, the group whose length counts, its least length.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# Forms by which issuers mark their keys: GitHub, Slack, Stripe, Google, AWS, private key files.
ISSUED = (r"(?<![A-Za-z0-9])(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,}"
          r"|xox[abeoprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{35}"
          r"|(?i:aws_?secret_?(?:access_?)?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9/+]{40}"
          r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----)")
# A text without a match of this has none of the form that would count.
HINTS = {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
         "access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}"}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
HEX = "0123456789abcdef"
BASE36 = "0123456789" + LETTERS
BASE64 = LETTERS.upper() + LETTERS + "0123456789+/"
BINS = 100
# Fewer strings than this say little about how many of them are random.
FEW_STRINGS = 30
STEP = 64


def found_spans(text: Column, pattern: str, group: int, least: int, hint: str,
                kind: str) -> Column:
    """Leftmost matches that do not overlap, those kept whose group is long enough.

    An array of (start, stop, kind, value); positions count code points.  The gaps between
    matches and the matches themselves add up to positions; sums are kept per block of
    STEP matches, so that texts with very many matches stay cheap.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length)

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, n: a + n)

    def place(parts: Column) -> Column:
        steps, blocks = parts.steps, parts.blocks

        def span(value: Column, i: Column) -> Column:
            block = (i / STEP).cast("int")
            stop = (total(F.slice(blocks, F.lit(1), block))
                    + total(F.slice(steps, block * STEP + 1, i - block * STEP + 1)))
            return F.struct((stop - F.char_length(value)).alias("start"), stop.alias("stop"),
                            F.lit(kind).alias("kind"), value.alias("value"),
                            F.get(parts.sizes, i).alias("size"))

        return F.filter(F.transform(parts["values"], span), lambda s: s.size >= least)

    def with_blocks(parts: Column) -> Column:
        last = ((F.size(parts.steps) - 1) / STEP).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last),
                             lambda b: total(F.slice(parts.steps, b * STEP + 1, F.lit(STEP))))
        return F.struct(parts.steps.alias("steps"), parts["values"].alias("values"),
                        parts.sizes.alias("sizes"), blocks.alias("blocks"))

    def once(value: Column, use) -> Column:
        """Names an intermediate value, so that it is computed once."""
        return F.element_at(F.transform(F.array(value), use), 1)

    parts = once(F.struct(gaps.alias("gaps"), values.alias("values"), sizes.alias("sizes")),
                 lambda p: F.struct(
                     F.transform(p["values"], lambda v, i: (F.get(p.gaps, i) + F.char_length(v))
                                 .cast("long")).alias("steps"),
                     p["values"].alias("values"), p.sizes.alias("sizes")))
    spans = once(once(parts, with_blocks), place)
    return F.when(F.regexp_like(text, F.lit(hint)), spans)


def normal_tail(z: Column) -> Column:
    """Chance of a standard normal value above z, within 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def randomness(value: Column) -> Column:
    """Chance that a random string looks at least as odd as ``value``; NULL without encoding.

    The three tests' chances are combined by Fisher's method.  Letters of one case alone
    are taken for words, not for an encoding.
    """
    lower = F.lower(value)
    one_case = (value == lower) | (value == F.upper(value))
    mixed = value.rlike("[0-9]") | (value.rlike("[A-Z]") & value.rlike("[a-z]"))
    alphabet = (F.when(~mixed, F.lit(None)).when(one_case & lower.rlike("^[0-9a-f]+$"), HEX)
                .when(value.rlike("^[A-Z2-7]+$"), LETTERS.upper() + "234567")
                .when(one_case & lower.rlike("^[0-9a-z]+$"), BASE36).otherwise(BASE64))
    plain = (F.when((F.length(alphabet) == 16) | (F.length(alphabet) == 36), lower)
             .otherwise(F.translate(value, "-_", "+/")))

    def tests(t: Column) -> Column:
        n, size = F.length(t.text).cast("double"), F.length(t.alphabet).cast("double")
        squares = F.aggregate(
            F.split(t.alphabet, ""), F.lit(0.0), lambda a, c: a + F.when(c == "", 0.0).otherwise(
                F.pow(n - F.length(F.replace(t.text, c, F.lit(""))), F.lit(2.0))))
        df = size - 1
        even = ((F.cbrt((size / n * squares - n) / df) - (1 - 2 / (9 * df)))
                / F.sqrt(2 / (9 * df)))
        ranks = F.transform(F.filter(F.split(t.text, ""), lambda c: c != ""),
                            lambda c: F.instr(t.alphabet, c) - (size + 1) / 2)

        def pairs(r: Column) -> Column:
            ahead = F.slice(r, F.lit(2), F.size(r) - 1)
            here = F.slice(r, F.lit(1), F.size(r) - 1)
            turns = F.zip_with(here, ahead, lambda a, b: F.when((a > 0) != (b > 0), 1.0)
                               .otherwise(0.0))
            products = F.zip_with(here, ahead, lambda a, b: a * b)
            add = [F.aggregate(x, F.lit(0.0), lambda a, v: a + v) for x in (turns, products)]
            runs = (add[0] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            serial = add[1] / (F.sqrt(n - 1) * (size * size - 1) / 12)
            return runs * runs + serial * serial

        both = F.element_at(F.transform(F.array(ranks), pairs), 1)
        log_p = F.log(F.greatest(normal_tail(even), F.lit(1e-300))) - both / 2
        return F.exp(log_p) * (1 - log_p)

    named = F.struct(plain.alias("text"), alphabet.alias("alphabet"))
    return F.when(alphabet.isNotNull(), F.element_at(F.transform(F.array(named), tests), 1))


def length_class(span: Column) -> Column:
    return F.floor(F.log2(span.stop - span.start)).cast("int")


def thresholds(counts: list[tuple[int, int, int]], false_share: float) -> dict[int, float]:
    """Least randomness to report per class of length, from (class, bin, count) rows.

    Random strings spread evenly over the bins and ordinary ones crowd the lowest, so the
    upper half tells how many random ones there are.  The threshold is the lowest at which
    at most ``false_share`` of the strings above it are in excess of that number.  Classes of
    few strings take the threshold of all classes together.
    """
    classes: dict[int, list[int]] = {}
    for kind, at, n in counts:
        classes.setdefault(kind, [0] * BINS)[min(at, BINS - 1)] += n

    def threshold(bins: list[int]) -> float:
        random = 2 * sum(bins[BINS // 2:])
        above = [sum(bins[i:]) for i in range(BINS)]
        fits = [i for i in range(BINS // 2 + 1)
                if above[i] and random * (1 - i / BINS) >= (1 - false_share) * above[i]]
        return min(fits, default=BINS // 2) / BINS

    common = threshold([sum(n) for n in zip(*classes.values(), strict=True)] or [0] * BINS)
    return {kind: common if sum(bins) < FEW_STRINGS else threshold(bins)
            for kind, bins in classes.items()}


def find_credentials(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     false_share: float = 0.1) -> DataFrame:
    """Credentials of every text: (key, spans), one row per row of ``docs``.

    ``spans`` is an array of (start, stop, kind) in order of start; kinds are those of
    FORMS, ``issued`` and ``random``.  A random string that overlaps a known form is left out,
    an issued one is not.  NULL
    and empty texts have no spans.
    """
    body = F.coalesce(column(docs, text), F.lit(""))
    known = [found_spans(body, p, g, n, HINTS[k], k) for k, (p, g, n) in FORMS.items()]
    known.append(found_spans(body, ISSUED, 0, 0, ISSUED, "issued"))
    strings = F.transform(
        found_spans(body, CANDIDATE, 0, 20, CANDIDATE, "random"), lambda s: F.struct(
            s.start.alias("start"), s.stop.alias("stop"), randomness(s.value).alias("p")))
    shape = "array<struct<start:bigint,stop:bigint,kind:string>>"
    none = F.array().cast(shape)
    known = [F.coalesce(F.transform(k, lambda s: F.struct(
        s.start.alias("start"), s.stop.alias("stop"), s.kind.alias("kind"))), none) for k in known]
    scanned = docs.select(column(docs, key).alias("key"), F.concat(*known).alias("known"),
                          strings.alias("strings"))
    free = F.filter("strings", lambda s: s.p.isNotNull() & ~F.exists(
        "known", lambda k: (k.start < s.stop) & (s.start < k.stop)))
    scanned = cut(scanned.select("key", "known", free.alias("strings")))
    bins = (scanned.select(F.explode("strings").alias("s"))
            .groupBy(length_class(F.col("s")).alias("c"), F.floor(F.col("s.p") * BINS).alias("b"))
            .count().collect())
    limits = thresholds([(r.c, int(r.b), r["count"]) for r in bins], false_share)
    limit = F.create_map(*[F.lit(x) for c, t in limits.items() for x in (c, t)]) if limits else None
    random = none if limit is None else F.coalesce(F.transform(
        F.filter("strings", lambda s: s.p >= limit[length_class(s)]),
        lambda s: F.struct(s.start.alias("start"), s.stop.alias("stop"),
                           F.lit("random").alias("kind"))), none)
    order = {k: i for i, k in enumerate([*FORMS, "issued", "random"])}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    spans = F.array_sort(F.transform(F.concat("known", random), lambda s: F.struct(
        s.start.alias("start"), rank[s.kind].alias("rank"), s.stop.alias("stop"),
        s.kind.alias("kind"))))
    return scanned.select(F.col("key").alias(key), F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), s.stop.alias("stop"), s.kind.alias("kind"))).alias("spans"))
