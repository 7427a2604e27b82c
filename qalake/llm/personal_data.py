"""Personal data in texts: checked forms, and spans on which several labelers agree.

E-mail and IP addresses, card numbers and international phone numbers are found by pattern
and checked.  Other numbers and names are only candidates.  Labelers look at each one's form,
at lists of known words, at the words around it and at the rest of the text, and vote for or
against personal data or abstain.  Expectation-maximisation over all candidates estimates how
far each labeler can be trusted, and the resulting probabilities train the classifier that
decides.

All work on texts is done by DataFrame expressions; the driver fits models to counts of
distinct votes, whose number is fixed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake.llm.credentials import found_spans
from qalake.llm.texts import column, stored

# Kind: pattern, and what a text needs for a match that can count.  The possessive repeats and
# the checks of the character before keep long runs from being tried from every character.
FORMS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "@[A-Za-z0-9-]"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]{1,40}\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}

FIRST_NAMES = """Adam Alice Anna Andreas Antonio Barbara Ben Brian Carlos Carmen Charles Charlotte
Christian Claire Claudia Daniel David Diego Elena Elizabeth Emily Emma Eric Fernando Francisco
François Frank George Hannah Hans Helen Isabel Jack Jacques James Jan Jane Javier Jean Jennifer
Jessica Joan John Jorge José Joseph Juan Julia Julie Karen Karl Kevin Klaus Laura Linda Lisa Louis
Lucas Lucía Luis Manuel Marco Maria María Marie Mark Martin Mary Michael Michel Miguel Monika
Nathalie Nicolas Oliver Olivier Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Rachel
Richard Robert Sabine Sarah Simon Sofia Sophie Stefan Stephen Susan Thomas Ursula William
Wolfgang""".split()
NOT_NAMES = """The This That These New North South East West San Saint United National Street Road
Avenue City University School Company Bank River Lake Island January February March April May June
July August September October November December Monday Tuesday Wednesday Thursday Friday Saturday
Sunday Der Die Das Les Los Las""".split()
TITLES = r"(?:[Nn]ame|Mr|Mrs|Ms|Dr|Prof|Herrn?|Frau|Mme|Señora?|Dear|[Ss]igned|[Cc]ontact|[Rr]egards)"

CANDIDATES = {
    # Digits of the other forms are left out: more than 12, a leading plus, dotted quadruples.
    "number": (r"(?<![0-9A-Za-z.@+()/-])\+?[0-9(](?:[\x20()./-]{0,2}[0-9]){6,}+(?![0-9A-Za-z@])",
               r"[0-9](?:[\x20()./-]{0,2}[0-9]){6}"),
    "name": (rf"\b(?!{TITLES}\b)[A-Z][a-zà-ÿ]++(?:\x20[A-Z]\.)?(?:\x20[A-Z][a-zà-ÿ]++){{1,2}}(?![A-Za-z0-9._%+-]*@)",
             rf"\b{TITLES}\b|\b(?=[A-Z])(?:{'|'.join(FIRST_NAMES)})\b"),
}
LABELERS = ["form", "listed", "before", "after", "company"]
# What speaks for (+) and against (-) personal data, per kind and labeler, in the candidate
# itself or in the words around it.
EVIDENCE = {
    ("number", "form"): (
        r"^\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^0[0-9]{1,4}[\x20/-]",
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2}|^[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|^97[89]|^[0-9]+\.[0-9]+$"),
    ("number", "before"): (
        r"(?i)\b(?:phone|tel|telefon|téléphone|teléfono|mobile|cell|call|fax|ssn|social security|passport|account|"
        r"konto|iban|patient|licen[cs]e)\b[^.!?]*$",
        r"(?i)(?:\b(?:isbn|issn|version|order|item|part|page|figure|chapter|build|port|year|doi|ticket)\b"
        r"[^.!?]*|[$€£#])$"),
    ("number", "after"): (r"(?i)^\W*(?:ext|home|work|mobile|extension)\b",
                          r"(?i)^\s*(?:%|€|\$|kg|km|mm|cm|eur|usd|people|times|years|bytes|pages)"),
    ("name", "listed"): (rf"^(?:{'|'.join(FIRST_NAMES)})\b", rf"\b(?:{'|'.join(NOT_NAMES)})\b"),
    ("name", "before"): (rf"\b{TITLES}\b\.?:?(?:\x20is)?\x20*$", r"(?i)\b(?:in|at|near|of the|visit)\x20$"),
    ("name", "after"): (r"(?i)^,?\x20(?:said|says|wrote|writes|lives|lived|born|works|phone|tel|e-?mail|aged)\b",
                        r"(?i)^\x20(?:inc|ltd|gmbh|corp|university|street|avenue|road|park)\b"),
}
AROUND = 40


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the last digit of a number checks the others, every second one doubled."""
    values = F.transform(F.filter(F.split(F.reverse(number), ""), lambda c: c != ""),
                         lambda c, i: c.cast("int") * (1 + i % 2))
    total = F.aggregate(values, F.lit(0), lambda a, v: a + v - F.when(v > 9, 9).otherwise(0))
    return total % 10 == 0


def passes(kind: str, value: Column) -> Column:
    """The check that a match of a form must pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    n = F.length(digits(value))
    if kind == "phone":
        return n.between(9, 15)
    return F.when(n.between(13, 19), luhn(digits(value))).otherwise(False)


def checked_spans(text: Column, kind: str) -> Column:
    """Spans of one form whose matches pass; NULL where none can be."""
    pattern, hint = FORMS[kind]
    found = F.filter(found_spans(text, pattern, 0, 0, hint, kind), lambda s: passes(kind, s.value))
    return F.transform(found, lambda s: F.struct(
        s.start.alias("start"), s.stop.alias("stop"), s.kind.alias("kind")))


def vote(kind: str, labeler: str, seen: Column) -> Column:
    """1 for personal data, -1 against, 0 abstains; evidence against it goes first."""
    if (kind, labeler) not in EVIDENCE:
        return F.lit(0)
    good, bad = EVIDENCE[kind, labeler]
    return F.when(seen.rlike(bad), -1).when(seen.rlike(good), 1).otherwise(0)


def candidate_spans(text: Column, kind: str, company: Column) -> Column:
    """Candidates with one vote per labeler; NULL where none can be."""
    pattern, hint = CANDIDATES[kind]
    spans = found_spans(text, pattern, 0, 0, hint, kind)
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
        F.right(g, F.lit(AROUND)).alias("end"), F.left(g, F.lit(AROUND)).alias("start")))
    around = F.zip_with(F.slice(gaps, F.lit(1), F.size(gaps) - 1),
                        F.slice(gaps, F.lit(2), F.size(gaps) - 1),
                        lambda a, b: F.struct(a.end.alias("before"), b.start.alias("after")))
    both = F.zip_with(spans, around, lambda s, g: F.struct(s.alias("span"), g.alias("around")))
    if kind == "number":
        both = F.filter(both, lambda c: (F.length(digits(c.span.value)) <= 12)
                        & ~c.span.value.rlike(r"^\+|[0-9]\.[0-9]+\.[0-9]+\.[0-9]"))
    return F.transform(both, lambda c: F.struct(
        c.span.start.alias("start"), c.span.stop.alias("stop"), F.lit(kind).alias("kind"),
        vote(kind, "form", c.span.value).alias("form"),
        vote(kind, "listed", c.span.value).alias("listed"),
        vote(kind, "before", c.around.before).alias("before"),
        vote(kind, "after", c.around.after).alias("after"), company.alias("company")))


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_labelers(votes: np.ndarray, counts: np.ndarray, trust: float = 0.9, belief: float = 20,
                 rounds: int = 500) -> np.ndarray:
    """Probability of personal data per distinct row of votes, by expectation-maximisation.

    Estimates per labeler how often its votes say yes for personal data and for the rest.
    Before any candidate is seen, ``belief`` votes of each are taken to be right at the rate
    ``trust``, so that few candidates don't teach nonsense.
    """
    yes, no = votes > 0, votes < 0
    p = sigmoid(2.0 * votes.sum(1))
    for _ in range(rounds):
        rates = []
        for mass, rate in ((p * counts, trust), ((1 - p) * counts, 1 - trust)):
            up, down = mass @ yes, mass @ no
            rates.append((up + belief * rate) / (up + down + belief))
        share = ((p * counts).sum() + 1) / (counts.sum() + 2)
        odds = (np.log(share / (1 - share)) + yes @ np.log(rates[0] / rates[1])
                + no @ np.log((1 - rates[0]) / (1 - rates[1])))
        moved, p = np.abs(sigmoid(odds) - p).max(), sigmoid(odds)
        if moved < 1e-7:
            break
    return p


def fit_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray,
                   penalty: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = sigmoid(features @ weights)
        slope = features.T @ (counts * (target - p)) - penalty * weights
        curve = (features.T * (counts * p * (1 - p))) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def feature_list(c: Column) -> list[Column]:
    """What the classifier sees of a candidate: its kind, its length and the votes."""
    length = F.least(c.stop - c.start, F.lit(32)) / 32
    votes = [F.when(c[v] == side, 1.0).otherwise(0.0) for v in LABELERS for side in (1, -1)]
    return [F.lit(1.0), F.when(c.kind == "name", 1.0).otherwise(0.0), length, *votes]


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id",
                       threshold: float = 0.9) -> DataFrame:
    """Personal data of every text: (key, spans), one row per row of ``docs``.

    ``spans`` is an array of (start, stop, kind), by kind in the order of FORMS and
    CANDIDATES, then by start; positions count code points.  Candidates count if some
    labeler votes for them and the classifier gives them ``threshold`` or more.  NULL and
    empty texts have no spans; repeated rows get equal ones.
    """
    none = F.array().cast("array<struct<start:bigint,stop:bigint,kind:string>>")
    votes = "".join(f",{v}:int" for v in LABELERS)
    no_votes = F.array().cast(f"array<struct<start:bigint,stop:bigint,kind:string{votes}>>")
    body = F.coalesce(column(docs, text), F.lit(""))
    known = docs.select(column(docs, key).alias("key"), body.alias("text"), F.concat(
        *[F.coalesce(checked_spans(body, k), none) for k in FORMS]).alias("known"))
    company = F.when(F.size("known") > 0, 1).otherwise(0)
    scanned = stored(known.select("key", "known", F.concat(*[
        F.coalesce(candidate_spans(F.col("text"), k, company), no_votes) for k in CANDIDATES])
        .alias("candidates")).withColumn("candidates", F.filter(
            "candidates", lambda c: F.greatest(*[c[v] for v in LABELERS[:-1]]) > 0)))
    each = scanned.select(F.explode("candidates").alias("c"))
    features = feature_list(F.col("c"))
    rows = each.select(*[F.col(f"c.{v}") for v in LABELERS], F.array(*features).alias("features")
                       ).groupBy(*LABELERS, "features").count().collect()
    added = none
    if rows:
        counts = np.array([r["count"] for r in rows], float)
        likely = fit_labelers(np.array([[r[v] for v in LABELERS] for r in rows]), counts)
        weights = fit_classifier(np.array([r.features for r in rows]), likely, counts).tolist()

        def score(c: Column) -> Column:
            return 1 / (1 + F.exp(-sum(w * f for w, f in zip(weights, feature_list(c), strict=True))))

        added = F.transform(F.filter("candidates", lambda c: score(c) >= threshold), lambda c: F.struct(
            c.start.alias("start"), c.stop.alias("stop"), c.kind.alias("kind")))
    return scanned.select(F.col("key").alias(key), F.concat("known", added).alias("spans"))
