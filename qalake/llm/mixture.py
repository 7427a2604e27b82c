"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of equal source, language and topic.  Starting from the tokens
that each cell has, cell weights are raked: scaled to the target shares of the sources,
then of the languages, then of the topics, again and again until all three agree.  The
weights, scaled to the token budget, say how often a cell's documents are drawn on average.
Documents of scarce cells may be drawn more than once, as the targets could not be met
otherwise.  All work is done by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalake.llm.texts import column, cut, free_name

# Frequent content words by topic, in English, German, French and Spanish.
TOPICS = {
    "law": """license licensed court law contract version terms lizenz gesetz vertrag licence
        loi contrat licencia ley contrato""",
    "technology": """password token secret code software data server mail computer passwort
        daten rechner logiciel données serveur datos servidor""",
    "business": """price market company bank money order preis markt firma geld prix marché
        entreprise argent precio mercado empresa dinero""",
    "science": """study research theory energy water cell studie forschung energie wasser étude
        recherche énergie eau estudio energía agua""",
}
CELL = ["source", "language", "topic"]
ROUNDS_PER_JOB = 3
# Up to so many cells (a few MB) are raked in one task, without shuffles.
FEW_CELLS = 100_000


def topic_of(text: Column) -> Column:
    """The topic with the most of its words in a text; the first in case of a tie.

    ``general`` if there are none.  Each word counts once.
    """
    words = F.array_distinct(F.split(F.lower(text), r"[\s.,;:!?\"()]+"))
    every = [w for listed in TOPICS.values() for w in listed.split()]
    found = F.array_intersect(words, F.array(*map(F.lit, every)))

    def best(hits: Column) -> Column:
        scores = F.array(*[F.struct(
            F.size(F.array_intersect(hits, F.array(*map(F.lit, listed.split())))).alias("n"),
            F.lit(-i).alias("order"), F.lit(name).alias("topic"))
            for i, (name, listed) in enumerate(TOPICS.items())])
        return F.when(F.size(hits) > 0, F.array_max(scores).topic).otherwise("general")

    return F.coalesce(F.element_at(F.transform(F.array(found), best), 1), F.lit("general"))


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` in one partition if they are few, else as they are."""
    return rows.coalesce(1) if rows.count() <= FEW_CELLS else rows


def token_weight(text: Column) -> Column:
    """Words of a text, as the measure of its tokens; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def tempered_targets(cells: DataFrame, name: str, exponent: float) -> DataFrame:
    """Target shares (name, target) that flatten the present ones by an exponent."""
    sums = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), F.lit(exponent))
                                   .alias("t"))
    return sums.join(F.broadcast(sums.agg(F.sum("t").alias("all"))), F.lit(True)).select(
        name, F.try_divide("t", "all").alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001,
         rounds: int = 100) -> DataFrame:
    """``cells`` with a column ``weight``: the factor by which each cell's tokens count.

    ``cells`` has one row per cell with its ``tokens``; ``targets`` gives per column a table
    (column, target) of shares.  A value without a target gets weight 0.  Stops when a
    round changes no weight by more than ``tolerance`` of it; targets that contradict each
    other end with the last table's shares.
    """
    total = cells.agg(F.sum("tokens").cast("double")).first()[0] or 0.0
    out = gathered(cells).withColumn("weight", F.lit(1.0))
    for name, table in targets.items():
        goal = gathered(table.select(F.col(name).alias("v"),
                                     F.col("target").alias(f"{name}_target")))
        out = out.join(goal, F.col(name).eqNullSafe(F.col("v")), "left").drop("v")
    out = gathered(cut(out))
    for _ in range(0, rounds, ROUNDS_PER_JOB):
        for _ in range(ROUNDS_PER_JOB):
            out = out.withColumn("before", F.col("weight"))
            for name in targets:
                now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(name))
                goal = F.coalesce(f"{name}_target", F.lit(0.0)) * total
                out = out.withColumn("now", now).withColumn("weight", F.when(
                    F.col("now") > 0, F.col("weight") * goal / F.col("now")).otherwise(0.0))
        out = gathered(cut(out))
        worst = out.filter("weight > 0").agg(
            F.max(F.abs(F.col("before") / F.col("weight") - 1))).first()[0]
        if worst is None or worst <= tolerance:
            break
    return out.select(*cells.columns, "weight")


def mix_documents(docs: DataFrame, text: str = "text", key: str = "doc_id",
                  source: str = "source", language: str = "lang", topic: Column | None = None,
                  share: float = 0.5, exponent: float = 0.5,
                  targets: dict[str, DataFrame] | None = None, seed: int = 7,
                  into: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``into``: topic, tokens, expected, draws.

    ``draws`` is how often the document is in the sample, ``expected`` the mean of that.

    ``targets`` may hold tables (source | language | topic, target) of token shares; for
    the rest, present shares are flattened by ``exponent``.  The sample's expected tokens
    are ``share`` of all.  Chance depends on a document's key and ``seed`` only, so repeated
    rows stay or go together.  NULL counts as a source, language or topic of its own.  Texts
    without words have no tokens and are drawn like the others of their cell; if no text has
    words, nothing is drawn.
    """
    body = column(docs, text)
    found = F.struct(column(docs, source).alias("source"), column(docs, language)
                     .alias("language"), (topic_of(body) if topic is None else topic)
                     .alias("topic"), token_weight(body).alias("tokens"))
    cells = gathered(cut(docs.select(found.alias("c")).groupBy(*[f"c.{c}" for c in CELL])
                         .agg(F.sum("c.tokens").alias("tokens"))))
    given = targets or {}
    goals = {c: given[c] if c in given else cut(tempered_targets(cells, c, exponent))
             for c in CELL}
    raked = rake(cells, goals, tolerance=0.01)
    total, weighted = raked.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("weight"))).first()
    scale = share * total / weighted if weighted else 0.0
    cell, mean = free_name(docs, "cell"), free_name(docs, "expected")
    odds = raked.select(F.struct(*CELL).alias(f"{cell}_"), (F.col("weight") * scale).alias(mean))
    mixed = docs.withColumn(cell, found)
    same = F.struct(*[F.col(cell)[c].alias(c) for c in CELL]).eqNullSafe(F.col(f"{cell}_"))
    mixed = mixed.join(F.broadcast(odds) if odds.count() <= FEW_CELLS else odds, same, "left")
    chance = F.pmod(F.xxhash64(column(mixed, key), F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return mixed.select(*[column(mixed, c) for c in docs.columns if c != into], F.struct(
        F.col(cell).topic.alias("topic"), F.col(cell).tokens.alias("tokens"),
        F.col(mean).alias("expected"), (F.floor(mean) + (chance < F.col(mean) - F.floor(mean))
                                        .cast("int")).cast("int").alias("draws")).alias(into))


def sample_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The documents that ``mix_documents`` draws, each as often as drawn, columns unchanged."""
    into = free_name(docs, "mix")
    mixed = mix_documents(docs, into=into, **settings)
    draws = F.array_repeat(F.lit(True), column(mixed, into).draws)
    return mixed.select(*[column(mixed, c) for c in docs.columns], F.explode(draws).alias(into)
                        ).drop(into)
