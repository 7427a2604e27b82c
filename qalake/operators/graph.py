"""Iterative graph algorithms as repeated DataFrame joins and aggregates.

Every iteration's result is cut from its lineage with a reliable
``checkpoint()`` into the cluster's checkpoint folder, so plans stay small
and a lost executor recomputes one iteration, not the whole history.
Convergence checks are single aggregate actions returning one number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.sources.storage import shared_scratch


def _cut(df: DataFrame) -> DataFrame:
    shared_scratch(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, once each, as (src, dst)."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
                         ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex, named by its smallest vertex id: (id, component).

    Alternates two ways of rewiring until nothing changes.  The large star links a
    vertex's larger neighbours to its smallest one, the small star its smaller
    neighbours and itself.  Both keep components whole, and the number of rounds grows
    with the logarithm of the component's size, for chains too.
    """
    pairs = edges.select(F.col("src").cast("long"), F.col("dst").cast("long"))
    pairs = pairs.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    vertices = _cut(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    links = _cut(_downwards(pairs.select(F.greatest("src", "dst").alias("u"),
                                         F.least("src", "dst").alias("v"))))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = _downwards(both.filter(F.col("v") > F.col("u")).join(least, "u")
                           .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = _cut(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = _cut(_downwards(small.unionByName(least.select("u", F.col("m").alias("v")))))
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return (vertices.join(links.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("v", "id").alias("component")))


def _downwards(links: DataFrame) -> DataFrame:
    """Each link from a larger to a smaller vertex once; links to oneself go."""
    return links.filter(F.col("u") > F.col("v")).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5,
             max_rounds: int = 500) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, weight): (id, score).

    Vertices are those on an edge.  Rank of vertices without out-edges is
    spread evenly over all vertices, so scores always sum to 1.  Iterates until
    the largest change of any score is below ``tol`` times that score.
    """
    w = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out_weight"))
    links = _cut(w.join(out, "src").select("src", "dst",
                                           (F.col("w") / F.col("out_weight")).alias("p")))
    nodes = _cut(w.select(F.col("src").alias("id")).union(w.select(F.col("dst").alias("id")))
                 .distinct().join(out.withColumnRenamed("src", "id"), "id", "left")
                 .select("id", F.col("out_weight").isNull().alias("dangling")))
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("score"))
    pr = _cut(nodes.select("id", "dangling", F.lit(1.0 / n).alias("pr")))
    for _ in range(max_rounds):
        dangling = pr.filter("dangling").select(F.coalesce(F.sum("pr"), F.lit(0.0))).scalar()
        contrib = (links.join(pr.select(F.col("id").alias("src"), "pr"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("pr") * F.col("p"))
                                                          .alias("c")))
        new = (pr.select("id", "dangling", F.col("pr").alias("old"))
               .join(contrib, "id", "left")
               .select("id", "dangling", "old",
                       (F.lit((1.0 - damping) / n)
                        + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling / F.lit(n)))
                       .alias("pr")))
        new = _cut(new)
        delta = new.agg(F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr"))).first()[0]
        pr = new.drop("old")
        if delta is None or delta < tol:
            break
    return pr.select("id", F.col("pr").alias("score"))


def resolve_roots(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Follows parent pointers to the root: (id, root_id, depth).

    ``nodes`` holds (id, parent) with parent NULL at a root; parents are
    existing ids.  Pointer doubling gives every vertex its 2^k-th ancestor and
    the distance to it, so a chain of length d resolves in log2(d) rounds.
    Walks that never reach a root end in a cycle: their root is the smallest
    id on that cycle and their depth counts the distinct vertices visited
    minus one (tail length plus cycle length minus one).
    """
    base = nodes.select("id", F.coalesce("parent", "id").alias("ptr"),
                        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("d"),
                        F.least(F.col("id"), F.coalesce("parent", "id")).alias("m"),
                        F.col("parent").isNull().alias("is_root"))
    cur = _cut(base)
    roots = cur.filter("is_root").select("id")
    n = cur.count()
    rounds = max_rounds or max(1, (max(n, 2) - 1).bit_length() + 1)
    levels = [cur.select("id", "ptr")]
    for _ in range(rounds):
        unresolved = (cur.join(roots.withColumnRenamed("id", "ptr"), "ptr", "left_anti")
                      .limit(1).count())
        if unresolved == 0:
            break
        nxt = (cur.alias("a").join(cur.alias("b"), F.col("a.ptr") == F.col("b.id"))
               .select(F.col("a.id"), F.col("b.ptr").alias("ptr"),
                       (F.col("a.d") + F.col("b.d")).alias("d"),
                       F.least(F.col("a.m"), F.col("b.m")).alias("m"),
                       F.col("a.is_root")))
        cur = _cut(nxt)
        levels.append(cur.select("id", "ptr"))
    done = cur.join(roots.withColumnRenamed("id", "ptr"), "ptr", "left_semi")
    resolved = done.select("id", F.col("ptr").alias("root_id"), F.col("d").cast("int")
                           .alias("depth"))
    stuck = cur.join(roots.withColumnRenamed("id", "ptr"), "ptr", "left_anti")
    if stuck.limit(1).count() == 0:
        return resolved
    # Walks ending in cycles.  The far pointer of a stuck vertex lies on its
    # cycle, and far pointers of cycle vertices cover the cycle.
    on_cycle = _cut(stuck.select(F.col("ptr").alias("id")).distinct())
    cyc = (on_cycle.join(cur.select("id", "m"), "id")
           .withColumnRenamed("m", "cmin"))
    sizes = cyc.groupBy("cmin").agg(F.count(F.lit(1)).alias("L"))
    cyc = _cut(cyc.join(sizes, "cmin").withColumn("on", F.lit(True)))
    # Steps before reaching the cycle, by binary lifting over the kept levels.
    walk = stuck.select("id", F.col("id").alias("at"), F.lit(0).alias("t"))
    for k in range(len(levels) - 1, -1, -1):
        lv = levels[k].withColumnRenamed("id", "at").withColumnRenamed("ptr", "to")
        step = (walk.join(lv, "at").join(cyc.select(F.col("id").alias("to"), "on"), "to", "left")
                .select("id", F.when(F.col("on").isNull(), F.col("to")).otherwise(F.col("at"))
                        .alias("at"),
                        F.when(F.col("on").isNull(), F.col("t") + F.lit(1 << k))
                        .otherwise(F.col("t")).alias("t")))
        walk = _cut(step)
    tail = (walk.join(cyc.select(F.col("id"), F.col("on").alias("self_on")), "id", "left")
            .select("id", F.when(F.col("self_on"), F.lit(0)).otherwise(F.col("t") + 1)
                    .alias("tail")))
    far = stuck.select("id", F.col("ptr").alias("c"))
    cyc_info = cyc.select(F.col("id").alias("c"), "cmin", "L")
    cycled = (far.join(cyc_info, "c").join(tail, "id")
              .select("id", F.col("cmin").alias("root_id"),
                      (F.col("tail") + F.col("L") - 1).cast("int").alias("depth")))
    return resolved.unionByName(cycled)


def weighted_label_propagation(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Communities by label propagation over weighted undirected edges (src, dst, weight).

    Every vertex starts with its own label and repeatedly adopts the label
    carrying the greatest total edge weight among its neighbours (ties: the
    smaller label), keeping its own when it has none; half of the vertices
    update in each round.  Stops after two rounds without change or after
    ``rounds`` rounds.  Returns (id, label).
    """
    e = edges.select("src", "dst", "weight")
    e = _cut(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                                    "weight")))
    labels = _cut(e.select(F.col("src").alias("id")).distinct()
                  .withColumn("label", F.col("id")))
    quiet = 0
    for r in range(rounds):
        votes = (e.join(labels.withColumnRenamed("id", "src"), "src")
                 .groupBy(F.col("dst").alias("id"), "label")
                 .agg(F.sum("weight").alias("w")))
        top = votes.groupBy("id").agg(F.max("w").alias("top"))
        best = (votes.join(top, "id").filter(F.col("w") == F.col("top"))
                .groupBy("id").agg(F.min("label").alias("label")))
        # Half of the vertices move per round, chosen by a hash of the id, so
        # two neighbours never swap labels back and forth forever.
        moving = F.pmod(F.xxhash64("id"), F.lit(2)) == F.lit(r % 2)
        new = _cut(labels.withColumnRenamed("label", "own").join(best, "id", "left")
                   .select("id", F.when(moving, F.coalesce("label", "own"))
                           .otherwise(F.col("own")).alias("label")))
        changed = (new.alias("n").join(labels.alias("o"), "id")
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        quiet = quiet + 1 if changed == 0 else 0
        if quiet >= 2:
            break
    return labels
