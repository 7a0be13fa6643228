"""Mix document sources to target weights by a minimum-cost flow.

Documents are grouped by the set of sources they belong to.  Words flow from
those groups to the sources' targets; the first pass over a group is free and
each further pass costs one more than the last, so the flow repeats as little
as it can.  Documents are then taken in a seeded order until their group has
given its words.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerval.session import materialize

BINS = 4096


def word_count(text: Column) -> Column:
    """Number of runs without blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], max_passes: int) -> list[float]:
    """Split the sum of ``sizes`` by weight, none above ``max_passes`` times its size.

    What a capped source leaves over is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > max_passes * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(max_passes * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def route_words(groups: Sequence[tuple[frozenset, int]], quotas: dict, max_passes: int) -> list[int]:
    """Words that each (sources, size) group gives at the least cost of repetition.

    A path's cost is that of the pass it opens, so passes are opened in turn
    and each is used up by augmenting paths before the next.
    """
    spare = [0] * len(groups)
    flow: dict[tuple[int, object], int] = {}
    unmet = dict(quotas)
    members: dict[object, list[int]] = {s: [] for s in quotas}
    for i, (sources, _) in enumerate(groups):
        for s in sources:
            members[s].append(i)
    for _ in range(max_passes):
        spare = [x + size for x, (_, size) in zip(spare, groups)]
        while True:
            came: dict = {("g", i): None for i, x in enumerate(spare) if x > 0}
            queue, end = deque(came), None
            while queue and end is None:
                kind, at = queue.popleft()
                if kind == "g":
                    steps = [("s", s) for s in groups[at][0]]
                else:
                    steps = [("g", i) for i in members[at] if flow.get((i, at), 0) > 0]
                for step in steps:
                    if step not in came:
                        came[step] = (kind, at)
                        queue.append(step)
                        if step[0] == "s" and unmet[step[1]] > 0:
                            end = step
                            break
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            back = [flow[(b[1], a[1])] for a, b in zip(path, path[1:]) if a[0] == "s"]
            amount = min([spare[path[0][1]], unmet[end[1]], *back])
            for a, b in zip(path, path[1:]):
                edge, sign = ((a[1], b[1]), 1) if a[0] == "g" else ((b[1], a[1]), -1)
                flow[edge] = flow.get(edge, 0) + sign * amount
            spare[path[0][1]] -= amount
            unmet[end[1]] -= amount
    given = [0] * len(groups)
    for (i, _), amount in flow.items():
        given[i] += amount
    return given


def mix_documents(
    spark: SparkSession,
    docs: DataFrame,
    sources: Column,
    weights: Sequence[float] = (1.0, 2.0, 3.0),
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``taken`` (words the mix takes).

    ``sources`` is an array with the names of the sources a document belongs
    to; a null name is a source too.  In the order of their names by code
    point, null last, sources get ``weights`` in turn.  ``source_size`` and
    ``target`` are sums over the document's sources.  ``taken`` counts repeats and is at most ``max_passes``
    times ``size``; the document at which a group reaches its share gives only
    its first words.  Rows with equal doc_id share that place in proportion to
    their size.  Null and empty texts have size 0.  The names of sources and
    their combinations must fit on the driver; documents never go there.
    """
    group, order = F.array_sort(F.array_distinct(sources)), F.xxhash64(F.lit(seed), F.col("doc_id"))
    light = materialize(docs.select(group.alias("group"), order.alias("order"), word_count(F.col("text")).alias("size")), spark, "mix-sizes")
    bin_ = F.shiftright("order", 52)
    binned = light.groupBy("group", bin_.alias("bin")).agg(F.sum("size").alias("words"))
    totals = [(tuple(r["group"]), r["words"]) for r in binned.groupBy("group").agg(F.sum("words").alias("words")).collect()]
    names = sorted({s for g, _ in totals for s in g}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(words for g, words in totals if s in g) for s in names}
    targets = dict(zip(names, share_targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], max_passes)))
    given = route_words([(frozenset(g), words) for g, words in totals], {s: round(t) for s, t in targets.items()}, max_passes)
    plan = spark.createDataFrame(
        [
            (list(g), sum(sizes[s] for s in g), float(sum(targets[s] for s in g)), *(divmod(words_out, words) if words else (0, 0)))
            for (g, words), words_out in zip(totals, given)
        ],
        "group array<string>, source_size long, target double, passes long, rest long",
    )
    # The place in the seeded order where a group's last, partial pass ends: first its bin, then the exact one.
    up_to = Window.partitionBy("group")
    crossing = (
        binned.withColumn("before", F.sum("words").over(up_to.orderBy("bin")) - F.col("words"))
        .join(plan.select("group", "rest"), "group")
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
        .select("group", "bin", (F.col("rest") - F.col("before")).alias("rest"))
    )
    places = (
        light.withColumn("bin", bin_).join(crossing, ["group", "bin"])
        .groupBy("group", "order").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.sum("words").over(up_to.orderBy("order")) - F.col("words"))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
        .select("group", F.col("order").alias("last"), ((F.col("rest") - F.col("before")) / F.col("words")).alias("part"))
    )
    plan = materialize(plan.join(places, "group", "left"), spark, "mix-plan").alias("plan")
    size = word_count(F.col("docs.text"))
    last_pass = (
        F.when(F.col("plan.last").isNull() | (order_of("docs", seed) > F.col("plan.last")), F.lit(0))
        .when(order_of("docs", seed) < F.col("plan.last"), size)
        .otherwise(F.round(size * F.col("plan.part")))
    )
    kept = [F.col(f"docs.`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    marked = docs.withColumn("mix group", group).alias("docs")
    return marked.join(plan, F.col("docs.mix group") == F.col("plan.group")).select(
        *kept,
        size.alias("size"),
        F.col("plan.source_size"),
        F.col("plan.target"),
        (F.col("plan.passes") * size + last_pass).cast("long").alias("taken"),
    )


def order_of(table: str, seed: int) -> Column:
    """A document's place in the seeded order."""
    return F.xxhash64(F.lit(seed), F.col(f"{table}.doc_id"))
