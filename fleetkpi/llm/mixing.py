"""Mixing corpus sources to target weights over a tree such as domain, language, source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkpi.session import stored_table


def word_count(text: str = "text") -> Column:
    """Whitespace-separated words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def shares(children: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    What a full child cannot take goes to its siblings in proportion to their
    weights. Children are filled in the order in which they run full, so one
    running sum finds the level at which the rest is shared. Replaces
    ``budget`` by the child's own.
    """
    needs = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    family = Window.partitionBy(*[F.col(p) for p in parents] or [F.lit(0)])
    before = family.orderBy("needs", "capacity", "node").rowsBetween(Window.unboundedPreceding, -1)
    taken = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0.0))
    level = F.try_divide(F.col("budget") - taken("capacity"), F.sum("weight").over(family) - taken("weight"))
    open_level = F.when(F.col("needs") > F.col("level"), F.col("level"))
    share = F.when(F.col("needs") <= F.col("level"), F.col("capacity")).otherwise(
        F.least("capacity", F.col("weight") * F.greatest(F.lit(0.0), F.coalesce("common", F.lit(0.0)))))
    return (children.withColumn("needs", needs).withColumn("level", level)
            .withColumn("common", F.max(open_level).over(family))
            .withColumn("budget", share).drop("needs", "level", "common"))


def leaf_budgets(leaves: DataFrame, levels: int, weights: Sequence[Mapping[str, float]],
                 budget: float | None, max_epochs: int) -> DataFrame:
    """Token budget of every leaf ``l0 .. ln, tokens``, passed down the tree level by level.

    A node's capacity is that of the leaves below it, so a shortage is made up
    by siblings first, and only what a whole subtree lacks reaches its
    ancestors' other branches. Leaves on a branch of weight 0 have none.
    """
    names = [f"l{i}" for i in range(levels)]
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double")
    plan = leaves.withColumn("budget", total if budget is None else F.lit(float(budget)))
    own_weights = []
    for name, known in zip(names, weights):
        weight = F.lit(1.0)
        if known:
            given = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
            weight = F.coalesce(F.element_at(given, F.col(name).cast("string")).cast("double"), weight)
        own_weights.append(weight)
    wanted = reduce(Column.__and__, [weight > 0 for weight in own_weights])
    room = F.when(wanted, F.col("tokens") * float(max_epochs)).otherwise(0.0)
    for depth, weight in enumerate(own_weights):
        own = names[:depth + 1]
        nodes = plan.groupBy(*own).agg(F.sum(room).alias("capacity"), F.max("budget").alias("budget"))
        nodes = shares(nodes.withColumn("weight", weight).withColumn("node", F.col(names[depth])), own[:-1])
        nodes = nodes.select(*[F.col(n).alias(f"n_{n}") for n in own], F.col("budget").alias("given"))
        same = F.lit(True)
        for n in own:
            same = same & F.col(n).eqNullSafe(F.col(f"n_{n}"))
        plan = plan.join(nodes, same).select(*names, "tokens", F.col("given").alias("budget"))
    return plan


def mixed(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
          tokens: Column | None = None, budget: float | None = None, max_epochs: int = 4,
          seed: int = 0) -> DataFrame:
    """Choose documents so that the tokens of each branch follow its target weight.

    ``levels`` names the tree's levels from the root, each with the column that
    gives a document's branch; ``weights`` gives relative weights per level and
    branch, 1 where none is set. ``budget`` is the number of tokens wanted in
    all, by default as many as ``docs`` holds. A leaf may be read up to
    ``max_epochs`` times.

    Returns ``row`` (the whole document row), the levels, and ``epoch``: one
    row for each time that a document is taken. Every epoch has its own seeded
    order. A leaf takes whole epochs while its budget lasts, then documents in
    the next epoch's order as long as the tokens before them are below the
    budget, so it ends at most one document above it.

    Null branches are branches like any other. Null texts have no tokens.
    Repeated rows are taken or left together. If every leaf runs full, the
    result holds less than ``budget``. An empty table gives an empty result.
    """
    names = [f"l{i}" for i in range(len(levels))]
    branch = [column.alias(name) for name, column in zip(names, levels.values())]
    sizes = stored_table(docs.select(*branch, F.col("doc_id").alias("id"),
                                     (word_count() if tokens is None else tokens).alias("tokens")), "mix-sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    plan = leaf_budgets(leaves, len(names), [weights.get(level, {}) for level in levels], budget, max_epochs)
    # A budget within rounding of whole epochs is taken as whole epochs.
    epochs = F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-6 * F.col("tokens"), F.col("tokens"))), F.lit(0))
    plan = stored_table(plan.select(*[F.col(n).alias(f"p_{n}") for n in names], epochs.alias("epochs"),
                                    (F.col("budget") - epochs * F.col("tokens")).alias("rest")), "mix-plan")

    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"p_{n}"))
    leaf = [f"p_{n}" for n in names]
    order = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("id"))
    # The order is cut into 4,096 ranges; only the range in which a leaf's budget ends is put in order.
    ordered = (sizes.join(plan.filter("rest > 0"), same)
               .select(*leaf, "rest", "tokens", order.alias("place"), F.shiftright(order, 52).alias("part")))
    earlier = Window.partitionBy(*leaf).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(*leaf, "part").agg(F.sum("tokens").alias("held"), F.max("rest").alias("rest"))
             .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
             .filter("before < rest")
             .groupBy(*leaf).agg(F.max_by(F.struct("part", "before"), "part").alias("end")))
    parts = parts.select(*[F.col(c).alias(f"e_{c}") for c in leaf], "end.part", "end.before")
    ends_here = ordered["part"] == parts["part"]
    for c in leaf:
        ends_here = ends_here & F.col(c).eqNullSafe(F.col(f"e_{c}"))
    within = Window.partitionBy(*leaf).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    cuts = (ordered.join(parts, ends_here)
            .withColumn("so_far", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .filter("so_far < rest").groupBy(*leaf).agg(F.max("place").alias("last_place")))
    cuts = cuts.select(*[F.col(c).alias(f"c_{c}") for c in leaf], "last_place")
    same_leaf = F.lit(True)
    for c in leaf:
        same_leaf = same_leaf & F.col(c).eqNullSafe(F.col(f"c_{c}"))
    plan = stored_table(plan.join(cuts, same_leaf, "left").select(*leaf, "epochs", "last_place"), "mix-plan")

    times = F.col("epochs") + F.coalesce((order <= F.col("last_place")).cast("int"), F.lit(0))
    return (docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), *branch)
            .join(plan, same).withColumn("times", times).filter("times > 0")
            .select("row", *[F.col(n).alias(level) for n, level in zip(names, levels)],
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)).alias("epoch")))
