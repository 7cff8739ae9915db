"""Mixing of document sources to target weights, in DataFrame operations only.

Documents form a tree, by default of domains, their languages and their
sources. A token budget flows from the root down: every node shares its budget
among its children by weight, and what a child can't use goes to its siblings.
Since a node is never given more than its documents can supply within the
allowed epochs, a shortage reaches the next level up only when all siblings
are used up.

Each leaf then reads its documents in whole epochs. The last epoch is partial:
documents are put in an order drawn from the seed and the epoch's number, and
the leading ones are taken up to the leaf's budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.hashtables import run_folder

TREE = ("domain", "lang", "source")
LONG_FORM_TOKENS = 1000
#: Production targets: shares of long and short texts and of the languages; sources follow their size.
TARGETS = {"domain": {"long": 0.6, "short": 0.4}, "lang": {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}}
SMOOTHING = 0.7
MAX_EPOCHS = 4
#: Bits of a place within its slice; the order has 1,024 slices.
_SHIFT = 54


def token_count(text: str = "text") -> Column:
    """Words of a text; none in a null one."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, tree: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                budget: int | None = None, max_epochs: int = MAX_EPOCHS, smoothing: float = SMOOTHING, seed: int = 7,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``docs`` with ``repeats``: how many times the mixture takes each document, 0 for those left out.

    ``tree`` names the levels from the root down with the column that holds
    each. ``weights`` gives the relative weights of values by level; a value
    that a level doesn't list weighs as much as the least one listed. On a level
    without weights a node weighs its tokens to the power ``smoothing``. The budget
    defaults to the tokens there are. A null level value counts as
    ``unknown``. A leaf meets its budget to within half
    a document, since documents are taken whole. Documents
    without tokens are left out. A column ``repeats`` of ``docs`` is replaced.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mixing")
    levels = [f"level_{i}" for i in range(len(tree))]
    leaf = {name: F.coalesce(c.cast("string"), F.lit("unknown")) for name, c in zip(levels, tree.values(), strict=True)}
    own = F.xxhash64(key, text)
    docs.select(*(c.alias(n) for n, c in leaf.items()), own.alias("own"), token_count(text).alias("tokens")).where(
        "tokens > 0").write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")

    _budgets(tokens, levels, [weights.get(name, {}) for name in tree], budget, max_epochs, smoothing).write.parquet(f"{folder}/budgets")
    leaves = spark.read.parquet(f"{folder}/budgets")
    _prefixes(tokens, leaves, levels, seed).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    columns = [c for c in docs.columns if c != "repeats"]
    inner = docs.select(*(F.col(c).alias(f"in_{i}") for i, c in enumerate(columns)), *(c.alias(n) for n, c in leaf.items()),
                        own.alias("own"), (token_count(text) > 0).alias("full"))
    taken = F.col("epochs") + (_order(seed) <= F.col("until")).cast("long")
    return inner.join(prefixes, levels, "left").select(
        *(F.col(f"in_{i}").alias(c) for i, c in enumerate(columns)),
        F.when(F.col("full"), F.coalesce(taken, F.col("epochs"), F.lit(0))).otherwise(0).cast("long").alias("repeats"))


def _order(seed: int) -> Column:
    """Place of a document in the leaf's last epoch."""
    return F.xxhash64(F.lit(seed), "epochs", "own")


def _budgets(tokens: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], budget: int | None,
             max_epochs: int, smoothing: float) -> DataFrame:
    """Tokens that each leaf is to supply, in whole epochs and a rest."""
    leaves = tokens.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    shared = None
    for depth, level in enumerate(levels):
        above, here = list(levels[:depth]), list(levels[:depth + 1])
        nodes = leaves.groupBy(*here).agg(F.sum("tokens").alias("tokens")).withColumn("most", F.col("tokens") * F.lit(float(max_epochs)))
        given = weights[depth]
        if given:
            listed = F.create_map(*(F.lit(x) for pair in given.items() for x in pair))
            nodes = nodes.withColumn("weight", F.coalesce(F.try_element_at(listed, F.col(level)), F.lit(min(given.values()))).cast("double"))
        else:
            nodes = nodes.withColumn("weight", F.pow("tokens", F.lit(smoothing)))
        if above:
            nodes = nodes.join(shared.drop("tokens"), above)
        else:
            every = Window.partitionBy(F.lit(0))
            wanted = F.sum("tokens").over(every) if budget is None else F.lit(budget)
            nodes = nodes.withColumn("share", F.least(wanted.cast("double"), F.sum("most").over(every)))
        shared = _share_out(nodes, above, level).select(*here, "share", "tokens")
    epochs = F.floor(F.col("share") / F.col("tokens"))
    return shared.select(*levels, epochs.alias("epochs"), (F.col("share") - epochs * F.col("tokens")).alias("rest"))


def _share_out(nodes: DataFrame, above: Sequence[str], level: str) -> DataFrame:
    """Divide each parent's ``share`` by weight, giving no child more than ``most``.

    Children are taken from the one that fills up first. What the full ones
    leave is divided among the others by weight.
    """
    siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
    by_fill = siblings.orderBy(F.try_divide("most", "weight").asc_nulls_last(), level)
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("share") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rate = F.try_divide(left, F.sum("weight").over(after))
    nodes = nodes.withColumn("rate", rate).withColumn("full", F.coalesce(F.col("most") <= F.col("rate") * F.col("weight"), F.lit(False)))
    common = F.max(F.when(~F.col("full"), F.col("rate"))).over(siblings)
    return nodes.withColumn("share", F.when(F.col("full"), F.col("most")).otherwise(F.coalesce(common * F.col("weight"), F.lit(0.0))))


def _prefixes(tokens: DataFrame, leaves: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """Last place in the order of the partial epoch that each leaf still takes.

    A leaf of any size is cut into slices of the order; only the slice in which
    the budget runs out is looked at document by document.
    """
    placed = tokens.join(leaves, list(levels)).select(*levels, "tokens", "rest", _order(seed).alias("place"))
    placed = placed.withColumn("slice", F.shiftright("place", _SHIFT))
    slices = placed.groupBy(*levels, "slice").agg(F.sum("tokens").alias("in_slice"), F.first("rest").alias("rest"))
    earlier = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)))
    cut = slices.where("before < rest AND before + in_slice >= rest").select(*levels, "slice", "before")
    inside = placed.join(cut, [*levels, "slice"])
    so_far = Window.partitionBy(*levels).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
    reached = F.max(F.when(F.col("start") + F.col("tokens") / 2 <= F.col("rest"), F.col("place")))
    until = inside.groupBy(*levels).agg(F.coalesce(reached, F.min(F.shiftleft("slice", _SHIFT))).alias("until"))
    return leaves.join(until, list(levels), "left").select(*levels, "epochs", "until")


def document_tree() -> dict[str, Column]:
    """Domain, language and source of a row of ``documents``; the domain tells long texts from short ones."""
    return {"domain": F.when(token_count() >= LONG_FORM_TOKENS, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}
