"""Mixing sources to target weights by hierarchical budgeting.

Documents form a tree: domain, language, source. A token budget is handed down the tree in proportion
to weights. No node gets more than its documents hold over the allowed epochs; what it cannot use goes
to its siblings first, and only what a whole branch cannot use goes to the branches next to it. Each
source then repeats all its documents for every whole epoch and takes a prefix of tokens, by a seeded
order, of one more. The document in which that prefix ends is cut there, so a source gives its whole
budget however long its texts are.

Everything is a column expression. The prefix of a source is found by summing tokens over slices of
the seeded order, and only the slice where the budget runs out is ordered row by row; so a source with
a third of all documents is summed in parallel like any other. Each document then compares its place
with its source's last place; texts are never shuffled.

Results on odd input: null domains, languages and sources form groups of their own; null and empty
texts hold no tokens and are kept with the first epoch; equal rows share a place and are taken or cut
alike; a tree without tokens takes every document once; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.llm.store import read, stored

LEVELS = ("domain", "lang", "source")
#: Share of all tokens to select, epochs that a source may repeat, and the seed of the order.
BUDGET_SHARE = 1.0
MOST_EPOCHS = 4
SEED = 20
#: Weights follow token counts to this power, so that small branches gain.
EVENNESS = 0.7
#: Documents in a slice of the seeded order, about.
SLICE_DOCUMENTS = 20_000
#: Texts of this many characters and more are the long-form domain.
LONG_FORM = 2_000


def text_form(text: Column) -> Column:
    """The default domain: whether a text is long-form or short-form."""
    return F.when(F.length(F.coalesce(text, F.lit(""))) >= LONG_FORM, "long-form").otherwise("short-form")


def token_count(text: Column) -> Column:
    """Words between white space, as a measure of tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def first_tokens(text: Column, count: Column) -> Column:
    """The text up to the end of its token number ``count``."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), count.cast("int")), "")


def _shared_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, none above its ``capacity``.

    Children are ordered by capacity for their weight. As long as the next one cannot use its share
    of what is left, it gets its capacity; all others share the rest by weight.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "child")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    nodes = nodes.withColumn("level", F.when(F.col("capacity") > level * F.col("weight"), level))
    common = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return nodes.withColumn("budget", F.coalesce(F.least("capacity", common * F.col("weight")), "capacity")).drop("level")


def budgets(leaves: DataFrame, weights: DataFrame | None = None, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """The token budget of each leaf (domain, lang, source, tokens).

    ``weights`` may give a positive ``weight`` for each leaf; a branch weighs as much as its leaves.
    """
    if weights is None:
        leaves = leaves.withColumn("weight", F.pow(F.greatest("tokens", F.lit(1)), F.lit(EVENNESS)))
    else:
        same = [leaves[name].eqNullSafe(weights[name]) for name in LEVELS]
        leaves = leaves.join(weights, same, "left").select(leaves["*"], F.coalesce(weights["weight"], F.lit(1e-9)).alias("weight"))
    leaves = leaves.withColumn("capacity", F.col("tokens").cast("double") * MOST_EPOCHS)
    total = leaves.agg(F.coalesce(F.sum("tokens") * budget_share, F.lit(0.0)).alias("budget"))
    above, parents = total.withColumn("root", F.lit(0)), ["root"]
    for depth in range(len(LEVELS)):
        keys = list(LEVELS[: depth + 1])
        nodes = leaves.withColumn("root", F.lit(0)).groupBy("root", *keys).agg(F.sum("weight").alias("weight"), F.sum("capacity").alias("capacity"))
        upper = above.select("budget", *(F.col(name).alias(f"_{name}") for name in parents))
        nodes = nodes.join(upper, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in parents]).drop(*(f"_{name}" for name in parents))
        above, parents = _shared_out(nodes.withColumn("child", F.col(keys[-1])), parents).drop("child", "weight", "capacity"), ["root", *keys]
    return above.drop("root")


def mixed(docs: DataFrame, domain: Column | None = None, weights: DataFrame | None = None, budget_share: float = BUDGET_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``domain``, ``n_tokens``, ``epochs`` and ``cut_tokens``.

    The mix takes each document ``epochs`` times whole, and once more its first ``cut_tokens`` tokens.
    """
    text = F.col("text")
    placed = docs.withColumns({"domain": text_form(text) if domain is None else domain, "n_tokens": token_count(text)})
    placed = placed.withColumn("place", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1))
    sizes = stored(placed.select(*LEVELS, "n_tokens", "place"), "mixing")
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents"))
    planned = budgets(leaves.drop("documents"), weights, budget_share)
    same = lambda a, b: [a[name].eqNullSafe(b[name]) for name in LEVELS]
    planned = leaves.join(planned, same(leaves, planned)).select(leaves["*"], "budget")
    # A leaf takes its whole epochs, and from one more a prefix of ``part`` tokens.
    planned = planned.withColumn("whole", F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 0.5) / F.col("tokens"))).otherwise(1))
    planned = planned.withColumn("part", F.greatest(F.round(F.col("budget") - F.col("whole") * F.col("tokens")), F.lit(0.0)))
    planned = stored(planned.withColumn("slices", F.ceil(F.col("documents") / SLICE_DOCUMENTS)), "budgets")

    known = planned.select(*(F.col(name).alias(f"_{name}") for name in LEVELS), "slices", "part")
    sliced = sizes.join(known, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in LEVELS]).drop(*(f"_{name}" for name in LEVELS))
    sliced = sliced.withColumn("slice", F.floor(F.col("place") / F.lit(2.0**63) * F.col("slices")))
    sums = sliced.groupBy(*LEVELS, "slice").agg(F.sum("n_tokens").alias("tokens"), F.first("part").alias("part"))
    so_far = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("slice")) - F.col("tokens")
    last = sums.withColumn("before", so_far).where("before < part and before + tokens >= part")
    last = last.select(*(F.col(name).alias(f"_{name}") for name in LEVELS), F.col("slice").alias("_slice"), "before")
    border = sliced.join(last, [*(F.col(name).eqNullSafe(F.col(f"_{name}")) for name in LEVELS), F.col("slice") == F.col("_slice")])
    border = border.select(*LEVELS, "place", "n_tokens", "before", "part")
    reached = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*LEVELS).orderBy("place"))
    border = border.withColumn("reached", reached)
    inside, beyond = F.col("reached") < F.col("part"), F.col("reached") >= F.col("part")
    ends = border.groupBy(*LEVELS).agg(
        F.min(F.when(beyond, F.col("place"))).alias("end"),
        F.min(F.when(beyond, F.col("reached"))).alias("reached"),
        F.coalesce(F.max(F.when(inside, F.col("reached"))), F.first("before")).alias("before"),
    )
    cut = planned.join(ends, same(planned, ends), "left")
    # The share of the last place's tokens that is still in the prefix.
    cut = cut.select(*(planned[name].alias(f"_{name}") for name in LEVELS), "whole", "end", (F.col("part") - F.col("before")).alias("wanted"), (F.col("reached") - F.col("before")).alias("held"))
    out = placed.join(cut, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in LEVELS])
    taken = F.when(F.col("place") < F.col("end"), F.col("n_tokens")).when(F.col("place") == F.col("end"), F.ceil(F.col("wanted") * F.col("n_tokens") / F.col("held")))
    out = out.withColumn("taken", taken)
    complete = F.coalesce(F.col("taken") >= F.col("n_tokens"), F.lit(False))
    out = out.withColumns({
        "epochs": (F.col("whole") + complete.cast("long")).cast("int"),
        "cut_tokens": F.when(complete, 0).otherwise(F.coalesce("taken", F.lit(0))).cast("long"),
    })
    return out.drop("place", "taken", "whole", "end", "wanted", "held", *(f"_{name}" for name in LEVELS))


def mixture(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    own = docs.select("doc_id", "text", "lang", "source", F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("own"))
    taken = mixed(own).where("epochs > 0 or cut_tokens > 0")
    # Copy 0 is the one that is cut.
    copies = taken.select("own", "cut_tokens", F.explode(F.sequence(F.when(F.col("cut_tokens") > 0, 0).otherwise(1), "epochs")).alias("copy"))
    text = F.when(F.col("copy") == 0, first_tokens(F.col("own.text"), F.col("cut_tokens"))).otherwise(F.col("own.text"))
    return copies.select(*(text.alias(name) if name == "text" else F.col(f"own.`{name}`") for name in docs.columns))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document, and how much of it in a last, partial epoch."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return mixed(docs).select("doc_id", "domain", "lang", "source", "n_tokens", "epochs", "cut_tokens")
