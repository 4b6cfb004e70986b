"""Mixing sources to target weights by hierarchical token budgets.

Documents hang on a tree of levels, for example domain, language and source.
A token budget runs down the tree by the children's weights. A child can take
at most what its documents give in `max_epochs` passes; what it can't take
goes to its siblings, and only what a whole family can't take goes back to
the level above. Each leaf then takes whole seeded epochs and a prefix of a
last, newly shuffled one.

All steps are DataFrame expressions. A leaf's prefix comes from token sums of
hashed slices, so only the slice that holds the cut is ever sorted, however
many rows one source has.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultlens.session import materialize

#: A leaf's shuffled epoch is cut into this many slices (2 ** SLICE_BITS).
SLICE_BITS = 14
NO_VALUE = "(none)"


def _weight(level: str, weights: dict[str, float]) -> Column:
    """The weight of a level's value; 1 where none is given."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable((k, float(v)) for k, v in weights.items())])
    return F.coalesce(table[F.col(level)], F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float | None = None,
                 max_epochs: int = 4) -> DataFrame:
    """`leaves` (one row per leaf: the levels and `tokens`) with a `budget` in tokens.

    `total` defaults to the tokens there are. Children with weight 0 get
    nothing. If the whole tree can't give `total`, every leaf gives all it has.
    """
    tree = leaves.withColumn("room", F.when(_any_zero(levels, weights), 0.0).otherwise(F.col("tokens") * float(max_epochs)))
    wanted = F.lit(float(total)) if total is not None else F.sum("tokens").over(Window.partitionBy())
    tree = tree.withColumn("budget", F.least(wanted, F.sum("room").over(Window.partitionBy())))
    for depth, level in enumerate(levels):
        nodes = tree.groupBy(*levels[: depth + 1]).agg(F.first("budget").alias("above"), F.sum("room").alias("most")) \
            .withColumn("weight", _weight(level, weights.get(level, {})))
        family = Window.partitionBy(*levels[:depth])
        full_first = family.orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(0.0), level)
        # If the children before this one are filled up, the others share the rest at this rate.
        filled = F.coalesce(F.sum("most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.when(open_weight > 0, (F.col("above") - filled) / open_weight)) \
            .withColumn("rate", F.max(F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.col("rate"))).over(family))
        share = F.when(F.col("rate").isNull(), F.col("most")).otherwise(F.least("most", F.col("rate") * F.col("weight")))
        tree = tree.drop("budget").join(nodes.select(*levels[: depth + 1], share.alias("budget")), levels[: depth + 1])
    return tree.drop("room")


def _any_zero(levels: list[str], weights: dict[str, dict[str, float]]) -> Column:
    found = F.lit(False)
    for level in levels:
        found = found | (_weight(level, weights.get(level, {})) <= 0)
    return found


def mix_sources(documents: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float | None = None,
                max_epochs: int = 4, seed: int = 11, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The selected documents: key, levels, `tokens` and `copies` (epochs they are in).

    Tokens are words without white space. A missing level value is a value of
    its own, `(none)`. A leaf takes documents in shuffled order until its
    budget is reached, so it ends at most one document above it. Documents
    without a token are never taken; rows that share a key share their order.
    """
    named = [F.coalesce(F.col(level).cast("string"), F.lit(NO_VALUE)).alias(level) for level in levels]
    counted = materialize(documents.select(F.col(key).alias("key"), *named, F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                                           .cast("long").alias("tokens")).where("tokens > 0"))
    budgets = leaf_budgets(counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), levels, weights, total, max_epochs)
    # A budget that misses a whole epoch by rounding alone counts as reaching it.
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    leaves = materialize(budgets.select(*levels, epochs.alias("epochs"), F.greatest(F.lit(0.0), F.col("budget") - epochs * F.col("tokens")).alias("rest")))
    shuffled = counted.join(leaves, levels).withColumn("place", F.xxhash64("key", F.lit(seed), "epochs")) \
        .withColumn("slice", F.shiftrightunsigned("place", 64 - SLICE_BITS))
    in_order = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = shuffled.groupBy(*levels, "slice").agg(F.sum("tokens").alias("inside"), F.first("rest").alias("rest")) \
        .withColumn("before", F.sum("inside").over(in_order) - F.col("inside")).where("before < rest")
    cut = slices.groupBy(*levels).agg(F.max("slice").alias("cut"), F.max("before").alias("before"))
    marked = shuffled.join(cut, levels, "left")
    last = Window.partitionBy(*levels).orderBy("place", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = marked.where("slice = cut").withColumn("taken", F.col("before") + F.sum("tokens").over(last) - F.col("tokens") < F.col("rest"))
    others = marked.where("cut IS NULL OR slice != cut").withColumn("taken", F.coalesce(F.col("slice") < F.col("cut"), F.lit(False)))
    copies = (F.col("epochs") + F.col("taken").cast("long")).alias("copies")
    return within.unionByName(others).select(F.col("key").alias(key), *levels, "tokens", copies).where("copies > 0")


#: Default weights: languages by share, text forms and sources alike.
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def text_form(text: Column) -> Column:
    """The domain a document counts for: note, article or long read, by length."""
    length = F.coalesce(F.length(text), F.lit(0))
    return F.when(length < 1_000, "note").when(length < 10_000, "article").otherwise("long read")


def balanced_mix(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """`mix_sources` by text form, language and source with the default weights."""
    formed = documents.select(key, "text", "lang", "source", text_form(F.col("text")).alias("domain"))
    return mix_sources(formed, ["domain", "lang", "source"], {"lang": LANGUAGE_WEIGHTS}, key=key)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a balanced mix as large as the corpus, with their copies."""
    return balanced_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
