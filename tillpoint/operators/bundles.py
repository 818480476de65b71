"""Bundles: sets of any size that several baskets hold in full.

The search goes level by level, as sets get larger.  It doesn't visit every
frequent set, of which two large equal baskets alone would have millions, but only
sets that fewer baskets hold than any set with one product less.  The others add
nothing: whoever buys the smaller set buys the rest, too.  Each set that is visited then
grows to all that its baskets share, which is a bundle.  Equal baskets count as one
row with a weight, and baskets too small for a bundle are never searched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.baskets import basket_items
from tillpoint.sources.sinks import materialize


def bundles(df: DataFrame, basket: str = "TransactionID", product: str = "ProductName", min_baskets: int = 2, least: int = 3) -> DataFrame:
    """One row per bundle and member: ``Products, Suggested_Product, Bundle_Baskets, Support, Confidence, Lift``.

    A bundle has ``least`` products or more (two at least), is held by ``min_baskets`` baskets or more, and no larger
    set that contains it is held by as many.  Confidence is the share of the baskets with all other members
    that hold the member as well; lift compares it with the member's share of all baskets.
    NULL baskets and products take no part.
    """
    items = materialize(basket_items(df, basket, product).select("basket", "product"), "basket-items")
    sets = items.groupBy("basket").agg(F.sort_array(F.collect_list("product")).alias("items"))
    sets = materialize(sets.groupBy("items").agg(F.count("*").alias("weight")), "distinct-baskets")
    # Ids are stored, so they stay the same whenever the table is read.
    large = materialize(sets.where(F.size("items") >= least).withColumn("id", F.monotonically_increasing_id()), "large-baskets")
    found = materialize(_closed(large, min_baskets).where(F.size("items") >= least), "bundles")
    members = found.select("items", "baskets", F.explode("items").alias("product"))
    members = members.withColumn("others", F.array_remove("items", F.col("product")))
    with_product = items.groupBy("product").agg(F.count("*").alias("with_product"))
    total = items.agg(F.count_distinct("basket").alias("total"))
    with_others = _holding(members.select("others").distinct(), sets, with_product)
    confidence = F.col("baskets") / F.col("with_others")
    return (
        members.join(with_others, "others")
        .join(with_product, "product")
        .crossJoin(F.broadcast(total))  # a single row
        .select(
            F.col("items").alias("Products"),
            F.col("product").alias("Suggested_Product"),
            F.col("baskets").alias("Bundle_Baskets"),
            (F.col("baskets") / F.col("total")).alias("Support"),
            confidence.alias("Confidence"),
            (confidence / (F.col("with_product") / F.col("total"))).alias("Lift"),
        )
    )


def _closed(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """``(items, baskets)``: the largest set that each group of ``baskets(id, items, weight)`` shares."""
    held = baskets.select("id", "weight", F.explode("items").alias("item")).select("id", "weight", F.array("item").alias("found"))
    smaller, closed = None, []
    while True:
        counted = held.groupBy("found").agg(F.sum("weight").alias("baskets")).where(F.col("baskets") >= min_baskets)
        if smaller is not None:
            # Each set without one of its products must have been kept, and be held by more baskets.
            parts = counted.select("found", "baskets", F.explode("found").alias("item")).withColumn("part", F.array_remove("found", F.col("item")))
            known = smaller.select(F.col("found").alias("part"), F.col("baskets").alias("more"))
            parts = parts.join(known, "part").where(F.col("more") > F.col("baskets"))
            counted = parts.groupBy("found", "baskets").agg(F.count("*").alias("kept")).where(F.col("kept") == F.size("found")).drop("kept")
        smaller = materialize(counted, "bundle-seeds")
        if smaller.isEmpty():
            break
        held = materialize(held.join(smaller.select("found"), "found"), "bundle-holders")
        shared = held.join(baskets.select("id", F.explode("items").alias("item")), "id").groupBy("found", "item").agg(F.sum("weight").alias("n"))
        shared = shared.join(smaller, "found").where(F.col("n") == F.col("baskets"))
        closed.append(materialize(shared.groupBy("found", "baskets").agg(F.sort_array(F.collect_list("item")).alias("items")).select("items", "baskets").distinct(), "closed-sets"))
        # Two sets of a basket that differ in their last product only make a larger one.
        split = held.select("id", "weight", F.slice("found", 1, F.size("found") - 1).alias("start"), F.element_at("found", -1).alias("last"))
        other = split.select("id", "start", F.col("last").alias("next"))
        held = split.join(other, ["id", "start"]).where(F.col("last") < F.col("next"))
        held = held.select("id", "weight", F.concat("start", F.array("last", "next")).alias("found"))
    if not closed:
        return baskets.select("items", F.col("weight").alias("baskets")).limit(0)
    return reduce(DataFrame.unionByName, closed).distinct()


def _holding(wanted: DataFrame, sets: DataFrame, with_product: DataFrame) -> DataFrame:
    """How many baskets hold each of the sets ``others``, found by the two products of it that are bought least."""
    rarity = wanted.select("others", F.explode("others").alias("product")).join(with_product, "product")
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("with_product", "product"))), 1, 2)
    keyed = rarity.groupBy("others").agg(rarest.alias("rarest"))
    keyed = keyed.select("others", F.sort_array(F.col("rarest.product")).alias("pair"))
    pairs = sets.where(F.size("items") > 1).select("items", "weight", F.explode(_pairs(F.col("items"))).alias("pair"))
    inside = F.size(F.array_except("others", "items")) == 0
    return keyed.join(pairs, "pair").where(inside).groupBy("others").agg(F.sum("weight").alias("with_others"))


def _pairs(items: Column) -> Column:
    """All pairs of a sorted array."""
    return F.flatten(F.transform(items, lambda a: F.transform(F.filter(items, lambda b: b > a), lambda b: F.array(a, b))))
