"""Products for customers, judged by what customers with shared purchases bought."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.baskets import basket_items, ordered_pairs
from tillpoint.sources.sinks import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACES = 6  # to which scores are rounded
CANDIDATES = 512  # products that a task scores
COLLECTIONS = 20_000  # sets of purchases that a task scores them for, about
SCORED = 1_000  # sets at a time


def recommend(df: DataFrame, customer: str = "CustomerID", product: str = "ProductName", count: int = 5) -> DataFrame:
    """Up to ``count`` products per customer that the customer hasn't bought: ``customer, Position, product, Score``.

    Two products are as similar as the cosine of their customers: those who bought both, over the
    root of the product of those who bought each.  A product's score is its similarity to all that the
    customer has bought, added up.  Ties go to the smaller name.  NULLs take no part.

    Customers who bought the same products are scored once.  Scoring is a matrix product in
    blocks: sets of purchases on one side, candidate products on the other.
    """
    bought = materialize(basket_items(df, customer, product).select("basket", "product"), "purchases")
    buyers = bought.groupBy("product").agg(F.count("*").alias("n"))
    together = ordered_pairs(bought.withColumn("lines", F.lit(1))).groupBy("product_a", "product_b").agg(F.count("*").alias("both"))
    of = lambda name: buyers.select(F.col("product").alias(f"product_{name}"), F.col("n").alias(f"n_{name}"))
    alike = together.join(of("a"), "product_a").join(of("b"), "product_b")
    alike = alike.select("product_a", "product_b", (F.col("both") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("similar"))
    owned = bought.groupBy("basket").agg(F.sort_array(F.collect_list("product")).alias("products"))
    owned = materialize(owned, "collections")
    sets = owned.select("products").distinct()
    shares, blocks = owned.count() // COLLECTIONS + 1, buyers.count() // CANDIDATES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = sets.withColumn("share", F.pmod(F.xxhash64("products"), F.lit(shares)).cast("int")).withColumn("block", every(blocks))
    right = alike.withColumn("block", F.pmod(F.xxhash64("product_b"), F.lit(blocks)).cast("int")).withColumn("share", every(shares))
    best = left.groupBy("share", "block").cogroup(right.groupBy("share", "block")).applyInArrow(_scorer(count), "products array<string>, score double, name string")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "name"))), 1, count)
    best = best.groupBy("products").agg(ranked.alias("best"))
    found = owned.join(best, "products").select(F.col("basket").alias(customer), F.posexplode("best").alias("at", "one"))
    return found.select(customer, (F.col("at") + 1).alias("Position"), F.col("one.name").alias(product), (-F.col("one.low")).alias("Score"))


def _scorer(count: int):
    def score(sets: pa.Table, alike: pa.Table) -> pa.Table:
        names = np.unique(alike.column("product_b").to_numpy()) if alike.num_rows else np.zeros(0, object)
        known = {name: i for i, name in enumerate(np.unique(alike.column("product_a").to_numpy()))} if alike.num_rows else {}
        place = {name: i for i, name in enumerate(names)}
        similar = np.zeros((len(known) + 1, len(names)))  # the last row is for products bought with no other
        rows = [known[name] for name in alike.column("product_a").to_pylist()]
        similar[rows, [place[name] for name in alike.column("product_b").to_pylist()]] = alike.column("similar").to_numpy()
        found = []
        for start in range(0, sets.num_rows if len(names) else 0, SCORED):
            owned = sets.column("products").slice(start, SCORED).to_pylist()
            scores = np.stack([similar[[known.get(name, -1) for name in own]].sum(axis=0) for own in owned]).round(PLACES)
            for own, line in zip(owned, scores):
                line[[place[name] for name in own if name in place]] = 0
                # Names are in order, so a stable sort settles ties.
                best = np.argsort(-line, kind="stable")[:count]
                found += [(own, float(line[i]), names[i]) for i in best if line[i] > 0]
        types = {"products": pa.list_(pa.string()), "score": pa.float64(), "name": pa.string()}
        return pa.table({name: pa.array([f[i] for f in found], t) for i, (name, t) in enumerate(types.items())})

    return score
