"""Co-purchase counting for market-basket analysis.

Rows are first collapsed to one row per (basket, product) with its row
count, so repeated lines never multiply the work.  The self-join that
forms product pairs is keyed by basket; a basket with many distinct
products would put all of its pairs in one task, so such baskets are
salted: one side is spread over buckets by product hash and the other side is
copied to each bucket, which splits that basket's pairs over as many tasks
while every pair is still formed exactly once.  The number of buckets is the
number of products over ``SALT_PRODUCTS``, rounded up, for every basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


SALT_PRODUCTS = 64


def basket_items(df: DataFrame, basket: str, product: str = "ProductName") -> DataFrame:
    """One row per (basket, product) with ``lines`` = rows of that product in the basket.

    Rows with a NULL basket or product take no part.
    """
    return (
        df.filter(F.col(basket).isNotNull() & F.col(product).isNotNull())
        .groupBy(F.col(basket).alias("basket"), F.col(product).alias("product"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def ordered_pairs(items: DataFrame, salt_products: int = SALT_PRODUCTS) -> DataFrame:
    """Every ordered pair of different products sharing a basket.

    Output: ``basket, product_a, product_b, lines_a, lines_b``.  Baskets of a
    single product have no pairs and are left out of the join.
    """
    # A basket's window holds one row per distinct product it contains, however
    # many lines it has, and both sides of the self-join share this one plan.
    products = F.count(F.lit(1)).over(Window.partitionBy("basket"))
    sized = items.withColumn("_products", products).where("_products > 1").withColumn("_salts", F.ceil(F.col("_products") / salt_products).cast("long"))
    left = sized.select(
        "basket",
        F.col("product").alias("product_a"),
        F.col("lines").alias("lines_a"),
        F.pmod(F.xxhash64("product"), F.col("_salts")).alias("_salt"),
    )
    right = sized.select(
        "basket",
        F.col("product").alias("product_b"),
        F.col("lines").alias("lines_b"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1)).alias("_salt"),
    )
    return (
        left.join(right, ["basket", "_salt"])
        .filter(F.col("product_a") != F.col("product_b"))
        .select("basket", "product_a", "product_b", "lines_a", "lines_b")
    )


def pair_line_counts(df: DataFrame, basket: str, product: str = "ProductName") -> DataFrame:
    """Per ordered pair, the number of row pairs: sum over baskets of lines_a * lines_b."""
    pairs = ordered_pairs(basket_items(df, basket, product))
    return pairs.groupBy(F.col("product_a").alias("Product_A"), F.col("product_b").alias("Product_B")).agg(
        F.sum(F.col("lines_a") * F.col("lines_b")).alias("Frequency")
    )


def association_rules(df: DataFrame, basket: str, product: str = "ProductName") -> DataFrame:
    """Support, confidence and lift for every ordered product pair bought together.

    Each basket counts once however many lines it has.
    """
    items = basket_items(df, basket, product)
    baskets = items.agg(F.count_distinct("basket").alias("_baskets"))
    per_product = items.groupBy("product").agg(F.count(F.lit(1)).alias("_with"))
    together = ordered_pairs(items).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("Pair_Baskets"))
    with_a = per_product.select(F.col("product").alias("product_a"), F.col("_with").alias("_with_a"))
    with_b = per_product.select(F.col("product").alias("product_b"), F.col("_with").alias("_with_b"))
    n = F.col("_baskets").cast("double")
    return (
        together.join(with_a, "product_a")
        .join(with_b, "product_b")
        .crossJoin(F.broadcast(baskets))
        .select(
            F.col("product_a").alias("Product_A"),
            F.col("product_b").alias("Product_B"),
            "Pair_Baskets",
            (F.col("Pair_Baskets") / n).alias("Support"),
            (F.col("Pair_Baskets") / F.col("_with_a")).alias("Confidence"),
            (F.col("Pair_Baskets").cast("double") * n / (F.col("_with_a").cast("double") * F.col("_with_b"))).alias(
                "Lift"
            ),
        )
    )
