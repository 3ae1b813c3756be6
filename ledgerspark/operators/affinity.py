"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import bounded_broadcast

MAX_BROADCAST_PRODUCTS = 100_000


def product_affinity(view: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of catalogue products with at least one common buyer, and how much more often than by chance.

    Each customer becomes the set of products it kept (returns don't count), and equal sets are
    counted together. Pairs are then made once for each distinct set, so a customer with millions of
    lines costs no more than any other, and neither do many customers with one taste.
    """
    catalogue = bounded_broadcast(products.select("product_name").distinct(), MAX_BROADCAST_PRODUCTS)
    bought = view.where("return_flag = false AND customer_id IS NOT NULL").join(catalogue, "product_name", "left_semi")
    baskets = bought.select("customer_id", "product_name").distinct().groupBy("customer_id").agg(F.sort_array(F.collect_list("product_name")).alias("basket"))
    sets = baskets.groupBy("basket").agg(F.count("*").alias("customers"))
    first = sets.select("basket", "customers", F.posexplode("basket").alias("at", "product_a"))
    later = F.slice("basket", F.col("at") + 2, F.size("basket"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"), "customers").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.sum("customers").alias("customers_both"))
    buyers = first.groupBy("product_a").agg(F.sum("customers").alias("customers_a"))
    everyone = sets.select(F.sum("customers")).scalar()
    joined = pairs.join(bounded_broadcast(buyers, MAX_BROADCAST_PRODUCTS), "product_a").join(
        bounded_broadcast(buyers.toDF("product_b", "customers_b"), MAX_BROADCAST_PRODUCTS), "product_b"
    )
    lift = (F.col("customers_both") * everyone).cast("double") / (F.col("customers_a") * F.col("customers_b")).cast("double")
    return joined.select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))
