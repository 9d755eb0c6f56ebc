"""Products that share the most buyers, for "customers also bought" lists.

Shared buyers are counted over pairs of products in the same basket. Two kinds
of customer would make that explode, and neither is dropped:

* The few broadest buyers, who own a large part of the catalogue, are marks (one
  bit each) on the products they bought. A pair's shared marks are counted from
  the bits. Of all products with equal marks only the least bought can rank for
  a product that shares nothing else with them, so only those are compared.
* Any other large basket is cut into slices, each paired with the whole basket
  by a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.operators.joins import small_side
from bazaar.operators.ranking import with_position
from bazaar.session import materialize
from bazaar.sources.tables import tidy_orders

BEST = 5
#: Baskets with more products than this are marks, for the broadest buyers.
BROAD_BASKET = 500
MOST_MARKS = 63  # bits of a bigint without its sign
SLICE = 200
#: Pairs that one task counts at once, which bounds its memory.
PAIRS_OF_A_TASK = 2_000_000


def _marks(baskets: DataFrame, broad: list[str]) -> DataFrame:
    """(product, marks): which of the broadest buyers bought it, as bits."""
    bits = baskets.sparkSession.createDataFrame([(c, 1 << i) for i, c in enumerate(broad)], "customer_id string, bit bigint")
    return baskets.join(F.broadcast(bits), "customer_id").groupBy("product").agg(F.bit_or("bit").alias("marks"))


def _pairs_in_baskets(baskets: DataFrame, sizes: DataFrame) -> DataFrame:
    """(product, other, together) in both directions, counted over all ``baskets``.

    Baskets are small and their pairs many, so the number of tasks follows the pairs.
    """
    pairs = sizes.agg(F.sum(F.col("products") * F.col("products"))).first()[0] or 0
    tasks = max(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pairs // PAIRS_OF_A_TASK))
    slices = F.ceil(F.col("products") / SLICE)
    sized = baskets.join(sizes, "customer_id")
    one = sized.select("customer_id", "product", F.pmod(F.xxhash64("product"), slices).alias("slice"))
    other = sized.select("customer_id", F.col("product").alias("other"), F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)).alias("slice"))
    one, other = (side.repartition(tasks, "customer_id", "slice") for side in (one, other))
    counts = one.join(other, ["customer_id", "slice"]).where("product < other").groupBy("product", "other").agg(F.count(F.lit(1)).alias("together"))
    counts = materialize(counts, "products-together")
    return counts.union(counts.select("other", "product", "together"))


def _pairs_by_marks(products: DataFrame) -> DataFrame:
    """(product, other, 0) for the least bought products of every set of marks that overlaps the product's own."""
    marked = products.where("marks <> 0")
    least = Window.partitionBy("marks").orderBy("buyers", "product")
    # one more than asked for, as a product may stand in its own list
    rivals = marked.withColumn("_n", F.row_number().over(least)).where(F.col("_n") <= BEST + 1)
    bits = marked.select("marks").distinct().withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(MOST_MARKS - 1)))).where("getbit(marks, bit) = 1")
    overlaps = bits.join(bits.select("bit", F.col("marks").alias("other_marks")), "bit").select("marks", "other_marks").distinct()
    pairs = marked.join(overlaps, "marks").join(rivals.select(F.col("marks").alias("other_marks"), F.col("product").alias("other")), "other_marks")
    return pairs.where("product <> other").select("product", "other", F.lit(0).cast("bigint").alias("together"))


def also_bought(orders: DataFrame, broad_basket: int = BROAD_BASKET) -> DataFrame:
    """The five products whose buyers overlap most with each product's own.

    Similarity is the number of customers who bought both over those who bought
    either; ties go to the smaller name. Orders without a product name are left out.
    """
    bought = materialize(orders.where("product_name is not null").select("customer_id", "product_name").distinct(), "bought-products")
    names = with_position(bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("buyers")), [F.col("product_name")], name="product")
    names = materialize(names, "product-buyers")
    baskets = materialize(bought.join(small_side(names.select("product_name", "product")), "product_name").select("customer_id", "product"), "baskets")
    sizes = materialize(baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products")), "basket-sizes")
    broadest = sizes.where(F.col("products") > broad_basket).orderBy(F.desc("products"), "customer_id").limit(MOST_MARKS)
    broad = [r.customer_id for r in broadest.collect()]

    products = names.join(_marks(baskets, broad), "product", "left").select("product", "product_name", "buyers", F.coalesce("marks", F.lit(0)).alias("marks"))
    products = materialize(products, "marked-products")
    others = sizes.where(~F.col("customer_id").isin(broad)) if broad else sizes
    pairs = _pairs_in_baskets(baskets, others).union(_pairs_by_marks(products)).groupBy("product", "other").agg(F.sum("together").alias("together"))

    side = small_side(products)
    second = small_side(products.select(F.col("product").alias("other"), F.col("product_name").alias("also_bought"), F.col("buyers").alias("_buyers"), F.col("marks").alias("_marks")))
    shared = F.col("together") + F.bit_count(F.col("marks").bitwiseAND(F.col("_marks")))
    scored = pairs.join(side.select("product", "buyers", "marks"), "product").join(second.select("other", "_buyers", "_marks"), "other")
    scored = scored.select("product", "other", shared.alias("shared_buyers"), (shared / (F.col("buyers") + F.col("_buyers") - shared)).alias("similarity"))
    order = Window.partitionBy("product").orderBy(F.desc("similarity"), "other")  # numbered by name
    best = scored.withColumn("position", F.row_number().over(order).cast("bigint")).where(F.col("position") <= BEST)
    return (
        best.join(side.select("product", "product_name"), "product")
        .join(second.select("other", "also_bought"), "other")
        .select("product_name", "position", "also_bought", "shared_buyers", "similarity")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_bought(tidy_orders(spark, data_dir))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_name FROM tidy_orders WHERE product_name IS NOT NULL),
n AS (SELECT product_name, count(*) AS buyers FROM b GROUP BY product_name),
p AS (SELECT x.product_name, y.product_name AS also_bought, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_name <> y.product_name GROUP BY ALL),
s AS (SELECT p.*, CAST(shared_buyers AS DOUBLE) / CAST(a.buyers + o.buyers - shared_buyers AS DOUBLE) AS similarity
      FROM p JOIN n a ON a.product_name = p.product_name JOIN n o ON o.product_name = p.also_bought)
SELECT product_name, row_number() OVER (PARTITION BY product_name ORDER BY similarity DESC, also_bought) AS position,
  also_bought, shared_buyers, similarity
FROM s QUALIFY position <= 5
"""
