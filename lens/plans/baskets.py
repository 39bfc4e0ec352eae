"""Products bought together: pairs of products within orders, their lift over chance, and recommendations."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lens.operators.ranking import in_ranges, numbered, top_k, with_scalars
from lens.sources.sinks import stage
from lens.sources.tables import Sources

#: Baskets with more products are dealt over several tasks, in parts of about this size.
PART_PRODUCTS = 200
RECOMMENDATIONS = 10
#: Scores are compared rounded to this unit.
ROUNDED = 1e-12


def basket_pairs(baskets: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Each pair of products (product_a < product_b) of each basket, from distinct (order_id, product_id) rows.

    The products of a basket are dealt into parts, and every two parts meet
    under a key of their own. An ordinary basket is one part, so its products
    meet once; a basket of any size never lands in one task as a whole.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / part_products)
    dealt = (baskets.join(sizes, "order_id")
             .select("order_id", "product_id", parts.alias("parts"),
                     F.pmod(F.xxhash64("product_id"), parts).alias("part")))
    met = dealt.select("order_id", "product_id", "part",
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    keyed = met.select("order_id", F.least("part", "other").alias("low"),
                       F.greatest("part", "other").alias("high"), "part", "product_id")
    a, b = keyed.alias("a"), keyed.alias("b")
    # Products of one part only meet where the part meets itself.
    return (a.join(b, ["order_id", "low", "high"])
            .where("a.product_id < b.product_id and (a.part <> b.part or low = high)")
            .select(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of products found in the same order, how often, and how much more often than by chance."""
    items = Sources(spark, data_dir).raw("order_items").select("order_id", "product_id")
    baskets = items.repartition("order_id").distinct()
    pairs = basket_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    counted = (pairs
               .join(bought.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
               .join(bought.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b"))
    all_baskets = items.agg(F.count_distinct("order_id").alias("n_baskets"))
    lift = F.col("orders").cast("double") * F.col("n_baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return with_scalars(counted, all_baskets).select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def _level(share) -> F.Column:
    """Shares of one level differ by less than a factor of two; higher shares have lower levels."""
    return F.floor(-F.log2(share)).cast("int")


def recommended(baskets: DataFrame, owned: DataFrame, k: int, staged: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Up to ``k`` products for each person, by how often they share baskets with the person's own products.

    ``baskets`` has distinct (order_id, product_id) and ``owned`` distinct (person,
    product_id) rows; ``staged`` writes a table under a name and reads it back.
    Most persons own a single product, and all owners of only that product get
    the same list, so it is made once for them all: a taste is one product or
    one person's products.

    A popular product shares baskets with most others, so a taste never meets
    all partners of its n products. One product's partners alone give k products
    that score at least some ``bound``, so each of the k best has a share of bound / n
    or more with one of the n, and only such partners are looked up. Those that
    can still be among the k best then get their whole score.
    """
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = basket_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    both_ways = pairs.select("orders", F.inline(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other")),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other")))))
    by_share = Window.partitionBy("product_id").orderBy(F.desc("share"))
    shares = staged("shares", both_ways.join(bought, "product_id")
                    .select("product_id", "other", (F.col("orders") / F.col("n")).alias("share"))
                    .withColumn("place", F.row_number().over(by_share)).withColumn("level", _level("share")))

    sizes = owned.groupBy("person").agg(F.count(F.lit(1)).alias("n"), F.min("product_id").alias("only"))
    taste = F.when(F.col("n") == 1, F.col("only")).otherwise(-1 - F.monotonically_increasing_id())
    persons = staged("persons", sizes.select("person", taste.alias("taste"), "n"))
    single = persons.where("n = 1").select("taste", "n", F.col("taste").alias("product_id")).distinct()
    several = persons.where("n > 1").join(owned, "person").select("taste", "n", "product_id")
    tastes = staged("tastes", single.unionByName(several))

    # Up to n - 1 of a product's first k + n - 1 partners are owned, the others score at least the last one's share.
    last = shares.select("product_id", (F.col("place") - k + 1).cast("bigint").alias("n"), "share")
    bounds = tastes.join(last, ["product_id", "n"]).groupBy("taste").agg(F.max("share").alias("bound"))
    least = F.greatest(F.coalesce("bound", F.lit(0.0)) / F.col("n") - 2 * ROUNDED, F.lit(0.0))
    levels = shares.groupBy("product_id").agg(F.min("level").alias("first"), F.max("level").alias("last"))
    to_level = F.when(F.col("least") > 0, F.greatest("first", F.least("last", _level("least")))).otherwise(F.col("last"))
    wanted = (tastes.join(bounds, "taste", "left").withColumn("least", least).join(levels, "product_id")
              .select("taste", "n", "product_id", "least", F.explode(F.sequence("first", to_level)).alias("level")))
    near = (wanted.join(shares.select("product_id", "level", "other", "share"), ["product_id", "level"])
            .where("share >= least").select("taste", "n", "least", "other", "share"))
    own = tastes.select("taste", "n", F.lit(0.0).alias("least"), F.col("product_id").alias("other"),
                        F.lit(None).cast("double").alias("share"))
    found = (near.unionByName(own).repartition("taste").groupBy("taste", "other")
             .agg(F.max("n").alias("n"), F.max("least").alias("least"), F.sum("share").alias("score"),
                  F.count("share").alias("seen"), F.count(F.lit(1)).alias("rows")).where("seen = rows"))
    by_score = Window.partitionBy("taste").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    at_most = F.col("score") + (F.col("n") - F.col("seen")) * F.col("least")
    able = staged("candidates", found.withColumn("kth", F.nth_value("score", k).over(by_score))
                  .where(F.col("kth").isNull() | (at_most >= F.col("kth") - 10 * ROUNDED))
                  .select("taste", "other", "score", (F.col("seen") == F.col("n")).alias("whole")))
    summed = (able.where("not whole").select("taste", "other").join(tastes.select("taste", "product_id"), "taste")
              .join(shares.select("product_id", "other", "share"), ["product_id", "other"])
              .groupBy("taste", "other").agg(F.sum("share").alias("score")))
    scored = (able.where("whole").select("taste", "other", "score").unionByName(summed)
              .select("taste", F.col("other").alias("product_id"), F.round("score", 12).alias("score")).where("score > 0"))
    best = top_k(scored, k, [F.desc("score"), F.asc("product_id")], partition_by=("taste",))
    return persons.select("person", "taste").join(best, "taste").select("person", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every person that others bought together with what the person has."""
    run = uuid.uuid4().hex

    def staged(name: str, df: DataFrame) -> DataFrame:
        return stage(spark, df, "product_recommendations", data_dir, f"runs/{run}/{name}")

    src = Sources(spark, data_dir)
    items = src.raw("order_items").select("order_id", "product_id").where("product_id is not null")
    # Numbers in the order of the ids are much shorter than these, and ties go the same way.
    ranged = staged("product_ranges", in_ranges(items.select("product_id").distinct(), "product_id"))
    numbers = staged("products", numbered(ranged, "product_id", "number").withColumn("number", F.col("number").cast("bigint")))
    baskets = staged("baskets", items.join(numbers, "product_id").select("order_id", F.col("number").alias("product_id"))
                     .repartition("order_id").distinct())
    owned = (baskets.join(src.table("shop_orders", columns=("customer_id",)), "order_id")
             .join(src.customers.select("customer_id", F.col("customer_unique_id").alias("person")), "customer_id")
             .where("person is not null").select("person", "product_id").distinct())
    best = recommended(baskets, owned, RECOMMENDATIONS, staged).withColumnRenamed("product_id", "number")
    return best.join(numbers, "number").select(F.col("person").alias("customer_unique_id"), "rank", "product_id", "score")
