"""Reports that end in a decision: whom to reward, what to reorder, what to recommend, where stock leaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.functions.money import line_amount
from shopkeep.operators.ordered import rank_desc
from shopkeep.operators.sizing import share_if_large
from shopkeep.plans.maintenance import reconcile_stock
from shopkeep.session import checkpoint_root

WEEK = 7 * 86400 * 1_000_000  # microseconds
# Weights of the newest week that the forecast chooses from.
ALPHAS = [i / 10 for i in range(1, 10)]
# Places of each list of close products that are looked at first, to find how close a recommendation must be.
HEAD = 3


def score_customers(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Score buying customers from 1 to 5 by how recently, how often and for how much they bought.

    Cancelled orders don't count.  A score is 1 + ⌊5 × share of customers whose measure is strictly lower⌋, so
    equal customers score alike.
    """
    spend = lines.groupBy("order_id").agg(F.sum(line_amount()).alias("amount"))
    counted = orders.where("status <> 'cancelled'").join(customers.select("customer_id"), "customer_id", "left_semi")
    per = share_if_large(counted.join(spend, "order_id", "left").groupBy("customer_id").agg(
        F.max("ordered_at").alias("last_order"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("spend")))
    measures = {"recency": F.unix_micros("last_order"), "frequency": F.col("orders"), "value": F.col("spend")}
    ranked = per.select("*", *((-measure).alias(f"{name}_order") for name, measure in measures.items()))
    for name in measures:
        ranked = rank_desc(ranked, [], f"{name}_order", out=f"{name}_rank")
    buyers = per.agg(F.count(F.lit(1)).alias("buyers"))  # one row
    score = lambda name: (F.lit(1) + F.expr(f"(5 * ({name}_rank - 1L)) div buyers")).cast("int").alias(name)
    return ranked.crossJoin(F.broadcast(buyers)).select("customer_id", "last_order", "orders", "spend", *map(score, measures))


def match_exits_to_sales(lines: DataFrame, orders: DataFrame, movements: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and products whose sold units differ from the units that left the stock, with the cost of the difference.

    Exits without an order match no sale and are summed for each product.  Both sides are summed before they
    meet in one aggregate, which needs no outer join and is not slowed by the many exits without an order.
    """
    none = F.lit(0).cast("bigint")
    sold = lines.join(orders.select("order_id"), "order_id", "left_semi").select(
        "order_id", "product_id", F.col("quantity").cast("bigint").alias("sold"), none.alias("exited"))
    exited = movements.where("kind = 'out'").select(
        "order_id", "product_id", none.alias("sold"), F.col("quantity").cast("bigint").alias("exited"))
    both = sold.unionByName(exited).groupBy("order_id", "product_id").agg(F.sum("sold").alias("sold"), F.sum("exited").alias("exited"))
    return both.where("sold <> exited").join(products.select("product_id", "cost"), "product_id", "left").select(
        "order_id", "product_id", "sold", "exited",
        ((F.col("exited") - F.col("sold")) * F.col("cost")).cast("decimal(20,2)").alias("cost"))


def _smoothed(weeks: Column, alpha: float) -> Column:
    """The level after the last of ``weeks``, and the squared errors that it made on the way."""
    start = F.struct(weeks[0].alias("level"), F.lit(0.0).alias("error"))
    def step(state: Column, units: Column) -> Column:
        miss = units - state["level"]
        return F.struct((state["level"] + F.lit(alpha) * miss).alias("level"), (state["error"] + miss * miss).alias("error"))
    return F.aggregate(F.slice(weeks, F.lit(2), F.size(weeks)), start, step, lambda s: F.struct(
        F.round(s["error"], 6).alias("error"), F.lit(alpha).alias("alpha"), s["level"].alias("level")))


def restock_plan(products: DataFrame, lines: DataFrame, orders: DataFrame, movements: DataFrame, as_of: str) -> DataFrame:
    """Forecast the next four weeks' demand of each product on sale, and the units to reorder for it.

    Weekly sales before ``as_of`` are smoothed exponentially.  Each product uses the weight that would have
    forecast its past weeks best.  Sales are summed by week first, so a product is one short list, however much it sells.
    """
    age = F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros("ordered_at")
    counted = orders.where("status <> 'cancelled'").select("order_id", age.alias("age")).where("age > 0")
    weekly = (lines.join(counted, "order_id").groupBy("product_id", F.expr(f"(age - 1) div {WEEK}").alias("week"))
              .agg(F.sum("quantity").cast("double").alias("units")))
    sums = weekly.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sums"), F.max("week").alias("first"))
    # Week 0 is the last one before ``as_of``; weeks without a sale count as 0.
    series = sums.select("product_id", F.transform(F.sequence("first", F.lit(0), F.lit(-1)), lambda w: F.coalesce(F.col("sums")[w], F.lit(0.0))).alias("weeks"))
    best = series.select("product_id", F.array_min(F.array(*(_smoothed(F.col("weeks"), alpha) for alpha in ALPHAS))).alias("best"))
    wanted = products.where("active or active is null").select("product_id").join(best, "product_id", "left")
    demand = F.greatest(F.coalesce(4 * F.col("best.level"), F.lit(0.0)), F.lit(0.0))
    stock = reconcile_stock(products, movements).select("product_id", "stock")
    return wanted.select("product_id", demand.alias("demand")).join(stock, "product_id").select(
        "product_id", "demand", "stock", F.greatest(F.ceil(F.round(F.col("demand") - F.col("stock"), 6)), F.lit(0)).cast("bigint").alias("to_order"))


def _block(place: Column) -> Column:
    """Blocks of a list in which each is as long as all before it: places 1 to 32, 33 to 64, 65 to 128 and so on."""
    return F.length(F.bin(F.shiftright(place - 1, 4)))


def _unbought(near: DataFrame, bought: DataFrame, *best: Column) -> DataFrame:
    """One row for each customer and product in ``near`` that is not in ``bought``, with the aggregates ``best``."""
    return near.groupBy("customer_id", "product_id").agg(*best).join(bought, ["customer_id", "product_id"], "left_anti")


def recommend_products(customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products on sale that are closest to what each customer has bought, and the purchase that suggests each.

    Two products are close if many of the orders with either hold both.  Each product has a list of the others, closest first.
    Two bounds keep most of a list from meeting a customer, and neither loses a recommendation: only the closest ``k`` and
    as many more as the customer has bought can be among the best ``k``, and so can only products at least as close as the
    ``k``-th best found at the heads of the lists.  Lists are joined block by block, so the long ones aren't read to their end.
    """
    checkpoint_root(lines.sparkSession)
    held = lines.select("order_id", "product_id").distinct().checkpoint()  # read five times
    count = held.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = held.select("order_id", F.col("product_id").alias("because_id")).join(held, "order_id").where("because_id <> product_id")
    pairs = pairs.groupBy("because_id", "product_id").agg(F.count(F.lit(1)).cast("double").alias("both"))
    on_sale = products.where("active or active is null").select("product_id")
    close = (pairs.join(on_sale, "product_id", "left_semi").join(count, "product_id")
             .join(count.select(F.col("product_id").alias("because_id"), F.col("n").alias("n_because")), "because_id")
             .select("because_id", "product_id", (F.col("both") * F.col("both") / (F.col("n") * F.col("n_because"))).alias("score")))
    place = F.row_number().over(Window.partitionBy("because_id").orderBy(F.desc("score"), "product_id"))
    close = share_if_large(close.withColumn("place", place).withColumn("block", _block(F.col("place"))))

    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi").select("order_id", "customer_id")
    bought = share_if_large(known.join(held, "order_id").select("customer_id", "product_id").distinct())
    because = bought.withColumnRenamed("product_id", "because_id")

    heads = _unbought(because.join(close.where(F.col("place") <= HEAD), "because_id"), bought, F.max("score").alias("score"))
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score")))
    least = heads.withColumn("nth", nth).where(F.col("nth") == k).select("customer_id", F.col("score").alias("least"))

    reach = bought.groupBy("customer_id").agg((F.count(F.lit(1)) + k).alias("reach")).join(least, "customer_id", "left")
    # A list is asked for no more blocks than it has.
    blocks = close.groupBy("because_id").agg(F.max("place").alias("length"))
    asked = because.join(reach, "customer_id").join(blocks, "because_id").withColumn(
        "block", F.explode(F.sequence(F.lit(1), _block(F.least("reach", "length")))))
    near = asked.join(close, ["because_id", "block"]).where("place <= reach and (least is null or score >= least)")
    new = _unbought(near, bought, F.min(F.struct((-F.col("score")).alias("order"), "because_id")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("best.order", "product_id")).cast("int")
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "customer_id", "rank", "product_id", (-F.col("best.order")).alias("score"), "best.because_id")
