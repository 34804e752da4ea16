"""What will be needed: order lines for coming orders, products bought together, waits until a product is bought again."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many orders of an average shopper count as much as a shopper's own, and how many of an average
# weekday as much as a weekday's.
SHOPPER_PRIOR, WEEKDAY_PRIOR = 5.0, 50.0

# A gap of this many days or more is known only to be at least that long.
LONGEST_GAP = 30


def expected_lines(orders: DataFrame, history: DataFrame, lines: DataFrame) -> DataFrame:
    """Expected lines of ``orders`` by ``order_dow`` and ``department_id``, from the lines of ``history`` orders.

    Each order counts on its shopper's mean lines of a department, drawn towards the weekday's mean
    by all shoppers, which is itself drawn towards the mean of all days. ``lines`` have ``order_id``
    and ``department_id``; orders without lines tell nothing and are left out of the means.
    """
    known = lines.join(history.select("order_id", "user_id", "order_dow"), "order_id").persist()
    orders_with_lines = known.select("order_id", "user_id", "order_dow").distinct()
    n_orders = orders_with_lines.count()
    overall = known.groupBy("department_id").agg((F.count(F.lit(1)) / max(n_orders, 1)).alias("mean"))

    day_orders = orders_with_lines.groupBy("order_dow").agg(F.count(F.lit(1)).alias("day_orders"))
    day_lines = known.groupBy(F.col("order_dow").alias("dow"), "department_id").agg(F.count(F.lit(1)).alias("day_lines"))

    # Orders as weights: what is left to the average shopper, after the shopper's own history.
    own_orders = orders_with_lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("own_orders"))
    asked = orders.select("order_id", "user_id", "order_dow").join(own_orders, "user_id", "left")
    share = 1 / (F.coalesce(F.col("own_orders"), F.lit(0)) + SHOPPER_PRIOR)
    asked = asked.withColumn("share", share)
    own_lines = known.groupBy("user_id", "department_id").agg(F.count(F.lit(1)).alias("own_lines"))
    own = asked.join(own_lines, "user_id").groupBy("order_dow", "department_id").agg(
        F.sum(F.col("own_lines") * F.col("share")).alias("expected")
    )

    days = asked.groupBy("order_dow").agg((F.sum("share") * SHOPPER_PRIOR).alias("average_orders"))
    days = days.join(day_orders.withColumnRenamed("order_dow", "dow"), F.col("order_dow").eqNullSafe(F.col("dow")), "left").drop("dow")
    # One row for each weekday and department: both are few.
    means = overall.withColumn("days", F.lit(1)).join(days.withColumn("days", F.lit(1)), "days").drop("days").alias("m")
    same = F.col("m.order_dow").eqNullSafe(F.col("d.dow")) & (F.col("m.department_id") == F.col("d.department_id"))
    average = means.join(day_lines.alias("d"), same, "left").select(
        "m.order_dow",
        "m.department_id",
        (
            F.col("average_orders")
            * (F.coalesce("day_lines", F.lit(0)) + WEEKDAY_PRIOR * F.col("mean"))
            / (F.coalesce("day_orders", F.lit(0)) + WEEKDAY_PRIOR)
        ).alias("expected"),
    )
    return own.unionByName(average).groupBy("order_dow", "department_id").agg(F.sum("expected").alias("expected"))


def association_rules(lines: DataFrame, share: int = 200) -> DataFrame:
    """Rules between products that at least one in ``share`` baskets holds together.

    A basket is the set of products of one ``order_id``. Each frequent set gives a rule for each of
    its products as ``consequent``, with ``antecedent`` the others, ascending and joined by commas.
    """
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    baskets = baskets.persist()
    total = baskets.count()
    if not total:
        schema = "antecedent string, consequent long, n_baskets long, support double, confidence double, lift double"
        return lines.sparkSession.createDataFrame([], schema)
    # Half a basket below the least count, so that rounding can't shift the limit.
    least = (math.ceil(total / share) - 0.5) / total
    found = FPGrowth(itemsCol="items", minSupport=least).fit(baskets).freqItemsets
    baskets.unpersist()

    def name(items):
        return F.array_join(F.sort_array(items), ",")

    sets = found.select("items", name(F.col("items")).alias("name"), F.col("freq").alias("n")).persist()
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", name(F.array_remove("items", F.col("consequent"))))
    of_antecedent = sets.select(F.col("name").alias("antecedent"), F.col("n").alias("n_antecedent"))
    of_consequent = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("n") / F.col("n_antecedent")
    return rules.join(of_antecedent, "antecedent").join(of_consequent, "consequent").select(
        "antecedent",
        F.col("consequent").cast("long").alias("consequent"),
        F.col("n").alias("n_baskets"),
        (F.col("n") / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / total)).alias("lift"),
    )


def purchase_waits(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each purchase as a wait for the next one of the same product: ``department_id``, ``day``, ``finished``.

    A wait ends unfinished when the shopper's orders end, before an unknown gap, or at a gap of 30
    days or more, which counts as 30 days even if that order has the product.
    """
    with_lines = lines.select("order_id").distinct().withColumn("has_lines", F.lit(1))
    by_user = Window.partitionBy("user_id")
    in_order = by_user.orderBy("order_number", "order_id")
    gap = F.nanvl(F.col("days_since_prior_order"), F.lit(None).cast("double"))
    gap = F.when((gap >= 0) & (F.col("place") > 1), gap)
    days = F.sum(F.when(gap < LONGEST_GAP, gap).otherwise(0.0)).over(in_order)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    known = orders.join(with_lines, "order_id", "left").withColumn("place", F.row_number().over(in_order))
    known = known.withColumn("last", F.max(F.when(F.col("has_lines") == 1, F.col("place"))).over(by_user))
    known = known.where("place <= last").withColumn("gap", gap).withColumn("days", days)
    stops = F.col("gap").isNull() | (F.col("gap") >= LONGEST_GAP)
    # Where a wait would end unfinished if it reached this order, and the first such order ahead.
    known = known.withColumn("stop", F.when(stops, F.struct("place", (F.col("days") + F.when(F.col("gap") >= LONGEST_GAP, LONGEST_GAP).otherwise(0)).alias("day"))))
    known = known.select(
        "order_id", "user_id", "place", "days",
        F.first("stop", ignorenulls=True).over(later).alias("stop"),
        F.max("days").over(by_user).alias("end"),
    )
    bought = lines.select("order_id", "product_id").join(products.select("product_id", "department_id"), "product_id")
    again = Window.partitionBy("user_id", "product_id").orderBy("place")
    waits = bought.join(known, "order_id").withColumn("next", F.lead(F.struct("place", "days")).over(again))
    # Lines that an order repeats follow each other; the last one tells the next order.
    waits = waits.where(F.col("next").isNull() | (F.col("next.place") != F.col("place")))
    finished = F.col("next").isNotNull() & (F.col("stop").isNull() | (F.col("next.place") < F.col("stop.place")))
    until = F.when(finished, F.col("next.days")).otherwise(F.coalesce("stop.day", "end"))
    return waits.select("department_id", (until - F.col("days")).alias("day"), finished.alias("finished"))


def survival_curves(waits: DataFrame) -> DataFrame:
    """The share of waits that last longer than each ``day`` at which one finished, by department.

    Unfinished waits count as long as they are known to last (the product-limit estimate).
    """
    by_day = waits.groupBy("department_id", "day").agg(
        F.count(F.lit(1)).alias("waits"), F.count_if("finished").alias("reordered")
    )
    # One row for each department and length, however many waits there are.
    longest_first = Window.partitionBy("department_id").orderBy(F.desc("day"))
    by_day = by_day.withColumn("at_risk", F.sum("waits").over(longest_first)).where("reordered > 0")
    stay = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.partitionBy("department_id").orderBy("day"))
    return by_day.select("department_id", "day", "at_risk", "reordered", stay.alias("survival"))
