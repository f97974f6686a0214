"""Whole journeys: a person's orders, a lead's way to repeat sales, the money and the words
at each point where orders stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    MONEY,
    calendar_days,
    is_written,
    money_sum,
    tokens,
    whole_days,
)
from orderlens.operators.warehouse import order_payment_totals

PURCHASED, DELIVERED = "order_purchase_timestamp", "order_delivered_customer_date"


def _money_or_zero(c: str) -> Column:
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY))


def payment_reconciliation(fact: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their lines, by any amount.

    An order with payments but no lines is listed, and one with lines but no payments; the
    missing side and the difference are then NULL. ``unknown_payments`` counts payment rows
    without a value.
    """
    paid = order_payment_totals(payments).select(
        "order_id", F.col("payment_value").cast(MONEY).alias("_paid"), "null_values"
    )
    cost = F.coalesce("price", F.lit(0)).cast(MONEY) + F.coalesce("freight_value", F.lit(0)).cast(MONEY)
    due = lines.groupBy("order_id").agg(F.sum(cost).alias("_due"))
    return (
        fact.select("order_id", "order_status")
        .join(paid, "order_id", "left")
        .join(due, "order_id", "left")
        .where(~F.col("_paid").eqNullSafe(F.col("_due")))
        .select(
            "order_id",
            "order_status",
            F.col("_due").cast("double").alias("lines_value"),
            F.col("_paid").cast("double").alias("payment_value"),
            (F.col("_paid") - F.col("_due")).cast("double").alias("difference"),
            F.coalesce("null_values", F.lit(0)).cast("long").alias("unknown_payments"),
        )
    )


def person_journeys(fact: DataFrame, customers: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per person: orders, purchases in time, deliveries, spend and review sentiment.

    ``scored`` are the written reviews with their ``model_sentiment``. Every measure is a
    partial aggregate. The second purchase is the earliest among the person's other orders,
    found by leaving out the first one's id.
    """
    person = "customer_unique_id"
    labels = scored.select("order_id", "model_sentiment")
    orders = (
        fact.join(customers.select("customer_id", person), "customer_id")
        .join(labels, "order_id", "left")
        .withColumn("_late", calendar_days("order_estimated_delivery_date", DELIVERED) > 0)
    )
    dated = orders.where(F.col(PURCHASED).isNotNull()).select(person, "order_id", PURCHASED)
    first = dated.groupBy(person).agg(F.min_by("order_id", F.struct(PURCHASED, "order_id")).alias("_first"))
    second = (
        dated.join(first, person)
        .where(F.col("order_id") != F.col("_first"))
        .groupBy(person)
        .agg(F.min(PURCHASED).alias("_second"))
    )
    whole = orders.groupBy(person).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(PURCHASED).alias("first_purchase"),
        F.max(PURCHASED).alias("last_purchase"),
        F.count(DELIVERED).alias("delivered_orders"),
        F.count_if("_late").alias("late_orders"),
        _money_or_zero("payment_value").cast("double").alias("spent"),
        F.avg("review_score").alias("mean_score"),
        F.count("model_sentiment").alias("written_reviews"),
        F.count_if(F.col("model_sentiment") == "negative").alias("negative_reviews"),
        F.max_by("order_status", F.struct(PURCHASED, "order_id")).alias("last_status"),
    )
    return whole.join(second, person, "left").select(
        person, "orders", "first_purchase", "last_purchase",
        whole_days("first_purchase", "_second").alias("days_to_second"),
        "delivered_orders", "late_orders", "spent", "mean_score", "written_reviews",
        "negative_reviews", "last_status",
    )


def lead_to_repeat_funnel(
    marketing: DataFrame, lines: DataFrame, fact: DataFrame, customers: DataFrame, window_days: int = 90
) -> DataFrame:
    """Per traffic origin: leads, deals, sellers who sell, their orders, deliveries, repeats, sales.

    A seller belongs to the earliest deal, and only orders from the day of that deal on count.
    An order is repeated if its buyer purchases again, anywhere, within ``window_days`` x 24
    hours after it. The next purchase is looked up among a person's distinct purchase times.
    """
    person = "customer_unique_id"
    sellers = (
        marketing.where("won_date IS NOT NULL AND seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(F.min_by("origin", F.struct("won_date", "mql_id")).alias("origin"), F.min("won_date").alias("_won"))
    )
    orders = fact.select("order_id", "customer_id", PURCHASED, DELIVERED)
    sales = (
        lines.select("order_id", "seller_id", "price")
        .join(sellers, "seller_id")
        .join(orders, "order_id")
        .where(F.col(PURCHASED) >= F.col("_won").cast("timestamp_ntz"))
    )
    people = customers.select("customer_id", person)
    times = orders.where(F.col(PURCHASED).isNotNull()).join(people, "customer_id").select(person, PURCHASED).distinct()
    following = times.withColumn("_next", F.lead(PURCHASED).over(Window.partitionBy(person).orderBy(PURCHASED)))
    sold = (
        sales.groupBy("origin", "order_id", "customer_id", PURCHASED, DELIVERED)
        .agg(_money_or_zero("price").alias("_value"))
        .join(people, "customer_id", "left")
        .join(following, [person, PURCHASED], "left")
    )
    again = F.col("_next") <= F.col(PURCHASED) + F.expr(f"INTERVAL {int(window_days) * 24} HOURS")
    parts = [
        marketing.groupBy("origin").agg(F.count(F.lit(1)).alias("leads"), F.count("won_date").alias("deals")),
        sales.select("origin", "seller_id").distinct().groupBy("origin").agg(F.count(F.lit(1)).alias("selling_sellers")),
        sold.groupBy("origin").agg(
            F.count(F.lit(1)).alias("orders"), F.count(DELIVERED).alias("delivered"),
            F.count_if(again).alias("repeated"), F.sum("_value").alias("sales_value"),
        ),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    counts = ("leads", "deals", "selling_sellers", "orders", "delivered", "repeated")
    return union.groupBy("origin").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.sum("sales_value"), F.lit(0)).cast("double").alias("sales_value"),
    )


def last_stage() -> Column:
    """The furthest milestone that an order has a time for."""
    return (
        F.when(F.col(DELIVERED).isNotNull(), "delivered")
        .when(F.col("order_delivered_carrier_date").isNotNull(), "shipped")
        .when(F.col("order_approved_at").isNotNull(), "approved")
        .otherwise("purchased")
    )


def drop_off_reasons(fact: DataFrame) -> DataFrame:
    """Terms of the reviews at each stage where orders stop, against those of all other stages.

    A review counts a term once. Terms are counted per stage first, so comparing a term's
    stages handles at most four rows of it.
    """
    orders = fact.select(last_stage().alias("last_stage"), "review_comment_message")
    written = is_written("review_comment_message")
    stages = orders.groupBy("last_stage").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(written).alias("written_reviews")
    )
    all_written = stages.agg(F.sum("written_reviews").alias("_all_written"))
    terms = (
        orders.where(written)
        .select("last_stage", F.explode(F.array_distinct(tokens("review_comment_message"))).alias("term"))
        .groupBy("last_stage", "term")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .withColumn("_all", F.sum("mentions").over(Window.partitionBy("term")))
    )
    others = (F.col("_all_written") - F.col("written_reviews")).cast("double")
    return terms.join(F.broadcast(stages.crossJoin(all_written)), "last_stage").select(
        "last_stage", "term", "orders", "written_reviews", "mentions",
        (F.col("mentions") / F.col("written_reviews")).alias("mention_share"),
        F.try_divide((F.col("_all") - F.col("mentions")).cast("double"), others).alias("other_share"),
    )
