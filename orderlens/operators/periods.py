"""Different customers in any run of months, from one mergeable summary per month.

A summary holds the smallest hashes of a month's customers. Those of several months together give
the smallest hashes of all their customers, each once. How densely they lie tells how many
customers there are; up to ``KEPT`` the number is exact. The result depends on nothing but the
customers, so months can be added in any portions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import month_start
from orderlens.operators.warehouse import DIM_CUSTOMER_SQL, FACT_ORDERS_SQL

#: Hashes of a summary: the estimate's standard error is 1 / sqrt(KEPT), 0.8%.
KEPT = 1 << 14


def month_summaries(fact: DataFrame, customers: DataFrame, kept: int = KEPT) -> DataFrame:
    """(month, orders, hashes) per purchase month of orders with a known customer."""
    orders = fact.join(customers.select("customer_id", "customer_unique_id"), "customer_id").select(
        month_start("order_purchase_timestamp").alias("month"), F.xxhash64("customer_unique_id").alias("hash")
    ).where(F.col("month").isNotNull())
    smallest = Window.partitionBy("month").orderBy("hash")
    hashes = orders.distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= kept)
    hashes = hashes.groupBy("month").agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
    return orders.groupBy("month").agg(F.count(F.lit(1)).alias("orders")).join(hashes, "month")


def _together(kept: int) -> list[Column]:
    merged = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("hashes")))), F.lit(1), F.lit(kept))
    return [F.sum("orders").alias("orders"), merged.alias("hashes")]


def add_summaries(stored: DataFrame, new: DataFrame, kept: int = KEPT) -> DataFrame:
    """Stored summaries with those of further orders, of new months or late ones of earlier months."""
    return stored.unionByName(new).groupBy("month").agg(*_together(kept))


def persons_by_period(summaries: DataFrame, kept: int = KEPT) -> DataFrame:
    """Orders and about how many persons made them, for every run of months from the first to the last."""
    step = F.expr("INTERVAL 1 MONTH")
    span = summaries.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low IS NOT NULL")
    runs = span.select("high", F.explode(F.sequence("low", "high", step)).alias("first_month"))
    runs = runs.select("first_month", F.explode(F.sequence("first_month", "high", step)).alias("last_month"))
    months = runs.select("*", F.explode(F.sequence("first_month", "last_month", step)).alias("month"))
    found = months.join(summaries, "month", "left").groupBy("first_month", "last_month").agg(*_together(kept))
    share = (F.element_at("hashes", -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    persons = F.when(F.size("hashes") < kept, F.size("hashes")).otherwise(F.round((kept - 1) / share))
    return found.select("first_month", "last_month", F.coalesce("orders", F.lit(0)).alias("orders"), persons.cast("long").alias("persons_approx"))


PERSONS_BY_PERIOD_SQL = f"""
WITH o AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m, customer_unique_id AS person
  FROM ({FACT_ORDERS_SQL}) JOIN ({DIM_CUSTOMER_SQL}) USING (customer_id)
  WHERE order_purchase_timestamp IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM o)
SELECT a.m AS first_month, b.m AS last_month, count(o.m) AS orders, count(DISTINCT person) AS persons_approx
FROM months a JOIN months b ON a.m <= b.m LEFT JOIN o ON o.m BETWEEN a.m AND b.m
GROUP BY ALL
"""
