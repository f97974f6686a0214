"""Reviews and delivery by product category, seller and customer state; approval by
payment type.

An order can hold several lines of one product or of one seller, so lines are first
reduced to distinct (order, product) or (order, seller) pairs by a partial
aggregate; a hot product or seller then shrinks map-side before any join. Each
pair then takes the order's review and delivery from ``fact_orders``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import calendar_days
from orderlens.operators.warehouse import (
    DIM_CUSTOMER_SQL,
    DIM_PRODUCT_SQL,
    FACT_ORDERS_SQL,
    sql_clean,
)


def _order_measures(fact: DataFrame) -> DataFrame:
    return fact.select(
        "order_id",
        "review_score",
        F.col("order_delivered_customer_date").isNotNull().alias("_delivered"),
        (calendar_days("order_estimated_delivery_date", "order_delivered_customer_date") > 0).alias(
            "_late"
        ),
    )


def _report(pairs: DataFrame, key: Column, name: str) -> DataFrame:
    n = F.count(F.lit(1))
    scored = F.count("review_score")
    delivered = F.count_if("_delivered")
    late = F.count_if(F.coalesce(F.col("_late"), F.lit(False)))
    return pairs.groupBy(key.alias(name)).agg(
        n.cast("long").alias("orders"),
        scored.cast("long").alias("reviewed_orders"),
        F.avg("review_score").cast("double").alias("mean_review_score"),
        F.try_divide(F.count_if(F.col("review_score") <= 2).cast("double"), scored.cast("double"))
        .alias("low_score_share"),
        delivered.cast("long").alias("delivered_orders"),
        F.try_divide(late.cast("double"), delivered.cast("double")).alias("late_share"),
    )


def category_review_scores(fact: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per English product category (NULL when untranslated or missing): orders holding
    it, reviewed orders, mean score, share of scores 1-2, delivered orders, late share.
    """
    pairs = order_lines.select("order_id", "product_id").distinct()
    categories = pairs.join(products.select("product_id", "product_category"), "product_id", "left")
    per_order = categories.select("order_id", "product_category").distinct()
    rows = per_order.join(_order_measures(fact), "order_id")
    return _report(rows, F.col("product_category"), "product_category")


def seller_delivery_scores(fact: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per seller: orders with the seller's items, their reviews and late deliveries."""
    pairs = order_lines.select("order_id", "seller_id").distinct()
    rows = pairs.join(_order_measures(fact), "order_id")
    return _report(rows, F.col("seller_id"), "seller_id")


def state_delivery_scores(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state (from ``dim_customer``): orders, reviews and late deliveries.

    Orders whose customer has no ``dim_customer`` row are left out.
    """
    rows = fact.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id"
    ).join(_order_measures(fact), "order_id")
    return _report(rows, F.col("customer_state"), "customer_state")


def approval_by_payment_type(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment type: orders paid with it, approved ones, and mean and exact median
    hours from purchase to approval (negative gaps kept).

    An order paying with several types counts once under each; (order, type) pairs are
    made distinct by a partial aggregate before meeting the facts.
    """
    from orderlens.functions.expressions import elapsed_seconds
    from orderlens.operators.funnel import exact_median

    pairs = payments.where(F.col("payment_type").isNotNull()).select(
        "order_id", "payment_type"
    ).distinct()
    rows = pairs.join(
        fact.select(
            "order_id",
            elapsed_seconds("order_purchase_timestamp", "order_approved_at").alias("seconds"),
        ),
        "order_id",
    )
    stats = rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count("seconds").cast("long").alias("approved_orders"),
        F.avg(F.col("seconds") / F.lit(3600.0)).alias("mean_hours_to_approve"),
    )
    medians = exact_median(rows.where(F.col("seconds").isNotNull()), "payment_type", "seconds")
    return stats.join(medians, "payment_type", "left").select(
        "payment_type", "orders", "approved_orders",
        F.col("mean_hours_to_approve").cast("double"),
        (F.col("median") / F.lit(3600.0)).cast("double").alias("median_hours_to_approve"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL over the raw tables, for checking with DuckDB.

_MEASURES_SQL = """
m AS (SELECT order_id, review_score, order_delivered_customer_date IS NOT NULL AS delivered,
        COALESCE(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                           CAST(order_delivered_customer_date AS DATE)) > 0, false) AS late
      FROM fact_orders)"""

_REPORT_SQL = """count(*) AS orders, count(review_score) AS reviewed_orders,
  avg(review_score) AS mean_review_score,
  CASE WHEN count(review_score) > 0
       THEN (count(*) FILTER (WHERE review_score <= 2)) / count(review_score) END AS low_score_share,
  count(*) FILTER (WHERE delivered) AS delivered_orders,
  CASE WHEN count(*) FILTER (WHERE delivered) > 0
       THEN (count(*) FILTER (WHERE late)) / (count(*) FILTER (WHERE delivered)) END AS late_share"""

CATEGORY_REVIEW_SCORES_SQL = f"""
WITH fact_orders AS ({FACT_ORDERS_SQL}), p AS ({DIM_PRODUCT_SQL}), {_MEASURES_SQL},
l AS (SELECT DISTINCT {sql_clean('order_id')} AS order_id, {sql_clean('product_id')} AS product_id
      FROM order_lines),
c AS (SELECT DISTINCT l.order_id, p.product_category FROM l LEFT JOIN p USING (product_id))
SELECT c.product_category, {_REPORT_SQL}
FROM c JOIN m USING (order_id) GROUP BY 1
"""

SELLER_DELIVERY_SCORES_SQL = f"""
WITH fact_orders AS ({FACT_ORDERS_SQL}), {_MEASURES_SQL},
s AS (SELECT DISTINCT {sql_clean('order_id')} AS order_id, {sql_clean('seller_id')} AS seller_id
      FROM order_lines)
SELECT s.seller_id, {_REPORT_SQL}
FROM s JOIN m USING (order_id) GROUP BY 1
"""

STATE_DELIVERY_SCORES_SQL = f"""
WITH fact_orders AS ({FACT_ORDERS_SQL}), d AS ({DIM_CUSTOMER_SQL}), {_MEASURES_SQL}
SELECT d.customer_state, {_REPORT_SQL}
FROM (SELECT order_id, customer_id FROM fact_orders) f JOIN d USING (customer_id)
  JOIN m USING (order_id) GROUP BY 1
"""

APPROVAL_BY_PAYMENT_TYPE_SQL = f"""
WITH fact_orders AS ({FACT_ORDERS_SQL}),
p AS (SELECT DISTINCT {sql_clean('order_id')} AS order_id, {sql_clean('payment_type')} AS payment_type
      FROM order_payments WHERE {sql_clean('payment_type')} IS NOT NULL),
x AS (SELECT p.payment_type,
        date_diff('second', f.order_purchase_timestamp, f.order_approved_at) AS secs
      FROM p JOIN fact_orders f USING (order_id))
SELECT payment_type, count(*) AS orders, count(secs) AS approved_orders,
  avg(secs / 3600.0) AS mean_hours_to_approve, median(secs) / 3600.0 AS median_hours_to_approve
FROM x GROUP BY 1
"""
