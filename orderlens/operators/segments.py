"""Recency, frequency and monetary (RFM) features, k-means segments and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, money_sum, round_half_even, whole_days
from orderlens.functions.kmeans import KMeansResult, assign_expr, fit_kmeans
from orderlens.operators.funnel import customer_orders
from orderlens.operators.warehouse import DIM_CUSTOMER_SQL, FACT_ORDERS_SQL

RFM_FEATURES = ("recency_days", "frequency", "monetary")
Z_FEATURES = ("recency_z", "frequency_z", "monetary_z")


def customer_rfm(
    fact: DataFrame, customer_key: str = "customer_id", customers: DataFrame | None = None
) -> DataFrame:
    """Recency (whole days to the latest purchase in the data), frequency, monetary.

    Only orders with a purchase time count. The snapshot is their greatest purchase
    time, taken before any join to the person key; it is a one-row aggregate joined
    back by broadcast. ``frequency`` counts the customer's orders, which are distinct
    because ``fact_orders`` has one row per ``order_id``. ``monetary`` sums payment
    totals exactly, a missing total counting as 0.
    """
    dated = fact.where(F.col("order_purchase_timestamp").isNotNull())
    snapshot = dated.agg(F.max("order_purchase_timestamp").alias("_snapshot"))
    orders = customer_orders(dated, customer_key, customers).where(
        F.col(customer_key).isNotNull()
    )
    per_customer = orders.groupBy(customer_key).agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count("order_id").alias("frequency"),
        F.coalesce(money_sum("payment_value"), F.lit(0).cast(MONEY)).alias("_money"),
    )
    return per_customer.crossJoin(F.broadcast(snapshot)).select(
        customer_key,
        whole_days("_last", "_snapshot").alias("recency_days"),
        F.col("frequency").cast("long"),
        F.col("_money").cast("double").alias("monetary"),
    )


def rfm_scaled(rfm: DataFrame) -> DataFrame:
    """Add z-scores with the population deviation; a constant feature scores 0."""
    stats = rfm.agg(*[
        e
        for c in RFM_FEATURES
        for e in (F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}"))
    ])
    zs = []
    for c, z in zip(RFM_FEATURES, Z_FEATURES):
        m, s = F.col(f"_m_{c}"), F.col(f"_s_{c}")
        zs.append(F.when(s > 0, (F.col(c) - m) / s).otherwise(F.lit(0.0)).alias(z))
    return rfm.crossJoin(F.broadcast(stats)).select(*rfm.columns, *zs)


def rfm_segments(
    scaled: DataFrame,
    key: str,
    k: int = 4,
    seed: int = 42,
    n_init: int = 10,
) -> tuple[DataFrame, KMeansResult]:
    """K-means on the three z-scores: the best of ``n_init`` seeded starts.

    Segments are numbered by ascending mean recency_z, then frequency_z, then
    monetary_z, and each customer gets its nearest segment mean, ties to the lower
    number. Returns the customer rows with ``segment`` and the fitted result.
    """
    fit = fit_kmeans(scaled, key, Z_FEATURES, k=k, seed=seed, n_init=n_init)
    segment = assign_expr(Z_FEATURES, fit.centers).cast("int").alias("segment")
    out = scaled.select(key, *RFM_FEATURES, segment)
    return out, fit


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Per segment: mean recency, frequency and spend (one place, half to even), count.

    The spend mean is an exact decimal sum over the count, so it does not depend on
    the order in which partitions are combined.
    """
    return segments.groupBy("segment").agg(
        round_half_even(F.avg("recency_days"), 1).alias("recency_days"),
        round_half_even(F.avg("frequency"), 1).alias("frequency"),
        round_half_even(
            (F.sum(F.col("monetary").cast(MONEY)) / F.count(F.lit(1))).cast("double"), 1
        ).alias("monetary"),
        F.count(F.lit(1)).cast("long").alias("customer_count"),
    )


def segment_sentiment_crosstab(
    scored: DataFrame, segments: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Share of each segment's scored reviews per model label, to three places.

    Reviews are counted, not customers; reviews whose customer has no segment are
    dropped. All three label columns are always present.
    """
    rows = scored.select(key, "model_sentiment").join(segments.select(key, "segment"), key)
    n = F.count(F.lit(1))
    return rows.groupBy("segment").agg(*[
        round_half_even(F.count_if(F.col("model_sentiment") == label) / n, 3).alias(label)
        for label in ("negative", "neutral", "positive")
    ])


def segment_complaint_topics(
    topics: DataFrame, reviews: DataFrame, segments: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Per (segment, topic): assigned negative reviews and their share of the segment's."""
    rows = (
        topics.join(reviews.select("order_id", key), "order_id")
        .join(segments.select(key, "segment"), key)
    )
    cells = rows.groupBy("segment", "topic").agg(F.count(F.lit(1)).alias("n_reviews"))
    totals = cells.groupBy("segment").agg(F.sum("n_reviews").alias("_total"))
    return cells.join(totals, "segment").select(
        "segment",
        "topic",
        F.col("n_reviews").cast("long"),
        (F.col("n_reviews") / F.col("_total")).cast("double").alias("share"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL over the raw tables, for checking with DuckDB.


def _rfm_sql(key: str, orders: str) -> str:
    return f"""
WITH fact_orders AS ({FACT_ORDERS_SQL}),
dated AS (SELECT * FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL),
snap AS (SELECT max(order_purchase_timestamp) AS t FROM dated),
o AS ({orders})
SELECT k AS {key},
  CAST(floor(date_diff('second', max(order_purchase_timestamp), (SELECT t FROM snap)) / 86400)
       AS BIGINT) AS recency_days,
  count(DISTINCT order_id) AS frequency,
  CAST(COALESCE(sum(CAST(payment_value AS DECIMAL(20,2))), 0) AS DOUBLE) AS monetary
FROM o WHERE k IS NOT NULL GROUP BY k
"""


CUSTOMER_RFM_SQL = _rfm_sql("customer_id", "SELECT customer_id AS k, * FROM dated")
CUSTOMER_RFM_BY_PERSON_SQL = _rfm_sql(
    "customer_unique_id",
    f"SELECT d.customer_unique_id AS k, x.* FROM dated x JOIN ({DIM_CUSTOMER_SQL}) d USING (customer_id)",
)
RFM_SCALED_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL}),
s AS (SELECT avg(recency_days) AS mr, stddev_pop(recency_days) AS sr,
        avg(frequency) AS mf, stddev_pop(frequency) AS sf,
        avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM r)
SELECT r.*,
  CASE WHEN sr > 0 THEN (recency_days - mr) / sr ELSE 0.0 END AS recency_z,
  CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS frequency_z,
  CASE WHEN sm > 0 THEN (monetary - mm) / sm ELSE 0.0 END AS monetary_z
FROM r, s
"""
