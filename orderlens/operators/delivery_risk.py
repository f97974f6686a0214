"""Late deliveries: who caused them, and how likely the next order is to be late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import calendar_days, elapsed_seconds, parse_time
from orderlens.operators.warehouse import FACT_ORDERS_SQL, sql_time

#: What is known at purchase. Texts are one feature per value, numbers one feature each.
TEXTS = ["buyer_state", "seller_state", "month", "weekday"]
NUMBERS = ["promised_days", "log_promised_days", "items", "log_price", "log_freight", "log_paid", "same_state"]


def known_at_purchase(fact: DataFrame, lines: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order with a purchase time: the features, and was_late for those delivered.

    Neither the status nor a milestone after the purchase nor the review enters a feature.
    """
    sold = (
        lines.join(sellers.select("seller_id", F.col("seller_state").alias("_state")), "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("items"), F.sum("price").alias("_price"), F.sum("freight_value").alias("_freight"),
            F.min("_state").alias("seller_state"),
        )
    )
    bought = F.col("order_purchase_timestamp")
    promised = calendar_days("order_purchase_timestamp", "order_estimated_delivery_date")
    log = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
    return (
        fact.where(bought.isNotNull())
        .join(customers.select("customer_id", F.col("customer_state").alias("buyer_state")), "customer_id", "left")
        .join(sold, "order_id", "left")
        .withColumn("promised_days", F.coalesce(promised.cast("double"), F.lit(0.0)))
        .select(
            "order_id", bought.alias("bought"),
            (calendar_days("order_estimated_delivery_date", "order_delivered_customer_date") > 0).alias("was_late"),
            F.coalesce("buyer_state", F.lit("")).alias("buyer_state"),
            F.coalesce("seller_state", F.lit("")).alias("seller_state"),
            F.month(bought).cast("string").alias("month"), F.weekday(bought).cast("string").alias("weekday"),
            "promised_days", log("promised_days").alias("log_promised_days"),
            F.coalesce(F.col("items").cast("double"), F.lit(0.0)).alias("items"),
            log("_price").alias("log_price"), log("_freight").alias("log_freight"), log("payment_value").alias("log_paid"),
            F.coalesce((F.col("buyer_state") == F.col("seller_state")).cast("double"), F.lit(0.0)).alias("same_state"),
        )
    )


def late_delivery_risk(
    fact: DataFrame, lines: DataFrame, customers: DataFrame, sellers: DataFrame, held_out_days: int = 90
) -> DataFrame:
    """Each order of the last ``held_out_days`` with was_late and late_probability.

    A logistic regression is fitted on all earlier orders that have a delivery and an estimate.
    The probability is NULL if there is none.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    orders = known_at_purchase(fact, lines, customers, sellers)
    start = fact.agg((F.max("order_purchase_timestamp") - F.expr(f"INTERVAL {int(held_out_days)} DAYS")).alias("t")).first()["t"]
    start = F.lit(start and str(start)).cast("timestamp_ntz")
    held = orders.where(F.col("bought") > start)
    train = orders.where(F.col("bought") <= start).where("was_late is not null")
    train = train.withColumn("_label", F.col("was_late").cast("double"))
    if not train.take(1):
        return held.select("order_id", "was_late", F.lit(None).cast("double").alias("late_probability"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=TEXTS + NUMBERS, outputCol="_features", numFeatures=1 << 12),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_odds", regParam=1e-3),
    ]).fit(train)
    return model.transform(held).select(
        "order_id", "was_late", F.element_at(vector_to_array("_odds"), 2).alias("late_probability")
    )


def late_delivery_causes(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order delivered after its estimate, and whether the seller, the carrier or both made it late.

    The seller is late who hands over after the latest shipping limit of the order's lines. Had the
    order still been late without that delay, the carrier shares the blame; without a limit or a
    hand-over the cause is unknown.
    """
    handed, arrived, estimate = "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"
    late = fact.withColumn("_late", calendar_days(estimate, arrived)).where("_late > 0")
    limits = lines.groupBy("order_id").agg(F.max(parse_time("shipping_limit_date")).alias("_limit"))
    delay = F.greatest(elapsed_seconds("_limit", handed), F.lit(0))
    delay = F.when(F.col("_limit").isNotNull() & F.col(handed).isNotNull(), delay)
    in_time = (F.col(arrived) - F.make_dt_interval(secs=F.col("_delay"))).cast("date") <= F.col(estimate).cast("date")
    return late.join(limits, "order_id", "left").withColumn("_delay", delay).select(
        "order_id", F.col("_late").cast("long").alias("days_late"),
        (F.col("_delay") / 3600).alias("seller_delay_hours"),
        (elapsed_seconds(handed, arrived) / 3600).alias("transit_hours"),
        F.when(F.col("_delay").isNull(), "unknown").when(F.col("_delay") == 0, "carrier")
        .when(in_time, "seller").otherwise("both").alias("cause"),
        "review_score",
    )


# The same result as plain SQL over the raw tables, for checking with DuckDB.
LATE_DELIVERY_CAUSES_SQL = f"""
WITH l AS (SELECT order_id, max({sql_time('shipping_limit_date')}) AS lim FROM order_lines GROUP BY 1),
f AS (SELECT f.*, order_delivered_carrier_date AS h, order_delivered_customer_date AS d, order_estimated_delivery_date AS e,
        CASE WHEN h IS NOT NULL AND lim IS NOT NULL THEN greatest(date_diff('second', lim, h), 0) END AS delay
      FROM ({FACT_ORDERS_SQL}) f LEFT JOIN l USING (order_id))
SELECT order_id, date_diff('day', CAST(e AS DATE), CAST(d AS DATE)) AS days_late, delay / 3600 AS seller_delay_hours,
  date_diff('second', h, d) / 3600 AS transit_hours,
  CASE WHEN delay IS NULL THEN 'unknown' WHEN delay = 0 THEN 'carrier'
       WHEN CAST(d - to_seconds(delay) AS DATE) <= CAST(e AS DATE) THEN 'seller' ELSE 'both' END AS cause,
  review_score
FROM f WHERE CAST(d AS DATE) > CAST(e AS DATE)
"""
