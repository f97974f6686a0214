"""Repeat purchase within 90 days of a person's first order, split by a driver.

A driver is a label on the first order (review sentiment, late delivery, a phrase in
the review). The report compares repeat rates between drivers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import calendar_days
from orderlens.operators.sentiment import LEXICON_SENTIMENT_SQL, WRITTEN_REVIEWS_SQL
from orderlens.operators.warehouse import DIM_CUSTOMER_SQL, FACT_ORDERS_SQL

# A stem shared by the Portuguese words for a late delivery (atraso, atrasou, atrasada).
LATE_PHRASE = "atras"


def first_orders(
    fact: DataFrame, customers: DataFrame, window_days: int = 90
) -> DataFrame:
    """One row per person: first order, and whether another order follows in the window.

    Persons are ``customer_unique_id`` of ``customers`` over orders with a purchase
    time. The first order has the earliest purchase time, ties to the smaller order id,
    found as a minimum over a (time, order id) struct, which combines map-side. Persons
    whose first purchase lies within ``window_days`` of the snapshot (the latest
    purchase) are left out. A person repeats when another order's purchase time is
    after the first and at most ``window_days`` x 24 hours later.
    """
    dated = fact.where(F.col("order_purchase_timestamp").isNotNull())
    snapshot = dated.agg(F.max("order_purchase_timestamp").alias("_snapshot"))
    orders = dated.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    person = "customer_unique_id"
    firsts = orders.groupBy(person).agg(
        F.min(F.struct("order_purchase_timestamp", "order_id")).alias("_first")
    ).select(
        person,
        F.col("_first.order_purchase_timestamp").alias("first_ts"),
        F.col("_first.order_id").alias("first_order_id"),
    )
    window = F.expr(f"INTERVAL {int(window_days) * 24} HOURS")
    eligible = firsts.crossJoin(F.broadcast(snapshot)).where(
        F.col("first_ts") <= F.col("_snapshot") - window
    ).drop("_snapshot")
    follow = (
        orders.select(person, "order_purchase_timestamp")
        .join(eligible.select(person, "first_ts"), person)
        .where(
            (F.col("order_purchase_timestamp") > F.col("first_ts"))
            & (F.col("order_purchase_timestamp") <= F.col("first_ts") + window)
        )
        .groupBy(person)
        .agg(F.lit(True).alias("_repeat"))
    )
    return eligible.join(follow, person, "left").select(
        person, "first_ts", "first_order_id",
        F.coalesce(F.col("_repeat"), F.lit(False)).alias("repeated"),
    )


def repeat_rates(persons: DataFrame, driver: Column) -> DataFrame:
    """Persons, repeaters and rate per driver, and the rate against all other persons."""
    per = persons.groupBy(driver.alias("driver")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if("repeated").alias("repeaters"),
    )
    totals = per.agg(F.sum("persons").alias("_p"), F.sum("repeaters").alias("_r"))
    rest_rate = F.try_divide(
        (F.col("_r") - F.col("repeaters")).cast("double"),
        (F.col("_p") - F.col("persons")).cast("double"),
    )
    rate = (F.col("repeaters") / F.col("persons")).cast("double")
    return per.crossJoin(F.broadcast(totals)).select(
        "driver",
        F.col("persons").cast("long"),
        F.col("repeaters").cast("long"),
        rate.alias("repeat_rate"),
        F.when(rest_rate > 0, rate / rest_rate).cast("double").alias("rate_vs_rest"),
    )


def repeat_by_review_sentiment(persons: DataFrame, scored: DataFrame) -> DataFrame:
    labels = scored.select(
        F.col("order_id").alias("first_order_id"), "model_sentiment"
    )
    rows = persons.join(labels, "first_order_id", "left")
    return repeat_rates(rows, F.coalesce(F.col("model_sentiment"), F.lit("no_text")))


def delivery_driver(delivered: str | Column = "order_delivered_customer_date") -> Column:
    """How an order arrived against its estimate: on_time, late or not_delivered."""
    late = calendar_days("order_estimated_delivery_date", delivered)
    return F.when(late.isNull(), F.lit("not_delivered")).when(late > 0, F.lit("late")).otherwise(F.lit("on_time"))


def repeat_by_late_delivery(persons: DataFrame, fact: DataFrame) -> DataFrame:
    first = fact.select(F.col("order_id").alias("first_order_id"), delivery_driver().alias("_delivery"))
    return repeat_rates(persons.join(first, "first_order_id"), F.col("_delivery"))


def repeat_by_phrase(persons: DataFrame, written: DataFrame, phrase: str) -> DataFrame:
    """Persons whose first order has a written review: mentions ``phrase`` or not.

    ``rate_vs_rest`` compares the two drivers directly.
    """
    if not phrase:
        raise ValueError("phrase must be a non-empty text")
    texts = written.select(F.col("order_id").alias("first_order_id"), "review_comment_message")
    rows = persons.join(texts, "first_order_id")
    mentions = F.instr(F.lower("review_comment_message"), phrase.lower()) > 0
    driver = F.when(mentions, F.lit("mentions")).otherwise(F.lit("silent"))
    return repeat_rates(rows, driver)


def repeat_by_segment(persons: DataFrame, segments: DataFrame) -> DataFrame:
    """90-day repeat rate per person segment (persons without a segment are left out).

    ``segments`` has ``customer_unique_id`` and ``segment``; one row per segment with
    persons, repeaters, rate and the rate against all other segmented persons.
    """
    rows = persons.join(segments.select("customer_unique_id", "segment"), "customer_unique_id")
    return repeat_rates(rows, F.col("segment")).withColumnRenamed("driver", "segment")


def exposures(persons: DataFrame, fact: DataFrame, scored: DataFrame) -> DataFrame:
    """The persons with the faults of their first order: a late or missing ``delivery``, a
    ``rating`` of 1 or 2, a negative ``text``, and ``any`` of them."""
    first = fact.select(
        F.col("order_id").alias("first_order_id"),
        F.coalesce(
            calendar_days("order_estimated_delivery_date", "order_delivered_customer_date") > 0, F.lit(True)
        ).alias("delivery"),
        F.col("review_score").isin(1, 2).alias("rating"),
    )
    texts = scored.select(
        F.col("order_id").alias("first_order_id"), (F.col("model_sentiment") == "negative").alias("text")
    )
    rows = persons.join(first, "first_order_id").join(texts, "first_order_id", "left")
    rows = rows.select(*persons.columns, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("delivery", "rating", "text")])
    return rows.withColumn("any", F.col("delivery") | F.col("rating") | F.col("text"))


def repeat_drivers(persons: DataFrame, fact: DataFrame, scored: DataFrame) -> DataFrame:
    """How much of the lost repeat business goes with each fault of a first order.

    ``drop_off_share`` is the share of the persons who did not return that would have, had the
    exposed returned as often as the others. Drivers overlap. All four are counted in one
    aggregate, so there are always four rows.
    """
    rows = exposures(persons, fact, scored)
    drivers = ("delivery", "rating", "text", "any")
    counts = rows.agg(
        F.count(F.lit(1)).alias("_persons"), F.count_if("repeated").alias("_repeaters"),
        *[F.struct(
            F.lit(d).alias("driver"), F.count_if(d).alias("exposed"),
            F.count_if(F.col(d) & F.col("repeated")).alias("_again"),
        ).alias(d) for d in drivers],
    ).select("_persons", "_repeaters", F.inline(F.array(*drivers)))

    def ratio(a, b):
        return F.try_divide(a.cast("double"), b.cast("double"))

    exposed, again, n, repeaters = (F.col(c) for c in ("exposed", "_again", "_persons", "_repeaters"))
    rates = counts.withColumn("exposed_rate", ratio(again, exposed)).withColumn(
        "other_rate", ratio(repeaters - again, n - exposed)
    )
    return rates.select(
        "driver", "exposed", "exposed_rate", "other_rate",
        ratio(F.col("exposed_rate"), F.col("other_rate")).alias("rate_ratio"),
        ratio(exposed * (F.col("other_rate") - F.col("exposed_rate")), n - repeaters).alias("drop_off_share"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL over the raw tables, for checking with DuckDB.

_PERSONS_SQL = f"""
fact_orders AS ({FACT_ORDERS_SQL}),
snap AS (SELECT max(order_purchase_timestamp) AS t FROM fact_orders),
o AS (SELECT f.*, d.customer_unique_id AS person
      FROM fact_orders f JOIN ({DIM_CUSTOMER_SQL}) d USING (customer_id)
      WHERE f.order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT * FROM o QUALIFY row_number() OVER (
             PARTITION BY person ORDER BY order_purchase_timestamp, order_id) = 1),
persons AS (
  SELECT f.*, EXISTS (
      SELECT 1 FROM o o2 WHERE o2.person = f.person
        AND o2.order_purchase_timestamp > f.order_purchase_timestamp
        AND o2.order_purchase_timestamp <= f.order_purchase_timestamp + INTERVAL 2160 HOUR
    ) AS repeated
  FROM firsts f
  WHERE f.order_purchase_timestamp <= (SELECT t FROM snap) - INTERVAL 2160 HOUR)
"""

_RATES_SQL = """
per AS (SELECT driver, count(*) AS persons, count(*) FILTER (WHERE repeated) AS repeaters
        FROM labelled GROUP BY driver),
tot AS (SELECT sum(persons) AS p, sum(repeaters) AS r FROM per)
SELECT driver, persons, repeaters, repeaters / persons AS repeat_rate,
  CASE WHEN tot.p - persons > 0 AND tot.r - repeaters > 0
       THEN (repeaters / persons) / ((tot.r - repeaters) / (tot.p - persons)) END AS rate_vs_rest
FROM per, tot
"""

REPEAT_PURCHASE_BY_LATE_DELIVERY_SQL = f"""
WITH {_PERSONS_SQL},
labelled AS (
  SELECT CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL
              THEN 'not_delivered'
              WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
              THEN 'late' ELSE 'on_time' END AS driver, repeated
  FROM persons),
{_RATES_SQL}
"""

REPEAT_PURCHASE_BY_REVIEW_SENTIMENT_SQL = f"""
WITH {_PERSONS_SQL},
s AS ({LEXICON_SENTIMENT_SQL}),
labelled AS (
  SELECT COALESCE(s.model_sentiment, 'no_text') AS driver, p.repeated
  FROM persons p LEFT JOIN s ON s.order_id = p.order_id),
{_RATES_SQL}
"""

REPEAT_PURCHASE_BY_COMPLAINT_PHRASE_SQL = f"""
WITH {_PERSONS_SQL},
w AS ({WRITTEN_REVIEWS_SQL}),
labelled AS (
  SELECT CASE WHEN contains(lower(w.review_comment_message), lower('{LATE_PHRASE}'))
              THEN 'mentions' ELSE 'silent' END AS driver, p.repeated
  FROM persons p JOIN w ON w.order_id = p.order_id),
{_RATES_SQL}
"""
