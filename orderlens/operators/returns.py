"""When customers come back, and how likely each is to do so next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import whole_days
from orderlens.operators.repeat import delivery_driver
from orderlens.operators.warehouse import DIM_CUSTOMER_SQL, FACT_ORDERS_SQL

PERSON = "customer_unique_id"
BOUGHT = "order_purchase_timestamp"


def time_to_repeat(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first delivery (on_time, late, not_delivered) and day: the share of persons back by then.

    A person who has not come back counts as at risk up to the last purchase in the data, so
    recent customers take part for as long as they could be watched (a Kaplan-Meier estimate).
    There is a row for each day on which someone returned.
    """
    dated = fact.where(F.col(BOUGHT).isNotNull())
    snapshot = dated.agg(F.max(BOUGHT).alias("_snapshot"))
    orders = dated.select("customer_id", "order_id", BOUGHT, delivery_driver().alias("driver")).join(
        customers.select("customer_id", PERSON), "customer_id"
    )
    first = orders.groupBy(PERSON).agg(F.min(F.struct(BOUGHT, "order_id", "driver")).alias("_first"))
    back = (
        orders.select(PERSON, BOUGHT).join(first, PERSON).where(F.col(BOUGHT) > F.col(f"_first.{BOUGHT}"))
        .groupBy(PERSON).agg(F.min(BOUGHT).alias("_back"))
    )
    last = F.coalesce("_back", "_snapshot")
    persons = first.join(back, PERSON, "left").crossJoin(F.broadcast(snapshot)).select(
        F.col("_first.driver").alias("driver"), whole_days(F.col(f"_first.{BOUGHT}"), last).alias("day"), "_back"
    )
    days = persons.groupBy("driver", "day").agg(F.count("*").alias("_persons"), F.count("_back").alias("returned"))
    # One row per day and driver is left, so these windows stay small.
    later = Window.partitionBy("driver").orderBy(F.desc("day"))
    earlier = Window.partitionBy("driver").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("_persons").over(later))
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(earlier)
    return at_risk.withColumn("returned_share", 1 - stayed).where("returned > 0").select(
        "driver", "day", "at_risk", "returned", "returned_share"
    )


#: Where the groups of orders so far, and of days since the last one, begin.
ORDER_STEPS = (2, 3, 5, 9)
DAY_STEPS = (30, 90, 180, 365)
#: How many persons of the wider group count beside a group's own.
PRIOR_PERSONS = 50
#: Groups from wide to narrow.
GROUPS = ["_orders", "_days", "_delivery"]


def _step(value: Column, steps: tuple[int, ...]) -> Column:
    return sum(((value >= s).cast("int") for s in steps), F.lit(0))


def persons_at(fact: DataFrame, customers: DataFrame, cuts: list, window_days: int) -> DataFrame:
    """Each person's groups at each cut (numbered from 0) by what was known then, and whether they
    bought within ``window_days`` after it. Persons without an earlier purchase are absent."""
    at = F.inline(F.array(*[F.struct(F.lit(i).alias("cut"), F.lit(t).cast("timestamp_ntz").alias("_at")) for i, t in enumerate(cuts)]))
    orders = fact.where(F.col(BOUGHT).isNotNull()).join(customers.select("customer_id", PERSON), "customer_id").select(
        PERSON, BOUGHT, "order_id", "order_delivered_customer_date", "order_estimated_delivery_date", at
    )
    known = F.col(BOUGHT) <= F.col("_at")
    arrived = F.col("order_delivered_customer_date")
    seen = F.when(arrived <= F.col("_at"), arrived)
    orders = orders.where(F.col(BOUGHT) <= F.col("_at") + F.expr(f"INTERVAL {int(window_days) * 24} HOURS")).select(
        PERSON, "cut", "_at", known.alias("_known"),
        F.when(known, F.struct(BOUGHT, "order_id", delivery_driver(seen).alias("driver"))).alias("_order"),
    )
    persons = orders.groupBy(PERSON, "cut", "_at").agg(
        F.count_if("_known").alias("_n"), F.max("_order").alias("_last"), F.count_if(~F.col("_known")).alias("_after")
    )
    return persons.where("_n > 0").select(
        PERSON, "cut", (F.col("_after") > 0).alias("bought_again"),
        _step(F.col("_n"), ORDER_STEPS).alias("_orders"),
        _step(whole_days(F.col(f"_last.{BOUGHT}"), "_at"), DAY_STEPS).alias("_days"),
        F.col("_last.driver").alias("_delivery"),
    )


def repeat_purchase_forecast(fact: DataFrame, customers: DataFrame, window_days: int = 90, periods: int = 4) -> DataFrame:
    """How likely each person known at the cut, ``window_days`` before the last purchase, was to buy again.

    The shares are learnt from the ``periods`` windows before the cut: persons are grouped by their
    orders so far, the days since the last one and how that was delivered, and each group's share
    leans on that of the wider group, the more so the smaller it is. Only counts are learnt, so
    reruns agree to the last digit. The probability is NULL if no earlier window had customers.
    """
    window = f"INTERVAL {int(window_days) * 24} HOURS"
    ends = [F.expr(f"max({BOUGHT}) - {i + 1} * {window}").cast("string").alias(f"c{i}") for i in range(periods + 1)]
    cuts = list(fact.agg(*ends).first())
    persons = persons_at(fact, customers, cuts, window_days)
    learnt = F.col("cut") > 0
    cells = persons.groupBy(*GROUPS).agg(
        F.count_if(learnt).alias("_persons"), F.count_if(learnt & F.col("bought_again")).alias("_again")
    )
    # At most a few dozen groups: the totals of the wider ones are windows over them.
    total = cells.agg(F.sum("_persons").alias("_all"), F.sum("_again").alias("_all_again"))
    cells = cells.crossJoin(F.broadcast(total))
    share = F.try_divide(F.col("_all_again"), F.col("_all"))
    for depth in range(1, len(GROUPS) + 1):
        group = Window.partitionBy(*GROUPS[:depth])
        share = (F.sum("_again").over(group) + PRIOR_PERSONS * share) / (F.sum("_persons").over(group) + PRIOR_PERSONS)
    shares = cells.select(*GROUPS, share.alias("return_probability"))
    return persons.where("cut = 0").join(shares, GROUPS).select(PERSON, "bought_again", "return_probability")


# The same result as plain SQL over the raw tables, for checking with DuckDB.
TIME_TO_REPEAT_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
o AS (SELECT d.customer_unique_id AS person, f.order_id, f.order_purchase_timestamp AS t,
        CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 'not_delivered'
             WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) THEN 'late'
             ELSE 'on_time' END AS driver
      FROM fact f JOIN ({DIM_CUSTOMER_SQL}) d USING (customer_id) WHERE f.order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY person ORDER BY t, order_id) = 1),
back AS (SELECT f.person, min(o.t) AS t FROM firsts f JOIN o ON o.person = f.person AND o.t > f.t GROUP BY 1),
p AS (SELECT f.driver, b.t IS NOT NULL AS returned,
        date_diff('second', f.t, coalesce(b.t, (SELECT max(order_purchase_timestamp) FROM fact))) // 86400 AS day
      FROM firsts f LEFT JOIN back b USING (person)),
days AS (SELECT DISTINCT driver, day FROM p WHERE returned),
risk AS (SELECT d.driver, d.day, count(*) AS at_risk, count(*) FILTER (WHERE p.returned AND p.day = d.day) AS returned
         FROM days d JOIN p ON p.driver = d.driver AND p.day >= d.day GROUP BY 1, 2)
SELECT driver, day, at_risk, returned,
  1 - product(1 - returned / at_risk) OVER (PARTITION BY driver ORDER BY day) AS returned_share
FROM risk
"""
