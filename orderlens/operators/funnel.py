"""Order funnel, delivery and cohort operators over the order fact table.

Stage counts are independent non-null counts, so a later stage may exceed an
earlier one (more orders reviewed than delivered) and nothing is clamped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    calendar_days,
    elapsed_seconds,
    month_offset,
    month_start,
    round_half_even,
)
from orderlens.operators.warehouse import DIM_CUSTOMER_SQL, FACT_ORDERS_SQL

# Funnel stages in order, with the fact column whose non-null value marks each one.
STAGES = (
    ("purchased", None),
    ("approved", "order_approved_at"),
    ("shipped", "order_delivered_carrier_date"),
    ("delivered", "order_delivered_customer_date"),
    ("reviewed", "review_score"),
)

# Adjacent milestone pairs for the time-to-convert report.
TRANSITIONS = (
    (1, "purchased_to_approved", "order_purchase_timestamp", "order_approved_at"),
    (2, "approved_to_shipped", "order_approved_at", "order_delivered_carrier_date"),
    (3, "shipped_to_delivered", "order_delivered_carrier_date", "order_delivered_customer_date"),
)


def stage_counts() -> list[Column]:
    out = []
    for name, column in STAGES:
        c = F.count(F.lit(1)) if column is None else F.count(column)
        out.append(c.cast("long").alias(name))
    return out


def funnel_stage_counts(fact: DataFrame) -> DataFrame:
    """One row: orders reaching each stage, each counted on its own."""
    return fact.agg(*stage_counts())


def funnel_stage_counts_by(fact: DataFrame, key: Column, name: str) -> DataFrame:
    """Stage counts per value of ``key`` (NULL is its own group)."""
    return fact.groupBy(key.alias(name)).agg(*stage_counts())


def monthly_funnel_stage_counts(fact: DataFrame) -> DataFrame:
    return funnel_stage_counts_by(fact, month_start("order_purchase_timestamp"), "purchase_month")


def funnel_by_order_status(fact: DataFrame) -> DataFrame:
    return funnel_stage_counts_by(fact, F.col("order_status"), "order_status")


def funnel_by_customer_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Stage counts per customer state; orders without a customer row are left out."""
    rows = fact.join(customers.select("customer_id", "customer_state"), "customer_id")
    return funnel_stage_counts_by(rows, F.col("customer_state"), "customer_state")


def funnel_drop_off(counts: DataFrame) -> DataFrame:
    """Five ordered stages with the percentage lost against the previous stage.

    Works on the one-row counts table: each stage's loss is computed from the row's
    own columns, then the row is unpivoted, so no window or sort is needed.
    """
    names = [n for n, _ in STAGES]
    rows = []
    for i, name in enumerate(names):
        if i == 0:
            pct = F.lit(0.0)
        else:
            ratio = F.try_divide(F.col(name).cast("double"), F.col(names[i - 1]).cast("double"))
            pct = round_half_even((F.lit(1.0) - ratio) * F.lit(100.0), 1)
        rows.append(
            F.struct(
                F.lit(i + 1).alias("stage_no"),
                F.lit(name).alias("stage"),
                F.col(name).cast("long").alias("orders"),
                pct.cast("double").alias("drop_off_pct"),
            )
        )
    return counts.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def delivery_days(fact: DataFrame, min_days: int = 0, max_days: int = 60) -> DataFrame:
    """Delivered and rated orders with their delivery days (midnights crossed), in range."""
    days = calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
    return (
        fact.where(
            F.col("order_delivered_customer_date").isNotNull() & F.col("review_score").isNotNull()
        )
        .select("order_id", "review_score", days.alias("delivery_days"))
        .where(F.col("delivery_days").between(min_days, max_days))
    )


def delivery_days_by_review_score(fact: DataFrame, min_days: int = 0, max_days: int = 60) -> DataFrame:
    return (
        delivery_days(fact, min_days, max_days)
        .groupBy("review_score")
        .agg(round_half_even(F.avg("delivery_days"), 1).alias("delivery_days"))
    )


def delivery_days_quantiles(
    fact: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate delivery-day quantiles per review score, with exact row counts.

    ``percentile_approx`` keeps a fixed-size summary per group and per task, so a score
    holding most rows costs the same memory as any other.
    """
    q = delivery_days(fact)
    names = ["p" + str(int(round(x * 100))) for x in quantiles]
    agg = q.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("delivery_days", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        "review_score",
        F.col("n_orders").cast("long"),
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)],
    )


def delivery_vs_estimate_by_review_score(fact: DataFrame) -> DataFrame:
    """Per review score: delivered orders, late ones, late share and mean days late."""
    rows = fact.where(
        F.col("review_score").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "review_score",
        calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("d"),
    )
    late = F.col("d") > 0
    return rows.groupBy("review_score").agg(
        F.count(F.lit(1)).cast("long").alias("delivered_orders"),
        F.count_if(late).cast("long").alias("late_orders"),
        (F.count_if(late) / F.count(F.lit(1))).cast("double").alias("late_share"),
        F.avg(F.when(late, F.col("d"))).cast("double").alias("mean_days_late"),
    )


def customer_orders(
    fact: DataFrame, customer_key: str = "customer_id", customers: DataFrame | None = None
) -> DataFrame:
    """Orders with the chosen customer key.

    With ``customer_key='customer_unique_id'`` the person id comes from ``customers``
    (``dim_customer``) by ``customer_id``; orders without a customer row are left out.
    """
    if customer_key == "customer_id":
        return fact
    if customers is None:
        raise ValueError(f"customer_key {customer_key!r} needs the customer dimension")
    return fact.join(customers.select("customer_id", customer_key), "customer_id", "inner")


def cohort_retention(
    fact: DataFrame,
    customer_key: str = "customer_id",
    customers: DataFrame | None = None,
) -> DataFrame:
    """Active customers per (first purchase month, month offset).

    Orders are first reduced to distinct (customer, month) pairs by a partial
    aggregate, so a customer with very many orders shrinks map-side to at most one
    row per month. The cohort month is then the minimum over the customer's pairs, a
    window whose partitions hold at most one row per calendar month. Orders without
    a purchase time give a NULL offset; customers without any give a NULL cohort.
    """
    orders = customer_orders(fact, customer_key, customers)
    months = orders.select(
        customer_key, month_start("order_purchase_timestamp").alias("order_month")
    ).where(F.col(customer_key).isNotNull())
    pairs = months.distinct()
    first = F.min("order_month").over(Window.partitionBy(customer_key))
    cells = pairs.select(customer_key, "order_month", first.alias("cohort_month")).select(
        customer_key, "cohort_month", month_offset("cohort_month", "order_month").alias(
            "month_number"
        )
    )
    # (customer, month) pairs are distinct, so a plain count is a distinct count.
    return cells.groupBy("cohort_month", "month_number").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers")
    )


def cohort_retention_rates(cohorts: DataFrame) -> DataFrame:
    """Active persons over the cohort's size at offset 0, unrounded."""
    cells = cohorts.where(F.col("cohort_month").isNotNull() & F.col("month_number").isNotNull())
    sizes = cells.where(F.col("month_number") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return cells.join(sizes, "cohort_month", "left").select(
        "cohort_month",
        "month_number",
        "active_customers",
        F.col("cohort_size").cast("long"),
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def monthly_active_persons(
    fact: DataFrame, customers: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Per purchase month: exact orders and approximate distinct persons."""
    orders = customer_orders(fact, "customer_unique_id", customers).where(
        F.col("order_purchase_timestamp").isNotNull()
    )
    return orders.groupBy(month_start("order_purchase_timestamp").alias("purchase_month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("persons_approx"),
    )


#: Neighbouring values that are counted together to find the middle ones.
MEDIAN_SPAN = 4096


def exact_median(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group``, the mean of the two middle values if even.

    Rows are first counted per distinct (group, value), a partial aggregate. Counts of
    whole spans of ``MEDIAN_SPAN`` values then tell which one or two spans hold the middle
    ranks, and only their values are ranked: no task orders all values of a group.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_span", F.floor(F.col(value) / MEDIAN_SPAN)
    )

    def running(*keys, by):
        return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    low_rank, high_rank = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = (
        counts.groupBy(F.col(group).alias("_g"), F.col("_span").alias("_s"))
        .agg(F.sum("_c").alias("_rows"))
        .select(
            "_g", "_s", "_rows",
            (F.sum("_rows").over(running("_g", by="_s")) - F.col("_rows")).alias("_before"),
            F.sum("_rows").over(Window.partitionBy("_g")).alias("_n"),
        )
        .where((F.col("_before") < high_rank) & (F.col("_before") + F.col("_rows") >= low_rank))
    )
    ranked = (
        counts.join(middle, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_span") == F.col("_s")))
        .withColumn("_hi", F.col("_before") + F.sum("_c").over(running(group, "_span", by=value)))
        .withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    )

    def at(rank):
        return F.min(F.when((F.col("_lo") <= rank) & (rank <= F.col("_hi")), F.col(value)))

    return ranked.groupBy(group).agg(
        ((at(low_rank) + at(high_rank)) / F.lit(2.0)).alias("median")
    )


def time_to_convert(fact: DataFrame) -> DataFrame:
    """Count, mean and median hours between adjacent milestones where both exist.

    The three transitions are unpivoted into rows and aggregated in one pass; the
    median is exact, computed on whole seconds by ``exact_median``.
    """
    spans = F.array(*[
        F.struct(
            F.lit(no).alias("transition_no"),
            elapsed_seconds(a, b).alias("seconds"),
        )
        for no, _, a, b in TRANSITIONS
    ])
    rows = fact.select(F.explode(spans).alias("t")).select("t.*").where(
        F.col("seconds").isNotNull()
    )
    labels = fact.sparkSession.createDataFrame(
        [(no, name) for no, name, _, _ in TRANSITIONS], "transition_no int, transition string"
    )
    stats = rows.groupBy("transition_no").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(F.col("seconds") / F.lit(3600.0)).alias("mean_hours"),
    )
    medians = exact_median(rows, "transition_no", "seconds")
    return labels.join(stats, "transition_no", "left").join(medians, "transition_no", "left").select(
        "transition_no",
        "transition",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("n_orders"),
        F.col("mean_hours").cast("double"),
        (F.col("median") / F.lit(3600.0)).cast("double").alias("median_hours"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL over the raw tables, for checking with DuckDB.

_FACT = f"fact_orders AS ({FACT_ORDERS_SQL})"
_STAGE_COUNTS = """count(*) AS purchased, count(order_approved_at) AS approved,
  count(order_delivered_carrier_date) AS shipped, count(order_delivered_customer_date) AS delivered,
  count(review_score) AS reviewed"""

FUNNEL_STAGE_COUNTS_SQL = f"WITH {_FACT} SELECT {_STAGE_COUNTS} FROM fact_orders"

FUNNEL_DROP_OFF_SQL = f"""
WITH {_FACT}, c AS (SELECT {_STAGE_COUNTS} FROM fact_orders),
s AS (
  SELECT 1 AS stage_no, 'purchased' AS stage, purchased AS orders, NULL AS prev FROM c
  UNION ALL SELECT 2, 'approved', approved, purchased FROM c
  UNION ALL SELECT 3, 'shipped', shipped, approved FROM c
  UNION ALL SELECT 4, 'delivered', delivered, shipped FROM c
  UNION ALL SELECT 5, 'reviewed', reviewed, delivered FROM c)
SELECT stage_no, stage, orders,
  CASE WHEN stage_no = 1 THEN 0.0 WHEN prev = 0 THEN NULL
       ELSE round_even((1 - orders / prev) * 100 * 10, 0) / 10 END AS drop_off_pct
FROM s
"""

MONTHLY_FUNNEL_STAGE_COUNTS_SQL = f"""
WITH {_FACT}
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, {_STAGE_COUNTS}
FROM fact_orders GROUP BY 1
"""

FUNNEL_BY_CUSTOMER_STATE_SQL = f"""
WITH {_FACT}
SELECT d.customer_state, {_STAGE_COUNTS}
FROM fact_orders JOIN ({DIM_CUSTOMER_SQL}) d USING (customer_id) GROUP BY 1
"""

FUNNEL_BY_ORDER_STATUS_SQL = f"""
WITH {_FACT} SELECT order_status, {_STAGE_COUNTS} FROM fact_orders GROUP BY 1
"""

DELIVERY_DAYS_BY_REVIEW_SCORE_SQL = f"""
WITH {_FACT}, d AS (
  SELECT review_score, date_diff('day', CAST(order_purchase_timestamp AS DATE),
                                 CAST(order_delivered_customer_date AS DATE)) AS days
  FROM fact_orders
  WHERE order_delivered_customer_date IS NOT NULL AND review_score IS NOT NULL)
SELECT review_score, round_even(avg(days) * 10, 0) / 10 AS delivery_days
FROM d WHERE days BETWEEN 0 AND 60 GROUP BY 1
"""

DELIVERY_VS_ESTIMATE_BY_REVIEW_SCORE_SQL = f"""
WITH {_FACT}, d AS (
  SELECT review_score, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                 CAST(order_delivered_customer_date AS DATE)) AS late_days
  FROM fact_orders
  WHERE review_score IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL)
SELECT review_score, count(*) AS delivered_orders, count(*) FILTER (WHERE late_days > 0) AS late_orders,
  (count(*) FILTER (WHERE late_days > 0)) / count(*) AS late_share,
  avg(late_days) FILTER (WHERE late_days > 0) AS mean_days_late
FROM d GROUP BY 1
"""

TIME_TO_CONVERT_SQL = f"""
WITH {_FACT}, t AS (
  SELECT 1 AS transition_no, 'purchased_to_approved' AS transition,
    date_diff('second', order_purchase_timestamp, order_approved_at) / 3600.0 AS h FROM fact_orders
  UNION ALL SELECT 2, 'approved_to_shipped',
    date_diff('second', order_approved_at, order_delivered_carrier_date) / 3600.0 FROM fact_orders
  UNION ALL SELECT 3, 'shipped_to_delivered',
    date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) / 3600.0
    FROM fact_orders)
SELECT transition_no, transition, count(h) AS n_orders, avg(h) AS mean_hours, median(h) AS median_hours
FROM t GROUP BY 1, 2
"""


def _cohort_sql(key: str, orders: str) -> str:
    return f"""
WITH {_FACT}, o AS ({orders}),
m AS (SELECT DISTINCT k, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS om FROM o
      WHERE k IS NOT NULL),
f AS (SELECT k, min(om) AS cohort_month FROM m GROUP BY k)
SELECT f.cohort_month,
  CAST((year(m.om) - year(f.cohort_month)) * 12 + month(m.om) - month(f.cohort_month) AS BIGINT)
    AS month_number,
  count(DISTINCT m.k) AS active_customers
FROM m JOIN f USING (k) GROUP BY 1, 2
"""


_PERSON_ORDERS = (
    f"SELECT d.customer_unique_id AS k, fo.* FROM fact_orders fo "
    f"JOIN ({DIM_CUSTOMER_SQL}) d USING (customer_id)"
)
COHORT_RETENTION_SQL = _cohort_sql("customer_id", "SELECT customer_id AS k, * FROM fact_orders")
COHORT_RETENTION_BY_PERSON_SQL = _cohort_sql("customer_unique_id", _PERSON_ORDERS)
COHORT_RETENTION_RATES_SQL = f"""
WITH c AS ({COHORT_RETENTION_BY_PERSON_SQL}),
x AS (SELECT * FROM c WHERE cohort_month IS NOT NULL AND month_number IS NOT NULL)
SELECT x.cohort_month, x.month_number, x.active_customers, z.active_customers AS cohort_size,
  x.active_customers / z.active_customers AS retention
FROM x LEFT JOIN (SELECT cohort_month, active_customers FROM x WHERE month_number = 0) z
  USING (cohort_month)
"""
