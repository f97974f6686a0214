"""Star-schema building blocks: the order fact table, the dimensions, key checks.

Every function takes raw inputs that already passed the missing-token rule
(``RawInputs.clean``) and returns a lazy ``DataFrame``.

Keys are made unique with one partial aggregate per key: the smallest and the
largest whole row of each key are compared, and a key is kept only when they are
equal (exactly one distinct row). Both aggregates combine map-side, so a key that
holds a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, money_sum, parse_date, parse_time
from orderlens.sources.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_MARKETING_FUNNEL,
    FACT_ORDERS,
    KEY_VIOLATIONS,
    MILESTONES,
)

ORDER_COLUMNS = ("order_id", "customer_id", "order_status") + MILESTONES
REVIEW_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_title",
    "review_comment_message", "review_creation_date", "review_answer_timestamp",
)
LEAD_COLUMNS = ("mql_id", "first_contact_date", "landing_page_id", "origin")
DEAL_COLUMNS = ("seller_id", "won_date", "business_segment", "lead_type")


def empty_like(spark, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def split_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into keys with exactly one distinct row and keys with several.

    Returns ``(unique_rows, conflicting_keys)``; ``unique_rows`` has the columns of
    ``df``, ``conflicting_keys`` has ``key``. NULL keys are in neither.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    g = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    unique = g.where(same).select(*[F.col(f"_lo.{c}").alias(c) for c in cols])
    conflicts = g.where(~same).select(key)
    return unique, conflicts


# ---------------------------------------------------------------------------
# Orders, payments, reviews


def parsed_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with the five milestone texts parsed to ``timestamp_ntz``."""
    return purchases.select(
        "order_id", "customer_id", "order_status",
        *[parse_time(c).alias(c) for c in MILESTONES],
    )


def unique_orders(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders with exactly one distinct (parsed) row, and the conflicting order ids."""
    return split_by_key(parsed_purchases(purchases), "order_id")


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: distinct payment rows, exact total of non-null values, NULL-value rows.

    Exact repeated rows count once. The total is 0.0 when every value is NULL, so an
    order with only missing values differs from an order with no payment rows (which
    has no output row at all).
    """
    distinct = payments.distinct()
    return distinct.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.coalesce(money_sum("payment_value"), F.lit(0).cast(MONEY)).cast("double").alias(
            "payment_value"
        ),
        F.count_if(F.col("payment_value").isNull()).alias("null_values"),
    )


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """The whole latest review row of each order.

    Latest means the greatest ``review_creation_date`` text, a NULL date counting as
    greater than any date, then the greatest ``review_id``. Computed as a maximum over
    a row struct, so it is a partial aggregate rather than a sort per order.
    """
    order_key = F.struct(
        F.col("review_creation_date").isNull().alias("_undated"),
        F.col("review_creation_date").alias("_date"),
        F.col("review_id").alias("_id"),
        F.struct(*[F.col(c) for c in REVIEW_COLUMNS]).alias("_row"),
    )
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(order_key).alias("_m"))
        .select(*[F.col(f"_m._row.{c}").alias(c) for c in REVIEW_COLUMNS])
    )


def latest_review_values(reviews: DataFrame) -> DataFrame:
    """Score and message of each order's latest review (see ``latest_review_per_order``).

    One aggregate per value over the grouping key itself: a query that needs only the
    score does not read the messages, and one that needs neither drops the reviews.
    """
    latest = F.struct(
        F.col("review_creation_date").isNull(), F.col("review_creation_date"), F.col("review_id")
    )
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*[F.max_by(c, latest).alias(c) for c in ("review_score", "review_comment_message")])
    )


def fact_orders(
    purchases: DataFrame, payments: DataFrame, reviews: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """One row per order with a single distinct export row, plus quarantined order ids.

    The three inputs are each reduced to one row per ``order_id`` before joining, so
    the joins are one-to-one and the three sides share their hash partitioning.
    """
    orders, conflicts = unique_orders(purchases)
    totals = order_payment_totals(payments).select("order_id", "payment_value")
    latest = latest_review_values(reviews)
    fact = (
        orders.join(totals, "order_id", "left")
        .join(latest, "order_id", "left")
        .select(*[F.col(f.name).cast(f.dataType) for f in FACT_ORDERS.fields])
    )
    return fact, conflicts


def order_funnel_stages(fact: DataFrame) -> DataFrame:
    """Per-order funnel view: four milestone times, a reviewed flag and the review."""
    return fact.select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("stage_1_purchased"),
        F.col("order_approved_at").alias("stage_2_approved"),
        F.col("order_delivered_carrier_date").alias("stage_3_shipped"),
        F.col("order_delivered_customer_date").alias("stage_4_delivered"),
        F.col("review_score").isNotNull().cast("int").alias("stage_5_reviewed"),
        "review_score",
        "review_comment_message",
    )


# ---------------------------------------------------------------------------
# Dimensions


def _dimension(df: DataFrame, key: str, schema) -> tuple[DataFrame, DataFrame]:
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return split_by_key(rows, key)


def dim_customer(shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per ``customer_id`` with a single distinct row; values as given."""
    return _dimension(shoppers, "customer_id", DIM_CUSTOMER)


def dim_seller(sellers: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _dimension(sellers, "seller_id", DIM_SELLER)


def products_with_category(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with the English category name looked up by exact equality.

    The translation table is a short fixed list; Catalyst broadcasts it from its file
    size, and adaptive execution re-checks the size at run time.
    """
    names = category_names.select(
        "product_category_name",
        F.col("product_category_name_english").alias("product_category"),
    ).where(F.col("product_category_name").isNotNull())
    names = names.groupBy("product_category_name").agg(F.max("product_category").alias(
        "product_category"
    ))
    return products.join(names, "product_category_name", "left")


def dim_product(products: DataFrame, category_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _dimension(products_with_category(products, category_names), "product_id", DIM_PRODUCT)


def lead_rows(leads: DataFrame) -> DataFrame:
    return leads.select(
        "mql_id", parse_date("first_contact_date").alias("first_contact_date"),
        "landing_page_id", "origin",
    )


def fact_marketing_funnel(
    leads: DataFrame | None, deals: DataFrame | None, spark=None
) -> tuple[DataFrame, DataFrame]:
    """Every lead with a single distinct row, with its closed deal if any.

    Deal rows are reduced to one per ``mql_id`` (the greatest row, deterministic) so the
    left join cannot fan out. Either input missing gives an empty table.
    """
    if leads is None or deals is None:
        spark = spark or (leads or deals).sparkSession
        empty = empty_like(spark, FACT_MARKETING_FUNNEL)
        return empty, empty.select("mql_id")
    unique, conflicts = split_by_key(lead_rows(leads), "mql_id")
    deal = F.struct(
        F.col("seller_id"),
        parse_time("won_date").cast("date").alias("won_date"),
        F.col("business_segment"),
        F.col("lead_type"),
    )
    one_deal = (
        deals.where(F.col("mql_id").isNotNull())
        .groupBy("mql_id")
        .agg(F.max(deal).alias("_d"))
        .select("mql_id", *[F.col(f"_d.{c}").alias(c) for c in DEAL_COLUMNS])
    )
    out = unique.join(one_deal, "mql_id", "left").select(
        *[F.col(f.name).cast(f.dataType) for f in FACT_MARKETING_FUNNEL.fields]
    )
    return out, conflicts


# ---------------------------------------------------------------------------
# Key checks


def _pk_violations(df: DataFrame, key: str, columns: list[str], table_name: str) -> DataFrame:
    distinct = df.select(*columns).distinct()
    return (
        distinct.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | F.col(key).isNull())
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit("primary_key").alias("rule"),
            F.col(key).cast("string").alias("key_value"),
            F.col("n_rows").cast("long"),
        )
    )


def key_violations(
    shoppers: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    sellers: DataFrame,
    leads: DataFrame | None,
) -> DataFrame:
    """Primary-key and foreign-key breaches the warehouse tables would contain."""
    parts = [
        _pk_violations(shoppers, "customer_id", DIM_CUSTOMER.names, "dim_customer"),
        _pk_violations(
            products_with_category(products, category_names), "product_id",
            DIM_PRODUCT.names, "dim_product",
        ),
        _pk_violations(sellers, "seller_id", DIM_SELLER.names, "dim_seller"),
        _pk_violations(
            parsed_purchases(purchases), "order_id", list(ORDER_COLUMNS), "fact_orders"
        ),
    ]
    if leads is not None:
        parts.append(
            _pk_violations(lead_rows(leads), "mql_id", list(LEAD_COLUMNS), "fact_marketing_funnel")
        )
    known = shoppers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    orphans = (
        purchases.where(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("n_rows"))
        .select(
            F.lit("fact_orders").alias("table_name"),
            F.lit("foreign_key").alias("rule"),
            F.col("customer_id").alias("key_value"),
            F.col("n_rows").cast("long"),
        )
    )
    out = parts[0]
    for p in parts[1:] + [orphans]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in KEY_VIOLATIONS.fields])


def untranslated_categories(
    products: DataFrame, category_names: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Product categories with no English name, with products and order lines covered."""
    known = category_names.select("product_category_name").where(
        F.col("product_category_name").isNotNull()
    ).distinct()
    missing = (
        products.where(F.col("product_category_name").isNotNull())
        .select("product_id", "product_category_name")
        .distinct()
        .join(known, "product_category_name", "left_anti")
    )
    n_products = missing.groupBy("product_category_name").agg(
        F.count_distinct("product_id").alias("n_products")
    )
    # Lines are pre-aggregated per product before meeting the (smaller) category map,
    # so a product that holds many lines is collapsed map-side first.
    lines_per_product = order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_lines = (
        missing.join(lines_per_product, "product_id")
        .groupBy("product_category_name")
        .agg(F.sum("n").alias("n_order_lines"))
    )
    return n_products.join(n_lines, "product_category_name", "left").select(
        "product_category_name",
        F.col("n_products").cast("long"),
        F.coalesce(F.col("n_order_lines"), F.lit(0)).cast("long").alias("n_order_lines"),
    )


def purchase_date_bounds(purchases: DataFrame) -> DataFrame:
    """One row: the earliest and latest calendar dates of parsed purchase times."""
    ts = parse_time("order_purchase_timestamp").cast("date")
    return purchases.agg(F.min(ts).alias("start"), F.max(ts).alias("end"))


def date_bounds(spark, start, end) -> DataFrame:
    """One row with the given ``start`` and ``end`` dates."""
    return spark.createDataFrame([(start, end)], "start date, end date")


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per calendar day from ``bounds.start`` to ``bounds.end``, both included.

    ``bounds`` is a one-row ``DataFrame`` with date columns ``start`` and ``end``
    (``purchase_date_bounds`` or ``date_bounds``); weekday names are English.
    """
    days = bounds.select(
        F.explode(F.sequence(F.col("start"), F.col("end"), F.expr("INTERVAL 1 DAY"))).alias(
            "date_key"
        )
    )
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
        F.date_format("date_key", "EEEE").alias("weekday"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL over the raw tables, for checking with DuckDB.

_MISSING_SQL = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>')"


def sql_clean(c: str) -> str:
    """SQL for the missing-token rule on text column ``c``."""
    return f"(CASE WHEN {c} IN {_MISSING_SQL} THEN NULL ELSE {c} END)"


def sql_time(c: str) -> str:
    """SQL for the strict time parse of text column ``c`` (missing tokens first)."""
    v = sql_clean(c)
    return (
        rf"(CASE WHEN regexp_full_match({v}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
        rf"THEN try_strptime({v}, '%Y-%m-%d %H:%M:%S') END)"
    )


def sql_date(c: str) -> str:
    v = sql_clean(c)
    return (
        rf"(CASE WHEN regexp_full_match({v}, '\d{{4}}-\d{{2}}-\d{{2}}') "
        rf"THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END)"
    )


FACT_ORDERS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {sql_clean('order_id')} AS order_id, {sql_clean('customer_id')} AS customer_id,
    {sql_clean('order_status')} AS order_status,
    {sql_time('order_purchase_timestamp')} AS order_purchase_timestamp,
    {sql_time('order_approved_at')} AS order_approved_at,
    {sql_time('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {sql_time('order_delivered_customer_date')} AS order_delivered_customer_date,
    {sql_time('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM purchases
), pu AS (
  SELECT * FROM p WHERE order_id IN (
    SELECT order_id FROM p WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) = 1)
), pay AS (
  SELECT order_id, COALESCE(SUM(CAST(payment_value AS DECIMAL(20,2))), 0) AS payment_value
  FROM (SELECT DISTINCT {sql_clean('order_id')} AS order_id, payment_sequential,
          {sql_clean('payment_type')} AS payment_type, payment_installments, payment_value
        FROM order_payments)
  GROUP BY order_id
), rv AS (
  SELECT order_id, review_score, msg FROM (
    SELECT DISTINCT {sql_clean('review_id')} AS review_id, {sql_clean('order_id')} AS order_id,
      review_score, {sql_clean('review_comment_title')} AS title,
      {sql_clean('review_comment_message')} AS msg,
      {sql_clean('review_creation_date')} AS d, {sql_clean('review_answer_timestamp')} AS a
    FROM order_reviews)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY d DESC NULLS FIRST, review_id DESC) = 1
)
SELECT pu.order_id, pu.customer_id, pu.order_status, pu.order_purchase_timestamp,
  pu.order_approved_at, pu.order_delivered_carrier_date, pu.order_delivered_customer_date,
  pu.order_estimated_delivery_date, CAST(pay.payment_value AS DOUBLE) AS payment_value,
  rv.review_score, rv.msg AS review_comment_message
FROM pu LEFT JOIN pay USING (order_id) LEFT JOIN rv USING (order_id)
"""

DIM_CUSTOMER_SQL = f"""
WITH d AS (
  SELECT DISTINCT {sql_clean('customer_id')} AS customer_id,
    {sql_clean('customer_unique_id')} AS customer_unique_id,
    {sql_clean('customer_city')} AS customer_city, {sql_clean('customer_state')} AS customer_state
  FROM shoppers)
SELECT * FROM d WHERE customer_id IN (
  SELECT customer_id FROM d WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
"""

DIM_SELLER_SQL = f"""
WITH d AS (
  SELECT DISTINCT {sql_clean('seller_id')} AS seller_id, {sql_clean('seller_city')} AS seller_city,
    {sql_clean('seller_state')} AS seller_state
  FROM sellers)
SELECT * FROM d WHERE seller_id IN (
  SELECT seller_id FROM d WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
"""

DIM_PRODUCT_SQL = f"""
WITH t AS (
  SELECT {sql_clean('product_category_name')} AS k,
    max({sql_clean('product_category_name_english')}) AS product_category
  FROM category_names GROUP BY 1),
d AS (
  SELECT DISTINCT {sql_clean('product_id')} AS product_id, t.product_category,
    product_weight_g, product_photos_qty
  FROM products LEFT JOIN t ON {sql_clean('products.product_category_name')} = t.k)
SELECT * FROM d WHERE product_id IN (
  SELECT product_id FROM d WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
"""

FACT_MARKETING_FUNNEL_SQL = f"""
WITH l AS (
  SELECT DISTINCT {sql_clean('mql_id')} AS mql_id, {sql_date('first_contact_date')} AS first_contact_date,
    {sql_clean('landing_page_id')} AS landing_page_id, {sql_clean('origin')} AS origin
  FROM marketing_leads),
lu AS (SELECT * FROM l WHERE mql_id IN (
  SELECT mql_id FROM l WHERE mql_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)),
d AS (
  SELECT mql_id, max({{'s': seller_id, 'w': won_date, 'b': business_segment, 't': lead_type}}) AS r
  FROM (SELECT DISTINCT {sql_clean('mql_id')} AS mql_id, {sql_clean('seller_id')} AS seller_id,
          CAST({sql_time('won_date')} AS DATE) AS won_date,
          {sql_clean('business_segment')} AS business_segment, {sql_clean('lead_type')} AS lead_type
        FROM closed_deals)
  WHERE mql_id IS NOT NULL GROUP BY 1)
SELECT lu.mql_id, lu.first_contact_date, lu.landing_page_id, lu.origin,
  d.r.s AS seller_id, d.r.w AS won_date, d.r.b AS business_segment, d.r.t AS lead_type
FROM lu LEFT JOIN d USING (mql_id)
"""

ORDER_PAYMENT_TOTALS_SQL = f"""
SELECT order_id, count(*) AS payment_rows,
  CAST(COALESCE(SUM(CAST(payment_value AS DECIMAL(20,2))), 0) AS DOUBLE) AS payment_value,
  count(*) FILTER (WHERE payment_value IS NULL) AS null_values
FROM (SELECT DISTINCT {sql_clean('order_id')} AS order_id, payment_sequential,
        {sql_clean('payment_type')} AS payment_type, payment_installments, payment_value
      FROM order_payments)
GROUP BY order_id
"""

LATEST_REVIEW_PER_ORDER_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
  review_creation_date, review_answer_timestamp
FROM (SELECT DISTINCT * FROM order_reviews)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
  ORDER BY review_creation_date DESC NULLS FIRST, review_id DESC) = 1
"""

ORDER_FUNNEL_STAGES_SQL = f"""
WITH fact_orders AS ({FACT_ORDERS_SQL})
SELECT order_id, customer_id, order_purchase_timestamp AS stage_1_purchased,
  order_approved_at AS stage_2_approved, order_delivered_carrier_date AS stage_3_shipped,
  order_delivered_customer_date AS stage_4_delivered,
  CAST(review_score IS NOT NULL AS INTEGER) AS stage_5_reviewed, review_score, review_comment_message
FROM fact_orders
"""

UNTRANSLATED_CATEGORIES_SQL = f"""
WITH p AS (SELECT DISTINCT {sql_clean('product_id')} AS product_id,
             {sql_clean('product_category_name')} AS c FROM products),
m AS (SELECT * FROM p WHERE c IS NOT NULL AND c NOT IN (
        SELECT {sql_clean('product_category_name')} FROM category_names
        WHERE {sql_clean('product_category_name')} IS NOT NULL)),
pc AS (SELECT DISTINCT product_id, c FROM m)
SELECT c AS product_category_name, count(DISTINCT product_id) AS n_products,
  (SELECT count(*) FROM order_lines l JOIN pc pc2 ON {sql_clean('l.product_id')} = pc2.product_id
   WHERE pc2.c = pc.c) AS n_order_lines
FROM pc GROUP BY c
"""

DIM_DATE_SQL = f"""
WITH b AS (SELECT CAST(min({sql_time('order_purchase_timestamp')}) AS DATE) AS s,
                  CAST(max({sql_time('order_purchase_timestamp')}) AS DATE) AS e FROM purchases)
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, dayname(d) AS weekday
FROM b, generate_series(b.s, b.e, INTERVAL 1 DAY) AS g(d)
"""

KEY_VIOLATIONS_SQL = f"""
WITH c AS (SELECT DISTINCT {sql_clean('customer_id')} AS k, {sql_clean('customer_unique_id')},
             {sql_clean('customer_city')}, {sql_clean('customer_state')} FROM shoppers),
t AS (SELECT {sql_clean('product_category_name')} AS tk,
        max({sql_clean('product_category_name_english')}) AS pc FROM category_names GROUP BY 1),
p AS (SELECT DISTINCT {sql_clean('product_id')} AS k, t.pc, product_weight_g, product_photos_qty
      FROM products LEFT JOIN t ON {sql_clean('products.product_category_name')} = t.tk),
s AS (SELECT DISTINCT {sql_clean('seller_id')} AS k, {sql_clean('seller_city')},
        {sql_clean('seller_state')} FROM sellers),
o AS (SELECT DISTINCT {sql_clean('order_id')} AS k, {sql_clean('customer_id')},
        {sql_clean('order_status')}, {sql_time('order_purchase_timestamp')},
        {sql_time('order_approved_at')}, {sql_time('order_delivered_carrier_date')},
        {sql_time('order_delivered_customer_date')}, {sql_time('order_estimated_delivery_date')}
      FROM purchases),
l AS (SELECT DISTINCT {sql_clean('mql_id')} AS k, {sql_date('first_contact_date')},
        {sql_clean('landing_page_id')}, {sql_clean('origin')} FROM marketing_leads),
pk AS (
  SELECT 'dim_customer' AS table_name, k, count(*) AS n FROM c GROUP BY k
  UNION ALL SELECT 'dim_product', k, count(*) FROM p GROUP BY k
  UNION ALL SELECT 'dim_seller', k, count(*) FROM s GROUP BY k
  UNION ALL SELECT 'fact_orders', k, count(*) FROM o GROUP BY k
  UNION ALL SELECT 'fact_marketing_funnel', k, count(*) FROM l GROUP BY k)
SELECT table_name, 'primary_key' AS rule, k AS key_value, n AS n_rows FROM pk
WHERE n > 1 OR k IS NULL
UNION ALL
SELECT 'fact_orders', 'foreign_key', cid, count(DISTINCT oid)
FROM (SELECT {sql_clean('customer_id')} AS cid, {sql_clean('order_id')} AS oid FROM purchases)
WHERE cid IS NOT NULL AND cid NOT IN (
  SELECT {sql_clean('customer_id')} FROM shoppers WHERE {sql_clean('customer_id')} IS NOT NULL)
GROUP BY cid
"""
