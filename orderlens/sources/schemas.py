"""Declared schemas of the raw inputs and of the warehouse tables.

Raw inputs are read by column name and cast to these types, so extra columns in a
file are ignored and a missing declared column fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "purchases": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "marketing_leads": _schema(
        ("mql_id", S), ("first_contact_date", S), ("landing_page_id", S), ("origin", S),
    ),
    "closed_deals": _schema(
        ("mql_id", S), ("seller_id", S), ("sdr_id", S), ("sr_id", S), ("won_date", S),
        ("business_segment", S), ("lead_type", S), ("lead_behaviour_profile", S),
        ("has_company", B), ("declared_monthly_revenue", D),
    ),
    "sentiment_lexicon": _schema(("term", S), ("weight", I)),
}

# Inputs the load job cannot run without; the two marketing inputs are optional together.
REQUIRED_INPUTS = (
    "shoppers", "purchases", "order_lines", "order_payments", "order_reviews",
    "products", "sellers", "category_names",
)
OPTIONAL_INPUTS = ("marketing_leads", "closed_deals")

# Text columns holding a `YYYY-MM-DD HH:MM:SS` time, per raw input.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "purchases": (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "order_lines": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
    "closed_deals": ("won_date",),
}
# Text columns holding a `YYYY-MM-DD` date.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {"marketing_leads": ("first_contact_date",)}

MILESTONES = TIME_COLUMNS["purchases"]

FACT_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
    ("payment_value", D), ("review_score", I), ("review_comment_message", S),
)
DIM_CUSTOMER = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_city", S), ("customer_state", S),
)
DIM_PRODUCT = _schema(
    ("product_id", S), ("product_category", S), ("product_weight_g", D), ("product_photos_qty", I),
)
DIM_SELLER = _schema(("seller_id", S), ("seller_city", S), ("seller_state", S))
DIM_DATE = _schema(("date_key", DT), ("year", I), ("month", I), ("day", I), ("weekday", S))
FACT_MARKETING_FUNNEL = _schema(
    ("mql_id", S), ("first_contact_date", DT), ("landing_page_id", S), ("origin", S),
    ("seller_id", S), ("won_date", DT), ("business_segment", S), ("lead_type", S),
)
KEY_VIOLATIONS = _schema(("table_name", S), ("rule", S), ("key_value", S), ("n_rows", L))

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_seller": DIM_SELLER,
    "fact_orders": FACT_ORDERS,
    "fact_marketing_funnel": FACT_MARKETING_FUNNEL,
}
