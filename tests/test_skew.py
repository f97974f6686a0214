"""Hot keys: one person, one order and one group of copies holding a third of the rows.

The results must stay exact (checked against DuckDB) when a single key dominates.
"""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orderlens import entrypoints, oracle
from tests.compare import assert_same

TABLES = ("shoppers", "purchases", "order_lines", "order_payments", "order_reviews", "products",
          "sellers", "category_names", "marketing_leads", "closed_deals", "sentiment_lexicon")


@pytest.fixture(scope="module")
def skewed_dir(sf001):
    out = tempfile.mkdtemp(prefix="run-skew-", dir="/tmp")
    for t in TABLES:
        shutil.copyfile(os.path.join(sf001, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    # Made-up skew for the test: a third of the buyer records belong to one person.
    shoppers = pq.read_table(os.path.join(sf001, "shoppers.parquet"))
    n = shoppers.num_rows
    person = pa.array(["hot-person"] * (n // 3) + shoppers["customer_unique_id"].to_pylist()[n // 3:])
    shoppers = shoppers.set_column(shoppers.schema.get_field_index("customer_unique_id"),
                                   "customer_unique_id", person)
    pq.write_table(shoppers, os.path.join(out, "shoppers.parquet"))
    # Made-up payments: one order gets as many copies of one row as the table has rows,
    # and another order gets as many distinct split payments.
    pays = pq.read_table(os.path.join(sf001, "order_payments.parquet"))
    first = pays.slice(0, 1)
    copies = pa.concat_tables([first] * pays.num_rows)
    hot_order = pays["order_id"][1].as_py()
    m = pays.num_rows
    splits = pa.table({
        "order_id": [hot_order] * m,
        "payment_sequential": pa.array(range(100, 100 + m), pa.int32()),
        "payment_type": ["voucher"] * m,
        "payment_installments": pa.array([1] * m, pa.int32()),
        "payment_value": [0.01] * m,
    }).cast(pays.schema)
    pq.write_table(pa.concat_tables([pays, copies, splits]), os.path.join(out, "order_payments.parquet"))
    # Made-up reviews: one order collects as many distinct reviews as the table has rows.
    revs = pq.read_table(os.path.join(sf001, "order_reviews.parquet"))
    k = revs.num_rows
    hot_reviews = pa.table({
        "review_id": [f"hot-{i:06d}" for i in range(k)],
        "order_id": [revs["order_id"][0].as_py()] * k,
        "review_score": pa.array([(i % 5) + 1 for i in range(k)], pa.int32()),
        "review_comment_title": pa.nulls(k, pa.string()),
        "review_comment_message": [f"mensagem {i}" for i in range(k)],
        "review_creation_date": ["2022-01-01 00:00:00" if i % 7 else None for i in range(k)],
        "review_answer_timestamp": pa.nulls(k, pa.string()),
    }).cast(revs.schema)
    pq.write_table(pa.concat_tables([revs, hot_reviews]), os.path.join(out, "order_reviews.parquet"))
    return out


@pytest.mark.parametrize("name", [
    "fact_orders", "order_payment_totals", "latest_review_per_order", "customer_rfm_by_person",
    "cohort_retention_by_person", "repeat_purchase_by_late_delivery", "dim_customer",
])
def test_exact_under_skew(spark, skewed_dir, name):
    df = getattr(entrypoints, name)(spark, skewed_dir)
    assert_same(df, skewed_dir, oracle.queries()[name])


def test_hot_person_is_one_row(spark, skewed_dir):
    rfm = entrypoints.customer_rfm_by_person(spark, skewed_dir)
    hot = rfm.where("customer_unique_id = 'hot-person'").collect()
    assert len(hot) == 1 and hot[0]["frequency"] > 100
