"""Raw exports read from CSV give the same warehouse as from Parquet."""

import os
import tempfile

import pytest

from orderlens.operators import warehouse as wh
from orderlens.sources.raw import RawInputs
from orderlens.sources.warehouse_io import write_csv
from tests.compare import normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_csv_exports_give_the_same_facts(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parquet = RawInputs(spark, odd_dir)
    for name in ("purchases", "order_payments", "order_reviews"):
        write_csv(parquet.table(name), os.path.join(out, f"{name}.csv"))
    csv = RawInputs(spark, out, fmt="csv")
    from_parquet, _ = wh.fact_orders(*(parquet.clean(n) for n in ("purchases", "order_payments", "order_reviews")))
    from_csv, _ = wh.fact_orders(*(csv.clean(n) for n in ("purchases", "order_payments", "order_reviews")))
    assert rows(from_csv) == rows(from_parquet)


def test_csv_reader_keeps_quoted_newlines_and_casts_integers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "order_reviews.csv")
    # A made-up export: a quoted comma, a line break and doubled quotes in one value,
    # a score written as 2.0, and a missing token.
    with open(path, "w", encoding="utf-8") as f:
        f.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write('r1,o1,2.0,,"chegou, mas\nveio ""quebrado""",2021-01-01 00:00:00,\n')
        f.write("r2,o2,5,,N/A,2021-01-02 00:00:00,\n")
    raw = RawInputs(spark, folder, fmt="csv")
    got = sorted(tuple(r) for r in raw.clean("order_reviews").select(
        "review_id", "review_score", "review_comment_message").collect())
    assert got == [("r1", 2, 'chegou, mas\nveio "quebrado"'), ("r2", 5, None)]


def test_missing_declared_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("t", 1)], "term string, w int").write.parquet(
        os.path.join(folder, "sentiment_lexicon.parquet"))
    with pytest.raises(ValueError):
        RawInputs(spark, folder).table("sentiment_lexicon")
