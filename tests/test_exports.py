"""The load of CSV exports: texts survive, types bind by name, nothing is stored of a broken set."""

import gzip

import pytest
from pyspark.sql import functions as F

from orderlens.operators import warehouse as wh
from orderlens.plans import jobs
from orderlens.plans.exports import load_exports
from orderlens.sources.raw import MissingInputError, RawInputs
from orderlens.sources.schemas import OPTIONAL_INPUTS, RAW_SCHEMAS, REQUIRED_INPUTS
from orderlens.sources.warehouse_io import write_csv
from tests.compare import normalise

# Made-up export lines with quotes, commas, both line breaks, outer blanks and missing-value texts.
REVIEWS = (
    "order_id,review_score,review_id,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
    'o1,5,007," x ","a ""b"", c\r\nd\ne 😀",2022-01-01 00:00:00,N/A\n'
    'o1,5,007," x ","a ""b"", c\r\nd\ne 😀",2022-01-01 00:00:00,N/A\n'
    "o2,,008,,NaN,,nan \n"
)


def exports(folder, names=REQUIRED_INPUTS):
    folder.mkdir()
    for name in names:
        text = REVIEWS if name == "order_reviews" else ",".join(reversed(RAW_SCHEMAS[name].names)) + "\n"
        (folder / f"{name}.csv").write_text(text, newline="")
    return str(folder)


def test_texts_and_types_survive(spark, tmp_path):
    out = str(tmp_path / "out")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_exports(spark, RawInputs(spark, exports(tmp_path / "in")), out).collect()}
    assert len(report) == sum(len(RAW_SCHEMAS[n]) for n in REQUIRED_INPUTS)
    message = 'a "b", c\r\nd\ne 😀'
    assert report["order_reviews", "review_comment_message"] == (3, 1, 1, 2 * len(message))
    assert report["order_reviews", "review_comment_title"] == (3, 1, 1, 6)
    assert report["order_reviews", "review_score"] == (3, 1, 1, None)
    assert report["order_reviews", "review_answer_timestamp"] == (3, 2, 1, 4)
    assert report["sellers", "seller_id"] == (0, 0, 0, 0) and report["order_lines", "price"] == (0, 0, 0, None)
    stored = RawInputs(spark, out)
    assert stored.table("order_reviews").schema == RAW_SCHEMAS["order_reviews"]
    assert {r.review_comment_message for r in stored.table("order_reviews").collect()} == {message, None}
    assert jobs.build_warehouse(spark, stored, str(tmp_path / "warehouse")).count() == 5


def test_broken_sets_store_nothing(spark, tmp_path):
    out = tmp_path / "out"
    with pytest.raises(MissingInputError):
        load_exports(spark, RawInputs(spark, exports(tmp_path / "a", REQUIRED_INPUTS[1:])), str(out))
    folder = exports(tmp_path / "b")
    (tmp_path / "b" / "sellers.csv").write_text("seller_id,seller_city\n")
    with pytest.raises(ValueError, match="sellers"):
        load_exports(spark, RawInputs(spark, folder), str(out))
    assert not out.exists()


def test_marketing_inputs_only_together(spark, tmp_path):
    out = str(tmp_path / "out")
    both = exports(tmp_path / "both", REQUIRED_INPUTS + OPTIONAL_INPUTS)
    (tmp_path / "both" / "marketing_leads.csv").write_text("mql_id,first_contact_date,landing_page_id,origin\nm,2022-01-01,p,social\n")
    assert {r.table_name for r in load_exports(spark, RawInputs(spark, both), out).collect()} > set(OPTIONAL_INPUTS)
    one = exports(tmp_path / "one", REQUIRED_INPUTS + OPTIONAL_INPUTS[:1])
    assert {r.table_name for r in load_exports(spark, RawInputs(spark, one), out).collect()} == set(REQUIRED_INPUTS)
    assert RawInputs(spark, out).table("marketing_leads").count() == 0


def test_files_with_their_own_column_order(spark, tmp_path):
    """Made-up sellers in three files: two column orders, a further column, a compressed file and an empty one."""
    folder = tmp_path / "in"
    exports(folder)
    (folder / "sellers.csv").unlink()
    (folder / "sellers.csv").mkdir()
    names = RAW_SCHEMAS["sellers"].names
    rows = [dict(zip(names, (f"s{i}", "01000", 'São "P", x', "SP"), strict=True)) | {"note": "n"} for i in range(3)]
    for i, order in enumerate((names, names[::-1], ["note", *names[1:], names[0]])):
        lines = [order, [rows[i][n] for n in order]]
        text = "".join(",".join('"' + v.replace('"', '""') + '"' for v in line) + "\r\n" for line in lines)
        data = ("﻿" * (i == 1) + text).encode()
        (folder / "sellers.csv" / f"part-{i}.csv{'.gz' * (i == 2)}").write_bytes(gzip.compress(data) if i == 2 else data)
    (folder / "sellers.csv" / "part-3.csv").touch()
    (folder / "sellers.csv" / "_SUCCESS").write_text("x")
    out = str(tmp_path / "out")
    report = load_exports(spark, RawInputs(spark, str(folder)), out)
    assert {r.n_rows for r in report.where("table_name = 'sellers'").collect()} == {3}
    want = sorted(tuple(r[n] for n in names) for r in rows)
    assert sorted(map(tuple, RawInputs(spark, out).table("sellers").collect())) == want

    (folder / "sellers.csv" / "part-4.csv").write_text(",".join(names[1:]) + "\n")
    with pytest.raises(ValueError, match="part-4.*seller_id"):
        load_exports(spark, RawInputs(spark, str(folder)), str(tmp_path / "broken"))
    assert not (tmp_path / "broken").exists()


def test_facts_from_purchases_in_several_orders(spark, sf0001, tmp_path):
    parquet = RawInputs(spark, sf0001)
    for name in ("purchases", "order_payments", "order_reviews"):
        table = parquet.table(name)
        for i, columns in enumerate((table.columns, table.columns[::-1])):
            half = table.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == i).select(columns)
            write_csv(half, str(tmp_path / f"{name}.csv" / f"half={i}"))
    csv = RawInputs(spark, str(tmp_path))
    want, got = (wh.fact_orders(*(raw.clean(n) for n in ("purchases", "order_payments", "order_reviews")))[0] for raw in (parquet, csv))
    assert normalise(map(tuple, got.collect())) == normalise(map(tuple, want.collect()))
