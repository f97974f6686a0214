"""The command line lists every named result and writes one."""

import os
import tempfile

from orderlens.__main__ import _names, main


def test_list_names_every_result(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == _names()
    assert {"fact_orders", "funnel_drop_off", "customer_rfm_segments", "run_all_stages"} <= set(listed)


def test_result_writes_csv(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "drop")
    assert main(["result", "funnel_drop_off", sf0001, out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert [r["stage"] for r in back.orderBy("stage_no").collect()] == [
        "purchased", "approved", "shipped", "delivered", "reviewed"]
