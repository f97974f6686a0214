"""One stored warehouse for all jobs, and what a new delivery of the exports changes in it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans import jobs
from orderlens.plans.results import Made, Results
from orderlens.sources.raw import RawInputs
from orderlens.sources.schemas import WAREHOUSE_SCHEMAS
from orderlens.sources.warehouse_io import read_table

#: The exports that each warehouse table is made from, and its key.
TABLE_INPUTS = {
    "dim_customer": ("shoppers",),
    "dim_product": ("products", "category_names"),
    "dim_seller": ("sellers",),
    "fact_orders": ("purchases", "order_payments", "order_reviews"),
    "fact_marketing_funnel": ("marketing_leads", "closed_deals"),
}
TABLE_KEYS = {
    "dim_customer": "customer_id", "dim_product": "product_id", "dim_seller": "seller_id",
    "fact_orders": "order_id", "fact_marketing_funnel": "mql_id",
}


def _made(raw: RawInputs, names=tuple(TABLE_INPUTS)) -> Made:
    return {name: raw.version(TABLE_INPUTS[name]) for name in names}


def load_warehouse(results: Results, raw: RawInputs) -> tuple[str, DataFrame]:
    """Build all tables anew and store them as the newest warehouse: its folder and the rows per table."""
    counts = []
    made = _made(raw) | {"order_lines": raw.version(("order_lines",))}
    folder = results.publish("warehouse", made, lambda out: counts.append(jobs.build_warehouse(raw.spark, raw, out)))
    return folder, counts[0]


def warehouse_folder(results: Results, raw: RawInputs) -> str:
    """The stored warehouse of these exports; it is built only if they have changed since."""
    now = results.current("warehouse")
    same = now and now[1] == _made(raw) | {"order_lines": raw.version(("order_lines",))}
    return now[0] if same else load_warehouse(results, raw)[0]


def load_table(results: Results, raw: RawInputs, name: str) -> DataFrame:
    """Build one warehouse table anew, with its quarantine, and store it."""
    folder = results.publish(name, _made(raw, (name,)), lambda out: jobs.load_table(raw.spark, raw, out, name))
    return read_table(raw.spark, folder, name, WAREHOUSE_SCHEMAS[name])


def stored_table(results: Results, raw: RawInputs, name: str) -> DataFrame:
    """A warehouse table: from the stored warehouse or an earlier load if its exports are the same, else loaded."""
    for result in ("warehouse", name):
        now = results.current(result)
        if now and now[1].get(name) == raw.version(TABLE_INPUTS[name]):
            return read_table(raw.spark, now[0], name, WAREHOUSE_SCHEMAS[name])
    return load_table(results, raw, name)


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(row_key, change, changed_columns) per key whose rows differ; both tables have unique keys."""
    rows = [t.select(F.col(key).alias("row_key"), F.struct(*after.columns).alias(side)) for t, side in ((before, "old"), (after, "new"))]
    old, new = rows
    both = old.join(new, old["row_key"].eqNullSafe(new["row_key"]), "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in after.columns]
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(kept, "changed").when(F.col("old").isNull(), "added").otherwise("removed")
    columns = F.when(kept, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return both.select(
        F.coalesce(old["row_key"], new["row_key"]).alias("row_key"), change.alias("change"), columns.alias("changed_columns")
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def load_delivery(results: Results, raw: RawInputs) -> DataFrame:
    """Store the warehouse of a new delivery and return what it changes against the one before.

    (table_name, row_key, change, changed_columns) per row added, removed or changed. The first
    delivery adds everything. If the load fails, the earlier warehouse stays the current one.
    """
    spark, before = raw.spark, results.current("warehouse")
    after, _ = load_warehouse(results, raw)
    parts = []
    for name, schema in WAREHOUSE_SCHEMAS.items():
        if name in TABLE_KEYS:
            new = read_table(spark, after, name, schema)
            old = read_table(spark, before[0], name, schema) if before else new.limit(0)
            parts.append(table_changes(old, new, TABLE_KEYS[name]).select(F.lit(name).alias("table_name"), "*"))
    changes = reduce(DataFrame.union, parts)
    folder = results.publish("warehouse_changes", {}, lambda out: changes.write.parquet(out))
    return spark.read.schema(changes.schema).parquet(folder)
