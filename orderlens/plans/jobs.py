"""Whole jobs: the warehouse load, the three analysis reports and a resumable run.

Each job reads its inputs, computes with the operators, writes its outputs in
overwrite mode and returns a small summary ``DataFrame``. Outputs of one job are
the inputs of the next, so the stages can run in separate sessions.

Folder layout under a run folder ``out``::

    out/warehouse/<table>            Parquet star schema
    out/warehouse/quarantine/<table> rows of keys with conflicting rows
    out/warehouse/key_violations     Parquet key report
    out/funnel/<result>              headered CSV results
    out/reviews/scored_reviews       Parquet scored reviews
    out/reviews/agreement            CSV
    out/reviews/topic_summary        Parquet, only with more than 50 negative reviews
    out/segments/<result>            Parquet and CSV results
    out/_stages/<n>_<stage>-<inputs> completion markers of ``run_all_stages``
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import funnel as fn
from orderlens.operators import segments as sg
from orderlens.operators import sentiment as st
from orderlens.operators import topics as tp
from orderlens.operators import warehouse as wh
from orderlens.plans.storage import materialize
from orderlens.sources.raw import MissingInputError, RawInputs, null_missing_tokens
from orderlens.sources.schemas import (
    FACT_ORDERS,
    OPTIONAL_INPUTS,
    RAW_SCHEMAS,
    REQUIRED_INPUTS,
    WAREHOUSE_SCHEMAS,
)
from orderlens.sources.warehouse_io import (
    has_marker,
    read_table,
    write_csv,
    write_marker,
    write_table,
)

WAREHOUSE_TABLES = (
    "dim_customer", "dim_product", "dim_seller", "fact_orders", "fact_marketing_funnel",
)
STAGES = ("build_warehouse", "funnel_report", "review_sentiment_report",
          "customer_segmentation_report")


def run_side_by_side(tasks: list[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions from several driver threads.

    Each action is its own Spark job; submitting them together lets the scheduler
    fill idle executors with one job's tasks while another job waits on a stage.
    Results come back in the order of ``tasks``; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def _marketing_inputs(raw: RawInputs) -> tuple[DataFrame | None, DataFrame | None]:
    inputs = (raw.optional("marketing_leads"), raw.optional("closed_deals"))
    return tuple(None if df is None else null_missing_tokens(df) for df in inputs)


def warehouse_table(spark: SparkSession, raw: RawInputs, name: str) -> tuple[DataFrame, DataFrame | None]:
    """A star-schema table, and the input rows of the keys it leaves out for their conflicts."""
    if name == "fact_orders":
        source, key = raw.clean("purchases"), "order_id"
        table, conflicts = wh.fact_orders(source, raw.clean("order_payments"), raw.clean("order_reviews"))
    elif name == "dim_customer":
        source, key = raw.clean("shoppers"), "customer_id"
        table, conflicts = wh.dim_customer(source)
    elif name == "dim_product":
        source, key = raw.clean("products"), "product_id"
        table, conflicts = wh.dim_product(source, raw.clean("category_names"))
    elif name == "dim_seller":
        source, key = raw.clean("sellers"), "seller_id"
        table, conflicts = wh.dim_seller(source)
    else:
        (source, deals), key = _marketing_inputs(raw), "mql_id"
        table, conflicts = wh.fact_marketing_funnel(source, deals, spark=spark)
        if source is None:
            return table, None
    return table, source.join(conflicts, key, "left_semi").distinct()


def load_table(spark: SparkSession, raw: RawInputs, out: str, name: str) -> DataFrame:
    """Write a star-schema table and its quarantine, overwriting both; return the stored table."""
    table, conflicts = warehouse_table(spark, raw, name)
    if conflicts is not None:
        write_table(conflicts, os.path.join(out, "quarantine"), name)
    write_table(table, out, name)
    return read_table(spark, out, name, WAREHOUSE_SCHEMAS[name])


def build_warehouse(spark: SparkSession, raw: RawInputs, out: str) -> DataFrame:
    """Load every raw input, check keys, write the star schema; one row per table.

    All required inputs are checked and their schemas bound before anything is
    written. Keys with several distinct rows go to ``quarantine`` with their rows, and
    the key report is written beside the tables.
    """
    missing = [n for n in REQUIRED_INPUTS if not raw.has(n)]
    if missing:
        raise MissingInputError(f"missing required raw inputs: {', '.join(missing)}")
    for name in REQUIRED_INPUTS:
        raw.table(name)
    violations = wh.key_violations(
        raw.clean("shoppers"), raw.clean("purchases"), raw.clean("products"),
        raw.clean("category_names"), raw.clean("sellers"), _marketing_inputs(raw)[0],
    )

    def load(name):
        return lambda: (name, load_table(spark, raw, out, name).count())

    counts = run_side_by_side(
        [load(name) for name in WAREHOUSE_TABLES]
        + [lambda: write_table(violations, out, "key_violations")]
    )[: len(WAREHOUSE_TABLES)]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def read_fact_orders(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "fact_orders", FACT_ORDERS)


def funnel_report(spark: SparkSession, warehouse: str, out: str) -> DataFrame:
    """Stage counts, drop-off, delivery days by rating and cohorts, as CSV results.

    Returns the drop-off rows. The one-row counts table is computed once and reused.
    """
    fact = read_fact_orders(spark, warehouse)
    counts = materialize(fn.funnel_stage_counts(fact))
    drop = fn.funnel_drop_off(counts)
    results = {
        "funnel_stage_counts": counts,
        "funnel_drop_off": drop,
        "delivery_days_by_review_score": fn.delivery_days_by_review_score(fact).orderBy(
            "review_score"
        ),
        "cohort_retention": fn.cohort_retention(fact).orderBy(
            F.asc_nulls_last("cohort_month"), F.asc_nulls_last("month_number")
        ),
    }

    def save(name, df):
        return lambda: write_csv(df, os.path.join(out, name), single_file=True)

    run_side_by_side([save(name, df) for name, df in results.items()])
    return drop


def review_sentiment_report(
    spark: SparkSession,
    warehouse: str,
    out: str,
    scorer: Callable[[DataFrame], DataFrame] | None = None,
    topics_k: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Score the written reviews, report agreement and complaint topics.

    ``scorer`` defaults to the classifier trained on the ratings themselves. The scored
    reviews are written once and read back, so agreement and topics reuse them.
    """
    from orderlens.operators.classifier import trained_scorer

    fact = read_fact_orders(spark, warehouse)
    written = st.written_reviews(fact)
    if scorer is None:
        scorer = trained_scorer(written)
    scored_path = write_table(st.reviews_with_sentiment(written, scorer), out, "scored_reviews")
    scored = spark.read.parquet(scored_path)
    write_csv(st.sentiment_agreement(scored), os.path.join(out, "agreement"), single_file=True)
    topics = tp.negative_review_topics(scored, k=topics_k, seed=seed)
    summary = tp.topic_summary(topics, scored)
    if topics.limit(1).count() > 0:
        write_table(summary, out, "topic_summary")
    elif has_marker(spark, os.path.join(out, "topic_summary")):
        write_table(summary.limit(0), out, "topic_summary")  # an earlier run had topics
    return scored


def customer_segmentation_report(
    spark: SparkSession,
    warehouse: str,
    out: str,
    scored: DataFrame | None = None,
    k: int = 4,
    seed: int = 42,
    n_init: int = 10,
) -> DataFrame:
    """RFM features, k-means segments, profiles, and the sentiment mix per segment.

    The crosstab is written only when scored reviews are given.
    """
    fact = read_fact_orders(spark, warehouse)
    rfm = sg.customer_rfm(fact)
    segments, _ = sg.rfm_segments(sg.rfm_scaled(rfm), "customer_id", k, seed, n_init)
    seg_path = write_table(segments, out, "customer_rfm_segments")
    segments = spark.read.parquet(seg_path)
    profiles = sg.segment_profiles(segments)
    write_table(profiles, out, "segment_profiles")
    write_csv(profiles.orderBy("segment"), os.path.join(out, "segment_profiles_csv"), single_file=True)
    if scored is not None:
        write_table(sg.segment_sentiment_crosstab(scored, segments), out, "segment_sentiment_crosstab")
    return spark.read.parquet(os.path.join(out, "segment_profiles"))


def run_all_stages(spark: SparkSession, raw: RawInputs, out: str, load: Callable[[], str] | None = None) -> DataFrame:
    """Run the four jobs in order; a rerun on the same inputs skips stages already completed.

    ``load`` gives the folder of a warehouse stored elsewhere; without it, the load writes
    ``out/warehouse``.

    A stage's marker is written only after all its outputs, and every output is
    written in overwrite mode, so a stage stopped half-way is simply run again.
    """
    reviews = os.path.join(out, "reviews")
    for n in REQUIRED_INPUTS + ("sentiment_lexicon",):
        if not raw.has(n):
            raise MissingInputError(f"missing required raw input: {n}")
    warehouse = load() if load else os.path.join(out, "warehouse")

    def scored_reviews() -> DataFrame:
        return spark.read.parquet(os.path.join(reviews, "scored_reviews"))

    def lexicon_scorer(written: DataFrame) -> DataFrame:
        return st.lexicon_scores(written, raw.table("sentiment_lexicon"))

    steps = {
        "build_warehouse": lambda: load or build_warehouse(spark, raw, warehouse),
        "funnel_report": lambda: funnel_report(spark, warehouse, os.path.join(out, "funnel")),
        "review_sentiment_report": lambda: review_sentiment_report(
            spark, warehouse, reviews, scorer=lexicon_scorer
        ),
        "customer_segmentation_report": lambda: customer_segmentation_report(
            spark, warehouse, os.path.join(out, "segments"), scored=scored_reviews()
        ),
    }
    rows, version = [], raw.version()
    for i, stage in enumerate(STAGES, start=1):
        marker = os.path.join(out, "_stages", f"{i}_{stage}-{version}")
        if not has_marker(spark, marker):
            steps[stage]()
            write_marker(spark, marker, "completed")
        rows.append((i, stage, "completed"))
    return spark.createDataFrame(rows, "stage_no int, stage string, status string")


def warehouse_csv_export(fact: DataFrame, path: str) -> DataFrame:
    """Write ``fact_orders`` as headered CSV, replacing an earlier export, and read it back."""
    write_csv(fact, path)
    from orderlens.sources.warehouse_io import read_csv

    return read_csv(fact.sparkSession, path, FACT_ORDERS)


# ---------------------------------------------------------------------------
# Raw input validation

def raw_input_validation(raw: RawInputs, quarantine: str | None = None) -> DataFrame:
    """Count values that break a rule, per (table, column, rule), and repeated rows.

    Rules: ``missing_token`` (a text value that is a whole missing token),
    ``bad_timestamp`` / ``bad_date`` (a non-null, non-token value of a time or date
    column that does not parse), ``repeated_row`` (extra copies of exact repeated
    rows, column ``*``). Each table takes one aggregate pass for the value rules and
    one for repeated rows. With ``quarantine``, rows with a bad value are written to
    ``quarantine/<table>``.
    """
    from orderlens.functions.expressions import MISSING_TOKENS, is_bad_date, is_bad_time
    from orderlens.sources.schemas import DATE_COLUMNS, TIME_COLUMNS

    spark = raw.spark
    names = REQUIRED_INPUTS + OPTIONAL_INPUTS
    for n in names:
        if not raw.has(n):
            raise MissingInputError(f"missing raw input: {n}")
    parts = []
    for name in names:
        df = raw.table(name)
        checks = []
        for f in RAW_SCHEMAS[name].fields:
            if f.dataType.simpleString() != "string":
                continue
            checks.append((f.name, "missing_token", F.col(f.name).isin(*MISSING_TOKENS)))
            if f.name in TIME_COLUMNS.get(name, ()):
                checks.append((f.name, "bad_timestamp", is_bad_time(f.name)))
            if f.name in DATE_COLUMNS.get(name, ()):
                checks.append((f.name, "bad_date", is_bad_date(f.name)))
        if checks:
            agg = df.agg(*[F.count_if(c).alias(f"c{i}") for i, (_, _, c) in enumerate(checks)])
            rows = F.array(*[
                F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                         F.col(f"c{i}").alias("n_bad"))
                for i, (col, rule, _) in enumerate(checks)
            ])
            parts.append(
                agg.select(F.explode(rows).alias("r"))
                .select(F.lit(name).alias("table_name"), "r.*")
            )
            if quarantine is not None:
                bad = F.lit(False)
                for _, _, c in checks:
                    bad = bad | F.coalesce(c, F.lit(False))
                write_table(df.where(bad), quarantine, name)
        repeated = (
            df.groupBy(*df.columns).count().where(F.col("count") > 1)
            .agg(F.sum(F.col("count") - 1).alias("n_bad"))
            .select(F.lit(name).alias("table_name"), F.lit("*").alias("column_name"),
                    F.lit("repeated_row").alias("rule"), "n_bad")
        )
        parts.append(repeated)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n_bad") > 0).select(
        "table_name", "column_name", "rule", F.col("n_bad").cast("long")
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL over the raw tables, for checking with DuckDB.

def _build_warehouse_sql() -> str:
    from orderlens.operators.warehouse import (
        DIM_CUSTOMER_SQL,
        DIM_PRODUCT_SQL,
        DIM_SELLER_SQL,
        FACT_MARKETING_FUNNEL_SQL,
        FACT_ORDERS_SQL,
    )

    parts = {
        "dim_customer": DIM_CUSTOMER_SQL, "dim_product": DIM_PRODUCT_SQL,
        "dim_seller": DIM_SELLER_SQL, "fact_orders": FACT_ORDERS_SQL,
        "fact_marketing_funnel": FACT_MARKETING_FUNNEL_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})"
        for name, sql in parts.items()
    )


def _raw_input_validation_sql() -> str:
    from orderlens.functions.expressions import DATE_PATTERN, MISSING_TOKENS, TIME_PATTERN
    from orderlens.sources.schemas import DATE_COLUMNS, TIME_COLUMNS

    tokens = "(" + ", ".join("'" + t + "'" for t in MISSING_TOKENS) + ")"
    time_re = TIME_PATTERN.lstrip("^")
    date_re = DATE_PATTERN.lstrip("^")
    selects = []
    for name in REQUIRED_INPUTS + OPTIONAL_INPUTS:
        for f in RAW_SCHEMAS[name].fields:
            if f.dataType.simpleString() != "string":
                continue
            c = f.name
            selects.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, 'missing_token' AS rule, "
                f"count(*) FILTER (WHERE {c} IN {tokens}) AS n_bad FROM {name}"
            )
            if c in TIME_COLUMNS.get(name, ()):
                good = (f"(regexp_full_match({c}, '{time_re}') "
                        f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
                selects.append(
                    f"SELECT '{name}', '{c}', 'bad_timestamp', count(*) FILTER (WHERE {c} IS NOT NULL "
                    f"AND {c} NOT IN {tokens} AND NOT {good}) FROM {name}"
                )
            if c in DATE_COLUMNS.get(name, ()):
                good = (f"(regexp_full_match({c}, '{date_re}') "
                        f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)")
                selects.append(
                    f"SELECT '{name}', '{c}', 'bad_date', count(*) FILTER (WHERE {c} IS NOT NULL "
                    f"AND {c} NOT IN {tokens} AND NOT {good}) FROM {name}"
                )
        cols = ", ".join(RAW_SCHEMAS[name].names)
        selects.append(
            f"SELECT '{name}', '*', 'repeated_row', CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM "
            f"(SELECT count(*) AS n FROM {name} GROUP BY {cols})"
        )
    return ("SELECT * FROM (\n" + "\nUNION ALL\n".join(selects) + "\n) WHERE n_bad > 0")


BUILD_WAREHOUSE_SQL = _build_warehouse_sql()
RAW_INPUT_VALIDATION_SQL = _raw_input_validation_sql()
