"""Lead-to-deal conversion over the marketing funnel fact table.

Only two stages are recorded (a lead, and a won deal), so conversion is one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import month_start
from orderlens.operators.warehouse import FACT_MARKETING_FUNNEL_SQL


def _days_to_win():
    return F.datediff(F.col("won_date"), F.col("first_contact_date"))


def lead_conversion(funnel: DataFrame, by: str = "origin") -> DataFrame:
    """Per value of ``by`` (NULL its own row): leads, wins, win rate, mean days to win."""
    n = F.count(F.lit(1))
    return funnel.groupBy(by).agg(
        n.cast("long").alias("leads"),
        F.count("won_date").cast("long").alias("wins"),
        (F.count("won_date") / n).cast("double").alias("win_rate"),
        F.avg(_days_to_win()).cast("double").alias("mean_days_to_win"),
    )


def lead_conversion_by_month(funnel: DataFrame) -> DataFrame:
    """Per month of first contact: leads, wins, win rate and the median days to win.

    The median is exact; its state is a count per distinct day value, which the span
    of the data bounds.
    """
    n = F.count(F.lit(1))
    return funnel.groupBy(month_start("first_contact_date").alias("contact_month")).agg(
        n.cast("long").alias("leads"),
        F.count("won_date").cast("long").alias("wins"),
        (F.count("won_date") / n).cast("double").alias("win_rate"),
        F.median(_days_to_win()).cast("double").alias("median_days_to_win"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL over the raw tables, for checking with DuckDB.

LEAD_CONVERSION_SQL = f"""
WITH f AS ({FACT_MARKETING_FUNNEL_SQL})
SELECT origin, count(*) AS leads, count(won_date) AS wins, count(won_date) / count(*) AS win_rate,
  avg(date_diff('day', first_contact_date, won_date)) AS mean_days_to_win
FROM f GROUP BY 1
"""

LEAD_CONVERSION_BY_MONTH_SQL = f"""
WITH f AS ({FACT_MARKETING_FUNNEL_SQL})
SELECT CAST(date_trunc('month', first_contact_date) AS DATE) AS contact_month, count(*) AS leads,
  count(won_date) AS wins, count(won_date) / count(*) AS win_rate,
  median(date_diff('day', first_contact_date, won_date)) AS median_days_to_win
FROM f GROUP BY 1
"""
