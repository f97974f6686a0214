"""Column expressions shared by the operators.

Everything here builds a ``Column`` and stays inside the JVM, so the expressions
take part in whole-stage code generation and in predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text values that exports use for "missing"; they are read as SQL NULL.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>")

# The only accepted time and date text forms; unlike $, \z allows no final line break.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# A message is written when it holds a character that is not a Unicode space separator.
WRITTEN_TEXT_PATTERN = r"[^\p{Zs}]"
# Tokens are maximal runs of Unicode letters.
TOKEN_PATTERN = r"\p{L}+"

# Money is summed exactly as two-decimal values.
MONEY = "decimal(20,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


MISSING_TOKENS_SQL = "(" + ", ".join(_quote(t) for t in MISSING_TOKENS) + ")"


def null_missing_sql(name: str) -> str:
    """SQL text of ``null_missing`` for column ``name``."""
    c = f"`{name}`"
    return f"CASE WHEN {c} IN {MISSING_TOKENS_SQL} THEN CAST(NULL AS STRING) ELSE {c} END"


def null_missing(c: str | Column) -> Column:
    """NULL for a whole-value missing token, the text itself otherwise."""
    if isinstance(c, str):
        return F.expr(null_missing_sql(c))
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_time(c: str | Column) -> Column:
    """`YYYY-MM-DD HH:MM:SS` naming a real calendar time, as ``timestamp_ntz``; else NULL."""
    if isinstance(c, str):
        n = f"`{c}`"
        return F.expr(
            f"CASE WHEN {n} RLIKE {_quote(TIME_PATTERN)} THEN try_cast({n} AS TIMESTAMP_NTZ) END"
        )
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """`YYYY-MM-DD` naming a real calendar date, as ``date``; else NULL."""
    c = col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def is_bad_time(c: str | Column) -> Column:
    """True for a non-null time text that does not parse (missing tokens excluded)."""
    c = col(c)
    return c.isNotNull() & ~c.isin(*MISSING_TOKENS) & parse_time(c).isNull()


def is_bad_date(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~c.isin(*MISSING_TOKENS) & parse_date(c).isNull()


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even, unscale: 0.25 -> 0.2 and 10.65 -> 10.6 at one place."""
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def rating_label(score: str | Column) -> Column:
    """4 or more positive, 3 neutral, anything else (NULL included) negative."""
    s = col(score)
    return (
        F.when(s >= 4, F.lit("positive"))
        .when(s == 3, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )


def is_written(message: str | Column) -> Column:
    m = col(message)
    return m.isNotNull() & m.rlike(WRITTEN_TEXT_PATTERN)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date; no time zone is involved."""
    return F.trunc(col(ts).cast("date"), "month")


def month_offset(start_month: str | Column, month: str | Column) -> Column:
    a, b = col(start_month), col(month)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("long")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from start to end (23:00 to 01:00 next day is 1)."""
    return F.datediff(col(end).cast("date"), col(start).cast("date"))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Complete 24-hour periods from start to end (23:00 to 01:00 next day is 0)."""
    seconds = elapsed_seconds(start, end)
    return F.floor(seconds / F.lit(86400)).cast("long")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", col(start), col(end))


def money_sum(c: str | Column) -> Column:
    """Exact sum of two-decimal amounts; NULL when every input is NULL."""
    return F.sum(col(c).cast(MONEY))


def tokens(message: str | Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased, in text order."""
    found = F.regexp_extract_all(col(message), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def clamp(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))
