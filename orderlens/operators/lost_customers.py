"""What goes with customers who do not come back: phrases in first reviews, and effects of faults with their certainty."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import month_start, tokens
from orderlens.operators.repeat import exposures
from orderlens.plans.storage import materialize

#: Draws of persons from which intervals are read.
DRAWS = 10_000
DRIVERS = ("delivery", "rating", "text", "any")


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """(phrase, persons, repeaters) for every run of words that at least ``least`` persons use.

    texts: one row per person with ``words`` and ``repeated``. A run can only be frequent if both
    runs that are one word shorter are, so each pass looks only where two of these follow each
    other. There is a pass for every word of the longest frequent phrase. Runs that a longer
    frequent one contains for all the same persons are left out.
    """
    found, shorter, length = None, None, 1
    at = materialize(texts.select("customer_unique_id", "repeated", "words", F.sequence(F.lit(1), F.size("words")).alias("at")).where(F.size("words") > 0))
    while True:
        run = F.array_join(F.slice("words", F.col("place"), F.lit(length)), " ")
        places = at.select("customer_unique_id", "repeated", F.explode("at").alias("place"), "words").select(
            "customer_unique_id", "repeated", "place", run.alias("phrase")
        )
        once = places.select("customer_unique_id", "repeated", "phrase").distinct()
        frequent = once.groupBy("phrase").agg(F.count(F.lit(1)).alias("persons"), F.count_if("repeated").alias("repeaters"))
        frequent = materialize(frequent.where(F.col("persons") >= least))
        if shorter is not None:
            words = F.split("phrase", " ")
            inner = frequent.select("persons", F.explode(F.array(*(F.array_join(F.slice(words, i, length - 1), " ") for i in (1, 2)))).alias("phrase"))
            whole = shorter.join(inner.distinct(), ["phrase", "persons"], "left_anti").select("phrase", "persons", "repeaters")
            found = whole if found is None else found.union(whole)
        if frequent.isEmpty():
            return found if found is not None else frequent
        kept = places.join(frequent, "phrase").groupBy("customer_unique_id").agg(F.collect_set("place").alias("kept"))
        followed = F.filter("kept", lambda i: F.array_contains("kept", i + 1))
        at = materialize(at.join(kept, "customer_unique_id").select("customer_unique_id", "repeated", "words", followed.alias("at")).where(F.size("at") > 0))
        shorter, length = frequent, length + 1


def lost_customer_phrases(persons: DataFrame, written: DataFrame, min_persons: int = 10, min_share: float = 0.005) -> DataFrame:
    """Phrases of first reviews by how rarely their writers come back, the worst first.

    ``z`` compares the repeat rate of those who use the phrase with that of all others.
    """
    texts = written.select(F.col("order_id").alias("first_order_id"), tokens("review_comment_message").alias("words"))
    texts = materialize(persons.join(texts, "first_order_id").select("customer_unique_id", "repeated", "words"))
    total, repeaters = texts.agg(F.count(F.lit(1)), F.count_if("repeated")).first()
    phrases = frequent_phrases(texts, max(min_persons, int(np.ceil(min_share * total - 1e-9))))
    others, p = F.lit(total) - F.col("persons"), repeaters / total if total else 0.0
    rate, other = F.col("repeaters") / F.col("persons"), F.try_divide((F.lit(repeaters) - F.col("repeaters")).cast("double"), others.cast("double"))
    spread = F.sqrt(F.lit(p * (1 - p)) * (1 / F.col("persons") + F.try_divide(F.lit(1.0), others.cast("double"))))
    out = phrases.select("phrase", "persons", "repeaters", rate.alias("repeat_rate"), other.alias("other_rate"), F.try_divide(rate - other, spread).alias("z"))
    order = Window.orderBy(F.asc_nulls_last("z"), "phrase")  # phrases used by a least share of persons: few
    return out.select(F.row_number().over(order).alias("rank"), "*")


def driver_effects(persons: DataFrame, fact: DataFrame, scored: DataFrame, customers: DataFrame, draws: int = DRAWS, seed: int = 7) -> DataFrame:
    """Rate ratios of the faults of a first order, adjusted for month and state, with 95% intervals.

    Persons of one month and state are compared with each other. The intervals come from drawing
    as many persons as there are, with replacement. Only how many of each kind are drawn matters,
    so the draws are made from the counts per month, state, exposure and return: four for each
    month and state, however many persons there are.
    """
    place = fact.select(F.col("order_id").alias("first_order_id"), "customer_id").join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    rows = exposures(persons, fact, scored).join(place, "first_order_id", "left")
    cells = rows.groupBy(month_start("first_ts").alias("month"), "customer_state", "repeated", *DRIVERS).agg(F.count(F.lit(1)).alias("n"))
    table = cells.toPandas()
    group = table.groupby(["month", "customer_state"], dropna=False, sort=True).ngroup().to_numpy() if len(table) else np.zeros(0, int)
    out = []
    for number, driver in enumerate(DRIVERS):
        kind = 2 * table[driver].to_numpy(bool) + table["repeated"].to_numpy(bool)
        counts = np.zeros((group.max(initial=-1) + 1, 4))
        np.add.at(counts, (group, kind), table["n"].to_numpy())
        exposed, other = counts[:, 2:].sum(), counts[:, :2].sum()
        rate = counts[:, 3].sum() / exposed if exposed else None
        base = counts[:, 1].sum() / other if other else None
        adjusted = adjusted_ratio(counts[None])[0] if len(counts) else np.nan
        low = high = None
        if np.isfinite(adjusted):
            draw, n = np.random.default_rng([seed, number]), int(counts.sum())
            shares = (counts / n).ravel()
            drawn = [adjusted_ratio(draw.multinomial(n, shares, size=100).reshape(100, -1, 4)) for _ in range(draws // 100)]
            drawn = np.concatenate(drawn)
            low, high = (float(v) if np.isfinite(v) else None for v in np.quantile(np.where(np.isnan(drawn), np.inf, drawn), (0.025, 0.975), method="inverted_cdf"))
        ratio = float(rate / base) if rate is not None and base else None
        out.append((driver, ratio, float(adjusted) if np.isfinite(adjusted) else None, low, high))
    return persons.sparkSession.createDataFrame(out, "driver string, rate_ratio double, adjusted_ratio double, ratio_low double, ratio_high double")


def adjusted_ratio(counts: np.ndarray) -> np.ndarray:
    """The ratio for each table of counts (draw, group, kind); kinds: others lost and back, exposed lost and back."""
    n0, n1 = counts[..., :2].sum(axis=-1), counts[..., 2:].sum(axis=-1)
    n = np.maximum(n0 + n1, 1)
    above, below = (counts[..., 3] * n0 / n).sum(axis=-1), (counts[..., 1] * n1 / n).sum(axis=-1)
    return np.divide(above, below, out=np.full(above.shape, np.nan), where=below > 0)
