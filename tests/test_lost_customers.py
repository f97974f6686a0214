"""Themes, phrases, effects and customers by period against brute-force versions and planted cases."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import entrypoints
from orderlens.functions.expressions import tokens
from orderlens.operators import lost_customers as lc
from orderlens.operators import periods
from orderlens.operators.themes import complaint_themes
from tests.compare import normalise


def plain_themes(reviews, least=0.7, min_reviews=10, min_share=0.005):
    sets = {k: frozenset(w) for k, w in reviews.items()}
    share = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    alike = defaultdict(dict)
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and share(a, b) >= least:
            alike[a][b] = alike[b][a] = share(a, b)
    central = {k for k in sets if sets[k] and len(alike[k]) + 1 >= max(min_reviews, min_share * len(sets))}
    group = {}
    for start in sorted(central):
        todo = [start] if start not in group else []
        while todo:
            k = todo.pop()
            if k not in group:
                group[k] = start
                todo += [n for n in alike[k] if n in central]
    for k in set(sets) - central:
        near = [(-s, n) for n, s in alike[k].items() if n in central]
        if near:
            group[k] = group[min(near)[1]]
    sizes = Counter(group.values())
    order = sorted(sizes, key=lambda g: (-sizes[g], min(k for k, v in group.items() if v == g)))
    return {k: order.index(group[k]) if k in group else -1 for k in sets}


def test_planted_themes_are_found(spark):
    """Made-up complaints: three themes with variations, copies, and reviews that fit none."""
    draw = random.Random(2)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnop", k=n))
    themes, texts = [[letters(6) for _ in range(12)] for _ in range(3)], []
    for theme, size in zip(themes, (60, 25, 14), strict=True):
        for _ in range(size):
            words = draw.sample(theme, draw.randint(9, 12)) + [letters(5) for _ in range(draw.randint(0, 2))]
            draw.shuffle(words)
            texts.append(" ".join(words).upper() + " " + words[0])
    texts += [" ".join(letters(4) for _ in range(8)) for _ in range(40)] + ["bad"] * 12 + ["bad thing"] * 5 + ["!!"]
    rows = [(f"o{i:04}", t, "negative") for i, t in enumerate(texts)] + [("x", "bad", "positive")]
    scored = spark.createDataFrame(rows, "order_id string, review_comment_message string, model_sentiment string")
    want = plain_themes({k: t.lower().split() if t != "!!" else [] for k, t, s in rows if s == "negative"})
    got = dict(map(tuple, complaint_themes(scored).collect()))
    assert got == want and 3 <= len(set(want.values())) - 1 <= 5
    assert complaint_themes(scored.limit(50)).count() == 0


def test_themes_of_the_reviews(spark, sf001):
    scored = entrypoints.lexicon_sentiment(spark, sf001).where("model_sentiment = 'negative'")
    words = {r.order_id: r.t for r in scored.select("order_id", tokens("review_comment_message").alias("t")).collect()}
    assert dict(map(tuple, entrypoints.complaint_themes(spark, sf001).collect())) == (plain_themes(words) if len(words) > 50 else {})


def plain_phrases(rows, least):
    users = defaultdict(set)
    for i, (_, words) in enumerate(rows):
        for a, b in itertools.combinations(range(len(words) + 1), 2):
            users[tuple(words[a:b])].add(i)
    users = {p: u for p, u in users.items() if len(u) >= least}
    inside = {q[a:b] for q, u in users.items() for a, b in ((0, -1), (1, len(q))) if users.get(q[a:b]) == u}
    return {(" ".join(p), len(u), sum(rows[i][0] for i in u)) for p, u in users.items() if p not in inside}


def test_the_planted_phrase_comes_first(spark):
    """Made-up reviews: those who write 'never again at all' do not come back."""
    draw = random.Random(5)
    rows = []
    for i in range(400):
        words = draw.choices(["good", "fast", "late", "box", "again", "never", "shop"], k=draw.randint(1, 9))
        lost = i % 10 == 0
        at = draw.randint(0, len(words))
        rows.append((not lost and draw.random() < 0.6, words[:at] + ["never", "again", "at", "all"] * lost + words[at:]))
    persons = spark.createDataFrame([(f"p{i}", f"o{i}", r) for i, (r, _) in enumerate(rows)], "customer_unique_id string, first_order_id string, repeated boolean")
    written = spark.createDataFrame([(f"o{i}", ", ".join(w).title()) for i, (_, w) in enumerate(rows)], "order_id string, review_comment_message string")
    got = lc.lost_customer_phrases(persons, written).orderBy("rank").collect()
    assert {(r.phrase, r.persons, r.repeaters) for r in got} == plain_phrases(rows, 10)
    assert got[0].phrase == "never again at all" and [r.rank for r in got] == list(range(1, len(got) + 1))
    total, back = len(rows), sum(r for r, _ in rows)
    for r in got:
        if r.persons < total:
            p, other = back / total, (back - r.repeaters) / (total - r.persons)
            z = (r.repeaters / r.persons - other) / math.sqrt(p * (1 - p) * (1 / r.persons + 1 / (total - r.persons)))
            assert r.z == pytest.approx(z) and r.other_rate == pytest.approx(other)
    assert lc.lost_customer_phrases(persons.limit(0), written).count() == 0


def test_effects_cover_the_planted_ratio(spark):
    """Made-up persons: late ones come back half as often, in two states with different habits."""
    draw = np.random.default_rng(3)
    n = 6000
    south, late = draw.random(n) < 0.4, draw.random(n)
    late = late < np.where(south, 0.6, 0.2)
    back = draw.random(n) < np.where(south, 0.4, 0.1) * np.where(late, 0.5, 1.0)
    number = spark.createDataFrame([(i, bool(s), bool(x), bool(b)) for i, (s, x, b) in enumerate(zip(south, late, back, strict=True))], "i int, south boolean, late boolean, repeated boolean")
    key, day = F.col("i").cast("string"), lambda d: F.lit(d).cast("timestamp_ntz")
    persons = number.select(key.alias("customer_unique_id"), key.alias("first_order_id"), day("2022-03-05").alias("first_ts"), "repeated")
    fact = number.select(key.alias("order_id"), key.alias("customer_id"), day("2022-03-09").alias("order_estimated_delivery_date"),
                         F.when(F.col("late"), day("2022-03-12")).otherwise(day("2022-03-08")).alias("order_delivered_customer_date"), F.lit(5).alias("review_score"))
    customers = number.select(key.alias("customer_id"), F.when(F.col("south"), "S").alias("customer_state"))
    scored = spark.createDataFrame([], "order_id string, model_sentiment string")
    runs = [lc.driver_effects(persons.repartition(p), fact, scored, customers).collect() for p in (1, 5)]
    assert runs[0] == runs[1]
    rows = {r.driver: r for r in runs[0]}
    assert set(rows) == set(lc.DRIVERS) and rows["rating"].adjusted_ratio is None and rows["rating"].ratio_low is None
    found = rows["delivery"]
    assert found.ratio_low < 0.5 < found.ratio_high and found.ratio_low < found.adjusted_ratio < found.ratio_high < found.rate_ratio
    up, down = 0.0, 0.0
    for s in (south, ~south):
        up += (back & late & s).sum() * (~late & s).sum() / s.sum()
        down += (back & ~late & s).sum() * (late & s).sum() / s.sum()
    assert found.adjusted_ratio == pytest.approx(up / down)


def test_summaries_merge_in_any_portions(spark, sf001):
    s = entrypoints.Sources(spark, sf001)
    whole = periods.month_summaries(s.fact, s.customers, kept=64)
    parts = [s.fact.where(F.pmod(F.xxhash64("order_id"), F.lit(3)) == i) for i in range(3)]
    merged = periods.month_summaries(parts[0], s.customers, kept=64)
    for part in parts[1:]:
        merged = periods.add_summaries(merged, periods.month_summaries(part, s.customers, kept=64), kept=64)
    rows = lambda df: normalise(map(tuple, df.select("month", "orders", "hashes").collect()))
    assert rows(merged) == rows(whole)


def test_estimates_of_many_persons(spark):
    """Made-up orders of 60,000 persons, half of whom buy in both months."""
    orders = spark.range(60_000).select(F.col("id").cast("string").alias("customer_id"), F.explode(F.sequence(F.lit(1), 1 + F.col("id") % 2)).alias("m"))
    fact = orders.select("customer_id", F.make_timestamp_ntz(F.lit(2022), F.col("m"), F.lit(3), F.lit(0), F.lit(0), F.lit(0)).alias("order_purchase_timestamp"))
    customers = orders.select("customer_id", F.col("customer_id").alias("customer_unique_id")).distinct()
    got = periods.persons_by_period(periods.month_summaries(fact, customers)).orderBy("first_month", "last_month").collect()
    for row, orders_, persons in zip(got, (60_000, 90_000, 30_000), (60_000, 60_000, 30_000), strict=True):
        assert row.orders == orders_ and abs(row.persons_approx - persons) < 0.03 * persons
