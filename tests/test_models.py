"""Fitted parts: k-means laws, topics, term counting and the trained classifier."""

import numpy as np
import pandas as pd
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from orderlens import entrypoints as E
from orderlens.functions import sparse_kmeans
from orderlens.functions.kmeans import fit_kmeans
from orderlens.functions.expressions import tokens
from orderlens.operators import segments as sg
from orderlens.operators import topics as tp


def _lloyd_best_of(x, k, starts, seed):
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(starts):
        c = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d = np.min(((x[:, None, :] - np.array(c)[None]) ** 2).sum(-1), 1)
            c.append(x[rng.choice(len(x), p=d / d.sum())])
        c = np.array(c)
        for _ in range(500):
            a = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            nc = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(k)])
            if np.array_equal(nc, c):
                break
            c = nc
        best = min(best, ((x - c[a]) ** 2).sum())
    return best


def _check_laws(points: pd.DataFrame, feats, seg_col="segment", k=4):
    x = points[list(feats)].to_numpy()
    seg = points[seg_col].to_numpy()
    means = np.array([x[seg == j].mean(0) for j in range(k)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    nearest = d.argmin(1)
    # Every point is nearest its own mean (ties to the lower number).
    assert np.all((nearest == seg) | np.isclose(d[np.arange(len(x)), seg], d.min(1)))
    # Segments are numbered by ascending mean.
    order = sorted(range(k), key=lambda j: tuple(means[j]))
    assert order == list(range(k))
    return ((x - means[seg]) ** 2).sum()


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(7)
    centers = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0], [0, 0, 10]], dtype=float)
    rows = []
    for j, c in enumerate(centers):
        for i in range(60):
            p = c + rng.normal(scale=0.5, size=3)
            rows.append((f"{j}-{i}", *map(float, p), j))
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, truth int")
    fit = fit_kmeans(df, "k", ("a", "b", "c"), k=4, seed=42, n_init=10)
    got = sorted(tuple(round(v) for v in c) for c in fit.centers)
    assert got == sorted(tuple(int(v) for v in c) for c in centers)


def test_segments_follow_the_laws_on_real_features(spark, sf001):
    scaled = sg.rfm_scaled(E.Sources(spark, sf001).rfm)
    out, fit = sg.rfm_segments(scaled, "customer_id")
    pdf = out.join(scaled.select("customer_id", *sg.Z_FEATURES), "customer_id").toPandas()
    assert len(pdf) == scaled.count() and pdf["segment"].nunique() == 4
    cost = _check_laws(pdf, sg.Z_FEATURES)
    best = _lloyd_best_of(pdf[list(sg.Z_FEATURES)].to_numpy(), 4, 10, 42)
    assert cost <= best * 1.02


def test_topics_gate_and_rules(spark):
    # Review texts made up for the test.
    def scored(n):
        rows = []
        for i in range(n):
            text = ["entrega atrasada demais", "produto quebrado veio", "!!!"][i % 3]
            rows.append((f"o{i:04d}", text, "negative"))
        return spark.createDataFrame(rows, "order_id string, review_comment_message string, model_sentiment string")

    assert tp.negative_review_topics(scored(50), k=2).count() == 0
    out = tp.negative_review_topics(scored(51), k=2).toPandas()
    assert len(out) == 51
    texts = scored(51).toPandas().merge(out, on="order_id")
    assert set(texts.loc[texts.review_comment_message == "!!!", "topic"]) == {-1}
    for t in ("entrega atrasada demais", "produto quebrado veio"):
        assert texts.loc[texts.review_comment_message == t, "topic"].nunique() == 1
    again = tp.negative_review_topics(scored(51), k=2).toPandas()
    assert out.sort_values("order_id").equals(again.sort_values("order_id"))
    sizes = out[out.topic >= 0].groupby("topic").size()
    assert list(sizes.index) == list(range(len(sizes))) and sizes.is_monotonic_decreasing


def test_topic_terms_match_brute_force(spark, sf001):
    s = E.Sources(spark, sf001)
    assigned = s.topics
    summary = tp.topic_summary(assigned, s.written).toPandas()
    msgs = assigned.join(s.written, "order_id").select(
        "topic", tokens("review_comment_message").alias("t")).toPandas()
    occ = msgs.explode("t").dropna()
    tf = occ.groupby(["topic", "t"]).size()
    f = occ.groupby("t").size()
    a = len(occ) / assigned.select("topic").distinct().count()
    for _, row in summary.iterrows():
        if row.topic not in tf.index.get_level_values(0):
            assert list(row.terms) == []
            continue
        w = tf.loc[row.topic] * np.log(1 + a / f.loc[tf.loc[row.topic].index])
        ranked = sorted(w.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert list(row.terms) == [t for t, _ in ranked]
        assert row["name"] == f"{row.topic}_" + "_".join(list(row.terms)[:4])
    assert summary.n_reviews.sum() == assigned.count()


def test_frequent_terms_bounds(spark, sf001):
    neg = tp.negative_reviews(E.Sources(spark, sf001).scored)
    got = tp.frequent_terms(neg.repartition(5)).toPandas().set_index("term")
    occ = neg.select(F.explode(tokens("review_comment_message")).alias("t")).toPandas()
    exact = occ.t.value_counts()
    n = exact.sum()
    for term, c in exact.items():
        if c >= 0.005 * n:
            assert term in got.index
        if c < 0.0025 * n:
            assert term not in got.index
    for term, row in got.iterrows():
        assert abs(row.count_approx - exact[term]) <= 0.001 * n


def test_classifier_agrees_on_held_out(spark, sf001):
    pred = E.review_star_classifier(spark, sf001)
    truth = E.written_reviews(spark, sf001).select("order_id", "rating_sentiment")
    j = pred.join(truth, "order_id").toPandas()
    assert len(j) >= 100
    assert (j.predicted_sentiment == j.rating_sentiment).mean() >= 0.8
    assert (j.predicted_stars == j.review_score).mean() >= 0.6
    assert j.order_id.str[-1].isin(["0", "1"]).all()


def test_batch_model_scorer_runs_a_callers_model(spark):
    from orderlens.operators import sentiment as st

    def make_predict():
        # A stand-in model: five stars for texts with "bom", one star otherwise.
        import numpy as np

        def predict(texts):
            stars = np.array([5 if "bom" in t else 1 for t in texts])
            return stars, np.full(len(texts), 0.9)

        return predict

    reviews = spark.createDataFrame(
        [(f"o{i}", "muito bom" if i % 2 else "ruim") for i in range(130)],
        "order_id string, review_comment_message string")
    out = st.batch_model_scores(reviews, make_predict).toPandas()
    assert len(out) == 130
    assert set(out.loc[out.review_comment_message == "muito bom", "model_sentiment"]) == {"positive"}
    assert set(out.loc[out.review_comment_message == "ruim", "model_stars"]) == {1}
    assert (out.model_confidence == 0.9).all()


def test_segment_repeat_rates_cover_segmented_persons(spark, sf001):
    out = E.segment_repeat_rates(spark, sf001).toPandas()
    persons = E.Sources(spark, sf001).first_orders.count()
    assert out.persons.sum() == persons
    assert set(out.segment) <= {0, 1, 2, 3}
    assert ((out.repeaters <= out.persons) & (out.repeat_rate == out.repeaters / out.persons)).all()


def test_top_themes_follow_the_summary(spark, sf001):
    s = E.Sources(spark, sf001)
    summary = tp.topic_summary(s.topics, s.written).toPandas()
    top = tp.top_complaint_themes(tp.topic_summary(s.topics, s.written)).toPandas()
    want = summary[summary.topic != -1].sort_values(["n_reviews", "topic"], ascending=[False, True]).head(10)
    assert top["rank"].tolist() == list(range(1, len(want) + 1))
    assert top.topic.tolist() == want.topic.tolist()
    assert top.name.tolist() == want.name.tolist()


def test_empty_inputs_give_empty_results(spark):
    empty = spark.createDataFrame([], "customer_id string, recency_days long, frequency long, monetary double")
    out, fit = sg.rfm_segments(sg.rfm_scaled(empty), "customer_id")
    assert out.count() == 0 and fit.centers == []
    # Made-up reviews without any letters.
    rows = [(f"o{i:03d}", "!!! 123", "negative") for i in range(60)]
    scored = spark.createDataFrame(rows, "order_id string, review_comment_message string, model_sentiment string")
    topics = tp.negative_review_topics(scored, k=3).toPandas()
    assert len(topics) == 60 and set(topics.topic) == {-1}


def test_sparse_kmeans_sends_only_changes(spark, monkeypatch):
    draw = np.random.default_rng(4)
    x = np.where(draw.random((400, 30)) < 0.2, draw.random((400, 30)), 0)
    rows = [(i, Vectors.sparse(1 << 16, np.nonzero(v)[0], v[v > 0])) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, ["id", "features"]).repartition(3)
    start = np.zeros((5, 1 << 16))
    start[:, :30] = x[:5]
    sent, changes = [], sparse_kmeans._changes
    monkeypatch.setattr(sparse_kmeans, "_changes", lambda *args: sent.append(changes(*args)) or sent[-1])
    centers = sparse_kmeans.fit_centers(vectors, "features", start)
    found = {r.id: r.cluster for r in sparse_kmeans.with_cluster(vectors, "id", "features", centers).collect()}

    want = x[:5]
    for _ in range(len(sent)):
        own = ((x[:, None] - want) ** 2).sum(-1).argmin(1)
        want = np.array([x[own == j].mean(0) for j in range(5)])
    assert np.allclose(centers[:, :30], want, atol=1e-8) and [found[i] for i in range(400)] == own.tolist()
    counts = [df.count() for df in sent]
    assert len(counts) > 4 and max(counts) <= 5 * 31 and counts[-1] == 0
