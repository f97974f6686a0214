"""Ranked search, column-block clustering and byte-pair encoding against brute-force versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import queries, rank_merge, ranked_search, sharded_kmeans
from orderlens.llm.queries import tokenizer_file


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plain_ranking(docs, items, count):
    """Scores of all documents for all items, one by one."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    held = [(key, Counter(cut(text))) for key, text in docs if cut(text)]
    total, words = len(held), sum(sum(c.values()) for _, c in held)
    spread = Counter(t for _, c in held for t in c)
    asked = {}
    for key, text in items:
        if key is not None:
            asked.setdefault(key, set()).update(cut(text))
    out = set()
    for item, own in asked.items():
        scores = []
        for key, c in held:
            m = 50 + 50 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score:
                scores.append((-score, key is None, key))
        out |= {(item, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scores)[:count])}
    return out


@pytest.mark.parametrize("columns", [8192, 7])
def test_ranking_equals_brute_force(spark, monkeypatch, columns):
    """Made-up texts with ties, repeated rows, missing ids, other scripts and blank texts."""
    monkeypatch.setattr(ranked_search, "COLUMNS", columns)
    draw = random.Random(3)
    words = ["ab", "Ab", "straße", "x1", "здесь", "日本", "É", "é", "zz", "the"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40), weights=range(1, 11)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " .,\n"), (3, docs[3][1]), (None, docs[5][1]), (203, "ab," * 5000), (204, "it's x1-ab")]
    items = [(1, "AB здесь"), (2, "the the É?"), (3, None), (4, "unknown"), (5, "the"), (5, "x1"), (None, "ab"), (6, " ".join(words))]
    table = spark.createDataFrame([(key, text, "a", 1, 2) for key, text in docs], "doc_id long, text string, query string, id long, score long")
    found = ranked_search.rank_documents(table.repartition(3), spark.createDataFrame(items, "item_id long, text string"), count=9)
    assert sorted(found.collect(), key=str) == sorted(plain_ranking(docs, items, 9), key=str)


def test_grid_tree_finds_the_best_columns():
    draw = np.random.default_rng(0)
    for _ in range(60):
        height, width = draw.integers(1, 60), draw.integers(1, 700)
        cells = draw.choice(height * width, draw.integers(1, height * width + 1), replace=False)
        grid = np.zeros((height + 40, width), np.int64)
        grid[cells // width, cells % width] = values = draw.integers(1, 50, len(cells))
        tree = ranked_search.GridTree(cells // width, cells % width, values)
        rows = np.sort(draw.choice(height + 40, draw.integers(1, height + 1), replace=False))
        weights, count = draw.integers(1, 9, len(rows)), int(draw.integers(1, 60))
        sums = weights @ grid[rows]
        columns, found = tree.best(rows, weights, count, 1)
        least = max(1, np.sort(sums)[-count]) if count <= width else 1
        assert sorted(columns) == np.flatnonzero(sums >= least).tolist() and (sums[columns] == found).all()


def plain_clusters(rows, clusters, rounds, width, scale):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centres, points = np.array([v for _, v in first], object), np.array([v for _, v in kept], object)
    for turn in range(rounds + 1):
        far = np.array([((points - c) ** 2).sum(axis=1) for c in centres]).T
        own = far.astype(np.int64).argmin(axis=1)
        for c in range(len(centres)) if turn < rounds else ():
            if (own == c).any():
                centres[c] = points[own == c].sum(axis=0) // (own == c).sum()
    near = [int(far[i, c]) for i, c in enumerate(own)]
    sums = [sum(d for d, x in zip(near, own, strict=True) if x == c) for c in range(len(centres))]
    return [(i, int(c), d, sums[c], sum(near), centres[c].tolist()) for (i, _), c, d in zip(kept, own, near, strict=True)]


@pytest.mark.parametrize("size", [0.1, 3000.0])
def test_clusters_equal_plain_ones(spark, size):
    """Made-up vectors, among them repeated, missing, broken and very long ones, and clusters that stay empty."""
    draw = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate((draw.normal(size=(500, 10)) * size).astype(np.float32))]
    rows += [rows[0], rows[0], (None, rows[1][1]), (600, None), (601, []), (602, [1.0]), (603, [None] * 10), (604, [math.inf] * 10), (605, [math.nan] + [0.0] * 9)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster int, vector string").repartition(3)
    for width in (4, 10):
        found = sharded_kmeans.cluster_vectors(table, clusters=12, rounds=4, width=10, scale=256, block_width=width).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_clusters(rows, 12, 4, 10, 256)))
    few = sharded_kmeans.cluster_vectors(table.where("vec_id in (5, 6, 602)"), clusters=12, rounds=2, width=10, scale=256)
    assert sorted(r.distance for r in few.collect()) == [0, 0]
    assert sharded_kmeans.cluster_vectors(table.limit(0), clusters=12, rounds=2, width=10, scale=256).count() == 0


def test_merged_ids_are_those_of_the_library(spark):
    """Made-up texts of many scripts, special tokens written out, and words too long to scan."""
    draw = random.Random(1)
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    parts = ["abc def 'll 's", "здесь текст", "日本語テキスト", "😀👩‍👧 é̈", "  \n\t　\xa0\x85", "0123٣½", "İſΣς", "\x00\x01", "E=mc²"]
    texts = ["".join(draw.choice(draw.choice(parts)) for _ in range(draw.randint(0, 80))) + draw.choice(["", "<|endoftext|> x"]) for _ in range(800)]
    texts += ["a" * 50_000, "".join(draw.choices("abcdefgh", k=60_000)), "", None]
    table = spark.createDataFrame([(i, t, "x", b"y") for i, t in enumerate(texts)], "doc_id long, text string, id string, ids binary")
    encoded = rank_merge.encode_texts(table, file)
    for row in encoded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
    assert all(row.text == (texts[row.doc_id] or "") for row in rank_merge.decode_ids(encoded, file).collect())
    merger = rank_merge.merger(file)
    for _ in range(300):
        ids = [draw.randrange(50_300) for _ in range(12)]
        assert merger.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_queries_on_whole_tables(spark, name):
    read = lambda table: spark.read.parquet(f"{folder(name)}/{table}.parquet")
    docs, items = ([tuple(r) for r in read(t).select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(queries.benchmark_search(spark, folder(name)).collect(), key=str) == sorted(plain_ranking(docs, items, 50), key=str)

    want = plain_clusters([tuple(r) for r in read("embeddings").select("vec_id", "embedding").collect()], 40, 5, 64, 256)
    want = [(*row[:5], hashlib.sha256(",".join(map(str, row[5])).encode()).hexdigest()) for row in want]
    assert sorted(queries.embedding_clusters(spark, folder(name)).collect(), key=str) == sorted(want, key=str)

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = []
    for key, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        want.append((key, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(back.encode()).hexdigest()))
    assert sorted(queries.encoded_and_decoded_documents(spark, folder(name)).collect(), key=str) == sorted(want, key=str)


def test_searches_and_encodings_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(none, items).count() == 0
    assert ranked_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    file = tokenizer_file("byte_bpe_50k.json")
    assert rank_merge.decode_ids(rank_merge.encode_texts(none, file), file).where(F.col("text") != "").count() == 0


def test_rounds_run_as_many_jobs_on_any_number_of_partitions(spark):
    table = spark.createDataFrame([(i, [float(i % 7), float(i % 11)]) for i in range(300)], "vec_id long, embedding array<double>")
    settings = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    jobs = []
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (4, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.sparkContext.setJobGroup(f"clusters-{partitions}", "clusters")
            sharded_kmeans.cluster_vectors(table, clusters=5, rounds=2, width=2, scale=4, block_width=1)
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"clusters-{partitions}")))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in settings.items():
            spark.conf.set(name, value)
    assert 0 < jobs[1] <= jobs[0] + 2
