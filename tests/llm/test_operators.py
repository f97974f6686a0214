"""Corpus operators against brute-force versions, round trips and held-out pages, odd rows included."""

import gzip
import hashlib
import io
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import archives, curriculum, embedding_graph, line_chunks, packing, page_text, quality, queries, simhash, token_counts, token_files
from orderlens.llm.bit_trie import near_pairs
from orderlens.llm.components import connected_components
from orderlens.llm.page_examples import example_pages
from orderlens.llm.page_tree import PageTree
from orderlens.llm.queries import tokenizer_file

#: The later columns clash with names used inside.
DOC = "doc_id long, text string, source string, id long, bits string, _id int, repeats string, key int, Position int"


def docs(spark, texts, sources=None):
    rows = [(i, t, (sources or ["a"] * len(texts))[i], 7, "x", 1, "y", 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def sentence(draw, n):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, null, empty, blank, long, other scripts, special tokens."""
    draw = random.Random(3)
    plain = [sentence(draw, draw.randint(1, 400)) + ".\n" + sentence(draw, 60) + "." for _ in range(60)]
    near = [p.replace(" ", "  ", 1) + " end" for p in plain[:10]]
    odd = [None, "", " \n\t ", "Élan – café’s 12½ <|endoftext|> x", "日本語 text　здесь", sentence(draw, 30_000), "a\n\n\nb", "İstanbul ſ"]
    return plain + near + plain[:5] + odd


def groups(n, links):
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def test_trie_finds_all_near_pairs():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base ^ (np.uint64(1) << draw.integers(0, 64, 40, dtype=np.uint64)) for _ in range(20)]))
    found = set()
    near_pairs(values, None, 4, 64, 4, lambda a, b: found.update(tuple(sorted(p)) for p in zip(a.tolist(), b.tolist(), strict=True)))
    true = {(a, b) for a, b in itertools.combinations(range(len(values)), 2) if int(values[a] ^ values[b]).bit_count() <= 4}
    assert found == true


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_simhash_groups_equal_brute_force(spark, texts):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups(len(texts), links), strict=True))}
    assert {tuple(r) for r in simhash.simhash_groups(docs(spark, texts)).collect()} == want
    kept = simhash.keep_one_per_group(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, _, g in want}) and kept.columns[0] == "doc_id"


def test_token_counts_files_and_packing_hold_the_library_ids(spark, texts):
    table = docs(spark, texts)
    file, file2 = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
    ids = [Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids for t in texts]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table, file).collect()}
    assert got == {i: (len((t or "").encode()), len(x)) for i, (t, x) in enumerate(zip(texts, ids, strict=True))}

    for planes in (4, 32):
        rows = token_files.read_token_files(token_files.write_token_files(table, file, end_id=0, planes=planes)).collect()
        start = 0
        for row, own in zip(sorted(rows, key=lambda r: r.doc_id), ids, strict=True):
            assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == own + [0]
            start += len(own) + 1

    ids = [Tokenizer.from_file(file2).encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    rows = packing.pack_documents(table.coalesce(1), file2, room=256).collect()
    for i, own in enumerate(ids):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == own
    for _, part in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in part:
            assert r.offset == at
            at += len(r.ids) // 4
        assert at <= 256


def test_sequences_follow_the_order_of_the_files(spark, tmp_path):
    """Later files are larger, so that they are read first."""
    draw = random.Random(4)
    texts = [sentence(draw, 2500) for _ in range(15)]
    part = F.when(F.col("doc_id") < 1, 0).when(F.col("doc_id") < 3, 1).when(F.col("doc_id") < 7, 2).otherwise(3)
    for number in range(4):
        path = f"{tmp_path}/{number}"
        docs(spark, texts).where(part == number).coalesce(1).sortWithinPartitions("doc_id").write.parquet(path)
        (file,) = (f for f in os.listdir(path) if f.endswith(".parquet"))
        os.makedirs(f"{tmp_path}/all", exist_ok=True)
        os.link(f"{path}/{file}", f"{tmp_path}/all/part-0000{number}{file[10:]}")
    packed = corpus_pipeline.training_sequences(spark, spark.read.parquet(f"{tmp_path}/all"), "")
    firsts = packed.where("start = 0").orderBy("sequence_id", "offset").collect()
    assert [r.doc_id for r in firsts] == list(range(15))


def test_best_fill_is_the_best(spark):
    draw = random.Random(1)
    for _ in range(200):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(draw.randint(1, 5))}
        pieces = [k for k, n in counts.items() for _ in range(n)]
        best = max(s for n in range(len(pieces) + 1) for c in itertools.combinations(pieces, n) if (s := sum(c)) <= 40)
        used = packing.best_fill(counts, 40)
        assert sum(k * n for k, n in used) == best and all(n <= counts[k] for k, n in used)


def test_quality_counts_and_held_out_labels(spark, texts):
    for text in [t for t in texts if t is None or len(t) < 5000] + ["a b c a b c x", "a b c d\na b c d\n\n"]:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.count_text(text)[:1] + quality.count_text(text)[4:5] == [len(words), len(inside)]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    rows = judged.join(labels, "doc_id").select("kept", "good").collect()
    assert sum(r.kept == bool(r.good) for r in rows) >= 0.95 * len(rows)


def test_repeated_passages_stay_once(spark):
    draw = random.Random(8)
    passage = "\n".join(sentence(draw, 12) for _ in range(8))
    long_line = sentence(draw, 70)
    own = ["\n".join(sentence(draw, 9) for _ in range(4)) for _ in range(5)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}", f"{own[3]}\n{long_line}", f"{long_line}\n{own[4]}", None, "", "x\ny"]
    got = [r.text for r in line_chunks.drop_repeated_chunks(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[2] == texts[2] and got[3] == own[4] and got[4:] == texts[4:]
    assert got[1].startswith(own[2]) and len(got[1]) < len(texts[1]) - len(passage) / 2


def test_passage_in_the_midst_of_a_line_goes(spark):
    draw = random.Random(9)
    speech = lambda n: " ".join(sentence(draw, 8) + "." for _ in range(n))
    passage = speech(30)
    texts = [f"{speech(5)} {sentence(draw, 3)} {passage} {speech(4)}\n{speech(3)}" for _ in range(6)] + ["Yes. No. Thank you.\n" + speech(6) for _ in range(3)]
    got = [r.text for r in line_chunks.drop_repeated_chunks(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[6:] == texts[6:]
    for text, old in zip(got[1:6], texts[1:6], strict=True):  # what shares a chunk with its surroundings stays
        assert sum(s in text for s in passage.split(". ")) <= 12
        before, after = old.split(passage)
        assert text.startswith(before) and text.endswith(after)


def test_passage_of_short_lines_goes(spark):
    """Word lists: what repeats as a long run goes, a short phrase that repeats alone stays."""
    draw = random.Random(10)
    words = lambda n: [sentence(draw, 1) + str(draw.randint(100, 999)) for _ in range(n)]
    passage, phrase = words(60), words(5)
    own = [words(20) for _ in range(8)]
    texts = ["\n".join(own[i] + passage + own[i + 1]) for i in (0, 2, 4)] + ["\n".join(own[i] + phrase + own[i][::-1]) for i in (6, 7)]
    got = [r.text for r in line_chunks.drop_repeated_chunks(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[3:] == texts[3:]
    for text, i in ((got[1], 2), (got[2], 4)):
        left = text.split("\n")
        assert [w for w in left if w not in passage] == own[i] + own[i + 1]
        assert sum(w in passage for w in left) <= 12  # those that share a chunk with the surroundings


def test_lines_join_to_the_text(spark, texts):
    whole = F.array_join(line_chunks.text_lines(F.col("text")), "")
    assert docs(spark, texts).where(~whole.eqNullSafe(F.col("text"))).count() == 0


def test_targets_and_positions_of_the_mix(spark, texts):
    sources = [["a", "b", None, "é"][i % 4] if i % 3 else "a" for i in range(len(texts))]
    plan = curriculum.mix_plan(docs(spark, texts, sources), [(4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0)])
    rows = plan.collect()
    sizes = [len((t or "").encode().split()) for t in texts]
    taken, targets = {}, {}
    for r in rows:
        s = sources[r.doc_id]
        assert r.size == sizes[r.doc_id] and r.taken <= 2 * r.size and r.taken == r.size * len(r.positions)
        taken[s], targets[s] = taken.get(s, 0) + r.taken, r.target
        assert all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))
    assert all(abs(taken[s] - targets[s]) <= max(sizes) for s in taken)
    mixed = curriculum.arrange(docs(spark, texts, sources), plan)
    assert mixed.count() == sum(len(r.positions) for r in rows)


def test_words_taken_are_those_in_the_mix(spark, texts, tmp_path, monkeypatch):
    docs(spark, texts, ["a", "b", None] * (len(texts) // 3) + ["a"] * (len(texts) % 3)).write.parquet(f"{tmp_path}/documents.parquet")
    mixes, arrange = [], curriculum.arrange
    monkeypatch.setattr(curriculum, "arrange", lambda *args: mixes.append(arrange(*args)) or mixes[-1])
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    taken = Counter()
    for row in mixes[0].collect():
        taken[row.doc_id] += row.words
    assert len(rows) == len(texts) and sum(taken.values()) > 0
    assert all(r.taken == taken[r.doc_id] == r.size * len(r.positions) for r in rows)


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    table = np.concatenate([c + draw.normal(size=(draw.integers(1, 40), 16)) * 0.12 for c in centres] + [centres[:5], centres[:5]]).astype(np.float32)
    labels = [int(i % 2) for i in range(len(table))]
    odd = [(None, 0), ([0.0] * 16, 0), ([float("nan")] * 16, 1), ([None] * 16, 1), (centres[0].tolist(), None), ([], 0), (centres[0].tolist()[:9], 0)]
    rows = [(i, v.tolist(), lab) for i, (v, lab) in enumerate(zip(table, labels, strict=True))]
    rows += [(len(table) + i, v, lab) for i, (v, lab) in enumerate(odd)]
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels) & ~np.eye(len(table), dtype=bool)
    root = groups(len(table), zip(*np.nonzero(near), strict=True)) + [len(table) + i for i in range(len(odd))]
    got = sorted(embedding_graph.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect())
    links = near.sum(axis=1).tolist() + [0] * len(odd)
    assert sum(r.n_links for r in got) >= 0.99 * sum(links) and all(r.n_links <= n for r, n in zip(got, links, strict=True))
    assert [r.component_id for r in got] == root and all(r.kept == (r.vec_id == r.component_id) for r in got)


@pytest.mark.parametrize("groups, copies", [(700, 2), (40, 30), (1, 900), (2, 1), (1, 1)])
def test_candidates_are_about_as_close_as_the_nearest(groups, copies):
    """In a large group without a shape of its own the very nearest may be missed, but not by much."""
    rng = np.random.default_rng(3)
    table = np.repeat(rng.normal(size=(groups, 64)), copies, axis=0) + 0.2 * rng.normal(size=(groups * copies, 64))
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    near = embedding_graph.near_candidates(table, 8)
    alike = table @ table.T
    np.fill_diagonal(alike, -2)
    if copies > 1:
        found = alike[np.arange(len(table)), near[:, 0]]
        assert (alike.max(axis=1) - found < 0.01).mean() > 0.99
    assert all(len(set(row[row >= 0])) == (row >= 0).sum() and i not in row for i, row in enumerate(near))


def test_near_vectors_across_clusters(spark, caplog):
    """One label with several clusters: two a vector would miss over a hundredth of the links."""
    draw = np.random.default_rng(6)
    table = np.concatenate([c + draw.normal(size=(12, 64)) * 0.25 for c in draw.normal(size=(700, 64))]).astype(np.float32)
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    links = near.sum(axis=1) - 1
    rows = [(i, v.tolist(), 0) for i, v in enumerate(table)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    with caplog.at_level("INFO", embedding_graph.__name__):
        got = embedding_graph.near_vectors(vectors).orderBy("vec_id").toPandas()
    assert (got.n_links <= links).all() and got.n_links.sum() >= 0.99 * links.sum(), got.n_links.sum() / links.sum()
    assert "with 4 clusters a vector" in caplog.text


def test_page_text_on_held_out_layouts(spark):
    model = page_text.train_blocks(spark, pages=150)
    rows, labels = page_text.labelled_blocks(example_pages(150, seed=1234))
    assert ((page_text.log_odds(model, rows) > 0) == labels).mean() > 0.93
    article = "<p>" + "Some words of a story, told at length. " * 12 + "</p>"
    html = f'<nav><a href="/">Home</a></nav><article><h1>T&amp;C</h1>{article}</article><footer>(c)</footer>'
    pages = spark.createDataFrame([(1, html, "old"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in page_text.main_text(pages, model=model).collect()}
    assert got == {1: "T&C " + " ".join(["Some words of a story, told at length."] * 12), 2: "", 3: "", 4: ""}


@pytest.mark.parametrize(("html", "text"), [
    ("<html><head><title>T</title><meta charset=utf-8><body><p>One</p><p>two</p>", "One two"),
    ("<head><title>T</title><style>p {}</style><p>One</p> two", "One two"),
    ("<head><script>x</script>One <b>two</b>", "One two"),
    ("<head>\n<title>T</title>\n</head>\n<body>One two</body>", "One two"),
    ("<p>One <math><mi>E</mi><mo>=</mo><mi>m</mi><annotation>E=m</annotation></math> two</p>", "One E=m two"),
    ("""<div class="a"">One</div><p id='b''>two</p>""", "One two"),
    ("""<div class="a" ">One</div><a href="x>y" title='>'>two</a>""", "One two"),
    ("""<a href=it's>One</a> <a href="x>two</a>""", "One two"),
    ("""<img alt = "a > b" src=/x/>One<br/><p class=a/b title>two""", "One two"),
])
def test_page_text_survives_open_heads_and_stray_quotes(html, text):
    """Made-up pages with markup as careless as that of real ones."""
    assert " ".join(" ".join(t for _, t in PageTree(html).runs).split()) == text


def test_archives_round_trip(spark, tmp_path):
    """Two made-up archives, one of each version, that share a payload."""
    same, other = b"x" * 2000, b"short"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    names = {1: b"URL IP-address Archive-date Content-type Archive-length", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    for version, payloads in ((1, [same, other]), (2, [same, other, b""])):
        about = b"%d 0 test\n%s\n" % (version, names[version])
        more = b" 200 - - 0 f" if version == 2 else b""
        data = b"filedesc://f 0.0.0.0 20200101000000 text/plain%s %d\n%s\n" % (more, len(about), about)
        for i, p in enumerate(payloads):
            data += b"http://h/a b%d 1.2.3.4 2020010%d000000 text/html%s %d\n%s\n" % (i, 3 - version, more, len(head + p), head + p)
        (tmp_path / f"v{version}.arc.gz").write_bytes(gzip.compress(data))
        assert len(list(archives.read_arc(io.BytesIO(data)))) == len(payloads) + 1
    files = spark.createDataFrame([(f"file://{tmp_path}/v{v}.arc.gz",) for v in (1, 2)], "path string")
    rows = archives.warc_records(archives.convert_archives(files)).where("type <> 'warcinfo'").collect()
    assert sorted(r.type for r in rows) == ["response"] * 4 + ["revisit"]
    again = next(r for r in rows if r.type == "revisit")
    first = next(r for r in rows if r.record_id == again.refers_to)
    assert first.payload == same and first.captured == "2020-01-01T00:00:00Z" and first.url == "http://h/a b0"
    assert all(r.digest == hashlib.sha1(same if r.type == "revisit" else r.payload).hexdigest() for r in rows)


def test_empty_tables(spark):
    none = docs(spark, [])
    file = tokenizer_file("byte_bpe_50k.json")
    assert simhash.simhash_groups(none).count() == 0 and quality.judge_quality(none).count() == 0
    assert line_chunks.drop_repeated_chunks(none).count() == 0 and token_counts.count_tokens(none, file).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, file)).count() == 0
    assert packing.pack_documents(none, file).count() == 0 and curriculum.mix_plan(none, [(1.0, 1.0)]).count() == 0
    assert embedding_graph.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "same text here", "a"), (1, "same text here", "a"), (None, "same text here", None), (2, "other", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    file = tokenizer_file("byte_bpe_50k.json")
    assert sorted(r.doc_id or 0 for r in simhash.keep_one_per_group(table).collect()) == [0, 1, 2]
    for result in (simhash.simhash_groups(table), quality.judge_quality(table), line_chunks.drop_repeated_chunks(table), token_counts.count_tokens(table, file),
                   token_files.read_token_files(token_files.write_token_files(table, file)), packing.pack_documents(table, file), curriculum.mix_plan(table, [(1.0, 1.0)])):
        assert result.count() == 4
