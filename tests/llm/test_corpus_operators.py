"""Operators that compare documents with one another, against brute force on small made-up corpora."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from made_documents import documents, odd_texts, prose
from pyspark.sql import functions as F
from support_data import data_dir

import corpus_pipeline
from carelake.llm import copies
from carelake.llm.contamination import contamination, fingerprints
from carelake.llm.copies import SIMILAR, Sampler, near_copies, rarity
from carelake.llm.frequencies import WordFrequencies
from carelake.llm.groups import connected
from carelake.llm.lines import dedup_lines
from carelake.llm.suffix_tree import DEPTH, SuffixTree, TextModel, context_counts, grow
from carelake.llm.vectors import _link_shard, directions, near_vectors, recall
from carelake.session import stored
from carelake.sources.tables import read_table

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def test_lines_of_earlier_documents_are_dropped(spark):
    draw = random.Random(3)
    lines = ["A line that repeats", " a LINE that repeats\t", "short", "é" * 9, "É" * 10, "é" * 10, "", "another long line",
             "one more line here", "\x1f kept blanks \x1f", "x" * 5000]
    rows = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randrange(1, 9)))) for i in range(120)]
    rows += [(200 + i, text) for i, text in enumerate(odd_texts())] + [(None, "A line that repeats"), (7, rows[7][1])]
    held: dict[str, set[int]] = {}

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(_LOWER)

    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                held.setdefault(key(line), set()).add(i)
    expected = Counter()
    for i, text in rows:
        own = (text or "").split("\n")
        left = [x for x in own if i is None or len(held.get(key(x), ())) < 2 or min(held[key(x)]) == i]
        expected[i, "\n".join(left), len(own), len(own) - len(left)] += 1
    found = dedup_lines(documents(spark, rows)).select("doc.doc_id", "lines.*").collect()
    assert Counter(map(tuple, found)) == expected
    assert sum(row.n_dropped for row in found) > 100
    assert dedup_lines(documents(spark, [])).count() == 0


def test_benchmark_passages_are_found_word_for_word(spark):
    items = [(i, " ".join(prose(i, n))) for i, n in enumerate((30, 10, 9, 3, 1, 14, 200))]
    rows = []
    for i in range(80):
        words, item = prose(1000 + i, i * 3), items[i % len(items)][1].split()
        cut = random.Random(i).randrange(max(len(item) - 9, 1))
        passage = item[cut:cut + (9 if i % 3 == 0 else 12)]
        rows.append((i, " ".join(words[:i]) + ",\n" + " - ".join(passage).upper() + "; " + " ".join(words[i:])))
    rows += [(100 + i, text) for i, text in enumerate(odd_texts())] + [(None, items[0][1]), (3, rows[3][1])]
    windows: dict[tuple[str, ...], set[str]] = {}
    for i, text in items:
        own = _words(text)
        size = min(10, len(own))
        for a in range(len(own) - size + 1):
            windows.setdefault(tuple(own[a:a + size]), set()).add(str(i))
    expected = Counter()
    for i, text in rows:
        words, hit, names = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if own := windows.get(tuple(words[a:a + size])):
                    hit |= {*range(a, a + size)}
                    names |= own
        expected[i, len(words), len(hit), tuple(sorted(names))] += 1
    benchmark = spark.createDataFrame([*items, (None, "no id"), (50, None), (51, "..."), (52, "")], "item_id long, text string")
    found = contamination(documents(spark, rows), benchmark).collect()
    assert Counter((row.doc_id, row.n_words, row.n_hit, tuple(row["items"])) for row in found) == expected
    assert {row.n_hit for row in contamination(documents(spark, rows), benchmark.where("false")).collect()} == {0}
    assert contamination(documents(spark, []), benchmark).count() == 0


def test_fingerprints_do_not_depend_on_the_texts_around():
    texts = [" ".join(prose(i, n)).encode() for i, n in enumerate((0, 40, 9, 0, 300, 10, 0, 0))]
    together, counts = fingerprints(texts, [3])
    assert counts == [0, 40, 9, 0, 300, 10, 0, 0]
    for text, own in zip(texts, together, strict=True):
        assert own.tolist() == fingerprints([text], [3])[0][0].tolist()


def test_near_copies_share_a_group(spark):
    rows, group = [], {}
    for i in range(40):
        words = prose(i, 300, 5000)
        for copy in range(1 + i % 5):
            own = list(words)
            for edit in range(copy):
                own[37 * edit + 5 * copy] = f"edit{copy}x{edit}"
            rows.append((100 * i + copy, " ".join(own)))
            group[100 * i + copy] = 100 * i
    near = prose(99, 300, 5000)  # every second passage is shared: not similar enough
    other = prose(98, 300, 5000)
    rows += [(9000, " ".join(near)), (9001, " ".join(near[:150] + other[150:]))]
    rows += [(9100, "few words"), (9101, "Few, words!"), (9102, "few other words")]
    group |= {9000: 9000, 9001: 9001, 9100: 9100, 9101: 9100, 9102: 9102}
    rows += [(9200 + i, text) for i, text in enumerate(odd_texts())] + [(None, rows[0][1]), (0, rows[0][1])]
    found = near_copies(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.group == group.get(row.doc_id, row.doc_id)
    assert near_copies(documents(spark, [])).count() == 0


def jaccard(sampler: Sampler, one: str, other: str) -> float:
    """Weighted Jaccard similarity, run by run."""
    a, b = (dict(zip(*(x.tolist() for x in next(sampler.weigh([text.encode()]))), strict=True)) for text in (one, other))
    shared = sum(min(weight, b[run]) for run, weight in a.items() if run in b)
    return shared / max(sum(a.values()) + sum(b.values()) - shared, 1e-9)


def test_similarities_of_a_set_equal_those_of_its_pairs(spark):
    texts = [" ".join(prose(seed, words, 30) * times) for seed, words, times in
             ((1, 40, 1), (1, 40, 3), (1, 40, 8), (2, 40, 1), (1, 30, 2), (3, 3, 1), (3, 3, 1))] + ["", "word " * 3000]
    sampler = Sampler(rarity(documents(spark, list(enumerate(texts)))))
    found = sampler.similarities([text.encode() for text in texts])
    for i, one in enumerate(texts):
        for j, other in enumerate(texts):
            assert math.isclose(found[i, j], jaccard(sampler, one, other), abs_tol=1e-6)


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(copies, "SET_DOCUMENTS", 15)
    draw, template = random.Random(8), prose(51, 400, 5000)
    texts = []
    for i in range(150):  # about as many links as not
        words = list(template)
        for place in draw.sample(range(5, 395, 6), draw.randrange(2, 10)):
            words[place] = f"edit{i}x{place}"
        texts.append(" ".join(words))
    docs = documents(spark, list(enumerate(texts)))
    sampler = Sampler(rarity(docs))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and jaccard(sampler, texts[i], texts[j]) >= SIMILAR:
                low, high = sorted((group[i], group[j]))
                group = [low if own == high else own for own in group]
    found = {row.doc_id: row.group for row in near_copies(docs).collect()}
    assert 1 < len(set(group)) < len(texts)
    assert sum(found[i] == own for i, own in enumerate(group)) >= 0.98 * len(texts)


def test_copies_among_many_texts_of_one_template_are_found(spark):
    draw, template, texts = random.Random(4), prose(50, 600, 5000), []
    for pair in range(250):
        places = draw.sample(range(5, 595, 6), 15)  # two texts share some of their edits, others share none
        for own in (places[:9], places[:3] + places[9:]):
            words = list(template)
            for place in own:
                words[place] = f"edit{pair}x{place}"
            texts.append(" ".join(words))
    docs = documents(spark, list(enumerate(texts)))
    sampler = Sampler(rarity(docs))
    alike = [i for i in range(250) if jaccard(sampler, texts[2 * i], texts[2 * i + 1]) >= SIMILAR]
    apart = [jaccard(sampler, *texts[i:i + 3:2]) for i in range(0, 498, 2)]
    assert len(alike) > 200 and max(apart) < SIMILAR
    group = {row.doc_id: row.group for row in near_copies(docs).collect()}
    assert sum(group[2 * i] == group[2 * i + 1] for i in alike) >= 0.98 * len(alike)


def test_chains_of_links_are_one_group(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, 100), (300, 200), (5, 5), (400, 300), (400, 100)]
    found = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 61)} | dict.fromkeys((200, 300, 400), 100)


def test_unigram_scores_count_the_whole_corpus(spark):
    texts = odd_texts() + [" ".join(prose(i, 50)) for i in range(30)]
    learned, scored = texts[:-5], [*texts, "never seen before", "The  the\tTHE"]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER)), None] for text in learned]
    counts = Counter(token for own in tokens for token in own)
    total, scale = sum(counts.values()), math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    frequencies = WordFrequencies(documents(spark, list(enumerate(learned))))
    assert (frequencies.total, frequencies.distinct) == (total, len(counts))
    for frequent in (frequencies.frequent, 5, None):  # all words are broadcast, some, none
        frequencies.frequent = frequent
        found = {row.doc_id: row for row in frequencies.score(documents(spark, list(enumerate(scored)))).collect()}
        for i, text in enumerate(scored):
            own = [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER)), None]
            assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(t in counts for t in own))
            assert math.isclose(found[i].base_score, sum(math.log10(counts[t] + 0.1) - scale for t in own))


def test_text_model_is_a_distribution_and_beats_letter_frequencies(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    contexts = grow(context_counts(docs.where("doc_id % 10 <> 0")))
    assert len(contexts) > 50
    assert all(math.isclose((10 ** own).sum(), 1) for own in contexts.values())
    tree, text = SuffixTree(contexts), "Éa  the cat,\nand THE dog " * 60
    symbols = (" ".join(text.translate(_LOWER).split()) + " ").encode() + b"\xfe"
    history, expected = b"\xff" * DEPTH, 0.0
    for symbol in symbols:
        context = next(history[i:] for i in range(DEPTH + 1) if history[i:] in contexts)
        expected += contexts[context][symbol]
        history = history[1:] + bytes([symbol])
    scores = tree.score([b"", text.encode(), b" \n", b"a"])
    assert math.isclose(scores[1], expected, rel_tol=1e-5) and scores[0] == scores[2]
    held_out = [(text or "").encode() for (text,) in docs.where("doc_id % 10 = 0").select("text").collect()]
    assert tree.score(held_out).sum() > 0.8 * SuffixTree({b"": contexts[b""]}).score(held_out).sum()
    model = TextModel(spark, docs.where("false"))
    assert all(row[0] < 0 for row in documents(spark, list(enumerate(odd_texts()))).select(model.score("text")).collect())


def test_rare_symbols_behind_frequent_contexts_are_counted(spark):
    # Made-up texts: a long one in which "q" follows "the " just once, in a batch of millions of symbols.
    texts = ["the cat and the dog " * 300_000, "the quilt", "the cat", None]
    counted = context_counts(documents(spark, list(enumerate(texts))).coalesce(1))
    behind = counted[b"the "]
    assert (behind[ord("c")], behind[ord("d")], behind[ord("q")]) == (300_001, 300_000, 1)
    assert counted[b""].sum() == 6_000_001 + len("the quilt ") + len("the cat ") + 3  # the ends of the last three texts


def test_near_vectors_have_all_their_links(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1500, 16))
    vectors[300:700] = vectors[0] + draw.normal(size=(400, 16)) * 0.05      # a bundle
    vectors[700:900] = vectors[100:300] * 2 + draw.normal(size=(200, 16)) * 0.1
    vectors[900:910] = vectors[10]
    rows = [(i, [float(np.float32(x)) for x in v], i // 910 % 2) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5001, [0.0] * 16, 0), (5002, [math.nan] * 16, 0), (5003, [None, *[1.0] * 15], 0), (5004, [], 0),
           (5005, rows[0][1], None), (5006, [math.inf] * 16, 0), (5007, rows[0][1][:8], 0)]
    found = {row.vec_id: row for row in near_vectors(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows]) / np.linalg.norm([v for _, v, _ in rows], axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    counts = np.array([found[i].n_links for i in range(len(rows))])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.95 * linked.sum()
    assert len({found[i].component_id for i in range(300, 700)}) == 1 and found[350].component_id == 0
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, *_ in odd)


def test_links_of_a_dense_cloud_are_counted_not_listed():
    vectors = np.eye(32)[0] + np.random.default_rng(7).normal(size=(800, 32)) * 0.04
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.93, 1)
    assert linked.sum() > 100_000
    n = len(unit)
    halves = [[0, 1] if i % 2 else [0, 2] for i in range(n)]
    shard = pa.table({"node": np.arange(n), "size": np.ones(n, np.int64), "closeness": np.zeros(n), "shard": [0] * n,
                      "unit": pa.array(unit.tolist()), "shards": pa.array(halves, pa.list_(pa.int32()))})
    rows = _link_shard(shard).to_pylist()
    assert len(rows) < 2 * n and all(row["sure"] for row in rows)
    assert sum(row["links"] or 0 for row in rows) >= 0.99 * 2 * linked.sum()
    assert {row["b"] for row in rows if row["links"] is None} == set(range(1, n))
    # Links of two vectors that also share an earlier shard are counted there.
    odd = shard.take(np.arange(1, n, 2)).drop_columns("shard").append_column("shard", pa.array([1] * (n // 2)))
    assert all(row["links"] is None for row in _link_shard(odd).to_pylist())


def test_recall_is_not_decided_by_a_large_bundle(spark):
    bundle = [(i, [1.0, 0.0, 0.0], 0) for i in range(500)]
    pairs = [(500 + i, [0.0, math.cos(i // 2), math.sin(i // 2)], 0) for i in range(6)]
    rows = directions(spark.createDataFrame(bundle + pairs, "vec_id long, embedding array<double>, label int"))
    found = rows.selectExpr("vec_id", "if(vec_id < 500, 0, vec_id) as node", "if(vec_id < 500, 499L, 0L) as bundled",
                            "if(vec_id < 500, 499L, if(vec_id < 502, 1L, 0L)) as n_links")
    assert math.isclose(recall(rows, found), 2 / 6)


def test_near_vectors_of_an_empty_table_and_repeated_ids(spark):
    columns = "vec_id long, embedding array<float>, label int, node string, n_links string"
    assert near_vectors(spark.createDataFrame([], columns)).count() == 0
    rows = [(1, [1.0, 0.0], 0, "x", "y"), (1, [1.0, 0.0], 0, "x", "y"), (2, [1.0, 0.1], 0, None, None)]
    found = near_vectors(spark.createDataFrame(rows, columns)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_pipeline_keeps_the_columns_and_the_clean_documents(spark):
    store = data_dir("odd")
    docs = read_table(spark, store, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stored(stage(spark, docs, store), "stage")
        assert docs.columns == columns, name
        assert 0.8 * before <= docs.count() <= before, name
    tokens = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert tokens.where("not intact or n_tokens <> size(ids)").count() == 0 < tokens.count()


def test_pipeline_runs_on_no_documents(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir("sf0.001")).count() == 0


def test_pipeline_keeps_documents_without_any_language_label(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents").limit(0)
    texts = ["Some words.", "日本語", "é", None, "", "12 + 3", "..."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.unionByName(rows, allowMissingColumns=True)
    kept = corpus_pipeline.in_a_language(spark, docs, data_dir("sf0.001")).collect()
    assert {row.doc_id: row.lang for row in kept} == {0: "und", 1: "und", 2: "und"}


def test_tokens_take_one_python_worker_a_task(spark):
    docs = documents(spark, list(enumerate(["One text.", "", None])))
    tokens = corpus_pipeline.as_tokens(spark, docs, "")
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert sorted(map(tuple, tokens.select("doc_id", "n_tokens", "intact").collect()))[1:] == [(1, 0, True), (2, 0, True)]
