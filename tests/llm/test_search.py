"""Ranking, vector search and periodic runs against brute force, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from pyspark.sql import functions as F

from waybill.llm import nearest, periodic, ranking
from waybill.llm.words import hash_words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _best_documents(docs, queries, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(queries):
        scores = []
        for i, c in counts:
            length = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    words = [f"w{k}" for k in range(60)] + ["Été", "B-2", "中文"]
    text = lambda n: rng.choice((" ", "\n", ", ")).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(900)]
    docs += [(901, docs[3][1]), (902, docs[3][1].upper()), (903, None), (904, ""), (905, "?! ..."),
             (906, text(30_000)), (3, docs[3][1]), (None, docs[4][1])]
    queries = [(k, text(rng.randrange(1, 40))) for k in range(12)]
    queries += [(20, None), (21, ""), (22, "unheard of"), (23, docs[3][1]), (0, queries[0][1])]
    return docs, queries


@pytest.mark.parametrize("narrow", [1, 512])
def test_ranked_documents_match_brute_force(spark, corpus, monkeypatch, narrow):
    monkeypatch.setattr(ranking, "NARROW", narrow)
    docs, queries = corpus
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs],
                                 "doc_id long, text string, term string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    found = ranking.top_documents(rows, asked).collect()
    assert sorted([tuple(r) for r in found], key=str) == _best_documents(docs, queries, 10)


def test_queries_in_several_passes_rank_the_same(spark, corpus, monkeypatch):
    docs, queries = corpus
    monkeypatch.setattr(ranking, "QUERY_BYTES", 500)
    found = ranking.top_documents(spark.createDataFrame(docs[:200], "doc_id long, text string"),
                                  spark.createDataFrame(queries, "item_id int, text string"), k=3)
    assert sorted([tuple(r) for r in found.collect()], key=str) == _best_documents(
        docs[:200], queries, 3)


def test_ranking_of_empty_tables_is_empty(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.top_documents(docs.limit(0), items).count() == 0
    assert ranking.top_documents(docs, items.limit(0)).count() == 0


def _best_partners(rows, k):
    usable = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, v in usable:
        if i % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i)
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 16])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block)
    monkeypatch.setattr(nearest, "SLICE_ROWS", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 6))
    x = centres[rng.integers(8, size=250)] + 0.05 * rng.normal(size=(250, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(300 + i, rows[5][1]) for i in range(60)]
    rows += [rows[7], (400, [0.0] * 6), (401, [9.0, -9.0]), (402, None), (403, [None] * 6),
             (404, [float("nan")] * 6), (405, [float("inf")] * 6), (408, []), (None, rows[1][1])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows],
                                    "vec_id long, embedding array<double>, cell int")
    found = nearest.best_products(vectors, F.col("vec_id") % 3 == 0).collect()
    assert sorted(tuple(r) for r in found) == _best_partners(rows, 5)


def test_few_or_no_vectors_give_short_lists(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (3, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.best_products(vectors, F.col("vec_id") % 3 == 0).collect()
    assert sorted(tuple(r) for r in found) == _best_partners(rows, 5)
    assert nearest.best_products(vectors.limit(0), F.lit(True)).count() == 0
    assert nearest.best_products(vectors, F.lit(False)).count() == 0


def _runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.text("abc", max_size=6), st.integers(1, 9)), max_size=8),
       st.integers(2, 7))
def test_runs_of_any_words_match_brute_force(parts, least):
    texts = ["".join(piece * times for piece, times in parts[:k]) for k in range(len(parts) + 1)]
    row, *run = periodic.find_runs(hash_words(pa.array([" ".join(t) for t in texts])), least)
    found = list(zip(row.tolist(), *(x.tolist() for x in run)))
    assert found == [(i, *r) for i, t in enumerate(texts) for r in _runs(t, least)]


def test_periodic_documents_are_collapsed(spark):
    rng = random.Random(2)
    plain = [rng.choice("abcdefgh") for _ in range(200)]
    texts = {1: "x " + "go on \n" * 30 + "end", 2: " ".join(plain), 3: None, 4: "", 5: " \t\n",
             6: "na " * 5000, 7: " ".join(plain[:7] * 4 + plain + plain[3:40] * 2), 8: "é 中\x0b" * 9}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, "own row", "y")],
                                 "doc_id long, text string, runs string")
    rows = periodic.collapse_runs(docs).collect()
    assert [(r.doc_id, r.n_words) for r in rows if r.collapsed_text == "own row"] == [(1, 2)]
    found = {r.doc_id: r for r in rows if r.collapsed_text != "own row"}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = _runs(words) if i != 6 else [(0, 5000, 1)]
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed_text == _collapsed(words, runs)
    report = {r.doc_id: r for r in periodic.run_report(docs.where("runs = 'x'")).collect()}
    assert (report[6].length, report[6].period, report[6].exponent_milli) == (5000, 1, 5_000_000)
    assert report[3].start is None and report[3].n_runs == 0
    assert report[3].collapsed_sha256 == report[4].runs_sha256
    assert periodic.run_report(docs.limit(0)).count() == 0
