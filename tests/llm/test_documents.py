"""The operators on whole documents against brute force, round trips and held-out rows."""

import itertools
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from waybill.llm import (codelength, decontamination, encoding, language, licences, neardup,
                         passages, pieces, quality, toxicity, vectors)

SCHEMA = "doc_id long, text string, lang string, block int, score string"


def _docs(spark, texts, langs=None):
    """Made-up documents whose extra columns clash with names that operators use."""
    rows = [(i, t, (langs or {}).get(i), 7, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)] + ["the", "of", "É", "中文"]
    word = lambda: rng.choice(vocabulary)
    out = {i: " ".join(word() for _ in range(rng.randrange(1, 120))) for i in range(0, 60)}
    passage = " ".join(word() for _ in range(30))
    for i in range(60, 90):
        base = out[rng.randrange(20)].split(" ")
        base[rng.randrange(len(base))] = word()
        out[i] = " ".join(base)
        if i % 3 == 0:
            out[i] += "\n" + passage
    long = " ".join(word() for _ in range(20_000))
    return out | {90: out[3], 91: out[3].upper(), 92: None, 93: "", 94: " \t\n", 95: "one two",
                  96: "One  two", 97: long, 98: long + " end", 99: "!!! 123"}


def _words(text, lower=False):
    return (text or "").encode().lower().split() if lower else (text or "").encode().split()


@pytest.mark.parametrize("block", [1000, 6])
def test_near_duplicate_groups_match_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_DOCS", block)
    monkeypatch.setattr(neardup, "GUIDES", 2)
    rng = random.Random(12)
    base = [f"v{k}" for k in range(60)]
    for i in range(200, 230):  # one large cluster of copies with one to four words changed
        copy = list(base)
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(60)] = f"x{i}"
        texts = texts | {i: " ".join(copy)}
    sets = {}
    for i, t in texts.items():
        w = _words(t, True)
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in texts}
    ids = sorted(texts)
    for _ in ids:
        before = dict(group)
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
        if group == before:
            break
    found = {r.doc_id: r for r in neardup.near_duplicates(_docs(spark, texts), 4).collect()}
    assert {i: r.component for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_repeated_passages_match_brute_force(spark, texts):
    first = {}
    for i in sorted(texts):
        w = _words(texts[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = {r.doc_id: r for r in passages.remove_repeated_passages(_docs(spark, texts)).collect()}
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        w = _words(t)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i
                for j in range(k, k + 13)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].kept_text.encode() == kept


def test_code_lengths_learn_from_training_rows_only(spark, texts):
    docs = _docs(spark, texts)
    found = {r.doc_id: r for r in codelength.code_lengths(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [*_words(t, True), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        row = found[i]
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.train_tokens) == (len(ws), total)
        assert row.n_known == sum(counts[w] > 0 for w in ws)
        assert row.score < 0
    seen, unseen = (np.mean([found[i].bits_per_byte for i in found if (i % 3 > 0) == s and i < 60])
                    for s in (True, False))
    assert seen < unseen < 5


def test_probabilities_of_different_texts_sum_to_one_at_most(spark):
    short = ["".join(t) for n in range(4) for t in itertools.product("ab\n", repeat=n)]
    docs = _docs(spark, dict(enumerate(short)) | {100 + i: t for i, t in enumerate(["ab\nab", "a", "b\n"] * 9)})
    found = codelength.code_lengths(docs, F.col("doc_id") >= 100).where("doc_id < 100").collect()
    total = sum(10 ** r.score for r in found)
    assert len(found) == len(short) and 0.3 < total <= 1


def test_next_byte_probabilities_sum_to_one(spark):
    # Made-up training counts: every byte after the context "ab", and a few that were seen.
    context = (ord("b") | ord("a") << 8) << 8
    rows = [(context | b, {97: 5, 98: 2}.get(b, 0)) for b in range(256)]
    found = codelength.string_scores(spark.createDataFrame(rows, "key long, n long")).collect()
    chance = {r.key & 255: 10 ** r.value for r in found}
    assert sum(chance.values()) == pytest.approx(1, abs=1e-4)
    assert max(chance, key=chance.get) == 97


def test_encoding_is_best_and_exact_whole_or_in_chunks(spark, texts):
    vocabulary = pieces.load()
    docs = _docs(spark, texts | {100: "internationalization" * 20, 101: "▁ ▁▁  x\n\n"})
    whole = {r.doc_id: r for r in encoding.encode_texts(docs).collect()}
    parts = {r.doc_id: r for r in encoding.encode_texts(docs, chunk_chars=100).collect()}
    assert whole.keys() == parts.keys()
    assert whole[92].pieces is None and whole[92].decoded is None
    for i, row in whole.items():
        assert row.decoded == row.text == parts[i].decoded
        if row.text is not None:
            assert vocabulary.scores[row.pieces].sum() == pytest.approx(
                vocabulary.scores[parts[i].pieces].sum())


def test_long_rows_without_or_with_equal_ids_are_encoded_each(spark):
    rows = [(None, "one two three " * 20), (None, "four five " * 30), (1, "six seven " * 25),
            (1, "six seven " * 25), (1, "eight nine " * 25), (None, "ten"), (1, "ten")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, parts = ([(r.doc_id, r.text, r.decoded, len(r.pieces)) for r in encoding.encode_texts(
        docs, chunk_chars=size).collect()] for size in (1000, 100))
    assert sorted(parts, key=str) == sorted(whole, key=str)
    assert sorted([(i, t) for i, t, back, _ in parts if t == back], key=str) == sorted(rows, key=str)


def test_encoding_holds_little_beside_the_texts():
    rng = random.Random(5)
    texts = [" ".join(f"word{rng.randrange(10**6)}" for _ in range(250)) for _ in range(1000)]
    batch = pa.record_batch({"text": texts})
    vocabulary = pieces.load()
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in encoding.encode_batch(batch, 0, ["text"], vocabulary))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert most < 200e6


def test_encoding_finds_the_greatest_score():
    vocabulary = pieces.load()
    plain = {t.replace(b" ", pieces.SPACE): i for i, t in enumerate(vocabulary.text)
             if t and i not in set(vocabulary.byte_ids.tolist())}
    for text in ("the quick  brown\nfox é中", "aaaaaaaaaaaaaaaaa", ""):
        data = (" " + text).encode().replace(b" ", pieces.SPACE)
        best = [0.0]
        for end in range(1, len(data) + 1):
            options = [best[-1] + vocabulary.scores[vocabulary.byte_ids[data[end - 1]]]]
            options += [best[end - n] + vocabulary.scores[plain[data[end - n:end]]]
                        for n in range(1, min(end, vocabulary.max_bytes) + 1)
                        if data[end - n:end] in plain]
            best.append(max(options))
        ids, _ = encoding.encode([text.encode()], [True], vocabulary)
        assert vocabulary.scores[ids].sum() == pytest.approx(best[-1])


def test_benchmark_items_are_found_with_changed_words(spark):
    rng = random.Random(8)
    words = [f"t{k}" for k in range(500)]
    items = {k: [rng.choice(words) for _ in range(30)] for k in range(5)}
    changed = [w if k % 9 else "other" for k, w in enumerate(items[2])]
    noise = lambda: [rng.choice(words) for _ in range(50)]
    docs = _docs(spark, {1: " ".join(noise() + items[1] + noise()), 2: " ".join(noise() + changed),
                         3: " ".join(noise()), 4: None, 5: "", 6: " ".join(items[4]).upper()})
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()] + [(9, None)],
                                      "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (6, 4)}


def test_short_items_and_long_quotes_are_found(spark):
    rng = random.Random(9)
    words = [f"t{k}" for k in range(3000)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = {1: text(5), 2: text(6), 3: text(80), 4: text(24), 5: text(3), 6: text(60)}
    items[7] = items[4]
    docs = _docs(spark, {
        1: " ".join(text(30) + items[1] + text(30)),                 # a short item as it is
        2: " ".join(text(30) + items[2][:5] + text(30)),             # a short item without its last word
        3: " ".join(text(9) + items[3][50:75] + text(9)),            # 25 words of a long item
        4: " ".join(text(9) + items[4][:12] + ["and"] + items[4][12:]),  # one word put in its middle
        5: " ".join(items[5]),                                       # too short to tell
        6: " ".join(text(9) + items[6][20:30] + text(9)),            # too little of it
        7: " ".join(items[6][25:]),                                  # begins within the item
        8: " ".join(text(20_000) + items[6] + text(20_000))})
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.overlap
             for r in decontamination.benchmark_overlaps(docs.union(docs), benchmark).collect()}
    assert found.keys() == {(1, 1), (3, 3), (4, 4), (4, 7), (7, 6), (8, 6)}
    assert found[1, 1] == found[8, 6] == 1 and found[4, 4] == 0.5 and found[7, 6] == 35 / 60
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def test_licences_in_other_spelling_are_found(spark):
    text = licences.TEXTS["ISC"].upper().replace("LICENSE", "LICENCE").replace(",", " ;")
    docs = _docs(spark, {1: "Copyright (c) 2020 A. Person\n\n" + text, 2: "words\nreleased under the MIT licence",
                         3: "no licence here", 4: None, 5: ""})
    found = licences.licensed_documents(docs, licences.known_licences(spark)).collect()
    assert {(r.doc_id, r.licence, r.scope) for r in found} == {(1, "ISC", "text"), (2, "MIT", "notice")}


def test_licences_are_found_under_any_title_and_wrapping(spark):
    # Made-up holders in front of licence texts as they are usually handed out.
    own = {name: text.split("\n", 1)[1] for name, text in licences.TEXTS.items() if name in ("MIT", "ISC")}
    files = dict(reversed(licences._filed_texts()))
    texts = {1: ("MIT", "Copyright JS People and others\n\n" + own["MIT"]),
             2: ("MIT", "The MIT License (MIT)\n\nCopyright © 2020 A. Person\n\n" + own["MIT"]),
             3: ("ISC", "Copyright 2020 A. Person\n" + own["ISC"].replace("\n", " ").replace(
                 "above copyright", "above\ncopyright")),
             4: ("Apache-2.0", files["Apache-2.0"].split("END OF TERMS")[0]),
             5: ("GPL-2.0", files["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301",
                                                     "59 Temple Place, Suite 330, Boston, MA  02111-1307"))}
    texts[6] = ("BSD-2-Clause", licences.TEXTS["BSD-2-Clause"].replace("\n1.", "\n *").replace("\n2.", "\n *"))
    texts |= {10 + k: (name, text) for k, (name, text) in enumerate(files.items())}
    docs = _docs(spark, {i: text for i, (_, text) in texts.items()} | {90: "MIT License", 91: own["MIT"][:-60]})
    found = licences.licensed_documents(docs, licences.known_licences(spark)).where("scope = 'text'").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, name) for i, (name, _) in texts.items()]


def test_classifiers_hold_on_unseen_rows(spark):
    rng = random.Random(4)
    plain = [f"word{k}" for k in range(300)]
    texts, labels = {}, []
    for i in range(600):
        w = [rng.choice(plain) for _ in range(40)]
        toxic, poor = i % 4 == 0, i % 3 == 0
        if toxic:
            w[5:8] = ["vile"] * 3
        texts[i] = " ".join(x.upper() + "!!" if poor else x for x in w)
        labels.append((i, int(toxic), int(not poor)))
    docs = _docs(spark, texts | {700: None, 701: ""})
    known = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    seen = known.where("doc_id < 400")
    for module, label, fitted in ((toxicity, "toxic", toxicity.fit(docs, seen, "toxic")),
                                  (quality, "quality", quality.fit(docs, seen, "quality"))):
        found = {r.doc_id: r.score for r in module.score(docs, fitted).collect()}
        assert found.keys() == {*texts, 700, 701} and all(0 <= s <= 1 for s in found.values())
        right = [(found[r[0]] >= 0.5) == bool(r[label]) for r in known.where("doc_id >= 400").collect()]
        assert np.mean(right) > 0.9
    none = known.limit(0)
    assert quality.fit(docs.limit(0), seen, "quality") is None
    assert {r.score for r in toxicity.score(docs, toxicity.fit(docs, none, "toxic")).collect()} == {0}
    assert {r.score for r in quality.score(docs, quality.fit(docs, none, "quality")).collect()} == {0}


def test_word_vectors_sum_their_neighbours(monkeypatch):
    texts = ["Red fox runs, Red fox", None, "", "one", "a b", "fox runs home now 7"]
    index = quality.index_vectors()
    expected = np.zeros_like(index)
    for text in texts:
        word, shape, _ = quality.tokens(pa.array([text], pa.string()))
        for i in range(len(word)):
            for j in (i - 2, i - 1, i + 1, i + 2):
                if 0 <= j < len(word):
                    for slot in (word[i], shape[i]):
                        expected[slot] += index[word[j]] + index[shape[j]]
    for at_once in (1 << 16, 3, 1):
        monkeypatch.setattr(quality, "_WORDS_AT_ONCE", at_once)
        assert (quality.neighbour_sums(pa.array(texts), index) == expected).all()


def test_languages_are_told_apart(spark):
    # Made-up sentences from a few words of each language.
    source = {"en": "the house and water with their morning would never", "fr": "les maisons et leur "
              "matin jamais avec une chose", "de": "das Haus und nicht immer morgen werden schön"}
    rng = random.Random(6)
    texts, langs = {}, {}
    for i in range(150):
        langs[i] = ("en", "fr", "de")[i % 3]
        texts[i] = " ".join(rng.choice(source[langs[i]].split()) for _ in range(12))
    docs = _docs(spark, texts | {200: None, 201: "", 202: "123 !?"}, langs)
    found = {r.doc_id: r for r in language.predict(docs, language.fit(docs.where("doc_id < 90"))).collect()}
    assert all(found[i].lang_pred == langs[i] for i in range(90, 150))
    assert {found[i].lang_pred for i in (200, 201, 202)} == {"und"}
    untrained = language.predict(docs, language.fit(docs.limit(0)))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    x = np.concatenate([base, base[:10] + rng.normal(size=(10, 8)) * 0.05, base[:5], 3 * base[:3]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (104, [])]
    found = {r.id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[row].min() for row in near])
    assert [found[i].component for i in range(len(x))] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].component == i for i, _ in odd)


def test_vectors_link_within_their_length(spark, monkeypatch):
    monkeypatch.setattr(vectors, "INDEXED_LENGTHS", 2)
    rows = [(1, [1.0, 2.0, 3.0]), (2, [2.0, 4.0, 6.1]), (3, [-1.0, 0.0, 0.0]), (4, [1.0, 2.0]),
            (5, [1.0, 2.0]), (6, [2.0]), (7, [1.0]), (8, [-1.0]), (9, [1.0, 2.0, 3.0, 0.0]),
            (10, [0.0, 1.0, 0.0])]
    found = {r.id: (r.n_links, r.component) for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    linked = {1: 1, 2: 1, 4: 4, 5: 4, 6: 6, 7: 6}
    assert found == {i: (int(i in linked), linked.get(i, i)) for i, _ in rows}


def test_visited_cells_are_those_within_reach():
    random = np.random.default_rng(3)
    x = random.normal(size=(300, 6))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = vectors.fit_index(x, 0.95, codes=9)
    left, right = index.distances(x)
    for own, cells, a, b in zip(*index.visits(x), left, right):
        total = (a[:, None] + b).ravel()
        near = np.flatnonzero(total <= a.min() + b.min() + index.reach)
        assert own == cells[0] and sorted(cells) == near.tolist()
        assert (np.diff(total[cells]) >= 0).all()


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, {1: "x"}).limit(0)
    assert neardup.near_duplicates(docs).count() == 0
    assert passages.remove_repeated_passages(docs).count() == 0
    assert encoding.encode_texts(docs).count() == 0
    assert codelength.code_lengths(docs, F.lit(True)).count() == 0
    assert vectors.near_duplicate_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_anchors_travel_between_blocks_without_document_ids():
    import pyarrow as pa

    from waybill.llm import passages
    text = " ".join(f"w{i}" for i in range(13))
    docs = pa.table({"doc_id": [1, 2, 3], "text": [text, text, text.replace("w", "v")],
                     "block": pa.array([0, 0, 0], pa.int32())})
    anchors = passages._anchors(docs, 13)
    assert anchors.column_names == ["anchor", "block", "several"]
    assert sorted(anchors["several"].to_pylist()) == [False, True]
