"""The corpus pipeline's stages on documents without an id and on repeated rows."""

import random

import corpus_pipeline


def test_rows_without_or_with_equal_ids_go_through_all_stages(spark, tmp_path):
    # Made-up texts of common words; a passage recurs, and two texts hold a benchmark item.
    rng = random.Random(5)
    words = [a + b for a in ("house", "water", "morning", "garden") for b in "abcdefghijklmnopqrst"]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, items = some(20), [some(30), some(30)]
    a, b, c, d, e = [some(60) for _ in range(5)]
    rows = [(1, a), (1, a), (None, b), (None, b), (2, f"{c} {passage}"), (2, f"{passage} {d}"),
            (None, f"{passage} {e}"), (None, f"{some(40)} {items[0]}"), (3, some(50)), (3, f"{some(50)} {items[1]}"),
            (None, None), (None, "12 34")]
    docs = spark.createDataFrame([(i, t, "en", len(t or ""), 0.1) for i, t in rows],
                                 "doc_id long, text string, lang string, n_chars long, score double")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
    found = [(r.doc_id, r.text) for r in docs.collect()]
    assert all(r.n_chars == len(r.text) and r.score == 0.1 for r in docs.collect())
    expected = [(1, a), (None, b), rows[8], (None, e)]
    first = [[rows[4], (2, d)], [(2, c), rows[5]]]  # either of the two that share an id comes first
    assert sorted(found, key=str) in [sorted(expected + f, key=str) for f in first]
