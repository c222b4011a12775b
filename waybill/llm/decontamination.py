"""Find benchmark passages in documents, also where single words were changed.

A spaced seed hashes the words at the chosen places of a short span and ignores
the others, so a substitution at an ignored place leaves the hash as it is.
A seed that a document and a benchmark item share proposes one alignment of the
two. All words of the item are then compared with the document's words at that
alignment, so what counts is the overlap itself and not where seeds happened to hit.

All of it is column expressions. Seeds are joined where the texts are read; then the
texts meet their own alignments in a second join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.tables import read

#: Word places that count in each seed's span.
MASKS = ((0, 1, 3, 5, 6), (0, 1, 2, 5, 7))
#: Items too short for the spans above are looked up by their first five words.
SHORT_MASK = (0, 1, 2, 3, 4)
SHORTEST_ITEM = len(SHORT_MASK)
#: Benchmark seeds sent to every executor at a time; larger benchmarks take several passes.
BROADCAST_SEEDS = 2_000_000


def _words(text: str) -> Column:
    return F.transform(F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""),
                       lambda w: F.xxhash64(w))


def _seeds(mask: tuple[int, ...]) -> Column:
    """One hash per word, that of the mask's places from there on; NULL where they pass the end."""
    return F.transform("words", lambda _, i: F.when(
        i + mask[-1] < F.size("words"),
        F.xxhash64(F.lit(str(mask)), *[F.get("words", i + p) for p in mask])))


def _posted(texts: DataFrame, key: str, masks: tuple[tuple[int, ...], ...], at: str) -> DataFrame:
    """``key, seed`` and the word ``at`` which the seed starts, for every seed of ``words``."""
    names = [f"seeds{k}" for k in range(len(masks))]
    seeds = texts.select(key, F.size("words").alias("size"),
                         *[_seeds(m).alias(n) for m, n in zip(masks, names)])
    # Joined inside the generator: Spark would filter on a plain column first, and for that
    # split the text again for every word.
    return (seeds.select(key, "size", F.posexplode(F.concat(*names)).alias("place", "seed"))
            .where(F.col("seed").isNotNull())
            .select(key, "seed", F.pmod("place", "size").alias(at)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_overlap: float = 0.5,
                       min_words: int = 8, min_run: int = 13) -> DataFrame:
    """``doc_id, item_id, n_words, overlap``: benchmark items found in documents.

    ``overlap`` is the share of the item's ``n_words`` words that the document has
    at the same places, in the best alignment. An item is found if

    * all its words are there, or
    * at least ``min_overlap`` of them and ``min_words`` words are, or
    * ``min_run`` words in a row are, however long the item is.

    Case is ignored. NULL texts match nothing, nor do items under five words,
    which ordinary sentences hold by chance. Documents that share an id, or have
    none, are reported as one.
    """
    items = (benchmark.where(F.col("text").isNotNull()).select("item_id", _words("text").alias("words"))
             .where(F.size("words") >= SHORTEST_ITEM)
             .select("item_id", "words", F.xxhash64("words").alias("item"),
                     F.size("words").alias("n_words")))
    # Items with the same words are looked up once, and so are documents with the same text.
    is_short = F.col("n_words") <= MASKS[0][-1]
    known, masks = items.dropDuplicates(["item"]), MASKS
    n_words, n_short = known.agg(F.sum("n_words"), F.count_if(is_short)).first()
    seeds = _posted(known.where(~is_short), "item", MASKS, "item_at")
    if n_short:
        masks = (*MASKS, SHORT_MASK)
        seeds = seeds.unionByName(_posted(known.where(is_short), "item", (SHORT_MASK,), "item_at")
                                  .where(F.col("item_at") == 0))
    docs = docs.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("doc"))
    posted = _posted(docs.select("doc", _words("text").alias("words")), "doc", masks, "at")
    passes = max(1, -(-(n_words or 0) * len(MASKS) // BROADCAST_SEEDS))
    hits = [posted.join(F.broadcast(seeds.where(F.pmod("item", F.lit(passes)) == k)), "seed")
            .select("doc", "item", (F.col("at") - F.col("item_at")).alias("start"))
            for k in range(passes)]
    places = (reduce(DataFrame.unionByName, hits).distinct()
              .join(known.select("item", "n_words"), "item")
              .groupBy("doc").agg(F.collect_list(F.struct("item", "start", "n_words")).alias("places")))
    beside = F.transform("places", lambda p: F.struct(
        p["item"].alias("item"), p["start"].alias("start"),
        F.slice("words", F.greatest(p["start"], F.lit(0)) + 1,
                p["n_words"] + F.least(p["start"], F.lit(0))).alias("beside")))
    hits = (docs.join(places, "doc").select("doc_id", "places", _words("text").alias("words"))
            .select("doc_id", F.inline(beside)))
    # One sign per compared word: 1 where document and item agree.
    own = F.slice("words", F.greatest(-F.col("start"), F.lit(0)) + 1, F.size("beside"))
    agree = F.array_join(F.zip_with("beside", own, lambda a, b: F.when(a == b, "1").otherwise("0")), "")
    found = F.length(F.replace("agree", F.lit("0"), F.lit("")))
    enough = ((F.col("found") == F.col("n_words"))
              | ((F.col("found") >= min_words) & (F.col("found") >= min_overlap * F.col("n_words")))
              | F.contains("agree", F.lit("1" * min_run)))
    return (hits.join(items, "item").withColumn("agree", agree).withColumn("found", found)
            .where(enough).groupBy("doc_id", "item_id", "n_words")
            .agg((F.max("found") / F.col("n_words")).alias("overlap")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
