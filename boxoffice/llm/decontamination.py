"""Benchmark passages in documents, found by SimHash over item-sized windows.

1. Runs of five words of every document are joined with those of the benchmark items.
   A shared run at place p of a text and q of an item puts an item-sized window at
   p - q; windows that share no run with an item have similarity 0 and are never built.
2. Windows and items get 64-bit SimHash fingerprints over their five-word runs. Cut into
   ``RADIUS + 1`` blocks, two fingerprints at most ``RADIUS`` bits apart agree in at least
   one block, so an equality join on blocks finds all of them.
3. Pairs within the radius are verified: the weighted Jaccard similarity of their runs, with
   the number of times each occurs as its weight, must reach the threshold.

Everything here is DataFrame functions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.storage import stored

RUN_WORDS = 5
# At a similarity of 0.8 fingerprints differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 20

def _words(text_col: str) -> Column:
    plain = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    return F.filter(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run."""
    last = F.greatest(F.size(words) - RUN_WORDS + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS)))


def _blocks(runs: Column) -> Column:
    """The SimHash fingerprint of some runs as ``RADIUS + 1`` blocks of bits."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.aggregate(
        runs, F.lit(0), lambda n, h: n + 1 - 2 * F.getbit(h, b).cast("int")) < 0)
    text = F.transform(bits, lambda x: F.when(x, "1").otherwise("0"))
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.array_join(F.slice(text, a + 1, b - a), "") for a, b in zip(edges, edges[1:])))


def _weighted_similarity(a: Column, b: Column) -> Column:
    """Shared runs over all runs, each as often as it occurs."""
    def times(runs: Column, run: Column) -> Column:
        return F.size(F.filter(runs, lambda x: x == run))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, r: n + F.least(times(a, r), times(b, r)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``start`` (word) and ``similarity``.

    One row per document and item, for the most similar window (the first of equals). Words
    are runs of characters other than ASCII white space, in lower case. An item of fewer than five
    words counts only as a whole text, since such phrases occur in clean documents too. Null or
    empty texts and items match nothing. Repeated rows give one result. Clean documents have
    no row.
    """
    sizes = items.select(F.col(item_col).alias("item"), _words(item_text_col).alias("words")).where("size(words) > 0")
    sizes = stored(sizes.select("item", F.size("words").alias("length"), _runs(F.col("words")).alias("runs")).distinct(),
                   "benchmark_items")
    item_runs = stored(sizes.select("item", "length", F.posexplode("runs").alias("q", "run")), "benchmark_runs")

    texts = docs.select(F.col(id_col).alias("doc"), _words(text_col).alias("words")).where("size(words) > 0")
    places = texts.select("doc", F.posexplode(_runs(F.col("words"))).alias("p", "run"))
    windows = places.join(item_runs, "run").select(
        "doc", "item", "length", F.greatest(F.col("p") - F.col("q"), F.lit(0)).alias("start")).distinct()
    windows = stored(windows, "leak_windows")

    wanted = windows.groupBy(F.col("doc").alias("id")).agg(F.collect_set(F.struct("item", "length", "start")).alias("windows"))
    cut = (texts.join(stored(wanted, "leak_documents"), F.col("doc").eqNullSafe(F.col("id")))
           .select("doc", "words", F.explode("windows").alias("w"))
           .select("doc", "w.item", "w.start", _runs(F.slice("words", F.col("w.start") + 1, F.col("w.length"))).alias("runs")))
    cut = stored(cut.withColumn("blocks", _blocks(F.col("runs"))), "leak_fingerprints")
    marked = sizes.select("item", F.col("runs").alias("item_runs"), _blocks(F.col("runs")).alias("item_blocks"))

    def by_block(table: DataFrame, blocks: str) -> DataFrame:
        return table.select("*", F.posexplode(blocks).alias("n", "bits"))

    near = by_block(cut, "blocks").join(by_block(marked, "item_blocks"), ["item", "n", "bits"])
    near = near.dropDuplicates(["doc", "item", "start", "runs"])
    fingerprint, other = F.array_join("blocks", ""), F.array_join("item_blocks", "")
    distance = F.size(F.filter(F.arrays_zip(F.split(fingerprint, "").alias("a"), F.split(other, "").alias("b")),
                               lambda x: x["a"] != x["b"]))
    checked = near.where(distance <= RADIUS).withColumn("similarity", _weighted_similarity(F.col("runs"), F.col("item_runs")))
    best = checked.where(F.col("similarity") >= threshold).groupBy("doc", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
    return best.select(F.col("doc").alias(id_col), F.col("item").alias(item_col),
                       (-F.col("best.before")).cast("long").alias("start"), F.col("best.similarity").alias("similarity"))


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item.

    Each text is judged by itself, so ids may be missing or repeated.
    """
    digest = F.xxhash64(text_col)
    texts = docs.select(digest.alias("digest"), F.col(text_col).alias("text"))
    leaks = stored(find_leaks(texts, items, id_col="digest").select(F.col("digest").alias("__leak")).distinct(), "leaking_texts")
    return docs.join(leaks, digest == F.col("__leak"), "left_anti")
