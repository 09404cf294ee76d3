"""Hard negatives for contrastive training: threshold joins of anchors with all vectors.

For an anchor, its *positives* are the best-scoring vectors of its own label. The negatives
of a positive are the best ones of other labels that score between a share of the positive's
score and that score. Both are *windows* of scores that want a few vectors each.

1. Every window starts with a high lower bound. The windows that a join does not fill are
   joined again with a lower one, down to their last, so few pairs are looked at for anchors
   with close neighbours.
2. A block of anchors is an inverted index from dimensions to anchors, strongest dimensions
   first. With a lower bound t, an anchor is left out of all dimensions from the place on
   where the norm of its remaining part, times the largest norm of any vector, is below t:
   a vector that shares none of the indexed part can't reach t.
3. A vector's partial scores add up over the indexed dimensions. The norms of both remaining
   parts bound what is missing, which prunes most pairs; the others are scored in full.

Vectors stay where they are. Anchors travel to them in broadcast blocks of bounded size, and
every task returns at most the wanted number of vectors for a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.storage import stored

MOST_ANCHORS = 16384  # in a broadcast
TILE_ROWS, TILE_ANCHORS = 2048, 2048  # partial scores held at once
STEP = 8  # dimensions added up at once
# Lower bounds of the positives' windows, as shares of the anchor's score with itself.
POSITIVE_SHARES = (0.75, 0.25)
FIRST_NEGATIVE_PERCENT = 95


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """List values as rows of ``width`` numbers; missing ones are 0."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(lists.offsets.to_numpy())
    if len(values) == len(lists) * width and (sizes == width).all():
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[row[inside], place[inside]] = values[inside]
    return out


@dataclass
class Search:
    """Windows of a block of anchors: one row per anchor, one column of ``low`` and ``high`` per window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    wanted: int


class Index:
    """Anchors by dimension, without the dimensions that the lower bounds make needless."""

    def __init__(self, vectors: np.ndarray, bound: np.ndarray, largest_norm: float):
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        vectors = vectors[:, self.order]
        n, d = vectors.shape
        energy = np.zeros((n, d + 1))
        energy[:, :d] = np.cumsum(np.square(vectors)[:, ::-1], axis=1)[:, ::-1]
        cuts = np.append(np.arange(0, d, STEP), d)
        rest = np.sqrt(energy[:, cuts])
        needless = rest * largest_norm < bound[:, None]
        needless[:, -1] = True  # nothing is left behind the last dimension
        cut = np.argmax(needless, axis=1)
        self.anchor = np.argsort(-cut, kind="stable")  # those in most dimensions first
        cut = cut[self.anchor]
        exact = np.float32 if largest_norm * rest[:, 0].max(initial=0) < 2 ** 23 else np.float64
        self.vectors = vectors[self.anchor].astype(exact)
        self.rest = rest[self.anchor, cut]
        self.steps = [(cuts[k], cuts[k + 1], int((cut > k).sum())) for k in range(len(cuts) - 1)]
        self.groups = [(int(cuts[k]), slice(*np.searchsorted(-cut, [-k, -k + 1]))) for k in np.unique(cut)]

    def pairs(self, rows: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, anchor and score of all pairs that reach the anchor's bound."""
        rows = rows[:, self.order].astype(self.vectors.dtype)
        bound = bound[self.anchor]
        partial = np.zeros((len(rows), len(self.anchor)), rows.dtype)
        for start, end, n in self.steps:
            if n:
                partial[:, :n] += rows[:, start:end] @ self.vectors[:n, start:end].T
        found = []
        for place, group in self.groups:
            missing = np.linalg.norm(rows[:, place:].astype(np.float64), axis=1)
            # One unit of slack covers the rounding of the norms; scores are whole numbers.
            reach = partial[:, group] + np.outer(missing, self.rest[group]) * (1 + 1e-9) + 1
            row, anchor = np.nonzero(reach >= bound[group])
            anchor = anchor + group.start
            score = partial[row, anchor].astype(np.float64)
            if place < rows.shape[1]:
                score += np.einsum("ij,ij->i", rows[row, place:], self.vectors[anchor, place:])
            ok = score >= bound[anchor]
            found.append((row[ok], self.anchor[anchor[ok]], score[ok]))
        return tuple(np.concatenate(c) for c in zip(*found))


class Best:
    """The best vectors found so far for the windows ``first`` to ``last`` of a search; full windows raise their bounds."""

    def __init__(self, search: Search, first: int, last: int):
        self.ids, self.labels = search.ids[first:last], search.labels[first:last]
        self.low, self.high = search.low[first:last].copy(), search.high[first:last]
        self.same_label, self.wanted = search.same_label, search.wanted
        self.parts, self.waiting = [], 0  # of window, id and score

    def add(self, ids: np.ndarray, labels: np.ndarray, anchor: np.ndarray, score: np.ndarray) -> None:
        usable = ((labels == self.labels[anchor]) == self.same_label) & (ids != self.ids[anchor])
        ids, anchor, score = ids[usable], anchor[usable], score[usable]
        for k in range(self.low.shape[1]):
            ok = (score >= self.low[anchor, k]) & (score <= self.high[anchor, k])
            if ok.any():
                self.parts.append((anchor[ok] * self.low.shape[1] + k, ids[ok], score[ok]))
                self.waiting += int(ok.sum())
        if self.waiting > self.low.size * self.wanted:
            self.reduce()

    def reduce(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the wanted number of vectors for each window; returns them."""
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        window, ids, score = (np.concatenate(c) for c in zip(none, *self.parts))
        order = np.lexsort((ids, -score, window))
        window, ids, score = window[order], ids[order], score[order]
        new = np.ones(len(order), bool)  # repeated rows count once
        new[1:] = (window[1:] != window[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])
        window, ids, score = window[new], ids[new], score[new]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        last = rank == self.wanted - 1
        self.low.ravel()[window[last]] = score[last]
        keep = rank < self.wanted
        self.parts, self.waiting = [(window[keep], ids[keep], score[keep])], 0
        return self.parts[0]


def _search(rows: DataFrame, search: Search, largest_norm: float) -> DataFrame:
    """``anchor``, ``slot`` (window), ``id``, ``score`` and ``rank`` of the best vectors in each window."""
    shared = rows.sparkSession.sparkContext.broadcast(search)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        blocks = []
        for first in range(0, len(s.ids), TILE_ANCHORS):
            best = Best(s, first, first + TILE_ANCHORS)
            blocks.append((first, best, Index(s.vectors[first:first + TILE_ANCHORS], best.low.min(axis=1), largest_norm)))
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                ids, labels, vectors = batch.slice(start, TILE_ROWS).columns
                ids, labels = ids.to_numpy(), labels.to_numpy()
                vectors = matrix(vectors, s.vectors.shape[1])
                for _, best, index in blocks:
                    row, anchor, score = index.pairs(vectors, best.low.min(axis=1))
                    best.add(ids[row], labels[row], anchor, score)
        for first, best, _ in blocks:
            window, ids, score = best.reduce()
            anchor, slot = np.divmod(window, s.low.shape[1])
            columns = s.ids[anchor + first], slot, ids, score.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "slot", "id", "score"])

    found = rows.select("id", "label", "vector").mapInArrow(scan, "anchor long, slot long, id long, score long").distinct()
    turn = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(turn)).where(F.col("rank") <= search.wanted)


def _fill(rows: DataFrame, search: Search, bounds: list[np.ndarray], largest_norm: float) -> DataFrame:
    """Windows filled with the first bounds that give them enough vectors, or with the last ones."""
    results, todo = [], np.ones(search.low.shape, bool)
    for k, low in enumerate(bounds):
        # A filled window wants nothing more: no score reaches its bound.
        some = (todo & (low <= search.high)).any(axis=1)
        turn = Search(search.ids[some], search.labels[some], search.vectors[some], np.where(todo, low, np.inf)[some],
                      search.high[some], search.same_label, search.wanted)
        found = stored(_search(rows, turn, largest_norm), "score_windows")
        if k == len(bounds) - 1:
            results.append(found)
            break
        full = found.where(F.col("rank") == search.wanted).select("anchor", "slot")
        results.append(found.join(full, ["anchor", "slot"], "left_semi").select(found.columns))
        done = full.toPandas()
        todo[np.searchsorted(search.ids, done["anchor"]), done["slot"]] = False
        if not todo.any():
            break
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    Components are cut to whole numbers after multiplying by ``scale``, so that scores (inner
    products) are exact up to 2^53. Higher scores come first, then smaller ids. A negative has
    another label and a score from ``least_percent`` of the positive's up to the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``; pairs without such negatives have no row.

    Rows take no part if the id, the label, the vector or a component is null or not finite.
    Repeated rows count once, and of different rows with one anchor's id the smallest is the
    anchor. Shorter vectors count as if filled up with zeros. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = source.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = stored(rows.withColumn("norm", norm), "search_vectors")
    sizes = rows.agg(F.max("norm").alias("norm"), F.max(F.size("vector")).alias("width"),
                     F.count(F.when(F.col("is_anchor"), 1)).alias("anchors")).first()
    anchors = stored(rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")), "anchors")

    results, blocks = [], -(-sizes["anchors"] // MOST_ANCHORS)
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").select(
            "id", "row.label", "row.vector").toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        points = matrix(table["vector"].combine_chunks(), sizes["width"])
        own = np.square(points).sum(axis=1)[:, None]
        search = Search(ids, labels, points, own, np.full((len(ids), 1), np.inf), True, positives)
        lows = [*(np.ceil(own * share) for share in POSITIVE_SHARES), np.full(own.shape, -np.inf)]
        best = _fill(rows, search, lows, sizes["norm"])

        found = best.toPandas()
        score = np.full((len(ids), positives), -np.inf)
        score[np.searchsorted(ids, found["anchor"]), found["rank"] - 1] = found["score"]
        # No score lies between a share of a negative number and that number.
        possible = score >= 0
        high = np.where(possible, score, -np.inf)
        lows = [np.where(possible, np.ceil(np.maximum(score, 0) * percent / 100), np.inf)
                for percent in (FIRST_NEGATIVE_PERCENT, least_percent)]
        negative = _fill(rows, Search(ids, labels, points, high, high, False, negatives), lows, sizes["norm"])
        positive = best.select("anchor", (F.col("rank") - 1).cast("long").alias("slot"), F.col("id").alias("positive"),
                               F.col("score").alias("positive_score"))
        results.append(negative.join(positive, ["anchor", "slot"]).select(
            F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
            F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in results:
        out = out.union(part)
    return out
