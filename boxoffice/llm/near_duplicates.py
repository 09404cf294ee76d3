"""Near-duplicate documents: an exact Jaccard join over word shingles with adaptive prefixes.

All sets put their shingles in one order. Two sets with similarity t then share at least k of
their first ``n - ceil(t * n) + k`` shingles, for any k, so only these prefixes are joined.

Documents with equal sets are one node. Each node is first verified against one other, the
smallest node of most of its prefix shingles, which joins large groups of copies with as many
checks as members. In this step the order is that of hashes, with very common shingles last, and
k is a twentieth of the set, so that a passage in common does not make two texts candidates.

Nodes that still share so much with other components are looked at again. Their shingles are counted, so that the rarest come first, and k grows with the number of nodes that a prefix would
meet: it gets longer, and more of it must be shared before a pair is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.components import connected_components
from boxoffice.llm.storage import small_side, stored
from boxoffice.llm.wordhash import BLANKS, LOWER, Words, mix, rolling, words_of

SHINGLE_WORDS = 5
THRESHOLD = 80  # per cent
# A shingle is common when more than one in so many documents has it; the average length
# times this bounds the number of common shingles.
COMMON_SHARE = 1000
# A prefix of n shingles' set is long enough to show 1 + n / 20 shared ones.
MATCH_EVERY = 20
MOST_MATCHES = 16
# Nodes met in all shingles of a prefix from which on more than one of them must be shared.
USUAL_MEETINGS = 1 << 16


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, by document and hash, and where each document's begin."""
    hashes, owner, _ = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = [int(rolling(words.hash[words.first[d]:words.first[d + 1]], int(words.counts[d]))[0]) for d in short]
    hashes = np.concatenate((hashes, mix(np.array(whole, np.uint64) + np.uint64(1))))
    owner = np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(words.counts) + 1))


def _common_shingles(docs: DataFrame, text_col: str) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0), BLANKS, LOWER):
                shingles, n = np.unique(shingle_sets(words)[0], return_counts=True)
                often = (n > 1) & (n * COMMON_SHARE > len(words.counts))
                yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], names=["s", "n"])

    total = docs.count()
    rows = docs.select(text_col).mapInArrow(count, "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
    found = rows.where((F.col("n") * COMMON_SHARE > total) & (F.col("n") > 2)).select("s").toPandas()["s"]
    return np.sort(found.to_numpy().astype(np.int64).view(np.uint64))


def _nodes(docs: DataFrame, common: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``node`` (digest of the set), ``n`` (its size) and ``prefix`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), BLANKS, LOWER):
                shingles, begin = shingle_sets(words)
                late = np.isin(shingles, shared.value)
                n = np.diff(begin)
                node = mix(np.add.reduceat(np.append(mix(shingles), np.uint64(0)), begin[:-1]) + n.astype(np.uint64)) >> np.uint64(1)
                prefix = []
                for d in range(len(n)):
                    own, last = shingles[begin[d]:begin[d + 1]], late[begin[d]:begin[d + 1]]
                    own = np.concatenate((own[~last], own[last]))
                    size = len(own) - -(-THRESHOLD * len(own) // 100)
                    prefix.append(own[:size + 1 + len(own) // MATCH_EVERY] >> np.uint64(20))
                at = np.concatenate(([0], np.cumsum([len(p) for p in prefix])))
                flat = np.concatenate(prefix).astype(np.int64) if prefix else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(n)), pa.array(node.view(np.int64), mask=n == 0), pa.array(n),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat))], names=["id", "node", "n", "prefix"])

    source = docs.select(id_col, text_col)
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(read, f"id {kind}, node long, n long, prefix array<long>")


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart whose ids are missing or repeated; the smallest key has the smallest id."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def _sets(wanted: DataFrame, docs: DataFrame, columns: str) -> DataFrame:
    """``wanted`` (``copy`` and the given columns) with the shingle ``set`` of each text, read once."""
    names = [c.split()[0] for c in columns.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0), BLANKS, LOWER):
                shingles, begin = shingle_sets(words)
                rows = batch.slice(words.row, len(words.counts))
                sets = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], sets], names=[*names, "set"])

    return docs.join(small_side(wanted), "copy").select("text", *names).mapInArrow(read, f"{columns}, set array<long>")


def _verified(pairs: DataFrame, places: DataFrame, docs: DataFrame) -> DataFrame:
    """Node pairs ``a``, ``b`` with the number of shingles ``shared`` and of ``all`` in either.

    Each text is read once and its set goes to the pairs' ``b``.
    """
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("key")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("key"))).distinct()
    # A node has at most one pair for each shingle of its prefix.
    wanted = stored(ends.join(places.select("node", "copy"), "node").groupBy("copy", "node").agg(
        F.collect_list("key").alias("keys")), "wanted_sets")
    sets = stored(_sets(wanted, docs, "node long, keys array<long>"), "shingle_sets")
    one = sets.select(F.col("node").alias("a"), F.explode("keys").alias("b"), F.col("set").alias("set_a")).where("a != b")
    two = sets.where(F.array_contains("keys", F.col("node"))).select(F.col("node").alias("b"), F.col("set").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return one.join(two, "b").select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b") - shared).alias("all"))


def _open_pairs(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``nodes`` from different components that may be linked.

    Among these nodes every shingle is counted, and each set is put in order from its rarest
    shingle on. One that no other node has can't be shared, yet it fills the prefix: edited copies
    of one text that differ too much have nothing but such shingles there and meet nobody.

    Linked sets share at least t / (1 + t) of their summed sizes. So the larger one shows k of the
    shared shingles among its first ``n - t * n + k``, and the smaller one already among its first
    ``n - 2 * t / (1 + t) * n + k``. A node whose prefix would meet many others has a larger k.
    """
    sets = stored(_sets(nodes.select("copy", "node", "component"), docs, "node long, component long"), "open_sets")
    rows = sets.select("node", "component", F.size("set").alias("n"), F.explode("set").alias("shingle"))
    rows = rows.withColumn("nodes", F.count("*").over(Window.partitionBy("shingle"))).where("nodes > 1")
    own = Window.partitionBy("node")
    turn = own.orderBy("nodes", "shingle")
    met = F.col("n") - F.count("*").over(own)  # shingles that no other node has
    rows = rows.withColumn("common", F.count("*").over(own)).withColumn("place", met + F.row_number().over(turn))
    larger, smaller = (F.col("n") - F.ceil(F.col("n") * share) for share in (F.lit(THRESHOLD) / 100, F.lit(2 * THRESHOLD) / (100 + THRESHOLD)))
    rows = rows.where((F.col("common") * 100 >= F.col("n") * THRESHOLD) & (F.col("place") <= larger + MOST_MATCHES))
    meets = F.sum(F.when(F.col("place") <= larger + 1, F.col("nodes"))).over(own)
    most = F.least(F.lit(MOST_MATCHES), F.greatest(F.ceil(F.col("n") * THRESHOLD / 100), F.lit(1)))
    k = F.least(most, 1 + F.floor(F.log2(1 + F.coalesce(meets, F.lit(0)) / USUAL_MEETINGS)))
    rows = rows.withColumn("k", k.cast("int")).where(F.col("place") <= larger + F.col("k"))
    rows = stored(rows.withColumn("early", F.col("place") <= smaller + F.col("k")).drop("nodes"), "open_prefixes")

    a, b = (rows.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "n", "common", "k", "early", "place"))) for s in "ab")
    least = (F.col("n_a") + F.col("n_b")) * THRESHOLD
    # Shared shingles up to this one, and those that may follow.
    rank_a, rank_b = (F.col(f"place_{x}") - F.col(f"n_{x}") + F.col(f"common_{x}") for x in "ab")
    reach = F.least(rank_a, rank_b) + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    fits = ((F.struct("n_a", "node_a") > F.struct("n_b", "node_b")) & (F.col("component_a") != F.col("component_b"))
            & (F.col("n_b") * 100 >= F.col("n_a") * THRESHOLD) & (reach * (100 + THRESHOLD) >= least))
    met = a.join(b.where("early_b"), (a["shingle"] == b["shingle"]) & fits)
    return (met.groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"), F.least("k_a", "k_b").alias("k")).count()
            .where("count >= k").select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct runs of five words (A-Z in lower case); one with fewer
    words has its whole text as one run. Documents are linked when 100 times the size of the
    intersection is at least 80 times that of the union; ``component_id`` is the smallest id
    reachable by links. A null or empty text has no shingles and is linked with nothing. One
    row per input row.
    """
    groups = _groups_by_key(docs.select(_row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")))
    return groups.select(F.col("key.id").alias(id_col), "n_shingles", F.col("first.id").alias("component_id"))


def _groups_by_key(docs: DataFrame) -> DataFrame:
    """``key``, ``n_shingles`` and ``first``, the smallest key of the group, for rows of ``key`` and ``text``."""
    members = stored(_nodes(docs, _common_shingles(docs, "text"), "key", "text"), "shingle_prefixes")
    places = stored(members.where("node is not null").groupBy("node").agg(
        F.min("id").alias("copy"), F.first("n").alias("n")), "shingle_nodes")
    # One exchange by shingle serves the smallest nodes and the join with them.
    tokens = members.where("node is not null").select("node", F.explode("prefix").alias("token")).repartition("token").distinct()
    buckets = tokens.groupBy("token").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot != last")
    shared = stored(tokens.join(buckets.select("token", "pivot"), "token"), "shared_shingles")

    texts = docs.select(F.col("key").alias("copy"), "text")
    near = F.col("shared") * 100 >= F.col("all") * THRESHOLD
    alike = F.least("n", "m") * 100 >= F.greatest("n", "m") * THRESHOLD  # else the lengths rule a link out
    # Every node is checked against one smallest node: that of most of its shingles.
    stars = shared.where("node != pivot").groupBy("node", "pivot").agg(F.count("*").alias("matches"))
    stars = (stars.join(places.select("node", "n"), "node")
             .join(places.select(F.col("node").alias("pivot"), F.col("n").alias("m")), "pivot").where(alike)
             .groupBy(F.col("node").alias("a")).agg(F.max(F.struct("matches", "pivot")).alias("best")).select("a", F.col("best.pivot").alias("b")))
    checked = stored(_verified(stored(stars, "star_pairs"), places, texts), "checked_pairs")
    groups = connected_components(checked.where(near))

    # What is left: pairs in different components.
    rows = shared.select("token", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = rows.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("token")
    left = rows.join(mixed, "token", "left_semi").groupBy("node", "component").agg(F.count("*").alias("matches"))
    # Texts that only have a passage in common don't show enough of it, whatever the other's size.
    least = 1 + F.floor(F.ceil(F.col("n") * THRESHOLD / 100) / MATCH_EVERY)
    left = left.join(places, "node").where(F.col("matches") >= least).select("node", "component", "copy")
    left = _open_pairs(stored(left, "open_nodes"), texts)
    more = stored(_verified(stored(left, "open_pairs"), places, texts).where(near), "checked_pairs")
    groups = connected_components(checked.where(near).select("a", "b").union(more.select("a", "b")))

    placed = members.select("id", "n", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed.select("id", "n", "component"), "placed_documents")
    lowest = stored(placed.where("component is not null").groupBy(F.col("component").alias("c")).agg(F.min("id").alias("lowest")), "lowest_ids")
    return placed.join(lowest, F.col("component") == F.col("c"), "left").select(
        F.col("id").alias("key"), F.col("n").alias("n_shingles"), F.coalesce("lowest", "id").alias("first"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id.

    Documents without words are no duplicates of each other. Ids may be missing or repeated: only
    rows with equal id and text are reduced to one.
    """
    key = _row_key(id_col, text_col)
    groups = _groups_by_key(docs.select(key.alias("key"), F.col(text_col).alias("text")))
    first = stored(groups.where("key = first").select(F.col("key").alias("__kept")).distinct(), "kept_keys")
    kept = docs.withColumn("__key", key).join(first, F.col("__key") == F.col("__kept"), "left_semi")
    return kept.dropDuplicates(["__key"]).drop("__key")
