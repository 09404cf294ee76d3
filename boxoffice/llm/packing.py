"""Packing documents into training sequences by the sum-of-squares rule.

Every document becomes one piece of tokens (longer ones are cut at the sequence
length). Each piece goes to the open sequence, or to a new one, for which the sum
over all gaps of the squared number of open sequences with that gap becomes
smallest. This keeps gaps of every size available, so later pieces fill them.

Spark tasks pack bounded groups of pieces on their own. Sequences that a group
leaves partly empty are packed once more, as units, with those of other groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.storage import stored
from boxoffice.llm.tokenizing import worker_cache
from boxoffice.llm.wordhash import words_of

# Pieces (first pass) or partly filled sequences (second pass) in one packing task.
GROUP_ROWS = 50_000


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset for each size (1 to ``capacity``), largest first, ties in the given order."""
    count = np.zeros(capacity + 1, np.int64)      # open bins by gap; a full bin is not open
    open_bins: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    bins = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    used = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        after = count[:capacity + 1 - size].copy()           # bins that already have the gap left over
        after[0] = 0
        change = 2 * (after - count[size:]) + 2              # of the sum, for each gap from size up
        change[0] -= 1                                       # a gap closed for good
        change[count[size:] == 0] = np.iinfo(np.int64).max
        new = 2 * after[-1] + 1 if size < capacity else 0    # a new bin had no gap counted before
        best = int(np.argmin(change))
        if change[best] <= new:
            gap = best + size
            bins[i], offsets[i] = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap = capacity
            bins[i], offsets[i] = used, 0
            used += 1
        if gap > size:
            count[gap - size] += 1
            open_bins[gap - size].append((int(bins[i]), int(offsets[i]) + size))
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ids followed by ``end_id``, cut into pieces of ``capacity``: place, length, checksum."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(shared.value)
        for batch in batches:
            for words in words_of(batch.column(1)):
                ids, begin = cache.gather(cache.slots(words))
                at = begin[words.first]
                rows, piece, start, length, crc = [], [], [], [], []
                for row in range(len(at) - 1):
                    whole = np.append(ids[at[row]:at[row + 1]], end_id).astype("<u4")
                    for lo in range(0, len(whole), capacity):
                        part = whole[lo:lo + capacity]
                        rows.append(words.row + row)
                        piece.append(lo // capacity)
                        start.append(lo)
                        length.append(len(part))
                        crc.append(zlib.crc32(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                    names=[id_col, "piece", "start", "length", "ids_crc32"])

    source = docs.select(id_col, text_col)
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def _pack_groups(rows: DataFrame, keys: list[str], size: str, bin_name: str, offset: str, capacity: int) -> DataFrame:
    """Pack groups of about ``GROUP_ROWS`` rows; bins are numbered apart from those of other groups."""
    groups = max(1, -(-rows.count() // GROUP_ROWS))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(keys, kind="stable")
        bins, offsets = sum_of_squares(frame[size].to_numpy(), capacity)
        return frame.assign(**{bin_name: frame["pack_group"] * (1 << 32) + bins, offset: offsets})

    rows = rows.withColumn("pack_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return (rows.groupBy("pack_group").applyInPandas(pack, f"{fields}, `{bin_name}` long, `{offset}` long")
            .drop("pack_group"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens into sequences of at most ``capacity`` tokens.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` (its place there, without
    gaps from 0). A null or empty text is the end id alone. Repeated rows are packed
    once each. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "token_pieces")
    placed = stored(_pack_groups(pieces, [id_col, "piece", "start", "ids_crc32"], "length", "bin", "in_bin", capacity),
                    "packed_pieces")
    bins = placed.groupBy("bin").agg(F.sum("length").alias("load"))
    joined = _pack_groups(stored(bins.where(F.col("load") < capacity), "open_sequences"), ["bin"], "load",
                          "sequence", "shift", capacity)
    moved = F.col("sequence").isNotNull()
    return placed.join(joined.drop("load"), "bin", "left").select(
        id_col, "piece", "start", "length", "ids_crc32",
        # Odd numbers for sequences of the second pass, even ones for those that were full before.
        F.when(moved, F.col("sequence") * 2 + 1).otherwise(F.col("bin") * 2).alias("sequence_id"),
        (F.col("in_bin") + F.coalesce("shift", F.lit(0))).alias("offset"))
