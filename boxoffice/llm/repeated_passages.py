"""Removal of passages that an earlier document already has, found by fixed-block anchors.

Every document's words are cut into blocks of ``BLOCK`` words that do not overlap; they are
the index. Every run of ``BLOCK`` words probes it. A repeated passage of ``WINDOW`` words or
more covers a whole block, so it always has such an anchor. Around anchors the hits are
extended: windows of ``WINDOW`` words are compared exactly, and neighbouring repeated windows
together make up the maximal repeat.

Hashes travel in packed arrays, a slice of documents at a time, to the task that owns their
part of the hash space. Its findings travel back in the same way, to the task that gathers
those of a part of the documents; no pairs of documents are ever formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.storage import stored
from boxoffice.llm.wordhash import Words, mix, pack, unpack, words_of

BLOCK, WINDOW = 7, 13
_LAST = np.iinfo(np.int64).max
_MESSAGE = "part int, found binary, docs binary, counts binary, places binary"
_FOUND = "doc long, found binary"


def _messages(keys: np.ndarray, found: np.ndarray, docs: np.ndarray, places: np.ndarray | None, parts: int) -> pa.RecordBatch:
    """One row for each part of the space of ``keys``, which are hashes; ``docs`` has equal ids together."""
    part = (keys >> np.uint64(40)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    columns: list[list] = [[], [], [], [], []]
    for p in np.flatnonzero(np.diff(edges)).tolist():
        rows = order[edges[p]:edges[p + 1]]
        own = docs[rows]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        row = (p, pack(found[rows]), pack(own[first]), pack(np.diff(np.append(first, len(own))).astype(np.uint32)),
               pack(places[rows].astype(np.uint32)) if places is not None else b"")
        for column, value in zip(columns, row):
            column.append(value)
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["part", "found", "docs", "counts", "places"])


def _received(batches: Iterator[pa.RecordBatch], kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What all messages of a part hold: findings or hashes, their documents, and places if sent."""
    found, docs, places = [np.zeros(0, kind)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for batch in batches:
        for f, d, c, p in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
            found.append(unpack(f, kind))
            docs.append(np.repeat(unpack(d, np.int64), unpack(c, np.uint32)))
            if p:
                places.append(unpack(p, np.uint32))
    return np.concatenate(found), np.concatenate(docs), np.concatenate(places)


def _answers(kind: type, choose: Callable, parts: int) -> Callable:
    """Reads all messages of a part of the hashes and sends what ``choose`` finds to the documents' parts."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, place = _received(batches, kind)
        if not len(key):
            return
        order = np.argsort(key)
        key, doc = key[order], doc[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        doc, value = choose(key, doc, place[order] if len(place) else place, first)
        order = np.argsort(doc, kind="stable")
        doc = doc[order]
        yield _messages(mix(doc.view(np.uint64)), value[order], doc, None, parts)

    return answer


def _by_document(found: DataFrame, kind: type, parts: int) -> DataFrame:
    """One row for each document that something was found in."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, doc, _ = _received(batches, kind)
        order = np.argsort(doc, kind="stable")
        doc, value = doc[order], value[order]
        edges = np.append(np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else [], len(doc)).astype(np.int64)
        for lo in range(0, len(edges) - 1, 20_000):
            at = edges[lo:lo + 20_001]
            yield pa.RecordBatch.from_arrays([pa.array(doc[at[:-1]]), pa.array([value[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                                             names=["doc", "found"])

    return found.repartitionById(parts, F.col("part")).mapInArrow(gather, _FOUND)


def _anchors(key, doc, place, first):
    """Probes of a block in an earlier document, and blocks that a later document has."""
    sizes = np.diff(np.append(first, len(key)))
    block = place % BLOCK == 0
    earliest = np.repeat(np.minimum.reduceat(np.where(block, doc, _LAST), first), sizes)
    latest = np.repeat(np.maximum.reduceat(doc, first), sizes)
    hit = (earliest < doc) | (block & (doc < latest))
    return doc[hit], place[hit]


def _repeats(key, doc, place, first):
    """Windows that an earlier document has too."""
    again = doc > np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(key))))
    return doc[again], key[again]


def _listed(found: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and the row of each."""
    values = [np.frombuffer(x or b"", kind) for x in found.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *values]), np.repeat(np.arange(len(values)), [len(v) for v in values])


def _marked_windows(words: Words, found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of the windows that cover an anchor."""
    places, rows = _listed(found, np.uint32)
    hashes, owner, place = words.windows(WINDOW)
    marked = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(marked, words.first[rows] + np.minimum(places.astype(np.int64), words.counts[rows]), 1)
    total = np.concatenate(([0], np.cumsum(marked)))
    at = words.first[owner] + place
    near = total[at + WINDOW - BLOCK + 1] > total[at]
    return hashes[near], owner[near]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``kept_text``, ``n_words``, ``n_removed`` and ``kept_sha256`` of every document.

    A word goes when a window of 13 words covers it whose words also stand, in the same order,
    in a document with a smaller id. Windows are judged on the texts as given. Words are runs
    of bytes other than ASCII white space; kept ones are joined by one space. A null or empty
    text has no words. Ids are whole numbers; a null id counts as the largest. Rows with equal
    ids do not remove anything from each other. One row per input row.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key: Column = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                hashes, owner, place = words.windows(BLOCK)
                yield _messages(hashes, hashes.astype(np.uint32), ids[words.row + owner], place, parts)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                hashes, owner = _marked_windows(words, batch.column(2).slice(words.row, len(words.counts)))
                yield _messages(hashes, hashes, ids[words.row + owner], None, parts)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                rows = batch.slice(words.row, len(words.counts))
                gone, gone_row = _listed(rows.column(2), np.uint64)
                hashes, owner, place = words.windows(WINDOW)
                # A window counts only where its own document was told to drop it.
                hit = np.isin(mix(hashes + mix(owner.astype(np.uint64))), mix(gone + mix(gone_row.astype(np.uint64))))
                cover = np.zeros(len(words.hash) + WINDOW + 1, np.int64)
                start = (words.first[owner] + place)[hit]
                np.add.at(cover, start, 1)
                np.add.at(cover, start + WINDOW, -1)
                drop = np.cumsum(cover)[:len(words.hash)] > 0
                removed = np.bincount(words.owner()[drop], minlength=len(words.counts))
                raw, kept = words.data.tobytes(), []
                for d in range(len(words.counts)):
                    own = raw[words.text_start[d]:words.text_start[d + 1]].split()
                    if removed[d]:
                        own = [w for w, x in zip(own, drop[words.first[d]:words.first[d + 1]].tolist()) if not x]
                    kept.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words.counts), pa.array(removed),
                     pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                    names=["key", "kept_text", "n_words", "n_removed", "kept_sha256"])

    anchors = (texts.mapInArrow(probe, _MESSAGE).repartitionById(parts, F.col("part"))
               .mapInArrow(_answers(np.uint32, _anchors, parts), _MESSAGE))
    anchors = stored(_by_document(anchors, np.uint32, parts), "anchors")
    # Both joins below read the same exchange of the texts.
    windows = texts.join(anchors, F.col("key") == F.col("doc")).select("key", "text", "found").mapInArrow(extend, _MESSAGE)
    repeats = windows.repartitionById(parts, F.col("part")).mapInArrow(_answers(np.uint64, _repeats, parts), _MESSAGE)
    repeats = _by_document(repeats, np.uint64, parts)
    out = texts.join(repeats, F.col("key") == F.col("doc"), "left").select("key", "text", "found").mapInArrow(
        remove, "key long, kept_text string, n_words long, n_removed long, kept_sha256 string")
    return out.select(F.when(F.col("key") != _LAST, F.col("key")).alias(id_col), "n_words", "n_removed", "kept_sha256", "kept_text")
