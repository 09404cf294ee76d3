"""Token counts per document: a broadcast table of frequent pieces, worker caches for the rest.

The first tier is a compact hash table (keys and lengths in two arrays) of frequent
white-space-delimited pieces: the whole words of the tokenizer's own vocabulary,
which are the most frequent words of the text it was made from, as written, with a
capital and before a comma or full stop. Its size is bounded by the vocabulary. Pieces
missing there are looked up in the worker's cache, and only new ones are tokenized.
No piece is ever shuffled: the job is one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxoffice.llm.tokenizing import load_tokenizer, worker_cache
from boxoffice.llm.wordhash import hash_of, words_of


def frequent_lengths(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Open-addressing hash table of frequent pieces: hashes (0: free) and token counts."""
    tokenizer = load_tokenizer(definition)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or "</w>"
    whole = [t.removesuffix(suffix) for t in tokenizer.get_vocab() if t.endswith(suffix)]
    whole = [t for t in whole if t.isascii() and t.isalpha()]
    pieces = sorted({p for t in whole for p in (t, t.capitalize(), t + ",", t + ".")})
    counts = [len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    bits = max(4, int(len(pieces)).bit_length() + 1)
    keys, sizes = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.uint16)
    mask = np.uint64((1 << bits) - 1)
    # A taken place is not searched further: the later piece is left to the second tier.
    hashes = hash_of(pieces) if pieces else np.zeros(0, np.uint64)
    place = (hashes & mask).astype(np.int64)
    _, first = np.unique(place, return_index=True)
    keys[place[first]] = hashes[first]
    sizes[place[first]] = np.array(counts, np.uint16)[first]
    return keys, sizes


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver; its text is
    broadcast. No begin, end or other special tokens are added, and special strings
    inside a text are treated as the tokenizer does by default. A null or empty text
    has 0 bytes and 0 tokens. Repeated rows are counted once each; other columns are
    ignored. Returns one row per input row.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, *frequent_lengths(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, keys, sizes = shared.value
        cache = worker_cache(definition)
        mask = np.uint64(len(keys) - 1)
        for batch in batches:
            for words in words_of(batch.column(1)):
                place = (words.hash & mask).astype(np.int64)
                tokens = sizes[place].astype(np.int64)
                missed = np.flatnonzero(keys[place] != words.hash)
                if len(missed):
                    tokens[missed] = cache.lengths(cache.slots(words, missed))
                total = np.concatenate(([0], np.cumsum(tokens)))
                n = total[words.first[1:]] - total[words.first[:-1]]
                ids = batch.column(0).slice(words.row, len(n))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(words.text_start)), pa.array(n), pa.array(n > limit)],
                    names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    source = docs.select(id_col, text_col)
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
