"""Token ids of whole texts from cached pieces, for tokenizers that drop white space.

Where a tokenizer never joins characters across white space, the ids of a text are
the ids of its white-space-delimited pieces in order. Each Python worker keeps the
ids of the pieces it has met, so a text costs a table lookup per piece, and only
pieces new to the worker reach the tokenizer.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from boxoffice.llm.wordhash import Words

# Pieces a worker keeps before it starts afresh; about 35 bytes each.
CACHE_PIECES = 4_000_000


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its JSON file, refused if white space matters to it."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    for left, right in (("a", "b"), ("don", "'t"), ("e", "́"), ("1", "2"), ("(", ")"), ("x", "é!")):
        for blank in (" ", "\n", "\t \x0b"):
            if ids(f"{left}{blank}{right}") != ids(left) + ids(right):
                raise ValueError("this tokenizer's ids depend on white space between words")
    return tokenizer


class PieceIds:
    """The token ids of pieces by their 64-bit hash, filled on demand.

    Hashes are kept in a few sorted arrays of growing size, so that adding pieces
    rarely copies the large ones.
    """

    def __init__(self, definition: str, limit: int = CACHE_PIECES):
        self.tokenizer = load_tokenizer(definition)
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.known: list[tuple[np.ndarray, np.ndarray]] = []
        self.begin = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slots of sorted hashes, -1 where unknown."""
        slot = np.full(len(keys), -1, np.int64)
        for hashes, slots in self.known:
            at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
            slot = np.where(hashes[at] == keys, slots[at], slot)
        return slot

    def _add(self, keys: np.ndarray, ids: list[list[int]]) -> np.ndarray:
        """New slots for sorted hashes."""
        slots = np.arange(len(self.begin) - 1, len(self.begin) - 1 + len(keys), dtype=np.uint32)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), self.ids.dtype, int(sizes.sum()))
        self.begin = np.concatenate((self.begin, self.begin[-1] + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, flat))
        level = keys, slots
        while self.known and len(self.known[-1][0]) <= 2 * len(level[0]):
            both = [np.concatenate(x) for x in zip(self.known.pop(), level)]
            order = np.argsort(both[0], kind="stable")
            level = both[0][order], both[1][order]
        self.known.append(level)
        return slots

    def slots(self, words: Words, which: np.ndarray | None = None) -> np.ndarray:
        """A slot of this cache for each word (or for the words ``which``), valid until the next call."""
        if len(self.begin) > self.limit:
            self._clear()
        hashes = words.hash if which is None else words.hash[which]
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        slot = self._find(distinct)
        new = np.flatnonzero(slot < 0)
        if len(new):
            at = at[new] if which is None else which[at[new]]
            raw = words.data.tobytes()
            texts = [raw[s:e].decode() for s, e in zip(words.start[at].tolist(), words.end[at].tolist())]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            slot[new] = self._add(distinct[new], [e.ids for e in found])
        return slot[back]

    def lengths(self, slots: np.ndarray) -> np.ndarray:
        return self.begin[slots + 1] - self.begin[slots]

    def gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slots in order, and where each slot's ids begin (with the total at the end)."""
        sizes = self.lengths(slots)
        start = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(self.begin[slots] - start[:-1], sizes) + np.arange(start[-1])
        return self.ids[source], start


_caches: dict[int, PieceIds] = {}


def worker_cache(definition: str) -> PieceIds:
    """This Python worker's cache for a tokenizer, kept from task to task."""
    key = hash(definition)
    if key not in _caches:
        _caches.clear()
        _caches[key] = PieceIds(definition)
    return _caches[key]
