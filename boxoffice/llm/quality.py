"""Quality rules: text statistics and the perplexity of a character n-gram model per language.

1. Spark counts the byte 5-grams of every document by language; each task adds up
   its own before anything is shuffled.
2. DataFrame steps turn the counts into an interpolated Kneser-Ney model with three
   discounts per order. It holds every n-gram of every language, so a rare language is
   known as well as its texts allow, and the model grows with the corpus.
3. The model is broadcast as sorted arrays (16 bytes for each n-gram and context) and every
   document is scored with it.
4. A document is rejected when its log-perplexity lies far outside the middle half of
   its language's documents, on either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.storage import stored
from boxoffice.llm.wordhash import LOWER, Words, hash_words, mix, words_of

ORDER = 5
# Widths of the middle half that a document may lie outside it.
BAND_WIDTH = 3.0
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Letters in lower case, digits as 0, white space as one kind of blank.
_FOLD = LOWER.copy()
_FOLD[ord("0"):ord("9") + 1] = ord("0")
_FOLD[0x09:0x0E] = 0x20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Counts per document of a slice; see ``rate_documents`` for their meaning."""
    docs = len(words.first) - 1
    data, owner = words.data, words.owner()

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[words.text_start[1:]] - total[words.text_start[:-1]]

    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = np.bincount(owner, letters[words.end] - letters[words.start], docs).astype(np.int64)

    breaks = np.flatnonzero(data == 0x0A)
    begin = np.union1d(words.text_start[:-1], breaks + 1)
    end = np.searchsorted(breaks, begin)
    text_end = words.text_start[np.minimum(np.searchsorted(words.text_start, begin, "right"), docs)]
    stop = np.minimum(np.append(breaks, len(data))[end], text_end)
    filled = np.searchsorted(words.start, begin) < np.searchsorted(words.start, stop)
    begin, stop = begin[filled], stop[filled]
    line_owner = np.searchsorted(words.text_start, begin, "right") - 1
    lines = mix(hash_words(data, begin, stop) + line_owner.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    same = np.bincount(line_owner, minlength=docs) - np.bincount(line_owner[first], minlength=docs)

    hashes, window_owner, place = words.windows(3)
    _, back, times = np.unique(mix(hashes + window_owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = (words.first[window_owner] + place)[times[back] > 1]
    covered = np.zeros(len(owner) + 3, bool)
    for j in range(3):
        covered[again + j] = True
    repeated = np.bincount(owner[covered[:len(owner)]], minlength=docs)
    return {"n_words": words.counts, "word_chars": chars, "n_symbols": per_text(_SYMBOL[data]),
            "n_dup_lines": same, "n_repeat_words": repeated}


def _grams(words: Words, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``ORDER`` bytes within a text, below its language's number, and its document."""
    data = _FOLD[words.data].astype(np.uint64)
    n = len(data) - ORDER + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(language)), np.diff(words.text_start))
    gram = language.astype(np.uint64)[owner[:n]]
    for j in range(ORDER):
        gram = (gram << np.uint64(8)) | data[j:j + n]
    inside = owner[:n] == owner[ORDER - 1:]
    return gram[inside], owner[:n][inside]


def _language_numbers(batch: pa.Array, numbers: dict[str, int]) -> np.ndarray:
    return np.fromiter((numbers.get(x, 0) for x in batch.to_pylist()), np.int64, len(batch))


def number_languages(docs: DataFrame, lang_col: str) -> dict[str, int]:
    """Numbers from 1 for all languages; documents without one have number 0."""
    rows = docs.select(F.col(lang_col).alias("lang")).where("lang is not null").distinct().collect()
    return {r["lang"]: i for i, r in enumerate(sorted(rows), 1)}


def count_grams(docs: DataFrame, numbers: dict[str, int], text_col: str, lang_col: str) -> DataFrame:
    """``gram`` (language number and bytes) and ``n`` over every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([k for k, _ in parts])
            distinct, back = np.unique(keys, return_inverse=True)
            return distinct, np.bincount(back, np.concatenate([c for _, c in parts])).astype(np.int64)

        for batch in batches:
            for words in words_of(batch.column(0)):
                language = _language_numbers(batch.column(1).slice(words.row, len(words.counts)), numbers)
                parts.append(np.unique(_grams(words, language)[0], return_counts=True))
                if len(parts) >= 16:
                    parts = [merged()]
        if parts:
            keys, counts = merged()
            for i in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[i:i + 100_000].astype(np.int64)),
                                                  pa.array(counts[i:i + 100_000])], names=["gram", "n"])

    return (docs.select(text_col, lang_col).mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _shorter(key: np.ndarray, k: int) -> np.ndarray:
    """N-grams of order ``k`` without their first byte."""
    return ((key >> np.uint64(8 * k)) << np.uint64(8 * (k - 1))) | (key & np.uint64((1 << 8 * (k - 1)) - 1))


@dataclass
class GramModel:
    """Per order: sorted n-grams with log-probabilities, sorted contexts with log back-off weights."""

    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]

    def log_probability(self, key: np.ndarray, k: int = ORDER) -> np.ndarray:
        """Of the last byte of each n-gram of order ``k`` after the bytes before it."""
        if k == 0:
            return np.full(len(key), -np.log(256))
        found, out = _lookup(self.grams[k], key)
        rest = np.flatnonzero(~found)
        if len(rest):
            known, weight = _lookup(self.contexts[k], key[rest] >> np.uint64(8))
            out[rest] = np.where(known, weight, 0) + self.log_probability(_shorter(key[rest], k), k - 1)
        return out


def _lookup(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table[0]):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return table[0][at] == keys, table[1][at]


def _sorted_table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys, values = (column.to_numpy() for column in rows.toArrow().columns)
    order = np.argsort(keys)
    return keys[order].astype(np.uint64), values[order].astype(np.float64)


def fit_model(counts: DataFrame) -> GramModel:
    """The interpolated Kneser-Ney model of 5-gram counts (``gram``, ``n``)."""
    orders = {ORDER: stored(counts, "grams")}
    for k in range(ORDER, 1, -1):  # a shorter n-gram counts the different bytes seen before it
        language, last = F.shiftright("gram", 8 * k), F.col("gram").bitwiseAND(F.lit((1 << 8 * (k - 1)) - 1))
        short = F.shiftleft(language, 8 * (k - 1)).bitwiseOR(last)
        orders[k - 1] = stored(orders[k].groupBy(short.alias("gram")).agg(F.count("*").alias("n")), "grams")

    model = GramModel({}, {})
    for k in range(1, ORDER + 1):
        table = orders[k]
        t = table.agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4))).first()
        n1, n2, n3, n4 = (max(1, t[f"n{i}"]) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        d1, d2, d3 = (min(max(i - (i + 1) * y * more / less, 0.1), i - 0.1)
                      for i, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        discounted = F.col("n") - F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        rows = table.select("gram", "n", F.shiftright("gram", 8).alias("context"), discounted.alias("own"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("own").alias("own"))
        model.contexts[k] = _sorted_table(contexts.select("context", F.log(1 - F.col("own") / F.col("total"))))
        own = rows.join(contexts.select("context", "total"), "context")
        key, value = _sorted_table(own.select("gram", F.col("own") / F.col("total")))
        weight = _lookup(model.contexts[k], key >> np.uint64(8))[1]
        model.grams[k] = key, np.log(value + np.exp(weight + model.log_probability(_shorter(key, k), k - 1)))
    return model


def _measure(words: Words, language: np.ndarray, model: GramModel) -> dict[str, np.ndarray]:
    out = text_statistics(words)
    grams, owner = _grams(words, language)
    n = np.bincount(owner, minlength=len(language))
    total = np.bincount(owner, model.log_probability(grams), len(language))
    out["log_perplexity"] = np.where(n > 0, -total / np.maximum(n, 1), np.nan)
    out["language"] = language
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
        100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
    return out


_MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "base_failed": "boolean", "log_perplexity": "double", "language": "long"}


class QualityRules:
    """The rules fitted to a corpus: a language model and a band of log-perplexity per language."""

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"):
        self.columns = id_col, text_col, lang_col
        self.numbers = number_languages(docs, lang_col)
        spark = docs.sparkSession
        model = fit_model(count_grams(docs, self.numbers, text_col, lang_col))
        self.shared = spark.sparkContext.broadcast((model, self.numbers))
        self.measures = stored(self._measured(docs), "quality_measures")
        # Copies of a text count once, or they could narrow the band of a rare language to nothing.
        quarters = (self.measures.where("not base_failed and not isnan(log_perplexity)")
                    .select("language", "log_perplexity").distinct().groupBy("language")
                    .agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q")).collect())
        self.bands = {r["language"]: (r["q"][1] - BAND_WIDTH * (r["q"][2] - r["q"][0]),
                                      r["q"][1] + BAND_WIDTH * (r["q"][2] - r["q"][0])) for r in quarters}

    def _measured(self, docs: DataFrame) -> DataFrame:
        shared, id_col = self.shared, self.columns[0]

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, numbers = shared.value
            for batch in batches:
                for words in words_of(batch.column(1)):
                    rows = batch.slice(words.row, len(words.counts))
                    found = _measure(words, _language_numbers(rows.column(2), numbers), model)
                    yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(found[c]) for c in _MEASURES)],
                                                     names=[id_col, *_MEASURES])

        source = docs.select(*self.columns)
        kind = source.schema[0].dataType.simpleString()
        return source.mapInArrow(measure, f"`{id_col}` {kind}, "
                                 + ", ".join(f"{c} {t}" for c, t in _MEASURES.items()))

    def ratings(self) -> DataFrame:
        """The measures of every document with ``kept``."""
        bands = self.measures.sparkSession.createDataFrame(
            [(k, *band) for k, band in self.bands.items()], "language long, low double, high double")
        inside = F.col("log_perplexity").between(F.col("low"), F.col("high"))
        return self.measures.join(F.broadcast(bands), "language", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).select(
            self.columns[0], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "log_perplexity")

    def filter(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that pass, unchanged. Texts are scored where they are read: nothing is shuffled."""
        shared, bands = self.shared, self.bands
        names = list(docs.columns)
        text, lang = (names.index(c) for c in self.columns[1:])

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, numbers = shared.value
            for batch in batches:
                for words in words_of(batch.column(text)):
                    rows = batch.slice(words.row, len(words.counts))
                    found = _measure(words, _language_numbers(rows.column(lang), numbers), model)
                    low, high = np.array([bands.get(k, (np.nan, np.nan)) for k in found["language"].tolist()]).T
                    inside = (found["log_perplexity"] >= low) & (found["log_perplexity"] <= high)
                    yield rows.filter(pa.array(inside & ~found["base_failed"]))

        return docs.mapInArrow(keep, docs.schema)


def rate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document.

    Words are runs of bytes other than ASCII white space. ``word_chars``: code points in
    words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words in 3-word windows found twice or
    more in the text. ``base_failed``: under 50 words, or more than half of them repeated
    like that. ``kept`` also needs a log-perplexity inside the language's band. A null or
    empty text has no words and fails; documents without a language are rated as one language. One row per
    input row; an empty table gives an empty result.
    """
    return QualityRules(docs, id_col, text_col, lang_col).ratings()
