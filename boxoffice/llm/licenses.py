"""Licence notices found by diagonal voting.

Rolling hashes of ``GRAM_WORDS`` words of every text are joined with those of the
licence templates. Each hit votes for the diagonal (place in the text minus place in
the template); votes of neighbouring diagonals are merged, which tolerates words put in
or left out; and a span counts when enough of the template's words are covered.
Each task keeps only rolling hashes that some template has, by a sorted array of the
template hashes, whose size the template texts fix.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.llm.license_templates import PHRASES, TEMPLATES
from boxoffice.llm.storage import stored
from boxoffice.llm.wordhash import LOWER, NON_ALPHANUMERIC, hash_of, words_of

GRAM_WORDS = 3
# Diagonals this close belong to one span.
DRIFT = 3
# Share of a template's words that a span must cover.
MIN_SCORE = 0.7

_HIT = "array<struct<place: long, hash: long>>"


def template_grams(spark: SparkSession, templates: Mapping[str, Sequence[str]]) -> DataFrame:
    """``hash``, ``label``, ``template`` (its number), ``at`` and ``template_words`` of every template gram."""
    rows = []
    texts = [(label, text) for label, many in templates.items() for text in many]
    for number, (label, text) in enumerate(texts):
        for words in words_of(pa.array([text]), NON_ALPHANUMERIC, LOWER):
            hashes, _, place = words.windows(GRAM_WORDS)
            rows += [(int(h), label, number, int(p), len(words.hash)) for h, p in zip(hashes.view(np.int64), place)]
    return spark.createDataFrame(rows, "hash long, label string, template int, at long, template_words int")


def scan_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of every document.

    Words are runs of letters and digits (any non-ASCII character counts as a letter),
    with A-Z in lower case. ``n_base``, ``first_word`` and ``last_word`` count and bound
    the places where a phrase stands, ``base_labels`` names them; ``labels`` adds those of
    template spans, and ``score`` is the largest covered share of a template (1 where a
    phrase stands). A null or empty text has no words, no labels and score 0. Rows with
    equal id and text share their spans; one row per input row.
    """
    spark = docs.sparkSession
    grams = stored(template_grams(spark, templates), "license_grams")
    wanted = np.unique(np.array([r.hash for r in grams.select("hash").collect()], np.int64).view(np.uint64))
    names = sorted(set(phrases.values()))
    known = [(hash_of(p.split()), names.index(label)) for p, label in phrases.items()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), NON_ALPHANUMERIC, LOWER):
                docs_here = len(words.counts)
                owner = words.owner()
                place = np.arange(len(owner)) - words.first[owner]
                found, labels = [np.zeros(0, np.int64)], [set() for _ in range(docs_here)]
                for hashes, name in known:
                    n = max(0, len(owner) - len(hashes) + 1)
                    here = owner[:n] == owner[len(owner) - n:]
                    for j, h in enumerate(hashes):
                        here &= words.hash[j:j + n] == h
                    found.append(np.flatnonzero(here))
                    for d in owner[found[-1]].tolist():
                        labels[d].add(names[name])
                at = np.sort(np.concatenate(found))
                count = np.bincount(owner[at], minlength=docs_here)
                first, last = np.full(docs_here, -1), np.full(docs_here, -1)
                last[owner[at]] = place[at]
                first[owner[at[::-1]]] = place[at[::-1]]
                none = count == 0

                hashes, gram_owner, gram_place = words.windows(GRAM_WORDS)
                hit = np.flatnonzero(np.isin(hashes, wanted))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(gram_owner[hit], np.arange(docs_here + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(gram_place[hit]), pa.array(hashes[hit].view(np.int64))],
                                               ["place", "hash"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, docs_here), pa.array(words.counts), pa.array(count),
                     pa.array(first, mask=none), pa.array(last, mask=none), pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
                     lists], names=[id_col, "n_words", "n_base", "first_word", "last_word", "base", "hits"])

    source = docs.select(id_col, text_col)
    kind = source.schema[id_col].dataType.simpleString()
    read_docs = stored(source.mapInArrow(
        read, f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, base array<string>, "
              f"hits {_HIT}"), "license_hits")

    # Rows without hits need no votes; equal hit lists of one id are voted on once.
    key = F.xxhash64("hits").alias("hits_hash")
    hits = read_docs.where("size(hits) > 0").select(id_col, key, "hits").dropDuplicates([id_col, "hits_hash"])
    votes = (hits.select(id_col, "hits_hash", F.explode("hits").alias("hit"))
             .select(id_col, "hits_hash", F.col("hit.place").alias("place"), F.col("hit.hash").alias("hash"))
             .join(grams, "hash").withColumn("diagonal", F.col("place") - F.col("at")))
    diagonals = votes.groupBy(id_col, "hits_hash", "label", "template", "template_words", "diagonal").agg(
        F.collect_set("at").alias("at"))  # at most one entry per word of the template
    order = Window.partitionBy(id_col, "hits_hash", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
             .groupBy(id_col, "hits_hash", "label", "template", "template_words", "span")
             .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("at")))
    # Every gram covers its own word and those after it.
    covered = F.size(F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, a + GRAM_WORDS - 1)))))
    verified = spans.withColumn("score", covered / F.col("template_words")).where(F.col("score") >= MIN_SCORE)
    labels = verified.groupBy(F.col(id_col).alias("id"), F.col("hits_hash").alias("hash")).agg(
        F.collect_set("label").alias("found"), F.max("score").alias("best"))

    joined = read_docs.join(labels, F.col(id_col).eqNullSafe(F.col("id")) & (F.xxhash64("hits") == F.col("hash")), "left")
    both = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return joined.select(
        id_col, "n_words", "n_base", "first_word", "last_word", F.concat_ws(",", "base").alias("base_labels"),
        F.concat_ws(",", F.array_sort(both)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
