"""Main text of web pages, chosen block by block with a recurrent labeller.

The labeller is trained in the job on a bounded sample of pages (``sample_pages``), whose
blocks get their labels from the elements around them. It then labels every block of every
page from its tag path, words and neighbours, also where pages lack telling elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.block_labeller import BlockLabeller, vectors
from boxoffice.llm.html_blocks import Block, read_blocks


def sample_label(block: Block) -> bool:
    """Whether a training block counts as main text."""
    return not block.place.aside and (block.place.article or len(block.text.split()) > 10)


def train_labeller(pages: DataFrame, html_col: str, sample_pages: int) -> BlockLabeller:
    """A labeller fitted to ``sample_pages`` pages, the same ones in every run."""
    keyed = pages.where(F.col(html_col).isNotNull()).select(F.xxhash64(html_col).alias("order"), html_col)
    # Only hashes are sorted, and copies of a page count once, so little reaches the driver.
    chosen = [r[0] for r in keyed.select("order").distinct().orderBy("order").limit(sample_pages).collect()]
    rows = keyed.where(F.col("order") <= max(chosen, default=0)).dropDuplicates(["order"]).orderBy("order").select(html_col).collect()
    blocks = [read_blocks(r[0]) for r in rows]
    labels = [np.array([sample_label(b) for b in page], np.float32) for page in blocks]
    return BlockLabeller.fresh().fit([vectors(b) for b in blocks], labels)


def extract_main_text(pages: DataFrame, sample_pages: int = 400, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``text`` (the main blocks of a page, joined by spaces) and ``n_chars`` of every page.

    Text that browsers do not show as such (in scripts, styles, templates or drawings) is never part of it.
    Character references are decoded and white space within a block becomes one space. A null
    or empty page has an empty text. One row per input row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_labeller(pages, html_col, sample_pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                rows = batch.slice(lo, 256)
                blocks = [read_blocks(html) for html in rows.column(2).to_pylist()]
                chosen = shared.value.probabilities([vectors(b) for b in blocks])
                texts = [" ".join(b.text for b, p in zip(page, likely) if p > 0.5) for page, likely in zip(blocks, chosen)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=[id_col, url_col, "text", "n_chars"])

    source = pages.select(id_col, url_col, html_col)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:2])
    return source.mapInArrow(extract, f"{kinds}, text string, n_chars long")
