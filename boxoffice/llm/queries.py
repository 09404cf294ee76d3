"""The operators of this package applied to the whole tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from boxoffice.llm.decontamination import find_leaks
from boxoffice.llm.licenses import scan_licenses
from boxoffice.llm.main_text import extract_main_text
from boxoffice.llm.near_duplicates import near_duplicate_groups
from boxoffice.llm.packing import pack_documents
from boxoffice.llm.quality import rate_documents
from boxoffice.llm.repeated_passages import remove_repeats
from boxoffice.llm.secret_scan import scan_secrets
from boxoffice.llm.surrogates import replace_personal_data
from boxoffice.llm.token_counts import count_tokens
from boxoffice.llm.url_filter import judge_urls, labelled_urls, train


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level tokenizer's JSON file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(table(spark, folder, "documents"), word_tokenizer())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), word_tokenizer())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return rate_documents(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    return scan_secrets(table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced, under the secret key that SURROGATE_KEY must hold."""
    return replace_personal_data(table(spark, folder, "documents"), os.environ["SURROGATE_KEY"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept_text")


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the rule that fits it and the verdict."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES, train(labelled_urls(spark)))
