"""Which URLs to crawl: a list of host and path rules, and a classifier for all others.

A rule such as ``example.net/en/`` fits its host, all subdomains and every path that starts
with its own. The longest rule that fits decides. Other URLs go to a logistic regression on
hashed character n-grams of host and path, trained from a small table of labelled URLs.

Everything runs on Spark's own functions and its machine-learning library, inside the JVM.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.url_examples import URLS

SIZES = (3, 4, 5)  # characters in an n-gram
BUCKETS = 1 << 14
RULE_SCHEMA = "map<string,array<struct<length:int,path:string,rule:string,verdict:string>>>"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end (A-Z in lower case), and the path after it."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def _grams(part: Column, mark: str) -> Column:
    """The character n-grams of a host or path between its ends, marked so that the two don't mix."""
    text = F.concat(F.lit("^"), part, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*[of_size(n) for n in SIZES])


def labelled_urls(spark: SparkSession, lines: str = URLS) -> DataFrame:
    """``url`` and ``verdict`` from lines of ``block`` or ``allow`` and a host with its path."""
    words = F.split("line", " ")
    rows = spark.range(1).select(F.explode(F.split(F.lit(lines.strip()), "\n")).alias("line"))
    return rows.select(F.concat(F.lit("http://"), words[1]).alias("url"), words[0].alias("verdict"))


def _with_grams(urls: DataFrame, url_col: str) -> DataFrame:
    host, path = host_and_path(url_col)
    return (urls.withColumn("__host", host).withColumn("__path", path)
            .withColumn("__grams", F.concat(_grams(F.col("__host"), "h"), _grams(F.col("__path"), "p"))))


def train(labelled: DataFrame) -> PipelineModel:
    """A classifier from ``url`` and ``verdict`` (``block`` or ``allow``); rows with nulls are left out."""
    rows = _with_grams(labelled.dropna(subset=["url", "verdict"]), "url").select(
        "__grams", (F.col("verdict") == "block").cast("double").alias("__block"))
    hashing = HashingTF(inputCol="__grams", outputCol="__features", numFeatures=BUCKETS, binary=True)
    regression = LogisticRegression(featuresCol="__features", labelCol="__block", predictionCol="__blocked", regParam=0.01,
                                    maxIter=50, rawPredictionCol="__raw", probabilityCol="__probability")
    return Pipeline(stages=[hashing, regression]).fit(rows)


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of some rules (``host/path`` to verdict) that fits, as a struct; null if none does.

    Rules are looked up by the host and each of its parent domains, so their number does not
    slow down the judging of a URL.
    """
    by_host: dict[str, list[dict]] = {}
    for rule, verdict in rules.items():
        name, _, rest = rule.partition("/")
        by_host.setdefault(name, []).append({"length": len(rule), "path": f"/{rest}", "rule": rule, "verdict": verdict})
    table = F.from_json(F.lit(json.dumps(by_host)), RULE_SCHEMA)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = F.flatten(F.filter(F.transform(domains, lambda d: F.try_element_at(table, d)), lambda r: r.isNotNull()))
    return F.array_max(F.filter(found, lambda r: F.startswith(path, r["path"])))


def judge_urls(urls: DataFrame, rules: dict[str, str], model: PipelineModel, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (``block`` or ``allow``) of every URL.

    ``rule`` is null where the classifier decides. A null URL, or one without ``://``, has an empty
    host and path and no n-grams but the ends, so the classifier's view of unknown sites applies.
    One row per input row; an empty table gives none.
    """
    rows = _with_grams(urls.select(F.col(id_col).alias("__id"), F.col(url_col).alias("__url")), "__url")
    rows = model.transform(rows).withColumn("__rule", longest_rule(rules, F.col("__host"), F.col("__path")))
    guess = F.when(F.col("__blocked") == 1, "block").otherwise("allow")
    return rows.select(F.col("__id").alias(id_col), F.col("__host").alias("host"), F.col("__path").alias("path"),
                       F.col("__rule.rule").alias("rule"), F.coalesce("__rule.verdict", guess).alias("verdict"))
