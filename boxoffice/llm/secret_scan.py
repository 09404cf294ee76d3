"""Secret scans with an incremental ledger of scanned contents.

A text is known by its SHA-256 digest. The ledger remembers which digests were scanned
with which version of each rule, and what was found. A run scans one copy of every
digest with the rules it has not met, adds the findings to the ledger, and joins them
back to all documents that hold the text, under whatever path or version.

Everything here is DataFrame functions, so the scan stays in the JVM.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.storage import stored
from boxoffice.session import new_output_dir


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` that do not overlap; ``least`` characters in group ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        text = f"{self.pattern}\n{self.group}\n{self.least}"
        return f"{self.kind}:{hashlib.sha256(text.encode()).hexdigest()[:16]}"


_NAMES = "password|passwd|secret|token|api_?key"
# A key block: its first line and all up to the last one. If that is missing: headers, lines or
# runs of base64, and a shorter last line. Line breaks may be escaped, as in JSON.
_KEY = r"[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
_BREAK = r"(?:\s|\\[nr])"
_KEY_BLOCK = (rf"-----BEGIN {_KEY}(?:(?:[^-]|-(?!----))*+-----END {_KEY}"
              rf"|(?:{_BREAK}++(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*+)*+(?:{_BREAK}*+[A-Za-z0-9+/=]{{16,}}+)*+"
              rf"(?:(?<=[A-Za-z0-9+/=]{{16}})(?:\r?\n|\\n)[A-Za-z0-9+/=]++(?=[ \t\r]*+(?:[\n\\\"']|\z)))?)")
BASE_RULES = (
    Rule("assign", rf"""(?i)({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", _KEY_BLOCK),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]*+:[^\s/@]++@"),
)

_SPANS = "blob string, rule string, start long, end long"
_SCANNED = "blob string, rules array<string>"


def _digest(text_col: str) -> Column:
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def _find(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Spans of each rule in ``todo`` over (``blob``, ``text``, ``todo``); positions in code points."""
    scans = F.array(*(
        F.when(F.array_contains("todo", rule.version) & F.col("text").rlike(rule.pattern), F.struct(
            F.lit(rule.version).alias("rule"), F.lit(rule.least).alias("least"),
            # The text between the matches gives their positions.
            F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("value")).alias("parts")))
        for rule in rules))
    scan = texts.select("blob", F.explode(F.filter(scans, lambda x: x.isNotNull())).alias("scan"))
    parts = scan.select("blob", "scan.rule", "scan.least", F.posexplode("scan.parts").alias("n", "part"))
    before = Window.partitionBy("blob", "rule").orderBy("n")
    length = F.length("part.match")
    end = F.sum(F.length("part.gap") + F.coalesce(length, F.lit(0))).over(before)
    return (parts.select("blob", "rule", (end - length).alias("start"), end.alias("end"),
                         (F.length("part.value") >= F.col("least")).alias("long_enough"))
            .where("start is not null and long_enough").drop("long_enough"))


def scan_blobs(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan contents new to the ledger and return all spans in ``docs``: ``blob``, ``rule``, ``start``, ``end``.

    ``ledger`` is a folder that later runs are given again (by default a new one in the
    shared working folder). Findings are written before the digests are marked as scanned,
    so a run that stops in between is repeated without losing or doubling any.
    """
    spark = docs.sparkSession
    first = ledger is None
    ledger = ledger or new_output_dir(spark, "llm/secret_ledger")
    versions = F.array(*(F.lit(r.version) for r in rules))

    blobs = docs.select(id_col, _digest(text_col).alias("blob")).groupBy("blob").agg(F.min(id_col).alias("copy"))
    todo = blobs.withColumn("todo", versions)
    if not first and _exists(spark, f"{ledger}/scanned"):
        scanned = (spark.read.schema(_SCANNED).parquet(f"{ledger}/scanned").groupBy(F.col("blob").alias("seen"))
                   .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules")))
        todo = (blobs.join(scanned, F.col("blob") == F.col("seen"), "left")
                .withColumn("todo", F.array_except(versions, F.coalesce("rules", F.array().cast("array<string>"))))
                .where(F.size("todo") > 0).select("blob", "copy", "todo"))
    todo = stored(todo, "unseen_blobs")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _digest(text_col).alias("digest"))
    one = texts.join(todo, (F.col("digest") == F.col("blob")) & F.col("id").eqNullSafe(F.col("copy")))
    _find(one, rules).distinct().write.mode("append").parquet(f"{ledger}/findings")
    todo.select("blob", F.col("todo").alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")
    found = spark.read.schema(_SPANS).parquet(f"{ledger}/findings").where(F.col("rule").isin([r.version for r in rules]))
    return found.distinct() if first else found.join(blobs, "blob", "left_semi").distinct()


def _exists(spark, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def scan_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds, ``base_sha256`` is the
    digest of their spans and ``spans`` lists all spans as ``kind:start:end``, by start and
    then in the order of the rules, joined by commas. A null text counts as empty and has
    none. One row per input row, repeated ones included.
    """
    found = scan_blobs(docs, ledger, rules, id_col, text_col)
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)))
    spans = found.select("blob", F.struct("start", order[F.col("rule")].alias("rank"),
                                          F.substring_index("rule", ":", 1).alias("kind"), "end").alias("span"))
    base = [r.kind for r in BASE_RULES]

    def text(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    # The spans of one text are bounded by its length.
    per_blob = spans.groupBy("blob").agg(F.array_sort(F.collect_list("span")).alias("all"))
    per_blob = per_blob.withColumn("base", F.filter("all", lambda s: s["kind"].isin(base)))
    per_blob = stored(per_blob.select(
        "blob", *(count(k).alias(f"n_{k}") for k in base),
        text(F.col("base")).alias("base_spans"), text(F.col("all")).alias("spans")), "blob_secrets")
    return (docs.select(id_col, _digest(text_col).alias("blob")).join(per_blob, "blob", "left")
            .select(id_col, *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in base),
                    F.sha2(F.coalesce("base_spans", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def mask_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, mask: str = "[SECRET]",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; all other texts and columns stay as they are.

    Overlapping spans become one mask. A null text stays null.
    """
    cut = scan_blobs(docs, ledger, rules, id_col, text_col).groupBy(F.col("blob").alias("__blob")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("__spans"))
    cut = stored(cut, "blob_spans")
    text = F.col(text_col)
    # Copies the text up to each span that begins after the last one ended.
    state = F.aggregate(
        "__spans", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda s, x: F.when(x["start"] >= s["at"], F.struct(
            F.concat(s["text"], text.substr((s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.lit(mask)).alias("text"),
            x["end"].alias("at"))).otherwise(F.struct(s["text"].alias("text"), F.greatest(s["at"], x["end"]).alias("at"))))
    masked = F.concat(state["text"], text.substr((state["at"] + 1).cast("int"), F.length(text)))
    # Texts that no rule matches never leave the place where they are read.
    suspect = F.coalesce(text.rlike("|".join(f"(?:{r.pattern})" for r in rules)), F.lit(False))
    joined = docs.where(suspect).withColumn("__key", _digest(text_col)).join(cut, F.col("__key") == F.col("__blob"), "left")
    changed = joined.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(masked)).select(*docs.columns)
    return docs.where(~suspect).union(changed)
