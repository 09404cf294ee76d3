"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of a group are the leaves of a tree in which every three neighbours become the digest
of their joined digests, up to one root. The roots of all groups form a tree of the same kind.

Builders work on aligned runs of 3^8 leaves, so that a large group is split over many tasks.
Each appends its nodes to a log in the order in which they are complete: a node right after the
last leaf below it (postorder). The place of a node in that log follows from the number of
complete nodes before its last leaf, so proofs find the neighbours without any search.
The roots of the runs are the leaves of the next builders.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.storage import stored
from boxoffice.operators import ordering

FAN = 3
RUN_HEIGHT = 8  # levels that one builder adds to a large tree
# Digests beside a leaf's ancestors, from the bottom up: those left and right of each, joined.
PATH = "array<struct<before:string,after:string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values: each as its UTF-8 length, ``:`` and the value, or ``-`` if it is null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def height_of(leaves: int, most: int) -> int:
    """Levels above so many leaves, up to a single node or the given height."""
    height = 0
    while height < most and FAN ** height < leaves:
        height += 1
    return height


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(height + 1)]

    def append(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        node, waiting[level] = digest("".join(waiting[level])), []
        append(level + 1, node)

    for leaf in leaves:
        append(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def place_in_log(level: int, node: int, leaves: int) -> int:
    """Where the log of a tree with so many leaves has a node, counted from 0 in its level."""
    last = min((node + 1) * FAN ** level, leaves) - 1
    place, complete = last + level, last // FAN
    while complete:
        place, complete = place + complete, complete // FAN
    return place


def path_of(log: list[str], leaf: int, leaves: int, height: int) -> list[tuple[str, str]]:
    """The digests before and after each ancestor of a leaf among its neighbours."""
    path = []
    for level in range(height):
        node, nodes = leaf // FAN ** level, -(-leaves // FAN ** level)
        first = node - node % FAN
        near = [log[place_in_log(level, k, leaves)] for k in range(first, min(first + FAN, nodes))]
        path.append(("".join(near[:node - first]), "".join(near[node - first + 1:])))
    return path


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its path."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def write_logs(leaves: DataFrame, run_height: int) -> list[DataFrame]:
    """The logs of all trees, one table for each round of builders, from the leaves up.

    ``leaves`` has ``tree``, ``place`` (from 0), ``total`` (leaves of the tree) and ``node`` (digest).
    Every row of a log is a run of neighbours with its ``log``, its ``root`` and whether that is the tree's.
    """
    def build(run: pa.Table) -> pa.Table:
        run = run.sort_by("place")
        total = run["total"][0].as_py()
        log = append_log(run["node"].to_pylist(), height_of(total, run_height))
        return pa.table({"tree": run["tree"][:1], "run": run["run"][:1], "total": run["total"][:1], "leaves": [run.num_rows],
                         "log": [log], "root": [log[-1]], "whole": [total <= size]})

    size, tables = FAN ** run_height, []
    while True:
        runs = leaves.select("tree", "place", "total", "node", F.floor(F.col("place") / size).alias("run"))
        built = stored(runs.groupBy("tree", "run").applyInArrow(
            build, "tree string, run long, total long, leaves long, log array<string>, root string, whole boolean"), "node_logs")
        tables.append(built)
        leaves = built.where("not whole").select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("root").alias("node"))
        if leaves.isEmpty():
            return tables


def _roots(tables: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    roots = [t.where("whole").select("tree", "root") for t in tables]
    out = roots[0]
    for more in roots[1:]:
        out = out.union(more)
    return out


def _paths(runs: DataFrame, run_height: int) -> DataFrame:
    """``tree``, ``place`` and ``path`` of the leaves of some runs with the path ``above`` their roots."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                run = batch.slice(row, 1).to_pylist()[0]
                height = height_of(run["total"], run_height)
                above = [(p["before"], p["after"]) for p in run["above"]]
                paths = [path_of(run["log"], k, run["leaves"], height) + above for k in range(run["leaves"])]
                yield pa.RecordBatch.from_pylist(
                    [{"tree": run["tree"], "place": run["run"] * FAN ** run_height + k, "path": [{"before": b, "after": a} for b, a in path]}
                     for k, path in enumerate(paths)],
                    schema=pa.schema([("tree", pa.string()), ("place", pa.int64()),
                                      ("path", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))]))

    return runs.select("tree", "run", "total", "leaves", "log", "above").mapInArrow(read, f"tree string, place long, path {PATH}")


def _with_paths_above(tables: list[DataFrame], roots: DataFrame, run_height: int) -> DataFrame:
    """The lowest runs with the path ``above`` each; ``roots`` has that of every ``tree``."""
    above = None
    for table in reversed(tables):
        whole = table.where("whole").join(roots, "tree")
        if above is not None:
            split = table.where("not whole").join(above.withColumnRenamed("place", "run"), ["tree", "run"])
            whole = whole.unionByName(split.withColumnRenamed("path", "above"))
        table = whole
        above = _paths(whole, run_height)
    return table


def prove_rows(rows: DataFrame, group_col: str, id_col: str, digest_col: str, received_col: str,
               run_height: int = RUN_HEIGHT) -> DataFrame:
    """Check received rows against the manifest of the original ones.

    ``digest_col`` holds the digest of each original row and ``received_col`` that of the row as
    it was received (see ``row_digest``). Leaves stand in the order of their ids, trees in that
    of their groups (null first, then by bytes). Returns for each row its id, ``leaf``,
    ``subroot`` of its group, ``root``, ``proof`` (the digests beside its ancestors, from the
    bottom up and from left to right, joined), ``folded_root`` (from the received row and the
    proof) and ``verified``.

    Null ids come first; rows with one id are ordered by their digests. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    source = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("node"), F.col(received_col).alias("received"))
    placed = ordering.number_rows(source, ["tree"], ["id", "node"], "number", "total")
    leaves = stored(placed.select("*", (F.col("number") - 1).alias("place")).drop("number"), "manifest_leaves")
    logs = write_logs(leaves, run_height)

    groups = ordering.number_rows(_roots(logs), [], ["tree"], "number", "total")
    groups = stored(groups.select("tree", "root", (F.col("number") - 1).alias("place"), "total"), "manifest_groups")
    top = write_logs(groups.select(F.lit("").alias("tree"), "place", "total", F.col("root").alias("node")), run_height)
    none = F.array().cast(PATH)
    root = _roots(top).select(F.col("root").alias("top"))
    upper = _paths(_with_paths_above(top, _roots(top).select("tree", none.alias("above")), run_height), run_height)
    upper = groups.join(upper.select("place", F.col("path").alias("above")), "place").select("tree", "root", "above")
    runs = _with_paths_above(logs, upper.select("tree", "above"), run_height).join(upper.select("tree", F.col("root").alias("subroot")), "tree")

    size = FAN ** run_height
    id_type = source.schema["id"].dataType.simpleString()
    own = leaves.select("tree", F.floor(F.col("place") / size).alias("run"), "place", "id", "node", "received")

    def prove(rows: pa.Table, run: pa.Table) -> pa.Table:
        run = run.to_pylist()[0]
        height = height_of(run["total"], run_height)
        above = [(p["before"], p["after"]) for p in run["above"]]
        joined = "".join(b + a for b, a in above)
        proofs, folded = [], []
        for place, received in zip(rows["place"].to_pylist(), rows["received"].to_pylist()):
            path = path_of(run["log"], place % size, run["leaves"], height)
            proofs.append("".join(b + a for b, a in path) + joined)
            folded.append(fold(received, path + above))
        return pa.table({"id": rows["id"], "leaf": rows["node"], "subroot": [run["subroot"]] * len(folded), "proof": proofs, "folded_root": folded})

    proven = own.groupBy("tree", "run").cogroup(runs.groupBy("tree", "run")).applyInArrow(
        prove, f"id {id_type}, leaf string, subroot string, proof string, folded_root string")
    final = root.first()
    top_root = F.lit(final["top"] if final else None).cast("string")
    return proven.select(F.col("id").alias(id_col), "leaf", "subroot", top_root.alias("root"), "proof", "folded_root",
                         (F.col("folded_root") == top_root).alias("verified"))
