"""Hard negatives, manifest proofs and URL verdicts against plain Python, on rows made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxoffice.llm.hard_negatives import Index, mine_hard_negatives
from boxoffice.llm.merkle import append_log, place_in_log, prove_rows, row_digest
from boxoffice.llm.url_filter import judge_urls, labelled_urls, train

VECTORS = "vec_id long, label int, embedding array<float>, score string"  # the last name clashes with results


def close_vectors(n, width=12, seed=5):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, width))
    points = centres[draw.integers(0, 4, n)] + draw.normal(size=(n, width)) * draw.choice([0.05, 0.6], (n, 1))
    return (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32)


def negatives_of(rows, every, positives=5, negatives=5):
    vectors = {i: (label, np.floor(np.float64(256) * np.array(v, np.float64))) for i, label, v, _ in rows
               if None not in (i, label, v) and None not in v and np.isfinite(v).all()}
    out = set()
    for a in (i for i in vectors if i % every == 0):
        scored = sorted((-int(np.pad(v, (0, 12 - len(v))) @ np.pad(vectors[a][1], (0, 12 - len(vectors[a][1])))), i, label)
                        for i, (label, v) in vectors.items() if i != a)
        for p, i, label in [r for r in scored if r[2] == vectors[a][0]][:positives]:
            fitting = [r for r in scored if r[2] != label and -80 * p <= -100 * r[0] <= -100 * p]
            out |= {(a, i, k + 1, r[1], -p, -r[0]) for k, r in enumerate(fitting[:negatives])}
    return out


def test_hard_negatives_equal_brute_force(spark):
    points = close_vectors(600)
    rows = [(i, int(i % 3), [float(x) for x in v], "z") for i, v in enumerate(points)]
    rows[40:60] = [(i, i % 3, rows[30][2], "z") for i in range(40, 60)]  # ties
    rows += rows[30:45]  # repeated rows
    rows += [(700, None, rows[0][2], None), (710, 1, None, None), (720, 1, [None] * 12, None), (730, 1, [float("nan")] * 12, None),
             (740, 1, [float("inf")] * 12, None), (None, 1, rows[0][2], None), (750, 2, rows[1][2][:7], None), (760, 1, [], None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == negatives_of(rows, 10)
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_index_leaves_out_dimensions_but_no_pair():
    points = np.floor(256 * close_vectors(300, width=40).astype(float))
    rows, anchors = points[:200], points[200:]
    norm = np.linalg.norm(points, axis=1).max()
    scores = rows @ anchors.T
    for share in (0.9, 0.5, -1):
        bound = np.full(len(anchors), share * norm ** 2)
        index = Index(anchors, bound, norm)
        assert (index.steps[-1][2] < len(anchors)) == (share > 0)
        row, anchor, score = index.pairs(rows, bound)
        assert set(zip(row, anchor, score)) == {(i, j, scores[i, j]) for i, j in zip(*np.nonzero(scores >= bound))}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(leaves):
    tree = [leaves]
    while len(tree[-1]) > 1:
        tree.append([sha("".join(tree[-1][k:k + 3])) for k in range(0, len(tree[-1]), 3)])
    return tree


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 27, 28, 80])
def test_places_in_the_log_follow_from_tree_sizes(n):
    tree = levels([sha(str(k)) for k in range(n)])
    log = append_log(tree[0], len(tree) - 1)
    assert [log[place_in_log(h, k, n)] for h, nodes in enumerate(tree) for k in range(len(nodes))] == [x for nodes in tree for x in nodes]
    assert len(log) == sum(map(len, tree))


@pytest.mark.parametrize("run_height", [1, 2, 8])
def test_proofs_verify_untouched_rows_only(spark, run_height):
    names = [None, "", "a", "é", "hot"]
    rows = [(k if k % 11 else None, names[0 if k < 1 else min(k % 9, 4)], f"text {k}\n" * (k % 4) if k % 5 else None, "x") for k in range(120)]
    table = spark.createDataFrame(rows + rows[7:9], "doc_id long, source string, text string, root string").repartition(4)
    received = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    digests = table.select("doc_id", "source", "root", row_digest("doc_id", "text").alias("leaf"), row_digest("doc_id", received).alias("got"))
    result = prove_rows(digests, "source", "doc_id", "leaf", "got", run_height=run_height).collect()

    def leaf(i, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    groups = {}
    for i, source, text, _ in rows + rows[7:9]:
        groups.setdefault(source, []).append((i is not None, i or 0, leaf(i, text)))
    subroots = {s: levels([d for *_, d in sorted(g)])[-1][0] for s, g in groups.items()}
    root = levels([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])[-1][0]
    assert len(result) == len(rows) + 2 and {r.root for r in result} == {root} and {r.subroot for r in result} == set(subroots.values())
    text_of = {leaf(i, text): (i, text) for i, _, text, _ in rows}
    for r in result:
        i, text = text_of[r.leaf]
        assert r.verified == (r.folded_root == root) == (text is None or i is None or i % 2 == 1 or "\n" not in text)
    assert prove_rows(digests.limit(0), "source", "doc_id", "leaf", "got").count() == 0


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.org/": "block"}


def test_the_longest_rule_that_fits_decides(spark):
    cases = {
        "http://x.NET/a?b#c": ("x.net", "/a", "net/"), "https://m.example.net/en/1#top": ("m.example.net", "/en/1", "example.net/en/"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None), "http://example.com/de/?q": ("example.com", "/de/", "example.com/de/"),
        "http://a.org/fr/": ("a.org", "/fr/", "org/fr/"), "http://a.org/x": ("a.org", "/x", "a.org/"), "http://b.net": ("b.net", "", None),
        "http://É.net/en/://y": ("É.net", "/en/://y", "net/"), "no url": ("", "", None), "": ("", "", None), None: ("", "", None),
        "http://long.example/" + "a/" * 20_000: ("long.example", "/" + "a/" * 20_000, None),
    }
    pages = spark.createDataFrame([(k, url, "z") for k, url in enumerate(cases)] * 2, "page_id long, url string, verdict string")
    model = train(labelled_urls(spark))
    got = judge_urls(pages, RULES, model).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert (r.host, r.path, r.rule) == list(cases.values())[r.page_id]
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES, model).count() == 0


def test_unseen_urls_are_mostly_judged_as_their_labels(spark):
    urls = labelled_urls(spark).withColumn("part", F.pmod(F.xxhash64("url"), F.lit(4)))
    right = total = 0
    for part in (0, 1):
        model = train(urls.where(F.col("part") != part))
        got = judge_urls(urls.where(F.col("part") == part).withColumnRenamed("verdict", "label"), {}, model, id_col="label")
        right += got.where("label = verdict").count()
        total += got.count()
    assert right >= 0.75 * total, (right, total)
