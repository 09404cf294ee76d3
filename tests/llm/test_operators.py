"""Operators on small rows made up for the tests, compared with plain Python."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from boxoffice.llm.block_labeller import BlockLabeller, vectors
from boxoffice.llm.decontamination import drop_leaks, find_leaks
from boxoffice.llm.html_blocks import read_blocks
from boxoffice.llm.licenses import scan_licenses
from boxoffice.llm.main_text import extract_main_text, sample_label
from boxoffice.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from boxoffice.llm.packing import pack_documents, sum_of_squares
from boxoffice.llm.quality import QualityRules, fit_model, number_languages, rate_documents
from boxoffice.llm.repeated_passages import remove_repeats
from boxoffice.llm.secret_scan import mask_secrets, scan_blobs, scan_secrets
from boxoffice.llm.surrogates import replace_personal_data
from boxoffice.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, lang string, n_words string"  # the last name clashes with results
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")


def prose(seed: int, n: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(["ta", "ri", "mo", "lé", "su"], draw.integers(1, 5))) for _ in range(n)]


BASE = prose(1, 200)
TEXTS = [
    " ".join(BASE), " ".join(BASE), " ".join(BASE[:195] + ["other", "end"]), " ".join(prose(2, 60) + BASE[40:90]),
    None, "", " \n\t ", "one two", "one  TWO", " ".join(prose(3, 40_000)), "a b c d\n" * 30, "é\x0bü x y <|endoftext|> Don't",
]
ROWS = [(i, t, "xx" if i % 3 else None, "z") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return (text or "").encode().split()


@needs_tokenizer
def test_token_counts_equal_the_library(docs, no_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = by_id(count_tokens(docs, TOKENIZER))
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((text or "").encode()), n, n > 2048)
    assert count_tokens(no_docs, TOKENIZER).count() == 0


@needs_tokenizer
def test_packing_keeps_every_token_once(docs, no_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = pack_documents(docs, TOKENIZER, capacity=512).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        assert pieces == [(k // 512, k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512])) for k in range(0, len(ids), 512)]
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 512
    assert pack_documents(no_docs, TOKENIZER).count() == 0


def test_sum_of_squares_fills_bins():
    sizes = np.random.default_rng(0).integers(1, 101, 2000)
    bins, _ = sum_of_squares(sizes, 100)
    assert np.bincount(bins, sizes).max() <= 100
    assert bins.max() + 1 <= 1.05 * sizes.sum() / 100


def test_repeats_of_earlier_documents_go(docs, no_docs):
    got = by_id(remove_repeats(docs))
    first = {}
    for i, text in enumerate(TEXTS):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    for i, text in enumerate(TEXTS):
        w, gone = words(text), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone |= set(range(k, k + 13))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert remove_repeats(no_docs).count() == 0


def test_long_and_edited_texts_link_at_exactly_the_threshold(spark):
    """Against brute force: texts of 200,000 and 160,000 shingles, and a family of edited copies."""
    long = [f"w{k}" for k in range(200_004)]
    draw, base = random.Random(4), [f"x{k}" for k in range(120)]
    texts = [long, long[:160_004], long[:159_990]]
    for _ in range(150):
        copy = list(base)
        for _ in range(draw.randrange(6)):
            copy[draw.randrange(120)] = f"y{draw.randrange(5)}"
        texts.append(copy)
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if (a < 3) == (b < 3) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 10 and group[:3] == [0, 0, 0]
    rows = [(k, " ".join(t), None, None) for k, t in enumerate(texts)]
    got = by_id(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)))
    assert [got[k]["component_id"] for k in range(len(rows))] == group


def test_near_duplicates_form_groups(docs, no_docs):
    got = by_id(near_duplicate_groups(docs))
    assert [got[i]["component_id"] for i in range(len(TEXTS))] == [0, 0, 0, 3, 4, 5, 6, 7, 7, 9, 10, 11]
    assert [got[i]["n_shingles"] for i in (0, 4, 5, 7)] == [196, 0, 0, 1]
    assert sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect()) == [0, 3, 4, 5, 6, 7, 9, 10, 11]
    assert near_duplicate_groups(no_docs).count() == 0


def test_groups_of_edited_copies_equal_brute_force(spark):
    rng, rows = random.Random(5), []
    passage = [f"p{i}" for i in range(60)]  # unrelated texts share it
    for _ in range(40):
        text = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((8, 40, 150, 400)))]
        text += passage if rng.random() < 0.5 else []
        for _ in range(rng.randrange(1, 9)):
            copy = text[:len(text) - rng.randrange(1 + len(text) // 6)]
            for _ in range(rng.randrange(1 + len(text) // 40)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    sets = {d: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for d, w in ((d, t.split()) for d, t in rows)}
    lowest = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), lowest[d]) for d, s in sets.items()}
    assert len(set(lowest.values())) < len(sets)


def test_quality_statistics(docs, no_docs):
    got = by_id(rate_documents(docs))
    for i, text in enumerate(TEXTS):
        assert got[i]["n_words"] == len(words(text))
        assert got[i]["word_chars"] == sum(len(w.decode()) for w in words(text))
    assert (got[10]["n_dup_lines"], got[10]["n_repeat_words"], got[10]["kept"]) == (29, 120, False)
    assert got[11]["n_symbols"] == 4 and not got[4]["kept"]
    assert QualityRules(docs).filter(docs).columns == docs.columns
    assert rate_documents(no_docs).count() == 0


def test_rare_languages_keep_their_model(spark):
    common, rare = [(1 << 40) + i for i in range(50)], [(2 << 40) + (i << 20) for i in range(50)]
    counts = spark.createDataFrame([(g, 10**7) for g in common] + [(g, 1) for g in rare], "gram long, n long")
    assert sorted(fit_model(counts).grams[5][0].tolist()) == common + rare
    docs = spark.range(3000).selectExpr("if(id = 0, 'yy', 'xx') as lang")
    assert number_languages(docs, "lang") == {"xx": 1, "yy": 2}


def test_secrets_are_scanned_once_and_masked(spark, tmp_path):
    # Made-up credentials.
    key = "0123456789abcdef01234567"
    texts = [f'é token = "{key}" end', f'é token = "{key}" end', None, "", "secret=token: abcdefg", "AKIA" + "A1" * 9 + " x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(scan_secrets(docs))
    assert got[0]["spans"] == got[1]["spans"] == "assign:2:35,hex:11:35"
    assert [got[i]["spans"] for i in (2, 3, 4, 5)] == ["", "", "", "access:0:22"]
    assert got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    ledger = str(tmp_path / "ledger")
    assert scan_blobs(docs, ledger).count() == 3
    assert scan_blobs(docs, ledger).count() == 3
    assert spark.read.parquet(f"{ledger}/scanned").count() == 4  # contents, in one run only
    masked = by_id(mask_secrets(docs))
    assert masked[0]["text"] == 'é [SECRET]" end' and masked[2]["text"] is None and masked[4]["text"] == texts[4]


def test_whole_keys_and_all_logins_are_masked(spark):
    # Made-up credentials.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = "\n".join(["MIIB+/" + "aB3" * 19] * 2000)
    texts = {
        f"a\n{begin}\n{lines}\nQk0=\n{end}\nz": "a\n[SECRET]\nz",
        f"a\n{begin}\nProc-Type: 4,ENCRYPTED\n\n{lines}\nQk0=\nSome words": "a\n[SECRET]\nSome words",
        f"a {begin} words {begin}\n{lines}\n{end} z": "a [SECRET] words [SECRET] z",
        f'"{begin}\\n{lines[:63]}\\nQk0=\\n{end}\\n"': '"[SECRET]\\n"',
        f"https://me:{'x1' * 300}@host/simple": "https[SECRET]host/simple",
        "redis://:hunter2@host:6379 http://host:80/a": "redis[SECRET]host:6379 http://host:80/a",
    }
    got = by_id(mask_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["text"] for i in range(len(texts))] == list(texts.values())


def test_surrogates_keep_kind_identity_and_distinctness(spark):
    # Made-up people.
    texts = ["mail ann@shop.example.com or bob@shop.example.com", "ann@shop.example.com 10.1.2.3", None, "Frau Maria Huber", "no data", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(replace_personal_data(docs, "key"))
    assert [got[i]["n_replaced"] for i in range(6)] == [2, 2, 0, 1, 0, 0]
    _, ann, _, bob = got[0]["text"].split(" ")
    assert ann != bob and "ann@" not in got[0]["text"] and re.fullmatch(r"\w+@\w+\.\w+\.com", ann)
    assert got[1]["text"].split(" ")[0] == ann
    assert re.fullmatch(r"Frau [A-Z]\w+ [A-Z]\w{4}", got[3]["text"]) and got[2]["text"] is None


def test_later_mentions_get_the_same_surrogates(spark):
    # Made-up people.
    texts = ["Frau Maria Huber came. Later Frau Huber left; Maria Huber and Huber's dog, not Hubertus.", "Mr. Huber, Ann@X.com, ann@x.com"]
    got = by_id(replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    given, surname = got[0]["text"].split(" ")[1:3]
    assert given != "Maria" and surname != "Huber"
    assert got[0]["text"] == re.sub(r"Huber\b", surname, texts[0].replace("Maria", given)) and got[0]["n_replaced"] == 4
    name, one, two = got[1]["text"].split(", ")
    assert name == f"Mr. {surname}" and one == two != "ann@x.com" and got[1]["n_replaced"] == 3


def test_many_women_get_distinct_female_names(spark):
    # Made-up people.
    names = [f"Ma{a}{b}{c}" for a in "bdfgklmnpr" for b in "aeiouyäöüé" for c in "bdfgklmnpr"]
    docs = spark.createDataFrame([(i, f"Frau {n} Huber") for i, n in enumerate(names)], "doc_id long, text string")
    got = {i: r["text"].split(" ") for i, r in by_id(replace_personal_data(docs, "key")).items()}
    assert len({given for _, given, _ in got.values()}) == len(names) == 1000
    assert all(re.fullmatch("[A-Z][a-z]+a", given) for _, given, _ in got.values()) and len({surname for _, _, surname in got.values()}) == 1
    alone = by_id(replace_personal_data(docs.where("doc_id = 7"), "key"))
    assert alone[7]["text"].split(" ") == got[7]


def test_leaks_are_found_with_small_changes(spark):
    item = prose(7, 30)
    changed = item[:10] + ["new"] + item[11:]
    rows = [(0, " ".join(prose(8, 50) + item + prose(9, 50))), (1, " ".join(item[:28])), (2, " ".join(prose(10, 90))),
            (3, None), (4, " ".join(item[:15])), (5, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    got = by_id(find_leaks(docs, items))
    assert set(got) == {0, 1} and (got[0]["start"], got[0]["similarity"]) == (50, 1.0)
    assert find_leaks(docs.limit(0), items).count() == 0


def test_documents_with_missing_or_repeated_ids_are_kept(spark):
    a, b, c, item = (" ".join(prose(seed, 40)) for seed in (21, 22, 23, 24))
    edited = b + " more"
    rows = [(None, a), (None, b), (None, b), (1, a + " x"), (1, c), (2, edited), (None, None), (3, item), (None, item + " y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_near_duplicates(docs).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [rows[3], rows[4], rows[5], rows[6], rows[7]]))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = drop_leaks(docs, items).collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(map(str, rows[:7]))


def test_licenses(spark):
    texts = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0. x", None, "", "the mit-license, the Apache license",
             "Permission is hereby granted, free of charge, to any old person obtaining a copy of this software and associated "
             "documentation files, to deal in the Software without restriction"]
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["labels"] for i in range(6)] == ["mit", "cc-by-nc", "", "", "apache,mit", "mit"]
    assert (got[4]["n_base"], got[4]["first_word"], got[4]["last_word"], got[5]["base_labels"]) == (2, 1, 4, "")


def page(i: int) -> str:
    # Made-up pages of two layouts.
    text = "".join(f"<p>{' '.join(prose(100 * i + k, 20))}.</p>" for k in range(i % 4 + 1))
    menu = "".join(f"<li><a href='/'>{w}</a></li>" for w in prose(i, 5))
    return f"<html><head><title>t</title></head><body><nav><ul>{menu}</ul></nav><article><h1>Head {i}</h1>{text}</article><footer>&copy; me</footer>"


def test_labeller_on_held_out_pages():
    blocks = [read_blocks(page(i)) for i in range(150)]
    labels = [np.array([sample_label(b) for b in p], np.float32) for p in blocks]
    model = BlockLabeller.fresh().fit([vectors(b) for b in blocks[:100]], labels[:100])
    found = model.probabilities([vectors(b) for b in blocks[100:]])
    assert np.mean(np.concatenate([(p > 0.5) == (y > 0.5) for p, y in zip(found, labels[100:])])) > 0.98


def test_hidden_text_is_no_block_and_deep_pages_are_read():
    hidden = "<noscript><p>a</p></noscript><template><div>b</div></template><svg><text>c</text></svg><style>d</style>"
    assert [b.text for b in read_blocks(f"<article><p>one{hidden}two</p></article>")] == ["one", "two"]
    deep = read_blocks("".join(f"<div class='c{i}'>x</p>" for i in range(50_000)) + "<article><nav>menu</nav>end")
    assert len(deep) == 50_002 and not sample_label(deep[-2]) and sample_label(deep[-1])


def test_main_text_of_odd_pages(spark):
    rows = [(i, "u", page(i)) for i in range(100)] + [(100, None, None), (101, "u", ""), (102, "u", "<p>&lt;unfinished &am")]
    got = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 103 and got[100]["text"] == got[101]["text"] == ""
    assert got[0]["text"] == f"Head 0 {' '.join(prose(0, 20))}." and got[0]["n_chars"] == len(got[0]["text"])
