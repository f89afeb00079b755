"""Operators on small texts against brute-force versions.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm.exact_copies import copy_groups
from tillroll.llm.line_runs import drop_repeated_lines
from tillroll.llm.personal_data import KINDS, find_personal_data, span_list
from tillroll.llm.shingle_links import (
    FOLDED,
    MAY_LINK,
    allocate,
    band_of,
    linked_documents,
    parities,
    segment_keys,
    shingle_set,
)
from tillroll.llm.toxicity import rate_toxicity
from tillroll.llm.url_terms import SiteRule, judge_urls, split_url

SCHEMA = "doc_id long, text string, source string, kept string, n_lines string"


def documents(spark, texts):
    """Documents numbered from 0, with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "s", "own", "own") for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n_words)]


def test_copies_keep_the_longest_then_the_first(spark):
    texts = ["a b", "ab", "a  b", None, "", " \n", "x" * 5000, "x" * 4999 + "y", "x" * 5000]
    rows = {r["doc_id"]: r for r in copy_groups(documents(spark, texts)).collect()}
    assert [rows[i]["keep_id"] for i in range(9)] == [2, 2, 2, 5, 5, 5, 6, 7, 6]
    assert [rows[i]["group_size"] for i in range(9)] == [3, 3, 3, 3, 3, 3, 2, 1, 2]
    assert [i for i in range(9) if rows[i]["kept"]] == [2, 5, 6, 7]
    assert copy_groups(documents(spark, [])).count() == 0


def test_repeated_lines_stay_in_the_last_document(spark):
    shared, short = "this line is shared by many documents here", "short line"
    texts = [f"own {i}\n  {shared.upper() if i % 2 else shared}\t\n{short}" for i in range(6)]
    texts += [f"{shared}\n{shared}", None, "", "\n\n"]
    rows = {r["doc_id"]: r for r in drop_repeated_lines(documents(spark, texts), batches=3, fanout=2).collect()}
    for i in range(6):
        assert rows[i]["text"] == f"own {i}\n{short}"
        assert (rows[i]["n_lines"], rows[i]["n_dropped"], rows[i]["kept"]) == (3, 1, "own")
    assert rows[6]["text"] == texts[6] and rows[7]["text"] is None
    assert [rows[i]["n_lines"] for i in (7, 8, 9)] == [1, 1, 3]
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_a_document_can_lose_all_lines(spark):
    line = "x" * 40
    rows = drop_repeated_lines(documents(spark, [line] * 5)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["", "", "", "", line]


def components(sets, percent):
    """Smallest reachable index for each set, by comparing all pairs."""
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_links_equal_a_comparison_of_all_pairs(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", "one", "One", "one two", " ".join(prose(1, width)), "é É a b c d e f"]
    for base in range(12):
        words = prose(base, rng.choice([8, 25, 60, 200, 700]))
        for copy in range(6):
            changed = [w if rng.random() > 0.004 * copy * copy else "changed" for w in words]
            texts.append("  ".join(changed[: len(changed) - copy]))
    texts.append(texts[-1].upper())
    sets = []
    for text in texts:
        words = re.sub("[A-Z]", lambda m: m.group().lower(), text or "").split()
        runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        sets.append(set(runs or ([tuple(words)] if words else [])))
    rows = {r["doc_id"]: r for r in linked_documents(documents(spark, texts), width, percent).collect()}
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i]["component_id"] for i in range(len(texts))] == components(sets, percent)


def test_parity_bits_keep_linked_sets_and_rule_out_most_others(spark):
    rng, rows = np.random.default_rng(5), []
    for size in (1, 40, 63, 64, 70, 127, 128, 1030, 6000):  # sizes about those where the number of bits doubles
        for changed in (0, 0.05, 0.1, 0.3, 1):
            a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            for added in (0, int(size * changed)):
                b = np.unique(np.append(a[int(size * changed) :], rng.integers(0, 2**63, added, dtype=np.uint64)))
                if len(b):
                    both = len(np.intersect1d(a, b))
                    linked = 100 * both >= 80 * (len(a) + len(b) - both)
                    rows.append(((len(a), parities(a).tolist()), (len(b), parities(b).tolist()), linked))
    side = "struct<n: long, p: array<long>>"
    pairs = spark.createDataFrame(rows, f"a {side}, b {side}, linked boolean")
    may_link = MAY_LINK.format(percent=80, folded_a=FOLDED.format("a.p"), folded_b=FOLDED.format("b.p"))
    found = [tuple(r) for r in pairs.selectExpr("linked", may_link).collect()]
    assert (True, False) not in found
    assert found.count((False, True)) < 0.2 * found.count((False, False))


def test_linked_sets_always_meet_at_a_key():
    rng = random.Random(5)
    for n_sets in (10, 10**9):  # few sets choose exact segments, very many choose deletions
        plan = {band: allocate(band, 80, n_sets) for band in range(20)}
        for size in (6, 12, 25, 50, 120, 400):
            words = prose(size, size + 2)
            a = shingle_set(" ".join(words).encode(), 3)
            for _ in range(20):
                changed = list(words)
                changed[rng.randrange(len(words))] = "other"
                b = shingle_set(" ".join(changed).encode(), 3)
                both = len(set(a.tolist()) & set(b.tolist()))
                if len(a) != both and 100 * both >= 80 * (len(a) + len(b) - both):
                    keys = [set(segment_keys(s, 80, plan).tolist()) for s in (a, b)]
                    assert keys[0] & keys[1], (size, band_of(size), plan[band_of(size)])


def test_certain_spans_follow_the_plain_patterns(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng = random.Random(3)
    parts = ["4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.300", "192.168.1.10", "a@b.c_d@e.fg", "é", " ", "-", ".", "@", "+", "7", "1.2.3.4.5", "\n", "x"]
    texts = [None, "", *["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)], "1 " * 20_000, "a" * 50_000]
    rows = {r["doc_id"]: r for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = sorted(
            (m.start(), KINDS.index(kind), m.end())
            for kind, pattern in patterns.items()
            for m in re.finditer(pattern, text or "")
            if valid(kind, m.group())
        )
        assert [(s["start"], s["kind"], s["end"]) for s in rows[i]["spans"] if s["certain"]] == expected, text


def test_the_classifier_adds_secrets_and_leaves_plain_numbers(spark):
    # Tokens and numbers are invented for this test.
    texts = [f"the token = {random.Random(i).randbytes(10).hex()}a1 is set" for i in range(40)]
    texts += [f"count 12345{i:05d} of them" for i in range(40)] + [f"mail u{i}@example.com now" for i in range(40)]
    rows = find_personal_data(documents(spark, texts)).select("doc_id", span_list("spans").alias("spans")).collect()
    found = {r["doc_id"]: r["spans"] for r in rows}
    assert all(found[i].startswith("secret:12:") for i in range(40))
    assert not any(found[i] for i in range(40, 80))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    texts, toxic = [], []
    for i in range(400):
        words = prose(i, 60)
        if i % 4 == 0:
            words[10:10] = rng.choices(["nastyword", "foulterm", "badstemish", "badstemoid"], k=rng.randint(2, 9))
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    texts += [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(200)] + [(399, None)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in rate_toxicity(docs, labels).collect()}
    assert all(rows[i]["rejected"] == bool(toxic[i]) for i in range(200, 400))
    assert not rows[400]["rejected"] and not rows[401]["rejected"]
    assert all(0 <= r["severity"] <= 3 for r in rows.values())
    unlabelled = rate_toxicity(docs, labels.where("false"))
    assert unlabelled.where("rejected or severity is not null").count() == 0


def test_urls(spark):
    assert split_url("HTTP://A.Com:80/x?y#z") == ("a.com:80", "/x")
    assert split_url("https://a.com?u=/b/") == ("a.com", "") and split_url(None) == split_url("a.com/x") == ("", "")
    rules = [SiteRule("allow", "com", "/"), SiteRule("block", "b.com", "/en/"), SiteRule("allow", "w.b.com", "/en/")]
    urls = {
        "http://b.com/en/1": ("b.com/en/", "block"),
        "http://w.b.com/en/1": ("w.b.com/en/", "allow"),
        "http://xb.com/en/casino": ("com/", "allow"),
        "http://a.org/casino/": (None, "block"),
        "http://a.org/casinos": (None, "allow"),
        "http://a.org/win-free": (None, "block"),
        "http://a.org/win-win": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, host string")
    rows = {r["url"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert rows == urls


def test_texts_of_any_order_give_the_same_copies(spark):
    texts = [" ".join(prose(i % 7, 30)) for i in range(60)]
    docs = documents(spark, texts)
    groups = defaultdict(set)
    for row in copy_groups(docs.repartition(5)).collect():
        groups[row["keep_id"]].add(row["doc_id"])
    assert groups == {i: set(range(i, 60, 7)) for i in range(7)}
