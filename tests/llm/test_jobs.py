"""The corpus jobs on whole tables, against plain versions that hold all texts in one process."""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import jobs
from tillroll.llm.exact_copies import copy_groups
from tillroll.llm.line_runs import drop_repeated_lines
from tillroll.llm.personal_data import find_personal_data

SPACE = "[ \t-\r]"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def test_exact_copies(spark, sf_small, texts):
    bare = {i: re.sub(SPACE, "", t) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in bare.items():
        groups[t].append((-len(texts[i]), i))
    expected = {(i, min(groups[t])[1], len(groups[t]), min(groups[t])[1] == i, sha(t)) for i, t in bare.items()}
    assert {tuple(r) for r in jobs.exact_copies(spark, sf_small).collect()} == expected


def test_repeated_lines(spark, sf_small, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def key(line):
        return re.sub(f"^{SPACE}+|{SPACE}+\\Z", "", line.translate(lower))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    expected = set()
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or i == max(holders[key(x)])]
        expected.add((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert {tuple(r) for r in jobs.repeated_lines(spark, sf_small).collect()} == expected


def test_personal_data_counts(spark, sf_small):
    for r in jobs.personal_data(spark, sf_small).collect():
        spans = r["spans"].split(",") if r["spans"] else []
        found = Counter(s.split(":")[0] for s in spans)
        assert all(found[kind] >= r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone"))
        if found.total() == r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"]:
            assert r["base_sha256"] == sha(r["spans"])


def test_token_files(spark, sf_small, texts):
    tokenizer, start, expected = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json")), 0, set()
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2], "<u4")
        expected.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in jobs.token_files(spark, sf_small).collect()} == expected


def test_near_copies_are_consistent(spark, sf_small, texts):
    rows = {r["doc_id"]: r for r in jobs.near_copies(spark, sf_small).collect()}
    assert set(rows) == set(texts)
    for i, r in rows.items():
        assert r["component_id"] <= i and rows[r["component_id"]]["component_id"] == r["component_id"]


def test_repeated_rows_get_one_answer_each(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "other"), (2, "ab")], "doc_id long, text string")
    rows = [(r["doc_id"], r["keep_id"], r["group_size"]) for r in copy_groups(docs).collect()]
    assert sorted(rows) == [(1, 1, 1), (1, 1, 3), (1, 1, 3), (2, 1, 3)]


def test_one_text_with_very_many_lines_and_matches(spark):
    """A hundred times the work of a long document has to end within seconds, not hours."""
    n = 100_000
    line = "this line of more than forty characters is in every document"
    lines = [line if i % 2 else f"line {i}" for i in range(n)]
    docs = spark.createDataFrame([(0, "\n".join(lines)), *((i, line) for i in range(1, 6))], "doc_id long, text string")
    began = time.monotonic()
    row = drop_repeated_lines(docs).where("doc_id = 0").first()
    assert (row["n_lines"], row["n_dropped"]) == (n, n // 2) and row["text"] == "\n".join(lines[::2])

    # Made-up addresses and numbers.
    parts = [f"u{i}@example.com 12345{i:07d}" for i in range(n)]
    docs = spark.createDataFrame([(0, " ".join(parts))], "doc_id long, text string")
    spans = find_personal_data(docs).select(F.filter("spans", lambda s: s["certain"]).alias("s")).first()["s"]
    emails, at = [], 0
    for part in parts:
        emails.append((at, at + part.index(" ")))
        at += len(part) + 1
    assert [(s["start"], s["end"]) for s in spans if s["kind"] == 0] == emails
    assert time.monotonic() - began < 120
