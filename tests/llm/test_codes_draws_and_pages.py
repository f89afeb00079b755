"""Vector codes, importance resampling and page texts against direct computations."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm.jobs import page_articles, target_resampling, vector_codes
from tillroll.llm.page_text import extract_articles
from tillroll.llm.target_resampling import cutoff_score, drawn_documents, importance_ranks
from tillroll.llm.vector_codes import compress_vectors, restored_vectors


def plain_codes(rows, n_parts=16, n_entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([[math.floor(256 * x) for x in v] for _, v in kept], np.int64).reshape(len(kept), n_parts, -1)
    books = points[:n_entries].transpose(1, 0, 2).copy()

    def assign():
        distances = ((points[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assign()
        for part in range(n_parts):
            for entry in range(books.shape[1]):
                own = points[codes[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    codes, errors = assign()
    return {i: (c.astype("u1").tobytes(), e) for (i, _), c, e in zip(kept, codes, errors, strict=True)}, books


def test_codes_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 32))
    rows = [(i, [float(x) for x in centres[i % 9] + rng.normal(size=32) / 4]) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(200)]  # copies, so many ties
    rows += [(3000, None), (3001, [math.nan] + [0.0] * 31), (3002, [None] + [0.0] * 31), (3003, [math.inf] * 32)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, codes string")
    coded, books = compress_vectors(vectors)
    expected, expected_books = plain_codes(rows)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == expected
    assert np.array_equal(books, expected_books)
    restored = {r["vec_id"]: r["embedding"] for r in restored_vectors(coded, books).collect()}
    assert max(np.abs(np.array(restored[i]) - v).max() for i, v in rows[:50]) < 1.5


def test_no_vectors_and_few_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert compress_vectors(spark.createDataFrame([(1, None)], schema))[0].count() == 0
    coded, books = compress_vectors(spark.createDataFrame([(5, [0.5] * 16), (4, [0.25] * 16), (4, [0.25] * 16)], schema))
    assert sorted((r["vec_id"], r["error"]) for r in coded.collect()) == [(4, 0), (4, 0), (5, 0)]
    assert books.shape == (16, 3, 1)


def test_codes_of_the_embeddings_table(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    expected, books = plain_codes([(r["vec_id"], r["embedding"]) for r in table])
    by_label = Counter()
    labels = {r["vec_id"]: r["label"] for r in table}
    for i, (_, error) in expected.items():
        by_label[labels[i]] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    rows = vector_codes(spark, sf_small).collect()
    assert len(rows) == len(expected)
    for r in rows:
        code, error = expected[r["vec_id"]]
        assert (r["code"], r["error"], r["label_error"]) == (code.hex(), error, by_label[labels[r["vec_id"]]])
        assert r["codebooks_sha256"] == digest


def plain_ranks(docs, target, longest=1):
    """Every document's features, weight, score and rank, all documents sorted in one list."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def features(text):
        words = "".join(c if ord(c) > 127 or c.isalnum() else " " for c in (text or "").translate(lower))
        words = [w for w in words.split(" ") if w]
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    found = {i: features(text) for i, text in docs}
    source, wanted = Counter(), Counter()
    for _, buckets in found.values():
        source.update(buckets)
    for text in target:
        wanted.update(features(text)[1])
    all_source, all_wanted = source.total(), wanted.total()
    out, entrants = {}, []
    for i, (n_words, buckets) in found.items():
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (all_source + 10000) / ((source[b] + 1) * (all_wanted + 10000))))
            for b in buckets
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = (len(buckets), weight, score, None)
        if n_words >= 20:
            entrants.append((-score, i))
    for rank, (_, i) in enumerate(sorted(entrants)[: len(entrants) // 10], start=1):
        out[i] = (*out[i][:3], rank)
    return out


@pytest.mark.parametrize("longest", [1, 2])
def test_ranks_equal_a_full_sort(spark, longest):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Élan", "Ünit", "A-b", "x_y"]
    docs = [(i, " ".join(rng.choices(words[i % 3 * 90 :], k=rng.randint(0, 60)))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, "word " * 50_000), (1003, "\u00a0 \x85")]
    target = [" ".join(rng.choices(words[:90], k=40)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    ranked = importance_ranks(frame, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    rows = {r["doc_id"]: tuple(r)[1:] for r in ranked.collect()}
    assert rows == plain_ranks(docs, target, longest)


def test_a_wrong_bracket_is_widened(spark):
    scores = spark.createDataFrame([(i, i // 7) for i in range(5000)], "doc_id long, score long")
    ordered = sorted((i // 7 for i in range(5000)), reverse=True)
    for place in (1, 500, 4999, 5000):
        assert cutoff_score(scores, place, accuracy=0.0001) == ordered[place - 1]
        assert cutoff_score(scores, place, accuracy=0.05) == ordered[place - 1]


def test_draw_from_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    assert [r["rank"] for r in importance_ranks(docs, docs).collect()] == [None, None]
    assert importance_ranks(docs.where("false"), docs).count() == 0
    assert drawn_documents(docs, docs).count() == 0


def test_ranks_of_the_documents_table(spark, sf_small):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    rows = {r["doc_id"]: tuple(r)[1:] for r in target_resampling(spark, sf_small).collect()}
    assert rows == plain_ranks(docs, target)


PAGES = "page_id long, url string, html string"


def page(body, title="Shop news"):
    return f"""<!DOCTYPE html><html><head><title>{title}</title><script>var t="</p>";</script></head><body>
    <header><h1>The shop</h1></header><nav><ul><li><a href="/a">Home<li><a href="/b">About</ul></nav>{body}
    <aside>Opening hours</aside><footer>&copy; shop</footer>"""


def texts(spark, rows):
    return {r["page_id"]: r["text"] for r in extract_articles(spark.createDataFrame(rows, PAGES)).collect()}


def test_only_the_article_is_kept(spark):
    body = """<div class="cookie-notice">We use cookies</div><div class="ad">Buy now</div>
    <article class="post-12"><header><h1>Fish &amp; chips</h1></header><p>Two  <b>b</b>ig<br>pieces &lt;fresh&gt;
    <p class="ad">Cheap fish<p>Open<!-- <p>not --> late.<form><label>Mail</label></form>
    <section class="comments"><article class="comment">Nice!</article></section></article>"""
    rows = [(1, "http://shop.example/1", page(body)), (2, None, page(body)), (3, "http://shop.example/2", None), (4, "x", "")]
    expected = "Fish & chips Two big pieces <fresh> Open late."
    assert texts(spark, rows) == {1: expected, 2: expected, 3: "", 4: ""}


def test_pages_of_a_host_agree_on_the_container(spark):
    """On the short page most text lies outside the article's container."""
    long, short = "A long story of fish. " * 80, "Sold out."
    around = "<div class='box'>Delivery takes two days and costs three coins in town.</div>"
    rows = [
        (i, f"https://Shop.example/{i}", page(f"{around}<div class='text-{i}'><p>{short if i == 7 else long}</div>"))
        for i in range(8)
    ]
    found = texts(spark, rows)
    assert found[7] == short and found[0] == long.strip()
    assert found[7] != texts(spark, rows[7:])[7]


def test_broken_and_very_long_pages(spark):
    rows = [
        (1, "a://b", "plain &amp text <b"),
        (2, "a://b", "<nav><a>Menu<article>Text</article>"),
        (3, "a://c", "<body>" + "<div><p>word" * 30_000),
        (4, "a://d", "<script>never closed"),
        (5, "a://e", "<a title='" * 5000),
    ]
    found = texts(spark, rows)
    assert (found[1], found[2], found[4]) == ("plain & text", "Text", "")
    assert found[3].split() == ["word"] * 30_000


def test_articles_of_the_pages_table(spark, sf_small):
    rows = page_articles(spark, sf_small).collect()
    assert len(rows) == spark.read.parquet(f"{sf_small}/pages.parquet").count()
    by_path = defaultdict(int)
    for r in rows:
        by_path[r["path"]] += 1
        assert r["n_chars"] == len(r["text"]) > 0
    assert list(by_path) == [">body>article"]
