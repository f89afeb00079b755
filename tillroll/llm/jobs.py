"""Corpus jobs by name: each takes (spark, data_dir), reads that folder's tables and returns its result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.exact_copies import ROW, copy_groups, text_digests
from tillroll.llm.line_runs import drop_repeated_lines
from tillroll.llm.mixing import mix_sources
from tillroll.llm.packing import pack_documents
from tillroll.llm.page_text import extract_articles
from tillroll.llm.personal_data import KINDS, find_personal_data, span_list
from tillroll.llm.pivot_search import nearest_vectors
from tillroll.llm.shared import stored
from tillroll.llm.shingle_links import linked_documents
from tillroll.llm.target_resampling import importance_ranks
from tillroll.llm.token_frames import read_token_files, write_token_files
from tillroll.llm.toxicity import rate_toxicity
from tillroll.llm.url_terms import SiteRule, judge_urls
from tillroll.llm.vector_codes import compress_vectors
from tillroll.plans.scratch import new_warehouse

SITE_RULES = [
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the certain spans, and all spans."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])

    def count(kind: str) -> Column:
        of_kind = F.filter(certain, lambda s: s["kind"] == KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in ("email", "ip", "card", "phone")], F.sha2(span_list(certain), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document, how many of them other documents repeat, and a digest of the rest."""
    cleaned = drop_repeated_lines(table(spark, data_dir, "documents"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and grade of toxic language per document, and whether to reject it."""
    rated = rate_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return rated.select("doc_id", "severity", "grade", "rejected")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in a mixture that lifts small sources: sort by slot to read it."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "block", "slot")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.9 of their three-word shingles."""
    return linked_documents(table(spark, data_dir, "documents"), width=3, percent=90)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of each page's address."""
    judged = judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES)
    return judged.drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the token ids of each document lie in training sequences of at most 2048 ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *pieces.columns[4:])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text but for white space, and which one stays."""
    docs = table(spark, data_dir, "documents")
    groups = copy_groups(docs).dropDuplicates(ROW)
    return text_digests(docs).join(groups, ROW).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as files of token ids and describe each document as read back from them."""
    folder = f"{new_warehouse(spark, 'tokens')}/ids"
    docs = table(spark, data_dir, "documents")
    manifest = write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2, folder=folder)
    read = read_token_files(manifest)
    n_tokens = F.floor(F.octet_length("ids") / 4).cast("long")
    return read.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for each embedding, its error, and the total error of the same label."""
    coded, codebooks = compress_vectors(table(spark, data_dir, "embeddings"))
    listed = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    # The size of a stored table is known, so Spark sends few totals to the vectors and not the reverse.
    totals = stored(totals, "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(listed).alias("codebooks_sha256")
    )


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by likeness to the benchmark texts."""
    return importance_ranks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars", "path")
