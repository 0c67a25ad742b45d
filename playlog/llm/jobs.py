"""Corpus jobs: each reads the stored tables, applies one operator and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import (
    byte_pairs, chunk_fingerprints, filter_audit, language_model, length_packing, line_labels, ngram_join, packing,
    quality_network, samples, token_files, toxicity, url_filter,
)
from playlog.session import checkpointed, fresh_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair ids of every document and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode(table(spark, tables_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = byte_pairs.decode(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as possible."""
    documents = table(spark, tables_dir, "documents")
    return pack_texts(documents)


def pack_texts(documents: DataFrame) -> DataFrame:
    cut = packing.pieces(documents, tokenizer_file("byte_bpe_50k.json"), room=2048, end_id=0)
    return packing.pack(cut, room=2048)


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as bit-packed token files and read back, with a checksum of each."""
    folder = fresh_dir(spark, "token-files")
    token_files.write(table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, with their likeness."""
    compared = chunk_fingerprints.compare_with_edits(table(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


# Host, path prefix and verdict of each rule for crawled pages.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(table(spark, tables_dir, "pages").select("page_id", "url"), rules)


def label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line statistics of every document, and whether it has enough content lines to be kept."""
    documents = table(spark, tables_dir, "documents")
    return line_labels.report(documents, line_labels.learn(documents, table(spark, tables_dir, "labels")))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    documents = table(spark, tables_dir, "documents")
    model = quality_network.learn(documents, table(spark, tables_dir, "labels"))
    return with_verdict(quality_network.score(documents, model), quality_network.KEEP_FROM)


def with_verdict(scored: DataFrame, least: float) -> DataFrame:
    return scored.select(
        "doc_id",
        samples.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


# Documents at least this likely to be toxic are flagged.
FLAG_FROM = 0.3


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    documents = table(spark, tables_dir, "documents")
    model = toxicity.learn(documents, table(spark, tables_dir, "labels"))
    return with_verdict(toxicity.score(documents, model), FLAG_FROM)


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return ngram_join.join(table(spark, tables_dir, "documents"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model learned from six sevenths of them."""
    documents = table(spark, tables_dir, "documents")
    held_out = language_model.held_out(F.col("doc_id"))
    model = language_model.learn(documents.where(~held_out))
    return language_model.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def pack_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens with little padding."""
    return length_packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), room=4096, end_id=2)


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source in every order, with the good and toxic documents lost.

    A: few words; B: few different words; C: many capitals; D: symbols of
    markup; E: the text of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(filter_audit.WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    measured = table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.size(words) < 50).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 65 * F.size(words)).alias("B"),
        (100 * capitals.cast("long") > 5 * F.length(text)).alias("C"),
        text.rlike(r"[#$%&*|]").alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marked = filter_audit.repeats_earlier(checkpointed(measured), "doc_id", "digest", "E")
    labels = table(spark, tables_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    outcomes = {name: F.col(name) for name in ("good", "toxic")}
    return filter_audit.audit(
        marked.join(labels, "doc_id", "left"), F.col("source"), {name: F.col(name) for name in "ABCDE"}, outcomes
    )
