"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and is written to Parquet before the next one reads it, so a
lost executor costs part of one stage.  The classifiers learn from the labels
and all documents in ``sf_dir``, since few bad examples reach the later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.llm import jobs, line_labels, ngram_join, quality_network
from playlog.llm.components import stored


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and consist mostly of content lines."""
    raw, labels = (jobs.table(spark, sf_dir, name) for name in ("documents", "labels"))
    return line_labels.keep_content(docs, line_labels.learn(raw, labels))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality network scores as good."""
    raw, labels = (jobs.table(spark, sf_dir, name) for name in ("documents", "labels"))
    return quality_network.keep_good(docs, quality_network.learn(raw, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return ngram_join.keep_one(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality rules", drop_boilerplate),
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
