"""Landed "recently played" pages.

A page is one JSON document with an ``items`` array, newest play first.  Only
three fields of an item matter -- ``played_at``, ``track.name`` and
``track.artists[].name`` -- so the JSON is parsed with a declared, narrow
schema: nothing is inferred, and the payload the jobs ignore is never
materialised.  A body that is not valid JSON is kept apart rather than
silently producing no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.operators.columns import with_once

ITEM_TYPE = T.StructType(
    [
        T.StructField("played_at", T.StringType()),
        T.StructField(
            "track",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField(
                        "artists",
                        T.ArrayType(T.StructType([T.StructField("name", T.StringType())])),
                    ),
                ]
            ),
        ),
    ]
)
ITEMS_TYPE = T.ArrayType(ITEM_TYPE)


def parse_pages(raw: DataFrame, body: str = "body", items_type: str = ITEMS_TYPE.simpleString()) -> DataFrame:
    """Parse page bodies with the declared schema of their items, each once.

    Adds ``items`` (an empty array when the document has none) and
    ``valid_json`` and drops the body text.  A field of an unexpected type reads
    as null and costs no other field, a repeated key counts with its last value;
    only text that is not JSON is invalid.  Rows are neither removed nor
    deduplicated here.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = [F.col(c) for c in raw.columns if c != body]
    # The parser ignores what follows the first value.  Here that value is a list of the page and a
    # hash of its text, so anything behind the page moves or hides the hash.
    seal = F.xxhash64(body)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(","), seal.cast("string"), F.lit("]")))
    parsed = with_once(raw.withColumn("_seal", seal), "_list", listed)
    valid = F.coalesce(F.try_variant_get("_list", "$[1]", "bigint") == F.col("_seal"), F.lit(False))
    items = F.coalesce(F.try_variant_get("_list", "$[0].items", items_type), F.array().cast(items_type))
    page = F.struct(F.when(valid, items).alias("items"), valid.alias("valid_json"))
    return with_once(parsed.select(*keep, "_list", "_seal"), "_page", page).select(*keep, "_page.*")


def valid_pages(raw: DataFrame) -> DataFrame:
    """Pages whose body is valid JSON, with their parsed ``items``."""
    return parse_pages(raw).where("valid_json").drop("valid_json")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id; a page delivered twice lands as identical rows."""
    return pages.dropDuplicates(["page_id"])
