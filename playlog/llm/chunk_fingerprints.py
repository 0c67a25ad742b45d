"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 16 bytes decides where a text is cut, so an
insertion moves the cuts near it and no others.  Cuts are normalised: few
places qualify below ``NORMAL`` bytes, many above, none beyond ``LONGEST``.
The fingerprint is the set of chunk digests with their lengths; the share of
bytes in common chunks, against the shorter text, measures containment.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playlog.llm.text_arrays import flat_texts, rows_of, slice_hashes

SHORTEST, NORMAL, LONGEST = 16, 32, 128
RARE, FREQUENT = 0xFC000000, 0xE0000000
GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
CHUNK = np.dtype([("digest", "<u4"), ("length", "<u2")])


def _next_cut(hashes: np.ndarray, mask: int) -> np.ndarray:
    """For every position the first one from there on at which a chunk may end."""
    places = np.where(hashes & np.uint32(mask), len(hashes) + LONGEST, np.arange(len(hashes)))
    return np.append(np.minimum.accumulate(places[::-1])[::-1], len(hashes) + LONGEST)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending starts of the chunks of all texts; all texts are cut side by side."""
    hashes = GEAR[data]
    for k in (1, 2, 4, 8):
        hashes[k:] = hashes[k:] + (hashes[:-k] << np.uint32(k))
    rare, frequent = _next_cut(hashes, RARE), _next_cut(hashes, FREQUENT)
    filled = np.diff(offsets) > 0
    at, end, starts = offsets[:-1][filled], offsets[1:][filled], []
    while len(at):
        starts.append(at)
        early = rare[np.minimum(at + SHORTEST, len(data))]
        late = frequent[np.minimum(at + NORMAL, len(data))]
        cut = np.where(early < at + NORMAL, early, np.minimum(late, at + LONGEST - 1)) + 1
        at, end = cut[cut < end], end[cut < end]
    return np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The distinct chunks of each text, by digest."""
    data, offsets = flat_texts(pa.array(texts, pa.large_string()))
    starts = chunk_starts(data, offsets)
    ends = np.append(starts[1:], len(data))
    rows = rows_of(starts, offsets)
    chunks = np.empty(len(starts), CHUNK)
    chunks["digest"] = slice_hashes(data, starts, ends) >> np.uint64(32)
    chunks["length"] = ends - starts
    order = np.lexsort((chunks["digest"], rows))
    chunks, rows = chunks[order], rows[order]
    fresh = np.ones(len(chunks), bool)
    fresh[1:] = (chunks["digest"][1:] != chunks["digest"][:-1]) | (rows[1:] != rows[:-1])
    chunks, rows = chunks[fresh], rows[fresh]
    return np.split(chunks, np.searchsorted(rows, np.arange(1, len(texts))))


def as_text(chunks: np.ndarray) -> str:
    return base64.b64encode(chunks.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), CHUNK)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Bytes in common chunks, as a share of the shorter text; 1 for two empty texts, 0 for one."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    both, where, _ = np.intersect1d(one["digest"], other["digest"], assume_unique=True, return_indices=True)
    least = min(int(one["length"].sum()), int(other["length"].sum()))
    return min(1.0, int(one["length"][where].sum()) / least)


# Stands for a null id, which comes after all others.
NO_ID = -(1 << 63)


def with_next(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents dealt into runs of descending ids, each run followed by the first document of the next.

    Columns: part, follower (true for the document that only follows), id,
    text.  The last run is followed by the very first document.  Texts are
    shuffled once; only the ids at which runs begin reach the driver.  Ids must
    be whole numbers.
    Documents of equal id are ordered by text, null ids come last.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts + 1)]
    # Rounded percentiles part the ids well enough, but need not be ids themselves.
    bounds = np.unique(np.array(texts.agg(F.percentile_approx("id", shares, 100 * parts)).first()[0] or [0], np.int64))

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, ids.to_numpy(), "right"), dtype=np.int32)

    known = F.coalesce(F.col("id").cast("long"), F.lit(NO_ID).cast("long"))
    dealt = texts.withColumn("run", run_of(known))
    heads = dict(dealt.groupBy("run").agg(F.max(known)).orderBy("run").collect())
    runs = spark.createDataFrame(
        [(run, heads[run], before) for run, before in zip(heads, [*heads][-1:] + [*heads][:-1])], "run int, head long, before int"
    )
    # At most one narrow row for each run.
    placed = dealt.join(F.broadcast(runs), "run").select(
        "id", "text", F.posexplode(F.when(known == F.col("head"), F.array("run", "before")).otherwise(F.array("run"))).alias("follower", "part")
    )
    placed = placed.select("part", (F.col("follower") == 1).alias("follower"), "id", "text")
    return placed.repartition(parts, "part").sortWithinPartitions("part", "follower", F.desc_nulls_last("id"), "text")


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and a copy whose second half comes from the next document.

    The next document is the one with the next lower id (after the last: the
    first).  Columns: doc_id, n_chars, edited (text), fingerprint,
    edited_fingerprint, near_edited, near_next.  A null text counts as empty.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def finished(rows: list[tuple]) -> pa.RecordBatch:
            """All rows but the last, each compared with the row after it."""
            texts = [text for *_, text in rows]
            edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:])]
            prints, changed = fingerprints(texts), fingerprints(edited)
            out = [
                (i, len(t), e, as_text(p), as_text(c), likeness(p, c), likeness(p, n))
                for k, (part, follows, i, t) in enumerate(rows[:-1])
                if not follows and rows[k + 1][0] == part
                for e, p, c, n in [(edited[k], prints[k], changed[k], prints[k + 1])]
            ]
            columns = list(zip(*out)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

        for batch in batches:
            columns = [batch.column(k) for k in range(4)]
            size = 0
            for row in zip(*(c.to_pylist() for c in columns)):
                held.append(row)
                size += len(row[3])
                if size > 1 << 20:
                    yield finished(held)
                    held, size = held[-1:], 0
        if held:
            yield finished(held)

    kind = documents.schema[id_column].dataType
    schema = "n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = ["doc_id", *(part.split()[0] for part in schema.split(", "))]
    types = [to_arrow_type(kind), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
    fields = pa.schema(list(zip(names, types)))
    ordered = with_next(documents, id_column, text_column)
    return ordered.mapInArrow(compared, f"doc_id {kind.simpleString()}, {schema}")
