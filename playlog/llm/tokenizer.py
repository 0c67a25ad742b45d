"""Ids of a byte-level tokenizer file, computed inside Arrow batches."""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playlog.llm.slice_ids import SliceIds


def send(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file to the executors; returns the name they know it by."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size()


@cache
def worker_cache(name: str) -> SliceIds:
    """Slices of text with their ids; strings of special tokens are ordinary text."""
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        out = tokenizer.encode([p.decode() for p in pieces], is_pretokenized=True, add_special_tokens=False)
        return np.array(out.ids, np.int32), np.bincount(np.array(out.word_ids, np.int64), minlength=len(pieces))

    return SliceIds(encode)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of every text."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
