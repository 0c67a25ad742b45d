"""Packing by the length histogram, on lengths and texts made up for the test."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playlog.llm import length_packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \n", "One two THREE", "it's  they'll x!?' 12345", "é ́x 漢字 😀 　 end\x85next", "Σίσυφος ΣΑΣ İ",
    "<|endoftext|> is plain text", "a" * 3000, "ab " * 500, "x1 " * 3000, "x1 " * 3000,
]


def padding(sequences, room):
    return sum(room - fill for fill in sequences.values() if fill & (fill - 1))


@pytest.mark.parametrize("sizes", [[1] * 700, [9, 7, 5, 5, 4, 1, 1], range(1, 65), [33] * 50, [64] * 3, []])
def test_plan_places_every_length_once(sizes):
    histogram = Counter(sizes)
    slots, used = length_packing.plan(histogram, 64)
    fills, ranks = Counter(), defaultdict(list)
    for s in slots:
        for k in range(s.sequences * s.copies):
            behind, beside = divmod(k, s.sequences)
            assert fills[s.sequence + beside] == s.offset + behind * s.length
            fills[s.sequence + beside] += s.length
            ranks[s.length].append(s.rank + k)
    assert ranks == {n: list(range(count)) for n, count in histogram.items()}
    assert len(fills) == used and all(fill <= 64 for fill in fills.values())


def test_documents_are_cut_only_if_whole_ones_waste_room():
    random = np.random.default_rng(3)
    mixed = Counter(np.minimum(random.lognormal(5, 1, 5000).astype(int) + 1, 2047).tolist())
    weigh = lambda counts: sum(n * c for n, c in counts.items())
    assert length_packing.longest_piece(mixed, weigh(mixed), 2048) == 2048
    alike = {1500: 1000}
    longest = length_packing.longest_piece(alike, weigh(alike), 2048)
    cut = Counter(n for _ in range(1000) for n in length_packing.cut_lengths(1500, 2048, longest))
    assert longest < 1500 and length_packing.plan(cut, 2048)[1] * 2048 < 1.02 * 1500 * 1000


@pytest.mark.parametrize("room", [64, 4096])
def test_every_token_has_one_place(spark, room):
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    texts = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "without id")]
    documents = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, length int")
    rows = length_packing.pack(documents, PATH, room, end_id=2).collect()
    expected = Counter()
    for i, text in texts:
        expected[i, tuple(plain.encode(text or "", add_special_tokens=False).ids + [2])] += 1
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
        matching = [ids for (i, ids) in expected if i == r.doc_id and len(ids) == r.doc_tokens]
        part = np.array(matching[0][r.start : r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    covered = Counter()
    for r in rows:
        covered[r.doc_id] += r.length
    assert covered == Counter({i: sum(len(ids) * n for (j, ids), n in expected.items() if j == i) for i, _ in expected})
    fills = {}
    for number, places in held.items():
        fills[number] = 0
        for offset, length in sorted(places):
            assert offset == fills[number]
            fills[number] += length
    assert max(fills.values()) <= room
    assert padding(fills, room) <= 0.02 * sum(fills.values()) + room


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert length_packing.pack(none, PATH, 4096, end_id=2).count() == 0
