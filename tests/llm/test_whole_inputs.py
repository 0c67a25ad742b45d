"""Corpus operators on inputs at the edges of their types: huge ids, every character, long labelled texts.

All documents are made up for the tests.
"""

import base64
import itertools
import unicodedata

import numpy as np
import pytest
import tiktoken

from playlog.llm import byte_pairs, chunk_fingerprints, jobs, line_labels, quality_network, samples, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.mark.parametrize("base, unknown", [(1 << 60, 1), (1 << 54, 0), (-(1 << 62), 1), (0, 0)])
def test_every_document_meets_its_neighbour(spark, base, unknown):
    random = np.random.default_rng(1)
    ids = (base + np.cumsum(random.integers(1, 5, 400))).tolist()
    rows = [(i, f"text {i} " * (1 + i % 3)) for i in ids] + [(None, "without id")] * unknown
    random.shuffle(rows)
    found = {r.doc_id: r.edited for r in chunk_fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        assert found[i] == text[: len(text) - half] + after[:half]


def test_likeness_counts_common_bytes(spark):
    random = np.random.default_rng(2)
    words = [f"w{k}" for k in random.integers(0, 3000, 4000)]
    texts = [" ".join(words), " ".join(words[1000:] + words[:500]), " ".join(words[::-1]), ""]
    prints = chunk_fingerprints.fingerprints(texts)
    for one, other in itertools.product(prints, repeat=2):
        mine, theirs = ({int(c["digest"]): int(c["length"]) for c in p} for p in (one, other))
        least = min(sum(mine.values()), sum(theirs.values()))
        plain = sum(n for d, n in mine.items() if d in theirs) / least if least else float(mine == theirs)
        assert chunk_fingerprints.likeness(one, other) == pytest.approx(min(1, plain))


def test_every_assigned_character_splits_as_in_the_library(spark):
    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Unassigned code points are left out but for planes 0 and 1, where newer versions of Unicode add characters.
    points = [c for c in range(0x110000) if c < 0x20000 or unicodedata.category(chr(c)) not in ("Cn", "Co")]
    texts = [f"a{chr(c)}b {chr(c)}1" for c in points if not 0xD800 <= c < 0xE000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    ids = {r.doc_id: r.ids for r in byte_pairs.encode(documents, path).select("doc_id", "ids").toLocalIterator()}
    wrong = [t for k, t in enumerate(texts) if list(ids[k]) != plain.encode_ordinary(t)]
    assert not wrong


def test_classifiers_learn_from_long_texts(spark):
    """Texts of about 100 KB: good prose, boilerplate in capitals, and some with insults."""
    random = np.random.default_rng(5)
    prose = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(2000)]
    rows = []
    for k in range(80):
        words = [prose[i] for i in random.integers(0, 2000, 17_000)]
        good, toxic = int(k % 2), int(k % 5 == 0)
        if not good:
            words = [w.upper() + "!!" for w in words]
        if toxic:
            for at in random.integers(0, 17_000, 40):
                words[at] = "you idiot"
        lines = "\n".join(" ".join(words[at : at + 17]) for at in range(0, 17_000, 17))
        rows.append((k, lines, good, toxic))
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(8).cache()
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows], "doc_id long, quality int, toxic int")
    unseen = {r.doc_id for r in labels.where(samples.held_out(labels.doc_id)).collect()}
    quality = quality_network.score(documents, quality_network.learn(documents, labels)).collect()
    insults = toxicity.score(documents, toxicity.learn(documents, labels)).collect()
    kept = {r.doc_id for r in line_labels.keep_content(documents, line_labels.learn(documents, labels)).collect()}
    assert len(unseen) > 10
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in quality if r.doc_id in unseen)
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in insults if r.doc_id in unseen)
    assert all((k in kept) == (k % 2 == 1) for k in unseen)


def test_viterbi_finds_the_best_of_all_labellings():
    random = np.random.default_rng(6)
    sizes = [1, 2, 6, 3]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    bins = random.integers(0, line_labels.WIDTH, (len(rows), line_labels.FEATURES)).astype(np.uint8)
    field = line_labels.Field(random.normal(size=(line_labels.FEATURES, line_labels.WIDTH, 2)), random.normal(size=(2, 2)))
    found = line_labels.viterbi(field, line_labels.Lines(rows, np.ones(len(rows)), bins))
    for k in range(len(sizes)):
        own = bins[rows == k]

        def value(labels):
            emitted = sum(field.emit[f, line[f], label] for line, label in zip(own, labels) for f in range(line_labels.FEATURES))
            return emitted + sum(field.follow[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(found[rows == k]) == max(itertools.product((0, 1), repeat=len(own)), key=value)
