"""Every corpus operator against a plain version of itself, on small and odd rows made up for the test."""

import base64
import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from playlog.llm import (
    bits, byte_pairs, chunk_fingerprints, elias_fano, jobs, language_model, line_labels, ngram_join, packing,
    quality_network, samples, token_files, toxicity, url_filter,
)
from playlog.llm.text_arrays import flat_texts
from playlog.session import fresh_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, score double, id string, label int"
LONG = " ".join(f"word{k} it's" for k in range(4000))
NEAR = [f"w{k}" for k in range(200)]
TEXTS = [
    None, "", " ", "one", "a b c d", "it's  they'll\n\n x!?' s", "é 漢字 😀 \u3000 end", "a" * 3000, "ab " * 500, LONG,
    "same text here with some words", "same text here with some words", " ".join(NEAR), " ".join(NEAR[:-3] + ["x", "y", "z"]),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts with a repeated row, a null id and columns that clash with results."""
    rows = [(k, text, 1.0, "x", None) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "without id", None, None, 3)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents of good words, some shouting or repeating, some with an insult."""
    random = np.random.default_rng(1)
    rows, labels = [], []
    for k in range(400):
        words = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(60)]
        good, toxic = int(k % 4 > 0), int(k % 5 == 0)
        if toxic:
            words[10], words[30] = "idiot", "grumblex" + "abcd"[k % 4]
        if not good:
            words = [w.upper() + "!!" for w in words] if k % 8 else [w for w in words for _ in range(5)]
        rows.append((k, " ".join(words[:30]) + "\n" + " ".join(words[30:])))
        labels.append((k, good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )


def texts_of(documents):
    return Counter((r.doc_id, r.text or "") for r in documents.collect())


def test_byte_pairs_equal_the_library_and_decode_to_the_text(documents, empty):
    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.encode(documents, path)
    expected = Counter((i, tuple(plain.encode_ordinary(t))) for i, t in texts_of(documents).elements())
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows.collect()) == expected
    back = Counter((r.doc_id, bytes(r.decoded).decode()) for r in byte_pairs.decode(rows, path).collect())
    assert back == texts_of(documents)
    assert byte_pairs.decode(byte_pairs.encode(empty, path), path).count() == 0


def test_token_files_hold_every_document_in_order(spark, documents, empty):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    ordered = sorted(texts_of(documents).elements(), key=lambda x: (x[0] is not None, x))
    folder = fresh_dir(spark, "test-tokens")
    token_files.write(documents, folder, path, end_id=2)
    rows = sorted(token_files.read(spark, folder).collect(), key=lambda r: r.start)
    at = 0
    for (doc_id, text), row in zip(ordered, rows, strict=True):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        at += len(ids)
    none = fresh_dir(spark, "test-tokens")
    token_files.write(empty, none, path, end_id=2)
    assert token_files.read(spark, none).count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 33])
def test_packed_bits_round_trip(width):
    values = np.random.default_rng(width).integers(0, 1 << width, 1000, dtype=np.uint64)
    packed = bits.pack(values, width)
    assert (bits.unpack(packed, width, 1000) == values).all()
    assert (bits.take(packed, width, np.array([999, 3])) == values[[999, 3]]).all()


def test_packing_fills_three_sequences_and_keeps_all_columns(spark):
    rows = [(k, size, f"row {k}") for k, size in enumerate([6, 4, 5, 5, 3, 7])]
    found = packing.pack(spark.createDataFrame(rows, "key long, length long, _group string"), 10).collect()
    assert sorted((r.key, r.length, r._group) for r in found) == rows
    assert len({r.sequence_id for r in found}) == 3


@pytest.mark.parametrize("count, top", [(0, 9), (1, 9), (900, 40), (3000, 1 << 62)])
def test_elias_fano_reads_and_searches(count, top):
    values = np.sort(np.random.default_rng(2).integers(0, top, count, dtype=np.uint64))
    packed = elias_fano.EliasFano(elias_fano.encode(values, "v"), "v")
    wanted = np.concatenate([values, np.arange(50, dtype=np.uint64) * np.uint64(max(top // 25, 1))])
    assert (packed.get(np.arange(count)) == values).all()
    assert (packed.find(wanted) == np.searchsorted(values, wanted)).all()


def test_packing_keeps_every_token_and_fills_sequences(documents, empty):
    room = 64
    cut = packing.pieces(documents, jobs.tokenizer_file("byte_bpe_50k.json"), room, 0)
    rows = packing.pack(cut, room).collect()
    assert len(rows) == cut.count()
    bins = defaultdict(list)
    for r in rows:
        assert r.length == room or r.piece == 0
        bins[r.sequence_id].append((r.offset, r.length))
    for held in bins.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= room
    assert len(bins) <= math.ceil(sum(r.length for r in rows) / room) + 1
    assert packing.pack(packing.pieces(empty, jobs.tokenizer_file("byte_bpe_50k.json"), room, 0), room).count() == 0


def test_local_search_empties_sequences():
    lengths = np.array([5, 5, 4, 4, 6, 6])
    start = [[0, 1], [2, 3], [4], [5]]  # the last two can take the pieces of length 4
    assert len(packing.improve(start, lengths, 10)) == 3


def test_local_search_exchanges_between_all_sequences():
    lengths = np.random.default_rng(5).integers(300, 900, 2000)
    start = packing.best_fit(lengths, 2048)
    found = packing.improve(start, lengths, 2048)
    assert sorted(k for held in found for k in held) == list(range(2000))
    assert max(lengths[held].sum() for held in found) <= 2048
    assert len(found) <= 1.01 * math.ceil(lengths.sum() / 2048) < len(start)


def test_language_model_equals_plain_counting(documents, empty):
    rows = list(texts_of(documents).elements())
    tokens = [[w.lower() for w in t.replace("\n", " ").split(" ") if w] + [0] for _, t in rows]
    seen = Counter(w for t in tokens for w in t)
    padded = [[1, 1, *t] for t in tokens]
    grams = Counter(tuple(t[k - n : k + 1]) for t in padded for k in range(2, len(t)) for n in (1, 2))
    after, kinds = Counter(), Counter()
    for gram, n in grams.items():
        after[gram[:-1]] += n
        kinds[gram[:-1]] += 1
    total = sum(seen.values())
    unseen = sum(n == 1 for n in seen.values()) / total
    expected = defaultdict(list)
    for (doc_id, _), t in zip(rows, tokens):
        score = 0.0
        for k, word in enumerate(t):
            chance = seen[word] / total * (1 - min(unseen, 0.5))
            for gram in ((*[1, *t][k : k + 1], word), (*[1, 1, *t][k : k + 2], word)):
                before = gram[:-1]
                chance = (grams[gram] - 0.75 + 0.75 * kinds[before] * chance) / after[before]
            score += math.log10(chance)
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t)
        expected[doc_id].append((len(t), pytest.approx(base), pytest.approx(score, abs=1e-3 * len(t))))
    model = language_model.learn(documents)
    for r in language_model.score(documents, model).collect():
        assert (r.n_tokens, r.base_score, r.score) in expected[r.doc_id]
    assert language_model.score(documents, language_model.learn(empty)).count() == len(rows)


def test_join_finds_exactly_the_similar_documents(spark, documents, empty):
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.join(documents).collect()}
    assert found[12] == found[13] == (12, 1) and found[10] == found[11] == (10, 1)
    assert found[0] == found[1] == (0, 1)  # null counts as empty
    assert found[9] == (9, 0) and found[5] == (5, 1)
    assert len(found) == len(TEXTS) + 1 and ngram_join.join(empty).count() == 0
    kept = ngram_join.keep_one(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12]


def test_join_splits_a_large_group_into_blocks(spark):
    random = np.random.default_rng(6)
    base = [f"w{k}" for k in range(100)]
    rows = []
    for k in range(300):
        words = list(base)
        words[int(random.integers(0, 100))] = f"x{k}"
        rows.append((k, " ".join(words)))
    shingles = [{tuple(t.split()[i : i + 5]) for i in range(96)} for _, t in rows]
    links = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in shingles) for a in shingles]
    found = ngram_join.join(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_links for r in found] == links and {r.class_id for r in found} == {0}


def test_fingerprints_survive_insertions_and_follow_descending_ids(documents, empty):
    one, moved, other = chunk_fingerprints.fingerprints([LONG, "inserted words " + LONG, " ".join(NEAR)])
    assert chunk_fingerprints.likeness(one, moved) > 0.95 and chunk_fingerprints.likeness(one, other) < 0.05
    usable = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [t or "" for t in TEXTS]
    for r in chunk_fingerprints.compare_with_edits(usable).collect():
        text, following = texts[r.doc_id], texts[r.doc_id - 1]
        half = len(text) // 2
        assert (r.n_chars, r.edited) == (len(text), text[: len(text) - half] + following[:half])
    assert chunk_fingerprints.compare_with_edits(documents).count() == documents.count()
    assert chunk_fingerprints.compare_with_edits(empty).count() == 0


def test_url_rules_by_host_suffix_and_path_prefix(spark):
    urls = {
        "https://WWW.Example.com/en/x?q": ("www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("example.com/en/", "block"),
        "http://example.com/english": ("com/", "allow"),
        "http://notexample.com": (None, "allow"),
        "x://net/es/1#f": ("net/es/", "block"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*urls, None]], "url string, verdict string")
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    rows = url_filter.judge(pages, rules).collect()
    assert len(rows) == len(urls) + 1 and all((r.rule, r.verdict) == urls[r.url] for r in rows)
    assert url_filter.judge(pages, rules.limit(0), default="block").where("verdict = 'block'").count() == len(rows)


def test_classifiers_hold_on_documents_they_did_not_see(labelled, documents):
    texts, labels = labelled
    truth = {r.doc_id: r for r in labels.where(samples.held_out(labels.doc_id)).collect()}
    network, words = quality_network.learn(texts, labels), toxicity.learn(texts, labels)
    good = {r.doc_id: r.score >= 0.7 for r in quality_network.score(texts, network).collect()}
    toxic = {r.doc_id: r.score >= 0.3 for r in toxicity.score(texts, words).collect()}
    kept = {r.doc_id for r in line_labels.keep_content(texts, line_labels.learn(texts, labels)).collect()}
    for name, found in (("quality", good), ("toxic", toxic), ("quality", {k: k in kept for k in truth})):
        assert np.mean([found[k] == r[name] for k, r in truth.items()]) > 0.95
    for rows in (quality_network.score(documents, network), toxicity.score(documents, words)):
        assert rows.count() == documents.count() and rows.where("score between 0 and 1").count() == documents.count()


def test_quality_depends_on_the_words_themselves(spark):
    """Adverts and prose, made up for the test, that are alike in length, letters and marks."""
    random = np.random.default_rng(3)
    shared = ["the", "and", "with", "for", "this"]
    kinds = [shared + ["casino", "bonus", "download", "cheap", "миллион", "ставка"], shared + ["forest", "river", "mountain", "quiet", "столица", "письмо"]]
    rows = [(k, " ".join(random.choice(kinds[k % 2], 40)), k % 2) for k in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_network.score(texts, quality_network.learn(texts.drop("quality"), texts.drop("text")))
    unseen = scored.where(samples.held_out(scored.doc_id)).collect()
    assert len(unseen) > 50 and np.mean([(r.score >= 0.7) == r.doc_id % 2 for r in unseen]) > 0.95


def test_classifiers_without_labels(labelled, empty, documents):
    texts, labels = labelled
    none = labels.limit(0)
    assert quality_network.keep_good(texts, quality_network.learn(texts, none)).count() == texts.count()
    assert toxicity.score(documents, toxicity.learn(texts, none)).count() == documents.count()
    field = line_labels.learn(texts, none)
    assert field is line_labels.ALL_CONTENT
    assert line_labels.report(empty, field).count() == 0
    assert line_labels.keep_content(documents, field).columns == documents.columns


def test_the_grammar_weighs_clauses(spark):
    texts = ["you idiot", "an idiot", "he said idiot", "not an idiot", "you will burn", "burn wood"]
    data, offsets = line_texts(texts)
    total = np.expm1(toxicity.features(toxicity.lexicon(np.zeros(0, np.uint64)), data, offsets)[:, 1])
    direct, plain, reported, denied, threat, harmless = total
    assert direct > plain > reported > denied > 0 and threat > harmless


def test_weights_of_the_grammar_follow_the_texts():
    # 1000 clean and 1000 toxic texts; bare insults are toxic, insults after a negation are not.
    uses, given = np.zeros((2, *toxicity.GRAMMAR[0].shape), np.int64), toxicity.GRAMMAR[1]
    assert (toxicity.weighed(uses, np.array([1000, 1000]))[1] == given).all()
    denied = toxicity.GRAMMAR[0][0, toxicity.NEGATION]
    targeted = toxicity.GRAMMAR[0][0, toxicity.TARGET]
    uses[1, 0, toxicity.INSULT], uses[0, denied, toxicity.INSULT] = 500, 180
    learned = toxicity.weighed(uses, np.array([1000, 1000]))[1]
    assert np.isclose(learned[denied, toxicity.INSULT], toxicity.TRUST * 0.2 / (180 + toxicity.TRUST))
    assert learned[targeted, toxicity.INSULT] == given[targeted, toxicity.INSULT] and learned[0, toxicity.INSULT] == 1


def line_texts(texts):
    return flat_texts(pa.array(texts))


def test_line_statistics():
    text = "a b c d e\n\nx # y\na b c d e\na b c d e f"
    found, _ = line_labels.measure(*line_texts([text, None]))
    assert {k: v.tolist() for k, v in found.items()} == {
        "n_words": [19, 0], "word_chars": [19, 0], "n_symbols": [1, 0], "n_dup_lines": [1, 0], "n_repeat_words": [15, 0],
    }
