"""Operators against plain versions that try every possibility, on random small inputs made up here."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from playlog.llm import language_model, line_labels, url_filter


def test_labelling_scores_as_high_as_the_best_of_all():
    random = np.random.default_rng(3)
    sizes = [1, 7, 2, 5]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    bins = random.integers(0, line_labels.WIDTH, (len(rows), line_labels.FEATURES))
    field = line_labels.Field(
        random.integers(-3, 4, (line_labels.FEATURES, line_labels.WIDTH, 2)).astype(float), random.integers(-9, 10, (2, 2)).astype(float)
    )

    def total(lines, labels):
        own = sum(field.emit[k, bins[line, k], label] for line, label in zip(lines, labels) for k in range(line_labels.FEATURES))
        return own + sum(field.follow[a, b] for a, b in zip(labels, labels[1:]))

    found = line_labels.viterbi(field, line_labels.Lines(rows, np.ones(len(rows)), bins))
    for text, size in enumerate(sizes):
        lines = np.flatnonzero(rows == text)
        assert total(lines, found[lines]) == max(total(lines, labels) for labels in product((0, 1), repeat=size))


def test_url_verdicts_equal_trying_every_rule(spark):
    random = np.random.default_rng(4)
    pick = lambda values, most: [str(x) for x in random.choice(values, random.integers(1, most + 1))]
    labels, folders = ["a", "b", "com"], ["x", "y", "xy"]
    made = {(".".join(pick(labels, 3)), "/" + "/".join(pick(folders, 2)) + str(random.choice(["", "/"]))) for _ in range(40)}
    rules = [(host, path, str(random.choice(["allow", "block"]))) for host, path in sorted(made)] + [("com", "/", "block")]
    urls = [(k, f"http://{'.'.join(pick(labels, 4))}/{'/'.join(pick(folders, 3))}") for k in range(400)]
    table = spark.createDataFrame(urls, "page_id long, url string")
    terms = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(table, terms).collect()}
    for page_id, url in urls:
        host, _, path = url.removeprefix("http://").partition("/")
        fitting = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if ("." + host).endswith("." + h) and ("/" + path).startswith(p)
        ]
        best = max(fitting, default=(0, 0, "allow", None))
        assert found[page_id] == (best[3], best[2])
    assert url_filter.judge(table.limit(0), terms).count() == 0


@pytest.mark.parametrize("order", [2, 4])
def test_language_model_of_any_order_equals_plain_counting(spark, order):
    random = np.random.default_rng(order)
    texts = [" ".join(random.choice(list("abcdefgh"), random.integers(0, 30), p=[0.5, *[0.5 / 7] * 7])) for _ in range(60)]
    seen_texts, lines = texts[:40], [t.split() + [0] for t in [*texts, "a z a b z"]]
    grams, words = Counter(), Counter(w for t in lines[: len(seen_texts)] for w in t)
    for t in lines[: len(seen_texts)]:
        padded = [1] * (order - 1) + t
        grams.update(tuple(padded[k - n : k + 1]) for k in range(order - 1, len(padded)) for n in range(1, order))
    after, kinds = Counter(), Counter()
    for gram, times in grams.items():
        after[gram[:-1]] += times
        kinds[gram[:-1]] += 1
    total = sum(words.values())
    unseen = min(max(sum(n == 1 for n in words.values()), 1) / total, 0.5)

    def plain(t):
        score, padded = 0.0, [1] * (order - 1) + t
        for k in range(order - 1, len(padded)):
            chance = words[padded[k]] / total * (1 - unseen) if padded[k] in words else unseen
            for n in range(1, order):
                gram = tuple(padded[k - n : k + 1])
                if after[gram[:-1]]:
                    kept = max(grams[gram] - 0.75, 0)
                    chance = (kept + 0.75 * kinds[gram[:-1]] * chance) / after[gram[:-1]]
            score += math.log10(chance)
        return score

    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    model = language_model.learn(table(seen_texts), order)
    for r in language_model.score(table([*texts, "a z a b z"]), model).collect():
        assert r.score == pytest.approx(plain(lines[r.doc_id]), abs=1e-3 * r.n_tokens)
