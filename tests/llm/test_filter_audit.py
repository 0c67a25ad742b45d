"""The filter audit against filters applied one after the other, on rows made up for the test."""

from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from playlog.llm import filter_audit, jobs

RULES = {
    "A": lambda t: len(t.split()) < 50,
    "B": lambda t: 100 * len(set(t.split())) < 65 * len(t.split()),
    "C": lambda t: 100 * sum("A" <= c <= "Z" for c in t) > 5 * len(t),
    "D": lambda t: any(c in "#$%&*|" for c in t),
}


def made_up_documents():
    random = np.random.default_rng(4)
    rows = [(0, None, None), (1, "", "s0"), (2, "é　 x", None)]
    for k in range(3, 120):
        words = [f"w{random.integers(0, random.choice([20, 400]))}" for _ in range(random.integers(30, 90))]
        if k % 3 == 0:
            words = [w.upper() for w in words]
        if k % 4 == 0:
            words[5] = "#"
        rows.append((k * 3, " ".join(words) if k % 6 else rows[-1][1], f"s{k % 3}"))
    return rows


def test_every_order_equals_filters_applied_in_turn(spark, tmp_path):
    rows = made_up_documents()
    labels = [(r[0], int(r[0] % 2), int(r[0] % 5 == 0)) for r in rows[::2]]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r.part, r.filter_order, r.step): r for r in jobs.audit_filters(spark, str(tmp_path)).collect()}

    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    fails = {i: {name for name, rule in RULES.items() if rule(text or "")} for i, text, _ in rows}
    for i, text, _ in rows:
        if any((other or "") == (text or "") and j < i for j, other, _ in rows):
            fails[i].add("E")
    parts = {source or "" for _, _, source in rows}
    assert len(found) == len(parts) * 120 * 5
    for part in parts:
        members = {i for i, _, source in rows if (source or "") == part}
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                removed_by[name] += len(gone)
                r = found[part, "".join(order), step]
                failing = {i for i in members if name in fails[i]}
                assert (r.kept, r.removed, r.redundant) == (len(left), len(gone), len(failing - gone))
                assert r.unique_fails == sum(fails[i] == {name} for i in members)
                assert (r.good_lost, r.toxic_lost) == (len(gone & good), len(gone & toxic))
        for (p, order, step), r in found.items():
            assert p != part or r.shapley == removed_by[order[step - 1]]


def test_swaps_visit_every_order_once():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in filter_audit.adjacent_swaps(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n)))) == 1 + sum(1 for _ in filter_audit.adjacent_swaps(n))


def test_repeated_keys_null_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, None), (4, None)], "k long, d string")
    found = filter_audit.repeats_earlier(rows, "k", "d", "again").collect()
    assert sorted((r.k or 0, r.again) for r in found if r.d) == [(0, False), (1, False), (1, False), (2, True)]
    unknown = filter_audit.audit(rows, F.lit(None), {"x": F.lit(None).cast("boolean")}, {}).collect()
    assert [(r.part, r.filter_order, r.kept, r.removed) for r in unknown] == [("", "x", 6, 0)]
    assert filter_audit.audit(rows.limit(0), F.lit("p"), {"x": F.lit(True)}, {}).count() == 0
