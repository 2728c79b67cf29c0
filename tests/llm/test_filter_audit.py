"""What filters remove in every order, against counting it out. All texts are made up."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from tidemark.llm.filter_audit import audit_filters, count_failures, neighbour_swaps

FILTERS = "SXQC"  # short, has an x, has a question, copy of an earlier text
DOCS = "doc_id long, text string, source string, part string, mask string"  # the last two clash with the operator's own names


def counted(docs, marks):
    failed = [F.length("text") < 9, F.col("text").contains("x"), F.when(F.col("text").contains("?"), True)]
    return audit_filters(count_failures(docs, failed, marks, ["good"]), FILTERS, ["good"])


def test_swaps_lead_through_every_order():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for i in neighbour_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n))) and len(neighbour_swaps(n)) == len(seen) - 1


def test_audit_matches_applying_each_order(spark):
    texts = ["long enough", "long enough", "x", "x", "x", "is it x?", "is it long?", None, "", "fine text here", "no", "x marks the spot", "long enough"]
    rows = [(i, t, [None, "", "web", "books"][i % 4], "p", "m") for i, t in enumerate(texts * 3)]
    marks = [(i, i % 3 == 0) for i in range(0, 30)] + [(1, True), (None, True)]
    failing = []
    for i, text, source, *_ in rows:
        text = text or ""
        fails = {f for f, yes in zip(FILTERS, (len(text) < 9, "x" in text, "?" in text, any((t or "") == text for _, t, *_ in rows[:i]))) if yes}
        failing.append((source or "", fails, any(m[0] == i and m[1] for m in marks)))
    expected = {}
    for part in {p for p, *_ in failing}:
        own, removed = [(f, g) for p, f, g in failing if p == part], dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                out = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                removed[name] += len(out)
                fails = sum(name in f for f, _ in own)
                expected[part, "".join(order), step] = [len(left), len(out), fails - len(out), sum(f == {name} for f, _ in own), sum(g for _, g in out)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(removed[order[step - 1]])
    found = counted(spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, "id long, good boolean"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == expected


def test_repeated_ids_and_no_rows(spark):
    marks = spark.createDataFrame([], "id long, good boolean")
    twice = spark.createDataFrame([(1, "some long text", "a", "", "")] * 2, DOCS)
    first = counted(twice, marks).filter("filter_order = 'CSXQ' and step = 1").first()
    assert (first.kept, first.removed) == (1, 1)
    assert counted(twice.limit(0), marks).count() == 0
