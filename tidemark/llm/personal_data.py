"""Personal data in texts: strict patterns, and look-alikes chosen by boosted trees."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Wider patterns that propose spans for the trees to judge.
AT = re.compile(r"@|\((?:at|AT)\)|\[(?:at|AT)\]")
BEFORE_AT = re.compile(r"[^\s@<>()\[\],;]{1,64} ?\Z")
AFTER_AT = re.compile(r" ?[^\s@<>()\[\],;]{1,64}")
WIDE = {
    "ip": re.compile(r"(?<![0-9])[0-9]{1,6}(?: ?[.,:] ?[0-9]{1,6}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ ./-]{0,2}[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
}
HINTS = re.compile(r"mail|contact|write|phone|tel|call|fax|mobile|card|visa|credit|pay|\bip\b|host|server|login", re.I)
FEATURES = ("kind", "length", "digits", "letters", "spaces", "dots", "hyphens", "groups", "longest_group", "luhn", "octets",
            "letter_before", "letter_after", "assigned", "hinted")
FOUND = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
PROPOSED = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("strict", pa.int32()),
                               ("features", pa.list_(pa.float64()))]))
SPAN = "start:int,kind:int,end:int"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what certainly has a kind's format; per kind, leftmost first and not overlapping."""
    spans, done = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, 0, m.end()))
            done = m.end()
    spans += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(map(_octet, m.group().split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m.group())) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(spans)


def _features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a span, without the marks that make a span certain."""
    own, digits = text[start:end], _digits(text[start:end])
    groups = re.findall(r"[0-9]+", own)
    before, after = text[max(0, start - 24):start], text[end:end + 1]
    return [float(x) for x in (
        kind, len(own), len(digits), sum(map(str.isalpha, own)), own.count(" "), own.count("."), own.count("-"), len(groups),
        max(map(len, groups), default=0), bool(digits) and luhn(digits), len(groups) == 4 and all(map(_octet, groups)),
        before[-1:].isalpha(), after.isalpha(), before[-1:] in ("=", '"', "'", "_"), bool(HINTS.search(before)))]


def proposed_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of everything that looks at all like personal data; spans may overlap."""
    spans = []
    for m in AT.finditer(text):
        a, b = BEFORE_AT.search(text[max(0, m.start() - 65):m.start()]), AFTER_AT.match(text, m.end())
        if a and b:
            spans.append((m.start() - len(a.group()), 0, b.end()))
    for kind, pattern in WIDE.items():
        spans += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)]
    return spans


def overlapping(spans: list[tuple[int, int, int]]) -> Callable[[int, int], set[int]]:
    """A function that gives the kinds of the ``spans`` (in order of start) that overlap a place."""
    starts, reach = [s for s, _, _ in spans], list(accumulate((e for _, _, e in spans), max))

    def kinds(start: int, end: int) -> set[int]:
        found, at = set(), bisect_left(starts, end) - 1
        while at >= 0 and reach[at] > start:  # no earlier span gets this far otherwise
            if spans[at][2] > start:
                found.add(spans[at][1])
            at -= 1
        return found

    return kinds


def _span_batches(batches):
    for batch in batches:
        strict, proposed = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            sure = strict_spans(text)
            strict.append([dict(zip(("start", "kind", "end"), s)) for s in sure])
            own, kinds_met = [], overlapping(sure)
            for start, kind, end in proposed_spans(text):
                met = kinds_met(start, end)
                same = kind in met
                if same or not met:
                    own.append({"start": start, "kind": kind, "end": end, "strict": int(same), "features": _features(text, start, kind, end)})
            proposed.append(own)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strict, FOUND), pa.array(proposed, PROPOSED)], ["id", "strict", "proposed"])


def _fit(candidates: DataFrame, min_precision: float):
    """Boosted trees and each kind's least accepted probability, or None if all candidates are alike.

    They learn from all strict matches against all other proposals.  Those
    with equal features count as one row that weighs as much, so the trees
    don't go through every span again.  A kind's threshold is the lowest one
    that reaches ``min_precision`` among the quarter that the trees didn't see.
    """
    unseen = F.pmod(F.xxhash64("start", "id"), F.lit(4)) == 0
    spans = materialize(candidates.groupBy("features", "kind", F.col("strict").cast("double").alias("label"), unseen.alias("unseen")).agg(
        F.count("*").cast("double").alias("n")).sortWithinPartitions("features", "label"), "span-features").withColumn("features", array_to_vector("features"))
    if spans.filter("not unseen").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=15, maxDepth=4, seed=1, weightCol="n").fit(spans.filter("not unseen"))
    rows = model.transform(spans.filter("unseen")).select("kind", F.round(vector_to_array("probability")[1], 3).alias("p"), "label", "n")
    counts = rows.groupBy("kind", "p").agg(F.sum("n"), F.sum(F.col("label") * F.col("n"))).orderBy("kind", F.desc("p")).collect()
    least, seen = {}, {}
    for kind, p, n, good in counts:
        a, b = seen.get(kind, (0, 0))
        seen[kind] = a, b = a + good, b + n
        if a / b >= min_precision and p >= 0.5:
            least[kind] = p
    return model, least


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_precision: float = 0.95) -> DataFrame:
    """``id, strict, added`` per document: arrays of ``start, kind, end`` in code points.

    ``kind`` is a position in :data:`KINDS`.  ``strict`` spans have a kind's
    exact format.  ``added`` ones only look like it: wide patterns propose
    them, and boosted trees, fitted on all proposals, accept them by format
    and context.  Added
    spans overlap neither strict ones nor each other; the likeliest is kept.
    NULL texts are empty.  Rows with one id and text give equal rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = materialize(rows.mapInArrow(
        _span_batches, f"id long, strict array<struct<{SPAN}>>, proposed array<struct<{SPAN},strict:int,features:array<double>>>"), "spans")
    spans = spans.withColumn("row", F.xxhash64("id", "strict", "proposed.start", "proposed.end"))
    candidates = spans.select("id", "row", F.explode("proposed").alias("c")).select("id", "row", "c.*")
    fitted = _fit(candidates, min_precision)
    if fitted is None or not fitted[1]:
        return spans.select("id", "strict", F.expr(f"cast(array() as array<struct<{SPAN}>>)").alias("added"))
    model, least = fitted
    mark = F.coalesce(*[F.when(F.col("kind") == k, F.lit(p)) for k, p in least.items()], F.lit(2.0))
    judged = model.transform(candidates.filter("strict = 0").withColumn("features", array_to_vector("features"))).withColumn(
        "p", vector_to_array("probability")[1]).filter(F.round("p", 3) >= mark)
    added = judged.distinct().groupBy("row").agg(F.sort_array(F.collect_set(F.struct((-F.col("p")).alias("p"), "start", "kind", "end"))).alias("ranked"))
    apart = F.aggregate("ranked", F.expr(f"cast(array() as array<struct<{SPAN}>>)"), lambda kept, c: F.when(
        F.exists(kept, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])), kept).otherwise(
        F.concat(kept, F.array(F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"))))))
    return spans.join(added.select("row", apart.alias("added")), "row", "left").select(
        "id", "strict", F.coalesce("added", F.expr(f"cast(array() as array<struct<{SPAN}>>)")).alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each ``start, kind, end`` span replaced by its kind in brackets."""
    out, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
