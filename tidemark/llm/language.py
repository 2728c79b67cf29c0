"""Language of web pages from text, markup and address, fused by Bayes' rule."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.sampling import in_sample
from tidemark.llm.storage import materialize
from tidemark.llm.url_reputation import url_host

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"<[^<>]*>")
DECLARED = re.compile(r"<html\b[^<>]*?\slang\s*=\s*[\"']?([A-Za-z]+)", re.I)
WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 200_000
MOST_WORDS = 40.0  # a text's words are not independent: together they weigh no more than so many


def visible_text(page: str) -> str:
    """Text of a page without markup, scripts, styles and comments."""
    return html.unescape(TAG.sub(" ", HIDDEN.sub(" ", page)))


def _grams(word: str) -> list[str]:
    word = f" {word} "
    return [word[i:i + 3] for i in range(len(word) - 2)]


class LanguageModel(dict):
    """Log-likelihoods of words per language by their letter triples, remembered by word."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        grams = sorted({g for c in counts.values() for g in c})
        table = np.array([[counts[x].get(g, 0) + 0.5 for x in self.languages] for g in grams]).reshape(len(grams), len(self.languages))
        totals = table.sum(axis=0) + 0.5
        self.rare = np.log(0.5 / totals)
        self.grams = dict(zip(grams, np.log(table / totals)))

    def __reduce__(self):
        return _restored, (self.languages, self.rare, self.grams)

    def __missing__(self, word: str) -> np.ndarray:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = sum(self.grams.get(g, self.rare) for g in _grams(word))
        return found

    def likelihoods(self, text: str) -> np.ndarray:
        """Log-likelihood per language, scaled to the weight of the text's words; zeros without words."""
        words = WORD.findall(text.lower())
        if not words:
            return np.zeros(len(self.languages))
        total = sum(map(self.__getitem__, words))
        return (total - total.max()) * min(1.0, MOST_WORDS / len(words))


def _restored(languages, rare, grams) -> LanguageModel:
    model = LanguageModel({})
    model.languages, model.rare, model.grams = languages, rare, grams
    return model


def _count_grams(batches):
    for batch in batches:
        counts = defaultdict(Counter)
        for text, language in zip(*batch.columns):
            for word, n in Counter(WORD.findall(text.as_py().lower())).items():
                for g in _grams(word):
                    counts[language.as_py()][g] += n
        rows = [(x, g, n) for x, c in counts.items() for g, n in c.items()]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                         ["language", "gram", "n"])


def fit_languages(texts: DataFrame, text_col: str = "text", language_col: str = "lang", max_texts: int = 8_000,
                  max_grams: int = 200_000) -> LanguageModel:
    """Letter-triple model from a bounded sample: about ``max_texts`` labelled texts, chosen by hash.

    Of the sample's triples the most frequent are kept, as many for each
    language and ``max_grams`` in all.
    """
    known = texts.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).dropna()
    sample = known.filter(in_sample(max_texts / max(known.select("language").count(), 1), "text"))
    counts = defaultdict(dict)
    share = max_grams // max(sample.select("language").distinct().count(), 1)
    rows = sample.mapInArrow(_count_grams, "language string, gram string, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    for language, gram, n in rows.withColumn("place", place).filter(F.col("place") <= share).drop("place").collect():
        counts[language][gram] = n
    return LanguageModel(counts)


def _score_pages(batches, model):
    model = model.value
    for batch in batches:
        declared, scores = [], []
        for page in batch.column(2):
            page = page.as_py() or ""
            found = DECLARED.search(page)
            declared.append(found and found.group(1).lower())
            scores.append(model.likelihoods(visible_text(page)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(declared, pa.string()),
                                          pa.array(scores, pa.list_(pa.float64()))], ["id", "host", "declared", "text"])


def _normalised(logs: Column) -> Column:
    """Probabilities from an array of logarithms."""
    top = F.array_max(logs)
    parts = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(parts, lambda x: x / F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))


def _shares(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Per key, the sums of the text's language probabilities, combined before the shuffle."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("by_text")[i]) for i in range(n)]).alias("sums"))


def _smoothed(sums: Column, prior: Column, strength: float) -> Column:
    """Shares of the sums, with the prior counting as ``strength`` observations."""
    total = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b) + strength
    return F.transform(F.zip_with(sums, prior, lambda s, p: s + strength * p), lambda x: x / total)


def page_languages(pages: DataFrame, model: LanguageModel, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", strength: float = 5.0) -> DataFrame:
    """``id, host, language, probability, by_text, declared`` per page.

    The text's likelihood is multiplied by how often pages of each language
    declare what this page's markup does, and by the host's language shares.
    Those start from the shares of all pages and are smoothed step by step
    over the address suffix, the registered domain and the host, each step
    worth ``strength`` pages.  All shares are sums of the text's language
    probabilities over all pages.

    Pages without text, markup or address are judged by what is left.  A model
    without languages, from an empty table, gives NULL for all of them.
    """
    n = len(model.languages)
    if not n:
        return pages.select(F.col(id_col).cast("long").alias("id"), url_host(F.col(url_col)).alias("host"), *[
            F.lit(None).cast(kind).alias(c) for c, kind in (("language", "string"), ("probability", "double"), ("by_text", "string"), ("declared", "string"))])
    shared = pages.sparkSession.sparkContext.broadcast(model)
    scored = materialize(pages.select(F.col(id_col).cast("long").alias("id"), url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).mapInArrow(
        partial(_score_pages, model=shared), "id long, host string, declared string, text array<double>"), "page-texts")
    rows = scored.withColumns({
        "by_text": _normalised(F.col("text")), "declared": F.coalesce("declared", F.lit("")),
        "suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})
    sums = _shares(rows, ["suffix", "domain", "host"], n)
    totals = sums.agg(F.array(*[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0.0)) for i in range(n)]).alias("sums")).first()["sums"]
    overall = [(x + 1) / (sum(totals) + n) for x in totals]
    prior = F.array(*map(F.lit, overall))
    added = lambda df, *keys: df.groupBy(*keys).agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(n)]).alias("sums"))
    suffixes = added(sums, "suffix").select("suffix", _smoothed(F.col("sums"), prior, strength).alias("above"))
    domains = added(sums, "suffix", "domain").join(suffixes, "suffix").select("domain", _smoothed(F.col("sums"), F.col("above"), strength).alias("above"))
    hosts = sums.join(domains, "domain").select("host", _smoothed(F.col("sums"), F.col("above"), strength).alias("prior"))

    # P(declared | language), each language's declarations smoothed evenly over those seen.
    said = _shares(rows, ["declared"], n)
    kinds = said.count()
    said = said.select("declared", F.array(*[(F.col("sums")[i] + 1) / (totals[i] + max(kinds, 1)) for i in range(n)]).alias("said"))
    logs = F.zip_with("text", F.zip_with("prior", "said", lambda p, s: F.log(p) + F.log(s)), lambda t, x: t + x)
    fused = rows.join(hosts, "host").join(said, "declared").withColumn("fused", _normalised(logs))
    names = F.array(*map(F.lit, model.languages))
    top = lambda c: F.element_at(names, F.array_position(c, F.array_max(c)).cast("int"))
    return fused.select("id", "host", top(F.col("fused")).alias("language"), F.array_max("fused").alias("probability"),
                        top(F.col("by_text")).alias("by_text"), F.nullif("declared", F.lit("")).alias("declared"))
