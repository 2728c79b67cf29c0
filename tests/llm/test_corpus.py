"""Corpus operators against brute force, round trips and odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemark.llm import passages, personal_data as personal_data_module
from tidemark.llm.decontamination import benchmark_overlaps, drop_contaminated
from tidemark.llm.language import fit_languages, page_languages
from tidemark.llm.lines import dedup_lines, within_one_word
from tidemark.llm.nearest import nearest_vectors
from tidemark.llm.passages import cut_repeated_passages
from tidemark.llm.personal_data import KINDS, _fit, overlapping, personal_data, strict_spans
from tidemark.llm.pieces import PieceCodec, decode_texts, encode_texts
from tidemark.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups
from tidemark.llm.storage import materialize
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.llm.url_reputation import judge_urls

DOCS = "doc_id long, text string, id string, print string"  # the last two clash with the operators' own names


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = ["alpha", "beta", "gamma", "delta", "über", "naïve", "zeta", "eta", "theta", "iota", "kappa", "lambda"]
    made = ["\n".join(" ".join(rng.choice(words, rng.integers(3, 14))) for _ in range(rng.integers(1, 9))) for _ in range(50)]
    near = [t.replace("gamma", "GAMMA", 1) for t in made[:12]]
    joined = [made[i][30:] + "\n" + made[i + 1][:90] for i in range(12)]
    return [None, "", " ", *made, *near, *joined, made[0], made[0], "one line " * 4000,
            "first\r\n\r\nsecond\r\n\r\nthird\r\n\t\r\nfourth"]


@pytest.mark.parametrize("few", [4096, 2], ids=["sorted suffixes", "common seeds"])
def test_passages_match_brute_force(spark, texts, monkeypatch, few):
    monkeypatch.setattr(passages, "HOT", few)
    monkeypatch.setattr(passages, "COMMON_FROM", few)
    monkeypatch.setattr(passages, "SAMPLED_SHARE", 1)
    monkeypatch.setattr(passages, "TEXT_PER_STEP", 5000)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone, own = np.zeros(len(data), bool), set()
        for p in range(len(data) - 49):
            gone[p:p + 50] |= data[p:p + 50] in seen
            own.add(data[p:p + 50])
        seen |= own
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        expected[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    found = {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in cut_repeated_passages(docs(spark, texts)).collect()}
    assert found == expected


def test_a_common_phrase_alone_opens_no_passages(spark, monkeypatch):
    rng, runs = np.random.default_rng(5), {}

    def kept(df, label):
        runs[label] = materialize(df, label)
        return runs[label]

    monkeypatch.setattr(passages, "materialize", kept)
    alone = ["".join(rng.choice(list("abcdefgh"), 60)) for _ in range(80)]
    texts = [a + "one phrase of twenty-four" + b for a, b in zip(alone[::2], alone[1::2])]
    assert not cut_repeated_passages(docs(spark, texts)).filter("n_removed > 0").count()
    assert runs["passage-runs"].count() == 0
    half = [texts[0], texts[0][20:100]]
    assert [r["n_removed"] for r in cut_repeated_passages(docs(spark, half + texts[1:])).orderBy("id").collect()][:3] == [0, 80, 0]


def test_simhash_groups_match_all_pairs(spark, texts):
    prints = [fingerprint(t) % 2**64 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    found = {r["id"]: r["group"] for r in simhash_groups(docs(spark, texts)).collect()}
    assert found == dict(enumerate(group))


def test_lines_match_all_pairs(spark, texts):
    lines = [(i, n, line) for i, t in enumerate(texts) if t is not None for n, line in enumerate(t.split("\n"))]
    expected = {}
    for at, (i, n, line) in enumerate(lines):
        words = line.split(" ")
        if line.strip() and any(
                line == other or max(len(words), len(other.split(" "))) >= 5 and within_one_word(words, other.split(" "))
                for _, _, other in lines[:at] if other.strip()):
            expected.setdefault(i, []).append(n)
    found = dedup_lines(docs(spark, texts), removed_col="gone")
    assert found.columns == ["doc_id", "text", "id", "print", "gone"]
    rows = found.collect()
    assert {r["doc_id"]: r["gone"] for r in rows if r["gone"]} == expected
    assert len(rows) == len(texts)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((400, 24)).astype(np.float32)
    vectors[50:60] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 24), (940, [float("nan")] * 24), (960, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors(df.filter("vec_id % 20 = 0"), df, k=20, queries_per_group=8, vectors_per_group=100).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
    wide, hits = vectors.astype(np.float64), 0
    for q in range(0, 400, 20):
        scores = (wide * wide[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != q][:20]
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 400, 20))
    assert hits >= 0.98 * 400


@pytest.mark.parametrize("size", [1e-30, 1e20, 3e37])
def test_vectors_of_any_size_are_found_once(spark, size):
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((60, 8)) * size).astype(np.float32).astype(np.float64)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, [9 * size] * 8) for i in (20, 21, 21)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df.filter("vec_id % 20 = 0"), df, k=100).orderBy("query_id", "rank").collect()
    kept = {i: min(v for j, v in rows if i == j) for i, _ in rows}
    for q in (0, 20, 40):
        scores = {i: float((np.array(v) * kept[q]).sum()) for i, v in kept.items() if i != q}
        assert [r["id"] for r in found if r["query_id"] == q] == sorted(scores, key=lambda i: (-scores[i], i))


def test_near_duplicates_go_and_other_texts_with_their_id_stay(spark):
    text = " ".join(f"word{i}" for i in range(80))
    df = spark.createDataFrame([(1, text), (2, text), (2, "something else altogether"), (3, None), (4, "")], "doc_id long, text string")
    kept = drop_near_duplicates(df).orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(1, text), (2, "something else altogether"), (3, None)]


def test_contaminated_documents_go(spark):
    item = " ".join(f"word{i}" for i in range(30))
    df = docs(spark, [f"before {item} after", "clean", None, item, item])
    kept = drop_contaminated(df, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert (sorted(r["doc_id"] for r in kept.collect()), kept.columns) == ([1, 2], df.columns)


def test_overlaps_are_those_of_checking_every_span():
    rng = np.random.default_rng(8)
    spans = sorted((int(a), int(k), int(a + n)) for a, k, n in zip(rng.integers(0, 300, 60), rng.integers(0, 4, 60), rng.integers(1, 30, 60)))
    met = overlapping(spans)
    for start in range(0, 330, 3):
        assert met(start, start + 7) == {k for s, k, e in spans if s < start + 7 and start < e}


def test_pieces_equal_the_library_and_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = [*texts, "a  b\t\n c", "x▁y", "☃" * 70, "abcabd" * 300, "4² m²."]
    encoded = encode_texts(docs(spark, odd), path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encoded.collect():
        text = odd[r["id"]] or ""
        assert r["exact"]
        if "▁" not in text:
            assert r["ids"] == library.encode(text)
    assert {r["id"]: r["text"] for r in decode_texts(encoded, path).collect()} == {i: t or "" for i, t in enumerate(odd)}


def test_streaming_path_equals_merging():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        codec = PieceCodec(f.read())
    for word in (" international", "abcde" * 40, "ß☃x"):
        assert codec.encode_run(word) == codec.encode_word(word)


def test_reordered_benchmark_item_is_found(spark):
    item = " ".join(f"word{i}" for i in range(30))
    moved = " ".join(item.split()[15:] + ["between"] + item.split()[:15])
    df = docs(spark, [f"before {item} after", moved, "word1 word2 word3 word4 word5", None, ""])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {r["id"]: (r["coverage"], len(r["tiles"])) for r in benchmark_overlaps(df, bench).collect()}
    assert found == {0: (1.0, 1), 1: (1.0, 2)}


def test_toxicity_generalises_to_held_out_texts(spark):
    rng = np.random.default_rng(9)
    words = [f"w{i}x" for i in range(300)]
    rows = [" ".join(rng.choice(words, 40)) + (f" grumbl{'aeiou'[i % 5]}{i}" if i % 4 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "id long, toxic int")
    df = docs(spark, [*rows, None, ""])
    scores = {r["id"]: r["score"] for r in score_toxicity(df, fit_toxicity(df, labels)).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    assert scores[600] == scores[601] < 0.7
    none = fit_toxicity(df, labels.limit(0))
    assert {r["score"] for r in score_toxicity(df, none).collect()} == {0.5}


def test_short_labelled_texts_all_become_examples(spark):
    texts = [f"Sentence number{i} stands alone." for i in range(60)]
    ended = [f"Letter{i} has something of its own to say.\n\nKind regards." for i in range(60)]
    licensed = ["One long licence line that both texts share. First.", "One long licence line that both texts share. Second."]
    df = docs(spark, [*texts, *ended, "", None, "...", *licensed])
    labels = df.select(F.col("doc_id").alias("id"), (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = fit_toxicity(df, labels, min_z=0)
    n = len(texts) + len(ended) + 3 + len(licensed)
    assert model.rate == pytest.approx((n // 2 + 1) / (n + 2))
    assert set(model.index.ids.tolist()) == {*range(120), 123, 124}


def test_samples_keep_their_size_when_rows_are_many(spark):
    many = spark.range(40_000_000)
    known = many.selectExpr("concat('text ', id) AS text", "'en' AS lang")
    assert fit_languages(known, max_texts=30).languages == ["en"]
    spans = many.selectExpr("id", "0 AS start", "0 AS kind", "int(id % 2) AS strict", "array(double(id % 2)) AS features")
    assert _fit(spans, 0.95) is not None


def test_strict_personal_data():
    text = "é a.b+c@mail.example.com 300.1.1.1 10.0.0.1 4111 1111 1111 1111 +1 (555) 010-9999"
    assert [(KINDS[k], text[a:b]) for a, k, b in strict_spans(text)] == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999")]
    assert strict_spans("a" * 200_000 + "1" * 200_000) == []


def test_personal_data_learns_from_every_proposal(spark, monkeypatch):
    fitted = []

    class Trees(personal_data_module.GBTClassifier):
        def fit(self, rows):
            fitted.append(rows.agg(F.sum(self.getWeightCol())).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data_module, "GBTClassifier", Trees)
    spans = spark.range(40_000).selectExpr("id", "0 AS start", "0 AS kind", "int(id % 2) AS strict", "array(double(id % 2)) AS features")
    _, least = _fit(spans, 0.95)
    assert fitted == [spans.filter("pmod(xxhash64(start, id), 4) > 0").count()] and set(least) == {0}


def test_personal_data_without_candidates(spark):
    rows = personal_data(docs(spark, [None, "", "nothing here", "x@example.com"])).orderBy("id").collect()
    assert [len(r["strict"]) for r in rows] == [0, 0, 0, 1]


def test_urls(spark):
    pages = spark.createDataFrame([(1, "http://A.Example.org/es/1?q"), (2, None), (3, "nonsense"), (4, "https://good.net")] + [
        (i, f"http://{'good' if i % 2 else 'bad'}.net/{i}") for i in range(10, 90)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i % 2) for i in range(10, 80)], "id long, good int")
    found = {r["id"]: r for r in judge_urls(pages, outcomes, rules=[("allow", "org", "/"), ("block", "example.org", "/es/")]).collect()}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"], found[1]["verdict"]) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert (found[2]["host"], found[3]["path"]) == ("", "")
    assert found[4]["verdict"] == found[81]["verdict"] == "allow" and found[82]["verdict"] == "block"
    assert len(found) == pages.count()


def test_page_language(spark):
    known = spark.createDataFrame([("the cat and the dog were there", "en"), ("der hund und die katze sind dort", "de")] * 5, "text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.de/", "<html lang='en'><p>der hund und die katze"), (2, None, None),
                                   (3, "http://a.com/", "<p>the dog and the cat<script>der die und</script>")], "page_id long, url string, html string")
    found = {r["id"]: r["language"] for r in page_languages(pages, fit_languages(known)).collect()}
    assert (found[1], found[3], len(found)) == ("de", "en", 3)


def test_each_language_keeps_its_share_of_triples(spark):
    rows = [(f"alpha{i} beta{i} gamma{i}", "en") for i in range(300)] + [("żółw ślimak", "pl")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), max_grams=40)
    assert model.languages == ["en", "pl"]
    pages = spark.createDataFrame([(1, "http://a.b/", "<p>żółw"), (2, None, None)], "page_id long, url string, html string")
    assert page_languages(pages, model).filter("id = 1").first().language == "pl"
    unknown = page_languages(pages, fit_languages(spark.createDataFrame([], "text string, lang string")))
    assert [r.language for r in unknown.collect()] == [None, None] and unknown.columns == page_languages(pages, model).columns


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    assert simhash_groups(none).count() == cut_repeated_passages(none).count() == dedup_lines(none).count() == personal_data(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, vectors).count() == 0
    assert none.select(F.lit(1)).count() == 0
