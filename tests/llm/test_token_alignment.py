"""Token alignment against the tokenizers' own libraries. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm.token_alignment import ByteTokens, PieceTokens, align_tokens, score_links

DOCS = "doc_id long, text string, id string, links string"  # the last two clash with the operator's own names


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    odd = ["é", "☃", "\n", "\t", " ", "  ", "a", "Straße", "don't", "12", "…", "<|endoftext|>", " ", "漢字", "🙂"]
    return [None, "", " ", "x", "one two  three", "a▁b", "<s> </s>", "unbelievably " * 300, " " * 3000 + "x", "y" * 5000,
            *["".join(rng.choice(odd) for _ in range(60)) for _ in range(40)], "one two  three"]


def test_alignment_matches_the_libraries(spark, files, texts):
    whole, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    whole.encode_special_tokens = True
    names = []
    for path, kind in zip(files, (ByteTokens, PieceTokens)):
        with open(path, "rb") as f:
            names.append(kind(f.read()).bytes)
    expected, linked = [], []
    for text in texts:
        data = (" " + (text or "")).encode()
        ids = [whole.encode(data.decode(), add_special_tokens=False).ids, pieces.encode(text or "")]
        if not text or any(b"".join(n[i] for i in x) != data for n, x in zip(names, ids)):
            ids = [[], []]
        ends = []
        for n, x in zip(names, ids):
            at, end = {}, 0
            for k, i in enumerate(x):
                end += len(n[i])
                at[end] = k + 1
            ends.append(at)
        groups, links, a, b = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            a2, b2 = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, ids[0][a:a2])) + "|" + ",".join(map(str, ids[1][b:b2])))
            links.append((ids[0][a2 - 1], ids[1][b2 - 1]))
            a, b = a2, b2
        expected.append((len(ids[0]), len(ids[1]), ";".join(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
        linked.append(links)
    counts, most = Counter(x for links in linked for x in links), Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)

    aligned = align_tokens(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS), *files, keep_groups=True)
    for bound in (10**6, 0):  # with and without a broadcast
        found = {r.id: r for r in score_links(aligned, max_broadcast_pairs=bound).collect()}
        assert [(r.n_a, r.n_b, r.groups, r.groups_sha256) for _, r in sorted(found.items())] == expected
        assert [(r.n_links, r.n_best, r.count_sum) for _, r in sorted(found.items())] == [
            (len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x)) for x in linked]


def test_repeated_ids_and_no_rows(spark, files):
    twice = spark.createDataFrame([(1, "a b", "", ""), (1, "a b", "", ""), (None, "a", "", "")], DOCS)
    assert sorted(r.count_sum for r in score_links(align_tokens(twice, *files)).collect()) == [3, 5, 5]
    assert score_links(align_tokens(twice.limit(0), *files)).count() == 0
