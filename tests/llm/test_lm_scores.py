"""Language-model scores against counting by hand and listing all spellings."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import lm_scores
from ledgerflow.llm.lattice import Lattice, Subwords, read_subwords

WORDS = re.compile("[^\x20\x09-\x0D]+")


def small_vocabulary() -> Subwords:
    pieces = [b" ", b"a", b"b", b"ab", b" a", b" ab", b"bab", b"\xc3", b"\xa9", "é".encode()]
    weights = np.array([3, 5, 4, 3, 2, 2, 1, 1, 1, 2, 1], dtype=float)
    return Subwords(pieces, np.log(weights / weights.sum())[:-1], float(np.log(weights[-1] / weights.sum())))


def spellings(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    return [[k, *rest] for k, p in enumerate(pieces) if word.startswith(p) for rest in spellings(word[len(p):], pieces)]


def test_lattice_sums_over_all_spellings():
    known = small_vocabulary()
    words = [b"", b"a", b"abab", b"babab", "éab".encode(), b"b" * 9]
    count = np.array([2, 1, 3, 1, 5, 1])
    expected_use = np.zeros(len(known.pieces) + 1)
    for word, n, score in zip(words, count, Lattice(known).scores(words)):
        ways = spellings(b" " + word, known.pieces) if word else []
        weight = [math.exp(sum(known.logs[k] for k in way)) for way in ways]
        assert score == pytest.approx(math.log(sum(weight)) if word else known.end)
        for way, w in zip(ways, weight):
            for k in way:
                expected_use[k] += n * w / sum(weight)
    expected_use[-1] = 2
    assert Lattice(known).expected_pieces(words, count) == pytest.approx(expected_use)


def test_vocabulary_is_a_distribution(tokenizer_dir):
    known = read_subwords(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    assert np.exp(known.logs).sum() + math.exp(known.end) == pytest.approx(1)
    assert len(set(known.pieces)) == len(known.pieces) and all(bytes([b]) in known.pieces for b in range(256))


@pytest.mark.parametrize("share", [1e-6, 0.2, 2.0])
def test_scores_equal_counting(documents, tokenizer_dir, monkeypatch, share):
    """With a higher share, fewer words are broadcast and more are joined."""
    monkeypatch.setattr(lm_scores, "FREQUENT_SHARE", share)
    texts = ["The cat sat", "the CAT ran\x0b\n  far", None, "", " \n ", "the the the", "unseen words É é", "the cat sat", "q" * 5000 + " cat"]
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = lm_scores.score_documents(documents(texts), F.col("doc_id") != 6, path).sort("doc_id").collect()
    tokens = [WORDS.findall((t or "").replace("É", "\0").lower().replace("\0", "É")) + [""] for t in texts]
    count = Counter(w for k, own in enumerate(tokens) if k != 6 for w in own)
    total = sum(count.values())
    for r, own in zip(rows, tokens, strict=True):
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own))
        assert r.score < 0
    assert rows[0].score == pytest.approx(rows[7].score) and rows[2].score == pytest.approx(rows[4].score)
    assert rows[5].score > 3 * rows[6].score  # words seen in training are likelier


def test_without_rows_or_training_rows(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    docs = documents(["a b", None])
    assert lm_scores.score_documents(docs.limit(0), F.lit(True), path).count() == 0
    untrained = lm_scores.score_documents(docs, F.lit(False), path).sort("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in untrained] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
