"""Exact and near copies against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import exact_dedup, near_duplicates
from ledgerflow.llm.components import connected_components
from tests.llm.conftest import WORDS


def test_exact_copies_over_several_batches_and_clashing_digests(spark, documents, tmp_path):
    texts = ["aa", "bb", "aa", None, "", "ccc", "aa", "ddd", "x" * 50_000, "x" * 50_000]
    documents(texts).repartition(4).write.parquet(str(tmp_path / "docs"))
    expected = {}
    for k, text in enumerate(texts):
        same = [i for i, t in enumerate(texts) if (t or "") == (text or "")]
        expected[k] = (max(same), len(same), k == max(same))
    by_length = lambda text: F.unhex(F.lpad(F.hex(F.length(text)), 8, "0"))  # different texts of one length clash
    for digest in (exact_dedup.text_digest, by_length):
        found = exact_dedup.deduplicate_files(spark, str(tmp_path / "docs"), digest, files_per_batch=1)
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == expected
    assert exact_dedup.deduplicate(documents(texts).limit(0)).count() == 0


def test_one_row_of_a_repeated_document_stays(spark, documents):
    docs = documents(["aa", "bb", "aa", None])
    twice = docs.unionByName(docs)
    assert sorted((r.doc_id, r.kept) for r in exact_dedup.deduplicate(twice).collect()) == [
        (0, False), (0, False), (1, True), (1, True), (2, True), (2, True), (3, True), (3, True)]
    for given in (docs, twice):
        assert sorted(r.doc_id for r in corpus_pipeline.drop_exact_copies(spark, given, "").collect()) == [1, 2, 3]


def _brute_force(texts, n, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k: k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()})
    label = list(range(len(texts)))
    linked = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
                if a != b:
                    linked[i].add(frozenset(b))
                    linked[j].add(frozenset(a))
    return {k: (len(s), label[k], len(linked[k])) for k, s in enumerate(sets)}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(documents, monkeypatch, n, percent):
    monkeypatch.setattr(near_duplicates, "SMALL_GROUP", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "COUNTED", 5)
    rng = random.Random(n)
    texts = [None, "", " \n", "one", "One", "one two", "same words here now", "SAME words  here\nnow"]
    for size in (12, 60, 200, 900):
        base = [rng.choice(WORDS) for _ in range(size)]
        for edits in [0, 0, *range(1, 14)]:
            copy = list(base)
            for _ in range(edits * size // 200 + (edits > 7)):
                copy[rng.randrange(size)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    found = near_duplicates.near_duplicates(documents(texts), near_duplicates.Similarity(n, percent))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found.collect()} == _brute_force(texts, n, percent)


@pytest.mark.parametrize("percent, pairs", [(90, 200_000), (80, 20_000)])
def test_short_similar_sets_share_as_many_keys_as_asked(percent, pairs):
    rng = np.random.default_rng(percent)
    small = rng.integers(4, 26, pairs)
    size = np.stack([small, small * 100 // percent], axis=1).ravel()  # the larger set holds the smaller one
    elements = rng.integers(0, 1 << 64, (pairs, size.max()), dtype=np.uint64)
    row = np.repeat(np.arange(2 * pairs), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    owner, keys, needed = near_duplicates._sketch_keys(row, elements[row // 2, place], size, near_duplicates.Similarity(percent=percent))
    order = np.lexsort((owner, keys, owner // 2))
    owner, keys = owner[order], keys[order]
    met = (owner[1:] == owner[:-1] + 1) & (owner[1:] % 2 == 1) & (keys[1:] == keys[:-1])
    shared = np.bincount(owner[1:][met] // 2, minlength=pairs)
    differ = (size[::2] < size[1::2])
    assert differ.any() and (shared >= needed.reshape(-1, 2).max(axis=1))[differ].all()


def test_keys_of_equal_texts_are_counted_before_they_meet(spark):
    keys = spark.createDataFrame([(1, 10)] * 50 + [(1, 11), (2, 10), (2, 10), (3, 12)], "key long, node long")
    found = near_duplicates._in_groups(keys)
    assert sorted(map(tuple, found.collect())) == [(1, 10, 51), (1, 11, 51)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan[plan.index("Window"):]


def test_components_of_a_long_path_and_no_links(spark):
    path = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
