"""Fingerprints and likeness against plain counts of sentences."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from danbi.llm.text_fingerprints import SENTENCE_END, compare_versions, differences, sentence_hashes

pick = random.Random(6)
SENTENCES = [f"Sentence {i}{pick.choice('.!?')}{pick.choice([' ', chr(10)])}" for i in range(3000)]


def version(text: list[str]) -> list[str]:
    """A few sentences changed, or most of them."""
    share = pick.choice([0.01, 0.1, 0.9])
    return [pick.choice(SENTENCES) if pick.random() < share else s for s in text]


def sentences(text: str) -> Counter:
    return Counter(s for s in SENTENCE_END.split((text or "").encode()) if s)


def test_likeness_is_the_share_of_common_sentences(spark):
    texts = [pick.choices(SENTENCES, k=pick.choice([1, 5, 40, 2000])) for _ in range(200)]
    rows = [(i, "".join(t), "".join(version(t))) for i, t in enumerate(texts)]
    rows += [(200, None, ""), (201, None, "New."), (202, "é" * 100_000, "é" * 100_000), (None, "A. A. A.", "A."), (203, "same.", "same."), (203, "same.", "same.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string").selectExpr("*", "'extra' AS fingerprint", "1 AS near_version", "2 AS text_0")
    found = compare_versions(docs, ["version"]).collect()
    assert len(found) == len(rows)
    wanted = {}
    for i, a, b in rows:
        a, b = sentences(a), sentences(b)
        wanted[i] = (a & b).total() / (a | b).total() if a or b else 1.0
        same = {r.fingerprint == r.fingerprint_version for r in found if r.doc_id == i}
        assert same == {a == b}
    assert all(np.isclose(r.near_version, wanted[r.doc_id]) for r in found)
    assert compare_versions(docs.limit(0), ["version"]).collect() == []


def test_differing_hashes_are_recovered():
    a = sentence_hashes([b"One. Two. Three.", b"", b"Same."])
    b = sentence_hashes([b"One. 2. Three. Four.", b"New.", b"Same."])
    keys, text, side = differences(a, b)
    assert sorted(zip(text.tolist(), side.tolist())) == [(0, -1), (0, -1), (0, 1), (1, -1)]
    gone = set(keys[side == 1].tolist())
    assert gone == set(a.keys.tolist()) - set(b.keys.tolist())
