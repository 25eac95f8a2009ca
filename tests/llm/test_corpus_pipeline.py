"""The corpus stages decide row by row, also where document ids are null or repeated."""

from __future__ import annotations

import random

from corpus_pipeline import distinct_texts, good_quality, known_language, mixed_sources, unseen_benchmarks

SCHEMA = "doc_id long, text string, lang string, source string"
pick = random.Random(4)
A, B, C, D = (" ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(4))


def left(stage, spark, rows, folder="") -> list[tuple]:
    docs = spark.createDataFrame([(i, text, "en", "a") for i, text in rows], SCHEMA)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_only_copies_go_and_not_other_texts_of_their_id(spark):
    rows = [(2, A), (1, A), (1, A), (1, B), (None, B), (None, C), (None, C), (None, D), (None, None), (None, None)]
    assert left(distinct_texts, spark, rows) == sorted([(1, A), (1, B), (None, C), (None, D), (None, None), (None, None)], key=str)


def test_a_rejected_text_takes_no_other_of_its_id_along(spark, tmp_path):
    rows = [(1, A), (1, "12 34"), (None, B), (None, "56 78"), (None, None)]
    good = sorted([(1, A), (None, B)], key=str)
    assert left(good_quality, spark, rows) == good
    assert left(known_language, spark, rows) == good
    spark.createDataFrame([(1, C)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert left(unseen_benchmarks, spark, [(1, A), (1, C), (None, B), (None, C)], str(tmp_path)) == good


def test_texts_without_ids_are_mixed_one_by_one(spark):
    rows = [(None, f"{i} " + "w " * 9, "en", "abc"[i % 3]) for i in range(120)]
    mix = mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert mix.columns == ["doc_id", "size", "source_size", "target", "taken"]
    taken = mix.groupBy("target").sum("taken").collect()
    assert sorted(tuple(r) for r in taken) == [(150, 150), (300, 300), (750, 750)]


def test_texts_that_share_little_but_a_common_passage_all_stay(spark):
    words = [f"w{i}" for i in range(5000)]
    passage = " ".join(pick.choices(words, k=88))  # in a fifth of the texts, and over 0.8 of their shingles
    rows = [(i, f"{passage} {' '.join(pick.choices(words, k=10))}" if i % 5 == 0 else " ".join(pick.choices(words, k=98))) for i in range(200)]
    assert left(distinct_texts, spark, rows) == sorted(rows, key=str)
