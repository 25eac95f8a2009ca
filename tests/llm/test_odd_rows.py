"""Every corpus operator on nulls, empty and repeated rows, an empty table, and columns with the names it uses inside."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from danbi.llm.decontamination import find_overlaps
from danbi.llm.host_reputation import filter_urls
from danbi.llm.language_id import identify_languages, learn_languages
from danbi.llm.language_model import score_texts
from danbi.llm.mixing import mix_sources
from danbi.llm.near_duplicates import near_duplicates
from danbi.llm.quality import judge_quality
from danbi.llm.token_counts import count_tokens
from danbi.llm.toxicity import learn_toxicity, score_toxicity

LONG = "the quick brown fox jumps over one lazy dog again " * 2000
TEXTS = [(1, "one two three four five six seven eight nine ten eleven", "en", "a"), (1, "one two three four five six seven eight nine ten eleven", "en", "a"),
         (2, "one two three four five six seven eight nine ten eleven", "en", None), (3, None, None, "b"), (4, "", "en", "b"), (5, " \n\t ", None, None),
         (6, LONG, "de", "a"), (7, "12 ½ ²34", "en", "a"), (8, None, "de", None)]


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    rows = spark.createDataFrame(TEXTS if request.param == "odd" else [], "doc_id long, text string, lang string, source string")
    clashing = "id key row word c n size hashed node bucket comp a b class_id digest keys cell x toxic kind target taken hits items".split()
    return rows.withColumns({name: F.lit("extra") for name in clashing})


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(result) -> dict:
    rows = {}
    for row in result.collect():
        rows.setdefault(row.doc_id, []).append(row)
    return rows


def check_ids(docs, rows: dict) -> bool:
    """Every row has its result; tells whether there are any."""
    assert {i: len(found) for i, found in rows.items()} == {r.doc_id: r["count"] for r in docs.groupBy("doc_id").count().collect()}
    return bool(rows)


def test_toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    rows = by_id(score_toxicity(docs, learn_toxicity(docs, labels=labels)))
    if check_ids(docs, rows):
        assert all(0 <= r.score <= 1 for found in rows.values() for r in found)
        assert rows[3][0].score == rows[4][0].score


def test_near_duplicates(docs):
    rows = by_id(near_duplicates(docs))
    if check_ids(docs, rows):
        assert {i: found[0].class_id for i, found in rows.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8}
        assert rows[1][0].class_size == 3


def test_language_model(docs):
    rows = by_id(score_texts(docs, F.col("doc_id") != 2, vocabulary("piece_bpe_32k.model")))
    if check_ids(docs, rows):
        assert rows[3][0].n_tokens == rows[4][0].n_tokens == 1
        assert rows[1][0].score == rows[2][0].score < 0


def test_mixing(docs):
    rows = by_id(mix_sources(docs))
    if check_ids(docs, rows):
        assert rows[3][0].taken == rows[4][0].taken == 0
        assert all(r.taken <= 3 * r["size"] for found in rows.values() for r in found)
        assert rows[1][0] == rows[1][1]


def test_token_counts(docs):
    rows = by_id(count_tokens(docs, vocabulary("byte_bpe_50k.json")))
    if check_ids(docs, rows):
        assert rows[3][0].n_tokens == rows[4][0].n_tokens == 0
        assert rows[6][0].over_limit


def test_decontamination(docs):
    benchmark = docs.where("doc_id IN (2, 3, 4)").select(F.col("doc_id").alias("item_id"), "text")
    rows = by_id(find_overlaps(docs, benchmark))
    if check_ids(docs, rows):
        assert rows[1][0]["hits"] == [[0, 11]] and rows[1][0]["items"] == ["2"]
        assert not any(rows[i][0]["hits"] for i in (3, 4, 5, 6, 7))


def test_quality(docs):
    rows = by_id(judge_quality(docs))
    if check_ids(docs, rows):
        assert {i for i, found in rows.items() if found[0].kept} == {1, 2}
        assert rows[6][0].n_repeat_words == rows[6][0].n_words == 20000


def test_language_id(docs):
    rows = by_id(identify_languages(docs, learn_languages(docs)))
    if check_ids(docs, rows):
        assert {i for i, found in rows.items() if found[0].lang_pred == "und"} == {3, 4, 5, 7, 8}
        assert rows[6][0].lang_pred == "de" and rows[1][0].lang_pred == "en"


@pytest.mark.parametrize("empty", [False, True])
def test_url_filter(spark, empty):
    pages = [(1, "http://A.Example.net/en/x?q"), (2, None), (3, "no scheme"), (4, "http://example.com"), (4, "http://example.com")] + [(i, "http://bad.org/") for i in range(10, 40)]
    table = spark.createDataFrame([] if empty else pages, "page_id long, url string").withColumns({c: F.lit(1) for c in ("id", "host", "n", "k")})
    outcomes = table.where("page_id >= 10").select("page_id", F.lit(True).alias("bad"))
    found = {r.page_id: r for r in filter_urls(table, outcomes, {"net/": "block", "example.net/en/": "allow"}).collect()}
    if empty:
        assert not found
    else:
        assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
        assert (found[2].host, found[3].path) == ("", "") and found[10].verdict == "block"
