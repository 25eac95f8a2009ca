"""The corpus jobs over whole tables against plain versions, or held-out accuracy where a model decides."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import time
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from danbi.llm import decontamination, jobs
from danbi.llm.decontamination import find_overlaps
from danbi.llm.host_reputation import beta_quantiles, filter_urls
from danbi.llm.language_model import score_texts

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").collect()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def accuracy(rows, right) -> float:
    held = [right(r) for r in rows if r.held_out]
    assert held and len(held) < len(rows)
    return sum(held) / len(held)


def test_toxicity_of_held_out_documents(spark, sf001):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = [r for r in jobs.toxicity_scores(spark, sf001).collect() if r.doc_id in toxic]
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in found)
    assert accuracy(found, lambda r: r.predicted == toxic[r.doc_id]) > 0.95


def test_languages_of_held_out_documents(spark, sf001, docs):
    langs = {r.doc_id: r.lang for r in docs if r.lang}
    found = [r for r in jobs.document_languages(spark, sf001).collect() if r.doc_id in langs]
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    assert accuracy([r for r in found if r.lang_pred != "und"], lambda r: r.lang_pred == langs[r.doc_id]) > 0.97


def test_word_frequencies_of_the_language_model(spark, sf001, docs):
    texts = {r.doc_id: SPACE.findall(lower(r.text)) + [None] for r in docs}
    counts = Counter(w for i, words in texts.items() if crc32(str(i).encode()) % 10 for w in words)
    total, distinct = counts.total(), len(counts)
    found = jobs.language_model_scores(spark, sf001).collect()
    assert len(found) == len(texts)
    for r in found:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words), rel_tol=1e-9)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_a_word_without_end_takes_seconds(spark):
    word = base64.b64encode(np.random.default_rng(1).bytes(750_000)).decode()
    rows = spark.createDataFrame([(1, "plain words", "en"), (2, word, "en")], "doc_id long, text string, lang string")
    start = time.monotonic()
    found = score_texts(rows, F.lit(True), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert time.monotonic() - start < 60 and all(math.isfinite(r.score) for r in found)


def test_targets_of_the_mix(spark, sf001, docs):
    sizes = {r.doc_id: len(SPACE.findall(r.text or "")) for r in docs}
    by_source = defaultdict(int)
    for r in docs:
        by_source[r.source] += sizes[r.doc_id]
    sources = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    targets, left, free = {}, float(sum(by_source.values())), set(sources)
    while True:
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if shares[s] > 3 * by_source[s]}
        if not full:
            break
        targets |= {s: 3.0 * by_source[s] for s in full}
        left, free = left - sum(targets[s] for s in full), free - full
    targets |= shares
    source, taken = {r.doc_id: r.source for r in docs}, defaultdict(int)
    longest = max(sizes.values())
    for r in jobs.source_mix(spark, sf001).collect():
        of = source[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], by_source[of]) and math.isclose(r.target, targets[of])
        assert r.taken <= 3 * r.size
        taken[of] += r.taken
    assert all(abs(taken[s] - targets[s]) <= longest for s in sources)


def test_benchmark_windows(spark, sf001, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        words = word.findall(lower(r.text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(str(r.item_id))
    texts, sizes = {r.doc_id: word.findall(lower(r.text)) for r in docs}, {len(w) for w in windows}
    found = jobs.benchmark_overlaps(spark, sf001).collect()
    assert any(r.contaminated for r in found) and len(found) == len(docs)
    for r in found:
        words, hit, items = texts[r.doc_id], set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[window]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_a_benchmark_in_several_sets_gives_the_same_overlaps(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    # Repeated rows, texts without an id and a text that joins items of different sets.
    joined = benchmark.agg(F.lit(None).cast("long").alias("doc_id"), F.array_join(F.collect_list("text"), " ").alias("text"))
    docs = docs.union(docs.where("doc_id % 7 = 0")).union(docs.where("doc_id % 5 = 0").withColumn("doc_id", F.lit(None).cast("long"))).union(joined)
    whole = find_overlaps(docs, benchmark).collect()
    monkeypatch.setattr(decontamination, "SET_WORDS", sum(len((r.text or "").split()) for r in benchmark.collect()) // 3)
    parts = find_overlaps(docs, benchmark).collect()
    assert sum(len(r.hits) > 0 for r in whole) > 1
    assert sorted(parts, key=repr) == sorted(whole, key=repr)


def test_revisits_in_archives(spark, sf001, tmp_path):
    pages = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    pages += [(10**6 + i, None, html) for i, (_, _, html) in enumerate(pages[:50])] + [(10**7, None, None), (10**7 + 1, "http://a/", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {i: (html or "").encode() for i, _, html in pages}
    last = {}
    for i in sorted(payloads):
        last[payloads[i]] = i
    found = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(r.page_id for r in found) == sorted(payloads)
    for r in found:
        data = payloads[r.page_id]
        original = last[data]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))


def test_url_rules(spark, sf001):
    for r in jobs.page_verdicts(spark, sf001).collect():
        fits = [rule for rule in jobs.URL_RULES if f".{r.host}".endswith("." + rule.partition("/")[0]) and r.path.startswith("/" + rule.partition("/")[2])]
        assert r.rule == max(fits, key=len, default=None)
        assert r.verdict == (jobs.URL_RULES[r.rule] if r.rule else r.verdict)


def test_bounds_of_beta_distributions():
    a, b = np.array([0.5, 3.0, 40.0, 900.0]), np.array([2.0, 1.0, 10.0, 100.0])
    drawn = np.random.default_rng(2).beta(a, b, (400_000, 4))
    assert np.allclose(beta_quantiles(a, b, (0.05, 0.95)), np.quantile(drawn, (0.05, 0.95), axis=0).T, atol=0.005)


def test_hosts_with_bad_pages_are_blocked_and_few_labels_are_not_enough(spark):
    hosts = ["bad.example.co.uk"] * 40 + [f"h{i % 20}.org" for i in range(400)] + ["once.net"]
    pages = [(i, f"http://{host}/") for i, host in enumerate(hosts)]
    outcomes = spark.createDataFrame([(i, i == 440 or (i % 10 > 0 if i < 40 else i // 20 % 3 == 0)) for i, _ in pages], "page_id long, bad boolean")
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string"), outcomes, {}, suffixes=["co.uk"]).collect()
    assert {r.host for r in found if r.verdict == "block"} == {"bad.example.co.uk"}
