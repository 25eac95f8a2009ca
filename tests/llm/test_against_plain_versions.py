"""Corpus operators against the tokenizer library, brute force and damaged archives."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from danbi.llm.lattice import END, Lattice, by_length
from danbi.llm.mixing import mix_sources
from danbi.llm.near_duplicates import near_duplicates, shingle_weights
from danbi.llm.token_counts import TokenCounter
from danbi.llm.toxicity import SHARES, Scorer
from danbi.llm.warc import digest, page_record, read_archives, salvage, write_archives


def test_token_counts_are_the_library_s():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(3)
    letters = ["the", "aaa", " ", "  ", "\n", "\t", "'s", "é", "　", "\x1c", "½", "7", ".", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 30))) for _ in range(3000)]
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as vocabulary:
        counts = TokenCounter(vocabulary.read()).count(texts)
    assert counts == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_lattice_sums_all_segmentations():
    lattice = Lattice({b"a": np.array([3.0]), b"b": np.array([2.0]), b"ab": np.array([4.0]), b"aba": np.array([1.0]), END: np.array([2.0])})
    chance = dict(zip(lattice.pieces, np.exp(lattice.log[:, 0]), strict=True))

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(p * total(word[len(piece):]) for piece, p in chance.items() if word.startswith(piece))

    words = [b"ababa", b"b", b"zab"]
    for rows, matrix in by_length(words):
        for i, likelihood in zip(rows, lattice.forward(matrix)[-1][:, 0], strict=True):
            assert np.isclose(np.exp(likelihood), total(words[i] + END))


def test_negated_and_reported_insults_count_less():
    scorer = Scorer({b"fool": 0.8}, SHARES, 0.01)  # made-up weight
    plain, aimed, denied, quoted = map(scorer.score, (b"what a fool", b"you fool", b"not a fool", b"someone said fool"))
    assert denied < quoted < plain < aimed
    assert scorer.score(b"kill time") < 0.05 < scorer.score(b"I will kill you")


def test_near_copies_are_found_and_others_left(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    original = pick.choices(words, k=300)
    copies = [original[:i * 5] + ["changed"] + original[i * 5 + 1:] for i in range(40)]
    others = [pick.choices(words, k=100) for _ in range(40)]
    rows = [(i, " ".join(text)) for i, text in enumerate(copies + others)]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 0 if i < 40 else i for i in range(80)}


def test_common_shingles_do_not_depend_on_batch_sizes(spark):
    rows = [(i, f"{'a b c d e' if i * 7 % 10 < 3 else 'x'} {i}".encode()) for i in range(300)]
    texts = spark.createDataFrame(rows, "id long, text binary")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    try:
        spark.conf.set(setting, 3)
        weights = shingle_weights(texts)
    finally:
        spark.conf.set(setting, usual)
    common = weights.codes[weights.codes > 1]
    assert len(common) == 1
    assert np.isclose(weights.idf[common[0]], 1 + np.log(301 / 91))


def test_every_further_text_takes_weight_from_a_shingle(spark):
    held = [1, 2, 5, 20, 60, 112]
    rows = [(i, f"s{k}".encode()) for k, times in enumerate(held) for i in range(times)]
    weights = shingle_weights(spark.createDataFrame(rows, "id long, text binary"))
    found = [weights.idf[1], *np.sort(weights.idf[weights.codes[weights.codes > 1]])[::-1]]
    assert np.allclose(found, [1 + np.log(201 / (1 + n)) for n in held])


def test_a_form_filled_in_with_other_words_is_no_copy(spark):
    form = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{form} a{i} b{i} c{i}") for i in range(200)] + [(200, f"{form} a7 b7 c7 ")]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i for i in range(200)} | {200: 7}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[min(i % 10, 2)]) for i in range(3000)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    sources = found.groupby("source_size").agg({"target": "max", "taken": "sum", "size": "sum"})
    assert abs(sources["target"].sum() - found["size"].sum()) < 1e-6
    assert ((sources["taken"] - sources["target"]).abs() <= 7).all()
    assert (sources["target"] <= 3 * sources["size"] + 1e-6).all()


def test_mix_of_texts_of_one_length_meets_its_targets_exactly(spark):
    rows = [(i, "w " * 10, "abc"[i % 3]) for i in range(120)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(5, 2, 1), most=3.0).toPandas()
    taken = found.assign(source=found["doc_id"] % 3).groupby("source").agg({"target": "max", "taken": "sum"})
    assert taken["target"].tolist() == taken["taken"].tolist() == [750, 300, 150]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/\n", None), (4, "http://c/", "é" * 50_000)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc")
    found = {r.record_id: r for r in read_archives(spark, f"{tmp_path}/warc").collect()}
    assert all(r.error is None for r in found.values()) and len(found) == 4
    assert found["<urn:page:4>"].payload == ("é" * 50_000).encode()
    assert (found["<urn:page:1>"].record_type, found["<urn:page:1>"].refers_to, found["<urn:page:1>"].payload_bytes) == ("revisit", "<urn:page:2>", 4)


def test_reading_goes_on_after_damage():
    records = [page_record(str(i), "http://a/", bytes([65 + i]) * 500, None, "2000-01-01T00:00:00Z") for i in range(5)]
    # Deliberately corrupted: one byte inside the second record, and the last one cut short.
    damaged = bytearray(b"".join(records)[:-9])
    damaged[len(records[0]) + len(records[1]) // 2] ^= 0xFF
    found = list(salvage(bytes(damaged)))
    assert [r.headers.get("warc-record-id") for r in found] == ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>", None]
    gap = found[1]
    assert (gap.start, gap.end) == (len(records[0]), len(records[0]) + len(records[1])) and gap.error


def test_a_damaged_record_costs_no_other_of_its_member():
    pick = random.Random(2)
    records = [gzip.decompress(page_record(str(i), "http://a/", pick.randbytes(5000), None, "2000-01-01T00:00:00Z")) for i in range(6)]

    def ids(data: bytes) -> list:
        return [r.headers.get("warc-record-id", "gap")[-2:-1] for r in salvage(data)]

    # Deliberately corrupted: a payload before packing, the end of a member, and a packed byte.
    wrong = records[2][:-100] + b"?" + records[2][-99:]
    assert ids(gzip.compress(b"".join([*records[:2], wrong, *records[3:]]))) == ["0", "1", "a", "3", "4", "5"]
    packed = gzip.compress(b"".join(records))
    cut = list(salvage(packed[:len(packed) * 3 // 4]))
    assert [r.error is None for r in cut] == [True] * 4 + [False]
    assert ids(packed[:len(packed) * 3 // 4] + page_record("7", None, b"", None, "")) == ["0", "1", "2", "3", "a", "7"]
    flipped = bytearray(packed)
    flipped[len(packed) * 3 // 4] ^= 0xFF
    found = list(salvage(bytes(flipped)))
    assert {"<urn:page:0>", "<urn:page:1>", "<urn:page:2>", "<urn:page:3>"} <= {r.headers.get("warc-record-id") for r in found}
    assert all(r.error for r in found)  # any header may be wrong


def test_payload_digests_of_any_algorithm():
    payload = b"text"
    record = gzip.decompress(page_record("1", None, payload, None, ""))
    own = f"sha1:{digest(payload)}".encode()
    for said, holds in (("sha256:" + hashlib.sha256(payload).hexdigest(), True), ("sha256:" + "0" * 64, False), ("blake9:abc", True), ("sha1:" + "A" * 32, False)):
        assert [r.error is None for r in salvage(record.replace(own, said.encode()))] == [holds]


def test_links_between_texts_unlike_the_text_they_come_from(spark):
    pick = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    original = pick.choices(words, k=200)
    texts = [original]
    for family in range(60):
        changed = list(original)
        for at in range(6, 190, 30):  # six places: under 0.8 from the original and from other families
            changed[at] = f"family{family}x{at}"
        texts += [changed, changed + [f"end{family}"]]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    plain = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                plain = [min(plain[a], plain[b]) if c in (plain[a], plain[b]) else c for c in plain]
    assert [found[i] for i in range(len(texts))] == plain
