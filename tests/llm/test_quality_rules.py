"""Text statistics against a plain version, and outliers in groups of every size."""

from __future__ import annotations

import random
import re

from danbi.llm.quality import judge_quality

SCHEMA = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_version(spark):
    pick = random.Random(3)
    pieces = ["a", "bb", "é", "#", "|", "\n", " ", "\t", "\x0b", "　", "word", "a b c d e f ", "line\n"]
    rows = [(i, "".join(pick.choices(pieces, k=pick.randint(0, 80))), pick.choice(["en", None]), pick.choice("ab")) for i in range(300)] + [(300, None, None, None)]
    found = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    texts = {i: text for i, text, *_ in rows}
    for r in found:
        wanted = plain_statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted
        assert r.base_failed == (wanted[0] < 10 or 100 * wanted[4] > 20 * wanted[0])
        assert not (r.kept and r.base_failed)


def test_junk_goes_from_large_and_small_groups_and_prose_stays(spark):
    pick = random.Random(8)

    def prose() -> str:
        return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(60)) + "."

    junk = " ".join("#|%&" * 5 + str(i) for i in range(60))
    rows = [(i, prose(), "en", source) for i, source in enumerate(["large"] * 600 + ["small"] * 12 + ["single"])]
    rows += [(1000 + i, junk, "en", source) for i, source in enumerate(["large"] * 60 + ["small"] * 3 + ["junk only"])]
    found = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found if r.kept} == {i for i, *_ in rows if i < 1000}


def test_a_handful_of_texts_is_kept(spark):
    texts = ["one two three four five six seven eight nine ten eleven", "The quick brown fox jumps over the lazy dog near the old river bank, twice!"]
    found = judge_quality(spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert all(r.kept for r in found)
