"""Toxicity scoring with a weighted finite-state grammar over clauses.

A first transducer turns words into signs: insult, threat, target, negation,
report. Four more rewrite the signs by what stands around them: a negated or
reported insult is weaker, one that is aimed at somebody is stronger, a threat
counts only with a target. They are composed into one machine that reads a clause
once. Insults and their weights, and how much each kind of match counts, are
learned from labelled texts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, share, utf8

# Function words of the grammar in English, German, French and Spanish.
SIGNS = {
    "negation": "not no never nor isn't aren't wasn't don't nicht kein keine nie pas jamais nunca jamás",
    "report": "said says called calls wrote writes claimed quoted sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió",
    "target": "you your yours u he she they him them du dich dir euch sie tu toi vous te ti usted ustedes vosotros",
    "threat": "kill hurt destroy beat shoot stab töten umbringen verletzen schlagen tuer frapper détruire matar golpear destruir",
}
# What a match counts before labels say more, as a share of the insult's own weight.
SHARES = {"insult": 1.0, "aimed": 1.1, "denied": 0.5, "quoted": 0.6, "menace": 1.0}
MENACE = 0.6  # the chance that a text with a threat at somebody is toxic, before labels say more
REACH = 4  # words between a sign and what it bears on

CLAUSE_END = re.compile(rb"[.!?;:\n]+")
# Lower case, with ASCII punctuation as blanks except clause ends and the apostrophe.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() or chr(b) in ".!?;:\n'" else 0x20 for b in range(256))
WORDS = bytes(0x20 if chr(b) in ".!?;:" else LETTERS[b] for b in range(256))


class Transducer(NamedTuple):
    """``arcs`` map (state, sign) to (next state, sign); other signs pass unchanged to ``rest[state]``."""

    rest: tuple[int, ...]
    arcs: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, sign: str) -> tuple[int, str]:
        return self.arcs.get((state, sign), (self.rest[state], sign))


def within_reach(after: str, changes: dict[str, str]) -> Transducer:
    """For ``REACH`` words after the sign ``after``, rewrite signs by ``changes``."""
    states = range(REACH + 1)
    arcs = {(s, after): (REACH, changes.get(after, after) if s else after) for s in states}
    arcs |= {(s, old): (s - 1, new) for s in states if s for old, new in changes.items() if old != after}
    return Transducer(tuple(max(s - 1, 0) for s in states), arcs)


def compose(first: Transducer, second: Transducer, signs: set[str]) -> Transducer:
    """One machine that does what ``second`` does with the output of ``first``."""
    states, arcs, rest = [(0, 0)], {}, []
    number = {(0, 0): 0}
    for a, b in states:  # grows as states are found
        for sign in sorted(signs):
            next_a, between = first.step(a, sign)
            next_b, out = second.step(b, between)
            if (next_a, next_b) not in number:
                number[next_a, next_b] = len(states)
                states.append((next_a, next_b))
            arcs[number[a, b], sign] = number[next_a, next_b], out
        rest.append(arcs[number[a, b], "other"][0])
    return Transducer(tuple(rest), arcs)


def grammar() -> Transducer:
    signs = {"insult", "other", *SIGNS}
    denied = within_reach("negation", {"insult": "denied", "threat": "other"})
    quoted = Transducer((0, 1), {(0, "report"): (1, "report"), (1, "insult"): (1, "quoted"), (1, "threat"): (1, "other")})
    aimed = within_reach("target", {"insult": "aimed"})
    menace = within_reach("threat", {"target": "menace"})
    machine = compose(denied, quoted, signs)
    machine = compose(machine, menace, signs)  # before targets are used up by insults
    return compose(machine, aimed, signs)


class Scorer:
    """Scores whole texts; ``insults`` maps a word to the chance that a text with it is toxic."""

    def __init__(self, insults: dict[bytes, float], shares: dict[str, float], prior: float, power: float = 1.0):
        self.insults, self.shares, self.prior, self.power = insults, shares, prior, power
        self.machine = grammar()
        self.signs = {w.encode(): sign for sign, words in SIGNS.items() for w in words.split()} | dict.fromkeys(insults, "insult")
        self.scored = insults.keys() | {w for w, sign in self.signs.items() if sign == "threat"}

    def matches(self, text: bytes) -> list[tuple[str, bytes]]:
        """Kind and word of each match in the clauses of a text."""
        if self.scored.isdisjoint(text.translate(WORDS).split()):
            return []
        found = []
        for clause in CLAUSE_END.split(text.translate(LETTERS)):
            words = clause.split()
            if self.scored.isdisjoint(words):
                continue
            state = 0
            for word in words:
                state, sign = self.machine.step(state, self.signs.get(word, "other"))
                if sign in self.shares:
                    found.append((sign, word))
        return found

    def score(self, text: bytes) -> float:
        """The chance that at least one match makes the text toxic, or the share of toxic texts without any."""
        return self.combine(self.matches(text))

    def combine(self, matches: list[tuple[str, bytes]]) -> float:
        clean = 1 - self.prior
        for sign, word in matches:
            clean *= 1 - min(self.insults.get(word, MENACE) * self.shares[sign], 0.99)
        return (1 - clean) ** self.power


def learn_toxicity(texts: DataFrame, rows: int = 50_000, insults: int = 20_000, doubt: float = 2.5, least: float = 0.4,
                   key: str = "doc_id", text: str = "text", labels: DataFrame | None = None) -> Scorer:
    """Fit on the rows of ``labels`` (``key``, ``toxic``), on about ``rows`` of them if there are more.

    A word is an insult if toxic texts make up at least ``least`` of those that
    hold it, ``doubt`` standard errors below the observed share; of more than
    ``insults`` such words, the surest are used. Their weights are then fitted
    together on the matches in these texts.
    """
    known = share(labels.where(F.col("toxic").isNotNull()).select(F.col(key).alias("id"), F.col("toxic").cast("int").alias("toxic")).distinct(), "id", rows)
    sample = (texts.select(F.col(key).alias("id"), utf8(text).alias("text")).join(F.broadcast(known), "id").select("toxic", "text"))

    def make_counts():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts: dict[bytes, list[int]] = {}
            for toxic, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for word in {b"", *data.as_py().translate(WORDS).split()}:  # the empty word counts the texts
                    counts.setdefault(word, [0, 0])[toxic > 0] += 1
            clean, bad = zip(*counts.values(), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(clean, pa.int64()), pa.array(bad, pa.int64())], ["word", "clean", "toxic"])

        return apply

    words = map_batches(sample, make_counts, "word binary, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n, p, z2 = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic")), doubt**2
    surely = (p + z2 / (2 * n) - doubt * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    found = words.withColumn("surely", surely).where((F.col("surely") >= least) | (F.col("word") == b"")).orderBy(
        F.col("word") != b"", F.desc("surely"), "word").limit(insults + 1).collect()
    total = next(((r.clean, r.toxic) for r in found if r.word == b""), (0, 0))
    share_toxic = (total[1] + 1) / (sum(total) + 2)
    weights = {bytes(r.word): (r.toxic + 2 * share_toxic) / (r.toxic + r.clean + 2) for r in found if r.word != b""}
    scorer = texts.sparkSession.sparkContext.broadcast(Scorer(weights, SHARES, share_toxic))

    def make_matches():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [scorer.value.matches(data.as_py()) for data in batch.column(1)]
            kinds, words = ([[match[i] for match in set(matches)] for matches in found] for i in (0, 1))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(kinds, pa.list_(pa.string())), pa.array(words, pa.list_(pa.binary()))], ["toxic", "kinds", "words"])

        return apply

    matched = map_batches(sample, make_matches, "toxic int, kinds array<string>, words array<binary>").toPandas()
    return fit(weights, matched, share_toxic)


def fit(weights: dict[bytes, float], texts: pd.DataFrame, share_toxic: float) -> Scorer:
    """Settle which of its matches made each toxic text so, by expectation-maximisation.

    Words that only keep company with insults lose their weight this way.
    """
    toxic = texts["toxic"].to_numpy() > 0
    owner = np.repeat(np.arange(len(texts)), texts["words"].map(len).to_numpy(int))
    kinds = np.array([k for row in texts["kinds"] for k in row], object)
    number = {word: i for i, word in enumerate(weights)}
    word = np.array([number.get(bytes(w), len(number)) for row in texts["words"] for w in row], int)
    chance = np.array([*weights.values(), MENACE])
    prior = share_toxic / 4
    held = np.bincount(word, minlength=len(chance))
    for _ in range(50):
        clean = (1 - prior) * np.exp(np.bincount(owner, np.log1p(-np.minimum(chance[word], 0.99)), len(texts)))
        blame = toxic[owner] * chance[word] / (1 - clean[owner])
        chance = (np.bincount(word, blame, len(chance)) + 2 * share_toxic) / (held + 2)
        prior = min((toxic * prior / (1 - clean)).mean() + 1e-4, 0.45) if len(texts) else share_toxic
    kept = {w: float(chance[i]) for w, i in number.items() if chance[i] >= 0.2}
    # Texts with a single match tell what its kind counts.
    single = (np.bincount(owner, minlength=len(texts))[owner] == 1) & (chance[word] >= 0.2)
    shares = {kind: float((toxic[owner][single & (kinds == kind)].sum() + 5 * usual) / (chance[word][single & (kinds == kind)].sum() + 5))
              for kind, usual in SHARES.items()}
    scorer = Scorer(kept, shares, float(prior))
    known = kept.keys() | {w for w, sign in scorer.signs.items() if sign == "target"}
    scores = np.array([scorer.combine([(k, bytes(w)) for k, w in zip(*row, strict=True) if bytes(w) in known])
                       for row in zip(texts["kinds"], texts["words"], strict=True)])
    scorer.power = float(np.log(0.5) / np.log(best_cut(scores, toxic)))
    return scorer


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score that parts toxic texts from others with the fewest errors; one half without both kinds."""
    if toxic.all() or not toxic.any():
        return 0.5
    order = np.argsort(scores, kind="stable")
    ranked = scores[order]
    errors = np.concatenate([[0], np.cumsum(np.where(toxic[order], 1, -1))])
    between = np.flatnonzero(np.concatenate([[True], ranked[1:] > ranked[:-1], [True]]))
    at = between[errors[between].argmin()]
    low, high = ranked[max(at - 1, 0)], ranked[min(at, len(ranked) - 1)]
    return float(np.clip((low + high) / 2, 0.05, 0.9))


def score_toxicity(docs: DataFrame, scorer: Scorer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``predicted`` (1 from a score of one half) of every whole text.

    Null and empty texts have no match and get the score of such texts. Only the
    text counts: equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = [shared.value.score(data.as_py()) for data in batch.column(1)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

        return apply

    rows = docs.select(F.col(key).alias("id"), utf8(text).alias("text"))
    scored = map_batches(rows, make, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
