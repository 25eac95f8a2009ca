"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One linear classifier over hashed byte
n-grams predicts each bit; a text gets the language whose codeword has the
smallest loss against all predictions. A text between two codewords is ambiguous.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, share, utf8

SLOTS = 1 << 16
UNDETERMINED = "und"
STEP = 1 << 19


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 per language: every way to split up to five of them, else 31 random splits."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=languages - 1)][1:]).T
    random, best, apart = np.random.default_rng(seed), np.empty(0), -1
    for _ in range(200):
        code = random.choice((-1, 1), (languages, 31))
        near = (code @ code.T - 32 * np.eye(languages)).max()
        if apart < 0 or near < apart:
            best, apart = code, near
    return best


def slots(text: bytes) -> np.ndarray:
    """The hash slots of the byte trigrams of a text, in lower case for ASCII letters."""
    data = np.frombuffer(b" " + text.lower() + b"  ", np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)


class Model:
    """Weights per slot and bit, with the codewords of the languages."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        likely = (counts + 0.01 * counts.sum(axis=1, keepdims=True) / SLOTS + 1e-9)
        likely /= likely.sum(axis=1, keepdims=True)
        bits = []
        for bit in self.code.T:
            yes, no = likely[bit > 0], likely[bit < 0]
            bits.append(np.log(yes.mean(axis=0)) - np.log(no.mean(axis=0)) if len(yes) and len(no) else np.ones(SLOTS))
        self.weights = np.array(bits, np.float32).T.copy()

    def judge(self, text: bytes) -> tuple[str, float]:
        """The language and how clear it is: the share of the best codeword's likelihood."""
        margin, count = np.zeros(self.weights.shape[1]), 0
        for at in range(0, max(len(text), 1), STEP):  # some bytes at a time, to bound memory
            found = slots(text[at:at + STEP])
            margin += self.weights.take(found, axis=0).sum(axis=0)
            count += len(found)
        margin = np.clip(margin / np.sqrt(count), -30, 30)  # a long text's n-grams are not independent
        loss = np.logaddexp(0, -self.code * margin) @ (np.abs(margin) + 1e-6) / (np.abs(margin).sum() + 1e-6 * len(margin))
        near = np.exp(loss.min() - loss)
        return self.languages[int(loss.argmin())], float(1 / near.sum())


def learn_languages(docs: DataFrame, rows: int = 20_000, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Model:
    """Fit on the texts of ``docs`` that have a language, on about ``rows`` of them if there are more."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sample = share(labelled, "id", rows).select("lang", utf8("text").alias("text"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts: dict[str, np.ndarray] = {}
            for lang, text in zip(*batch.columns, strict=True):
                total = counts.setdefault(lang.as_py(), np.zeros(SLOTS))
                found = np.bincount(slots(text.as_py()), minlength=SLOTS)
                total += found / found.sum()  # each text counts alike, however long
            used = [(lang, np.flatnonzero(total), total) for lang, total in counts.items()]
            return pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, at, _ in used for _ in at], pa.string()), pa.array(np.concatenate([at for _, at, _ in used]), pa.int32()),
                 pa.array(np.concatenate([total[at] for _, at, total in used]), pa.float64())], ["lang", "slot", "count"])

        return apply

    found = map_batches(sample, make, "lang string, slot int, count double").groupBy("lang", "slot").agg(F.sum("count").alias("count")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), SLOTS))
    counts[found["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int), found["slot"]] = found["count"]
    return Model(languages, counts)


def identify_languages(docs: DataFrame, model: Model, ambiguous: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every whole text.

    Texts that are null or have no letter are ``und`` with score 0, as is everything
    if the model has seen no language. ``ambiguous`` marks scores below that limit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        judge = shared.value.judge if shared.value.languages else None

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            judged = [judge(data) if judge and any(map(str.isalpha, data.decode())) else (UNDETERMINED, 0.0)
                      for data in (value.as_py() for value in batch.column(1))]
            langs, scores = zip(*judged, strict=True)
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

        return apply

    rows = docs.select(F.col(key).alias("id"), utf8(text).alias("text"))
    judged = map_batches(rows, make, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return judged.select(F.col("id").alias(key), "lang_pred", "score", (F.col("score") < ambiguous).alias("ambiguous"))
