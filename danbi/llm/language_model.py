"""Language-model scores: the likelihood of whole texts, word by word, over a subword lattice.

A word's probability mixes its share of the training words with its
likelihood under pieces of an existing subword vocabulary, summed over all ways
to segment it. The pieces' scores start from the vocabulary's own and are fitted
to the corpus, for each class of texts (such as their language) by itself; a
text's likelihood is the mean over the classes, so no class need be known for it.
Within a class the text is drawn from an urn filled by these probabilities, which
returns each word it gives twice: words that a text has used are likelier to
come again.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, utf8, written
from danbi.llm.lattice import Lattice, by_length

DISCOUNT = 0.6  # taken from the count of each word that was seen, for those that were not
# Words that every task holds in memory; texts' other words meet their counts in a join.
HELD_WORDS = 300_000
LN10 = float(np.log(10))


def vocabulary_pieces(model_file: str) -> dict[bytes, float]:
    """Pieces of a SentencePiece vocabulary in lower case, weighted by its scores.

    Scores that are log-probabilities are used as such; a vocabulary built by merges
    has ranks for scores, whose inverse approximates the pieces' frequency.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores = [model.get_score(i) for i in range(len(model))]
    by_rank = min(scores) < -1000
    pieces: dict[bytes, float] = {}
    for i, score in enumerate(scores):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", "").encode().lower()
            pieces[piece] = pieces.get(piece, 0.0) + (1 / (10 - score) if by_rank else float(np.exp(score)))
    return pieces


def text_classes(docs: DataFrame, column: str, most: int = 7) -> dict[str, int]:
    """Training rows of the ``most`` commonest values of a column, and under the empty text of all others."""
    rows = docs.groupBy(F.coalesce(F.col(column).cast("string"), F.lit("")).alias("kind")).count().orderBy(F.desc("count"), "kind")
    total, common = docs.count(), {r.kind: r["count"] for r in rows.limit(most).collect() if r.kind}
    return common | {"": total - sum(common.values())}


def count_words(docs: DataFrame, train: Column, kind: str, kinds: list[str], text: str) -> DataFrame:
    """Every distinct word of the texts with its counts ``c`` in the training texts of each class."""
    number = {k: i for i, k in enumerate(kinds)}

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = [Counter() for _ in kinds]
            for train, kind, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                words = data.as_py().lower().split()
                counts[number.get(kind, number[""])].update(words if train else dict.fromkeys(words, 0))
            return pa.RecordBatch.from_arrays(
                [pa.array([w for c in counts for w in c], pa.binary()), pa.array([i for i, c in enumerate(counts) for _ in c], pa.int32()),
                 pa.array([n for c in counts for n in c.values()], pa.int64())], ["word", "kind", "n"])

        return apply

    rows = docs.select(train.alias("train"), F.col(kind).cast("string").alias("kind"), utf8(text).alias("text"))
    counts = map_batches(rows, make, "word binary, kind int, n long").groupBy("word").agg(
        *(F.sum(F.when(F.col("kind") == i, F.col("n")).otherwise(0)).alias(f"c{i}") for i in range(len(kinds))))
    return counts.select("word", F.array(*(f"c{i}" for i in range(len(kinds)))).alias("c"))


def class_counts(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit_lattice(words: DataFrame, pieces: dict[bytes, float], kinds: int, rounds: int) -> Lattice:
    """Fit the pieces' probabilities to the distinct words of each class, by expectation-maximisation."""
    lattice = Lattice({piece: np.full(kinds, weight) for piece, weight in pieces.items()})
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(lattice)

        def make(shared=shared):
            def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
                member = (class_counts(batch.column(1)) > 0).astype(float)
                counts = sum(shared.value.expected(matrix, member[rows]) for rows, matrix in by_length(batch.column(0).to_pylist()))
                used = np.flatnonzero(counts.sum(axis=1) > 1e-9)
                return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used].tolist(), pa.list_(pa.float64()))], ["piece", "n"])

            return apply

        sums = [F.sum(F.col("n")[i]) for i in range(kinds)]
        found = map_batches(words, make, "piece int, n array<double>").groupBy("piece").agg(F.array(*sums).alias("n")).toPandas()
        if found.empty:
            break
        # A little of the other classes' and of even weight keeps every piece possible.
        counts = np.array(found["n"].tolist())
        counts = counts + 1e-3 * counts.sum(axis=1, keepdims=True) + 1e-6
        lattice = Lattice({lattice.pieces[i]: n for i, n in zip(found["piece"], counts, strict=True)})
    return lattice


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Γ(x) for x > 0, by Stirling's series six steps further up."""
    z = x + 6
    steps = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (z - 0.5) * np.log(z) - z + 0.918938533204673 + 1 / (12 * z) - 1 / (360 * z**3) - np.log(steps)


def score_texts(docs: DataFrame, train: Column, model_file: str, concentration: float = 1600.0, rounds: int = 2,
                key: str = "doc_id", text: str = "text", kind: str = "lang") -> DataFrame:
    """Score every whole text by a model learned from the rows where ``train`` holds.

    Returns ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (a
    plain word-frequency model) and ``score``, both log10 probabilities. Tokens
    are the words, in lower case for A-Z, and one end per text. Null and empty
    texts have the end alone. ``kind`` names the column with the training texts'
    classes; it is not used for the texts that are scored. ``concentration`` is the number of
    words the urn starts with: the larger, the less a text's own words count.
    Without training texts, the vocabulary's pieces alone decide.
    """
    sc = docs.sparkSession.sparkContext
    ends_of = text_classes(docs.where(train), kind)
    kinds, size = list(ends_of), range(len(ends_of))
    words = written(count_words(docs, train, kind, kinds, text), "lm-words")
    count = F.aggregate("c", F.lit(0).cast("long"), lambda a, b: a + b)
    known = words.where(count > 0)
    seen = known.agg(F.count("*").alias("all"), *(F.count_if(F.col("c")[i] > 0).alias(f"v{i}") for i in size),
                     *(F.coalesce(F.sum(F.col("c")[i]), F.lit(0)).alias(f"n{i}") for i in size)).first()
    ends = np.array([ends_of[k] for k in kinds])
    tokens = ends + [seen[f"n{i}"] for i in size]
    total, distinct = int(tokens.sum()), seen["all"] + int(ends.sum() > 0)
    escape = (DISCOUNT * np.array([seen[f"v{i}"] for i in size]) + 1) / (tokens + 1)
    prior = np.log((ends + 1e-3) / (ends + 1e-3).sum())
    lattice = sc.broadcast(fit_lattice(known, vocabulary_pieces(model_file), len(kinds), rounds))

    def make_chances():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            spelled = np.zeros((batch.num_rows, len(kinds)))
            for rows, matrix in by_length(batch.column(0).to_pylist()):
                np.add.at(spelled, rows, lattice.value.forward(matrix)[-1])
            counts = class_counts(batch.column(1))
            with np.errstate(divide="ignore"):
                ln_p = np.logaddexp(np.log(np.maximum(counts - DISCOUNT, 0) / (tokens + 1)), np.log(escape) + spelled)
            offsets = pa.array(np.arange(batch.num_rows + 1) * len(kinds), pa.int32())
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts.sum(axis=1)), pa.ListArray.from_arrays(offsets, pa.array(ln_p.ravel()))],
                                              ["word", "c", "ln_p"])

        return apply

    words = written(map_batches(words, make_chances, "word binary, c long, ln_p array<double>"), "lm-chances")
    sizes = words.groupBy("c").agg(F.count("*").alias("words")).orderBy(F.desc("c")).limit(HELD_WORDS).toPandas()
    held = sizes["c"][sizes["words"].cumsum() <= HELD_WORDS]
    least = int(held.min()) if len(held) else np.iinfo(np.int64).max
    frequent = sc.broadcast(words.where(F.col("c") >= least).toPandas())

    def base(count):
        return np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))

    def make_scores():
        table = frequent.value
        number = {bytes(w): i for i, w in enumerate(table["word"])}.get
        chance = concentration * np.exp(np.array(table["ln_p"].tolist()).reshape(len(table), len(kinds)))
        of_base, is_known = base(table["c"].to_numpy()), table["c"].to_numpy() > 0
        end, all_ends = np.log(concentration * (ends + 1e-3) / (tokens + 1)), int(ends.sum())

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, rare = [], []
            for data in batch.column(1):
                counts = Counter(data.as_py().lower().split())
                at = np.fromiter(map(number, counts, repeat(-1)), np.int64, len(counts))
                n = np.fromiter(counts.values(), np.int64, len(counts))
                here = at >= 0
                i, times = at[here], n[here]
                ln, more = np.log(chance[i]).sum(axis=0), times > 1
                again = chance[i[more]]
                ln += (log_gamma(again + times[more, None]) - log_gamma(again + 1)).sum(axis=0)
                size = int(n.sum()) + 1
                bowl = log_gamma(np.array([concentration + size, concentration], float))
                rows.append((size, int(times[is_known[i]].sum()) + (all_ends > 0), float((of_base[i] * times).sum() + base(all_ends)),
                             (ln + end - bowl[0] + bowl[1]).tolist()))
                rare.append([(w, c) for (w, c), held in zip(counts.items(), here.tolist(), strict=True) if not held])
            types = pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            words = pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int32())])))
            return pa.RecordBatch.from_arrays([batch.column(0), *columns, words], ["id", "n_tokens", "n_known", "base", "ln", "rare"])

        return apply

    rows = docs.select(F.col(key).alias("id"), utf8(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base double, ln array<double>, rare array<struct<word: binary, times: int>>"
    # Rows are numbered and written once, so that repeated ids stay apart.
    partly = written(map_batches(rows, make_scores, schema).withColumn("row", F.monotonically_increasing_id()), "lm-texts")

    def urn(i: int) -> Column:
        """The log-likelihood of drawing a word ``times`` times, under class ``i``."""
        first = concentration * F.exp(F.col("ln_p")[i])
        again = F.when(F.col("times") > 1, F.aggregate(F.sequence(F.lit(1), F.greatest(F.col("times") - 1, F.lit(1))), F.lit(0.0),
                                                       lambda total, used: total + F.log(first + used))).otherwise(0.0)
        return np.log(concentration) + F.col("ln_p")[i] + again

    rest = (partly.select("row", F.inline("rare")).join(words.where(F.col("c") < least), "word")
            .groupBy("row").agg(F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("known"),
                                F.sum(F.col("times") * F.log10((F.col("c") + 0.1) / (total + 0.1 * (distinct + 1)))).alias("more_base"),
                                *(F.sum(urn(i)).alias(f"more_{i}") for i in size)))
    nothing = F.lit(0.0)
    by_kind = [F.col("ln")[i] + F.coalesce(f"more_{i}", nothing) + float(prior[i]) for i in size]
    scored = partly.drop("rare").join(rest, "row", "left").withColumn("by_kind", F.array(*by_kind)).withColumn("best", F.array_max("by_kind"))
    mean = F.col("best") + F.log(F.aggregate("by_kind", nothing, lambda a, b: a + F.exp(b - F.col("best"))))
    return scored.select(
        F.col("id").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", nothing)).alias("base_score"), (mean / LN10).alias("score"))
