"""Token counts of a byte-level BPE vocabulary, merged in numpy arrays.

Distinct pre-tokens of a batch lie end to end in one array. Each round finds the
lowest-rank pair of every sequence and merges all of its occurrences, in all
sequences at once, until no sequence has a pair of the vocabulary left. What
remains of a sequence are its tokens.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, utf8

# The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No pre-token holds white space after other characters, so a text can be cut there.
PIECE = re.compile(r"\s*\S+|\s+")
# Python's \s has these separators, the vocabulary's pattern has not.
SEPARATORS = re.compile("[\x1c-\x1f]")
REMEMBERED = 1_000_000
NO_PAIR = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts the tokens of texts; remembers up to a million distinct pieces."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        ids = data["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.width = max(ids.values()) + 1
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.of_byte[byte] = ids[letter]
        keys = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        special = [t["content"] for t in data.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, tokens: list[bytes]) -> np.ndarray:
        """The number of symbols that survive in each non-empty pre-token."""
        counts = np.zeros(len(tokens), np.int64)
        owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        symbols = self.of_byte[np.frombuffer(b"".join(tokens), np.uint8)]
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            rank = np.full(len(symbols), NO_PAIR, np.int32)
            inside = np.flatnonzero(owner[:-1] == owner[1:])
            rank[inside] = self.rank(symbols[inside], symbols[inside + 1])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_PAIR
            counts[owner[starts[done]]] = lengths[done]
            hit = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != NO_PAIR))
            # In a run such as "aaa" the pairs overlap; every second one merges, from the left.
            first = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            offset = np.arange(len(hit)) - np.repeat(first, np.diff(first, append=len(hit)))
            hit = hit[offset % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.repeat(~done, lengths)
            keep[hit + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def learn(self, pieces: list[str]) -> None:
        """Remember the token count of each piece."""
        split = [PRE_TOKEN.findall(p) for p in pieces]
        distinct = list(dict.fromkeys(chain.from_iterable(split)))
        count = dict(zip(distinct, self.merge([t.encode() for t in distinct]).tolist(), strict=True))
        self.known.update(zip(pieces, (sum(map(count.__getitem__, s)) for s in split), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token's text counts as that one token."""
        parts, special = [], []
        for text in texts:
            spans = self.special.split(text) if self.special else [text]
            special.append(len(spans) - 1)
            parts.append([p for s in spans for p in ([s] if SEPARATORS.search(s) else PIECE.findall(s)) if p])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*parts) - self.known.keys()
        if new:
            self.learn(list(new))
        get = self.known.__getitem__
        return [n + sum(map(get, p)) for n, p in zip(special, parts, strict=True)]


@lru_cache(maxsize=1)
def counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every whole text.

    ``vocabulary_file`` is a byte-level BPE vocabulary in the ``tokenizers``
    format; its few megabytes are read here and broadcast. A null text counts as
    empty and has no tokens. Equal rows give equal rows; an empty table gives none.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        count = counter(vocabulary.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, counts, at = batch.column(1), [], 0
            while at < len(texts):  # some texts at a time, to bound memory
                counts += count.count([t.decode() for t in texts.slice(at, 512).to_pylist()])
                at += 512
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["key", "n_tokens"])

        return apply

    rows = docs.select(F.struct(F.col(key).alias("id"), F.octet_length(utf8(text)).cast("long").alias("n_bytes")).alias("key"),
                       utf8(text).alias("text"))
    counted = map_batches(rows, make, f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long")
    return counted.select(F.col("key.id").alias(key), "key.n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
