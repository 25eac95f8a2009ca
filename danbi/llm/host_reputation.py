"""URL filtering by host rules and empirical-Bayes host reputation.

Labelled pages give each host a count of bad ones. Few labels say little, so
each host's rate is shrunk towards its registered domain's, that towards its
suffix's, and that towards the overall rate. How strongly is read off the
data: the more alike the members of a level are, the stronger. A host's rate then has a
beta distribution, and the host is blocked if even its lower bound is above the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, written

# Suffixes of more than one label under which names are registered: the commonest, unless a list is given.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.uk", "com.au", "com.br", "com.cn", "gov.uk", "or.jp", "or.kr", "org.uk")
LEVELS = ("suffix", "domain", "host")


def url_host(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path to verdict) that fits; null if none does."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(slash + start)
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def suffix_and_domain(host: str, suffixes: Sequence[str]) -> tuple[Column, Column]:
    def last(labels: int) -> Column:
        return F.substring_index(F.col(host), ".", -labels)

    long = last(2).isin(*suffixes)
    return F.when(long, last(2)).otherwise(last(1)), F.when(long, last(3)).otherwise(last(2))


def beta_quantiles(a: np.ndarray, b: np.ndarray, shares: Sequence[float]) -> np.ndarray:
    """Values that beta-distributed rates stay below with the chances ``shares``; a column for each.

    The density of a rate's log-odds is summed over a grid around its peak.
    """
    odds = np.log(a / b)[:, None] + np.linspace(-10, 10, 2001) * np.sqrt(1 / a + 1 / b)[:, None]
    density = -a[:, None] * np.logaddexp(0, -odds) - b[:, None] * np.logaddexp(0, odds)
    below = np.cumsum(np.exp(density - density.max(axis=1, keepdims=True)), axis=1)
    at = np.stack([(below < share * below[:, -1:]).sum(axis=1) for share in shares], axis=1)
    return 1 / (1 + np.exp(-np.take_along_axis(odds, at, axis=1)))


def with_bounds(rates: DataFrame, certainty: float) -> DataFrame:
    """``host``, ``bad_rate`` and its bounds from ``host``, ``bad`` and ``good``, the parameters of its distribution."""
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            bad, good = (batch.column(i).to_numpy() for i in (1, 2))
            parts = [beta_quantiles(bad[at:at + 1000], good[at:at + 1000], (1 - certainty, certainty)) for at in range(0, len(bad), 1000)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(bad / (bad + good)), *map(pa.array, np.concatenate(parts).T.copy())],
                                              ["host", "bad_rate", "lower", "upper"])

        return apply

    return map_batches(rates, make, "host string, bad_rate double, lower double, upper double")


def host_reputation(outcomes: DataFrame, certainty: float = 0.95, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``host``, ``bad_rate`` and its ``lower`` and ``upper`` bound for every host of ``outcomes``.

    The rate lies above the lower bound, and below the upper one, with that ``certainty`` each.

    ``outcomes`` has a ``host`` and a boolean ``bad`` per page, null where the page
    has no label. A host without labels gets its domain's rate. With no label at
    all the rate is one half, with bounds to match.
    """
    suffix, domain = suffix_and_domain("host", suffixes)
    hosts = written(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("k"))
                    .withColumns({"suffix": suffix, "domain": domain}), "host-outcomes")
    overall = hosts.agg(((F.coalesce(F.sum("k"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("prior"))
    parents, above = overall, []
    for level in LEVELS:
        names = LEVELS[:LEVELS.index(level) + 1]
        groups = hosts.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = groups.join(parents, above) if above else groups.join(F.broadcast(parents))
        # Spread beyond chance, as the correlation of outcomes within a group; it sets the prior's strength.
        excess = F.col("n") * F.pow(F.col("k") / F.col("n") - F.col("prior"), 2) / (F.col("prior") * (1 - F.col("prior"))) - 1
        spread = groups.where("n > 1").agg(F.least(F.greatest(
            F.try_divide(F.sum(excess), F.sum(F.col("n") - 1)), F.lit(0.001)), F.lit(0.5)).alias("spread"))
        weight = 1 / F.coalesce("spread", F.lit(0.5)) - 1
        bad, good = F.col("k") + F.col("prior") * weight, F.col("n") - F.col("k") + (1 - F.col("prior")) * weight
        rated = written(groups.join(F.broadcast(spread)).select(*names, bad.alias("bad"), good.alias("good")), f"{level}-rates")
        parents, above = rated.select(*names, (F.col("bad") / (F.col("bad") + F.col("good"))).alias("prior")), list(names)
    return with_bounds(rated.select("host", "bad", "good"), certainty)


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], most_bad: float = 0.5,
                key: str = "page_id", url: str = "url", suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate`` of every page.

    The longest rule that fits a page decides; without one, the page is blocked
    if its host's bad rate lies above ``most_bad`` with 95% certainty.
    ``outcomes`` has ``key`` and a boolean ``bad`` for labelled pages. A null url,
    or one without ``://``, has an empty host and path, which is judged as a
    host of its own. Repeated rows are judged alike, and an empty table gives no rows. ``suffixes`` are
    those of several labels under which names are registered, such as ``co.uk``.
    """
    parsed = pages.select(F.col(key).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    labels = outcomes.groupBy(F.col(key).alias("id")).agg(F.max("bad").alias("bad"))
    reputation = host_reputation(parsed.join(labels, "id", "left"), suffixes=suffixes)
    judged = parsed.withColumn("rule", longest_rule("host", "path", rules)).join(reputation, "host", "left")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    own = F.when(F.col("lower") > most_bad, "block").otherwise("allow")
    return judged.select(F.col("id").alias(key), "host", "path", "rule", F.coalesce(by_rule, own).alias("verdict"), "bad_rate")
