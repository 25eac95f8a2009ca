"""Mixing sources to target weights with thresholds on a hash of the document id.

Every document is taken a whole number of times: its source's whole multiple,
and once more if its hash lies under the source's threshold. The threshold is
found digit by digit: sum the sizes by source and hash digit, see in which
digit's bucket the budget runs out, and sum only that bucket by the next digit.
Nothing is sorted, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from danbi.llm.common import written

DIGIT_BITS = 10
DIGITS = 6


def word_count(text: str) -> Column:
    """Words of a text: runs of anything but ASCII white space."""
    words = F.trim(F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\x0c\r", "     "))
    return F.when(words == "", 0).otherwise(F.size(F.split(words, " +"))).cast("long")


def digit(hashed: str, number: int) -> Column:
    """The ``number``-th digit, from the most significant, of a 60-bit hash."""
    return F.shiftrightunsigned(F.col(hashed), DIGIT_BITS * (DIGITS - 1 - number)).bitwiseAND((1 << DIGIT_BITS) - 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target size of each source of ``sizes`` (source, source_size), one row per source.

    Sources weigh ``weights`` in turn, by code point with null last, and share
    the total. None gets over ``most`` times its own size; the excess goes to the
    others by weight. So a source gets the smaller of ``most`` times its size and
    a common level times its weight. The sources at their limit are the first by
    size for weight; the level is right from the first source that it fits on.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.select("*", weight.alias("weight")).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    levels = limited.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    common = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("limit", F.coalesce(common * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``size`` counts words and ``taken`` the words that the mix takes, repeats
    included: ``taken / size`` is how often the document goes into the mix. A null
    source is a source of its own. Null and empty texts have size 0 and take no
    part. Rows with equal ids go in or stay out together. An empty table gives
    an empty result.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - DIGIT_BITS * DIGITS)
    sized = written(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"),
                                hashed.alias("hashed")), "mixing")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    bounds = written(targets.withColumn("copies", copies).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("threshold")), "mixing")

    same_source = F.col("d.source").eqNullSafe(F.col("b.source"))
    for number in range(DIGITS):
        rest = DIGIT_BITS * (DIGITS - number)  # bits under those that the threshold fixes so far
        inside = F.shiftrightunsigned("d.hashed", rest) == F.shiftrightunsigned("b.threshold", rest) if number else F.lit(True)
        sums = (sized.alias("d").join(bounds.alias("b"), same_source & inside & (F.col("b.budget") > 0))
                .groupBy("b.source", "b.budget", digit("hashed", number).alias("digit"))
                .agg(F.sum("size").alias("words"), F.count("*").alias("docs")))
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        over = (sums.withColumn("up_to", up_to).where(F.col("up_to") > F.col("budget")).groupBy("source")
                .agg(F.min(F.struct("digit", (F.col("up_to") - F.col("words")).alias("under"), "docs")).alias("at")))
        bounds = written(bounds.alias("b").join(over.alias("o"), F.col("b.source").eqNullSafe(F.col("o.source")), "left").select(
            "b.source", "source_size", "target", "copies",
            (F.col("budget") - F.coalesce("at.under", F.lit(0))).alias("budget"),
            (F.col("threshold") + F.coalesce(F.shiftleft(F.col("at.digit").cast("long"), rest - DIGIT_BITS), F.lit(0))).alias("threshold"),
            F.coalesce("at.docs", F.lit(0)).alias("docs")), "mixing")
        if not bounds.where("docs > 1").head(1):
            break
    # The last bucket holds one document; it goes in if that brings the source nearer to its target.
    same_bucket = F.shiftrightunsigned("d.hashed", rest - DIGIT_BITS) == F.shiftrightunsigned("b.threshold", rest - DIGIT_BITS)
    # What lies under the threshold goes in even if it used up the whole budget.
    once_more = (F.col("hashed") < F.col("threshold")) | ((F.col("budget") > 0) & (
        (same_bucket & (F.col("docs") > 0) & (F.col("size") <= 2 * F.col("budget"))) | (F.col("docs") == 0)))
    return sized.alias("d").join(bounds.alias("b"), same_source).select(
        F.col("id").alias(key), "size", "source_size", "target",
        (F.col("size") * (F.col("copies") + F.when(once_more, 1).otherwise(0))).alias("taken"))
