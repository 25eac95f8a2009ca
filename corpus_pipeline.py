"""A training corpus from raw documents: identify languages, check quality, drop copies and benchmark texts, mix sources."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danbi.llm.common import table, written
from danbi.llm.decontamination import find_overlaps
from danbi.llm.language_id import identify_languages, learn_languages
from danbi.llm.mixing import mix_sources
from danbi.llm.near_duplicates import near_duplicates
from danbi.llm.quality import judge_quality

# Names a row within a stage; document ids may be null or repeated.
ROW = "_row_key"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, the same however often it is read: its place in the table's files.

    A table that doesn't come from files is written first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn(ROW, place)
    except AnalysisException:
        return written(docs, "rows").withColumn(ROW, place)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows in ``rejected``, which are the fewer and so the cheaper ones to look up."""
    return docs.join(written(rejected.select(ROW), "rejected"), ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without letters and ambiguous ones go."""
    docs = numbered(docs)
    found = identify_languages(docs, learn_languages(docs, key=ROW), key=ROW)
    return without(docs, found.where((F.col("lang_pred") == "und") | F.col("ambiguous")))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are no outliers."""
    docs = numbered(docs)
    return without(docs, judge_quality(docs, key=ROW).where("NOT kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id, null last."""
    docs = numbered(docs)
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    classes = near_duplicates(docs.select(by_id.alias("place"), "text"), key="place")
    return without(docs, classes.where(f"place.{ROW} <> class_id.{ROW}").select(f"place.{ROW}"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    docs = numbered(docs)
    found = find_overlaps(docs, table(spark, sf_dir, "benchmark"), key=ROW)
    return without(docs, found.where(F.size("hits") > 0))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the final mix takes.

    Id and text choose together, so that texts under one id are chosen each by itself and a rerun takes the same ones.
    """
    chosen_by = F.struct("doc_id", F.xxhash64("text").alias("text"))
    mix = mix_sources(docs.select(chosen_by.alias("document"), "text", "source"), key="document")
    return mix.select("document.doc_id", *mix.columns[1:])


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", distinct_texts),
    ("decontamination", unseen_benchmarks),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in turn, each to what the one before it wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
