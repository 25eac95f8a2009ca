"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, tables)``, reads ``<tables>/<name>.parquet`` whole and
returns one row per document or page. Vocabulary files come from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danbi.llm.common import fold, table
from danbi.llm.decontamination import overlap_report
from danbi.llm.host_reputation import filter_urls
from danbi.llm.language_id import identify_languages, learn_languages
from danbi.llm.language_model import score_texts
from danbi.llm.mixing import mix_sources
from danbi.llm.near_duplicates import near_duplicates
from danbi.llm.quality import judge_quality
from danbi.llm.token_counts import count_tokens
from danbi.llm.toxicity import learn_toxicity, score_toxicity
from danbi.llm.vector_codes import compress_vectors
from danbi.llm.warc import read_archives, write_archives
from danbi.session import run_folder

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = table(spark, tables, "documents"), fold("doc_id", 5) == 0
    scorer = learn_toxicity(docs, labels=table(spark, tables, "labels").where(~held_out))
    return score_toxicity(docs, scorer).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates(table(spark, tables, "documents"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihood of every document under a model of nine tenths of them."""
    held_out = fold("doc_id", 10) == 0
    scores = score_texts(table(spark, tables, "documents"), ~held_out, vocabulary("piece_bpe_32k.model"))
    return scores.withColumn("held_out", held_out)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    return mix_sources(table(spark, tables, "documents"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"))


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeat ten words or more of a benchmark item."""
    return overlap_report(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return judge_quality(table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """What the archives of all pages hold, read back after writing them."""
    path = run_folder(spark, "archives")
    write_archives(table(spark, tables, "pages"), path)

    def page(column: str):
        return F.regexp_extract(column, "^<urn:page:(.*)>$", 1).try_cast("long")

    records = read_archives(spark, path, payloads=False)
    records = records.where(F.assert_true(F.col("error").isNull(), "an archive written just now is damaged").isNull())
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's url. A page is bad if the document that its path names is labelled as poor or toxic."""
    pages, labels = table(spark, tables, "pages"), table(spark, tables, "labels")
    shown = pages.select("page_id", F.regexp_extract("url", "://[^/?#]*/[a-z]+/([0-9]+)", 1).try_cast("long").alias("doc_id"))
    outcomes = shown.join(labels, "doc_id").select("page_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return filter_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs, held_out = table(spark, tables, "documents"), fold("doc_id", 3) == 1
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code of every embedding and what it loses by it."""
    return compress_vectors(table(spark, tables, "embeddings"))
