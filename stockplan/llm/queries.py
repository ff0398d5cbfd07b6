"""The operators applied to whole stored tables: functions of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockplan.llm import (
    bpe,
    collocations,
    contamination,
    fingerprints,
    language_model,
    licenses,
    pii,
    quality,
    repeats,
    simhash,
    toxicity,
    url_filter,
)
from stockplan.llm.labels import remainder
from stockplan.llm.url_filter import ALLOW, BLOCK, Rule
from stockplan.sources.tables import read_table

# Hosts and path starts whose pages a crawl takes or leaves without asking the model.
CRAWL_RULES = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
               Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/")]


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over four-word runs differs in at most four bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=4, distance=4)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document, by phrase, notice or identifier tag."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent fingerprint of each document, compared with an edited text and its neighbour."""
    return fingerprints.follow_edits(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of each document, encoded and decoded with a published vocabulary.

    ``vocabulary`` is the tokenizer file; by default ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.round_trip(read_table(spark, data_dir, "documents"), bpe.load_definition(path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents is held out of training."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return toxicity.score_toxicity(docs, labels, held_out=remainder(5) == 0)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in each document."""
    return pii.scan_personal_data(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the benchmark items they contain."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return contamination.find_leaks(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a third of the documents is held out of training."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return quality.score_quality(docs, labels, held_out=remainder(3) == 1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document; a tenth of the documents is held out of training."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), held_out=remainder(10) == 0)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), least=200)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"), least=10, covered_percent=50, best=2000)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl, by the crawl's rules and by a model of how URLs are written."""
    return url_filter.judge_pages(read_table(spark, data_dir, "pages"), CRAWL_RULES)
