"""Ready-to-run text jobs over a data folder with ``documents``, ``labels``, ``pages`` and ``benchmark``.

Each takes a session and the folder, works through whole tables and returns the result as a DataFrame.
Vocabulary files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import (
    collocations, decontamination, language, near_duplicates, packing, personal_data, quality_model, quality_rules, secret_scan, sharding,
    spelling_variants, url_trust, warc,
)
from casework.llm.common import fold
from casework.session import run_folder
from casework.sources.tables import read_table

#: Sites that are wanted or unwanted whatever links to them.
URL_RULES = [
    url_trust.UrlRule(url_trust.ALLOW, "com"),
    url_trust.UrlRule(url_trust.BLOCK, "example.com", "/en/"),
    url_trust.UrlRule(url_trust.ALLOW, "www.example.com", "/en/"),
    url_trust.UrlRule(url_trust.BLOCK, "net", "/es/"),
    url_trust.UrlRule(url_trust.BLOCK, "net", "/fr/"),
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.scan_secrets(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values."""
    return decontamination.find_leaks(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, by four-word shingles."""
    return near_duplicates.group_near_duplicates(spark, read_table(spark, root, "documents"), width=4)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score of every document, from a classifier that never saw the held-out third."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality_model.fit(documents, labels, usable=quality_model.training_rows())
    scored = quality_model.score_quality(spark, documents, model)
    return scored.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards."""
    return sharding.assign_shards(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, plain or disguised."""
    return personal_data.scan_personal_data(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report every capture."""
    path = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.capture_summary(warc.assemble_captures(warc.read_records(spark, path)))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences, with a checksum of each piece."""
    pieces = packing.pack(spark, read_table(spark, root, "documents"), vocabulary(packing.VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from models that never saw the held-out quarter."""
    documents = read_table(spark, root, "documents")
    model = language.fit(spark, documents, language.read_pieces(vocabulary(language.VOCABULARY)), usable=language.training_rows())
    found = language.identify(spark, documents, model)
    return found.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with thresholds for each language and source."""
    return quality_rules.judge_quality(spark, read_table(spark, root, "documents"))


def collocations_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that hold together best in each language."""
    return collocations.mine_collocations(spark, read_table(spark, root, "documents"))


def grouped_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every longer word with the common word that it is a variant of."""
    return spelling_variants.group_variants(spark, read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to use, by their address and the links between hosts."""
    return url_trust.judge_urls(spark, read_table(spark, root, "pages"), URL_RULES)
