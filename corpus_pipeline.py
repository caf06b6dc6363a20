"""Prepare raw documents for language-model training, stage by stage.

Documents without an identifiable language go, then all but one of each group of
near-duplicates, then those that hold benchmark questions. Personal data in the rest
is masked, and the texts are packed into training sequences. Each stage is written
as Parquet and read again as the next one's input, so a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.llm import decontamination, language, near_duplicates, packing, personal_data
from casework.llm.common import saved
from casework.llm.jobs import vocabulary
from casework.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    model = language.fit(spark, docs, language.read_pieces(vocabulary(language.VOCABULARY)))
    return language.drop_unidentified(spark, docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return decontamination.drop_leaks(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by placeholders."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the line of all tokens into training sequences; one row per piece with its token ids."""
    return packing.pack(spark, docs, vocabulary(packing.VOCABULARY))


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_leaks", remove_benchmark_leaks),
    ("mask_personal_data", mask_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder: the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name)
    return docs
