"""Prepares a document table for training: filters, deduplicates, decontaminates, tokenises.

Each stage takes the session, the documents that the stage before it kept, and the folder of
input tables. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobcost.llm import bpe, decontamination, quality_model, quality_rules, simhash
from jobcost.llm.storage import stored
from jobcost.sources.tables import read_table


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops texts that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_low_grades(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops texts that are probably toxic or poor, as learned from the labelled documents."""
    rated = quality_model.graded_documents(read_table(spark, tables, "documents"),
                                           read_table(spark, tables, "labels"))
    return quality_model.keep_best(docs, quality_model.fit_documents(rated))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one text of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops texts that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the remaining texts, with digests that show the round trip."""
    return bpe.token_digests(docs, bpe.read_vocabulary())


STAGES = [
    ("quality rules", drop_rule_breakers),
    ("quality classifier", drop_low_grades),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents, writing what each one keeps."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
