"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before it
kept and ``root`` is the folder of all tables. All but the last return documents;
the last returns the sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs, quality_rules, similarity_join, substring_dedup
from strata.operators.iterate import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop what the base rule or the learned quality rules reject."""
    rules = jobs.learned_rules(docs, jobs.table(spark, root, "labels"))
    return docs.where(quality_rules.judged(docs, rules).kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word sequences.

    Wordless texts stay. Rows with the same id stay or go together.
    """
    groups = similarity_join.similar_documents(docs, n=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has, and count the characters anew."""
    kept = substring_dedup.deduplicated(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents of ``root`` and return the training sequences.

    What each stage keeps is stored in the shared checkpoint folder.
    """
    docs = jobs.table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
