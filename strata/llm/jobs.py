"""Corpus jobs over a folder of Parquet tables. Each takes ``(spark, root)`` and returns one row per item of its table."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    bpe,
    chat,
    embedding_dedup,
    packing,
    personal_data,
    quality_rules,
    sharding,
    similarity_join,
    substring_dedup,
    token_files,
    warc,
    whitening,
)
from strata.operators.iterate import materialize
from strata.session import scratch_path

#: Ids that end a document in token files and in packed sequences, the id that fills those sequences up, and their length.
FILE_END_ID, PACKED_END_ID, PADDING_ID, SEQUENCE_TOKENS = 2, 1, 0, 2048
SHARDS = 16
#: Labelled documents that the quality rules are learned from, at most.
LABELLED_DOCUMENTS = 20_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: number of ids, digests of the ids and of the decoded text."""
    done = bpe.round_trips(table(spark, root, "documents"), tokenizer_path())
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole corpus as token files, read them back, and return each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_path(), FILE_END_ID)
    return token_files.id_checksums(token_files.read_token_files(spark, path))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole corpus into sequences, store them, and return where each piece of each document lies in them."""
    path = scratch_path(spark, "sequences")
    pack_documents(table(spark, root, "documents")).write.option("compression", "zstd").parquet(path)
    return packing.placements(spark.read.parquet(path))


def pack_documents(documents: DataFrame) -> DataFrame:
    """The training sequences of all documents: ids with padding, and which pieces they are made of."""
    pieces = packing.document_pieces(documents, tokenizer_path(), PACKED_END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, documents.count(), PADDING_ID)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, repeated payloads once, and return what each archived record says."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archives(spark, path).drop("url", "payload")


def rendered_log(events: DataFrame) -> DataFrame:
    """Rebuild and render the conversations of an event log, store them, and return digests of the stored examples."""
    return chat.example_digests(materialize(chat.render(chat.fold_events(events))))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal every document to one of sixteen shards by its id."""
    return sharding.shard_documents(table(spark, root, "documents"), SHARDS)


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link every two embeddings of one label whose cosine is at least 0.98, and keep one of each component."""
    return embedding_dedup.near_duplicate_vectors(table(spark, root, "embeddings"), threshold=0.98)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Fit sixteen components to all embeddings and project every embedding on them."""
    return whitening.whitened_components(table(spark, root, "embeddings"), n_components=16)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, and how much of each known form."""
    found = personal_data.personal_data(table(spark, root, "documents"))
    counts = [personal_data.count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("spans")), 256).alias("base_sha256"),
                        personal_data.listed(F.concat("spans", "found")).alias("spans"))


def learned_rules(documents: DataFrame, labels: DataFrame) -> list[quality_rules.Rule]:
    return quality_rules.learn_rules(quality_rules.labelled_sample(documents, labels, LABELLED_DOCUMENTS))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the learned quality rules keep it."""
    documents = table(spark, root, "documents")
    verdict = quality_rules.judged(documents, learned_rules(documents, table(spark, root, "labels")))
    return documents.select("doc_id", verdict.alias("v")).select("doc_id", "v.statistics.*", "v.base_failed", "v.kept").drop("n_lines")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Link documents that share 85 % of their four-word sequences, and name each one's component."""
    return similarity_join.similar_documents(table(spark, root, "documents"), n=4, percent=85)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove every passage of 50 words that an earlier document has; return word counts and a digest of what is left."""
    kept = substring_dedup.deduplicated(table(spark, root, "documents").select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
