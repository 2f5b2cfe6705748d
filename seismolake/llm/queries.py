"""Each corpus operator applied to a whole table of documents, with its results as plain columns.

Every function takes a session and a folder of Parquet tables. Texts, token ids and spans are
given as digests here, so that results stay small and can be compared; the operators themselves
return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm import (
    bpe,
    fingerprints,
    language_id,
    mixing,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    token_alignment,
)
from seismolake.llm import token_counts as counting
from seismolake.session import new_job_dir
from seismolake.sources.tables import read_table


def word_tokenizer() -> str:
    """Path of the word BPE file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, from a fresh cache, and whether it exceeds 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return counting.count_tokens(docs, word_tokenizer(), new_job_dir(spark, "token-cache"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those of known shape, and all spans."""
    found = secret_scan.with_secret_spans(read_table(spark, folder, "documents"), "secrets")
    spans = F.col("secrets")
    kinds = secret_scan.KINDS

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == kinds.index(kind))).cast("long")

    shaped = F.filter(spans, lambda s: s["kind"] < kinds.index("random"))
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in kinds],
        F.sha2(secret_scan.span_list(shaped), 256).alias("base_sha256"),
        secret_scan.span_list(spans).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch of every document beside that of a half-replaced text, with estimated resemblances."""
    return fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the decoded text."""
    model = bpe.read_model(word_tokenizer())
    coded = bpe.encode_documents(read_table(spark, folder, "documents"), model, decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.label_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal row counts that all hold the mixture of sources."""
    return sharding.interleave_shards(read_table(spark, folder, "documents"), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of the sources by weight takes of every document."""
    return mixing.mix_sizes(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    forest = quality_rules.fit_forest(docs, read_table(spark, folder, "labels"))
    judged = quality_rules.judge_quality(docs, forest, ["doc_id"])
    return judged.select("kept_columns.doc_id", *quality_rules.STATISTICS, "base_failed", "kept")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed as repeats of earlier ones, and a digest of the rest."""
    docs = read_table(spark, folder, "documents")
    return substring_dedup.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every text under two tokenizers: tokens, groups that end together, and how usual their links are."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = read_table(spark, folder, "documents")
    aligned = token_alignment.align_texts(docs, token_alignment.TokenizerPair(*paths))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
