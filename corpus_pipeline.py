"""From raw documents to token ids: quality rules, near-duplicates, secrets, source mixture, encoding.

Each stage takes the session, the documents that the stage before left, and the folder of tables.
All but the last return the columns of the table ``documents``. ``run`` applies them in turn and
keeps each stage's result in the cluster's shared folder, so a lost executor never costs more than
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm import bpe, mixing, quality_rules, secret_scan, simhash
from seismolake.llm.queries import word_tokenizer
from seismolake.llm.storage import staged
from seismolake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    forest = quality_rules.fit_forest(docs, read_table(spark, sf_dir, "labels"))
    judged = quality_rules.judge_quality(docs, forest, docs.columns)
    return judged.where("kept").select("kept_columns.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id.

    Rows equal in id and text become one. Different texts under one id are judged each for itself, and those
    that share the smallest id of a group all stay. A document without an id can't be named as a
    duplicate and stays.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    marked = docs.select(row, "doc_id", F.xxhash64("text").alias("_content"))
    groups = simhash.near_duplicate_groups(
        docs.select("doc_id", "text", F.xxhash64("text").alias("_content")), also=["_content"]
    )
    key = ["doc_id", "_content"]
    repeats = groups.where("doc_id <> component_id").select(*key)
    return marked.join(repeats, key, "left_anti").dropDuplicates(key).select("_row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources hold their target shares."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mixture: ``doc_id``, ``n_tokens``, ``ids``."""
    coded = bpe.encode_documents(docs, bpe.read_model(word_tokenizer()))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("source mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
