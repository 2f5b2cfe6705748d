"""Token counts of documents, kept in a cache by content so that no text is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from seismolake.llm.bpe import BpeCoder, BpeModel, text_runs

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def read_cache(docs: DataFrame, path: str) -> DataFrame:
    """The cached counts below ``path``; a cache that doesn't exist yet is empty."""
    spark = docs.sparkSession
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, most_tokens: int = 2048) -> DataFrame:
    """Count the tokens of every text with a tokenizer of the kind ``BpeModel`` reads.

    A text's key is the digest of its content with white space evened out, which this kind of
    tokenizer ignores, together with the digest of the tokenizer file. Keys found in the Parquet
    table ``cache`` take their count from there. Of the others each distinct content is encoded
    once and appended to the cache. A run that stops in between leaves the cache as it was.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``most_tokens``).
    A null text counts as empty, with no bytes or tokens; repeated rows each get their row.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    model = BpeModel(definition)

    text = F.coalesce("text", F.lit(""))
    even = F.btrim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(even, 256)).alias("content"))
    cached = read_cache(docs, cache).where(F.col("tokenizer") == version)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BpeCoder(model)
        for batch in batches:
            for row, texts in text_runs(batch.column("text").to_pylist()):
                columns = [batch.column("content")[row : row + len(texts)], pa.array(coder.count_tokens(texts))]
                yield pa.RecordBatch.from_arrays(columns, ["content", "n_tokens"])

    misses = keyed.join(cached, "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))
    (
        misses.mapInArrow(encode, "content binary, n_tokens long")
        .select(F.lit(version).alias("tokenizer"), "content", "n_tokens")
        .write.mode("append")
        .parquet(cache)
    )
    # Two runs at once may both have added a content.
    counts = (
        read_cache(docs, cache)
        .where(F.col("tokenizer") == version)
        .groupBy("content")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    sized = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return sized.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > most_tokens).alias("over_limit")
    )
