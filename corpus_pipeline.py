"""Prepares a document table for training, stage by stage.

Unfit documents go, then all but one of each group of near duplicates, then
documents that contain benchmark items.  Personal data is replaced in the
texts that remain, and these are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import decontaminate
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.personal_data import sanitise
from starloom.llm.quality import classify_quality
from starloom.llm.queries import rank_file
from starloom.llm.tokens import encode
from starloom.session import stored, temporary_tables


def keep_fit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    own = {c: f"__own_{c}" for c in docs.columns if c in ("quality", "accepted")}  # the classifier would replace them
    fit = classify_quality(docs.withColumnsRenamed(own)).where("accepted").drop("quality", "accepted")
    return fit.withColumnsRenamed({new: c for c, new in own.items()}).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and what gives it away replaced."""
    return sanitise(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed as little-endian unsigned 32-bit integers."""
    return encode(docs, rank_file()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality", keep_fit),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("personal data", replace_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each writes a table that the next one reads.

    Only the last stage's table stays: those before it hold personal data.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with temporary_tables(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"), keep=stage is STAGES[-1][1])
    return docs
