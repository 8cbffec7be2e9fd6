"""The operators applied to a folder of tables.

Every function takes a session and a folder that holds the tables as
``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, tokens
from starloom.llm.conversations import format_conversations
from starloom.llm.decontamination import find_leaks
from starloom.llm.language_model import score_texts
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.nearest import nearest_neighbours
from starloom.llm.personal_data import KINDS, find_personal_data
from starloom.llm.quality import classify_quality
from starloom.llm.sharding import hilbert_shards
from starloom.llm.warc import read_archives, write_archives
from starloom.llm.whitening import fit_whitening, whiten
from starloom.session import new_run_dir


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _share(id_col: str, parts: int) -> Column:
    """A stable part from 0 of each id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def rank_file() -> str:
    """The multilingual byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row count, near each other in source, language and length."""
    text = F.col("text").cast("binary")
    docs = _read(spark, sf_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
    )
    sharded = hilbert_shards(docs, ["source", "lang", "n_chars"], ["text_crc32", "doc_id"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 80% of their four-word shingles."""
    return near_duplicates(_read(spark, sf_dir, "documents"), words=4, percent=80)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the direct identifiers."""
    found = find_personal_data(_read(spark, sf_dir, "documents")).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether it is fit for training."""
    return classify_quality(_read(spark, sf_dir, "documents")).select("doc_id", "quality", "accepted")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(_read(spark, sf_dir, "embeddings"), F.pmod("vec_id", F.lit(100)) == 0)


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document by a model of nine tenths of them."""
    return score_texts(_read(spark, sf_dir, "documents"), _share("doc_id", 10) != 0)


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    found = find_leaks(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") > 0).select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")


def training_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logged conversations as training texts, without snapshots of longer ones."""
    return format_conversations(_read(spark, sf_dir, "conversations"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the bytes they decode to."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = tokens.encode(docs, rank_file()).drop("text")
    return tokens.decode(encoded, rank_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _read(spark, sf_dir, "documents")
    held_out = _share("doc_id", 4) == 2
    model = language.train_languages(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size and digest of each, and the page that holds its content."""
    folder = new_run_dir(spark, "archives")
    write_archives(_read(spark, sf_dir, "pages"), folder)
    records = read_archives(spark, folder, with_payload=False)
    if faults := records.where("fault IS NOT NULL").count():
        raise OSError(f"{faults} records of {folder} can't be read")

    def page(urn: str) -> Column:
        return F.expr(f"try_cast(substring_index({urn}, ':', -1) AS long)")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whitened components of all embeddings, in fixed point with 6 binary places and shifted above zero.

    Entries of 2^40 or more don't fit; such vectors are left out like those that
    hold NULL, NaN or infinity.  ``deviation`` is NULL where it exceeds 64 bits.
    """
    entries = F.col("embedding").cast("array<double>")
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**40))
    fixed = F.transform(entries, lambda c: F.floor(c * 64).cast("long") + 1_000_000)
    vectors = _read(spark, sf_dir, "embeddings").where(sound).select("vec_id", fixed.alias("vector"))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], columns)

    def squared(total: Column, gap: Column) -> Column:
        return (total + gap * gap).cast("decimal(38,0)")

    gaps = F.zip_with(
        "vector", F.array(*map(F.lit, model.sums)), lambda x, s: (x.cast("decimal(18,0)") * model.n - s).cast("decimal(19,0)")
    )
    deviation = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), squared)
    explained = F.get(F.array(*[F.lit(float(v / model.trace) if model.trace else 0.0) for v in model.values]), F.col("component") - 1)
    found = whiten(vectors.withColumn("deviation", deviation.try_cast("long")), model)
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.withColumn("component", F.col("at") + 1).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
