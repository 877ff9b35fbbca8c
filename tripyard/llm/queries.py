"""Each operator over the tables of a source folder.

The functions take a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``. They read whole
tables and whole texts and return one row per document, with long results as
digests, or one per whitened component or hard negative.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    bottom_k,
    byte_pairs,
    decontaminate,
    exact_dedup,
    hard_negatives,
    licenses,
    personal_data,
    secrets,
    sequence_model,
    shingle_join,
    spans,
    toxicity,
    vectors,
    whitening,
)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark passages in every document, from 13-word windows."""
    found = decontaminate.contamination(
        table(spark, source, "documents"), table(spark, source, "benchmark"), ["doc_id"]
    )
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_dedup.copies(table(spark, source, "documents"))


def token_round_trip(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = byte_pairs.fingerprints(table(spark, source, "documents"), byte_pairs.load_tokenizer(path), ["doc_id"])
    return found.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return shingle_join.similar_documents(table(spark, source, "documents"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """How likely each document is toxic, from the labelled ones that are not held out."""
    docs = table(spark, source, "documents")
    model = toxicity.train(docs, table(spark, source, "labels"))
    return toxicity.score(docs, model, ["doc_id"]).select(
        "row.doc_id",
        (toxicity.fold(F.col("row.doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _span_report(found: DataFrame, certain: Column, counted: list[str]) -> DataFrame:
    """Counts and digest of the spans that are certain, and all spans as text."""
    return found.select(
        "row.doc_id",
        *[spans.count(certain, kind).alias(f"n_{kind}") for kind in counted],
        _digest(spans.written(certain)).alias("base_sha256"),
        spans.written(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find(table(spark, source, "documents"), ["doc_id"])
    return _span_report(found, F.col("certain"), personal_data.KINDS)


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Where documents hold passwords, access keys and long hexadecimal strings."""
    found = secrets.find(table(spark, source, "documents"), ["doc_id"])
    counted = ["assign", "access", "hex"]
    return _span_report(found, F.filter("spans", lambda s: s["kind"].isin(counted)), counted)


def text_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """How likely every document is under a word model of those not held out."""
    return sequence_model.score(table(spark, source, "documents"))


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Licences that documents name, with how closely."""
    found = licenses.scan(table(spark, source, "documents"), ["doc_id"])
    return found.select("row.doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The first 32 whitened components of every embedding, in steps of 1/64 and moved far from zero."""
    found = table(spark, source, "embeddings").where(vectors.finite(F.col("embedding")))
    found = found.select("vec_id", vectors.on_grid(F.col("embedding"), 64, 1_000_000).alias("vector"))
    model = whitening.fit(found)
    explained, error, n = (model.explained.tolist(), model.identity_error, model.n) if model else ([], 0.0, 0)
    return whitening.whiten(found, model, ["vec_id"]).select(
        "row.vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation"
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def hard_negative_rows(spark: SparkSession, source: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, after one label in seven is moved on as label noise."""
    found = table(spark, source, "embeddings").where(vectors.finite(F.col("embedding")))
    found = found.select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        vectors.on_grid(F.col("embedding"), 256).alias("vector"),
    )
    return hard_negatives.mine(found, F.col("id") % 50 == 0)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half replaced, and how alike they are."""
    found = bottom_k.against_next(table(spark, source, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.col("sketch").cast("string").alias("fingerprint"),
        F.col("edited_sketch").cast("string").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
