"""The corpus operators applied to whole tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import chat, language, packing, personal_data, quality, secret_scan
from erario.llm.decontamination import contained_items
from erario.llm.language_model import scored_texts
from erario.llm.near_duplicates import near_duplicates
from erario.llm.phrases import collocations
from erario.llm.repeated_passages import passages_removed, text_key
from erario.llm.spans import count_of, listed
from erario.llm.vector_duplicates import near_duplicate_vectors
from erario.session import new_run_dir
from erario.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back."""
    folder = new_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _fold(folds: int):
    """A fixed fold number for each document, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by lexical kind, their digest and all spans."""
    found = _table(spark, tables_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in secret_scan.LEXICAL_KINDS),
        F.sha2(listed(F.col("found"), secret_scan.LEXICAL_KINDS), 256).alias("base_sha256"),
        listed(F.col("found"), secret_scan.KINDS).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    profiles = language.learn_profiles(documents.where(_fold(4) != 2).select(F.col("doc_id").alias("id"), "text", "lang"))
    return documents.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), language.identify(F.col("text"), profiles).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four of five folds.
    Every score is 0.5 if these lack a class."""
    described = _staged(
        _table(spark, tables_dir, "documents").select("doc_id", quality.text_statistics(F.col("text")).alias("statistics")), "statistics"
    )
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    try:
        model = quality.fit(described.where(_fold(5) != 0).join(labels, "doc_id"))
    except quality.MissingClassError:
        model = None
    return described.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), quality.quality_score(F.col("statistics"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word count, words lost to repeated 35-word passages, and a digest of the rest."""
    documents = _table(spark, tables_dir, "documents")
    changed = passages_removed(documents, size=35).select("text_key", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    whole = documents.select(
        "doc_id", text_key(F.col("text")).alias("text_key"),
        F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1).cast("long").alias("n_words"),
        F.sha2(words, 256).alias("all_sha256"),
    )
    return whole.join(changed, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256")
    )


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose shingles it holds to 80% or more."""
    documents = _table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    benchmark = _table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("item"), "text")
    return contained_items(documents, benchmark).withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    documents = _table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = near_duplicates(documents).withColumnRenamed("id", "doc_id")
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document and its place in sequences of 1,024 tokens.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    documents = _table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    pieces = packing.token_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


def _chat_digest(formatted: pd.Series, trained: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, trained):
        turns = chat.read_back(text)
        learned = "".join(chat.unescape(text[s["start"] : s["end"]]) for s in spans)
        said = "".join(f"{role}\n{words}\n" for role, words in turns)
        rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def chat_digests(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log and digest what reads back from the output."""
    digest = F.pandas_udf(_chat_digest, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return chat.format_conversations(events).select("conv_id", digest("formatted", "trained").alias("read")).select("conv_id", "read.*")


def personal_data_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by formal kind, their digest and all spans."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text"))
    return found.select(
        F.col("id").alias("doc_id"),
        *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.FORMAL_KINDS),
        F.sha2(listed(F.col("spans"), personal_data.FORMAL_KINDS), 256).alias("base_sha256"),
        listed(F.col("spans"), personal_data.KINDS).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of links of every vector at a cosine of 0.9, and its component."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = near_duplicate_vectors(vectors).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document, by a model learned from nine of ten folds."""
    documents = _table(spark, tables_dir, "documents")
    scored = scored_texts(documents.select(F.col("doc_id").alias("id"), "text", (_fold(10) != 0).alias("trains"))).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrases_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together most; documents without a language are ``und``."""
    texts = _table(spark, tables_dir, "documents").select("text", F.coalesce("lang", F.lit("und")).alias("label"))
    return collocations(texts).withColumnRenamed("label", "lang")
