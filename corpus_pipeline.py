"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written as
Parquet under ``spark.checkpoint.dir`` before the next one reads it:

1. documents in no known language go, the others get their language;
2. one document of each group of near duplicates stays;
3. documents that contain benchmark items of five words or more go (shorter ones
   occur in ordinary texts too);
4. personal data is replaced by its kind;
5. the texts are tokenised and packed into sequences.

Repeated rows are near duplicates, so one of them stays, whether or not they
have an id. The other stages decide on each row alike wherever it occurs. Null
and empty texts have no language and go in the first stage (later
stages leave them as they are), and empty tables give empty results. Columns
other than those of ``documents`` are not passed on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import language, packing
from erario.llm.decontamination import contained_items
from erario.llm.near_duplicates import near_duplicates
from erario.llm.personal_data import masked, personal_data, row_key
from erario.session import new_run_dir
from erario.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: Texts less near than this to every learned language are in none of them.
LEAST_NEARNESS = 0.1

#: Benchmark items of fewer words say nothing about where a document comes from.
LEAST_ITEM_WORDS = 5


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """Leave out the rows whose ``row`` is in ``gone``.

    These are written first: Spark then knows how few they are, and need not
    shuffle all texts to find them.
    """
    folder = new_run_dir(rows.sparkSession, "gone")
    gone.write.parquet(folder)
    return rows.join(rows.sparkSession.read.schema(gone.schema).parquet(folder), "row", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a language that the labelled ones teach, and set ``lang`` to it."""
    profiles = language.learn_profiles(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = docs.select(*COLUMNS, language.identify(F.col("text"), profiles).alias("found"))
    kept = found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_NEARNESS))
    return kept.withColumn("lang", F.col("found.lang")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, the one with the smallest id; ids may be null or repeated."""
    folder = new_run_dir(spark, "rows")
    # Written once, as the row numbers could differ if they were computed again.
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/numbered")
    rows = spark.read.parquet(f"{folder}/numbered")
    linked = near_duplicates(rows.select(F.col("row").alias("id"), "text")).where("n_links > 0").select(F.col("id").alias("row"), "class_id")
    linked.join(rows.select("row", "doc_id"), "row").write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row"))
    kept = linked.groupBy("class_id").agg(first.alias("first")).select("first.row")
    return _without(rows, linked.select("row").join(kept, "row", "left_anti")).select(*COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table that has ``LEAST_ITEM_WORDS``."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark")).select(F.col("item_id").alias("item"), "text")
    keyed = docs.select(*COLUMNS, row_key(F.col("doc_id"), F.col("text")).alias("row"))
    found = contained_items(keyed.select(F.col("row").alias("id"), "text"), benchmark, least_words=LEAST_ITEM_WORDS)
    return _without(keyed, found.select(F.col("id").alias("row")).distinct()).select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal_data(docs.select(F.col("doc_id").alias("id"), "text")).where("size(spans) > 0")
    keyed = docs.select(*COLUMNS, row_key(F.col("doc_id"), F.col("text")).alias("row"))
    joined = keyed.join(found.select("row", "spans").dropDuplicates(["row"]), "row", "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("spans")))
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.token_pieces(docs.select(F.col("doc_id").alias("id"), "text"), ranks)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
