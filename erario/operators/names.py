"""Account names that are misspellings of more common ones."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erario.functions.text import WHITESPACE_CLASS, trim_unicode
from erario.session import new_run_dir

#: Insertions, deletions and replacements that may lead to the right name.
MAX_CHANGES = 2


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else unicodedata.normalize("NFC", text))


# Filters on a deterministic function are moved below the count, where it would run for every line.
_composed = _composed.asNondeterministic()


def count_names(lines: DataFrame, column: str = "conta") -> DataFrame:
    """Lines per account name: composed Unicode, lower case, single blanks.
    Names without a visible character are left out. Only distinct texts
    leave the JVM to be composed."""
    texts = lines.groupBy(column).agg(F.count("*").alias("lines")).where(F.col(column).isNotNull())
    name = trim_unicode(F.regexp_replace(F.lower(_composed(column)), f"(?U){WHITESPACE_CLASS}+", " "))
    return texts.select(name.alias("name"), "lines").where("name != ''").groupBy("name").agg(F.sum("lines").alias("lines"))


def misspelt_names(names: DataFrame, min_length: int = 8) -> DataFrame:
    """Names near one with more lines, and that name as ``suggestion``.

    Names are near if both have ``min_length`` characters and at most two
    changes lead from one to the other; the suggestion takes the fewest
    changes, then has the most lines, then comes first. Two near names are
    equal once up to two characters are left out of each. So only names that
    share such a remainder are compared, and none that is near is missed.
    """
    spark, folder = names.sparkSession, new_run_dir(names.sparkSession, "names")
    # Written once: both sides of the join would count the names anew.
    names.where(F.char_length("name") >= min_length).select("name", "lines").write.parquet(folder)
    long_enough = spark.read.schema("name string, lines long").parquet(folder)
    # Leaving out the characters at i and j + 1; i = 0 and j = length leave out none.
    remainders = F.expr("""
        flatten(transform(sequence(0, char_length(name)), i -> transform(sequence(i, char_length(name)), j ->
            xxhash64(concat(substring(name, 1, i - 1), substring(name, i + 1, j - i), substring(name, j + 2))))))
    """)
    index = long_enough.repartition(spark.sparkContext.defaultParallelism, "name").select("name", "lines", F.explode(F.array_distinct(remainders)).alias("remainder"))
    index = index.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), "remainder")
    better = index.select(F.col("name").alias("suggestion"), F.col("lines").alias("suggestion_lines"), "remainder")
    pairs = index.join(better, "remainder").where("suggestion_lines > lines").drop("remainder").distinct()
    near = pairs.withColumn("changes", F.levenshtein("name", "suggestion")).where(F.col("changes") <= MAX_CHANGES)
    best = F.min(F.struct("changes", (-F.col("suggestion_lines")).alias("fewer"), "suggestion")).alias("best")
    return near.groupBy("name", "lines").agg(best).select(
        "name", "lines", "best.suggestion", (-F.col("best.fewer")).alias("suggestion_lines"), "best.changes"
    )
