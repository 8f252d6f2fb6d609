"""Published school sheets: semicolon-separated text with decimal commas, ``-`` for a missing value.

A folder holds four of them, each a file or a folder of files:

* ``ideb``: one row per municipality (``id_ibge``), one column per year and
  school stage, named ``anos_iniciais_<year>`` and ``anos_finais_<year>``;
* ``matriculas`` (enrolment), ``aprovacao`` (approval rate) and ``inse``
  (socio-economic level): one row per municipality and year (``id_ibge, ano, valor``).

Columns are found by name, so their order does not matter.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IDEB_STAGES = {"anos_iniciais": "nota_ideb_anos_iniciais", "anos_finais": "nota_ideb_anos_finais"}
#: Sheet, measure and type of the sheets with one row per municipality and year.
YEARLY_SHEETS = (
    ("matriculas", "total_matriculas_rede_municipal", "bigint"),
    ("aprovacao", "taxa_aprovacao_media", "double"),
    ("inse", "nivel_socioeconomico_inse", "double"),
)
KEYS = ["id_ibge", "ano"]


def _sheet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.csv(f"{folder.rstrip('/')}/{name}", sep=";", header=True, nullValue="-")


def _number(text: Column, type_name: str) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).try_cast(type_name)


def ideb_scores(sheet: DataFrame) -> DataFrame:
    """The columns of the score sheet as rows: one per municipality and year, with both stages' scores."""
    names = [re.fullmatch(f"({'|'.join(IDEB_STAGES)})_([0-9]{{4}})", c) for c in sheet.columns]
    years = sorted({int(name[2]) for name in names if name})
    columns = {name[0] for name in names if name}

    def scores(year: int) -> Column:
        found = {measure: F.col(f"{stage}_{year}") if f"{stage}_{year}" in columns else F.lit(None).cast("string") for stage, measure in IDEB_STAGES.items()}
        return F.struct(F.lit(year).alias("ano"), *(_number(c, "double").alias(measure) for measure, c in found.items()))

    each = F.array(*map(scores, years)) if years else F.array().cast("array<struct<ano:int,nota_ideb_anos_iniciais:double,nota_ideb_anos_finais:double>>")
    return sheet.select(F.col("id_ibge").try_cast("bigint").alias("id_ibge"), F.inline(each))


def read_school_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """All sheets together: a row per municipality and year that has a value in any of them."""
    sheets = [ideb_scores(_sheet(spark, folder, "ideb"))]
    for name, measure, type_name in YEARLY_SHEETS:
        sheet = _sheet(spark, folder, name)
        sheets.append(sheet.select(F.col("id_ibge").try_cast("bigint").alias("id_ibge"), F.col("ano").try_cast("int").alias("ano"), _number(F.col("valor"), type_name).alias(measure)))
    joined = reduce(lambda a, b: a.join(b, KEYS, "full_outer"), sheets)
    measures = ["total_matriculas_rede_municipal", *IDEB_STAGES.values(), "taxa_aprovacao_media", "nivel_socioeconomico_inse"]
    return joined.select(*KEYS, *measures).dropna(how="all", subset=measures)
