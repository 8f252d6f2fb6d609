"""Compliance audits and models over spending and indicators.

The legal-minimum audits compare marked spending with marked revenue, per
municipality and year, in the latest report (amounts are cumulative within a
year, so periods must not be added). The models use Spark ML estimators, which train distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.budget import FACT_AMOUNT_TYPE, is_cumulative, is_liquidated
from erario.functions.numbers import parse_decimal
from erario.functions.text import contains_ignore_case, slugify, trim_unicode
from erario.operators.indicators import single_pairs
from erario.operators.joins import bounded_broadcast
from erario.operators.ledger import successful_requests

# Legal minimum shares.
MDE_MINIMUM = 0.25  # education upkeep and development / tax revenue base
FUNDEB_PAY_MINIMUM = 0.70  # teacher pay / education-fund money received
HEALTH_MINIMUM = 0.15  # health spending / revenue base

RECEIVED_PATTERN = "Receitas Realizadas"


def counted_reports(requests: DataFrame, lines: DataFrame, cities: DataFrame) -> DataFrame:
    """The one report that counts for each known city and year: of those with
    lines, the latest period, then the latest download."""
    ok = successful_requests(requests).join(bounded_broadcast(cities.select("id_ibge")), "id_ibge", "left_semi")
    reported = ok.join(lines.select("request_id"), "request_id", "left_semi")
    latest = F.max(F.struct("periodo", "fetched_at", "request_id")).alias("latest")
    return reported.groupBy("id_ibge", "ano").agg(latest).select("id_ibge", "ano", "latest.periodo", "latest.request_id")


def marked_share(
    requests: DataFrame, lines: DataFrame, cities: DataFrame, marks: DataFrame, spending_mark: str, revenue_mark: str
) -> DataFrame:
    """Marked spending over marked revenue, per municipality and year.

    Spending is liquidated, revenue received, both from the start of the year
    to the counted report's period. A repeated line counts once; an amount
    that is no number, or too large to store, counts as zero. The share is
    null unless there is revenue.
    """
    reports = counted_reports(requests, lines, cities)
    chosen = marks.where(F.col(spending_mark) | F.col(revenue_mark)).select(
        F.col("cod_conta").alias("slug"), F.col(spending_mark).alias("is_spending"), F.col(revenue_mark).alias("is_revenue")
    )
    amount = F.coalesce(parse_decimal("valor", FACT_AMOUNT_TYPE), F.lit(0))
    spent = F.col("is_spending") & is_liquidated("coluna")
    received = F.col("is_revenue") & contains_ignore_case("coluna", RECEIVED_PATTERN)
    sums = (
        lines.where(is_cumulative("coluna")).withColumn("slug", slugify(trim_unicode("conta")))
        .join(bounded_broadcast(chosen), "slug").where(spent | received)
        .dropDuplicates(["request_id", "item_pos"]).groupBy("request_id")
        .agg(F.sum(F.when(spent, amount)).alias("spending"), F.sum(F.when(received, amount)).alias("revenue"))
    )
    money = [F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("spending", "revenue")]
    rows = reports.join(sums, "request_id", "left").select("id_ibge", "ano", "periodo", *money)
    return rows.withColumn("share", F.when(F.col("revenue") > 0, F.col("spending").cast("double") / F.col("revenue").cast("double")))


def reaches(shares: DataFrame, minimum: float) -> DataFrame:
    """Add the legal minimum and whether the share reaches it (null without a share)."""
    return shares.withColumn("minimum", F.lit(minimum)).withColumn("meets_minimum", F.col("share") >= minimum)


# ------------------------------------------------------------------ models
PROFILE_FEATURES = ["inse", "log_population", "log_spend_per_capita"]


def municipality_profiles(per_capita: DataFrame, indicators: DataFrame) -> DataFrame:
    """One profile per municipality: latest INSE, size and spend per capita."""
    rows = single_pairs(indicators).where(F.col("nivel_socioeconomico_inse").isNotNull())
    latest = rows.groupBy("id_ibge").agg(F.max_by("nivel_socioeconomico_inse", "ano").alias("inse"))
    df = per_capita.where(F.col("per_capita") > 0).join(latest, "id_ibge")
    return df.select(
        "id_ibge", "nome_municipio", "porte_municipio", "inse",
        F.log1p("populacao").alias("log_population"),
        F.log1p("per_capita").alias("log_spend_per_capita"),
    )


def cluster_municipalities(profiles: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of standardized profiles (Spark ML, distributed)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    stages = [
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    out = model.transform(profiles)
    return out.select("id_ibge", "nome_municipio", "porte_municipio", *PROFILE_FEATURES, F.col("cluster").cast("int"))


IDEB_FEATURES = ["log_per_student", "inse", "aprovacao", "idhm"]


def ideb_training_rows(per_student: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every municipality-year with indicators, and the score where published.

    Features may be missing, such as the spending of cities without facts.
    """
    rows = single_pairs(indicators).select(
        "id_ibge", "ano",
        F.col("nivel_socioeconomico_inse").alias("inse"),
        F.col("taxa_aprovacao_media").alias("aprovacao"),
        F.col("idhm_longevidade").alias("idhm"),
        F.col("nota_ideb_anos_iniciais").alias("ideb"),
    )
    spending = per_student.select("id_ibge", "ano", F.log1p("per_student").alias("log_per_student"))
    return rows.join(spending, ["id_ibge", "ano"], "left")


def fit_ideb_model(training: DataFrame):
    """A linear model over all published scores; missing features count as their median."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    filled = [f"{name}_filled" for name in IDEB_FEATURES]
    stages = [
        Imputer(strategy="median", inputCols=IDEB_FEATURES, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="ideb", predictionCol="predicted_ideb", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(training.where(F.col("ideb").isNotNull()))


def predict_missing_ideb(rows: DataFrame) -> DataFrame:
    """Estimated early-years IDEB for municipality-years without a score."""
    model = fit_ideb_model(rows)
    missing = rows.where(F.col("ideb").isNull())
    return model.transform(missing).select("id_ibge", "ano", *IDEB_FEATURES, "predicted_ideb")
