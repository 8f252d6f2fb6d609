"""Models and audits without a fixed output, checked by their purpose."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from erario.operators import analytics as A
from erario.plans import analytics
from erario.plans.analytics import _ideb_rows


def test_every_profile_gets_one_cluster(spark, odd_dir):
    out = analytics.cluster_municipalities(spark, odd_dir, k=3)
    rows = out.collect()
    assert rows and len({r.id_ibge for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= {0, 1, 2}


def test_clusters_are_tighter_than_one_group(spark, odd_dir):
    out = analytics.cluster_municipalities(spark, odd_dir, k=3).toPandas()
    feats = A.PROFILE_FEATURES
    z = (out[feats] - out[feats].mean()) / out[feats].std(ddof=0).replace(0, 1)
    total = ((z - z.mean()) ** 2).to_numpy().sum()
    within = sum(((g - g.mean()) ** 2).to_numpy().sum() for _, g in z.groupby(out["cluster"]))
    assert within < total


def test_ideb_model_beats_the_mean_on_held_out_rows(spark, odd_dir):
    rows = _ideb_rows(spark, odd_dir).where(F.col("ideb").isNotNull())
    held = F.abs(F.hash("id_ibge")) % 5 == 0
    train, test = rows.where(~held), rows.where(held)
    model = A.fit_ideb_model(train)
    pred = model.transform(test).select("ideb", "predicted_ideb").toPandas()
    mean = train.agg(F.avg("ideb")).first()[0]
    rmse = math.sqrt(((pred.ideb - pred.predicted_ideb) ** 2).mean())
    base = math.sqrt(((pred.ideb - mean) ** 2).mean())
    assert len(pred) > 0 and rmse < base


def test_shares_of_revenue_on_stated_rows(spark):
    """Made-up reports: a re-download, an earlier period, a repeated line, amounts that are no numbers."""
    stamp = datetime.datetime(2024, 1, 1)
    requests = [(r, city, 2023, period, status, stamp + datetime.timedelta(days=r)) for r, city, period, status in
                [(1, 1, 6, 200), (2, 1, 6, 200), (3, 1, 5, 200), (4, 2, 6, 200), (5, 2, 6, 500), (6, 9, 6, 200), (7, 1, 6, 200)]]
    spent, received = "DESPESAS LIQUIDADAS ATÉ O BIMESTRE (f)", "Receitas Realizadas até o Bimestre (b)"
    lines = [
        (1, 1, received, "IPTU", "999"), (2, 1, received, " IPTU ", "100.005"), (2, 2, received, "ISS", "n/d"), (2, 3, spent, "Ensino", "30"),
        (2, 3, spent, "Ensino", "30"), (2, 4, "Despesas Liquidadas no Bimestre", "Ensino", "7"), (2, 5, spent, "IPTU", "5"),
        (3, 1, received, "IPTU", "1"), (4, 1, spent, "Ensino", "8"), (6, 1, received, "IPTU", "1"),
    ]
    shares = A.marked_share(
        spark.createDataFrame(requests, "request_id long, id_ibge long, ano int, periodo int, http_status int, fetched_at timestamp"),
        spark.createDataFrame(lines, "request_id long, item_pos int, coluna string, conta string, valor string"),
        spark.createDataFrame([(1,), (2,)], "id_ibge long"),
        spark.createDataFrame([("iptu", False, True), ("iss", False, True), ("ensino", True, False)], "cod_conta string, s boolean, r boolean"),
        "s", "r",
    )
    got = {r.id_ibge: (r.periodo, str(r.spending), str(r.revenue), r.share, r.meets_minimum) for r in A.reaches(shares, 0.25).collect()}
    assert got == {1: (6, "30.00", "100.01", 30 / 100.01, True), 2: (6, "8.00", "0.00", None, None)}


def test_shares_differ_between_cities(spark, odd_dir):
    for job in (analytics.mde_25_percent_check, analytics.fundeb_70_check, analytics.health_15_percent_check):
        shares = [r.share for r in job(spark, odd_dir).collect() if r.share is not None]
        assert len(set(shares)) > 1
