"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests.

Each statement runs over the input tables registered as views under
their own names and states what the matching job returns.
"""

from __future__ import annotations

PARENTS = "'educacao', 'RREO2TotalDespesas', 'RREO2TotalDespesasIntra'"
FIXED_PARENTS = "'educacao', 'educao', 'RREO2TotalDespesas', 'RREO2TotalDespesasIntra'"


def facts_view(parents: str = PARENTS) -> str:
    """Facts of known municipalities with city columns, account name and flags."""
    return f"""
    v AS (
      SELECT f.id_fato, f.id_ibge, f.id_tempo, f.cod_conta, f.estagio_orcamentario, f.valor,
             m.nome_municipio, m.uf, m.populacao, m.porte_municipio,
             coalesce(c.nome_conta, f.cod_conta) AS nome_conta,
             coalesce(regexp_matches(f.estagio_orcamentario, 'ATÉ O BIMESTRE', 'i'), false) AS cumulative,
             coalesce(f.cod_conta IN ({parents}), false) AS parent
      FROM fato_fiscal f
      JOIN dim_municipio m ON f.id_ibge = m.id_ibge
      LEFT JOIN dim_contas c ON f.cod_conta = c.cod_conta
    ),
    d AS (SELECT *, cumulative AND NOT parent AS detail FROM v)"""


FISCAL_VIEW_SQL = """
SELECT f.id_fato, f.id_ibge, f.id_tempo, f.cod_conta, f.anexo_origem, f.estagio_orcamentario, f.valor,
       m.nome_municipio, m.uf, m.populacao, m.porte_municipio, m.cnpj,
       coalesce(c.nome_conta, f.cod_conta) AS nome_conta
FROM fato_fiscal f
JOIN dim_municipio m ON f.id_ibge = m.id_ibge
LEFT JOIN dim_contas c ON f.cod_conta = c.cod_conta
"""

LIST_MUNICIPALITIES_SQL = f"""
WITH {facts_view()},
n AS (SELECT nome_municipio, min(id_fato) AS first_id_fato FROM d GROUP BY nome_municipio)
SELECT nome_municipio, first_id_fato,
       CAST(row_number() OVER (ORDER BY first_id_fato, nome_municipio) AS INTEGER) AS position
FROM n
"""

_FIRST_ROW = """
first AS (
  SELECT nome_municipio, id_fato AS first_id_fato, populacao, porte_municipio,
         substr(CAST(id_tempo AS VARCHAR), 1, 4) AS ano_detectado
  FROM (SELECT *, row_number() OVER (PARTITION BY nome_municipio ORDER BY id_fato) AS r FROM d) WHERE r = 1
)"""

MUNICIPALITY_PROFILE_SQL = f"""
WITH {facts_view()}, {_FIRST_ROW}
SELECT nome_municipio, populacao, porte_municipio, ano_detectado FROM first
"""


def _tiers(parents: str = PARENTS) -> str:
    return f"""
WITH {facts_view(parents)},
g AS (
  SELECT nome_municipio,
         count(*) FILTER (WHERE detail) AS nd,
         sum(valor) FILTER (WHERE detail) AS sd,
         sum(valor) FILTER (WHERE cumulative AND parent) AS scp,
         count(*) FILTER (WHERE parent) AS np,
         sum(valor) FILTER (WHERE parent) AS sp
  FROM d GROUP BY nome_municipio
),
t AS (
  SELECT nome_municipio,
         CASE WHEN nd > 0 THEN 1 WHEN coalesce(scp, 0) <> 0 THEN 2 WHEN np > 0 THEN 3 ELSE 4 END AS tier,
         sd, scp, sp
  FROM g
),
tiers AS (
  SELECT nome_municipio, CAST(tier AS INTEGER) AS tier,
         CASE tier WHEN 1 THEN CAST(sd AS DECIMAL(38,3)) WHEN 2 THEN CAST(scp AS DECIMAL(38,3))
                   WHEN 3 THEN CAST(CAST(sp AS DECIMAL(30,2)) * 0.5 AS DECIMAL(38,3)) ELSE CAST(0 AS DECIMAL(38,3)) END AS total
  FROM t
)"""


TOTAL_EDUCATION_SPEND_SQL = _tiers() + "\nSELECT nome_municipio, tier, total FROM tiers\n"
TOTAL_EDUCATION_SPEND_FIXED_PARENTS_SQL = _tiers(FIXED_PARENTS) + "\nSELECT nome_municipio, tier, total FROM tiers\n"

CITY_DASHBOARD_SQL = _tiers() + f""", {_FIRST_ROW}
SELECT f.nome_municipio, f.first_id_fato, f.populacao, f.porte_municipio, f.ano_detectado, t.tier, t.total
FROM first f JOIN tiers t ON f.nome_municipio = t.nome_municipio
"""

FORMATTED_CITY_SUMMARY_SQL = _tiers() + f""", {_FIRST_ROW}
SELECT f.nome_municipio,
       CASE WHEN f.populacao IS NOT NULL THEN format('{{:,d}}', f.populacao) || ' hab' END AS populacao_text,
       'R$ ' || format('{{:,.2f}}', round(t.total, 2)) AS total_text
FROM first f JOIN tiers t ON f.nome_municipio = t.nome_municipio
"""

SPEND_BY_CATEGORY_SQL = f"""
WITH {facts_view()},
g AS (
  SELECT nome_municipio, nome_conta, count(*) FILTER (WHERE detail) AS nd,
         sum(valor) FILTER (WHERE detail) AS sd, sum(valor) AS sa
  FROM d GROUP BY nome_municipio, nome_conta
),
h AS (SELECT *, max(nd) OVER (PARTITION BY nome_municipio) > 0 AS has_detail FROM g)
SELECT nome_municipio, nome_conta, CAST(CASE WHEN has_detail THEN sd ELSE sa END AS DECIMAL(38,2)) AS total
FROM h WHERE nome_conta IS NOT NULL AND (NOT has_detail OR nd > 0)
"""


def _comparison(keys: str) -> str:
    return f"""
WITH {facts_view()},
g AS (
  SELECT {keys}, count(*) FILTER (WHERE detail) AS nd, sum(valor) FILTER (WHERE detail) AS sd, sum(valor) AS sa
  FROM d GROUP BY {keys}
),
a AS (SELECT count(*) FILTER (WHERE detail) > 0 AS any_detail FROM d),
c AS (
  SELECT {keys}, CAST(CASE WHEN any_detail THEN sd ELSE sa END AS DECIMAL(38,2)) AS total
  FROM g, a WHERE NOT any_detail OR nd > 0
)"""


SPEND_BY_MUNICIPALITY_SQL = _comparison("nome_municipio") + "\nSELECT nome_municipio, total FROM c\n"
SPEND_BY_MUNICIPALITY_PERIOD_SQL = _comparison("nome_municipio, id_tempo") + "\nSELECT nome_municipio, id_tempo, total FROM c\n"
SPEND_BY_MUNICIPALITY_ID_SQL = _comparison("id_ibge") + """
SELECT c.id_ibge, m.nome_municipio, m.uf, c.total FROM c JOIN dim_municipio m ON c.id_ibge = m.id_ibge
"""

_PER_CITY = f"""
WITH {facts_view()},
t AS (SELECT id_ibge, sum(valor) AS total FROM d WHERE detail GROUP BY id_ibge),
pc AS (
  SELECT m.id_ibge, m.nome_municipio, m.uf, m.porte_municipio, m.populacao,
         CAST(t.total AS DECIMAL(38,2)) AS total, CAST(t.total AS DOUBLE) / m.populacao AS per_capita
  FROM t JOIN dim_municipio m ON t.id_ibge = m.id_ibge WHERE m.populacao > 0
)"""

SPEND_PER_CAPITA_SQL = _PER_CITY + "\nSELECT id_ibge, nome_municipio, uf, porte_municipio, populacao, total, per_capita FROM pc\n"

TOP_SPENDERS_BY_STATE_SQL = _PER_CITY + """
SELECT uf, rank, id_ibge, nome_municipio, per_capita FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uf ORDER BY per_capita DESC, id_ibge) AS INTEGER) AS rank FROM pc
) WHERE rank <= 10
"""

SPEND_BY_STATE_SQL = f"""
WITH {facts_view()},
t AS (SELECT id_ibge, sum(valor) AS total FROM d WHERE detail GROUP BY id_ibge)
SELECT m.uf, count(*) AS municipalities, CAST(sum(t.total) AS DECIMAL(38,2)) AS total,
       CAST(sum(coalesce(m.populacao, 0)) AS BIGINT) AS population
FROM t JOIN dim_municipio m ON t.id_ibge = m.id_ibge GROUP BY m.uf
"""

SPEND_BY_SIZE_CLASS_SQL = f"""
WITH {facts_view()},
t AS (SELECT id_ibge, sum(valor) AS total FROM d WHERE detail GROUP BY id_ibge)
SELECT m.porte_municipio, count(*) AS municipalities, CAST(sum(t.total) AS DECIMAL(38,2)) AS total
FROM t JOIN dim_municipio m ON t.id_ibge = m.id_ibge GROUP BY m.porte_municipio
"""

CATEGORY_TOTALS_SQL = f"""
WITH {facts_view()}
SELECT nome_conta, CAST(sum(valor) AS DECIMAL(38,2)) AS total, count(DISTINCT id_ibge) AS municipalities,
       count(*) AS rows
FROM d WHERE detail AND nome_conta IS NOT NULL GROUP BY nome_conta
"""

CATEGORY_SHARE_SQL = f"""
WITH {facts_view()},
g AS (SELECT id_ibge, nome_conta, sum(valor) AS total FROM d WHERE detail AND nome_conta IS NOT NULL
      GROUP BY id_ibge, nome_conta),
s AS (SELECT *, sum(total) OVER (PARTITION BY id_ibge) AS city_total FROM g)
SELECT id_ibge, nome_conta, CAST(total AS DECIMAL(38,2)) AS total,
       CASE WHEN city_total <> 0 THEN CAST(total AS DOUBLE) / CAST(city_total AS DOUBLE) END AS share
FROM s
"""

_PER_PERIOD = f"""
WITH {facts_view()},
p AS (SELECT id_ibge, id_tempo, id_tempo // 100 AS ano, sum(valor) AS total FROM d
      WHERE detail AND id_tempo IS NOT NULL GROUP BY id_ibge, id_tempo)"""

SPEND_CHANGE_BY_PERIOD_SQL = _PER_PERIOD + """
SELECT id_ibge, id_tempo, CAST(total AS DECIMAL(38,2)) AS total,
       lag(id_tempo) OVER w AS previous_id_tempo,
       CAST(lag(total) OVER w AS DECIMAL(38,2)) AS previous_total,
       CAST(total - lag(total) OVER w AS DECIMAL(38,2)) AS change
FROM p WINDOW w AS (PARTITION BY id_ibge, ano ORDER BY id_tempo)
"""

ANNUAL_EDUCATION_SPEND_SQL = _PER_PERIOD + """
SELECT id_ibge, CAST(ano AS INTEGER) AS ano, id_tempo AS last_id_tempo, CAST(total AS DECIMAL(38,2)) AS spend
FROM (SELECT *, row_number() OVER (PARTITION BY id_ibge, ano ORDER BY id_tempo DESC) AS r FROM p) WHERE r = 1
"""

TOTAL_VS_DETAIL_CHECK_SQL = f"""
WITH {facts_view()},
g AS (
  SELECT id_ibge, id_tempo, count(*) FILTER (WHERE parent) AS np, count(*) FILTER (WHERE NOT parent) AS nd,
         sum(valor) FILTER (WHERE parent) AS pt, sum(valor) FILTER (WHERE NOT parent) AS dt
  FROM d WHERE cumulative AND id_tempo IS NOT NULL GROUP BY id_ibge, id_tempo
)
SELECT id_ibge, id_tempo, CAST(pt AS DECIMAL(38,2)) AS parent_total, CAST(dt AS DECIMAL(38,2)) AS detail_total,
       CAST(pt - dt AS DECIMAL(38,2)) AS difference
FROM g WHERE np > 0 AND nd > 0
"""

FLAGGED_SPEND_BY_CITY_SQL = f"""
WITH {facts_view()},
r AS (SELECT d.id_ibge, d.valor, c.* EXCLUDE (cod_conta, nome_conta)
      FROM d LEFT JOIN dim_contas c ON d.cod_conta = c.cod_conta WHERE d.detail)
SELECT id_ibge,
  CAST(coalesce(sum(valor) FILTER (WHERE coalesce(is_despesa_mde, false)), 0) AS DECIMAL(38,2)) AS mde,
  CAST(coalesce(sum(valor) FILTER (WHERE coalesce(is_fundeb_70, false)), 0) AS DECIMAL(38,2)) AS fundeb_70,
  CAST(coalesce(sum(valor) FILTER (WHERE coalesce(is_despesa_saude, false)), 0) AS DECIMAL(38,2)) AS saude,
  CAST(coalesce(sum(valor) FILTER (WHERE coalesce(is_bloco_assistencia, false)), 0) AS DECIMAL(38,2)) AS assistencia,
  CAST(coalesce(sum(valor) FILTER (WHERE coalesce(is_gasto_pessoal, false)), 0) AS DECIMAL(38,2)) AS pessoal,
  CAST(coalesce(sum(valor) FILTER (WHERE coalesce(is_base_receita_25, false)), 0) AS DECIMAL(38,2)) AS base_receita_25
FROM r GROUP BY id_ibge
"""

_LATEST_DETAIL = f"""
WITH {facts_view()},
rows_of_year AS (
  SELECT *, id_tempo // 100 AS ano, max(id_tempo) OVER (PARTITION BY id_ibge, id_tempo // 100) AS latest
  FROM d WHERE detail AND id_tempo IS NOT NULL
)"""

SPENDING_CUBE_SQL = f"""
{_LATEST_DETAIL}
SELECT uf, porte_municipio, CAST(ano AS INTEGER) AS ano, nome_conta AS conta,
       grouping(uf) = 1 AS all_uf, grouping(porte_municipio) = 1 AS all_porte, grouping(ano) = 1 AS all_ano, grouping(nome_conta) = 1 AS all_conta,
       CAST(sum(valor) AS DECIMAL(38,2)) AS spend, count(DISTINCT id_ibge) AS municipalities
FROM rows_of_year WHERE id_tempo = latest
GROUP BY CUBE (uf, porte_municipio, ano, nome_conta)
"""

UNUSUAL_AMOUNTS_SQL = f"""
{_LATEST_DETAIL},
amounts AS (
  SELECT id_ibge, CAST(ano AS INTEGER) AS ano, cod_conta, porte_municipio, CAST(sum(valor) AS DECIMAL(38,2)) AS amount,
         CAST(sum(valor) AS DOUBLE) / populacao AS per_inhabitant
  FROM rows_of_year WHERE id_tempo = latest AND populacao > 0 AND porte_municipio IS NOT NULL
  GROUP BY id_ibge, ano, cod_conta, porte_municipio, populacao
),
middle AS (
  SELECT *, median(per_inhabitant) OVER w AS median, count(*) OVER w AS n FROM amounts WINDOW w AS (PARTITION BY ano, cod_conta, porte_municipio)
),
apart AS (SELECT *, median(abs(per_inhabitant - median)) OVER (PARTITION BY ano, cod_conta, porte_municipio) AS spread FROM middle WHERE n >= 5)
SELECT id_ibge, ano, cod_conta, amount, per_inhabitant, median, (per_inhabitant - median) / spread AS score
FROM apart WHERE spread > 0 AND abs(per_inhabitant - median) > 5 * spread
"""
