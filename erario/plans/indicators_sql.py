"""Reference SQL (DuckDB dialect) for the indicator jobs."""

from __future__ import annotations

from erario.plans.reports_sql import facts_view

SINGLE_PAIRS = """
once AS (
  SELECT * FROM indicadores WHERE id_ibge IS NOT NULL AND (id_ibge, ano) IN (
    SELECT (id_ibge, ano) FROM indicadores WHERE id_ibge IS NOT NULL GROUP BY id_ibge, ano HAVING count(*) = 1)
)"""

ANNUAL = f"""
{facts_view()},
p AS (SELECT id_ibge, id_tempo, id_tempo // 100 AS ano, sum(valor) AS total FROM d
      WHERE detail AND id_tempo IS NOT NULL GROUP BY id_ibge, id_tempo),
annual AS (
  SELECT id_ibge, CAST(ano AS INTEGER) AS ano, CAST(total AS DECIMAL(38,2)) AS spend
  FROM (SELECT *, row_number() OVER (PARTITION BY id_ibge, ano ORDER BY id_tempo DESC) AS r FROM p) WHERE r = 1
)"""

LOAD_INDICATORS_SQL = """
WITH c AS (SELECT id_ibge, ano, count(*) AS n FROM indicadores GROUP BY id_ibge, ano),
r AS (
  SELECT i.*, c.n FROM indicadores i LEFT JOIN c ON i.id_ibge = c.id_ibge AND i.ano = c.ano
  WHERE i.id_ibge IN (SELECT id_ibge FROM dim_municipio)
)
SELECT id_desempenho, id_ibge, ano,
       CAST(total_matriculas_rede_municipal AS INTEGER) AS total_matriculas_rede_municipal,
       CAST(nota_ideb_anos_iniciais AS DECIMAL(3,1)) AS nota_ideb_anos_iniciais,
       CAST(nota_ideb_anos_finais AS DECIMAL(3,1)) AS nota_ideb_anos_finais,
       CAST(taxa_aprovacao_media AS DECIMAL(5,2)) AS taxa_aprovacao_media,
       CAST(nivel_socioeconomico_inse AS DECIMAL(4,2)) AS nivel_socioeconomico_inse,
       CAST(cobertura_atencao_basica AS DECIMAL(5,2)) AS cobertura_atencao_basica,
       CAST(idhm_longevidade AS DECIMAL(4,3)) AS idhm_longevidade,
       CAST(familias_cadastro_unico AS INTEGER) AS familias_cadastro_unico,
       CAST(total_servidores_ativos AS INTEGER) AS total_servidores_ativos
FROM r
WHERE n = 1
  AND (nota_ideb_anos_iniciais IS NULL OR TRY_CAST(nota_ideb_anos_iniciais AS DECIMAL(3,1)) IS NOT NULL)
  AND (nota_ideb_anos_finais IS NULL OR TRY_CAST(nota_ideb_anos_finais AS DECIMAL(3,1)) IS NOT NULL)
  AND (taxa_aprovacao_media IS NULL OR TRY_CAST(taxa_aprovacao_media AS DECIMAL(5,2)) IS NOT NULL)
  AND (nivel_socioeconomico_inse IS NULL OR TRY_CAST(nivel_socioeconomico_inse AS DECIMAL(4,2)) IS NOT NULL)
  AND (cobertura_atencao_basica IS NULL OR TRY_CAST(cobertura_atencao_basica AS DECIMAL(5,2)) IS NOT NULL)
  AND (idhm_longevidade IS NULL OR TRY_CAST(idhm_longevidade AS DECIMAL(4,3)) IS NOT NULL)
  AND coalesce(total_matriculas_rede_municipal BETWEEN -2147483648 AND 2147483647, true)
  AND coalesce(familias_cadastro_unico BETWEEN -2147483648 AND 2147483647, true)
  AND coalesce(total_servidores_ativos BETWEEN -2147483648 AND 2147483647, true)
"""

IDEB_CHANGE_BY_CITY_SQL = f"""
WITH {SINGLE_PAIRS},
s AS (
  SELECT id_ibge, ano, nota_ideb_anos_iniciais AS score,
         lag(ano) OVER (PARTITION BY id_ibge ORDER BY ano) AS previous_ano,
         lag(nota_ideb_anos_iniciais) OVER (PARTITION BY id_ibge ORDER BY ano) AS previous_score
  FROM once WHERE nota_ideb_anos_iniciais IS NOT NULL
)
SELECT id_ibge, ano, previous_ano, score - previous_score AS change FROM s WHERE previous_ano IS NOT NULL
"""

SPEND_PER_STUDENT_SQL = f"""
WITH {SINGLE_PAIRS}, {ANNUAL}
SELECT a.id_ibge, a.ano, a.spend, o.total_matriculas_rede_municipal AS matriculas,
       CAST(a.spend AS DOUBLE) / o.total_matriculas_rede_municipal AS per_student
FROM annual a JOIN once o ON a.id_ibge = o.id_ibge AND a.ano = o.ano
WHERE o.total_matriculas_rede_municipal > 0
"""

SPEND_AND_RESULTS_SQL = f"""
WITH {SINGLE_PAIRS}, {ANNUAL}
SELECT a.id_ibge, a.ano, a.spend, o.total_matriculas_rede_municipal AS matriculas,
       CASE WHEN o.total_matriculas_rede_municipal <> 0
            THEN CAST(a.spend AS DOUBLE) / o.total_matriculas_rede_municipal END AS per_student,
       o.nota_ideb_anos_iniciais AS ideb_iniciais, o.nota_ideb_anos_finais AS ideb_finais,
       o.nivel_socioeconomico_inse AS inse, o.taxa_aprovacao_media AS aprovacao
FROM annual a JOIN once o ON a.id_ibge = o.id_ibge AND a.ano = o.ano
"""

IDEB_SPEND_REGRESSION_SQL = f"""
WITH {SINGLE_PAIRS}, {ANNUAL},
pts AS (
  SELECT a.ano, CAST(a.spend AS DOUBLE) / o.total_matriculas_rede_municipal AS x, o.nota_ideb_anos_iniciais AS y
  FROM annual a JOIN once o ON a.id_ibge = o.id_ibge AND a.ano = o.ano
  WHERE o.total_matriculas_rede_municipal > 0 AND o.nota_ideb_anos_iniciais IS NOT NULL
)
SELECT ano, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
FROM pts GROUP BY ano HAVING count(*) >= 3 AND var_pop(x) > 0
"""

SIMILAR_MUNICIPALITIES_SQL = f"""
WITH {SINGLE_PAIRS},
c AS (
  SELECT o.id_ibge, o.ano, m.porte_municipio, o.nivel_socioeconomico_inse AS inse
  FROM once o JOIN dim_municipio m ON o.id_ibge = m.id_ibge
  WHERE o.nivel_socioeconomico_inse IS NOT NULL AND m.porte_municipio IS NOT NULL
),
pairs AS (
  SELECT a.id_ibge, a.ano, b.id_ibge AS peer_id_ibge, abs(a.inse - b.inse) AS inse_gap,
         row_number() OVER (PARTITION BY a.id_ibge, a.ano ORDER BY abs(a.inse - b.inse), b.id_ibge) AS rank
  FROM c a JOIN c b ON a.ano = b.ano AND a.porte_municipio = b.porte_municipio AND a.id_ibge <> b.id_ibge
)
SELECT id_ibge, ano, CAST(rank AS INTEGER) AS rank, peer_id_ibge, inse_gap FROM pairs WHERE rank <= 5
"""

SPEND_PER_STUDENT_TREND_SQL = f"""
WITH {SINGLE_PAIRS}, {ANNUAL},
ps AS (
  SELECT a.id_ibge, a.ano, CAST(a.spend AS DOUBLE) / o.total_matriculas_rede_municipal AS per_student
  FROM annual a JOIN once o ON a.id_ibge = o.id_ibge AND a.ano = o.ano
  WHERE o.total_matriculas_rede_municipal > 0
),
r AS (
  SELECT ps.id_ibge, ps.ano, ps.per_student, o.nota_ideb_anos_iniciais AS ideb
  FROM ps LEFT JOIN once o ON ps.id_ibge = o.id_ibge AND ps.ano = o.ano
)
SELECT id_ibge, ano, per_student, previous_ano, per_student_change, ideb_change FROM (
  SELECT id_ibge, ano, per_student,
         lag(ano) OVER w AS previous_ano,
         per_student - lag(per_student) OVER w AS per_student_change,
         ideb - lag(ideb) OVER w AS ideb_change
  FROM r WINDOW w AS (PARTITION BY id_ibge ORDER BY ano)
) WHERE previous_ano IS NOT NULL
"""

EFFICIENT_MUNICIPALITIES_SQL = f"""
WITH {ANNUAL}, {SINGLE_PAIRS},
r AS (
  SELECT a.id_ibge, a.ano, porte_municipio, CAST(spend AS DOUBLE) / total_matriculas_rede_municipal AS per_student,
         nota_ideb_anos_iniciais AS ideb
  FROM annual a JOIN once o ON a.id_ibge = o.id_ibge AND a.ano = o.ano JOIN dim_municipio m ON a.id_ibge = m.id_ibge
  WHERE spend > 0 AND total_matriculas_rede_municipal > 0 AND nota_ideb_anos_iniciais IS NOT NULL
    AND porte_municipio IS NOT NULL
)
SELECT r.*, NOT EXISTS (
  SELECT 1 FROM r s WHERE s.ano = r.ano AND s.porte_municipio = r.porte_municipio AND s.per_student <= r.per_student
    AND s.ideb >= r.ideb AND (s.per_student < r.per_student OR s.ideb > r.ideb)) AS efficient
FROM r
"""
