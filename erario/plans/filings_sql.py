"""Reference SQL (DuckDB dialect) for the jobs over what municipalities filed."""

from __future__ import annotations

from erario.plans.loading_sql import DECIMAL_LITERAL, ZERO_LITERAL, slug, trim_ws

AMOUNT = f"""CASE WHEN regexp_matches(valor, '{ZERO_LITERAL}') THEN CAST(0 AS DECIMAL(20,2))
              WHEN regexp_matches(valor, '{DECIMAL_LITERAL}') THEN TRY_CAST(valor AS DECIMAL(20,2)) END"""

FILED = f"""
l AS (
  SELECT DISTINCT ON (request_id, item_pos) request_id, item_pos, anexo, valor, {trim_ws('conta')} AS conta,
         {trim_ws('coluna')} AS coluna, {AMOUNT} AS amount
  FROM rreo_itens
),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY id_ibge, ano, periodo ORDER BY fetched_at, request_id) AS from_first,
         row_number() OVER (PARTITION BY id_ibge, ano, periodo ORDER BY fetched_at DESC, request_id DESC) AS from_last
  FROM requisicoes WHERE http_status = 200 AND request_id IN (SELECT request_id FROM rreo_itens)
)"""

RECTIFIED_REPORTS_SQL = f"""
WITH {FILED},
a AS (SELECT * FROM ok WHERE from_first = 1 AND from_last > 1),
z AS (SELECT * FROM ok WHERE from_last = 1 AND from_first > 1),
t AS (
  SELECT a.id_ibge, a.ano, a.periodo, l.conta, l.coluna, a.request_id AS first_request_id, z.request_id AS last_request_id,
         sum(amount) FILTER (WHERE l.request_id = a.request_id) AS first_total,
         sum(amount) FILTER (WHERE l.request_id = z.request_id) AS last_total
  FROM a JOIN z USING (id_ibge, ano, periodo) JOIN l ON l.request_id IN (a.request_id, z.request_id)
  GROUP BY ALL
)
SELECT * FROM t WHERE first_total IS DISTINCT FROM last_total
"""

EDUCATION_BUDGET_EXECUTION_SQL = f"""
WITH {FILED},
e AS (
  SELECT ok.id_ibge, ok.ano, ok.periodo, {slug('conta')} AS slug, amount,
         upper(coluna) LIKE '%DOTAÇÃO ATUALIZADA%' AS a, upper(coluna) LIKE '%ATÉ O BIMESTRE%' AS so_far,
         so_far AND upper(coluna) LIKE '%DESPESAS EMPENHADAS%' AS c,
         so_far AND upper(coluna) LIKE '%DESPESAS LIQUIDADAS%' AS l,
         so_far AND upper(coluna) LIKE '%DESPESAS PAGAS%' AS p
  FROM ok JOIN l USING (request_id)
  WHERE from_last = 1 AND amount IS NOT NULL AND regexp_matches(upper(conta), 'EDUCAÇÃO|ENSINO|INFANTIL|CRECHE|FUNDEB|MDE')
),
s AS (
  SELECT id_ibge, ano, periodo, slug, coalesce(sum(amount) FILTER (WHERE a), 0) AS appropriated,
         coalesce(sum(amount) FILTER (WHERE c), 0) AS committed, coalesce(sum(amount) FILTER (WHERE l), 0) AS liquidated,
         coalesce(sum(amount) FILTER (WHERE p), 0) AS paid
  FROM e WHERE a OR c OR l OR p GROUP BY ALL
)
SELECT *, CASE WHEN appropriated > 0 THEN CAST(liquidated AS DOUBLE) / CAST(appropriated AS DOUBLE) END AS execution FROM s
"""

SPEND_KNOWN_BY_MONTH_SQL = f"""
WITH {FILED},
spent AS (
  SELECT request_id, sum(amount) AS spend FROM l JOIN marcadores_contas m ON m.cod_conta = {slug('conta')}
  WHERE is_despesa_mde AND upper(coluna) LIKE '%DESPESAS LIQUIDADAS%' AND upper(coluna) LIKE '%ATÉ O BIMESTRE%'
  GROUP BY request_id
),
months AS (
  SELECT ano, periodo, unnest(generate_series(date_trunc('month', min(fetched_at)),
         (SELECT date_trunc('month', max(fetched_at)) FROM ok), INTERVAL 1 MONTH)) AS month
  FROM ok GROUP BY ano, periodo
),
in_force AS (
  SELECT ano, periodo, month, id_ibge, max(from_first) AS from_first
  FROM months JOIN ok USING (ano, periodo) WHERE fetched_at < month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT ano, periodo, CAST(month AS DATE) AS month, count(*) AS reports, count(*) FILTER (WHERE from_first > 1) AS rectified,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(38,2)) AS spend
FROM in_force JOIN ok USING (ano, periodo, id_ibge, from_first) LEFT JOIN spent USING (request_id) GROUP BY ALL
"""

LOAD_AUDIT_FACTS_SQL = f"""
WITH {FILED},
f AS (
  SELECT ok.request_id, item_pos, ok.id_ibge, ok.ano * 100 + ok.periodo AS id_tempo, cod_conta, anexo, coluna, amount,
         bool_or(amount IS NULL OR length(cod_conta) > 100 OR length(coluna) > 50 OR coalesce(length(anexo), 0) > 50)
           OVER (PARTITION BY ok.request_id) AS breach
  FROM ok JOIN l USING (request_id) JOIN marcadores_contas ON {slug('conta')} = cod_conta
  WHERE regexp_matches(valor, '{DECIMAL_LITERAL}') AND NOT regexp_matches(valor, '{ZERO_LITERAL}')
    AND ((is_base_receita_25 OR is_receita_fundeb) AND upper(coluna) LIKE '%RECEITAS REALIZADAS%'
         OR is_despesa_saude AND upper(coluna) LIKE '%DESPESAS LIQUIDADAS%')
)
SELECT request_id, item_pos, id_ibge, CAST(id_tempo AS INTEGER) AS id_tempo, cod_conta, anexo AS anexo_origem,
       coluna AS estagio_orcamentario, amount AS valor
FROM f WHERE NOT breach AND id_ibge IN (SELECT id_ibge FROM dim_municipio)
"""
