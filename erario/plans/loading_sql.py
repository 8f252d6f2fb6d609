"""Reference SQL (DuckDB dialect) for the registry and fiscal-load jobs.

The statements spell out every rule row by row, with windows over whole
requests where the jobs use grouped flags, so they check the jobs by a
different route.
"""

from __future__ import annotations

# White space as Python's str.strip() sees it (RE2's \s is ASCII only).
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ZERO_LITERAL = r"^[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?$"


def trim_ws(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def slug(col: str) -> str:
    deleted = f"regexp_replace(lower({col}), '[^a-z0-9\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]', '', 'g')"
    return f"regexp_replace({deleted}, '{WS}+', '_', 'g')"


def truncated(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{DECIMAL_LITERAL}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({col} AS DECIMAL(38,10))) AS BIGINT) END"
    )


def size_class(col: str) -> str:
    return (
        f"CASE WHEN {col} < 20000 THEN 'Muito Pequeno' WHEN {col} < 100000 THEN 'Pequeno' "
        f"WHEN {col} < 750000 THEN 'Médio' ELSE 'Grande' END"
    )


CLEAN_ENTITIES = f"""
m AS (SELECT *, {truncated('cod_ibge')} AS id_ibge FROM entes WHERE esfera = 'M'),
clean AS (
  SELECT item_pos, id_ibge, ente AS nome_municipio, uf,
         coalesce(TRY_CAST({truncated('populacao')} AS INTEGER), 0) AS populacao,
         {size_class("coalesce(TRY_CAST(" + truncated('populacao') + " AS INTEGER), 0)")} AS porte_municipio,
         cnpj
  FROM m WHERE id_ibge IS NOT NULL
)"""

CLEAN_MUNICIPAL_ENTITIES_SQL = f"WITH {CLEAN_ENTITIES}\nSELECT * FROM clean\n"

REJECTED_ENTITIES_SQL = f"""
WITH {CLEAN_ENTITIES},
c AS (SELECT id_ibge, count(*) AS n FROM m WHERE id_ibge IS NOT NULL GROUP BY id_ibge),
r AS (
  SELECT m.item_pos, m.cod_ibge,
    CASE WHEN m.id_ibge IS NULL THEN 'bad_id'
         WHEN c.n > 1 THEN 'duplicate_id'
         WHEN m.ente IS NULL THEN 'null_name'
         WHEN length(m.ente) > 100 THEN 'long_name'
         WHEN m.uf IS NULL OR length(m.uf) > 2 THEN 'bad_uf'
         WHEN length(m.cnpj) > 14 THEN 'long_cnpj' END AS reason
  FROM m LEFT JOIN c ON m.id_ibge = c.id_ibge
)
SELECT item_pos, cod_ibge, reason FROM r WHERE reason IS NOT NULL
"""

MUNICIPALITY_CHANGES_SQL = f"""
WITH {CLEAN_ENTITIES},
g AS (
  SELECT id_ibge, count(*) AS n, min(nome_municipio) AS nome_municipio, min(uf) AS uf, min(populacao) AS populacao,
         min(porte_municipio) AS porte_municipio, min(cnpj) AS cnpj
  FROM clean GROUP BY id_ibge
),
x AS (
  SELECT coalesce(g.id_ibge, d.id_ibge) AS id_ibge,
    CASE WHEN g.n IS NULL THEN 'absent'
         WHEN g.n >= 2 THEN 'conflict'
         WHEN d.id_ibge IS NULL THEN 'new'
         WHEN g.nome_municipio IS DISTINCT FROM d.nome_municipio OR g.uf IS DISTINCT FROM d.uf
           OR g.populacao IS DISTINCT FROM d.populacao OR g.porte_municipio IS DISTINCT FROM d.porte_municipio
           OR g.cnpj IS DISTINCT FROM d.cnpj THEN 'changed' END AS change
  FROM g FULL OUTER JOIN dim_municipio d ON g.id_ibge = d.id_ibge
)
SELECT id_ibge, change FROM x WHERE change IS NOT NULL
"""

SIZE_CLASS_COUNTS_SQL = f"""
WITH s AS (SELECT *, {size_class('coalesce(populacao, 0)')} AS porte FROM dim_municipio)
SELECT uf, porte, count(*) AS municipalities, CAST(sum(coalesce(populacao, 0)) AS BIGINT) AS population,
       count(*) FILTER (WHERE porte_municipio IS DISTINCT FROM porte) AS stale
FROM s GROUP BY uf, porte
"""

NAMESAKE_MUNICIPALITIES_SQL = """
SELECT nome_municipio, count(DISTINCT id_ibge) AS n_ids, list_sort(list(DISTINCT id_ibge)) AS ids,
       list_sort(list(DISTINCT uf) FILTER (WHERE uf IS NOT NULL)) AS ufs
FROM dim_municipio GROUP BY nome_municipio HAVING count(DISTINCT id_ibge) >= 2
"""

CITY_LOAD = f"""{CLEAN_ENTITIES},
inc AS (
  SELECT id_ibge, nome_municipio, uf, populacao, porte_municipio, cnpj FROM clean
  WHERE id_ibge IN (SELECT id_ibge FROM requisicoes)
),
rep AS (SELECT id_ibge FROM inc GROUP BY id_ibge HAVING count(*) > 1),
blocked AS (
  SELECT count(*) > 0 AS b FROM inc
  WHERE nome_municipio IS NULL OR uf IS NULL OR length(nome_municipio) > 100 OR length(uf) > 2
     OR length(cnpj) > 14 OR id_ibge IN (SELECT id_ibge FROM rep)
),
cities_after AS (
  SELECT id_ibge, nome_municipio, uf, populacao, porte_municipio, cnpj FROM dim_municipio
  WHERE (SELECT b FROM blocked)
  UNION ALL
  SELECT * FROM (
    SELECT id_ibge, nome_municipio, uf, populacao, porte_municipio, cnpj FROM dim_municipio
    WHERE id_ibge NOT IN (SELECT id_ibge FROM inc)
    UNION ALL SELECT * FROM inc
  ) WHERE NOT (SELECT b FROM blocked)
)"""

LOAD_MUNICIPALITIES_SQL = f"WITH {CITY_LOAD}\nSELECT * FROM cities_after\n"

# Successful requests, all of them counted.
OK_REQUESTS = "okreq AS (SELECT request_id FROM requisicoes WHERE http_status = 200)"
# Only the latest successful request of each municipality and period counts.
LATEST_OK_REQUESTS = """okreq AS (
  SELECT request_id FROM (
    SELECT request_id, row_number() OVER (PARTITION BY id_ibge, ano, periodo
                                          ORDER BY fetched_at DESC, request_id DESC) AS k
    FROM requisicoes WHERE http_status = 200
  ) WHERE k = 1
)"""


def lines_cte(cities: str = "dim_municipio") -> str:
    """Every distinct line of a counted request (``okreq``), with every load
    decision; ``cities`` names the city table the load checks against."""
    return f"""
t AS (
  SELECT request_id, item_pos, id_ibge, ano, periodo, fetched_at,
         {trim_ws('coluna')} AS coluna, {trim_ws('conta')} AS conta,
         {trim_ws('cod_conta')} AS cod, {trim_ws('co_conta')} AS co, valor
  FROM (SELECT DISTINCT * FROM rreo_itens WHERE request_id IN (SELECT request_id FROM okreq))
),
b AS (SELECT request_id, bool_or(cod IS NOT NULL) AS has_cod, bool_or(co IS NOT NULL) AS has_co FROM t GROUP BY request_id),
x AS (
  SELECT t.*, b.has_cod OR b.has_co AS has_code,
         CASE WHEN b.has_cod THEN cod WHEN b.has_co THEN co END AS source_code,
         coalesce(regexp_matches(coluna, 'Despesas Liquidadas', 'i'), false) AS liq,
         coalesce(regexp_matches(conta, 'EDUCAÇÃO|ENSINO|INFANTIL|CRECHE|FUNDEB|MDE', 'i'), false) AS edu,
         {slug('conta')} AS slug,
         coalesce(regexp_matches(valor, '{DECIMAL_LITERAL}') AND NOT regexp_matches(valor, '{ZERO_LITERAL}'), false) AS amount_ok,
         CASE WHEN regexp_matches(valor, '{DECIMAL_LITERAL}') THEN TRY_CAST(valor AS DECIMAL(38,2)) END AS amount
  FROM t JOIN b ON t.request_id = b.request_id
),
y AS (
  SELECT *, liq AND edu AND has_code AS cand,
         coalesce(source_code IN ('RREO2TotalDespesas', 'RREO2TotalDespesasIntra'), false) AS tot
  FROM x
),
z AS (SELECT *, coalesce(bool_or(cand AND NOT tot) OVER (PARTITION BY request_id), false) AS has_nontotal FROM y),
s AS (
  SELECT *, cand AND (NOT tot OR NOT has_nontotal) AS selected,
         amount_ok AND (amount IS NULL OR abs(amount) >= 1000000000000000000) AS overflow,
         id_ibge IN (SELECT id_ibge FROM {cities}) AS city_ok
  FROM z
),
w AS (
  SELECT *,
    coalesce(bool_or(selected AND (length(slug) > 100 OR (amount_ok AND (length(coluna) > 50 OR overflow))))
             OVER (PARTITION BY request_id), false) AS breach,
    coalesce(bool_or(selected AND length(slug) > 100) OVER (PARTITION BY request_id), false) AS slug_long
  FROM s
),
lines AS (
  SELECT *,
    CASE WHEN NOT has_code THEN 'no_code_column'
         WHEN NOT liq THEN 'not_liquidated'
         WHEN NOT edu THEN 'not_education'
         WHEN tot AND has_nontotal THEN 'total_line'
         WHEN NOT amount_ok THEN 'bad_amount'
         WHEN NOT city_ok THEN 'unknown_city'
         WHEN breach THEN 'limit' END AS reason
  FROM w
)"""


LINES = OK_REQUESTS + "," + lines_cte()

# New facts with ids: stored maximum + the request's block start (a running
# sum of max(item_pos) + 1 over requests in load order) + item_pos + 1.
KEYED_FACTS = """
written AS (SELECT * FROM lines WHERE reason IS NULL),
blocks AS (SELECT request_id, min(fetched_at) AS f, max(item_pos) + 1 AS span FROM written GROUP BY request_id),
starts AS (
  SELECT request_id,
         coalesce(sum(span) OVER (ORDER BY f, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM blocks
),
top AS (SELECT coalesce(max(id_fato), 0) AS m FROM fato_fiscal),
new_facts AS (
  SELECT w.request_id, w.item_pos, CAST(top.m + s.start + w.item_pos + 1 AS BIGINT) AS id_fato, w.id_ibge,
         CAST(w.ano * 100 + w.periodo AS INTEGER) AS id_tempo, w.slug AS cod_conta, 'RREO-Anexo 08' AS anexo_origem,
         w.coluna AS estagio_orcamentario, CAST(w.amount AS DECIMAL(20,2)) AS valor
  FROM written w JOIN starts s ON w.request_id = s.request_id CROSS JOIN top
)"""
FACT_COLUMNS = "id_fato, id_ibge, id_tempo, cod_conta, anexo_origem, estagio_orcamentario, valor"

LOAD_FISCAL_SQL = f"""
WITH {LINES}, {KEYED_FACTS}
SELECT request_id, item_pos, {FACT_COLUMNS} FROM new_facts
"""

REFRESH_WAREHOUSE_SQL = f"""
WITH {CITY_LOAD}, {OK_REQUESTS}, {lines_cte("cities_after")}, {KEYED_FACTS}
SELECT {FACT_COLUMNS} FROM fato_fiscal
UNION ALL SELECT {FACT_COLUMNS} FROM new_facts
"""

RELOAD_FISCAL_REPLACE_BATCH_SQL = f"""
WITH {LATEST_OK_REQUESTS}, {lines_cte()}, {KEYED_FACTS},
replaced AS (SELECT DISTINCT id_ibge, CAST(ano * 100 + periodo AS INTEGER) AS id_tempo
             FROM requisicoes WHERE http_status = 200)
SELECT {FACT_COLUMNS} FROM fato_fiscal f
WHERE NOT EXISTS (SELECT 1 FROM replaced r WHERE r.id_ibge = f.id_ibge AND r.id_tempo = f.id_tempo)
UNION ALL SELECT {FACT_COLUMNS} FROM new_facts
"""

PREVIEW_FISCAL_RELOAD_SQL = f"""
WITH later AS ({RELOAD_FISCAL_REPLACE_BATCH_SQL}),
both_states AS (SELECT * EXCLUDE (id_fato), 1 AS old, 0 AS new FROM fato_fiscal
                UNION ALL BY NAME SELECT * EXCLUDE (id_fato), 0 AS old, 1 AS new FROM later)
SELECT id_ibge, id_tempo, cod_conta, anexo_origem, estagio_orcamentario, valor,
       CAST(sum(old) AS BIGINT) AS copies_before, CAST(sum(new) AS BIGINT) AS copies_after
FROM both_states GROUP BY ALL HAVING sum(old) <> sum(new)
"""

SELECT_EDUCATION_LINES_SQL = f"""
WITH {LINES}
SELECT request_id, item_pos, id_ibge, ano, periodo, coluna, conta, source_code, slug, valor FROM lines WHERE selected
"""

QUARANTINE_REPORT_LINES_SQL = f"""
WITH {LINES}
SELECT request_id, item_pos, reason FROM lines WHERE reason IS NOT NULL
"""

NEW_FACTS = f"""
WITH {LINES}
SELECT request_id, item_pos, id_ibge, CAST(ano * 100 + periodo AS INTEGER) AS id_tempo, slug AS cod_conta,
       'RREO-Anexo 08' AS anexo_origem, coluna AS estagio_orcamentario, CAST(amount AS DECIMAL(20,2)) AS valor
FROM lines WHERE reason IS NULL
"""

LOAD_NEW_REQUESTS_SQL = NEW_FACTS

FUNNEL = f"""
WITH {LINES},
c AS (
  SELECT request_id, count(*) AS received, count(*) FILTER (WHERE liq) AS liquidated,
         count(*) FILTER (WHERE selected) AS selected, count(*) FILTER (WHERE reason IS NULL) AS written,
         bool_or(has_code) AS has_code, bool_or(selected AND amount_ok) AS has_amount, bool_or(breach) AS breach
  FROM lines GROUP BY request_id
),
f AS (
  SELECT r.request_id, r.id_ibge, r.ano, r.periodo, r.http_status,
         coalesce(c.received, 0) AS received, coalesce(c.liquidated, 0) AS liquidated,
         coalesce(c.selected, 0) AS selected, coalesce(c.written, 0) AS written,
    CASE WHEN r.http_status <> 200 THEN 'failed'
         WHEN coalesce(c.received, 0) = 0 THEN 'no_data'
         WHEN NOT c.has_code THEN 'no_code_column'
         WHEN c.selected = 0 THEN 'no_education'
         WHEN NOT c.has_amount THEN 'no_valid_amount'
         WHEN r.id_ibge NOT IN (SELECT id_ibge FROM dim_municipio) THEN 'unknown_city'
         WHEN c.breach THEN 'limit' END AS stop
  FROM requisicoes r LEFT JOIN c ON r.request_id = c.request_id
)"""

LOAD_FUNNEL_SQL = FUNNEL + """
SELECT request_id, id_ibge, ano, periodo, http_status, received, liquidated, selected, written, stop FROM f
"""

SLUG_COLLISIONS_SQL = f"""
WITH {LINES}
SELECT slug, CAST(count(DISTINCT conta) AS INTEGER) AS n_names, list_sort(list(DISTINCT conta)) AS names,
       count(*) AS lines
FROM lines WHERE selected GROUP BY slug HAVING count(DISTINCT conta) >= 2
"""

STAGE_VARIANTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT request_id, item_pos, {trim_ws('coluna')} AS coluna FROM rreo_itens
  WHERE request_id IN (SELECT request_id FROM requisicoes WHERE http_status = 200)
)
SELECT coluna, count(*) AS n_rows,
       coalesce(regexp_matches(coluna, 'Despesas Liquidadas', 'i'), false) AS liquidated,
       coalesce(regexp_matches(coluna, 'ATÉ O BIMESTRE', 'i'), false) AS cumulative,
       coalesce(length(coluna) > 50, false) AS too_long
FROM r GROUP BY coluna
"""

UPSERT_ACCOUNTS_SQL = f"""
WITH {LINES},
named AS (
  SELECT slug AS cod_conta, conta AS nome_conta,
         row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, request_id DESC, item_pos) AS r
  FROM lines WHERE selected AND NOT slug_long
),
new AS (SELECT cod_conta, nome_conta FROM named WHERE r = 1)
SELECT coalesce(d.cod_conta, n.cod_conta) AS cod_conta, coalesce(n.nome_conta, d.nome_conta) AS nome_conta,
  CASE WHEN d.cod_conta IS NOT NULL THEN d.is_base_receita_25 ELSE false END AS is_base_receita_25,
  CASE WHEN d.cod_conta IS NOT NULL THEN d.is_despesa_mde ELSE false END AS is_despesa_mde,
  CASE WHEN d.cod_conta IS NOT NULL THEN d.is_fundeb_70 ELSE false END AS is_fundeb_70,
  CASE WHEN d.cod_conta IS NOT NULL THEN d.is_despesa_saude ELSE false END AS is_despesa_saude,
  CASE WHEN d.cod_conta IS NOT NULL THEN d.is_bloco_assistencia ELSE false END AS is_bloco_assistencia,
  CASE WHEN d.cod_conta IS NOT NULL THEN d.is_gasto_pessoal ELSE false END AS is_gasto_pessoal
FROM dim_contas d FULL OUTER JOIN new n ON d.cod_conta = n.cod_conta
"""

UPSERT_PERIODS_SQL = f"""
WITH {LINES},
p AS (SELECT DISTINCT ano, periodo FROM lines WHERE selected),
a AS (
  SELECT CAST(ano * 100 + periodo AS INTEGER) AS id_tempo, ano, periodo AS periodo_cod,
         CASE WHEN periodo = 0 THEN 'Anual (DCA)' ELSE CAST(periodo AS VARCHAR) || 'º Bimestre (RREO)' END AS periodo_rotulo
  FROM p
)
SELECT * FROM dim_tempo WHERE id_tempo NOT IN (SELECT id_tempo FROM a)
UNION ALL SELECT * FROM a
"""
