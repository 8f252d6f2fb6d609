"""Reference SQL (DuckDB dialect) for the data-quality and request-log jobs."""

from __future__ import annotations

from erario.plans.loading_sql import truncated


def _v(table: str, key: str, column: str, rule: str, cond: str) -> str:
    return (
        f"SELECT '{table}' AS \"table\", CAST({key} AS VARCHAR) AS row_key, '{column}' AS \"column\", "
        f"'{rule}' AS rule FROM {table} WHERE {cond}"
    )


_CHECKS = [
    _v("dim_municipio", "id_ibge", "nome_municipio", "not_null", "nome_municipio IS NULL"),
    _v("dim_municipio", "id_ibge", "uf", "not_null", "uf IS NULL"),
    _v("dim_tempo", "id_tempo", "ano", "not_null", "ano IS NULL"),
    _v("dim_tempo", "id_tempo", "periodo_cod", "not_null", "periodo_cod IS NULL"),
    _v("dim_tempo", "id_tempo", "periodo_rotulo", "not_null", "periodo_rotulo IS NULL"),
    _v("dim_contas", "cod_conta", "nome_conta", "not_null", "nome_conta IS NULL"),
    _v("fato_fiscal", "id_fato", "valor", "not_null", "valor IS NULL"),
    _v("indicadores", "id_desempenho", "ano", "not_null", "ano IS NULL"),
    _v("dim_municipio", "id_ibge", "nome_municipio", "too_long", "length(nome_municipio) > 100"),
    _v("dim_municipio", "id_ibge", "uf", "too_long", "length(uf) > 2"),
    _v("dim_municipio", "id_ibge", "porte_municipio", "too_long", "length(porte_municipio) > 50"),
    _v("dim_municipio", "id_ibge", "cnpj", "too_long", "length(cnpj) > 14"),
    _v("dim_tempo", "id_tempo", "periodo_rotulo", "too_long", "length(periodo_rotulo) > 30"),
    _v("dim_contas", "cod_conta", "cod_conta", "too_long", "length(cod_conta) > 100"),
    _v("fato_fiscal", "id_fato", "cod_conta", "too_long", "length(cod_conta) > 100"),
    _v("fato_fiscal", "id_fato", "anexo_origem", "too_long", "length(anexo_origem) > 50"),
    _v("fato_fiscal", "id_fato", "estagio_orcamentario", "too_long", "length(estagio_orcamentario) > 50"),
]
for _col, _p, _s in [
    ("nota_ideb_anos_iniciais", 3, 1), ("nota_ideb_anos_finais", 3, 1), ("taxa_aprovacao_media", 5, 2),
    ("nivel_socioeconomico_inse", 4, 2), ("cobertura_atencao_basica", 5, 2), ("idhm_longevidade", 4, 3),
]:
    _CHECKS.append(_v("indicadores", "id_desempenho", _col, "overflow",
                      f"{_col} IS NOT NULL AND TRY_CAST({_col} AS DECIMAL({_p},{_s})) IS NULL"))
for _col in ("total_matriculas_rede_municipal", "familias_cadastro_unico", "total_servidores_ativos"):
    _CHECKS.append(_v("indicadores", "id_desempenho", _col, "overflow",
                      f"{_col} > 2147483647 OR {_col} < -2147483648"))

CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(_CHECKS) + "\n"


def _dups(table: str, keys: list[str]) -> str:
    cols = ", ".join(keys)
    value = " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys) if len(keys) > 1 else "TRUE"
    return (
        f"SELECT '{table}' AS \"table\", '{','.join(keys)}' AS key_name, {value} AS key_value, count(*) AS n "
        f"FROM {table} WHERE {nonnull} GROUP BY {cols} HAVING count(*) >= 2"
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _dups("dim_municipio", ["id_ibge"]),
    _dups("dim_tempo", ["id_tempo"]),
    _dups("dim_contas", ["cod_conta"]),
    _dups("fato_fiscal", ["id_fato"]),
    _dups("indicadores", ["id_desempenho"]),
    _dups("indicadores", ["id_ibge", "ano"]),
]) + "\n"


def _orphans(child: str, id_col: str, fk: str, parent: str, pk: str) -> str:
    return (
        f"SELECT '{child}' AS child_table, CAST({id_col} AS BIGINT) AS child_id, '{fk}' AS fk_column, "
        f"CAST({fk} AS VARCHAR) AS value FROM {child} "
        f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
    )


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join([
    _orphans("fato_fiscal", "id_fato", "id_ibge", "dim_municipio", "id_ibge"),
    _orphans("fato_fiscal", "id_fato", "id_tempo", "dim_tempo", "id_tempo"),
    _orphans("fato_fiscal", "id_fato", "cod_conta", "dim_contas", "cod_conta"),
    _orphans("indicadores", "id_desempenho", "id_ibge", "dim_municipio", "id_ibge"),
]) + "\n"

REPEATED_FACTS_SQL = """
SELECT min(id_fato) AS first_id_fato, count(*) AS n, list_sort(list(id_fato)) AS ids,
       CAST(valor * (count(*) - 1) AS DECIMAL(38,2)) AS excess
FROM fato_fiscal GROUP BY id_ibge, id_tempo, cod_conta, anexo_origem, estagio_orcamentario, valor
HAVING count(*) >= 2
"""

BLOCKED_ACCOUNT_DELETES_SQL = """
SELECT f.cod_conta, count(*) AS n_facts
FROM fato_fiscal f WHERE f.cod_conta IN (SELECT cod_conta FROM dim_contas) GROUP BY f.cod_conta
"""

_FACT_COLUMNS = "id_fato, id_ibge, id_tempo, cod_conta, anexo_origem, estagio_orcamentario, valor"

CASCADE_DELETE_MUNICIPALITIES_SQL = f"""
WITH reg AS (SELECT {truncated('cod_ibge')} AS id_ibge FROM entes WHERE esfera = 'M'),
gone AS (SELECT id_ibge FROM dim_municipio WHERE id_ibge NOT IN (SELECT id_ibge FROM reg WHERE id_ibge IS NOT NULL))
SELECT {_FACT_COLUMNS} FROM fato_fiscal WHERE id_ibge IS NULL OR id_ibge NOT IN (SELECT id_ibge FROM gone)
"""

CASCADE_DELETE_PERIODS_SQL = f"""
WITH gone AS (SELECT id_tempo FROM dim_tempo WHERE ano = (SELECT min(ano) FROM dim_tempo))
SELECT {_FACT_COLUMNS} FROM fato_fiscal WHERE id_tempo IS NULL OR id_tempo NOT IN (SELECT id_tempo FROM gone)
"""

FAILED_REQUESTS_TO_RETRY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id_ibge, ano, periodo ORDER BY fetched_at DESC, request_id DESC) AS k,
         count(*) OVER (PARTITION BY id_ibge, ano, periodo) AS attempts,
         count(*) FILTER (WHERE http_status = 200) OVER (PARTITION BY id_ibge, ano, periodo) AS n_ok
  FROM requisicoes
)
SELECT id_ibge, ano, periodo, attempts, http_status AS last_status, CAST(fetched_at AS TIMESTAMP) AS last_attempt
FROM r WHERE k = 1 AND n_ok = 0
"""

LATE_REQUESTS_SQL = """
WITH r AS (
  SELECT *, CAST(floor((epoch_us(fetched_at) - epoch_us(make_timestamp(
      CAST(ano + CASE WHEN periodo = 6 THEN 1 ELSE 0 END AS BIGINT),
      CAST(CASE WHEN periodo = 6 THEN 1 ELSE 2 * periodo + 1 END AS BIGINT), 1, 0, 0, 0)))
      / 86400000000.0) AS INTEGER) AS days_after_close
  FROM requisicoes WHERE http_status = 200
)
SELECT request_id, id_ibge, ano, periodo, CAST(fetched_at AS TIMESTAMP) AS fetched_at, days_after_close
FROM r WHERE days_after_close > 60
"""

MISSING_REPORTS_SQL = """
WITH c AS (SELECT DISTINCT id_ibge FROM requisicoes),
p AS (SELECT DISTINCT ano, periodo FROM requisicoes),
g AS (SELECT c.id_ibge, p.ano, p.periodo FROM c CROSS JOIN p),
got AS (SELECT DISTINCT id_ibge, ano, periodo FROM rreo_itens),
req AS (SELECT DISTINCT id_ibge, ano, periodo FROM requisicoes)
SELECT g.id_ibge, g.ano, g.periodo, req.id_ibge IS NOT NULL AS requested
FROM g
LEFT JOIN got ON g.id_ibge = got.id_ibge AND g.ano = got.ano AND g.periodo = got.periodo
LEFT JOIN req ON g.id_ibge = req.id_ibge AND g.ano = req.ano AND g.periodo = req.periodo
WHERE got.id_ibge IS NULL
"""

DELETE_MUNICIPALITIES_SQL = """
WITH gone AS (
  SELECT d.id_ibge FROM dim_municipio d LEFT JOIN fato_fiscal f ON d.id_ibge = f.id_ibge
  GROUP BY d.id_ibge ORDER BY count(f.id_fato) DESC, d.id_ibge LIMIT 1
),
r AS (
  SELECT 'dim_municipio' AS tabela, NULL::INTEGER AS id_tempo, id_ibge FROM dim_municipio
  UNION ALL SELECT 'indicadores', NULL, id_ibge FROM indicadores
  UNION ALL SELECT 'fato_fiscal', id_tempo, id_ibge FROM fato_fiscal
)
SELECT tabela, id_tempo, count(*) FILTER (WHERE coalesce(id_ibge IN (FROM gone), false)) AS removed,
       count(*) FILTER (WHERE NOT coalesce(id_ibge IN (FROM gone), false)) AS kept
FROM r GROUP BY tabela, id_tempo HAVING tabela != 'fato_fiscal' OR removed > 0
"""
