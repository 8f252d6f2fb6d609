"""Fixed schemas of the raw inputs and the warehouse tables.

Raw payload fields are nullable text so that dirty values reach the
cleaning operators instead of failing the read. Reading with a fixed
schema also avoids a schema-inference pass over the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _B, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Entity registry, one row per item of its response.
ENTES = _struct(
    ("cod_ibge", _S), ("ente", _S), ("capital", _S), ("regiao", _S), ("uf", _S), ("esfera", _S),
    ("exercicio", _S), ("populacao", _S), ("cnpj", _S), ("item_pos", _I),
)
ENTITY_ITEM = _struct(*[(f.name, f.dataType) for f in ENTES.fields if f.name != "item_pos"])

# One row per report request.
REQUISICOES = _struct(
    ("request_id", _L), ("id_ibge", _L), ("ano", _I), ("periodo", _I), ("demonstrativo", _S),
    ("http_status", _I), ("fetched_at", _TS),
)

# One row per item of a successful report response.
REPORT_PAYLOAD_FIELDS = (
    "exercicio", "demonstrativo", "anexo", "rotulo", "coluna", "cod_conta", "co_conta", "conta", "valor",
)
RREO_ITENS = _struct(
    ("request_id", _L), ("id_ibge", _L), ("ano", _I), ("periodo", _I), ("item_pos", _I), ("fetched_at", _TS),
    *[(name, _S) for name in REPORT_PAYLOAD_FIELDS],
)
REPORT_ITEM = _struct(*[(name, _S) for name in REPORT_PAYLOAD_FIELDS])

DIM_MUNICIPIO = _struct(
    ("id_ibge", _L), ("nome_municipio", _S), ("uf", _S), ("populacao", _I), ("porte_municipio", _S), ("cnpj", _S),
)
DIM_TEMPO = _struct(("id_tempo", _I), ("ano", _I), ("periodo_cod", _I), ("periodo_rotulo", _S))
ACCOUNT_FLAGS = (
    "is_base_receita_25", "is_despesa_mde", "is_fundeb_70", "is_despesa_saude", "is_bloco_assistencia",
    "is_gasto_pessoal",
)
DIM_CONTAS = _struct(("cod_conta", _S), ("nome_conta", _S), *[(flag, _B) for flag in ACCOUNT_FLAGS])
FATO_FISCAL = _struct(
    ("id_fato", _L), ("id_ibge", _L), ("id_tempo", _I), ("cod_conta", _S), ("anexo_origem", _S),
    ("estagio_orcamentario", _S), ("valor", T.DecimalType(20, 2)),
)
# The report line that an incrementally loaded fact came from, stored beside the fact.
FACT_SOURCE = _struct(("request_id", _L), ("item_pos", _I))
# Requests that incremental loads and the load monitor are done with.
FINISHED_REQUESTS = _struct(("request_id", _L))
# Revenue and health facts for the audits of legal minimums, keyed by report line.
FATO_AUDITORIA = _struct(
    ("request_id", _L), ("item_pos", _I), *[(f.name, f.dataType) for f in FATO_FISCAL.fields if f.name != "id_fato"],
)
INDICADORES = _struct(
    ("id_desempenho", _L), ("id_ibge", _L), ("ano", _I), ("total_matriculas_rede_municipal", _L),
    ("nota_ideb_anos_iniciais", _D), ("nota_ideb_anos_finais", _D), ("taxa_aprovacao_media", _D),
    ("nivel_socioeconomico_inse", _D), ("cobertura_atencao_basica", _D), ("idhm_longevidade", _D),
    ("familias_cadastro_unico", _L), ("total_servidores_ativos", _L),
)

# Warehouse indicator table, in the types its measures are kept in.
FATO_INDICADORES = _struct(
    ("id_desempenho", _L), ("id_ibge", _L), ("ano", _I), ("total_matriculas_rede_municipal", _I),
    ("nota_ideb_anos_iniciais", T.DecimalType(3, 1)), ("nota_ideb_anos_finais", T.DecimalType(3, 1)),
    ("taxa_aprovacao_media", T.DecimalType(5, 2)), ("nivel_socioeconomico_inse", T.DecimalType(4, 2)),
    ("cobertura_atencao_basica", T.DecimalType(5, 2)), ("idhm_longevidade", T.DecimalType(4, 3)),
    ("familias_cadastro_unico", _I), ("total_servidores_ativos", _I),
)

# School indicators as the published sheets give them.
INDICADORES_ESCOLARES = _struct(
    ("id_ibge", _L), ("ano", _I), ("total_matriculas_rede_municipal", _L), ("nota_ideb_anos_iniciais", _D),
    ("nota_ideb_anos_finais", _D), ("taxa_aprovacao_media", _D), ("nivel_socioeconomico_inse", _D),
)

# Per-request load monitor rows.
LOAD_FUNNEL = _struct(
    ("request_id", _L), ("id_ibge", _L), ("ano", _I), ("periodo", _I), ("http_status", _I), ("received", _L),
    ("liquidated", _L), ("selected", _L), ("written", _L), ("stop", _S),
)
# Running education spend per municipality.
SPEND_TOTALS = _struct(("id_ibge", _L), ("nome_municipio", _S), ("total", T.DecimalType(38, 2)))

TABLES: dict[str, T.StructType] = {
    "entes": ENTES,
    "requisicoes": REQUISICOES,
    "rreo_itens": RREO_ITENS,
    "dim_municipio": DIM_MUNICIPIO,
    "dim_tempo": DIM_TEMPO,
    "dim_contas": DIM_CONTAS,
    "fato_fiscal": FATO_FISCAL,
    "indicadores": INDICADORES,
    "fato_indicadores": FATO_INDICADORES,
    "indicadores_escolares": INDICADORES_ESCOLARES,
    "fato_auditoria": FATO_AUDITORIA,
    "load_funnel": LOAD_FUNNEL,
    "loaded_requests": FINISHED_REQUESTS,
    "monitored_requests": FINISHED_REQUESTS,
    "spend_totals": SPEND_TOTALS,
    # Report lines that a stream has read and whose request cannot be dealt with yet.
    "waiting_fact_lines": RREO_ITENS,
    "waiting_funnel_lines": RREO_ITENS,
}

# Warehouse types of the indicator measures, and the integer counts.
INDICATOR_DECIMALS: dict[str, tuple[int, int]] = {
    "nota_ideb_anos_iniciais": (3, 1),
    "nota_ideb_anos_finais": (3, 1),
    "taxa_aprovacao_media": (5, 2),
    "nivel_socioeconomico_inse": (4, 2),
    "cobertura_atencao_basica": (5, 2),
    "idhm_longevidade": (4, 3),
}
INDICATOR_COUNTS = ("total_matriculas_rede_municipal", "familias_cadastro_unico", "total_servidores_ativos")
