"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

from __future__ import annotations

from erario.plans.loading_sql import FUNNEL, NEW_FACTS
from erario.plans.reports_sql import facts_view

# The continuous load ends with exactly the batch load's facts.
STREAM_LOAD_FISCAL_SQL = NEW_FACTS

STREAM_LOAD_FUNNEL_SQL = FUNNEL + """
SELECT request_id, received, liquidated, selected, written, stop FROM f
"""

STREAM_SPEND_BY_MUNICIPALITY_SQL = f"""
WITH {facts_view()}
SELECT id_ibge, nome_municipio, CAST(sum(valor) AS DECIMAL(38,2)) AS total FROM d WHERE detail
GROUP BY id_ibge, nome_municipio
"""
