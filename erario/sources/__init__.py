"""Table readers, saved-response scans and the snapshot warehouse."""

from erario.sources.responses import scan_budget_reports, scan_entities
from erario.sources.tables import TableFolder, read_table, spread, table_path
from erario.sources.warehouse import Warehouse

__all__ = ["TableFolder", "Warehouse", "read_table", "scan_budget_reports", "scan_entities", "spread", "table_path"]
