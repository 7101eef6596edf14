"""Raw-table registry, Parquet and CSV readers, and the JDBC copy."""

from bazaar.sources.registry import DEFAULT_REGISTRY, RAW_COLUMNS, RAW_TABLES, Registry
from bazaar.sources.tables import ExportFolder, conform, read_raw

__all__ = ["DEFAULT_REGISTRY", "RAW_COLUMNS", "RAW_TABLES", "Registry", "ExportFolder", "conform", "read_raw"]
