"""Table readers and writers: Parquet tables, snapshots and workbook folders."""

from fleetcost.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
