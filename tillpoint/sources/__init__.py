"""Reading the sales tables and writing results."""

from tillpoint.sources.tables import read_sales, read_table
from tillpoint.sources.sinks import export_reports, materialize, write_table

__all__ = ["read_sales", "read_table", "export_reports", "materialize", "write_table"]
