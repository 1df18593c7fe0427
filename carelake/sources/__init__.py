"""Reading and writing the table store, the admissions feed and the run log."""

from carelake.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
