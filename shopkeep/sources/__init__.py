"""Sources and sinks: typed table scans, inline rows, series, database transfer."""

from shopkeep.sources.tables import (SchemaMismatch, check_schema, distinct_rows, inline_rows,
                                     load_distinct, load_many, load_table, series, table_path)

__all__ = ["SchemaMismatch", "check_schema", "distinct_rows", "inline_rows", "load_distinct",
           "load_many", "load_table", "series", "table_path"]
