"""Sources and sinks: Parquet source tables, CSV interchange files, key sets, SQL extracts, shared storage."""

from millrace.sources.interchange import as_interchange_text, read_interchange, write_interchange
from millrace.sources.keys import EmptyKeySetError, MissingColumnError, find_column, key_set, require_non_empty, union_key_sets
from millrace.sources.sql_extract import sql_extract
from millrace.sources.storage import materialize, new_run_dir, path_exists, shared_root, write_table
from millrace.sources.tables import SOURCE_TABLES, Sources, read_source, table_path

__all__ = [
    "SOURCE_TABLES",
    "EmptyKeySetError",
    "MissingColumnError",
    "Sources",
    "as_interchange_text",
    "find_column",
    "key_set",
    "materialize",
    "new_run_dir",
    "path_exists",
    "read_interchange",
    "read_source",
    "require_non_empty",
    "shared_root",
    "sql_extract",
    "table_path",
    "union_key_sets",
    "write_interchange",
    "write_table",
]
