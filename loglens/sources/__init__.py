"""Readers and writers at the edges of every job."""

from loglens.sources.files import read_raw_log_files
from loglens.sources.jdbc import (
    read_block_activity_from_database,
    read_jdbc_query,
    read_jdbc_table,
    write_jdbc,
)
from loglens.sources.sinks import (
    load_batches,
    materialize,
    publish_view,
    replace_table,
    shared_folder,
    table_location,
    truncate_and_load,
)
from loglens.sources.tables import (
    choose_label_columns,
    read_block_labels,
    read_block_labels_csv,
    read_log_lines,
    read_log_table,
    read_table,
)

__all__ = [
    "choose_label_columns", "load_batches", "materialize", "publish_view",
    "read_block_activity_from_database", "read_block_labels", "read_block_labels_csv",
    "read_jdbc_query", "read_jdbc_table", "read_log_lines", "read_log_table",
    "read_raw_log_files", "read_table", "replace_table", "shared_folder", "table_location",
    "truncate_and_load", "write_jdbc",
]
