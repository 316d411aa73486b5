"""Source readers and table sinks."""

from retailrec.sources.sinks import (
    dataset_dir,
    ensure_checkpoint_dir,
    is_complete,
    out_path,
    output_root,
    write_table,
)
from retailrec.sources.tables import (
    EMBEDDINGS,
    HOLDOUT_LINES,
    MISSING_WORDS,
    NEWSLETTER_SUBSCRIBERS,
    POS_TRANSACTIONS,
    PRODUCT_EXPORT,
    SCHEMAS,
    WEB_ORDER_LINES,
    SchemaMismatch,
    check_schema,
    conform,
    missing_to_null,
    read_csv_exports,
    read_parquet_files,
    read_table,
    read_with_schema,
    stack_by_name,
    table_path,
)

__all__ = [
    "EMBEDDINGS",
    "HOLDOUT_LINES",
    "MISSING_WORDS",
    "NEWSLETTER_SUBSCRIBERS",
    "POS_TRANSACTIONS",
    "PRODUCT_EXPORT",
    "SCHEMAS",
    "WEB_ORDER_LINES",
    "SchemaMismatch",
    "check_schema",
    "conform",
    "dataset_dir",
    "ensure_checkpoint_dir",
    "is_complete",
    "missing_to_null",
    "out_path",
    "output_root",
    "read_csv_exports",
    "read_parquet_files",
    "read_table",
    "read_with_schema",
    "stack_by_name",
    "table_path",
    "write_table",
]
