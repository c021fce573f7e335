"""Table schemas, readers and snapshot writers."""

from cinedine.sources.catalogue import (
    SCHEMAS,
    TABLE_NAMES,
    Catalogue,
    read_table,
    check_schema,
)
from cinedine.sources.snapshots import scratch_dir, write_snapshot, checkpoint_dir

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "Catalogue",
    "read_table",
    "check_schema",
    "scratch_dir",
    "write_snapshot",
    "checkpoint_dir",
]
