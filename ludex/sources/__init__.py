from ludex.sources.feeds import stream_table
from ludex.sources.snapshots import current_version, read_current, write_and_reload, write_snapshot
from ludex.sources.store import SchemaMismatch, Store, load_store, read_table, table_path

__all__ = [
    "SchemaMismatch", "Store", "current_version", "load_store", "read_current", "read_table",
    "stream_table", "table_path", "write_and_reload", "write_snapshot",
]
