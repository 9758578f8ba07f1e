"""Feed readers, schemas and stored-table writers."""

from shopledger.sources.feeds import (
    FeedSource, MissingColumnError, bind_schema, read_csv, read_feed, read_feeds, read_parquet,
)
from shopledger.sources.tables import (
    TableNotBuiltError, list_snapshots, read_mart, read_snapshot, resolve_snapshot, write_csv,
    write_mart, write_snapshot, write_text_atomically,
)

__all__ = [
    "FeedSource", "MissingColumnError", "bind_schema", "read_csv", "read_feed", "read_feeds",
    "read_parquet", "TableNotBuiltError", "list_snapshots", "read_snapshot",
    "resolve_snapshot", "write_snapshot", "write_text_atomically", "read_mart", "write_mart",
    "write_csv",
]
