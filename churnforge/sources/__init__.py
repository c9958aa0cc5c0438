"""Reading raw feeds under declared schemas and writing warehouse tables."""

from churnforge.sources.feeds import read_csv, read_feed, write_csv
from churnforge.sources.store import TableStore, checkpoint_dir, materialize

__all__ = ["TableStore", "checkpoint_dir", "materialize", "read_csv", "read_feed", "write_csv"]
