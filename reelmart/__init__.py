"""PySpark reports, customer models and table maintenance for a film-rental chain."""

from reelmart.session import build_session
from reelmart.sources.normalized import open_normalized
from reelmart.sources.publishing import read_published
from reelmart.sources.tables import Tables, open_tables

__all__ = [
    "Tables",
    "build_session",
    "open_normalized",
    "open_tables",
    "read_published",
]
