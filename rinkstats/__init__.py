"""Load, validate and analyse ice-hockey game feeds on Apache Spark."""

from rinkstats.functions.labels import Labels
from rinkstats.session import build_session
from rinkstats.sources.feeds import Feeds
from rinkstats.sources.warehouse import Warehouse
from rinkstats.tables import FeedTables, StoredTables

__all__ = [
    "FeedTables",
    "Feeds",
    "Labels",
    "StoredTables",
    "Warehouse",
    "build_session",
]
