"""Jobs that incrementally update stored tables and documents without a full reload."""

from filmlake.maintenance.documents import (
    compact_documents,
    refresh_document_ratings,
    relink_changed_films,
)
from filmlake.maintenance.history import movie_history, ratings_as_of
from filmlake.maintenance.migration import documents_to_tables
from filmlake.maintenance.tables import (
    cascade_delete,
    merge_csv_delivery,
    merge_movie_changes,
)

__all__ = [
    "cascade_delete",
    "compact_documents",
    "documents_to_tables",
    "merge_csv_delivery",
    "merge_movie_changes",
    "movie_history",
    "ratings_as_of",
    "refresh_document_ratings",
    "relink_changed_films",
]
