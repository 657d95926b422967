"""Jobs that build, store, search and export the nested film documents."""

from filmlake.documents.exporting import document_json_roundtrip, export_films_csv
from filmlake.documents.loading import (
    csv_to_documents,
    document_append,
    load_documents_lenient,
    load_documents_strict,
)
from filmlake.documents.lookups import document_layout, studio_film_lookup
from filmlake.documents.nesting import nest_genres, nest_studios, unnest_document_genres

__all__ = [
    "csv_to_documents",
    "document_append",
    "document_json_roundtrip",
    "document_layout",
    "export_films_csv",
    "load_documents_lenient",
    "load_documents_strict",
    "nest_genres",
    "nest_studios",
    "studio_film_lookup",
    "unnest_document_genres",
]
