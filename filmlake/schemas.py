"""Schemas for the five sources, the stored tables, the film documents and the feeds."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

Tables = dict[str, DataFrame]
YearRange = tuple[int, int]

# Position of a row in its source file. "First" and "last" always refer to this ordering.
ROW_NO = "row_no"

# Inclusive range of release years that strict cleaning keeps.
STUDY_YEARS: YearRange = (1998, 2013)

# Minimum number of films for a studio to count as major.
MAJOR_STUDIO_MIN_FILMS = 20

# Column names differ between sources; a role is the canonical name that they map to.
ROLE_TYPES = {
    "id": "bigint",
    "title": "string",
    "year": "int",
    "rating": "double",
    "genre": "string",
    "genre_score": "double",
    "studio": "string",
}

# Numeric roles that cleaning depends on. Ratings and scores are only needed for the retained rows.
KEY_ROLES = ("id", "year")

# Flag column on rows parsed from text: true if no field was missing and the id and year are valid,
# otherwise null. When it is true, a null rating or score means the raw value was not numeric.
ALL_FIELDS_FILLED = "all_fields_filled"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_bytes`` limits the UTF-8 length of stored text."""

    name: str
    type: str
    role: str
    max_bytes: int | None = None
    required: bool = True

    @property
    def is_text(self) -> bool:
        return self.type == "string"


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and constraints. A child table's ``id`` is a foreign key to ``movies``."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    is_child: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def roles(self) -> dict[str, str]:
        """Mapping from role to column name."""
        return {field.role: field.name for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


MOVIES = TableSpec(
    "movies",
    key=("id",),
    fields=(
        Field("id", "bigint", "id"),
        Field("name", "string", "title", max_bytes=200),
        Field("date", "double", "year"),
        Field("scaled_rating", "double", "rating"),
    ),
)
GENRES = TableSpec(
    "genres",
    key=("id", "genre"),
    fields=(
        Field("id", "bigint", "id"),
        Field("genre_score", "double", "genre_score"),
        Field("genre", "string", "genre", max_bytes=200),
    ),
    is_child=True,
)
STUDIOS = TableSpec(
    "studios",
    key=("id", "studio"),
    fields=(
        Field("id", "bigint", "id"),
        Field("studio", "string", "studio", max_bytes=200),
    ),
    is_child=True,
)
IMDB = TableSpec(
    "imdb",
    key=("name", "year"),
    fields=(
        Field("genre_score", "double", "genre_score"),
        Field("name", "string", "title", max_bytes=200),
        Field("scaled_score", "double", "rating"),
        Field("genre", "string", "genre", max_bytes=100, required=False),
        Field("year", "bigint", "year"),
        Field("company", "string", "studio", max_bytes=200),
    ),
)
RT = TableSpec(
    "rt",
    key=("movie_title", "year"),
    fields=(
        Field("movie_title", "string", "title", max_bytes=200),
        Field("year", "bigint", "year"),
        Field("genre_score", "double", "genre_score"),
        Field("genre_split", "string", "genre", max_bytes=200, required=False),
        Field("scaled_audience_rating", "double", "rating"),
        Field("studio_name", "string", "studio", max_bytes=200),
    ),
)

SOURCES = {spec.name: spec for spec in (MOVIES, GENRES, STUDIOS, IMDB, RT)}
BASE_SOURCES = ("movies", "genres", "studios")
CHILD_SOURCES = ("genres", "studios")
EXTERNAL_SOURCES = ("imdb", "rt")
TITLED_SOURCES = ("movies", "imdb", "rt")

# Stored tables use their source schemas, except that a film's date becomes an integer release year.
TABLES = {
    **SOURCES,
    "movies": replace(
        MOVIES,
        fields=tuple(
            Field("release_year", "int", "year") if field.role == "year" else field
            for field in MOVIES.fields
        ),
    ),
}

# Derived tables that updates write alongside the stored films. Reloading the films invalidates them.
APPLIED_CHANGES = "applied_changes"
REJECTED_CHANGES = "rejected_changes"
YEARLY_FIGURES = "yearly_figures"
DERIVED_TABLES = {"movies": (APPLIED_CHANGES, REJECTED_CHANGES, YEARLY_FIGURES)}

GENRE_TYPE = "struct<name: string, genre_score: int>"

DOCUMENT_TYPES = {
    "letterboxd_id": "bigint",
    "title": "string",
    "release_year": "int",
    "match_key": "string",
    "ratings": (
        "struct<letterboxd: struct<scaled_rating: double>,"
        " imdb_movies: struct<scaled_score: double>,"
        " rotten_tomatoes: struct<scaled_audience_rating: double>>"
    ),
    "genres": (
        f"struct<letterboxd: array<{GENRE_TYPE}>, imdb_movies: {GENRE_TYPE},"
        f" rotten_tomatoes: array<{GENRE_TYPE}>>"
    ),
    "genre_summary": "struct<avg_genre_score: double, category: string>",
    "studios": "array<string>",
    "source_metadata": "struct<imdb_movies_company: string, rotten_tomatoes_studio_name: string>",
    "source_flags": (
        "struct<has_letterboxd: boolean, has_imdb_movies: boolean, has_rotten_tomatoes: boolean>"
    ),
}

# Stored documents also have a ``doc_id``, which increases monotonically in insertion order.
STORED_DOCUMENT_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in {"doc_id": "bigint", **DOCUMENT_TYPES}.items()
)

# The field that holds each platform's rating inside ``ratings``.
RATING_FIELDS = {
    "letterboxd": "scaled_rating",
    "imdb_movies": "scaled_score",
    "rotten_tomatoes": "scaled_audience_rating",
}

# Schemas of the Parquet input tables in a data directory.
INPUT_SCHEMAS = {
    **{f"raw_{name}": f"{ROW_NO} bigint, {spec.ddl}" for name, spec in SOURCES.items()},
    "film_docs": STORED_DOCUMENT_SCHEMA,
    "csv_records": "row_no bigint, source string, file_name string, header string, record string",
    "csv_files": "file_no bigint, delivery string, source string, file_name string, content string",
    "movie_changes": (
        "change_id bigint, id bigint, deleted boolean, name string, date double,"
        " scaled_rating double, changed_at timestamp, logged_at timestamp"
    ),
    "rating_feed": (
        "update_id bigint, platform string, title string, year bigint, rating double,"
        " seen_at timestamp, logged_at timestamp"
    ),
    "title_pairs": (
        "pair_id bigint, left_title string, left_year bigint, left_studio string,"
        " left_rating double, right_title string, right_year bigint, right_studio string,"
        " right_rating double, same_film boolean"
    ),
}
