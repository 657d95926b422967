"""Generate a small edge-case dataset with ties, duplicates, hot keys, nulls and boundary values.

All data is synthetic, including the deliberately malformed CSV text.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

from filmlake.schemas import SOURCES
from tests.support import timestamp_at, write_tables

TITLES = [
    *[
        "Blue Hour",
        "Blue Hours",
        "Bleu Hour",
        "Salt & Pepper",
        "Salt and Pepper",
        "Dusk-Ferry",
    ],
    *[
        "Café Nord",
        "Cafe Nord",
        "A",
        "AB",
        "İz \N{KELVIN SIGN}",
        "The Long Way Round the Bay",
    ],
    *[
        "The Long Way Round the Bay 2",
        'Say "Hi", Mo',
        "Two\nLines",
        "Back\\slash",
        "NA",
    ],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "　\x1f",
    "???",
    "七人",
    "\U0001f3ac",
    "～",
    "a\rb",
    "c\r\nd",
]
GENRES = ["Drama", "Comedy", "Horror", "War", "Music"]
MISSING_NUMBERS = [None, math.nan]
CSV_NUMBERS = ["", " 7 ", *"NA inf 0,62 3d .5 5. 2e3 -0.7 1e19 1e999 ٣".split()]


class EdgeCaseGenerator:
    """Sample values from small pools so that keys collide often."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def usually(self, value, edge_cases, probability: float = 0.06):
        return self.pick(edge_cases) if self.random.random() < probability else value

    def text(self, pool):
        text = self.pick(pool)
        variants = [text.upper(), f"{text} ", f"\xa0{text}\t", text.replace(" ", "  ")]
        return self.usually(self.usually(text, variants, 0.15), EDGE_CASE_TEXTS)

    def id(self):
        return self.usually(
            self.usually(self.random.randrange(150), [1], 0.25), [None, -5, 2**40]
        )

    def title(self):
        return self.text(TITLES)

    def year(self):
        typical_year = self.pick(
            [1997, 1998, 1999, 2000, 2002, 2005, 2009, 2011, 2013, 2014]
        )
        return self.usually(typical_year, [None, 0, -1, 2**31 - 1, 2**31, 2003, 2007])

    def date(self):
        year = self.year()
        edge_case_dates = [math.nan, 2013.5, 1997.9, 2005.5, -0.5, math.inf]
        return self.usually(year and float(year), edge_case_dates)

    def rating(self):
        return self.usually(
            self.random.randrange(17) / 16, [*MISSING_NUMBERS, 4.5, -0.25, -0.0]
        )

    def genre(self):
        return self.text(GENRES)

    def genre_score(self):
        return self.usually(
            self.pick([-1.0, -0.5, 0.0, 0.5, 1.0, 1.5]), [*MISSING_NUMBERS, 3e9, 2e9]
        )

    def studio(self):
        small_studios = [f"Studio {self.random.randrange(90)}"] * 4
        return self.text(["Giant", "Giant", "Large", "Drama", *small_studios])

    def source_row(self, source: str) -> tuple:
        fields = SOURCES[source].fields
        return tuple(
            getattr(self, "date" if f.name == "date" else f.role)() for f in fields
        )

    def csv_field(self, value) -> str:
        text = "" if value is None else str(value)
        if isinstance(value, str):
            text = self.usually(text, ["é" * 50, "é" * 51, "é" * 100, "é" * 101, " NA"])
        else:
            text = self.usually(text, CSV_NUMBERS)
        should_quote = (
            any(char in text for char in ',"\r\n') or self.random.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def csv_record(self) -> tuple:
        source = self.pick(list(SOURCES))
        style = self.usually(self.random.randrange(3), [3, 4, 5, 6])
        names = SOURCES[source].columns
        fields = [self.csv_field(value) for value in self.source_row(source)]
        if style == 1:
            names, fields = [f'" {name.upper()}"' for name in reversed(names)], fields[
                ::-1
            ]
        elif style == 2:
            names, fields = [*names, "Länge", names[0]], [
                *fields,
                self.usually("90", [""]),
                "0",
            ]
        header = {3: "", 4: 'id,"name', 5: "id, ,other", 6: '""'}.get(
            style, ",".join(names)
        )
        record = ",".join(fields)
        malformed = [
            "",
            f'{record}"',
            f"{record},",
            f"{record}\n",
            f'"a"b{record}',
            fields[0],
            '""',
        ]
        source = self.usually(source, ["Movies", "other"], 0.02)
        return source, f"part-{style}.csv", header, self.usually(record, malformed)

    def document(self, doc_id: int) -> dict:
        def maybe_null(value):
            return self.usually(value, [None], 0.12)

        def make_list(factory):
            return maybe_null(
                [maybe_null(factory()) for _ in range(self.random.randrange(5))]
            )

        def make_genre():
            return {
                "name": self.genre(),
                "genre_score": maybe_null(self.pick([-1, 0, 1, 2**31 - 1])),
            }

        title = self.title()
        year = maybe_null(self.pick([1997, 1998, 2005, 2013, -1]))
        flags = ["has_letterboxd", "has_imdb_movies", "has_rotten_tomatoes"]
        ratings = {
            "letterboxd": maybe_null({"scaled_rating": self.rating()}),
            "imdb_movies": maybe_null({"scaled_score": self.rating()}),
            "rotten_tomatoes": maybe_null(
                {"scaled_audience_rating": 0.1 if year == -1 else self.rating()}
            ),
        }
        genres = {
            "letterboxd": make_list(make_genre),
            "imdb_movies": maybe_null(make_genre()),
            "rotten_tomatoes": make_list(make_genre),
        }
        category = self.pick(
            ["emotionally_positive", "fear_based", "neutral", "Neutral", None]
        )
        company_fields = ["imdb_movies_company", "rotten_tomatoes_studio_name"]
        return {
            "doc_id": doc_id,
            "letterboxd_id": maybe_null(self.id()),
            "title": title,
            "release_year": year,
            "match_key": self.usually(f"{title}_{year}".lower(), [None], 0.3),
            "ratings": maybe_null(ratings),
            "genres": maybe_null(genres),
            "genre_summary": maybe_null(
                {"avg_genre_score": self.genre_score(), "category": category}
            ),
            "studios": make_list(self.studio),
            "source_metadata": maybe_null(
                {name: self.studio() for name in company_fields}
            ),
            "source_flags": maybe_null(
                {flag: maybe_null(self.random.random() < 0.8) for flag in flags}
            ),
        }

    def times(self) -> tuple:
        """Return an event time and an ingestion time, coarse-grained so that timestamps tie."""
        ingested_at = 12 * self.random.randrange(40)
        delay = self.pick([0, 0, 12, 24, 36, 48, 48.001, 240, -1])
        return self.usually(timestamp_at(ingested_at - delay), [None]), timestamp_at(
            ingested_at
        )

    def change(self, change_id: int) -> tuple:
        values = self.usually(
            self.source_row("movies")[1:], [("Same", 2000.0, 0.5)], 0.3
        )
        return change_id, self.id(), self.random.random() < 0.2, *values, *self.times()

    def update(self, update_id: int) -> tuple:
        platform = self.usually(self.pick(["imdb", "rt"]), ["IMDB", ""])
        film = self.usually((self.title(), self.year()), [("Blue Hour", 1999)], 0.3)
        return update_id, platform, *film, self.rating(), *self.times()

    def pair(self, pair_id: int) -> tuple:
        left, right = (
            (self.title(), self.year(), self.studio(), self.rating()) for _ in range(2)
        )
        is_match = self.random.random() < 0.5
        return (
            pair_id,
            *left,
            *(left if is_match else right),
            self.usually(is_match, [None], 0.25),
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def numbered(self, source: str, count: int) -> list[dict]:
        """Generate source rows with non-contiguous, unordered row numbers."""
        names = ["row_no", *SOURCES[source].columns]
        row_numbers = self.random.sample(range(-5, 3 * count), count)
        return [
            dict(zip(names, (row_no, *self.source_row(source))))
            for row_no in row_numbers
        ]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables. The table of whole CSV files is tested separately and stays empty."""
    generator = EdgeCaseGenerator(seed)
    row_counts = {"movies": 300, "genres": 500, "studios": 700, "imdb": 250, "rt": 400}
    return write_tables(
        data_dir,
        **{
            f"raw_{source}": generator.numbered(source, count)
            for source, count in row_counts.items()
        },
        csv_records=[generator.csv_record() for _ in range(1200)],
        film_docs=[generator.document(3 * i) for i in range(300)],
        movie_changes=generator.with_copies([generator.change(i) for i in range(200)]),
        rating_feed=generator.with_copies([generator.update(i) for i in range(500)]),
        title_pairs=[generator.pair(i) for i in range(120)],
    )
