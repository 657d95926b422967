"""Character-by-character reference CSV parser used to validate the split-based reader."""

from __future__ import annotations

import math
import re

from filmlake.functions.csv_text import NULL_TOKENS
from filmlake.schemas import ROLE_TYPES, SOURCES


def parse(content: str) -> list[list[str]] | None:
    """Return the fields of the header and each record, or None if a quote is unclosed."""
    records = []
    fields = [""]
    line = ""
    state = "field start"
    for character in content.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if character == '"' and state in ("field start", "quoted"):
            state = "quoted" if state == "field start" else "after quote"
        elif state == "quoted" or (character, state) == ('"', "after quote"):
            fields[-1], state = fields[-1] + character, "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "field start"
        elif character in "\r\n":
            records += [fields] * bool(line.strip(" \t"))
            fields, line, state = [""], "", "field start"
            continue
        else:
            fields[-1], state = fields[-1] + character, "plain"
        line += character
    return None if state == "quoted" else records


def parse_source_records(source: str, content: str) -> list[tuple]:
    """Return ``record_no``, ``status`` and the raw value of each role for each record in a file."""
    null_values = [None] * len(ROLE_TYPES)
    if not (rows := parse(content)):
        return [(0, "unreadable", *null_values)]
    header = [name.strip().lower() for name in rows[0]]
    records = []
    for record_no, row in enumerate(rows[1:], 1):
        fields = [None if text in NULL_TOKENS else text for text in row]
        fields_by_name = dict(reversed(list(zip(header, fields))))
        values = [
            fields_by_name.get(SOURCES[source].roles.get(role)) for role in ROLE_TYPES
        ]
        status = (
            "incomplete" if None in fields or len(row) < len(header) else "complete"
        )
        records.append(
            (
                record_no,
                *(
                    ("malformed", *null_values)
                    if row[len(header) :]
                    else (status, *values)
                ),
            )
        )
    return records


def parse_number(text: str) -> float | None:
    """Parse decimal or scientific notation, returning None if invalid or non-finite."""
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    )
    return float(text) if is_number and math.isfinite(float(text)) else None
