"""Find record boundaries in a byte range of a CSV file. Runs inside executor tasks.

At the start of a line, the parser is either inside a quoted field or between records. Only runs of
consecutive quotes change this state, and the rules need no backtracking:

- an even-length run leaves the state unchanged;
- an odd-length run after a comma or line break toggles the state, opening or closing a field;
- any other odd-length run closes the open field or is literal text. Either way, the parser ends up
  outside quotes.

CR and LF are both line terminators, so CRLF produces an empty line, which is skipped as usual.
"""

from __future__ import annotations

import codecs
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_TAB, _LF, _CR, _SPACE, _QUOTE, _COMMA = b'\t\n\r ",'
_LINE_END = re.compile(b"[\r\n]")
_LOOKAHEAD_BYTES = 1 << 13


class RecordOffsets(NamedTuple):
    """Record start and end offsets. A record that extends past the chunk has no end offset."""

    starts: np.ndarray
    ends: np.ndarray
    ends_inside: bool


class LineChunk:
    """The complete lines that start in a byte range, as raw ``data`` and its file ``offset``."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self.offset = _find_line_start(file, start, stop)
        self.end = self.offset
        if start == 0 or self.offset < stop:
            self.end = _find_line_start(file, stop, file.size())
        self.data = file.read_at(self.end - self.offset, self.offset)

        # The sentinel newline terminates the last line and, at index -1, also precedes the first.
        byte_values = np.frombuffer(self.data + b"\n", np.uint8)
        is_line_break = (byte_values == _LF) | (byte_values == _CR)
        self._ends = np.flatnonzero(is_line_break)
        self._starts = np.append(0, self._ends[:-1] + 1)
        is_whitespace = is_line_break | (byte_values == _SPACE) | (byte_values == _TAB)
        self._has_text = ~np.logical_and.reduceat(is_whitespace, self._starts)

        quote_offsets = np.flatnonzero(byte_values == _QUOTE)
        run_indices = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_run_offsets = quote_offsets[
            run_indices[np.diff(run_indices, append=len(quote_offsets)) % 2 == 1]
        ]
        is_reset = np.append(
            False,
            ~is_line_break[odd_run_offsets - 1]
            & (byte_values[odd_run_offsets - 1] != _COMMA),
        )
        # At each line end: the cumulative odd-run count, and the last run that reset to unquoted.
        self._runs = np.searchsorted(odd_run_offsets, self._ends)
        self._closed = np.maximum.accumulate(is_reset * np.arange(len(is_reset)))[
            self._runs
        ]

    def is_utf8(self) -> bool:
        try:
            self.data.decode()
        except UnicodeDecodeError:
            return False
        return True

    def _open_after(self, inside: bool) -> np.ndarray:
        return (self._runs - self._closed + (inside & (self._closed == 0))) % 2 == 1

    def records(self, inside: bool) -> RecordOffsets:
        """Return the offsets of the records that start in this chunk.

        ``inside`` indicates whether the chunk begins inside a quoted field.
        """
        in_quotes = self._open_after(inside)
        starts = self._starts[self._has_text & ~np.append(inside, in_quotes[:-1])]
        ends = self._ends[self._has_text & ~in_quotes]
        return RecordOffsets(starts, ends[int(inside) :], bool(in_quotes[-1]))

    def rest_of_record(self) -> bytes | None:
        """Return the rest of a record begun in an earlier chunk, or None if it does not end here."""
        ends = self._ends[~self._open_after(inside=True)]
        return self.data[: ends[0]] if len(ends) else None


def read_records(file: pa.NativeFile, start: int, stop: int, inside: bool) -> pa.Array:
    """Return the records that start in a byte range, reading past ``stop`` to finish the last."""
    chunk = LineChunk(file, start, stop)
    starts, ends, _ = chunk.records(inside)
    data = chunk.data
    if len(ends) < len(starts):
        data += _read_record_remainder(file, chunk.end)
        ends = np.append(ends, len(data))
    # Segments alternate between gaps and records, so the records are at the odd indices.
    offsets = np.append(0, np.column_stack([starts, ends]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return segments.take(np.arange(1, len(segments), 2)).cast(pa.string())


def _read_record_remainder(file: pa.NativeFile, start: int) -> bytes:
    parts = []
    while start < file.size():
        chunk = LineChunk(file, start, start + _LOOKAHEAD_BYTES)
        if (remainder := chunk.rest_of_record()) is not None:
            return b"".join([*parts, remainder])
        parts.append(chunk.data)
        start = chunk.end
    raise EOFError("a file has changed while it was being read")


def _find_line_start(file: pa.NativeFile, start: int, limit: int) -> int:
    """Return the first line start at or after ``start``, or ``limit`` if none comes before it."""
    if start == 0:
        return len(codecs.BOM_UTF8) if file.read_at(3, 0) == codecs.BOM_UTF8 else 0
    limit = min(limit, file.size())
    for offset in range(start - 1, limit, _LOOKAHEAD_BYTES):
        if match := _LINE_END.search(
            file.read_at(min(_LOOKAHEAD_BYTES, limit - offset), offset)
        ):
            return offset + match.end()
    return limit
