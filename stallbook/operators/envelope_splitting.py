"""Validate an envelope's JSON syntax and extract the raw JSON of each order. Runs on executors.

Spark's built-in JSON functions cannot handle every file: a VARIANT is limited to 128 MiB, and `from_json` rounds
long numbers. Python's JSON scanner therefore finds the order boundaries, and Spark parses each order separately.
"""

import json
import re
import sys
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT_COLUMNS = {
    "verdict": "string",
    "stated_day": "string",
    "pos": "int",
    "element": "string",
}
_ELEMENT_TYPES = (pa.string(), pa.string(), pa.int32(), pa.string())
_ROWS_PER_BATCH = 4096
_NEXT_CHARACTER = re.compile(r"[ \t\n\r]*(.?)", re.DOTALL)


class Envelope(NamedTuple):
    """The result of parsing one file.

    Attributes:
        verdict: 'ok', 'orders_absent' or an error code.
        stated_day: the file's `date` field, if it is a string.
        elements: the raw JSON of each element of the `orders` array.
    """

    verdict: str
    stated_day: str | None = None
    elements: tuple[str, ...] = ()


def split_envelope(body: str) -> Envelope:
    """Parse one file into an `Envelope`. For duplicate keys, the last value is used."""
    scanner = _JsonScanner(body)
    try:
        if scanner.peek() == "{":
            envelope = _parse_envelope_object(scanner)
        else:
            scanner.value()
            envelope = Envelope("not_object")
        scanner.expect("")
    except ValueError:
        return Envelope("not_json")
    return envelope


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each file's `body` into `ELEMENT_COLUMNS`. A file with no elements yields one row with a null `pos`."""
    for batch in batches:
        file_metadata = batch.drop_columns("body")
        rows = _iter_element_rows(batch["body"])
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            file_indices, *columns = zip(*chunk, strict=True)
            arrays = [
                *file_metadata.take(list(file_indices)).columns,
                *map(pa.array, columns, _ELEMENT_TYPES),
            ]
            yield pa.record_batch(
                arrays, [*file_metadata.schema.names, *ELEMENT_COLUMNS]
            )


def _iter_element_rows(bodies: pa.Array) -> Iterator[tuple]:
    for file_index, body in enumerate(bodies.cast(pa.large_binary())):
        status, envelope_date, elements = split_envelope(
            (body.as_py() or b"").decode(errors="replace")
        )
        for pos, element in enumerate(elements) if elements else [(None, None)]:
            yield file_index, status, envelope_date, pos, element


class _JsonScanner:
    """Incremental JSON scanner that raises `ValueError` on malformed input."""

    def __init__(self, text: str) -> None:
        self._text, self._position = text, 0
        # Numbers are skipped, not converted. `int` rejects NaN and Infinity, which are not valid JSON.
        self._decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=int
        )

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or an empty string at end of input."""
        match = _NEXT_CHARACTER.match(self._text, self._position)
        self._position = match.start(1)
        return match[1]

    def expect(self, *expected_chars: str) -> str:
        if (char := self.peek()) not in expected_chars:
            raise ValueError(f"expected one of {expected_chars} at {self._position}")
        self._position += len(char)
        return char

    def value(self) -> str:
        """Consume the next value and return its raw JSON."""
        self.peek()
        start, (_, self._position) = self._position, self._decoder.raw_decode(
            self._text, self._position
        )
        return self._text[start : self._position]

    def members(self, open_char: str, close_char: str) -> Iterator[None]:
        """Yield before each member of an array or object. The caller must consume the member."""
        self.expect(open_char)
        separator = self.expect(close_char) if self.peek() == close_char else ","
        while separator == ",":
            yield
            separator = self.expect(",", close_char)


def _parse_envelope_object(scanner: _JsonScanner) -> Envelope:
    status, envelope_date, elements = Envelope("orders_absent")
    for _ in scanner.members("{", "}"):
        if (key := _parse_json_string(scanner.value())) is None:
            raise ValueError("a key must be a string")
        scanner.expect(":")
        if key == "orders" and scanner.peek() == "[":
            status = "ok"
            elements = tuple(scanner.value() for _ in scanner.members("[", "]"))
            continue
        raw_value = scanner.value()
        if key == "orders":
            status, elements = "orders_not_list", ()
        elif key == "date":
            envelope_date = _parse_json_string(raw_value)
    return Envelope(status, envelope_date, elements)


def _parse_json_string(raw_value: str) -> str | None:
    # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
    return (
        json.loads(raw_value).encode(errors="replace").decode()
        if raw_value.startswith('"')
        else None
    )
