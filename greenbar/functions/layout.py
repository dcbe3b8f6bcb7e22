"""Fixed-width record layouts, used for both parsing and formatting."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from greenbar.functions.host import EBCDIC, decode_packed, decode_text
from greenbar.functions.text import (
    Align,
    ColumnOrName,
    pad_or_truncate,
    pad_text,
    zero_fill,
)

_SEGMENT_SIZE = 60


@dataclass(frozen=True)
class Field:
    """A field in a fixed-width record; ``start`` is 1-based.

    A ``zero_filled`` field is written from a number and read back as text. A ``packed`` field is
    a packed decimal and is only supported in binary records.
    """

    name: str
    start: int
    width: int
    kind: Literal["text", "zero_filled", "packed"] = "text"
    align: Align = "left"

    @property
    def end(self) -> int:
        """The field's end position (inclusive)."""
        return self.start + self.width - 1

    def slice(self, record: ColumnOrName) -> Column:
        """Extract the field's raw characters or bytes from ``record``."""
        return F.substring(record, self.start, self.width)

    def read_text(self, line: ColumnOrName) -> Column:
        """Extract and trim the field from a line; return '' if it starts past the line's end."""
        self._require_printable()
        return F.trim(self.slice(line))

    def read_binary(self, record: ColumnOrName, code_page: str = EBCDIC) -> Column:
        """Decode the field from a binary record."""
        if self.kind == "packed":
            return decode_packed(self.slice(record), self.width)
        return decode_text(self.slice(record), code_page)

    def text(self) -> Column:
        """Return the field's column formatted for output, before space padding."""
        self._require_printable()
        return (
            zero_fill(self.name, self.width)
            if self.kind == "zero_filled"
            else F.col(self.name)
        )

    def fixed(self) -> Column:
        """Format to exactly ``width``. A number that overflows is left blank, never truncated."""
        text = self.text()
        if self.kind == "zero_filled":
            text = F.when(F.length(text) <= self.width, text)
        return pad_or_truncate(text, self.width, self.align)

    def padded(self) -> Column:
        """Pad to at least ``width``, without truncating."""
        return pad_text(self.text(), self.width, self.align)

    def _require_printable(self) -> None:
        if self.kind == "packed":
            raise ValueError(f"Packed field {self.name} cannot be part of a text line")


class Layout:
    """Non-overlapping fields in a record of the given ``length``; gaps are filled with spaces."""

    def __init__(self, *fields: Field, length: int | None = None) -> None:
        self.fields = fields
        self._by_name = {field.name: field for field in fields}
        self._by_position = sorted(fields, key=lambda field: field.start)
        if not fields or len(self._by_name) < len(fields):
            raise ValueError("A layout needs fields, each with a name of its own")
        end = 0
        for field in self._by_position:
            if field.start <= end or field.width < 1:
                raise ValueError(
                    f"Field {field.name} is empty or overlaps what lies before it"
                )
            end = field.end
        self.end = end
        self.length = end if length is None else length
        if self.length < end:
            raise ValueError(
                f"The fields end at {end}, past the record length {length}"
            )

    def __getitem__(self, name: str) -> Field:
        return self._by_name[name]

    @property
    def names(self) -> list[str]:
        """The field names, in declaration order."""
        return list(self._by_name)

    def read_text(self, line: ColumnOrName) -> list[Column]:
        """Parse a line into one column per field.

        Indexing into a UTF-8 string requires a linear scan, so nearby fields are extracted from
        a shared segment of the line, which Spark evaluates only once.
        """
        columns = {}
        for _, field_group in groupby(
            self._by_position, lambda field: field.start // _SEGMENT_SIZE
        ):
            fields = list(field_group)
            offset = fields[0].start - 1
            segment = F.substring(line, offset + 1, fields[-1].end - offset)
            for field in fields:
                columns[field.name] = replace(
                    field, start=field.start - offset
                ).read_text(segment)
        return [columns[name].alias(name) for name in self.names]

    def read_binary(
        self, record: ColumnOrName, code_page: str = EBCDIC
    ) -> list[Column]:
        """Decode a binary record into one column per field."""
        return [
            field.read_binary(record, code_page).alias(field.name)
            for field in self.fields
        ]

    def fixed_line(self) -> Column:
        """Format the fields' columns as a line of exactly ``length`` characters."""
        return self._line(Field.fixed)

    def padded_line(self) -> Column:
        """Format like ``fixed_line``, but let an overflowing value shift later fields right."""
        return self._line(Field.padded)

    def caption_line(self, labels: Mapping[str, str]) -> Column:
        """Build a header line with a literal label at each field's position."""
        return self._line(lambda field: F.lit(labels[field.name].ljust(field.width)))

    def _line(self, format_field: Callable[[Field], Column]) -> Column:
        parts, end = [], 0
        for field in self._by_position:
            if field.start > end + 1:
                parts.append(F.lit(" " * (field.start - end - 1)))
            parts.append(format_field(field))
            end = field.end
        return F.concat(*parts, F.lit(" " * (self.length - end)))
