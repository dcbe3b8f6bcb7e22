"""String cleaning, padding and concatenation. Widths are in code points; a space is U+0020."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

ColumnOrName = Column | str
Align = Literal["left", "right"]

# All Unicode whitespace characters; the highest is U+3000.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_PAD_FUNCTIONS = {"left": F.rpad, "right": F.lpad}
# Number of integer digits each floating-point type is guaranteed to represent exactly.
_EXACT_DIGITS = {DoubleType(): 15, FloatType(): 7}


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def null_to_empty(col: ColumnOrName, blank_zero: bool = False) -> Column:
    """Cast to string, replacing null with ''. With ``blank_zero``, numeric 0 also becomes ''."""
    value = F.nullif(col, F.lit(0)) if blank_zero else as_column(col)
    return F.coalesce(value.cast("string"), F.lit(""))


def clean_text(col: ColumnOrName) -> Column:
    """Trim spaces and replace null with '', to match values read from a fixed-width file."""
    return F.trim(F.coalesce(col, F.lit("")))


def pad_text(col: ColumnOrName, width: int, align: Align = "left") -> Column:
    """Pad with spaces to at least ``width``; longer values are not truncated."""
    text = null_to_empty(col)
    return _PAD_FUNCTIONS[align](text, F.greatest(F.length(text), F.lit(width)), " ")


def pad_or_truncate(col: ColumnOrName, width: int, align: Align = "left") -> Column:
    """Pad with spaces or truncate to exactly ``width``."""
    return _PAD_FUNCTIONS[align](null_to_empty(col), width, " ")


def truncate_text(col: ColumnOrName, width: int) -> Column:
    """Truncate to ``width`` and trim, matching a round trip through a fixed-width field."""
    return F.trim(F.substring(null_to_empty(col), 1, width))


def zero_fill(col: ColumnOrName, width: int) -> Column:
    """Zero-pad an integer to at least ``width``, including any leading minus; preserve nulls."""
    number = as_column(col).cast("bigint")
    text = number.cast("string")
    padded_width = F.greatest(F.length(text), F.lit(width))
    padded_negative = F.concat(
        F.lit("-"), F.lpad(F.substr(text, F.lit(2)), padded_width - 1, "0")
    )
    return F.when(number < 0, padded_negative).otherwise(
        F.lpad(text, padded_width, "0")
    )


def parse_number(col: ColumnOrName) -> Column:
    """Trim and parse an optional minus sign and 1-18 digits as a bigint; otherwise return null."""
    text = F.trim(col)
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_integer(col: ColumnOrName, data_type: DataType) -> Column:
    """Like ``parse_number``, for any column type. Fractional or possibly inexact values are null."""
    value = as_column(col)
    if not isinstance(data_type, NumericType):
        return parse_number(value.cast("string"))
    number = value.try_cast("bigint")
    max_value = 10 ** _EXACT_DIGITS.get(data_type, 18) - 1
    return F.when(number.between(-max_value, max_value) & (value % 1 == 0), number)


def digits_only(col: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(col, "[^0-9]+", "")


def trim_equals(col: ColumnOrName, value: str) -> Column:
    """Compare to ``value`` after trimming whitespace, including tabs; return false for null."""
    return F.btrim(col, F.lit(WHITE_SPACE)).eqNullSafe(value)


def concat_line(*parts: Column | str) -> Column:
    """Concatenate columns and string literals into one line, treating nulls as empty strings."""
    string_cols = (
        F.lit(part) if isinstance(part, str) else null_to_empty(part) for part in parts
    )
    return F.concat(*string_cols)


def recode_values(
    col: ColumnOrName, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Map codes through a small literal lookup table, using ``default`` for unknown codes."""
    entries = (F.lit(item) for pair in mapping.items() for item in pair)
    lookup_map = F.create_map(*entries).cast("map<string,string>")
    return F.coalesce(F.try_element_at(lookup_map, col), F.lit(default))
