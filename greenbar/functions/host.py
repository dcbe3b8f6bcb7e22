"""Mainframe field encodings: single-byte code pages and packed decimals."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from greenbar.functions.text import ColumnOrName

EBCDIC = "cp037"

# Spark has no EBCDIC charsets. Latin-1 maps each byte to the code point of the same value, so
# ``translate`` can handle the code page conversion.
_LATIN_1 = "ISO-8859-1"
_REPLACEMENT_CHAR = "�"


@cache
def _get_decoding_table(code_page: str) -> str:
    """Return the code page's 256 characters, indexed by byte value."""
    decoding_table = bytes(range(256)).decode(code_page, errors="replace")
    if (
        len(decoding_table) != 256
        or len("é日".encode(code_page, errors="replace")) != 2
    ):
        raise ValueError(f"{code_page} is not a single-byte code page")
    return decoding_table


def _translate(col: ColumnOrName, char_map: dict[str, str]) -> Column:
    # Skipping identity mappings also preserves NUL, which ``translate`` would delete.
    replacements = {old: new for old, new in char_map.items() if old != new}
    return F.translate(col, "".join(replacements), "".join(replacements.values()))


def decode_text(raw: ColumnOrName, code_page: str = EBCDIC) -> Column:
    """Decode a binary text field, one character per byte, and trim leading and trailing spaces."""
    decoding_table = _get_decoding_table(code_page)
    encoded_space = chr(decoding_table.index(" "))
    trimmed = F.btrim(F.decode(raw, _LATIN_1), F.lit(encoded_space))
    return _translate(
        trimmed, {chr(byte): char for byte, char in enumerate(decoding_table)}
    )


def encode_text(text: ColumnOrName, code_page: str = EBCDIC) -> Column:
    """Encode text as one byte per character. A character outside the code page fails the job."""
    fallback_map = dict.fromkeys(map(chr, range(256)), _REPLACEMENT_CHAR)
    encoding_map = {
        char: chr(byte)
        for byte, char in enumerate(_get_decoding_table(code_page))
        if char != _REPLACEMENT_CHAR
    }
    return F.encode(_translate(text, fallback_map | encoding_map), _LATIN_1)


def decode_packed(raw: ColumnOrName, width: int) -> Column:
    """Decode a packed decimal (COMP-3) of ``width`` bytes as a bigint, or null if invalid.

    Every nibble is a digit except the last, which is the sign (A-F); B and D are negative.
    """
    n_digits = 2 * width - 1
    nibbles = F.hex(raw)
    magnitude = F.substring(nibbles, 1, n_digits).try_cast("bigint")
    sign = F.when(F.substring(nibbles, -1, 1).isin("B", "D"), -1).otherwise(1)
    return F.when(nibbles.rlike(f"^[0-9]{{{n_digits}}}[A-F]$"), magnitude * sign)
