"""Normal forms for comparing the names of people and places."""

import string
import unicodedata
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from greenbar.functions.text import ColumnOrName

# Accented Latin letters, each with the ASCII letter that it is built on.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def ascii_upper(col: ColumnOrName) -> Column:
    """Change a-z to A-Z and nothing else, so that the length never changes."""
    is_ascii = F.octet_length(col) == F.length(col)
    by_letter = F.translate(col, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(is_ascii, F.upper(col)).otherwise(by_letter)


def normalize_name(col: ColumnOrName) -> Column:
    """Upper-case a-z, reduce each run of blanks to one and drop the outer ones."""
    return F.regexp_replace(ascii_upper(F.trim(col)), " {2,}", " ")


def normalize_name_unaccented(col: ColumnOrName) -> Column:
    """Reduce a name to upper-case words without accents or punctuation."""
    unaccented = F.translate(
        col, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unmarked = F.regexp_replace(F.upper(unaccented), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unmarked, r"[^\p{L}\p{N}]+", " "))


def sorted_words(col: ColumnOrName) -> Column:
    """Split a normal form at its blanks and sort the words, keeping repeats."""
    return F.sort_array(F.split(col, " "))


def encode_ngrams(col: ColumnOrName, size: Literal[2, 3]) -> Column:
    """Return the distinct substrings of ``size`` code points, as numbers of 21 bits a code point.

    Shorter text has none.
    """

    def codes(points: Column) -> Column:
        def code(first: Column, index: Column) -> Column:
            packed = first.cast("bigint")
            for step in range(1, size):
                packed = F.shiftleft(packed, 21) + F.get(points, index + step)
            return packed

        n_grams = F.greatest(F.size(points) - (size - 1), F.lit(0))
        return F.transform(F.slice(points, 1, n_grams), code)

    # As the argument of a lambda the code points are worked out once, rather than for each gram.
    code_points = F.transform(F.split(col, ""), lambda character: F.ascii(character))
    return F.array_distinct(F.transform(F.array(code_points), codes)[0])
