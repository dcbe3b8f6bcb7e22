"""DuckDB SQL expression builders shared by the jobs' ``sql`` modules.

The reference SQL defines each query's expected result, favouring clarity over performance, and
shares no logic with the Spark code. It reads the input tables as views of the same names.
"""

BATCH_DATE = "DATE '2024-03-31'"


def clean(value: str) -> str:
    """Trim leading and trailing spaces and replace null with an empty string."""
    return f"trim(coalesce({value}, ''), ' ')"


def clean_columns(*columns: str) -> str:
    """Build a select list that applies ``clean`` to each column, preserving its name."""
    return ", ".join(f"{clean(column)} AS {column}" for column in columns)


def fit(value: str, width: int) -> str:
    """Right-pad or truncate a value to exactly ``width`` characters."""
    return f"rpad(coalesce(({value})::VARCHAR, ''), {width}, ' ')"


def pad(value: str, width: int, side: str = "rpad") -> str:
    """Pad a value to at least ``width`` characters without truncating it."""
    text = f"coalesce(({value})::VARCHAR, '')"
    return f"{side}({text}, greatest(length({text}), {width})::INT, ' ')"


def zero_filled(value: str) -> str:
    """Zero-pad a number to at least eleven characters."""
    return f"printf('%011d', {value})"


def upper(value: str) -> str:
    """Uppercase ASCII letters only."""
    return f"translate({value}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def normalize_name(value: str) -> str:
    """Uppercase a name's ASCII letters, collapse repeated spaces and trim it."""
    return f"trim(regexp_replace({upper(value)}, ' +', ' ', 'g'), ' ')"


def extract_digits(value: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({value}, '[^0-9]', '', 'g')"


def edit_distance(a: str, b: str) -> str:
    """Compute Levenshtein distance in code points, each mapped to a byte as DuckDB counts bytes."""
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    single_bytes = (
        "array_to_string(list_transform(range(1, 128), lambda n: chr(n::INT)), '')"
    )
    encoded = (f"translate({text}, {alphabet}, {single_bytes})" for text in (a, b))
    return f"levenshtein({', '.join(encoded)})::INT"


def extract_line_field(start: int, width: int, line: str = "raw_line") -> str:
    """Extract and trim a field from a fixed-width line."""
    return f"trim(substr({line}, {start}, {width}), ' ')"
