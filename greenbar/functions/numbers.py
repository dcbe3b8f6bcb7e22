"""Integer arithmetic and lookup helpers."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from greenbar.functions.text import ColumnOrName, as_column


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform truncating integer division without converting to floating point."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def numeric_array_literal(values: Sequence, element_type: str = "bigint") -> Column:
    """Build an array literal from one JSON string, avoiding ``lit``'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
