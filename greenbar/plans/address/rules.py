"""Configuration and record layouts shared by the legacy and converted address jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from greenbar.functions.layout import Field, Layout
from greenbar.functions.text import recode_values
from greenbar.operators.columns import project_constants
from greenbar.operators.filters import ComparisonMode, filter_exclude_codes

# Maps the ids of Malaysia's states and federal territories to their codes in the address master.
STATE_CODES = {
    "01": "JOH",
    "02": "KED",
    "03": "KEL",
    "04": "MEL",
    "05": "NEG",
    "06": "PAH",
    "07": "PUL",
    "08": "PRK",
    "09": "PER",
    "10": "SAB",
    "11": "SAR",
    "12": "SEL",
    "13": "TER",
    "14": "KUL",
    "15": "LAB",
    "16": "PUT",
}
NO_STATE = "  "

# Maps each compared feed column to the corresponding master column.
COMPARED_COLUMNS = {
    "town": "city",
    "postcode": "zip",
    "state_code": "statex",
    "country": "master_country",
}

HOST_RECORD_LENGTH = 200

# Slot file layouts for the legacy and converted jobs. The latter has no filler after the town.
SLOT_RECORD = Layout(
    Field("custno", 1, 11),
    Field("town", 12, 30),
    Field("postcode", 43, 5),
    Field("state_id", 48, 2),
    Field("addref", 50, 11, "zero_filled"),
    length=HOST_RECORD_LENGTH,
)
SLOT_LINE = Layout(
    Field("custno", 1, 11),
    Field("town", 12, 30),
    Field("postcode", 42, 5),
    Field("state_id", 47, 2),
    Field("addref", 49, 11, "zero_filled"),
)

# Update file layouts for the converted and legacy jobs. The latter is padded to the record length.
UPDATE_LINE = Layout(
    Field("custno", 1, 11),
    Field("addref", 12, 11),
    Field("town", 23, 25),
    Field("state_code", 48, 3),
    Field("postcode", 51, 5),
    Field("country", 56, 10),
)
UPDATE_RECORD = Layout(*UPDATE_LINE.fields, length=HOST_RECORD_LENGTH)
UPDATE_FIELDS = tuple(UPDATE_LINE.names)


@dataclass(frozen=True)
class AddressRules:
    """Reconciliation settings: state codes, excluded states and the country for all feed rows."""

    state_codes: Mapping[str, str] = field(default_factory=STATE_CODES.copy)
    excluded_states: tuple[str, ...] = ("17",)
    country: str = "MALAYSIA"

    def eligible(
        self, slots: DataFrame, mode: ComparisonMode = ComparisonMode.LEGACY
    ) -> DataFrame:
        """Drop the slots whose state is missing or excluded."""
        return filter_exclude_codes(
            slots, "state_id", [*self.excluded_states, NO_STATE], mode
        )

    def completed(
        self, slots: DataFrame, mode: ComparisonMode = ComparisonMode.LEGACY
    ) -> DataFrame:
        """Add ``country`` and ``state_code``, which is blank (null in SQL) for an unknown state."""
        code = recode_values(
            "state_id", self.state_codes, "" if mode is ComparisonMode.LEGACY else None
        )
        return project_constants(
            slots.withColumn("state_code", code), {"country": self.country}
        )


STANDARD_RULES = AddressRules()
