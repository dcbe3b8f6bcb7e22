"""Customer attributes from the five source tables, conformed to a common schema.

Each attribute is a struct whose leading fields encode its priority, so survivorship is a plain min
or max. The same aggregates work per customer number and across all customer numbers of a person.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.text import clean_text
from greenbar.operators.columns import clean_columns
from greenbar.operators.filters import filter_nonblank
from greenbar.operators.unions import union_aligned
from greenbar.plans.address.rules import STANDARD_RULES, AddressRules
from greenbar.plans.address.slots import extract_cleaned_slots, with_text_key
from greenbar.plans.host.layouts import CUSTOMER_LINE
from greenbar.plans.phone.numbers import get_current_numbers
from greenbar.sources.tables import (
    ADDRESS_LINES,
    ADDRESS_MASTER,
    MASTER_FIELDS,
    PARTY_WIDE,
    PHONE_RECORDS,
    STAFF_MATCHED,
)
from greenbar.sources.text import split_lines

# In ascending priority: the older address master, its later unload, the party feed.
ADDRESS_SOURCES = (ADDRESS_MASTER.name, ADDRESS_LINES.name, PARTY_WIDE.name)

MIN_SEQUENTIAL_DIGITS = 6
# Ascending and descending digit runs in keyboard order, used to detect placeholder numbers.
_SEQUENTIAL_DIGITS = "01234567890123456789 98765432109876543210"


@dataclass(frozen=True)
class CustomerSources:
    """The five source tables that contain customer data."""

    party: DataFrame
    master: DataFrame
    address_lines: DataFrame
    phones: DataFrame
    staff_matched: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "CustomerSources":
        """Load the source tables from a data directory."""
        tables = (
            PARTY_WIDE,
            ADDRESS_MASTER,
            ADDRESS_LINES,
            PHONE_RECORDS,
            STAFF_MATCHED,
        )
        return cls(*(table.load(spark, data_dir) for table in tables))

    def lines(self) -> DataFrame:
        """Return the parsed address lines with a non-blank ``custno``."""
        return filter_nonblank(split_lines(self.address_lines, CUSTOMER_LINE), "custno")

    def staff(self) -> DataFrame:
        """Return the cleaned staff rows with a non-blank ``custno``."""
        columns = ["custno", "custname", "staffid", "alias", "aliaskey"]
        return filter_nonblank(clean_columns(self.staff_matched, columns), "custno")

    def numbers(self) -> DataFrame:
        """Return current phone numbers, excluding placeholders (repeated or sequential digits)."""
        number = F.col("phone_number")
        is_sequential = (F.length(number) >= MIN_SEQUENTIAL_DIGITS) & F.lit(
            _SEQUENTIAL_DIGITS
        ).contains(number)
        return get_current_numbers(self.phones).filter(
            ~number.rlike(r"^(.)\1*+$") & ~is_sequential
        )


def build_survivorship_aggregates() -> list[Column]:
    """Return the aggregates that select each attribute's surviving value and sum the counts."""
    return [
        F.min("naming").alias("naming"),
        *(F.max(name).alias(name) for name in ("address", "phone", "employment")),
        *(F.sum(name).alias(name) for name in ("n_feed_slots", "n_phones")),
    ]


def get_customer_facts(sources: CustomerSources, rules: AddressRules) -> DataFrame:
    """Return the highest-priority attributes for every customer number found in any source."""
    return (
        _union_source_facts(sources, rules)
        .groupBy("custno")
        .agg(*build_survivorship_aggregates())
    )


def get_customer_names(sources: CustomerSources) -> DataFrame:
    """Return each customer's highest-priority ``naming``, scanning only sources with names."""
    named = _union_source_facts(sources, STANDARD_RULES).filter(
        F.col("naming").isNotNull()
    )
    return named.groupBy("custno").agg(F.min("naming").alias("naming"))


def _union_source_facts(sources: CustomerSources, rules: AddressRules) -> DataFrame:
    slots = rules.completed(
        with_text_key(extract_cleaned_slots(sources.party, ["rec_no", "captured_at"]))
    )
    feed_column_mapping = {"city": "town", "zip": "postcode", "statex": "state_code"}
    lines = sources.lines().withColumnsRenamed(feed_column_mapping)
    null_street_address = F.lit(None).cast("struct<house string, street string>")
    master = clean_columns(sources.master, MASTER_FIELDS).withColumnsRenamed(
        feed_column_mapping
    )
    inverted_rec_no = F.bitwise_not("rec_no")
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    employment = F.when(F.col("staffid") != "", F.struct("batch_date", "staffid"))
    facts = union_aligned(
        slots.select(
            "custno",
            _build_address_candidate(
                PARTY_WIDE.name,
                F.col("captured_at"),
                F.col("rec_no"),
                null_street_address,
            ),
            F.lit(1).alias("n_feed_slots"),
        ),
        lines.select(
            "custno",
            _build_address_candidate(
                ADDRESS_LINES.name,
                null_timestamp,
                inverted_rec_no,
                F.struct("house", "street"),
            ),
            _build_name_candidate("name", choice=1, rank=F.col("rec_no")),
        ),
        master.select(
            "custno",
            _build_address_candidate(
                ADDRESS_MASTER.name,
                null_timestamp,
                inverted_rec_no,
                null_street_address,
            ),
        ),
        sources.staff().select(
            "custno",
            _build_name_candidate(
                "custname", choice=2, rank=-F.unix_date("batch_date").cast("bigint")
            ),
            employment.alias("employment"),
        ),
        sources.numbers().select(
            "custno",
            F.struct("upddate", "updtime", "phone_number", "phonetype").alias("phone"),
            F.lit(1).alias("n_phones"),
        ),
        sources.phones.select(clean_text("custno").alias("custno")),
    )
    return filter_nonblank(facts, "custno")


def _build_address_candidate(
    source: str, captured_at: Column, rank: Column, street_address: Column
) -> Column:
    """Build the ``address`` struct, ranking completeness ahead of source priority."""
    return F.struct(
        ((F.col("town") != "") & (F.col("postcode") != "")).alias("is_located"),
        (F.col("state_code") != "").alias("has_state"),
        F.lit(ADDRESS_SOURCES.index(source)).alias("source"),
        captured_at.alias("captured_at"),
        rank.alias("rank"),
        "addref",
        "town",
        "postcode",
        "state_code",
        "country",
        street_address.alias("home"),
    ).alias("address")


def _build_name_candidate(name_col: str, choice: int, rank: Column) -> Column:
    """Build the ``naming`` struct, selected by min (not max) to prefer the oldest ``custno``."""
    sort_keys = F.lit(choice).alias("choice"), "custno", rank.alias("rank")
    return F.when(
        F.col(name_col) != "", F.struct(*sort_keys, F.col(name_col).alias("name"))
    ).alias("naming")
