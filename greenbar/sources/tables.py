"""Input table definitions: names, columns and data types."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, NumericType

from greenbar.functions.text import parse_integer, zero_fill
from greenbar.sources.files import exists, is_file, list_visible_files
from greenbar.sources.parquet import (
    get_date_partition_path,
    scan_output,
    scan_parquet,
    scan_partition,
    list_partition_dates,
    with_source_order,
)

N_SLOTS = 5
KEY_WIDTH = 11
SLOT_TEXT = ("custno", "town", "postcode", "state_id")
SLOT_FIELDS = (*SLOT_TEXT, "addref")
SLOT_COLUMNS = {
    f"{field}{slot}": "string" if field in SLOT_TEXT else "bigint"
    for slot in range(1, N_SLOTS + 1)
    for field in SLOT_FIELDS
}
MASTER_FIELDS = (
    "custno",
    "addref",
    "city",
    "statex",
    "stateid",
    "zip",
    "zip2",
    "country",
)


class MissingDeliveryError(FileNotFoundError):
    """Raised when a feed partitioned by batch date has no partition for the requested batch."""


@dataclass(frozen=True)
class Table:
    """An input table, stored in a data directory as the file or directory ``<name>.parquet``.

    ``text_key`` names a zero-padded key column that source extracts may store as a numeric type.
    """

    name: str
    columns: Mapping[str, str]
    text_key: str | None = None

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns present in the files and cast them to their declared types.

        Column names are matched case-insensitively. A job that needs a missing column fails rather
        than reading nulls. Only ``rec_no`` is generated if missing, from the files' row order.
        """
        return self._as_declared(scan_parquet(spark, path))

    def without(self, *names: str) -> "Table":
        """Return a copy of the table definition without the given columns."""
        remaining_columns = {
            name: dtype for name, dtype in self.columns.items() if name not in names
        }
        return Table(self.name, remaining_columns, self.text_key)

    def require_batch(self, spark: SparkSession, path: str, batch_date: date) -> bool:
        """Return whether the batch has its own partition.

        Raise ``MissingDeliveryError`` if only other batches have one or the directory is empty.
        """
        if is_file(spark, path):
            return False
        if exists(spark, get_date_partition_path(path, "batch_date", batch_date)):
            return True
        if list_partition_dates(spark, path, "batch_date") or _is_empty(spark, path):
            raise MissingDeliveryError(
                f"{self.name} has not been delivered for {batch_date} in {path}"
            )
        return False

    def read_batch(self, spark: SparkSession, path: str, batch_date: date) -> DataFrame:
        """Read one batch. If it has its own partition, no other partitions are listed.

        An empty partition is an empty delivery; a missing one raises ``MissingDeliveryError``.
        Files without a ``batch_date`` column are assumed to belong to the requested batch.
        """
        if not self.require_batch(spark, path, batch_date):
            df = self.read(spark, path)
            if "batch_date" not in df.columns:
                return df.withColumn("batch_date", F.lit(batch_date))
            return df.filter(F.col("batch_date") == batch_date)
        if _is_empty(
            spark,
            partition_path := get_date_partition_path(path, "batch_date", batch_date),
        ):
            return scan_output(spark, partition_path, self.schema)
        return self._as_declared(scan_partition(spark, path, batch_date=batch_date))

    def _as_declared(self, df: DataFrame) -> DataFrame:
        if "rec_no" in self.columns and "rec_no" not in map(str.lower, df.columns):
            df = with_source_order(df)
        source_types = {field.name.lower(): field.dataType for field in df.schema}
        if isinstance(key_type := source_types.get(self.text_key), NumericType):
            df = self._with_text_key(df, key_type)
        present_columns = (
            (name, dtype)
            for name, dtype in self.columns.items()
            if name in source_types
        )
        return df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in present_columns)
        )

    def _with_text_key(self, df: DataFrame, key_type: NumericType) -> DataFrame:
        """Zero-pad a numeric key. Values that are not exact integers will not match in joins."""
        if isinstance(key_type, FloatType):
            raise TypeError(
                f"A float cannot hold all digits of {self.name}.{self.text_key}"
            )
        key = F.col(self.text_key)
        padded_key = zero_fill(parse_integer(key, key_type), KEY_WIDTH)
        return df.withColumn(self.text_key, F.coalesce(padded_key, key.cast("string")))


def _is_empty(spark: SparkSession, folder: str) -> bool:
    return exists(spark, folder) and not list_visible_files(spark, folder).inputFiles()


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


PARTY_WIDE = Table(
    "party_wide",
    {
        "rec_no": "bigint",
        "load_date": "date",
        "captured_at": "timestamp_ntz",
        **SLOT_COLUMNS,
    },
)
PARTY_RECORDS = Table("party_records", {"rec_no": "bigint", "raw_record": "binary"})
ADDRESS_MASTER = Table(
    "address_master", {"rec_no": "bigint", **_string_columns(*MASTER_FIELDS)}, "addref"
)
ADDRESS_LINES = Table("address_lines", {"rec_no": "bigint", "raw_line": "string"})
STAFF_NOT_FOUND = Table(
    "staff_not_found",
    {
        **_string_columns("remarks", "orgid", "staffid", "alias", "hrname", "custno"),
        "batch_date": "date",
    },
)
STAFF_MATCHED = Table(
    "staff_matched",
    {
        **_string_columns("staffid", "alias", "hrname", "custno", "custname"),
        **_string_columns("aliaskey", "primsec", "acctcode", "acctnoc"),
        "batch_date": "date",
    },
)
TAG_ERRORS = Table("tag_errors", _string_columns("custno"))
PHONE_RECORDS = Table(
    "phone_records",
    {
        **_string_columns(
            "bankno",
            "applcode",
            "custno",
            "phonetype",
            "phonepac",
            "phoneprev",
            "indorg",
        ),
        **_string_columns(
            "firstdate",
            "promptno",
            "promtsource",
            "promptdate",
            "prompttime",
            "updsource",
        ),
        "updtyy": "int",
        "updtmm": "int",
        "updtdd": "int",
        **_string_columns("updtime", "updoper", "trxapplcode", "trxapplno", "newphone"),
    },
)
BRANCHES = Table(
    "branches",
    {
        "brnbr": "bigint",
        **_string_columns("brabbrv", "brname", "addr1", "addr2", "addr3", "phone"),
        "brstcode": "int",
    },
)
NAME_REVIEWS = Table(
    "name_reviews",
    {
        "review_id": "bigint",
        **_string_columns("hrname", "custname"),
        "same_person": "int",
    },
)
