"""Warehouse table definitions: columns, keys, partitioning and data quality rules.

Names follow the source systems: ``_rk`` is a record key, ``debet`` and ``deb`` mean debit,
``cre`` credit, ``reduced_cource`` is the rate in roubles per unit and ``_t_rub`` thousands of
roubles.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()

AMOUNT = DecimalType(19, 4)
AMOUNT_TOTAL = DecimalType(29, 4)
RATE = DecimalType(18, 8)
ROUBLES = DecimalType(23, 8)
# Keeps the full scale of amount * rate, and is narrow enough for Spark to add without rounding.
EXACT_ROUBLES = DecimalType(32, 12)


@dataclass(frozen=True)
class Field:
    """A column with the constraints that loaded values must meet."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class ValidityColumns:
    """The entity key and validity period columns of an SCD Type 2 dimension."""

    entity: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"


class DuplicatePolicy(Enum):
    """How the loader handles duplicate keys within one extract file."""

    REJECT = "reject the file"
    SUM = "add the rows up"
    MERGE = "keep one if the rows are equal, else reject the file"


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``fields`` are the business columns, in extract order. ``bookkeeping`` holds additional
    metadata columns maintained by jobs, such as a row's source file.

    A table with a ``versioned_by`` column is updated by appending: for each key, the row with the
    highest value in that column is the current one.
    """

    namespace: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    repeats: DuplicatePolicy = DuplicatePolicy.REJECT
    validity: ValidityColumns | None = None
    bookkeeping: tuple[Field, ...] = ()
    versioned_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """Names of the business columns."""
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[Field]:
        """The non-key business columns."""
        return [field for field in self.fields if field.name not in self.key]

    @property
    def match_key(self) -> list[str]:
        """Key columns, dates last. Spark sorts much faster with a high-cardinality column first."""
        date_columns = {field.name for field in self.fields if field.type == DATE}
        return sorted(self.key, key=lambda name: name in date_columns)

    @property
    def schema(self) -> StructType:
        """The Spark schema, including metadata columns."""
        return StructType(
            [StructField(f.name, f.type) for f in self.fields + self.bookkeeping]
        )

    def keeping(self, *fields: Field) -> Table:
        """Return a copy of this definition with additional metadata columns."""
        return replace(self, bookkeeping=self.bookkeeping + fields)


def _fields(
    data_type: DataType, *names: str, max_length: int | None = None
) -> tuple[Field, ...]:
    return tuple(Field(name, data_type, max_length=max_length) for name in names)


# Detail layer.

ACCOUNT_VERSIONS = ValidityColumns("account_rk")
CURRENCY_VERSIONS = ValidityColumns("currency_rk")
RATE_VERSIONS = ValidityColumns("currency_rk")
CHART_VERSIONS = ValidityColumns("ledger_account", "start_date", "end_date")

BALANCES = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("currency_rk", BIGINT),
        Field("balance_out", AMOUNT),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
)

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", DATE, required=True),
        Field("credit_account_rk", BIGINT, required=True),
        Field("debet_account_rk", BIGINT, required=True),
        Field("credit_amount", AMOUNT),
        Field("debet_amount", AMOUNT),
    ),
    key=("oper_date", "credit_account_rk", "debet_account_rk"),
    partition_by=("oper_date",),
    repeats=DuplicatePolicy.SUM,
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("account_number", TEXT, required=True, max_length=20),
        Field("char_type", TEXT, required=True, max_length=1),
        Field("currency_rk", BIGINT, required=True),
        Field("currency_code", TEXT, required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
    validity=ACCOUNT_VERSIONS,
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", BIGINT, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_code", TEXT, max_length=3),
        Field("code_iso_char", TEXT, max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
    validity=CURRENCY_VERSIONS,
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", BIGINT, required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", TEXT, max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
    repeats=DuplicatePolicy.MERGE,
    validity=RATE_VERSIONS,
)

CHART_OF_ACCOUNTS = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", TEXT, max_length=1),
        Field("chapter_name", TEXT, max_length=16),
        Field("section_number", INT),
        Field("section_name", TEXT, max_length=22),
        Field("subsection_name", TEXT, max_length=21),
        Field("ledger1_account", INT),
        Field("ledger1_account_name", TEXT, max_length=47),
        Field("ledger_account", BIGINT, required=True),
        Field("ledger_account_name", TEXT, max_length=153),
        Field("characteristic", TEXT, max_length=1),
        *_fields(INT, "is_resident", "is_reserve", "is_reserved", "is_loan"),
        *_fields(INT, "is_reserved_assets", "is_overdue", "is_interest"),
        Field("pair_account", TEXT, max_length=5),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("is_rub_only", INT),
        *_fields(TEXT, "min_term", "min_term_measure", max_length=1),
        *_fields(TEXT, "max_term", "max_term_measure", max_length=1),
        Field("ledger_acc_full_name_translit", TEXT, max_length=1),
        *_fields(TEXT, "is_revaluation", "is_correct", max_length=1),
    ),
    key=("ledger_account", "start_date"),
    validity=CHART_VERSIONS,
)

DETAIL_TABLES = (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART_OF_ACCOUNTS)

# Lineage columns, populated by the loader for any detail table that declares them.
LINEAGE_FIELDS = (
    Field("source_batch_no", INT),
    Field("source_file_id", BIGINT),
    Field("source_lines", BIGINT),
)


def get_detail_table(name: str) -> Table:
    """Look up a detail table by name."""
    for table in DETAIL_TABLES:
        if table.name == name:
            return table
    valid_names = ", ".join(table.name for table in DETAIL_TABLES)
    raise ValueError(f"{name!r} is not a detail table; choose one of {valid_names}")


# Data marts.

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("oper_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        *_fields(
            ROUBLES, "cre_amt_t_rub", "cre_amt_rub", "deb_amt_t_rub", "deb_amt_rub"
        ),
    ),
    key=("oper_date", "account_rk"),
    partition_by=("oper_date",),
)

FORM101_AMOUNTS = tuple(
    f"{measure}_{component}"
    for measure in ("bal_in", "turn_deb", "turn_cre", "bal_out")
    for component in ("rub", "curr", "total")
)

FORM101 = Table(
    "dm",
    "dm_f101_round_f",
    (
        *_fields(DATE, "date_from", "date_to"),
        Field("chapter", TEXT, max_length=1),
        Field("num_sc", TEXT, max_length=5),
        *_fields(ROUBLES, "a_p", *FORM101_AMOUNTS),
    ),
    key=("date_from", "chapter", "num_sc", "a_p"),
    partition_by=("date_from",),
)

FORM101_COPY = replace(FORM101, name="dm_f101_round_f_v2", key=())

DAILY_BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("account_rk", BIGINT, required=True),
        Field("on_date", DATE, required=True),
        *_fields(AMOUNT_TOTAL, "debet_amount", "credit_amount", "balance_out"),
    ),
    key=("account_rk", "on_date"),
    partition_by=("on_date",),
)

# Partition column for tables with concurrent appends; see :mod:`saldo.sources.journal`.
SEGMENT = Field("segment", INT)

STALE_DAYS = Table(
    "dm",
    "stale_turnover_days",
    (Field("oper_date", DATE, required=True),),
    partition_by=(SEGMENT.name,),
    bookkeeping=(SEGMENT,),
)

MART_TABLES = (TURNOVER, FORM101, FORM101_COPY, DAILY_BALANCES, STALE_DAYS)

# Log tables.

EVENTS = Table(
    "logs",
    "events",
    (
        *_fields(TEXT, "run_id", "job", "scope"),
        Field("batch_no", INT),
        Field("table_name", TEXT),
        Field("file_id", BIGINT),
        Field("action_type", TEXT),
        Field("action_time", TIMESTAMP),
        *_fields(BIGINT, "row_count", "lines_used", "lines_refused", "digest"),
        Field("path", TEXT),
    ),
    partition_by=(SEGMENT.name,),
    bookkeeping=(SEGMENT,),
)

QUARANTINED_LINES = Table(
    "logs",
    "quarantined_lines",
    (
        Field("run_id", TEXT),
        Field("table_name", TEXT),
        Field("batch_no", INT),
        *_fields(BIGINT, "file_id", "line_no"),
        *_fields(TEXT, "reason", "line_text"),
    ),
    partition_by=("run_id", "table_name"),
)

WAREHOUSE_TABLES = (*DETAIL_TABLES, *MART_TABLES, EVENTS, QUARANTINED_LINES)

# Input tables written by upstream systems.

EXTRACT_LINES = Table(
    "landing",
    "extract_lines",
    (
        Field("file_id", BIGINT, required=True),
        Field("batch_no", INT, required=True),
        Field("table_name", TEXT, required=True),
        Field("line_no", BIGINT, required=True),
        Field("raw_line", BinaryType(), required=True),
    ),
    key=("file_id", "line_no"),
)

POSTING_FEED = Table(
    "landing",
    "posting_feed",
    (
        Field("posting_id", BIGINT, required=True),
        Field("entered_at", TIMESTAMP, required=True),
        Field("oper_date", DATE),
        *_fields(BIGINT, "credit_account_rk", "debet_account_rk"),
        *_fields(AMOUNT, "credit_amount", "debet_amount"),
    ),
)

RUN_LOG = Table(
    "logs",
    "logs_total",
    (
        Field("log_id", BIGINT, required=True),
        Field("action_date", TIMESTAMP),
        Field("action_type", TEXT, max_length=30),
    ),
    key=("log_id",),
)

TABLE_LOG = Table(
    "logs",
    "logs_tables",
    (
        Field("table_name", TEXT, max_length=30),
        Field("action_date", TIMESTAMP),
        Field("action_type", TEXT, max_length=30),
        Field("process_log_id", BIGINT),
    ),
)

ATHLETES = Table(
    "sports", "athletes", _fields(TEXT, "athlete_name", "team", "discipline")
)

DISCIPLINES = Table(
    "sports",
    "disciplines",
    (Field("row_id", BIGINT, required=True), *_fields(TEXT, "discipline", "season")),
    key=("row_id",),
)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that each of the ``child`` columns references one column of ``parent``."""

    child: Table
    columns: tuple[str, ...]
    parent: Table
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey(
        POSTINGS, ("credit_account_rk", "debet_account_rk"), ACCOUNTS, "account_rk"
    ),
    ForeignKey(BALANCES, ("account_rk",), ACCOUNTS, "account_rk"),
    ForeignKey(BALANCES, ("currency_rk",), CURRENCIES, "currency_rk"),
    ForeignKey(ACCOUNTS, ("currency_rk",), CURRENCIES, "currency_rk"),
    ForeignKey(RATES, ("currency_rk",), CURRENCIES, "currency_rk"),
    ForeignKey(TABLE_LOG, ("process_log_id",), RUN_LOG, "log_id"),
)
