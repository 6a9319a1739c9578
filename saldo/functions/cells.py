"""Decode, split and strictly parse delimited lines into typed values."""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from saldo.schemas import DATE, Field

UTF8 = "UTF-8"
CP866 = "CP866"

# Placeholders that source systems use for missing values.
NULL_MARKERS = ("NA", "N/A", "NULL", "NaN")

# Validation error codes for data lines.
CELL_COUNT = "cell_count"
BAD_VALUE = "bad_value"
MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_YEAR = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = rf"\A(?:(?:[0-9]{{1,2}}\.){{2}}{_YEAR}|{_YEAR}(?:-[0-9]{{1,2}}){{2}})\z"
_DAY_FIRST = r"\A([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"
_DAY_FIRST_ALT_SEPARATOR = r"\A([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})\z"

_HIGH_BYTES = bytes(range(128, 256))


@dataclass(frozen=True)
class Dialect:
    """Format options for a source system's delimited files.

    If ``encoding`` is unset, each file is read as UTF-8, falling back to CP866. An explicit
    encoding must be UTF-8 or a single-byte extension of ASCII. ``date_formats`` are Spark datetime
    patterns, such as ``dd/MM/yyyy``, that override the two default formats. If ``row_numbers`` is
    set, the first cell of every line is ignored.
    """

    delimiter: str = ";"
    encoding: str | None = None
    date_formats: tuple[str, ...] = ()
    row_numbers: bool = True

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"{self.delimiter!r} cannot separate cells")
        if self.encoding and not _is_utf8(self.encoding):
            characters = bytes(range(256)).decode(self.encoding, "replace")
            if len(characters) != 256 or characters[:128].encode() != bytes(range(128)):
                raise ValueError(
                    f"{self.encoding} is not a single-byte extension of ASCII"
                )


DEFAULT_DIALECT = Dialect()


def _is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


def decode(raw_bytes: Column, encoding: str) -> Column:
    """Decode bytes using an encoding supported by :class:`Dialect`, returning null if invalid.

    Spark supports few charsets. A single-byte encoding and Latin-1 both map each byte to one
    character and agree on ASCII, so decoding as Latin-1 and translating bytes 128-255 is equivalent.
    """
    if _is_utf8(encoding):
        return F.try_validate_utf8(raw_bytes.cast("string"))
    high_chars = _HIGH_BYTES.decode(encoding, "replace")
    return F.translate(
        F.decode(raw_bytes, "ISO-8859-1"), _HIGH_BYTES.decode("latin-1"), high_chars
    )


def strip_bom(line: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to UTF-8 files."""
    return F.regexp_replace(line, "\\A\ufeff", "")


def split_cells(line: Column, delimiter: str = DEFAULT_DIALECT.delimiter) -> Column:
    """Split a delimited line into raw cells, returning null if its quoting is malformed.

    Callers must :func:`unquote` the cells they extract. Unquoting here would require a higher-order
    function over the array, which would disable Spark codegen for all parsing.
    """
    sep_pattern = rf"\x{{{ord(delimiter):x}}}"
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    cell_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!")[^{sep_pattern}]*+)'
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(f"({cell_pattern}){sep_pattern}"), 1
    )
    return F.when(~line.contains('"'), F.split(line, re.escape(delimiter))).when(
        line.rlike(rf"\A{cell_pattern}(?:{sep_pattern}{cell_pattern})*+\z"), raw_cells
    )


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a cell from :func:`split_cells`."""
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _quote_for_csv(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.contains(",") | cell.contains('"'), quoted).otherwise(cell)


def with_commas(line: Column) -> Column:
    """Convert a ``;``-delimited line to comma-delimited, quoting cells only where needed."""
    requoted = F.transform(F.transform(split_cells(line), unquote), _quote_for_csv)
    return F.when(
        line.contains(",") | line.contains('"'), F.array_join(requoted, ",")
    ).otherwise(F.replace(line, F.lit(";"), F.lit(",")))


def parse_cell(
    cell: Column, data_type: DataType, date_formats: Sequence[str] = ()
) -> Column:
    """Parse a cell as ``data_type``, returning null if it is blank or malformed.

    Strings are returned unchanged. Dates use the first matching pattern in ``date_formats``,
    defaulting to ``day.month.year`` or ``year-month-day`` if none are given. Numbers must be plain
    digits with an optional minus sign and, for decimals, a decimal point. Spark's built-in casts
    are much more lenient and could turn a typo into an incorrect amount.
    """
    if isinstance(data_type, StringType):
        return cell
    text = castable = F.trim(cell)
    if isinstance(data_type, DateType) and date_formats:
        return F.coalesce(
            *[F.try_to_date(text, date_format) for date_format in date_formats]
        )
    if isinstance(data_type, DateType):
        castable = F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1")
        pattern = _DATE_PATTERN
    elif isinstance(data_type, DecimalType):
        pattern = DECIMAL_PATTERN
    elif isinstance(data_type, IntegralType):
        pattern = INTEGER_PATTERN
    else:
        raise ValueError(f"cells cannot hold values of type {data_type.simpleString()}")
    return F.when(text.rlike(pattern), castable.try_cast(data_type.simpleString()))


def cell_error(
    cell: Column,
    value: Column,
    required: Column | bool,
    max_length: Column | int | None,
) -> Column:
    """Return the validation error code for a cell and its parsed ``value``, or null if valid."""
    parse_error = F.when(F.trim(cell) != "", BAD_VALUE).when(
        F.lit(required), MISSING_VALUE
    )
    error = F.when(value.isNull(), parse_error)
    return (
        error
        if max_length is None
        else error.when(F.length(cell) > max_length, TOO_LONG)
    )


def field_error(cell: Column, value: Column, field: Field) -> Column:
    """Apply :func:`cell_error` using the constraints of a schema field."""
    return cell_error(cell, value, field.required, field.max_length)


def repair_date(cell: Column) -> Column:
    """Parse a date, allowing slashes, hyphens or a trailing midnight time; null if invalid."""
    text = F.regexp_replace(F.trim(cell), r" 00:00:00\z", "")
    normalised = F.regexp_replace(text, _DAY_FIRST_ALT_SEPARATOR, "$1.$3.$4")
    return F.when(~text.endswith(" "), parse_cell(normalised, DATE))


def repair_number(cell: Column, data_type: DataType) -> Column:
    """Parse a number, allowing spaces between digits, a decimal comma or a redundant ``.0``."""
    text = F.translate(cell, ", \u00a0", ".")
    if isinstance(data_type, IntegralType):
        text = F.regexp_replace(text, r"\.0++\z", "")
    return parse_cell(text, data_type)
