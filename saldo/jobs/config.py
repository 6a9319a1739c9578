"""Parse single-table load jobs from a TOML file. See ``loads.toml`` for the settings."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, fields, replace
from enum import Enum
from pathlib import Path

from pyspark.sql.types import DecimalType

from saldo.functions.cells import DEFAULT_DIALECT, Dialect
from saldo.schemas import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    Field,
    DuplicatePolicy,
    Table,
    get_detail_table,
)
from saldo.sources.warehouse import Warehouse

DEFAULT_CONFIG = Path(__file__).with_name("loads.toml")

_TYPES = {"bigint": BIGINT, "date": DATE, "int": INT, "string": TEXT}
_NAME = "[a-z][a-z0-9_]*"
_COLUMN = re.compile(
    rf"(?P<name>{_NAME}) +(?:(?P<plain>{'|'.join(_TYPES)})|string\((?P<length>\d+)\)"
    r"|decimal\((?P<precision>\d+), *(?P<scale>\d+)\))(?P<required> +not null)?"
)
_DIALECT_SETTINGS = {setting.name for setting in fields(Dialect)}
_SETTINGS = {
    "table",
    "mode",
    "by_header",
    "columns",
    "key",
    "partition_by",
    "repeats",
    "files",
}


class LoadMode(Enum):
    """How a load handles invalid lines and existing rows."""

    UPSERT = "upsert"
    QUARANTINE = "quarantine"
    REFRESH = "refresh"


@dataclass(frozen=True)
class LoadJob:
    """The target table, load mode and file format options of a load job."""

    table: Table
    mode: LoadMode
    by_header: bool
    dialect: Dialect
    file_dialects: Mapping[str, Dialect]


def _parse_field(declaration: str) -> Field:
    match = _COLUMN.fullmatch(declaration.strip().lower())
    if not match:
        raise ValueError(
            f"{declaration!r} is not a column like 'city string(40) not null'"
        )
    data_type = _TYPES.get(match["plain"], TEXT)
    if match["precision"]:
        data_type = DecimalType(int(match["precision"]), int(match["scale"]))
    length = match["length"] and int(match["length"])
    return Field(match["name"], data_type, bool(match["required"]), length)


def _table_from_config(job_config: Mapping) -> Table:
    partition_by = (job_config["partition_by"],) if "partition_by" in job_config else ()
    return Table(
        "ds",
        job_config["table"],
        tuple(map(_parse_field, job_config["columns"])),
        partition_by=partition_by,
    )


def _table_from_catalog(job_config: Mapping, warehouse: Warehouse | None) -> Table:
    if warehouse is None:
        raise ValueError(
            f"the columns of {job_config['table']} must come from a warehouse"
        )
    catalog_table = warehouse.reflect("ds", job_config["table"])
    columns = (
        replace(column, required=column.name in job_config["key"])
        for column in catalog_table.fields
    )
    return replace(catalog_table, fields=tuple(columns))


def _table(job_config: Mapping, warehouse: Warehouse | None) -> Table:
    name = job_config["table"]
    key = tuple(job_config.get("key", ()))
    if "columns" not in job_config and not key:
        return get_detail_table(name)
    if not re.fullmatch(_NAME, name):
        raise ValueError(f"{name!r} is not a lower-case identifier")
    table = (
        _table_from_config(job_config)
        if "columns" in job_config
        else _table_from_catalog(job_config, warehouse)
    )
    required_types = {
        column.name: column.type for column in table.fields if column.required
    }
    if not key or not set(key) <= required_types.keys():
        raise ValueError(f"{name} needs a key of columns that are declared not null")
    if any(
        partition_col not in key or required_types[partition_col] != DATE
        for partition_col in table.partition_by
    ):
        raise ValueError(f"{name} can be partitioned only by a date of its key")
    return replace(
        table,
        key=key,
        repeats=DuplicatePolicy[job_config.get("repeats", "reject").upper()],
    )


def _parse_dialect(
    job_name: str, section: Mapping, base: Dialect, ignored_keys: Collection[str] = ()
) -> Dialect:
    """Override ``base`` with a config section's format options, skipping ``ignored_keys``."""
    overrides = {
        name: value for name, value in section.items() if name not in ignored_keys
    }
    if unknown_keys := overrides.keys() - _DIALECT_SETTINGS:
        raise ValueError(
            f"job {job_name!r} has the unknown setting {min(unknown_keys)!r}"
        )
    return replace(
        base,
        **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()},
    )


def read_job(
    name: str,
    config_path: Path | str = DEFAULT_CONFIG,
    warehouse: Warehouse | None = None,
) -> LoadJob:
    """Read the named job from a configuration file.

    If the job defines a key but no columns, the schema comes from the table in ``warehouse``.
    """
    jobs = tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
    if name not in jobs:
        raise ValueError(f"{config_path} has no job {name!r}; it has {', '.join(jobs)}")
    job_config = jobs[name]
    dialect = _parse_dialect(name, job_config, DEFAULT_DIALECT, _SETTINGS)
    return LoadJob(
        _table(job_config, warehouse),
        LoadMode(job_config.get("mode", "upsert")),
        job_config.get("by_header", False),
        dialect,
        {
            pattern: _parse_dialect(name, section, dialect)
            for pattern, section in job_config.get("files", {}).items()
        },
    )
