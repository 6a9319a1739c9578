"""Test creating, updating, reopening and dropping warehouse tables, including interrupted writes."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from saldo.schemas import BALANCES, CURRENCIES, WAREHOUSE_TABLES
from saldo.sources.warehouse import Warehouse
from tests.support import assert_rows, read_data_files, make_dataframe

STORED = [
    ("2018-01-01", 1, 7, "10"),
    ("2018-01-01", 2, 7, "20"),
    ("2018-01-02", 1, 7, "30"),
]
CHANGES = [("2018-01-01", 2, None, None), ("2018-01-03", 1, 7, "40")]
MERGED = [STORED[0], STORED[2], *CHANGES]


@pytest.fixture
def filled(spark, warehouse):
    warehouse.append(BALANCES, make_dataframe(spark, BALANCES, STORED))
    return warehouse


def reopen_warehouse(warehouse):
    """Reopen the warehouse under a new prefix to simulate a process with an empty catalog."""
    return Warehouse(
        warehouse.spark, warehouse.root, f"again_{warehouse.prefix}"
    ).create()


def test_upsert_replaces_whole_rows_without_rewriting_other_partitions(spark, filled):
    unaffected_partition = f"{filled.location(BALANCES)}/on_date=2018-01-02"
    files_before = read_data_files(unaffected_partition)
    for _ in range(2):
        affected_dates = filled.upsert(
            BALANCES, make_dataframe(spark, BALANCES, CHANGES)
        )
        assert affected_dates == [date(2018, 1, 1), date(2018, 1, 3)]
        assert_rows(filled.read(BALANCES), MERGED)
    assert files_before and read_data_files(unaffected_partition) == files_before
    assert not read_data_files(f"{filled.root}/_staging")


def test_failed_write_leaves_table_unchanged(spark, filled):
    failing_df = make_dataframe(spark, BALANCES, CHANGES).withColumn(
        "currency_rk",
        F.when(F.col("account_rk") == 1, F.raise_error("disk full")).cast("bigint"),
    )
    with pytest.raises(PySparkException, match="disk full"):
        filled.replace(BALANCES, failing_df)
    assert_rows(filled.read(BALANCES), STORED)


def test_interrupted_partition_overwrite_loses_no_data(spark, filled):
    def corrupt_partition_and_interrupt(self, table, staged):
        self._insert(
            table,
            make_dataframe(spark, BALANCES, [("2018-01-01", 99, 0, "0")]),
            overwrite=True,
        )
        raise KeyboardInterrupt

    with patch.object(Warehouse, "_copy_in", corrupt_partition_and_interrupt):
        with pytest.raises(KeyboardInterrupt):
            filled.upsert(BALANCES, make_dataframe(spark, BALANCES, CHANGES))
    assert_rows(filled.read(BALANCES), MERGED)

    reopened_warehouse = reopen_warehouse(filled)
    assert_rows(
        spark.table(reopened_warehouse.name(BALANCES)).select(BALANCES.columns), MERGED
    )
    reopened_warehouse.upsert(BALANCES, make_dataframe(spark, BALANCES, STORED))
    assert_rows(reopened_warehouse.read(BALANCES), [*STORED, CHANGES[1]])


def test_next_write_completes_interrupted_write(spark, warehouse):
    first_row, second_row = [(key, "2018-01-01", None, "643", "RUB") for key in (1, 2)]
    with patch.object(Warehouse, "_copy_in", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            warehouse.upsert(CURRENCIES, make_dataframe(spark, CURRENCIES, [first_row]))
    warehouse.upsert(CURRENCIES, make_dataframe(spark, CURRENCIES, [second_row]))
    assert_rows(spark.table(warehouse.name(CURRENCIES)), [first_row, second_row])


def test_reader_sees_updates_from_another_process(spark, filled):
    reader = reopen_warehouse(filled)
    assert_rows(reader.read(BALANCES), STORED)
    filled.upsert(BALANCES, make_dataframe(spark, BALANCES, CHANGES))
    assert_rows(reader.read(BALANCES), MERGED)


def test_replace_days_clears_partitions_without_new_rows(spark, filled):
    filled.replace_days(
        BALANCES,
        make_dataframe(spark, BALANCES, CHANGES[1:]),
        [date(2018, 1, 2), date(2018, 1, 3)],
    )
    for warehouse in (filled, reopen_warehouse(filled)):
        assert_rows(warehouse.read(BALANCES), [*STORED[:2], CHANGES[1]])


def test_repeated_create_preserves_existing_rows(filled):
    assert_rows(filled.create().read(BALANCES), STORED)
    assert_rows(reopen_warehouse(filled).read(BALANCES), STORED)


def test_drop_removes_tables_rows_and_namespaces_but_keeps_unrelated_files(
    spark, filled, tmp_path
):
    unrelated_file = tmp_path / "warehouse" / "ds" / "notes.txt"
    unrelated_file.write_text("keep")
    for _ in range(2):
        filled.drop()
    assert not any(filled.exists(table) for table in WAREHOUSE_TABLES)
    assert not spark.catalog.databaseExists(f"{filled.prefix}ds")
    assert unrelated_file.exists()
    assert filled.create().read(BALANCES).isEmpty()


def test_create_and_drop_reject_prefix_used_by_another_warehouse(
    spark, filled, tmp_path
):
    conflicting_warehouse = Warehouse(spark, str(tmp_path / "elsewhere"), filled.prefix)
    for operation in (conflicting_warehouse.create, conflicting_warehouse.drop):
        with pytest.raises(ValueError, match="another prefix"):
            operation()
    assert_rows(filled.read(BALANCES), STORED)
