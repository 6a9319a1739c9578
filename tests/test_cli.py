"""Test the CLI end to end, from synthetic extract files to the report."""

import csv
from decimal import Decimal
from unittest.mock import patch
from uuid import uuid4

import pytest

from saldo.cli import main
from saldo.schemas import (
    CHART_OF_ACCOUNTS,
    CURRENCIES,
    EVENTS,
    FORM101_COPY,
    POSTINGS,
    TURNOVER,
)
from saldo.sources.warehouse import Warehouse
from saldo.streaming.monitors import days_to_refresh
from tests.support import assert_rows, read_data_files, make_dataframe

LEDGER = dict(
    chapter="А", ledger_account="30110", start_date="1.1.2014", end_date="1.1.2050"
)
EXTRACTS = {
    "ft_balance_f": "31.12.2017;1;35;10",
    "ft_posting_f": "2018-01-09;2;1;115;2",
    "md_account_d": "2018-01-01;2018-12-31;1;30110840000000000001;A;35;840",
    "md_currency_d": "35;2017-05-11;2050-12-31;840;USD",
    "md_exchange_rate_d": "2018-01-01;2018-01-31;35;57.5;840",
    "md_ledger_account_s": ";".join(
        LEDGER.get(name, "") for name in CHART_OF_ACCOUNTS.columns
    ),
}


@pytest.fixture
def delivery(inbox):
    for table_name, line in EXTRACTS.items():
        (inbox / f"{table_name}.csv").write_bytes(
            f"header\r\n0;{line}\r\n".encode("cp866")
        )
    return str(inbox)


@pytest.fixture
def where(warehouse):
    return [warehouse.root, "--prefix", warehouse.prefix]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_command(*args):
        output_path = str(tmp_path / uuid4().hex)
        main(["--output", output_path, *map(str, args)])
        return spark.read.parquet(output_path)

    return run_command


def test_close_month_is_idempotent(warehouse, where, delivery, tmp_path):
    report_path = tmp_path / "form101.csv"
    for _ in range(2):
        main(["close-month", *where, delivery, str(report_path), "2018-01-01"])

    (row,) = csv.DictReader(report_path.read_text(encoding="utf-8").splitlines())
    assert (row["chapter"], row["num_sc"], Decimal(row["bal_out_curr"])) == (
        "А",
        "30110",
        690,
    )
    assert warehouse.read(FORM101_COPY).count() == 1
    stages = ("load", "fill_turnover", "fill_form101", "export_csv", "import_csv")
    assert_rows(
        warehouse.read(EVENTS).where("scope = 'run'").select("job", "action_type"),
        [(stage, action) for stage in stages for action in ("start", "finish")] * 2,
    )

    main(["truncate", *where, "--table", TURNOVER.name])
    assert (warehouse.read(TURNOVER).count(), warehouse.read(POSTINGS).count()) == (
        0,
        1,
    )


def test_reports_run_against_warehouse_for_any_month(
    warehouse, where, delivery, result_of
):
    assert_rows(
        result_of("dry-run", *where, delivery).select("rows_inserted"), [(1,)] * 6
    )
    assert result_of("query", warehouse.root, "latest_load_run").isEmpty()

    main(["correct", *where, delivery])
    assert warehouse.read(TURNOVER).count() == 2
    statements_df = result_of("query", warehouse.root, "account_statements")
    assert_rows(
        statements_df,
        [
            (1, "2018-01-09", "debit", 2, 2, 12),
            (2, "2018-01-09", "credit", 1, 115, None),
        ],
    )
    missing_balances_df = result_of(
        "query", warehouse.root, "missing_opening_balances", "--date", "2018-02-01"
    )
    assert_rows(missing_balances_df, [(1, 1, "2017-12-31", 10, 1, 12)])
    latest_run_df = result_of("query", warehouse.root, "latest_load_run")
    assert_rows(
        latest_run_df.select("table_name", "finishes"), [(name, 1) for name in EXTRACTS]
    )
    with pytest.raises(SystemExit, match="takes no date"):
        main(["query", warehouse.root, "check_constraints", "--date", "2018-02-01"])


def test_count_entries_with_and_without_lookup(result_of, tmp_path):
    entries_path = tmp_path / "entries.csv"
    lookup_path = tmp_path / "list.tsv"
    counts_path = tmp_path / "counts"
    entries_path.write_text(
        "athlete_name;team;discipline\na;x;Golf\nb;x;Golf\nc;y;Polo\n"
    )
    lookup_path.write_text(
        "row_id\tdiscipline\tseason\n1\tgolf\tsummer\n2\tluge\twinter\n"
    )
    assert_rows(
        result_of("count-entries", entries_path, counts_path),
        [("Golf", 2), ("Polo", 1)],
    )
    assert_rows(
        result_of("count-entries", entries_path, counts_path, "--lookup", lookup_path),
        [(1, "golf", "summer", 2), (2, "luge", "winter", 0)],
    )


def test_follow_feed_processes_available_data_and_exits(warehouse, where, datasets):
    main(
        ["follow-feed", *where, f"{datasets['awkward']}/posting_feed.parquet", "delays"]
    )
    assert not days_to_refresh(warehouse).isEmpty()


def test_query_prints_result_or_writes_parquet(spark, datasets, tmp_path, capsys):
    main(["query", datasets["small"], "first_disciplines"])
    assert "|position|" in capsys.readouterr().out
    main(
        [
            "--output",
            str(tmp_path / "result"),
            "query",
            datasets["small"],
            "first_disciplines",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_command_does_not_interfere_with_concurrent_rewrite(spark, warehouse):
    rouble_df = make_dataframe(
        spark, CURRENCIES, [(1, "2018-01-01", None, "643", "RUB")]
    )
    with patch.object(Warehouse, "_copy_in", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            warehouse.upsert(CURRENCIES, rouble_df)
    files_before = read_data_files(warehouse.root)
    main(["log", warehouse.root, "--prefix", f"other_{warehouse.prefix}"])
    assert read_data_files(warehouse.root) == files_before
