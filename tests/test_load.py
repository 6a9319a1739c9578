"""Tests for warehouse loads, using synthetic extract files, some deliberately malformed."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from saldo.jobs import audit
from saldo.jobs.config import LoadMode, read_job
from saldo.jobs.load import load_and_summarise, load_extracts, run_configured_load
from saldo.plans.load_logs import summarise_latest_run
from saldo.queries.loading import load_audit_trail
from saldo.queries.loading_sql import LOAD_RESUME_AFTER_STOP
from saldo.schemas import (
    BALANCES,
    CURRENCIES,
    EVENTS,
    POSTINGS,
    QUARANTINED_LINES,
    RATES,
)
from saldo.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    read_data_files,
    write_extract,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)


def read_logged_events(warehouse, scope, *columns):
    return warehouse.read(EVENTS).where(F.col("scope") == scope).select(*columns)


def test_upsert_prefers_latest_file_and_skips_rejected_files(spark, warehouse, inbox):
    warehouse.append(
        BALANCES,
        make_dataframe(spark, BALANCES, [("2018-01-09", k, 7, "1") for k in (1, 2)]),
    )
    write_extract(inbox, "2-1-ft_balance_f", "2018-01-09;1;;")
    write_extract(inbox, "1-9-ft_balance_f", "9.1.2018;1;7;5", "9.1.2018;3;7;5")
    write_extract(inbox, "3-2-ft_balance_f", "9.1.2018;2;7;6", "9.1.2018;4;7;6,5")
    write_extract(inbox, "3-3-ft_balance_f", "9.1.2018;2;7;8", "2018-01-09;2;7;8")
    original_files = read_data_files(inbox)

    for _ in range(2):
        assert run_configured_load(warehouse, str(inbox), "balances") == [
            date(2018, 1, 9)
        ]
        assert_rows(
            warehouse.read(BALANCES),
            [
                ("2018-01-09", 1, None, None),
                ("2018-01-09", 2, 7, "1"),
                ("2018-01-09", 3, 7, "5"),
            ],
        )
    assert read_data_files(inbox) == original_files
    assert_rows(
        read_logged_events(warehouse, "run", "action_type"),
        [("start",), ("failed",)] * 2,
    )


def test_postings_are_summed_within_but_not_across_files(warehouse, inbox):
    write_extract(inbox, "1-1-ft_posting_f", "9.1.2018;1;2;100;100")
    write_extract(inbox, "1-2-ft_posting_f", *["9.1.2018;1;2;0.00005;"] * 2)
    write_extract(inbox, "1-3-ft_posting_f", *["9.1.2018;1;2;900000000000000;"] * 2)
    run_configured_load(warehouse, str(inbox), "postings")
    assert_rows(warehouse.read(POSTINGS), [("2018-01-09", 1, 2, "0.0002", None)])


def test_loads_extreme_dates(warehouse, inbox):
    days = ["0001-01-01", "0218-01-09", "1582-10-10", "9999-12-31"]
    for account in (1, 2):
        write_extract(inbox, "ft_balance_f", *[f"{day};{account};7;5" for day in days])
        run_configured_load(warehouse, str(inbox), "balances")
    assert_rows(
        warehouse.read(BALANCES), [(day, key, 7, 5) for day in days for key in (1, 2)]
    )


def test_supports_paths_with_spaces_quotes_and_percent_signs(
    spark, warehouse, tmp_path
):
    base_dir = tmp_path / "the bank's 100% share"
    (base_dir / "inbox").mkdir(parents=True)
    target_warehouse = Warehouse(
        spark, str(base_dir / "warehouse"), f"odd_{warehouse.prefix}"
    ).create()
    for account in (1, 2):
        write_extract(base_dir / "inbox", "ft_balance_f", f"9.1.2018;{account};7;5")
        run_configured_load(target_warehouse, str(base_dir / "inbox"), "balances")
    assert_rows(
        target_warehouse.open().read(BALANCES),
        [("2018-01-09", key, 7, 5) for key in (1, 2)],
    )
    assert read_data_files(base_dir / "warehouse" / "ds")


def test_deduplicates_identical_rates_and_rejects_conflicts(warehouse, inbox):
    write_extract(
        inbox, "1-1-md_exchange_rate_d", "9.1.2018;;1;5;036", "2018-01-09;;1;5.0;036"
    )
    write_extract(
        inbox, "1-2-md_exchange_rate_d", "9.1.2018;;2;5;036", "9.1.2018;;2;;036"
    )
    run_configured_load(warehouse, str(inbox), "exchange_rates")
    assert_rows(warehouse.read(RATES), [("2018-01-09", None, 1, "5", "036")])


def test_each_line_is_loaded_or_quarantined(warehouse, inbox):
    write_extract(
        inbox,
        "ft_posting_f",
        "9.1.2018;1;2;3;3",
        "9.1.2018;1;2;3,5;3",
        ";1;2;3;3",
        "short",
    )
    run_configured_load(warehouse, str(inbox), "postings_with_quarantine")
    assert_rows(warehouse.read(POSTINGS), [("2018-01-09", 1, 2, "3", "3")])
    assert_rows(
        warehouse.read(QUARANTINED_LINES).select("line_no", "reason", "line_text"),
        [
            (2, "bad_value in credit_amount", "2;9.1.2018;1;2;3,5;3"),
            (3, "missing_value in oper_date", "3;;1;2;3;3"),
            (4, "cell_count", "4;short"),
        ],
    )
    assert_rows(audit.load_statistics(warehouse), [(0, POSTINGS.name, 1, 0, 1, 1, 3)])


def test_quarantines_unresolvable_duplicate_keys_and_loads_valid_rows(warehouse, inbox):
    write_extract(
        inbox,
        "ft_posting_f",
        *["9.1.2018;1;2;900000000000000;"] * 2,
        "9.1.2018;1;3;5;5",
    )
    write_extract(
        inbox, "ft_balance_f", "9.1.2018;1;7;5", "9.1.2018;1;7;6", "9.1.2018;2;7;5"
    )
    load_extracts(warehouse, str(inbox), [POSTINGS, BALANCES], mode=LoadMode.QUARANTINE)
    assert_rows(warehouse.read(POSTINGS), [("2018-01-09", 1, 3, 5, 5)])
    assert_rows(warehouse.read(BALANCES), [("2018-01-09", 2, 7, 5)])
    assert_rows(
        warehouse.read(QUARANTINED_LINES).select("line_no", "reason"),
        [
            (line_no, reason)
            for line_no in (1, 2)
            for reason in ("sum_too_large", "repeated_key")
        ],
    )
    assert_rows(
        audit.load_statistics(warehouse).drop("table_name"), [(0, 1, 0, 1, 1, 2)] * 2
    )


def test_logs_every_file_including_empty_and_unmatched(warehouse, inbox):
    (inbox / "1-2-md_currency_d.csv").touch()
    (inbox / "1-3-MD_CURRENCY_D.CSV").write_text("header\n1;34;1.1.2018;;643;RUB\n")
    (inbox / "1-4-md_curency_d.csv").touch()
    summary = load_and_summarise(warehouse, str(inbox), [CURRENCIES])
    assert_rows(summary, [(CURRENCIES.name, 2, 0, 0, 1, 0)])
    assert_rows(
        audit.file_outcomes(warehouse).select("file_id", "row_count"), [(2, 0), (3, 1)]
    )
    unmatched_files = read_logged_events(
        warehouse, "stray", "action_type", F.substring_index("path", "/", -1)
    )
    assert_rows(unmatched_files, [("ignored", "1-4-md_curency_d.csv")])


def test_resume_preserves_file_order_and_detects_changed_content(warehouse, inbox):
    def resume_load(**options):
        load_extracts(warehouse, str(inbox), [BALANCES], resume=True, **options)
        return warehouse.read(BALANCES).select("account_rk", "balance_out")

    def interrupt_batch_two(validated):
        if validated.files.first().batch_no == 2:
            raise KeyboardInterrupt

    write_extract(inbox, "2-2-ft_balance_f", "9.1.2018;1;7;20")
    resume_load()
    write_extract(inbox, "1-1-ft_balance_f", "9.1.2018;1;7;10", "9.1.2018;2;7;10")
    with pytest.raises(KeyboardInterrupt):
        resume_load(run_per_batch=True, before_write=interrupt_batch_two)
    assert_rows(resume_load(), [(1, 20), (2, 10)])
    write_extract(inbox, "2-2-ft_balance_f", "9.1.2018;1;7;21")
    assert_rows(resume_load(), [(1, 21), (2, 10)])
    assert_rows(
        audit.file_outcomes(warehouse).groupBy("file_id").count(), [(1, 1), (2, 3)]
    )

    (inbox / "2-2-ft_balance_f.csv").unlink()
    write_extract(inbox, "1-5-ft_balance_f", "9.1.2018;1;7;15")
    with pytest.raises(FileNotFoundError, match="2-2-ft_balance_f"):
        resume_load()


def test_loads_custom_table_and_dialect_from_config(warehouse, inbox, tmp_path):
    config = tmp_path / "jobs.toml"
    config.write_text("""
        [branches]
        table = "branch"
        columns = ["opened date not null", "city string(5) not null", "rent decimal(9,2)"]
        key = ["opened", "city"]
        partition_by = "opened"
        repeats = "sum"
        delimiter = "|"
        encoding = "cp1251"
        date_formats = ["dd/MM/yyyy", "yyyyMMdd"]
        row_numbers = false

        [misspelt]
        table = "ft_balance_f"
        delimeter = ","
        """)
    lines = (
        'opened|city|rent\n09/01/2018|Тверь|1.5\n20180109|Тверь|2\n20180110|"a|b"|\n'
    )
    (inbox / "branch.csv").write_bytes(lines.encode("cp1251"))
    run_configured_load(warehouse, str(inbox), "branches", config)
    assert_rows(
        warehouse.read(read_job("branches", config).table),
        [("2018-01-09", "Тверь", "3.5"), ("2018-01-10", "a|b", None)],
    )
    with pytest.raises(ValueError, match="unknown setting 'delimeter'"):
        read_job("misspelt", config)


def test_uses_existing_table_schema_and_per_file_dialects(
    spark, warehouse, inbox, tmp_path
):
    schema = "branch_rk bigint, city string, opened date"
    existing = make_dataframe(
        spark, schema, [(1, "old", "2018-01-09"), (2, "stays", "2018-01-09")]
    )
    existing.write.partitionBy("opened").parquet(f"{warehouse.root}/ds/branch")
    config = tmp_path / "jobs.toml"
    config.write_text("""
        [branches]
        table = "branch"
        key = ["branch_rk", "opened"]
        files."2-*" = {delimiter = ",", encoding = "cp1251", date_formats = ["MM/dd/yyyy"]}
        """)
    write_extract(inbox, "1-1-branch", "1;first;9.1.2018", "3;new;10.1.2018")
    (inbox / "2-1-branch.csv").write_bytes(
        "header\n1,1,Тверь,01/09/2018\n".encode("cp1251")
    )
    write_extract(inbox, "3-1-branch", "1;rejected;9.1.2018", ";no key;9.1.2018")
    for _ in range(2):
        run_configured_load(warehouse, str(inbox), "branches", config)
    assert_rows(
        warehouse.read(warehouse.reflect("ds", "branch")),
        [
            (1, "Тверь", "2018-01-09"),
            (2, "stays", "2018-01-09"),
            (3, "new", "2018-01-10"),
        ],
    )


def test_config_can_map_columns_by_header(warehouse, inbox, tmp_path):
    config = tmp_path / "jobs.toml"
    config.write_text('[named]\ntable = "ft_balance_f"\nby_header = true\n')
    header = "NOTE;balance_out;ON_DATE ;CURRENCY_RK;ACCOUNT_RK"
    write_extract(inbox, "1-1-ft_balance_f", "x;5;9.1.2018;7;1", header=header)
    write_extract(
        inbox,
        "1-2-ft_balance_f",
        "9.1.2018;2;7;5",
        header="ON_DATE;ACCOUNT_RK;?;BALANCE_OUT",
    )
    run_configured_load(warehouse, str(inbox), "named", config)
    assert_rows(warehouse.read(BALANCES), [("2018-01-09", 1, 7, "5")])
    with pytest.raises(ValueError, match="no job 'balances'"):
        run_configured_load(warehouse, str(inbox), "balances", config)


def test_full_refresh_removes_existing_rows(spark, warehouse, inbox):
    warehouse.append(
        BALANCES, make_dataframe(spark, BALANCES, [("2017-12-31", 1, 7, "1")])
    )
    write_extract(inbox, "ft_balance_f", "not a row")
    run_configured_load(warehouse, str(inbox), "balances_from_scratch")
    assert_rows(warehouse.read(BALANCES), [])
    with pytest.raises(ValueError, match="one run"):
        load_extracts(warehouse, str(inbox), mode=LoadMode.REFRESH, resume=True)


@pytest.mark.parametrize("moment", ["before_write", "after_write"])
def test_resumed_load_matches_uninterrupted_load(spark, warehouse, inbox, moment):
    for batch in (1, 2):
        lines = [f"9.1.2018;1;2;{batch};", f"9.1.2018;{batch};0;9;"]
        write_extract(inbox, f"{batch}-{batch}-ft_posting_f", *lines)
    options = {"tables": [POSTINGS], "run_per_batch": True, "resume": True}
    hook_calls = []

    def interrupt_second_write(*_):
        hook_calls.append(None)
        if len(hook_calls) == 2:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        load_extracts(
            warehouse, str(inbox), **options, **{moment: interrupt_second_write}
        )
    restarted = Warehouse(spark, warehouse.root, f"again_{warehouse.prefix}").create()
    for _ in range(2):
        load_extracts(
            restarted, str(inbox), **options, **{moment: interrupt_second_write}
        )

    assert len(hook_calls) == 3
    assert_rows(
        restarted.read(POSTINGS).drop("oper_date", "debet_amount"),
        [(1, 2, "2"), (1, 0, "9"), (2, 0, "9")],
    )
    events = restarted.read(EVENTS)
    assert events.select("run_id").distinct().count() == 2
    assert_rows(
        events.select("batch_no", "scope", "action_type"),
        [
            (b, s, a)
            for b in (1, 2)
            for s in ("run", "table", "file")
            for a in ("start", "finish")
        ],
    )


def test_failure_is_logged_and_appears_in_run_summary(warehouse, inbox):
    def fail_on_postings(validated):
        if validated.table is POSTINGS:
            raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        load_extracts(
            warehouse, str(inbox), [BALANCES, POSTINGS], before_write=fail_on_postings
        )
    assert_rows(
        read_logged_events(warehouse, "run", "action_type"), [("start",), ("failed",)]
    )
    summary = summarise_latest_run(*audit.to_legacy_logs(warehouse.read(EVENTS)))
    assert_rows(
        summary.select("table_name", "starts", "finishes"),
        [(BALANCES.name, 1, 1), (POSTINGS.name, 1, 0)],
    )


def test_audit_trail_covers_every_run_and_file(spark, datasets):
    events = load_audit_trail(spark, datasets["awkward"]).collect()
    files = collect_sorted_rows(run_sql(datasets["awkward"], LOAD_RESUME_AFTER_STOP))

    expected = Counter()
    for batch, file_id, table, status, key_count, *_ in files:
        outcome = ("finish", key_count) if status == "loaded" else ("failed", None)
        expected.update(
            [(batch, table, file_id, "start", None), (batch, table, file_id, *outcome)]
        )
    batches = {file[0] for file in files}
    for batch in batches:
        failed = any(file[0] == batch and file[3] == "rejected" for file in files)
        for action in ("start", "failed" if failed else "finish"):
            expected[batch, None, None, action, None] += 1
    assert Counter(event[:5] for event in events) == expected

    assert (
        len({e.run_id for e in events})
        == len({(e.run_id, e.batch_no) for e in events})
        == 2
    )
    event_times = {
        (e.batch_no, e.file_id, e.action_type == "start"): e.action_time for e in events
    }
    for batch, file_id, *_ in files:
        expected_order = [
            (None, True),
            (file_id, True),
            (file_id, False),
            (None, False),
        ]
        timestamps = [event_times[batch, *step] for step in expected_order]
        assert timestamps == sorted(timestamps)
