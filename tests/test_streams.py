"""Test that streams reach the same state regardless of input batching, crashes and restarts."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from saldo.plans.form101 import build_trial_balance
from saldo.queries import streams_sql
from saldo.queries.trial import RUN_DATE
from saldo.schemas import (
    BALANCES,
    EXTRACT_LINES,
    POSTING_FEED,
    POSTINGS,
    RUN_LOG,
    TABLE_LOG,
)
from saldo.sources.scratch import Scratch
from saldo.sources.tables import OverlaySource, ParquetFolder
from saldo.streaming import extracts, ledger, monitors, runner
from saldo.streaming.runner import Pace
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_results_equal,
    read_data_files,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)

NUM_CHUNKS = 3


@pytest.fixture
def given(spark, datasets):
    return ParquetFolder(spark, datasets["awkward"])


def crash_after_first_batch(start_stream):
    """Fail the first micro-batch after its writes finish but before the checkpoint commit."""
    with patch.object(Scratch, "__exit__", side_effect=RuntimeError("power cut")):
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_stream().awaitTermination()


def feed_in_chunks(source, tmp_path, tables, start_stream):
    """Feed the tables in randomly ordered chunks, with a restart per chunk and one crash."""
    for chunk_index in range(NUM_CHUNKS):
        for table in tables:
            rows = pq.read_table(source.path(table))
            shuffled_indices = random.Random(4).sample(
                range(rows.num_rows), rows.num_rows
            )
            (tmp_path / table.name).mkdir(exist_ok=True)
            chunk = rows.take(shuffled_indices[chunk_index::NUM_CHUNKS])
            pq.write_table(chunk, tmp_path / table.name / f"{chunk_index}.parquet")
        folders = [str(tmp_path / table.name) for table in tables]
        if chunk_index == 1:
            crash_after_first_batch(lambda folders=folders: start_stream(*folders))
        else:
            start_stream(*folders).awaitTermination()


FEED_STREAMS = {
    "turnover": (
        lambda warehouse, feed, source: ledger.keep_turnover(
            warehouse, feed, source=source
        ),
        ledger.LIVE_TURNOVER,
        streams_sql.STREAM_ACCOUNT_TURNOVER,
    ),
    "form101": (
        lambda warehouse, feed, source: ledger.keep_form101(
            warehouse, feed, RUN_DATE, source=source
        ),
        ledger.LIVE_FORM101,
        streams_sql.STREAM_FORM101,
    ),
    "balances": (
        lambda warehouse, feed, source: ledger.keep_balances(
            warehouse, feed, RUN_DATE, source=source
        ),
        ledger.LIVE_BALANCES,
        streams_sql.STREAM_LIVE_BALANCES,
    ),
    "hourly_volume": (
        lambda warehouse, feed, source: monitors.watch_hourly_volume(
            warehouse, feed, source=source
        ),
        monitors.HOURLY_VOLUME,
        streams_sql.STREAM_HOURLY_VOLUME,
    ),
    "double_entries": (
        lambda warehouse, feed, _: monitors.watch_double_entries(warehouse, feed),
        monitors.DOUBLE_ENTRIES,
        streams_sql.STREAM_DOUBLE_ENTRIES,
    ),
}


@pytest.mark.parametrize("name", FEED_STREAMS)
def test_feed_streams_count_each_posting_exactly_once(warehouse, given, tmp_path, name):
    start_stream, table, sql = FEED_STREAMS[name]
    feed_in_chunks(
        given,
        tmp_path,
        [POSTING_FEED],
        lambda feed: start_stream(warehouse, feed, given),
    )
    assert_results_equal(
        warehouse.read(table).select(table.columns).toArrow(),
        run_sql(given.folder, sql),
    )


def test_batches_too_large_to_broadcast_give_the_same_totals(
    warehouse, given, tmp_path
):
    start_stream, table, sql = FEED_STREAMS["hourly_volume"]
    with (
        patch("saldo.streaming.feed.MAX_BROADCAST_ROWS", 0),
        patch.object(runner, "MAX_BROADCAST_ROWS", 0),
    ):
        feed_in_chunks(
            given,
            tmp_path,
            [POSTING_FEED],
            lambda feed: start_stream(warehouse, feed, given),
        )
    assert_results_equal(
        warehouse.read(table).select(table.columns).toArrow(),
        run_sql(given.folder, sql),
    )


def test_small_files_are_compacted_without_losing_rows(warehouse, given, tmp_path):
    start_stream, table, sql = FEED_STREAMS["double_entries"]
    with (
        patch("saldo.sources.warehouse.SPARE_FILES", 0),
        patch.object(warehouse, "compact", wraps=warehouse.compact) as compact_spy,
    ):
        feed_in_chunks(
            given,
            tmp_path,
            [POSTING_FEED],
            lambda feed: start_stream(warehouse, feed, None),
        )
    assert monitors.SEEN_POSTINGS in [
        call.args[0] for call in compact_spy.call_args_list
    ]
    assert_results_equal(
        warehouse.read(table).select(table.columns).toArrow(),
        run_sql(given.folder, sql),
    )


def test_days_to_refresh_counts_each_posting_exactly_once(warehouse, given, tmp_path):
    feed_in_chunks(
        given,
        tmp_path,
        [POSTING_FEED],
        lambda feed: monitors.watch_delays(warehouse, feed),
    )
    expected = run_sql(given.folder, streams_sql.STREAM_BACKDATED_POSTINGS)
    assert_results_equal(monitors.days_to_refresh(warehouse).toArrow(), expected)


def test_feed_totals_are_upserted_and_null_key_postings_are_quarantined_once(
    warehouse, given, tmp_path
):
    warehouse.create([ledger.LIVE_POSTINGS]).append(
        ledger.LIVE_POSTINGS, given.read(POSTINGS)
    )
    feed_in_chunks(
        given,
        tmp_path,
        [POSTING_FEED],
        lambda feed: ledger.keep_postings(warehouse, feed),
    )
    postings_df = (
        warehouse.read(ledger.LIVE_POSTINGS)
        .drop("micro_batch")
        .fillna(0, ["feed_postings"])
    )
    assert_results_equal(
        postings_df.toArrow(), run_sql(given.folder, streams_sql.STREAM_POSTINGS_UPSERT)
    )
    null_key_posting_ids = {
        (row[0],)
        for row in collect_sorted_rows(given.read(POSTING_FEED))
        if None in row[2:5]
    }
    assert null_key_posting_ids
    assert_rows(
        warehouse.read(ledger.QUARANTINED_POSTINGS).select("posting_id"),
        null_key_posting_ids,
    )


def test_load_monitor_handles_out_of_order_start_and_finish_events(
    warehouse, given, tmp_path
):
    feed_in_chunks(
        given,
        tmp_path,
        [RUN_LOG, TABLE_LOG],
        lambda *log_folders: monitors.watch_loads(warehouse, *log_folders),
    )
    expected = run_sql(given.folder, streams_sql.STREAM_LOAD_MONITOR)
    assert_results_equal(
        warehouse.read(monitors.LOAD_STATUS).drop("micro_batch").toArrow(), expected
    )


def test_extracts_are_applied_in_file_order_not_arrival_order(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def start_stream(trigger_config):
        return extracts.watch_extracts(warehouse, str(inbox), BALANCES, trigger_config)

    # Synthetic files: the second is CP866-encoded and the third is intentionally malformed.
    (inbox / "2-1-ft_balance_f.csv").write_text("h\n1;9.1.2018;1;7;20\n")
    crash_after_first_batch(lambda: start_stream(Pace()))
    stream = start_stream(Pace(poll_interval="100 milliseconds", files_per_batch=1))
    try:
        for prefix, text in (
            ("1-5", "№\n1;9.1.2018;1;7;10\n2;9.1.2018;2;7;10"),
            ("3-2", "h\n1;bad"),
        ):
            staging_path = tmp_path / f"{prefix}-ft_balance_f.csv"
            staging_path.write_bytes(text.encode("cp866"))
            staging_path.rename(inbox / staging_path.name)
        stream.processAllAvailable()
    finally:
        stream.stop()

    balances_df = warehouse.read(extracts.watched(BALANCES))
    assert_rows(
        balances_df.select("account_rk", "balance_out", "source_file_id"),
        [(1, 20, 1), (2, 10, 5)],
    )
    rejected_df = warehouse.read(extracts.rejected_files_table(BALANCES))
    assert_rows(rejected_df.select("file_id", "flawed_lines"), [(2, 1)])


@pytest.mark.parametrize("place", ["folder", "landing.parquet"])
def test_multipart_extract_is_processed_atomically_regardless_of_batch_size(
    warehouse, tmp_path, place
):
    # Synthetic two-part files: the second file has a malformed line in its second part.
    rows_by_file_id = {1: ["1;7;5", "2;7;5", "3;7;5"], 2: ["4;7;5", "5;7;5", "bad"]}
    for file_id, rows in rows_by_file_id.items():
        raw_lines = ["header", *[f"0;9.1.2018;{row}" for row in rows]]
        lines = [
            (file_id, 1, BALANCES.name, *numbered_line)
            for numbered_line in enumerate(raw_lines)
        ]
        for part_index, part in enumerate([lines[:2], lines[2:]]):
            folder = tmp_path / place / f"1-{file_id}-ft_balance_f.csv"
            if place == "folder":
                folder.mkdir(parents=True, exist_ok=True)
                (folder / f"part-{part_index}").write_text(
                    "".join(f"{line[-1]}\n" for line in part)
                )
            else:
                folder.parent.mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(EXTRACT_LINES, part),
                    f"{folder}-{part_index}.parquet",
                )
    trigger_config = Pace(files_per_batch=1)
    extracts.watch_extracts(
        warehouse, str(tmp_path / place), BALANCES, trigger_config
    ).awaitTermination()
    assert_rows(
        warehouse.read(extracts.watched(BALANCES)).select("account_rk"),
        [(1,), (2,), (3,)],
    )
    rejected_df = warehouse.read(extracts.rejected_files_table(BALANCES))
    assert_rows(
        rejected_df.select("file_id", "sound_lines", "flawed_lines"), [(2, 2, 1)]
    )


def test_report_is_populated_before_any_postings_arrive(spark, warehouse, given, inbox):
    ledger.keep_form101(
        warehouse, str(inbox), RUN_DATE, source=given
    ).awaitTermination()
    expected_df = build_trial_balance(
        OverlaySource(given, {POSTINGS: make_dataframe(spark, POSTINGS, [])}),
        [RUN_DATE],
    )
    assert (
        collect_sorted_rows(
            warehouse.read(ledger.LIVE_FORM101).select(expected_df.columns)
        )
        == collect_sorted_rows(expected_df)
        != []
    )


def test_small_batches_are_append_only_until_compaction(
    warehouse, given, inbox, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    table = ledger.LIVE_BALANCES

    def run_batch(batch_id, account_keys):
        rows = [
            (100 * batch_id + key, "2018-01-09", "2018-01-09", 0, key, 1, 1)
            for key in account_keys
        ]
        pq.write_table(
            make_arrow_table(POSTING_FEED, rows), inbox / f"{batch_id}.parquet"
        )
        stream = ledger.keep_balances(warehouse, str(inbox), RUN_DATE, source=given)
        stream.awaitTermination()
        (state_operator,) = stream.lastProgress.stateOperators
        assert any(
            metric.startswith("rocksdb") for metric in state_operator.customMetrics
        )
        return (
            read_data_files(warehouse.location(table)),
            warehouse.read_versions(table).count(),
        )

    (first_files, _), (second_files, version_count) = run_batch(
        0, range(1, 50)
    ), run_batch(1, [1])
    assert first_files.items() < second_files.items() and version_count == 50 + 2
    third_files, version_count = run_batch(2, [1])
    assert not second_files.keys() & third_files.keys() and version_count == 50 + 2
    assert_rows(warehouse.read(table).where("legs > 1").select("legs"), [(3,), (51,)])
