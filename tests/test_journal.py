"""Tests that the event log retains all entries under concurrent writes and bounds its file count."""

from unittest.mock import patch

import pytest

from saldo.jobs.audit import RUN_SCOPE, RunLogger
from saldo.plans.load_logs import START
from saldo.schemas import EVENTS
from saldo.session import run_concurrently
from saldo.sources import journal
from saldo.sources.warehouse import Warehouse
from tests.support import assert_rows, read_data_files


def test_compaction_preserves_concurrent_writes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(journal, "ENTRIES_PER_TURN", 4)

    def write_events(job):
        for batch_no in range(20):
            logger = RunLogger(warehouse, job, batch_no)
            logger.log(logger.events(START, RUN_SCOPE))

    run_concurrently(spark, write_events, "abc")
    events = spark.table(warehouse.name(EVENTS)).select("job", "batch_no")
    assert_rows(events, [(job, batch_no) for job in "abc" for batch_no in range(20)])
    assert len(warehouse.partitions(EVENTS)) == journal.SEGMENTS
    assert len(read_data_files(warehouse.location(EVENTS))) < 60


def test_file_count_stays_bounded(warehouse, monkeypatch):
    monkeypatch.setattr(journal, "ENTRIES_PER_TURN", 2)
    logger = RunLogger(warehouse, "job")
    for _ in range(16):
        logger.log(logger.events(START, RUN_SCOPE))
        assert len(read_data_files(warehouse.location(EVENTS))) <= 3 * journal.SEGMENTS
    assert logger.so_far().count() == 16


def test_interrupted_compaction_does_not_lose_or_duplicate_events(warehouse):
    logger = RunLogger(warehouse, "job")
    for _ in range(5):
        logger.log(logger.events(START, RUN_SCOPE))
    with patch.object(Warehouse, "_copy_in", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            warehouse.compact(EVENTS)
    assert logger.so_far().count() == 5

    logger.log(logger.events(START, RUN_SCOPE))
    assert logger.so_far().count() == 6
    warehouse.compact(EVENTS)
    assert logger.so_far().count() == 6
    assert len(read_data_files(warehouse.location(EVENTS))) == 1
