"""Round-trip tests for delimited files and a database. Malformed inputs are synthetic."""

import itertools

import numpy as np
import pyarrow.csv
import pytest

from saldo.jobs import entry_lists
from saldo.schemas import (
    ATHLETES,
    BALANCES,
    CURRENCIES,
    DISCIPLINES,
    POSTINGS,
)
from saldo.sources import delimited
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    read_data_files,
    make_dataframe,
    settings,
)

AMOUNTS = [0, None, "-0.00000001", "999999999999999.99999999", *[7] * 8]
CHAPTERS = (None, "", "А")
REPORT = [
    ("2018-01-01", "2018-01-31", chapter, "00301", 1, *AMOUNTS) for chapter in CHAPTERS
]


@pytest.mark.parametrize("breaks", ["\n\r", ""])
@pytest.mark.parametrize("separator", [",", ";", "\t"])
def test_round_trip_preserves_special_characters(spark, tmp_path, separator, breaks):
    tokens = [
        "",
        " ",
        '"',
        ";",
        ",",
        "\t",
        "\\",
        *breaks,
        "#",
        "\0",
        "\ufeff",
        "'",
        "é",
        "NA",
    ]
    texts = [None, *map("".join, itertools.product(tokens, repeat=3))]
    rows = [(text, text, text) for text in texts]
    output_dir = str(tmp_path / "entries")
    delimited.write_delimited(
        make_dataframe(spark, ATHLETES, rows), output_dir, separator=separator
    )
    assert_rows(
        delimited.read_delimited(spark, output_dir, ATHLETES, separator=separator), rows
    )


def test_write_single_file_sorts_large_multi_partition_input(spark, tmp_path):
    row_count, path = 5_000_001, tmp_path / "all.csv"
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            delimited.write_single_file(
                spark.range(row_count, 0, -1), str(path), ["id"]
            )
            == row_count
        )
    assert (
        pyarrow.csv.read_csv(path)["id"].to_numpy() == np.arange(1, row_count + 1)
    ).all()


def test_large_file_is_split_into_partitions_unless_multiline(spark, tmp_path):
    entries_path = tmp_path / "entries.csv"
    for name, is_split in (('a ""b"";c', True), ("two\nlines", False)):
        entries_path.write_text("name;discipline\n" + f'"{name}";Golf\n' * 1000)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
            entries = entry_lists.read_entries(spark, str(entries_path))
            assert (entries.rdd.getNumPartitions() > 1) == is_split
            assert_rows(entries, [(name.replace('""', '"'), "Golf")] * 1000)


def test_publish_lookup_writes_single_tsv_file(spark, tmp_path):
    lookup = make_dataframe(
        spark, DISCIPLINES, [(2, " épée", ""), (1, "golf", "summer")]
    ).repartition(2)
    for _ in range(2):
        entry_lists.publish_lookup(lookup, str(tmp_path / "lookup"))
    (content,) = read_data_files(tmp_path / "lookup").values()
    assert (
        content.decode() == "row_id\tdiscipline\tseason\n1\tgolf\tsummer\n2\t épée\t\n"
    )


def test_publish_lookup_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "minutes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="minutes.txt"):
        entry_lists.publish_lookup(
            make_dataframe(spark, DISCIPLINES, []), str(tmp_path)
        )
    assert (tmp_path / "minutes.txt").exists()


def test_entry_list_requires_only_discipline_column(spark, tmp_path):
    entries_path = tmp_path / "entries.csv"
    entries_path.write_text("Surname;DISCIPLINE;Club;Born\na;Golf;x;1990\nb;Golf;y;\n")
    counts = entry_lists.store_counts(
        spark, str(entries_path), str(tmp_path / "counts")
    )
    assert_rows(counts, [("Golf", 2)])
