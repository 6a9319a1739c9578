"""Tests for reading, transcoding and profiling extracts, using synthetic files on disk."""

import bz2
import gzip

import pytest
from pyspark.errors import AnalysisException, PySparkException

from saldo.functions.cells import Dialect
from saldo.jobs.extract_files import profile_file, profile_files, transcode
from saldo.plans.profiling import profile_keys
from saldo.schemas import TEXT, Field, Table
from saldo.sources.extracts import (
    FILE_KEY_COLUMNS,
    read_decoded_extracts,
    read_extracts,
)
from tests.support import LARGE_DATA_SETTINGS, assert_rows, read_data_files, settings


def test_parses_batch_file_id_and_table_from_filename(tmp_path, scratch):
    (tmp_path / "later").mkdir()
    for name in (
        "ft_balance_f.csv",
        "later/2-17-md_account_d.csv",
        "other.csv",
        "notes.txt",
    ):
        (tmp_path / name).write_bytes(b"header\r\n\r\nrow")
    expected = [
        (*file_key, line_no, raw_line)
        for file_key in ((0, 0, "ft_balance_f"), (2, 17, "md_account_d"))
        for line_no, raw_line in enumerate([b"header", b"", b"row"])
    ]
    lines = read_extracts(str(tmp_path), scratch)
    assert_rows(lines.select(*FILE_KEY_COLUMNS, "line_no", "raw_line"), expected)


def test_reads_compressed_files(tmp_path, scratch):
    content = "header\nсчёт".encode("cp866")
    (tmp_path / "1-1-md_account_d.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "1-2-md_account_d.csv.bz2").write_bytes(bz2.compress(content))
    assert_rows(
        read_decoded_extracts(str(tmp_path), scratch).select(
            "file_id", "line_no", "text"
        ),
        [
            (file_id, *line)
            for file_id in (1, 2)
            for line in enumerate(["header", "счёт"])
        ],
    )


def test_rejects_duplicate_filenames(tmp_path, scratch):
    for subdir in ("monday", "tuesday"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "ft_balance_f.csv").write_text("header\n")
    with pytest.raises(PySparkException, match="share the name"):
        read_extracts(str(tmp_path), scratch)


def test_whole_file_falls_back_to_cp866_on_invalid_utf8_line(tmp_path, scratch):
    ambiguous = "Ж".encode()
    (tmp_path / "1-1-md_currency_d.csv").write_bytes(ambiguous)
    (tmp_path / "1-2-md_currency_d.csv").write_bytes(
        ambiguous + b"\n" + "Жук".encode("cp866")
    )
    assert_rows(
        read_decoded_extracts(str(tmp_path), scratch).select(
            "file_id", "encoding", "text"
        ),
        [
            (1, "UTF-8", "Ж"),
            (2, "CP866", ambiguous.decode("cp866")),
            (2, "CP866", "Жук"),
        ],
    )


def test_transcode_preserves_line_order_across_partitions(spark, tmp_path, scratch):
    source, target = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    text = "".join(f"{number};счёт {number * 7919 % 1000}\n" for number in range(3000))
    (source / "ft_balance_f.csv").write_bytes(text.encode("cp866"))
    original_files = read_data_files(source)

    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.files.maxPartitionBytes": 4000}
    ):
        lines = transcode(str(source), str(target), scratch).collect()

    assert all(line.csv_line.startswith(f"{line.line_no},") for line in lines)
    parts = [content for _, content in sorted(read_data_files(target).items())]
    assert len(parts) > 1
    assert b"".join(parts).decode() == text.replace(";", ",")
    assert read_data_files(source) == original_files


def test_transcode_fails_if_output_directory_exists(tmp_path, scratch):
    (tmp_path / "ft_balance_f.csv").write_text("header\n")
    with pytest.raises(AnalysisException, match="already exists"):
        transcode(str(tmp_path), str(tmp_path), scratch)


def test_profile_keys_supports_custom_table_and_key_columns(tmp_path, scratch):
    branches = Table("ds", "branches", (Field("code", TEXT), Field("city", TEXT)))
    (tmp_path / "branches.csv").write_text(
        ";CODE;CITY\n1;a;NA\n2;a;\n3;b;Tver\n4;too;many;cells\n"
    )
    lines = read_decoded_extracts(str(tmp_path), scratch, [branches])
    assert_rows(
        profile_keys(lines, {branches: ["code", "city"]}),
        [("branches", "code", 3, 2, 1, 1), ("branches", "city", 3, 1, 1, 1)],
    )


def test_profile_file_infers_columns_from_header(tmp_path, scratch):
    path = tmp_path / "new data.txt"
    path.write_bytes(
        "Код,Opened On\n1,09/01/2018\n1,09/01/2018\n22,NA\n".encode("cp1251")
    )
    dialect = Dialect(",", "cp1251", ("dd/MM/yyyy",), row_numbers=False)
    columns = (
        "column_name",
        "inferred_type",
        "row_count",
        "distinct_values",
        "duplicate_rows",
    )
    assert_rows(
        profile_file(str(path), scratch, dialect=dialect).select(*columns),
        [("Код", "integer", 3, 2, 1), ("Opened On", "date", 3, 1, 1)],
    )


def test_profile_files_infers_columns_per_file(tmp_path, scratch):
    lines = ["id;id;", "1;1.5;NA", "2; 2 ", '2;" 2 ";', "3;4;5;6", '"broken;4']
    (tmp_path / "ragged.txt").write_text("\n".join(lines), encoding="utf-8-sig")
    (tmp_path / "legacy").write_bytes("день\n9.1.2018\n2018-01-09\n".encode("cp866"))
    (tmp_path / "no rows.csv").write_text("alone")
    (tmp_path / "unreadable.csv").write_text('"a;b\n1;2')
    assert_rows(
        profile_files(str(tmp_path), scratch, Dialect(row_numbers=False)).drop(
            *FILE_KEY_COLUMNS
        ),
        [
            (1, "id", "integer", 3, 2, False, 3, 1, 2),
            (2, "id", "decimal", 3, 2, False, 3, 1, 2),
            (3, "", "empty", 0, 0, False, 3, 1, 2),
            (1, "день", "date", 2, 2, True, 2, 0, 0),
            (1, "alone", "empty", 0, 0, False, 0, 0, 0),
        ],
    )
