import gzip
from pathlib import Path

import pytest

from sessionflow import load_csv, read_event_csv
from sessionflow.schema import EVENT_COLUMNS
from sessionflow.sources.datasets import read_dataset
from sessionflow.sources.event_csv import (
    filter_data_lines,
    line_rejection_reason,
    quarantine_lines,
    unpack_archive,
)
from sessionflow.table import load
from sessionflow.table.quarantine import read_quarantine
from tests.support import make_df, collect_sorted_rows, get_session_ids

HEADER = ",".join(EVENT_COLUMNS)


def test_fields_map_by_position_and_malformed_rows_are_kept(spark, tmp_path):
    # Synthetic test data with deliberately malformed lines.
    lines = [
        ",".join(reversed(EVENT_COLUMNS)),
        'a,view,1,3417000250000000174,x.y,"b, c",1.5,7,s',
        "",
        "b,view,sku,3.4E+18,,,n/a,7,s",
        "c,view",
        "d,view,1,2,x,y,3,7,s,extra",
    ]
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    assert collect_sorted_rows(
        read_event_csv(spark, [str(tmp_path / "export.csv")])
    ) == [
        ("a", "view", 1, 3417000250000000174, "x.y", "b, c", 1.5, 7, "s"),
        ("b", "view", None, None, None, None, None, 7, "s"),
        ("c", "view", *[None] * 7),
        ("d", "view", 1, 2, "x", "y", 3.0, 7, "s"),
    ]


def test_nonstandard_numeric_formats_are_rejected(spark, tmp_path):
    # Synthetic test data with deliberately malformed lines.
    numbers = [
        ("1", "12d"),
        ("1", "3f"),
        ("1", "0x1p3"),
        ("1", "NaN"),
        ("１２３", "1"),
        ("-1", "1e2"),
    ]
    lines = [
        f"2024-01-01 00:00:0{n},view,{product_id},,,,{price},7,"
        for n, (product_id, price) in enumerate(numbers)
    ]
    (tmp_path / "a b+.csv").write_text("\n".join([HEADER, *lines]))
    events = read_event_csv(spark, [str(tmp_path)], with_file_name=True).orderBy(
        "event_time"
    )
    assert events.select("file_name", "product_id", "price").collect() == [
        ("a b+.csv", *values) for values in [*[(1, None)] * 4, (None, 1.0), (-1, 100.0)]
    ]
    lines_df = make_df(spark, [(line,) for line in lines], "line string")
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            lines_df.select("line", line_rejection_reason(lines_df.line))
        )
    ]
    assert reasons == [*["bad_number"] * 5, None]


def test_unpack_archive_splits_large_file_into_parts_with_headers(spark, tmp_path):
    lines = [("big.csv", line_no, f"line {line_no}") for line_no in range(1, 8)]
    archive = make_df(
        spark, lines, "file_name string, line_no bigint, line_text string"
    )
    unpack_archive(archive, str(tmp_path / "csv"), lines_per_part=3)
    events = read_event_csv(spark, [str(tmp_path / "csv")], with_file_name=True)
    assert len(events.inputFiles()) == 3
    assert collect_sorted_rows(events.select("file_name", "event_time")) == [
        row[::2] for row in lines[1:]
    ]


def test_load_reads_csv_once_and_quarantines_invalid_timestamps_before_staging(
    table, tmp_path, monkeypatch
):
    csv_path = tmp_path / "1.csv"
    original_save = load.Scratch.save
    original_stage_events = load.stage_events
    csv_path.write_text(
        f"{HEADER}\n2024-01-01 00:00:00,view,,,,,,7,\nsoon,view,,,,,,8,\n"
    )

    def save_and_truncate_csv(scratch, df):
        saved_df = original_save(scratch, df)
        csv_path.write_text("")
        return saved_df

    def stage_valid_events(publication, events):
        assert list(Path(publication.staged.path).glob("_invalid/*.parquet"))
        assert events.count() == 1
        original_stage_events(publication, events)

    monkeypatch.setattr(load.Scratch, "save", save_and_truncate_csv)
    monkeypatch.setattr(load, "stage_events", stage_valid_events)
    load_csv(table, [str(csv_path)], "once")
    assert get_session_ids(table) == ["7_20240101090000_000001"]
    assert collect_sorted_rows(read_quarantine(table, "once").select("user_id")) == [
        (8,)
    ]


def test_session_spans_files_within_one_load(table, tmp_path):
    october_path = tmp_path / "10.csv"
    november_path = tmp_path / "11.csv.gz"
    october_path.write_text(f"{HEADER}\n2019-10-31 23:58:00 UTC,view,,,,,,7,\n")
    november_path.write_bytes(
        gzip.compress(f"{HEADER}\n2019-11-01 00:01:00,cart,,,,,,7,\n".encode())
    )
    load_csv(table, [str(october_path), str(november_path)])
    assert get_session_ids(table) == ["7_20191101085800_000001"] * 2


@pytest.mark.parametrize("paths", [[], "export.csv"])
def test_input_paths_must_be_a_non_empty_list(spark, paths):
    with pytest.raises(ValueError, match="at least one input path"):
        read_event_csv(spark, paths)


def test_invalid_and_valid_line_counts_sum_to_total(spark, awkward_data, tmp_path):
    archive = read_dataset(spark, awkward_data, "event_csv_lines")
    result = quarantine_lines(archive, str(tmp_path / "faulty"))
    assert (
        result.faulty_lines + result.sound_lines == filter_data_lines(archive).count()
    )
    reasons = {row.reason for row in result.quarantined.collect()}
    assert reasons == {"too_few_fields", "too_many_fields", "bad_time", "bad_number"}
