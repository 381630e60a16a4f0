"""Test writing a single CSV file from multiple Spark tasks."""

from datetime import datetime

import pytest

from tests.support import time_at, make_df, read_report
from wardlens import cluster
from wardlens.sources.csv_files import write_csv_file
from wardlens.sources.files import Location


def test_merges_bounded_part_files_into_single_sorted_csv(spark, tmp_path, monkeypatch):
    part_sizes = []
    original_assemble = Location._assemble

    def assemble_and_record_sizes(destination, parts):
        part_sizes.extend(part.size() for part in parts)
        return original_assemble(destination, parts)

    monkeypatch.setattr(cluster, "MAX_TASK_ROWS", 50)
    monkeypatch.setattr(Location, "_assemble", assemble_and_record_sizes)
    rows = [(n, f' é"{n}",\n', time_at(seconds=n / 64)) for n in range(600)]
    df = make_df(spark, "place int, note string, time timestamp_ntz", rows[::-1])
    file = tmp_path / "a b/_notes.csv"
    write_csv_file(df, str(file), order_by=["place"], hide=["place"])
    actual = read_report(file)
    assert list(actual[0]) == ["note", "time"]
    assert [(row["note"], datetime.fromisoformat(row["time"])) for row in actual] == [
        row[1:] for row in rows
    ]
    assert max(part_sizes) < sum(part_sizes) / 6
    assert list(file.parent.iterdir()) == [file]


@pytest.mark.parametrize("order_by", [[], ["id"]])
def test_empty_dataframe_overwrites_file_with_header_only(spark, tmp_path, order_by):
    file = Location(spark, tmp_path / "ids.csv")
    file.write_text("id\n1\n")
    write_csv_file(spark.range(0), file.path, order_by)
    assert file.read_text() == "id\n"
