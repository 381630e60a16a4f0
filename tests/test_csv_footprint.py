"""Test that CSV ingestion avoids unnecessary disk writes."""

import gzip

from tests.support import assert_same_rows, time_at, make_df
from wardlens.plans.ingest import load_sources_job
from wardlens.sources import csv_files
from wardlens.sources.csv_files import write_csv
from wardlens.sources.schemas import CHARTEVENTS, STUDY_TABLES


def test_gzipped_events_load_without_intermediate_copy(spark, tmp_path, monkeypatch):
    # These readings are synthetic test data.
    readings = [
        (n, 1, 2, 3, 4, time_at(seconds=n / 64), None, n / 7, ' a,"b" ')
        for n in range(500)
    ]
    chart_df = make_df(spark, CHARTEVENTS.ddl, readings)
    chart_dir = tmp_path / "csv/icu/chartevents.csv.gz"
    write_csv(chart_df.coalesce(2), str(chart_dir))
    parts = [part.read_bytes() for part in chart_dir.glob("part-*")]
    assert parts and all(len(part) < len(gzip.decompress(part)) / 2 for part in parts)
    for table in STUDY_TABLES:
        if table is not CHARTEVENTS:
            (csv_dir := tmp_path / "csv" / table.csv_folder).mkdir(exist_ok=True)
            (csv_dir / f"{table.name}.csv").write_text(",".join(table.columns) + "\n")

    store_calls = []
    monkeypatch.setattr(csv_files, "store", lambda df: store_calls.append(df) or df)
    run = load_sources_job(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    assert not store_calls
    assert_same_rows(run.read_table("chartevents"), chart_df)
