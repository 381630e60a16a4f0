"""Tests for source readers and output writers."""

import csv
import gzip
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    time_at,
    collect_by_key,
    make_df,
    physical_plan,
    read_report,
)
from wardlens.errors import MissingInput, UnusableData
from wardlens.plans.ingest import load_sources_job
from wardlens.plans.training_sets import training_sets_job
from wardlens.sources.csv_files import read_csv_text, write_csv, write_report
from wardlens.sources.keyed_table import KeyedTable, merge_by_latest_version
from wardlens.sources.schemas import (
    ADMISSIONS,
    DIAGNOSES,
    ICUSTAYS,
    LABEVENTS,
    PATIENTS,
    STUDY_TABLES,
)
from wardlens.sources.stages import Stage, read_stage, write_stage
from wardlens.sources.tables import read_feature_file, read_table


def write_text_file(directory: Path, name: str, text: str) -> None:
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )


@pytest.mark.parametrize(
    "name", ["diagnoses_icd.csv", "_diagnoses_icd.csv", "diagnoses_icd.csv.gz"]
)
def test_csv_matches_columns_by_name_and_preserves_leading_zeros(spark, tmp_path, name):
    write_text_file(
        tmp_path,
        f"hosp/{name}",
        "note,icd_version,icd_code,hadm_id\r\nx,9,0389,7.0\r\n",
    )
    assert tuple(read_table(spark, tmp_path, DIAGNOSES).first()) == (7, None, "0389", 9)


def test_events_without_row_seq_are_numbered_in_file_order(spark, tmp_path):
    lines = "".join(f"1,,5,2150-03-01T22:00:00,{value}\n" for value in (3, 1, "NaN", 2))
    write_text_file(
        tmp_path,
        "hosp/labevents.csv",
        f"subject_id,hadm_id,itemid,charttime,valuenum\n{lines}",
    )
    labs = read_table(spark, tmp_path, LABEVENTS).orderBy("row_seq").collect()
    assert [row.valuenum for row in labs] == [3, 1, None, 2]
    assert labs[0].charttime == time_at(0)


@pytest.mark.parametrize(
    "notes",
    [["plain", 'a "b", c'], ["plain"] * 200 + ['"\n', "a\r\n\n,b", "long\n" * 900]],
)
def test_single_hidden_file_is_read_in_multiple_partitions(
    spark, tmp_path, request, notes
):
    rows = [
        (str(i), note) for i, note in enumerate(random.Random(0).choices(notes, k=2000))
    ]
    with open(tmp_path / "_notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    df = read_csv_text(spark, f"{tmp_path}/_notes.csv")
    assert df.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(df.collect()) == sorted(rows)
    numbered_rows = read_csv_text(spark, f"{tmp_path}/_notes.csv", "place").collect()
    assert [
        row[:2] for row in sorted(numbered_rows, key=lambda row: int(row.place))
    ] == rows
    assert [path.name for path in tmp_path.iterdir()] == ["_notes.csv"]


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_generated_row_seq_follows_file_name_order_and_item_filter_is_pushed_down(
    spark, tmp_path, kind
):
    (
        table_dir := tmp_path
        / {"csv": "hosp/labevents.csv", "parquet": "labevents.parquet"}[kind]
    ).mkdir(parents=True)
    for name, values in (("a", [1.0]), ("b", [2.0, 3.0, 4.0]), ("c", [5.0, 6.0])):
        part = pd.DataFrame(
            dict(
                subject_id=1,
                hadm_id=1,
                itemid=np.int32(5),
                charttime=time_at(0),
                valuenum=values,
            )
        )
        getattr(part.astype({"charttime": "datetime64[us]"}), f"to_{kind}")(
            table_dir / f"{name}.{kind}", index=False
        )
    labs = read_table(spark, tmp_path, LABEVENTS).where("itemid in (5, 6)")
    assert [row.valuenum for row in labs.orderBy("row_seq").collect()] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert "In(itemid" in physical_plan(labs)


def test_unclosed_quotes_and_mismatched_headers_raise(spark, tmp_path):
    # These malformed files are synthetic test data.
    write_text_file(tmp_path, "open.csv", 'a,b\n1,"x\n2,y\n')
    with pytest.raises(UnusableData, match="never closed"):
        read_csv_text(spark, f"{tmp_path}/open.csv")
    write_text_file(tmp_path, "parts.csv/1.csv", "a,b\n1,2\n")
    write_text_file(tmp_path, "parts.csv/2.csv", "b,a\n1,2\n")
    with pytest.raises(UnusableData, match="different headers"):
        read_csv_text(spark, f"{tmp_path}/parts.csv", "place")


def test_csv_and_parquet_feature_files_produce_same_training_sets_and_reports(
    spark, tmp_path
):
    special_values = {
        0: ("inf", INF),
        1: ("-inf", -INF),
        2: ("nan", NAN),
        3: ("NA", None),
        4: ("", None),
    }
    records = [
        (n, int(n % 4 == 0), special_values.get(n % 9, (n / 7, n / 7)), 20 + n)
        for n in range(60)
    ]
    lines = "".join(
        f"{stay_id},{bool(died)},{bmi},{age},\n"
        for stay_id, died, (bmi, _), age in records
    )
    write_text_file(
        tmp_path, "features.csv", f"stay_id,mortality,bmi,age,empty\n{lines}"
    )
    parquet_rows = [
        (stay_id, died, bmi, age, None) for stay_id, died, (_, bmi), age in records
    ]
    ddl = "stay_id bigint, mortality int, bmi double, age int, empty double"
    make_df(spark, ddl, parquet_rows).write.parquet(f"{tmp_path}/features.parquet")
    csv_run, parquet_run = (
        training_sets_job(spark, f"{tmp_path}/features.{fmt}", tmp_path / fmt)
        for fmt in ("csv", "parquet")
    )
    assert csv_run.facts == parquet_run.facts == {"dropped_features": ["empty"]}
    assert read_report(f"{csv_run.path}/missingness.csv") == read_report(
        f"{parquet_run.path}/missingness.csv"
    )
    feature_dfs = (
        run.read_table("sets").select("stay_id", "copy_no", F.posexplode("features"))
        for run in (csv_run, parquet_run)
    )
    assert_same_rows(*feature_dfs)


def test_non_numeric_feature_value_raises(spark, tmp_path):
    write_text_file(
        tmp_path,
        "features.csv",
        "stay_id,mortality,first_careunit,bmi\n1,0,Medical,high\n",
    )
    with pytest.raises(PySparkException, match="Column bmi .* high"):
        read_feature_file(spark, tmp_path / "features.csv")


def test_malformed_timestamps_become_null_in_stays_but_raise_in_admissions(
    spark, tmp_path
):
    # These malformed timestamps are synthetic test data.
    write_text_file(
        tmp_path,
        "icu/icustays.csv",
        "subject_id,hadm_id,stay_id,intime,outtime\n1,1,1,2150-3-1 22:0:0,2150-02-30\n",
    )
    write_text_file(
        tmp_path, "hosp/admissions.csv", "subject_id,hadm_id,admittime\n1,1,yesterday\n"
    )
    assert read_table(spark, tmp_path, ICUSTAYS).first()[-2:] == (time_at(0), None)
    with pytest.raises(PySparkException, match="admittime.*yesterday"):
        read_table(spark, tmp_path, ADMISSIONS).collect()


def test_error_message_names_missing_input(spark, tmp_path):
    with pytest.raises(MissingInput, match="patients"):
        read_table(spark, tmp_path, PATIENTS)
    write_text_file(tmp_path, "hosp/patients.csv", "subject_id,gender\n1,F\n")
    with pytest.raises(MissingInput, match="anchor_age, anchor_year"):
        read_table(spark, tmp_path, PATIENTS)
    with pytest.raises(MissingInput, match="feature file"):
        read_feature_file(spark, tmp_path / "features.csv")


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    # The values of the comments column are synthetic test data.
    fragments = [
        " ",
        "a,b",
        '"',
        "\\",
        '\\"',
        "\n",
        "\r\n",
        "\r",
        "#",
        "NULL",
        "é😀",
        "\t",
    ]
    rows = [
        dict(
            row_seq=n,
            subject_id=2**62,
            itemid=1,
            charttime=time_at(0, 1e-6),
            valuenum=0.1 + n / 3,
            comments=text,
        )
        for n, text in enumerate(a + b for a in fragments for b in fragments)
    ]
    labs = make_df(spark, LABEVENTS.ddl, rows)
    write_csv(labs.select(*reversed(labs.columns)), f"{tmp_path}/hosp/labevents.csv")
    assert_same_rows(read_table(spark, tmp_path, LABEVENTS), labs)


def test_load_sources_output_is_readable_as_source_tables(spark, tiny_dir, tmp_path):
    for schema in STUDY_TABLES:
        write_csv(
            read_table(spark, tiny_dir, schema),
            f"{tmp_path}/csv/{schema.csv_folder}/{schema.name}.csv",
        )
    run = load_sources_job(spark, tmp_path / "csv", tmp_path)
    stays = read_table(spark, tiny_dir, ICUSTAYS)
    assert_same_rows(read_table(spark, tmp_path / "sources", ICUSTAYS), stays)
    id_profile = collect_by_key(run.read_table("profile"), "table_name", "column_name")[
        "icustays", "stay_id"
    ]
    assert (id_profile.n_rows, id_profile.n_missing, id_profile.n_distinct) == (
        stays.count(),
        0,
        stays.count(),
    )
    items = run.read_table("chartevents").select("itemid").collect()
    assert items == sorted(items)


def test_report_is_single_sorted_file_overwritten_on_rerun(spark, tmp_path):
    for size in (30, 20):
        write_report(spark.range(size).repartition(4), f"{tmp_path}/report.csv", ["id"])
    assert [int(row["id"]) for row in read_report(tmp_path / "report.csv")] == list(
        range(20)
    )
    assert [path.name for path in tmp_path.iterdir() if path.suffix != ".crc"] == [
        "report.csv"
    ]


def test_partially_written_run_is_never_read(spark, tmp_path):
    def write_and_crash(run):
        run.write_table("numbers", spark.range(9))
        raise RuntimeError("power cut")

    stage = Stage(spark, tmp_path, "numbers")
    with pytest.raises(RuntimeError):
        stage.produce(write_and_crash)
    with pytest.raises(MissingInput, match="run it first"):
        stage.require()
    write_stage(spark.range(3), tmp_path, "numbers")
    with pytest.raises(RuntimeError):
        stage.produce(write_and_crash)
    assert read_stage(spark, tmp_path, "numbers").count() == 3


def test_resume_reuses_run_only_when_config_matches(spark, tmp_path):
    stage, executed_runs = Stage(spark, tmp_path), []
    for config in ({"hours": (6, 24)}, {"hours": (6, 24)}, {"hours": (12, 24)}):
        stage.produce(executed_runs.append, config, resume=True)
    assert len(executed_runs) == 2
    with pytest.raises(MissingInput, match="older input"):
        stage.require(hours=[6, 24])


def test_empty_partitioned_stage_preserves_schema(spark, tmp_path):
    empty_df = make_df(spark, "split string, id bigint", [])
    assert (
        write_stage(empty_df, tmp_path, "sets", partition_by=["split"]).dtypes
        == empty_df.dtypes
    )


@pytest.mark.parametrize("first_size", [1, 20_000])
def test_keyed_table_keeps_latest_version_after_compaction(spark, tmp_path, first_size):
    table = KeyedTable(
        spark,
        tmp_path,
        merge_by_latest_version(["id"], "version", sticky=["original"]),
        max_parts=3,
    )
    table.upsert(
        spark.range(first_size).selectExpr(
            "id", "int(null) as version", "true as original"
        ),
        "first",
    )
    for version in (3, 1, 5, 5, 2):
        rows = make_df(
            spark,
            "id bigint, version int, original boolean",
            [(0, version, False), (-version, 0, False)],
        )
        table.upsert(rows, f"version {version}")
    rows = collect_by_key(table.read(), "id")
    assert len(rows) == first_size + 4
    assert (tuple(rows[0]), tuple(rows[-3])) == ((0, 5, True), (-3, 0, False))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_keyed_table_deletes_only_its_own_compacted_parts(spark, tmp_path):
    def make_update(version):
        return make_df(spark, "id int, version int", [(version % 7, version)])

    KeyedTable(spark, tmp_path, merge_by_latest_version(["id"], "version")).upsert(
        make_update(0), 0
    )
    table = KeyedTable(
        spark, tmp_path, merge_by_latest_version(["id"], "version"), max_parts=4
    )
    for version in range(1, 51):
        table.upsert(make_update(version), version)
    run_dirs = sorted(path.name for path in tmp_path.iterdir())
    assert len(run_dirs) <= 1 + 2 * 4 and run_dirs[0].startswith("run-00000001")
    assert sorted(row.version for row in table.read().collect()) == list(range(44, 51))
