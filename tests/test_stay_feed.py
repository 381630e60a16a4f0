"""Tests for parsing and merging the stay feed. All feed lines, including malformed ones, are synthetic."""

import pytest

from tests.support import time_at, collect_by_key, make_df
from wardlens.plans.ingest import (
    StayStore,
    split_feed_batches,
    merge_feed_job,
    parse_feed_job,
)
from wardlens.sources.schemas import ICUSTAYS, STAY_FEED
from wardlens.sources.stages import read_stage
from wardlens.sources.stay_feed import parse_feed


def make_feed(spark, lines):
    return make_df(
        spark,
        STAY_FEED.ddl,
        [(line_no, time_at(0), line) for line_no, line in enumerate(lines)],
    )


def test_assigns_line_status_and_quarantines_invalid_lines_unchanged(spark, tmp_path):
    statuses = {
        "1,2,3,a,b,,": "ok",
        '"1",2,3,"' + '""x' * 50_000 + '",b,,': "ok",
        '"subject_id",hadm_id,stay_id,first_careunit,last_careunit,intime,outtime': "header",
        **dict.fromkeys(
            [None, "", "1,2,3", "1,2,3,a,b,,,", '1,2,3,"a,b,,', '1,2,3,a"b,c,,'],
            "bad_shape",
        ),
        **dict.fromkeys(
            [
                ",,,,,,",
                "+1,2,3,a,b,,",
                "1\n,2,3,a,b,,",
                "１,2,3,a,b,,",
                f"1,2,{10**18},a,b,,",
            ],
            "bad_id",
        ),
    }
    parsed = parse_feed_job(make_feed(spark, statuses), tmp_path)
    assert {row.raw_line: row.status for row in parsed.collect()} == statuses
    quarantined = {
        row.raw_line: row.status
        for row in read_stage(spark, tmp_path, "feed", "quarantine").collect()
    }
    assert quarantined == {
        line: status for line, status in statuses.items() if status.startswith("bad")
    }
    assert read_stage(spark, tmp_path, "feed", "stays").count() == 2


def test_fields_are_unquoted_but_not_trimmed(spark):
    lines = ['1,2,3," a,""b"" ","",2150-3-1 22:0:0,"2150-03-01 21:30:00"']
    row = parse_feed(make_feed(spark, lines)).first()
    assert (row.first_careunit, row.last_careunit, row.intime, row.los_hours) == (
        ' a,"b" ',
        None,
        time_at(0),
        -0.5,
    )


def test_malformed_timestamps_become_null_without_rejecting_line(spark):
    timestamps = [
        "2100-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2150-01-01 24:00:00",
        "2150-01-01 00:00:60",
    ]
    timestamps += [
        "2150-01-01T00:00:00",
        "2150-01-01 00:00:00.0",
        "2150-01-01",
        "2150-01-01 00:00:00\n",
    ]
    parsed = parse_feed(
        make_feed(spark, [f"1,2,3,a,b,,{timestamp}" for timestamp in timestamps])
    )
    assert {(row.status, row.outtime) for row in parsed.collect()} == {("ok", None)}


@pytest.mark.parametrize("arrange", [list, reversed])
def test_merge_keeps_highest_line_number_regardless_of_batch_order(
    spark, tmp_path, arrange
):
    stays = make_df(
        spark,
        ICUSTAYS.ddl,
        [(1, 1, n, "old", "old", time_at(0), time_at(9)) for n in (1, 2)],
    )
    feed = make_feed(
        spark,
        [
            "1,1,1,first,a,,",
            "1,1,3,first,a,,",
            "junk",
            "1,1,3,second,a,,",
            "1,1,1,,a,,",
        ],
    )
    batches = dict(arrange(split_feed_batches(feed, 3).items()))
    merge_feed_job(stays, dict(list(batches.items())[:1]), tmp_path)
    merge_feed_job(stays, batches, tmp_path)

    store = StayStore(spark, tmp_path)
    assert len(list(store.stays.stage.finished_runs())) == 1 + len(batches)
    store.merge(feed.filter("line_no < 3"), "sent again")
    merged = collect_by_key(store.read(), "stay_id")
    merged = {
        stay_id: (row.first_careunit, row.origin, row.last_line_no)
        for stay_id, row in merged.items()
    }
    assert merged == {
        1: (None, "updated", 4),
        2: ("old", "kept", None),
        3: ("second", "inserted", 3),
    }
    assert [row.raw_line for row in store.quarantine.read().collect()] == ["junk"]


def test_late_arriving_line_within_merged_range_is_not_dropped(spark, tmp_path):
    stays = make_df(spark, ICUSTAYS.ddl, [])
    feed = make_feed(spark, [f"1,1,{stay_id},a,b,," for stay_id in (1, 2, 3)])
    merge_feed_job(stays, split_feed_batches(feed.filter("line_no != 1"), 1), tmp_path)
    for _ in range(2):
        assert set(
            collect_by_key(
                merge_feed_job(stays, split_feed_batches(feed, 1), tmp_path), "stay_id"
            )
        ) == {1, 2, 3}
    assert len(list(StayStore(spark, tmp_path).stays.stage.finished_runs())) == 3
