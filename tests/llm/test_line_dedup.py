"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
)
from tests.support import collect_by_key
from wardlens.llm.line_dedup import LineDedup


def within_edit_distance(left, right, max_edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not (left and right and max_edits):
        return max(len(left), len(right)) <= max_edits
    return any(
        within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_dedup(texts, dedup):
    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip()
            edit_limits = (
                dedup.max_edits * (min(len(stripped), len(previous)) >= dedup.min_chars)
                for previous in seen
            )
            if not stripped or not any(
                within_edit_distance(stripped, previous, limit)
                for previous, limit in zip(seen, edit_limits)
            ):
                retained_lines.append(line)
            seen.append(stripped)
        results.append(
            ("\n".join(retained_lines), text.count("\n") + 1 - len(retained_lines))
        )
    return results


def run_line_dedup(spark, texts, dedup=LineDedup()):
    rows_by_id = collect_by_key(
        dedup.apply(make_documents(spark, texts), count_as="removed"), "doc_id"
    )
    return [
        (rows_by_id[doc_id].text, rows_by_id[doc_id].removed)
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    "dedup",
    [LineDedup(0, 6), LineDedup(1, 6), LineDedup(2, 6, broadcast_rows=0)],
    ids=str,
)
def test_matches_brute_force_on_randomly_edited_lines(spark, dedup):
    rng = random.Random(dedup.max_edits)
    originals = [
        "".join(rng.choices("abcé😀", k=rng.randint(4, 20))) for _ in range(60)
    ]

    def apply_random_edits(line):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    texts = [
        "\n".join(map(apply_random_edits, rng.choices(originals, k=6)))
        for _ in range(50)
    ]
    assert run_line_dedup(spark, texts, dedup) == brute_force_dedup(texts, dedup)


def test_removes_exact_and_near_duplicate_lines(spark):
    near_duplicates = [
        f"posted by user {chr(0x4E00 + i)} on Monday" for i in range(500)
    ]
    texts = [
        "All rights reserved.\n\nshort\nAll rights reserved.",
        " All rights reserved!\r\n\nshore\nAll rigths reserved.\nshort",
        "\n".join(near_duplicates),
        LONG_TEXT,
        LONG_TEXT[:5000] + "x" + LONG_TEXT[5000:],
    ]
    assert run_line_dedup(spark, texts) == [
        ("All rights reserved.\n\nshort", 1),
        ("\nshore\nAll rigths reserved.", 2),
        (near_duplicates[0], 499),
        (LONG_TEXT, 0),
        ("", 1),
    ]


def test_edge_case_rows_are_unchanged(spark):
    actual = LineDedup().apply(make_edge_case_documents(spark)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row + CONFLICTING_COLUMN_NAMES for row in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_min_chars_must_exceed_max_edits():
    with pytest.raises(ValueError):
        LineDedup(max_edits=3, min_chars=3)
