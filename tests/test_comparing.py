"""Tests that assert_same_rows, which most other tests rely on, detects every kind of mismatch."""

import math

import pytest

from tests.support.comparing import assert_same_rows

ROWS = [
    {
        "key": 1,
        "name": "a",
        "value": 0.5,
        "steps": [[1.0, 2.0], [3.0]],
        "pair": {"n": 1},
    },
    {"key": 2, "name": None, "value": math.nan, "steps": [], "pair": {"n": 2}},
]


def test_row_order_is_ignored():
    assert_same_rows(ROWS, ROWS[::-1])


@pytest.mark.parametrize(
    ("row", "change"),
    [
        (0, {"key": 3}),
        (0, {"name": "A"}),
        (0, {"value": 0.500001}),
        (0, {"steps": [[2.0, 1.0], [3.0]]}),
        (0, {"steps": [[1.0], [2.0, 3.0]]}),
        (0, {"pair": {"n": 5}}),
        (1, {"value": None}),
        (1, {"steps": None}),
        (1, ROWS[0]),
    ],
)
def test_changed_value_is_detected(row, change):
    changed = [
        original | change if index == row else original
        for index, original in enumerate(ROWS)
    ]
    with pytest.raises(AssertionError):
        assert_same_rows(changed, ROWS)
