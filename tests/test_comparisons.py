"""Test that ``assert_rows_match``, which most tests rely on, detects each kind of mismatch."""

import math

import pytest

from tests.support.compare import assert_rows_match

ROWS = [
    {"key": "a", "amount": 1.0, "pool": [1.0, 2.0]},
    {"key": "b", "amount": None, "pool": []},
]


def test_ignores_row_order_and_floating_point_error():
    assert_rows_match(ROWS, [ROWS[1], ROWS[0] | {"amount": 1.0 + 1e-12}])


@pytest.mark.parametrize(
    "change",
    [
        {"key": "c"},
        {"amount": 1.0001},
        {"amount": None},
        {"amount": math.nan},
        {"pool": [2.0, 1.0]},
        {"extra": 1},
    ],
)
def test_detects_value_and_column_mismatches(change):
    with pytest.raises(AssertionError):
        assert_rows_match(ROWS, [ROWS[0] | change, ROWS[1]])
    with pytest.raises(AssertionError):
        assert_rows_match([ROWS[0] | change, ROWS[1]], ROWS)


def test_detects_duplicate_rows():
    with pytest.raises(AssertionError):
        assert_rows_match(ROWS, ROWS + ROWS[:1])
