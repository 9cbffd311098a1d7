"""Tests for lookup and anti joins using a broadcast, a bitmap filter and a saturated bitmap."""

import pytest

from reviewtide import cluster
from reviewtide.cluster import create_local_df
from reviewtide.operators import fetching
from reviewtide.operators.fetching import lookup_join, anti_join

ROWS = [
    *((key, f"text {key}", 0) for key in range(300)),
    (3, "again", 0),
    (None, "no key", 0),
]


@pytest.fixture(params=["broadcast", "bitmap", "crowded bitmap"])
def rows(request, spark, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(cluster, "BROADCAST_BYTES", -1)
    if request.param == "crowded bitmap":
        monkeypatch.setattr(fetching, "FILTER_WORDS", 1)
    return create_local_df(spark, ROWS, "key int, word string, bits long")


def test_lookup_join_returns_all_matching_rows(spark, rows):
    keys = range(0, 400, 3)
    actual = lookup_join(
        rows, create_local_df(spark, zip(keys), "key int"), ["key"]
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(row for row in ROWS if row[0] in keys)


@pytest.mark.parametrize("keys", [[*range(0, 400, 3), 3, None], [4], []], ids=len)
def test_anti_join_returns_all_unmatched_rows(spark, rows, keys):
    actual = anti_join(
        rows, create_local_df(spark, zip(keys), "key long"), [rows["key"]]
    ).collect()
    expected = [row for row in ROWS if row[0] not in keys]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
