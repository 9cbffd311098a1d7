"""Tests that ingestion loses no reviews when runs are split across loads or values are invalid."""

import json
from unittest import mock

import pytest

from reviewtide.operators import entries
from reviewtide.plans.dashboard import publish_dashboard, read_feed, read_panel
from reviewtide.plans.ingest import NothingPulledError, ingest_reviews
from reviewtide.plans.refresh import refresh_games
from reviewtide.queries.inputs import NOW, load_sentiment_model
from reviewtide.sources.store import Store
from tests.support import (
    make_review_entry,
    make_review_page,
    review,
    values,
    write_tables,
)


def test_invalid_value_does_not_drop_its_page_or_entry(spark, tmp_path):
    # These entries are intentionally malformed.
    rejected_entry = {
        "recommendationid": "4",
        "timestamp_created": 2**70,
        "review": None,
        "new": [{}],
    }
    overflow_entry = make_review_entry(1, votes_funny=2**64 - 1, votes_up="3")
    raw_entries = [
        overflow_entry,
        make_review_entry(2, voted_up={}),
        make_review_entry(3),
        rejected_entry,
    ]
    store = Store(
        spark,
        write_tables(tmp_path, review_pages=[make_review_page(1, 1, raw_entries)]),
    )
    audit_df = ingest_reviews(store, store.root)
    assert values(audit_df, "pulled", "rejected") == [(4, 1)]
    stored_rows = values(
        store.reviews.read(), "recommendation_id", "votes_up", "votes_funny"
    )
    assert stored_rows == [("1", 3, 0), ("2", 0, 0), ("3", 0, 0)]
    assert list(map(json.loads, values(store.quarantine.read(), "content"))) == [
        rejected_entry
    ]


def test_late_pages_are_validated_with_their_run_without_reparsing_earlier_pages(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    early_pages = [
        make_review_page(
            1,
            1,
            [make_review_entry(1, owned=1), make_review_entry(2, owned=2)],
            max_reviews=3,
        ),
        make_review_page(2, 1, [make_review_entry(5, owned=5)], cursor=None),
        make_review_page(3, 2, [make_review_entry(7, "bob")]),
    ]
    late_pages = [
        make_review_page(
            1, 2, [make_review_entry(3, owned=3), make_review_entry(4)], max_reviews=3
        ),
        make_review_page(2, 2, [make_review_entry(6)]),
        make_review_page(3, 1, body=None),
    ]
    ingest_reviews(store, write_tables(tmp_path / "early", review_pages=early_pages))
    landing_dir = write_tables(tmp_path / "all", review_pages=early_pages + late_pages)
    with mock.patch.object(
        entries, "parse_entries", wraps=entries.parse_entries
    ) as parse_spy:
        ingest_reviews(store, landing_dir)
        audit_df = ingest_reviews(store, landing_dir)
    assert [call.args[0].count() for call in parse_spy.call_args_list] == [
        len(late_pages)
    ]
    assert values(store.reviews.read(), "recommendation_id") == [
        "1",
        "2",
        "3",
        "5",
        "7",
    ]
    assert values(store.reviewers.read(), "reviewer_id", "num_games_owned")[0] == (
        "ann",
        5,
    )
    assert values(audit_df, "run_id", "pulled") == [(1, 3), (2, 1), (3, 0)]


def test_refresh_games_defers_other_games_and_languages_to_next_ingest(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "store",
        games=[{"appid": 2, "name": "Zab"}],
        reviews=[review("old", appid=2)],
        review_pages=[
            make_review_page(
                1,
                1,
                [
                    make_review_entry(1, language="english"),
                    make_review_entry(2, "bob", language="german"),
                ],
            ),
            make_review_page(2, 1, [make_review_entry(3, language="english")], appid=2),
        ],
    )
    store = Store(spark, data_dir)
    output_dir = str(tmp_path / "dashboard")
    refresh_args = store, data_dir, output_dir, load_sentiment_model(spark, data_dir)
    publish_dashboard(store, data_dir, output_dir, "2024-01-01")
    with pytest.raises(NothingPulledError):
        refresh_games(*refresh_args, [9])

    refresh_games(*refresh_args, [1], now=NOW)
    assert values(store.reviews.read(), "recommendation_id") == ["1", "old"]
    assert values(store.reviewers.read(), "reviewer_id") == ["ann"]
    assert values(store.run_audit.read(), "run_id", "pulled") == [(1, 2)]
    assert values(read_feed(spark, output_dir, "recent", [1]), "recommendation_id") == [
        "1"
    ]
    catalog_df = read_panel(spark, output_dir, "game_catalog")
    assert values(catalog_df, "appid", "position") == [(1, 1), (2, 2)]
    assert set(
        values(read_panel(spark, output_dir, "pivot_summary_signed"), "appid")
    ) == {2}

    ingest_reviews(store, data_dir)
    assert values(store.reviews.read(), "recommendation_id") == ["1", "2", "3", "old"]
    assert values(store.run_audit.read(), "run_id", "pulled") == [(1, 2), (2, 1)]
