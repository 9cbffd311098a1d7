"""Tests for job outputs, including failure recovery and idempotent reruns."""

import logging
from datetime import date

import pytest

from reviewtide import schemas
from reviewtide.models.evaluation import read_evaluation
from reviewtide.plans import scoring, training
from reviewtide.plans.dashboard import publish_dashboard, read_panel
from reviewtide.plans.features import rebuild_features
from reviewtide.plans.ingest import NothingPulledError, ingest_reviews
from reviewtide.plans.refresh import refresh_tables
from reviewtide.plans.reports import run_reports
from reviewtide.plans.warehouse import register_tables, sync_tables
from reviewtide.queries import dashboard_sql, reports_sql
from reviewtide.queries.inputs import NOW, PIVOT_DATE, load_sentiment_model
from reviewtide.sources.landing import read_untyped_store
from reviewtide.sources.store import Store
from reviewtide.sources.tables import read_published
from tests.support import (
    assert_matches_sql,
    parse_utc,
    make_game_details,
    make_review_entry,
    failing_writes,
    list_paths_recursively,
    make_df,
    make_review_page,
    review,
    score,
    values,
    make_sentiment_weight,
    write_tables,
)

OLD_TIMESTAMP = parse_utc("2020-01-01")


@pytest.fixture
def store(spark, tmp_path):
    """Return a store that is also the landing directory for two overlapping runs and an empty run."""
    data_dir = write_tables(
        tmp_path / "store",
        games=[{"appid": 1, "name": "App 1"}],
        reviewers=[
            {
                "reviewer_id": "ann",
                "num_games_owned": 99,
                "first_seen_at": OLD_TIMESTAMP,
            }
        ],
        reviews=[review("old", review_text="as stored", reviewer_id="ann")],
        review_pages=[
            make_review_page(
                1,
                1,
                [
                    make_review_entry("new", "bob", 5, review="fun"),
                    make_review_entry("cut", author=None),
                ],
            ),
            make_review_page(
                2,
                1,
                [
                    make_review_entry("new", "bob", 3, review="edit"),
                    make_review_entry("old", "ann", 7),
                ],
            ),
            make_review_page(3, 1, [], appid=2),
        ],
        game_details=[
            make_game_details(n, n, {n: {"data": {"name": "Zab"}}}) for n in (1, 2)
        ],
        sentiment_weights=[make_sentiment_weight("fun", positive=2_000)],
    )
    return Store(spark, data_dir)


def assert_loaded(store):
    assert values(store.games.read(), "name", "first_seen_at") == [
        ("App 1", None),
        ("Zab", NOW),
    ]
    assert values(store.reviews.read(), "review_text") == ["as stored", "fun"]
    assert values(
        store.reviewers.read(), "reviewer_id", "num_games_owned", "first_seen_at"
    ) == [
        ("ann", 7, OLD_TIMESTAMP),
        ("bob", 3, NOW),
    ]
    ((missing_fields, content),) = values(
        store.quarantine.read(), "missing_fields", "content"
    )
    assert missing_fields == "reviewer_id" and '"recommendationid":"cut"' in content
    assert values(store.run_audit.read(), "run_id", "pulled", "rejected", "status") == [
        (1, 2, 1, "ok"),
        (2, 2, 0, "ok"),
        (3, 0, 0, "failed"),
    ]


def test_ingest_keeps_first_review_and_latest_counters_and_is_idempotent(store):
    ingest_reviews(store, store.root, NOW)
    assert_loaded(store)
    paths_before = list_paths_recursively(store.root)
    ingest_reviews(store, store.root)
    assert list_paths_recursively(store.root) == paths_before


@pytest.mark.parametrize("table", ["reviews", "run_audit"])
def test_ingest_recovers_after_failed_write(store, table):
    with failing_writes(table), pytest.raises(OSError):
        ingest_reviews(store, store.root, NOW)
    ingest_reviews(store, store.root, NOW)
    assert_loaded(store)


def test_late_arriving_page_completes_its_run(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    pages = [make_review_page(1, 1, [make_review_entry(1)])]
    ingest_reviews(store, write_tables(tmp_path / "early", review_pages=pages))
    pages.append(make_review_page(1, 2, [make_review_entry(2)]))
    ingest_reviews(store, write_tables(tmp_path / "late", review_pages=pages))
    assert values(store.reviews.read(), "recommendation_id") == ["1", "2"]
    assert values(store.run_audit.read(), "pulled") == [2]


def test_empty_pull_stores_game_and_aborts_refresh(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, reviews=[review(1)], review_pages=[make_review_page(1, 1, appid=4)]
    )
    store = Store(spark, data_dir)
    with pytest.raises(NothingPulledError):
        refresh_tables(store, data_dir, load_sentiment_model(spark, data_dir))
    assert values(store.games.read(), "name") == ["App 4"]
    assert store.review_scores.read().isEmpty()


class SpyModel:
    """Model wrapper that records each batch's review IDs and fails after `patience` batches, if set."""

    def __init__(self, model, patience=None):
        self.model = model
        self.patience = patience
        self.seen = []

    def score(self, texts_df):
        if len(self.seen) == self.patience:
            raise OSError("the model is gone")
        self.seen.append(values(texts_df, "recommendation_id"))
        return self.model.score(texts_df)


def test_scoring_keeps_committed_batches_and_resumes_with_unscored_reviews(
    spark, tmp_path
):
    num_reviews = scoring.FILES_PER_CORE * spark.sparkContext.defaultParallelism + 5
    data_dir = write_tables(
        tmp_path,
        reviews=[
            *map(review, range(num_reviews)),
            review("blank", review_text=" "),
            review("done"),
        ],
        review_scores=[score("done", None, None)],
    )
    store = Store(spark, data_dir)
    model = load_sentiment_model(spark, data_dir)
    failing_spy = SpyModel(model, patience=1)
    resume_spy = SpyModel(model)
    rerun_spy = SpyModel(model)
    with pytest.raises(OSError):
        scoring.score_new_reviews(store, failing_spy, reviews_per_file=1)
    scoring.score_new_reviews(store, resume_spy)
    assert len(resume_spy.seen[0]) >= 5
    assert sorted(failing_spy.seen[0] + resume_spy.seen[0]) == sorted(
        map(str, range(num_reviews))
    )
    assert store.review_scores.read().count() == num_reviews + 1
    paths_before = list_paths_recursively(data_dir)
    scoring.score_new_reviews(store, rerun_spy)
    assert list_paths_recursively(data_dir) == paths_before and rerun_spy.seen == []


def test_feature_export_writes_header_overwrites_output_and_logs_summary(
    spark, tmp_path, caplog
):
    reviews = [review(1), review(2, voted_up=False)]
    store = Store(
        spark, write_tables(tmp_path, reviews=reviews, review_scores=[score(1)])
    )
    rebuild_features(store, f"{tmp_path}/features")
    store.review_scores.append(make_df(spark, [score(2)], schemas.REVIEW_SCORES))
    caplog.clear()
    with caplog.at_level(logging.INFO, "reviewtide"):
        features_df = rebuild_features(store, f"{tmp_path}/features")
    assert values(features_df, "recommendation_id", "num_games_owned") == [
        ("1", 0),
        ("2", 0),
    ]
    assert caplog.messages == [
        "2 feature rows, share recommended: 0.5",
        "2 rows labelled positive",
    ]
    for path in tmp_path.rglob("*.csv"):
        assert path.read_text().splitlines()[0] == ",".join(schemas.FEATURES.names)


def test_written_reports_match_reference_sql(spark, awkward_dir, tmp_path):
    status_df = run_reports(
        Store(spark, awkward_dir), str(tmp_path), pivot_date=str(PIVOT_DATE)
    )
    for name in values(status_df, "report"):
        statement = getattr(reports_sql, name.upper())
        assert_matches_sql(
            read_published(spark, f"{tmp_path}/{name}"), statement, awkward_dir
        )


def test_reports_respect_parameters_and_overwrite_previous_run(spark, tmp_path):
    reviews = [review(appid, appid=appid, reviewer_id="ann") for appid in (1, 2)]
    reviewers = [{"reviewer_id": "ann"}]
    store = Store(spark, write_tables(tmp_path, reviews=reviews, reviewers=reviewers))
    names = ["pivot_comparison", "day_over_day", "prolific_reviewers"]
    run_reports(store, f"{tmp_path}/out", names=names)
    status_df = run_reports(store, f"{tmp_path}/out", appids=[2], names=names)
    assert values(
        status_df.filter("status <> 'skipped'"), "report", "reviews_covered"
    ) == [
        ("day_over_day", 1),
        ("prolific_reviewers", 2),
    ]
    for invalid_kwargs in ({"pivot_date": "2024-13-01"}, {"names": ["no_such_report"]}):
        with pytest.raises(ValueError):
            run_reports(store, f"{tmp_path}/out", **invalid_kwargs)


def test_failed_reports_do_not_block_other_reports(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path, reviews=[review(1)]))
    # Intentionally corrupt the scores file.
    (tmp_path / "review_scores.parquet").write_text("not a Parquet file")
    status_df = run_reports(store, f"{tmp_path}/out", pivot_date=date(2024, 1, 1))
    failed_df = status_df.filter("status = 'failed' AND error IS NOT NULL")
    assert values(failed_df, "report") == [
        "pivot_comparison",
        "sentiment_vs_verdict",
        "weekly_trend",
    ]
    assert status_df.filter("status = 'written'").count() == 5


def test_panels_can_be_filtered_by_game_and_are_replaced_together(
    spark, awkward_dir, store, tmp_path
):
    output_dir = str(tmp_path / "dashboard")
    assert read_panel(spark, output_dir, "game_overview") is None
    publish_dashboard(Store(spark, awkward_dir), awkward_dir, output_dir, PIVOT_DATE)
    for name, statement in dashboard_sql.PANELS.items():
        assert_matches_sql(read_panel(spark, output_dir, name), statement, awkward_dir)
    assert values(read_panel(spark, output_dir, "game_overview", [7]), "appid") == [7]
    publish_dashboard(store, store.root, output_dir)
    assert values(read_panel(spark, output_dir, "game_overview"), "appid") == [1]
    assert read_panel(spark, output_dir, "pivot_summary_signed") is None


def test_sync_overwrites_target_tables_unless_source_is_empty(spark, store, tmp_path):
    warehouse = Store(spark, str(tmp_path / "warehouse"))
    sync_tables(store.read_all(), warehouse)
    local_dir = write_tables(
        tmp_path / "local", local_games=[{"appid": 8, "first_seen_at": "never"}]
    )
    for _ in range(2):
        status_df = sync_tables(read_untyped_store(spark, local_dir), warehouse)
    assert values(
        status_df.filter("status = 'loaded'"), "table_name", "null_times"
    ) == [("games", 1)]
    assert values(warehouse.games.read(), "appid") == [8]
    assert values(warehouse.reviews.read(), "recommendation_id") == ["old"]


def test_catalog_views_reflect_latest_sync(spark, store, tmp_path):
    warehouse = Store(spark, str(tmp_path / "warehouse"))
    for expected in (["old"], ["1", "old"]):
        sync_tables(store.read_all(), warehouse)
        register_tables(warehouse, "analytics")
        assert values(spark.table("analytics.reviews"), "recommendation_id") == expected
        store.reviews.upsert(make_df(spark, [review(1)]))


def test_sync_attempts_each_write_up_to_three_times(spark, store, tmp_path):
    warehouse = Store(spark, str(tmp_path / "warehouse"))
    with failing_writes("reviewers", times=3), pytest.raises(OSError):
        sync_tables(store.read_all(), warehouse, retry_wait=0)
    assert [df.count() for df in warehouse.read_all().values()] == [1, 0, 0, 0]
    with failing_writes("reviewers", times=2):
        sync_tables(store.read_all(), warehouse, retry_wait=0)
    assert [df.count() for df in warehouse.read_all().values()] == [1, 1, 1, 0]


def test_refresh_is_idempotent_and_respects_train_and_warehouse_options(
    spark, store, tmp_path
):
    model = load_sentiment_model(spark, store.root)
    models_dir = f"{store.root}/models"
    first_run_df = refresh_tables(store, store.root, model, train=False, now=NOW)
    assert_loaded(store)
    assert values(store.review_scores.read(), "sentiment_label") == [
        "neutral",
        "positive",
    ]
    assert read_evaluation(spark, training.evaluation_path(models_dir)) is None

    warehouse = Store(spark, str(tmp_path / "warehouse"))
    second_run_df = refresh_tables(store, store.root, model, warehouse=warehouse)
    assert values(second_run_df, "table_name", "rows_after") == values(
        first_run_df, "table_name", "rows_after"
    )
    assert values(second_run_df.filter("rows_added > 0"), "table_name") == ["features"]
    assert [df.count() for df in warehouse.read_all().values()] == [2, 2, 2, 2]
    for exclude in ((), training.POSSIBLY_CIRCULAR):
        assert (
            read_evaluation(spark, training.evaluation_path(models_dir, exclude))
            is not None
        )
