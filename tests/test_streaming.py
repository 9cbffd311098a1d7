"""Test streaming jobs with restarts, replayed batches and late or duplicate files."""

import itertools
import json
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reviewtide import schemas
from reviewtide.operators.features import filter_known_verdicts
from reviewtide.plans.training import predict_recommendations
from reviewtide.queries import inputs, streams
from reviewtide.sources.store import Store
from reviewtide.streaming import pages, reviews
from reviewtide.streaming.inbox import FileStreamSource
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    make_review_entry,
    failing_writes,
    list_paths_recursively,
    make_df,
    make_review_page,
    compute_pairwise_auc,
    review,
    score,
    values,
    write_tables,
)


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileStreamSource(
        spark, str(tmp_path / "inbox"), str(tmp_path / "checkpoint")
    )


@pytest.fixture
def land(inbox):
    file_ids = itertools.count()

    def write_file(*rows):
        schema = schemas.REVIEW_PAGES if "body" in rows[0] else schemas.REVIEWS
        pq.write_table(
            make_arrow_table(rows, schema), f"{inbox.folder}/{next(file_ids)}.parquet"
        )

    return write_file


@pytest.fixture
def store(spark, tmp_path):
    return Store(
        spark,
        write_tables(tmp_path / "store", review_scores=[score(1, "negative", 0.5)]),
    )


@contextmanager
def stopped_after_writing():
    """Fail a job between the batch write and the checkpoint commit, so the batch is replayed."""
    original_drain = FileStreamSource.drain

    def failing_drain(inbox, stream, store_batch):
        def store_then_fail(*args):
            store_batch(*args)
            raise OSError("stopped")

        original_drain(inbox, stream, store_then_fail)

    with mock.patch.object(FileStreamSource, "drain", failing_drain):
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


def run_with_replay(job):
    with stopped_after_writing():
        job()
    job()


def test_ingest_resumes_after_failure_and_ignores_redelivered_run(
    spark, inbox, land, store
):
    job = partial(
        pages.stream_ingest, inbox, store, make_df(spark, [], schemas.GAME_DETAILS)
    )
    first_run_page = make_review_page(
        1, 1, [make_review_entry(1, owned=5, review="first"), {}]
    )
    land(first_run_page)
    job()
    land(
        make_review_page(
            2,
            1,
            [
                make_review_entry(1, owned=6, review="edit"),
                make_review_entry(2, owned=2, review="second"),
            ],
        )
    )
    with failing_writes("run_audit"), pytest.raises(StreamingQueryException):
        job()
    job()
    paths_before = list_paths_recursively(store.root)
    land(first_run_page)
    job()
    assert list_paths_recursively(store.root) == paths_before
    assert values(store.reviews.read(), "review_text") == ["first", "second"]
    assert values(store.reviewers.read(), "num_games_owned") == [2]
    assert values(store.games.read(), "name") == ["App 1"]
    assert values(store.run_audit.read(), "run_id", "rejected") == [(1, 1), (2, 0)]
    assert store.quarantine.read().count() == 1


def test_run_split_across_batches_and_restarts_matches_single_batch(
    spark, inbox, land, store
):
    details_df = make_df(spark, [], schemas.GAME_DETAILS)
    single_batch_store = Store(spark, f"{store.root}-whole")
    per_file_source = replace(
        inbox, checkpoint=f"{inbox.checkpoint}-by-file", bytes_per_batch=1
    )
    for page_no in (1, 2, 3):
        entries = [
            make_review_entry(2 * page_no + offset, owned=page_no) for offset in (0, 1)
        ]
        land(make_review_page(1, page_no, entries, max_reviews=5))
        if page_no > 1:
            pages.stream_ingest(per_file_source, store, details_df, inputs.NOW)
    pages.stream_ingest(inbox, single_batch_store, details_df, inputs.NOW)
    assert (
        len(store.reviews.versions.current()) == 3 and store.reviews.read().count() == 5
    )
    for table_name in ("reviews", "reviewers", "run_audit"):
        assert_tables_equal(
            *(
                getattr(target, table_name).read().toArrow()
                for target in (store, single_batch_store)
            )
        )


def test_late_arriving_older_run_does_not_overwrite_counters(inbox, land, store):
    job = partial(pages.stream_reviewer_counters, inbox, store)
    land(
        make_review_page(
            5, 1, [make_review_entry(1, owned=40), make_review_entry(2, owned=30)]
        )
    )
    job()
    land(make_review_page(3, 1, [make_review_entry(1, owned=99)]))
    run_with_replay(job)
    assert store.reviewer_counters.read().collect() == [("ann", 30, 0, 3, 5, (1, 2))]


def test_late_arriving_review_is_counted_once_on_its_event_date(inbox, land, store):
    job = partial(reviews.stream_daily_activity, inbox, store)
    land(review(1, "2024-01-01"), review(2, "2024-08-01"))
    job()
    land(review(3, "2024-01-01", voted_up=False))
    run_with_replay(job)
    daily_metrics = values(
        store.daily_activity.read(), "review_count", "recommend_rate", "avg_sentiment"
    )
    assert daily_metrics == [(1, 1, None), (2, 0.5, -0.5)]
    reviews.stream_daily_activity(
        replace(inbox, checkpoint=f"{inbox.checkpoint}-new"), store
    )
    assert values(store.daily_activity.read(), "review_count") == [1, 2]


def test_new_review_evicts_least_helpful_review_from_top_n(inbox, land, store):
    job = partial(reviews.stream_helpful_reviews, inbox, store, size=3)
    long_review = partial(review, review_text="x" * 101)
    land(
        long_review(1, votes_up=5),
        long_review(2, votes_up=3),
        long_review(3),
        long_review(4, appid=2),
    )
    job()
    land(long_review(5, votes_up=4), review(6, votes_up=9, review_text="x" * 100))
    run_with_replay(job)
    assert values(
        store.helpful_pools.read(), "appid", "position", "recommendation_id"
    ) == [
        (1, 1, "1"),
        (1, 2, "5"),
        (1, 3, "2"),
        (2, 1, "4"),
    ]


def test_each_incoming_review_is_scored_at_most_once(spark, inbox, land, store):
    job = partial(
        reviews.stream_scoring,
        inbox,
        store,
        inputs.load_sentiment_model(spark, store.root),
    )
    land(review(1), review(2), review(3, review_text=None))
    run_with_replay(job)
    scores = values(store.review_scores.read(), "recommendation_id", "sentiment_label")
    assert scores == [("1", "negative"), ("2", "neutral")]


def test_forest_auc_is_on_par_with_sentiment_baseline_after_deployment(
    spark, sample_dir
):
    predictions_pdf = streams.stream_predictions(spark, sample_dir).toPandas()
    is_post_deployment = F.col("timestamp_created") >= inputs.DEPLOYED_AT
    post_deployment_df = inputs.load_labelled_reviews(spark, sample_dir).where(
        is_post_deployment
    )
    assert sorted(predictions_pdf.recommendation_id) == values(
        post_deployment_df, "recommendation_id"
    )
    sentiment_pdf = (
        filter_known_verdicts(post_deployment_df)
        .select("voted_up", "sentiment_signed")
        .fillna(0)
        .toPandas()
    )
    baseline_auc = compute_pairwise_auc(
        sentiment_pdf.voted_up, sentiment_pdf.sentiment_signed
    )
    labelled_pdf = predictions_pdf.dropna()
    assert (
        compute_pairwise_auc(labelled_pdf.voted_up, labelled_pdf.probability)
        >= baseline_auc - 0.02
    )


def test_no_predictions_without_training_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, reviews=[review(1, "2024-07-01")], review_scores=[score(1)]
    )
    assert streams.stream_predictions(spark, input_dir).isEmpty()


def test_file_source_reads_each_json_file_once_in_size_limited_batches(spark, tmp_path):
    (tmp_path / "in").mkdir()
    source = FileStreamSource(
        spark, f"{tmp_path}/in", f"{tmp_path}/checkpoint", "json", bytes_per_batch=1
    )
    batches = []
    for run_ids in ([1, 2], [3], []):
        for run_id in run_ids:
            (tmp_path / "in" / f"{run_id}.json").write_text(
                json.dumps({"run_id": run_id})
            )
        stream_df = source.read(schemas.REVIEW_PAGES)
        source.drain(
            stream_df, lambda batch_df, _: batches.append(values(batch_df, "run_id"))
        )
    assert sorted(batches) == [[1], [2], [3]]
