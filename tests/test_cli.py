"""End-to-end CLI tests, from ingesting landing pages to publishing results."""

import pytest

from reviewtide.cli import COMMANDS, main
from reviewtide.sources.store import Store
from reviewtide.sources.tables import read_published
from tests.support import (
    make_review_entry,
    make_review_page,
    values,
    make_sentiment_weight,
    write_tables,
)


def test_every_command_runs(spark, tmp_path, capsys):
    entries = [
        make_review_entry(n, voted_up=n % 2 == 0, review="dull" if n % 2 else "fun")
        for n in range(12)
    ]
    landing_dir = write_tables(
        tmp_path / "landing",
        review_pages=[make_review_page(1, 1, entries)],
        sentiment_weights=[
            make_sentiment_weight("fun", positive=900),
            make_sentiment_weight("dull", negative=900),
        ],
    )
    spark.read.parquet(f"{landing_dir}/review_pages.parquet").write.parquet(
        f"{tmp_path}/pages"
    )
    store_dir = tmp_path / "store"
    stream_dir = tmp_path / "live"
    out_dir = tmp_path / "out"
    new_reviews_dir = stream_dir / "reviews" / "00000001-append"
    command_lines = [
        f"ingest {store_dir} {landing_dir}",
        f"refresh {store_dir} {landing_dir} --weights {landing_dir} --skip-training",
        f"score {store_dir} --weights {landing_dir} --all",
        f"features {store_dir} {out_dir}/features",
        f"train {out_dir}/features {out_dir}/models --exclude votes_up",
        f"predict {store_dir} {out_dir}/models/forest_minus_votes_up {out_dir}/predictions",
        f"time-series {store_dir} {out_dir}/series --games 1",
        f"reports {store_dir} {out_dir}/reports --pivot-date 2023-11-01 --only pivot_comparison",
        f"dashboard {store_dir} {landing_dir} {out_dir}/dashboard",
        f"feed {store_dir} {out_dir}/dashboard --feed updated",
        f"top-up {store_dir} {landing_dir} {out_dir}/dashboard --games 1 --weights {landing_dir}",
        f"model-panels {out_dir}/models {out_dir}/model-panels",
        f"backtest {store_dir} {out_dir}/backtest",
        f"sync {store_dir} {out_dir}/warehouse",
        f"copy {store_dir} {out_dir}/warehouse --table-format orc",
        f"reconcile {store_dir} {out_dir}/warehouse {out_dir}/differences",
        f"check {store_dir} --output {out_dir}/findings",
        f"check-times {store_dir} 2024-01-01 --output {out_dir}/times",
        f"compact {store_dir}",
        f"stream-ingest {stream_dir} {tmp_path}/pages {out_dir}/seen/1 {landing_dir}",
        f"stream-counters {stream_dir} {tmp_path}/pages {out_dir}/seen/2",
        f"stream-scores {stream_dir} {new_reviews_dir} {out_dir}/seen/3 --weights {landing_dir}",
        f"stream-daily {stream_dir} {new_reviews_dir} {out_dir}/seen/4",
        f"stream-helpful {stream_dir} {new_reviews_dir} {out_dir}/seen/5",
        f"stream-predict {stream_dir} {new_reviews_dir} {out_dir}/seen/6 {out_dir}/models/forest_minus_votes_up",
    ]
    statement = "SELECT name, explode(sequence(1, 99)) AS copy FROM games"
    commands = [
        *map(str.split, command_lines),
        ["sql", str(store_dir), statement, "--output", f"{out_dir}/sql"],
    ]
    assert {command[0] for command in commands} == set(COMMANDS)
    for command in commands:
        main(command, spark)

    predictions_df = read_published(spark, f"{out_dir}/predictions")
    assert set(values(predictions_df, "voted_up", "prediction")) == {
        (False, False),
        (True, True),
    }
    assert Store(spark, f"{out_dir}/warehouse").reviews.read().count() == 12
    assert sorted(Store(spark, str(stream_dir)).predictions.read().collect()) == sorted(
        predictions_df.collect()
    )
    expected_counts = {"sql": 99, "times": 12, "findings": 0, "differences": 0}
    assert {
        name: read_published(spark, f"{out_dir}/{name}").count()
        for name in expected_counts
    } == expected_counts
    stdout = capsys.readouterr().out
    assert "App 1" in stdout and f"{store_dir}/review_scores/00000001-append" in stdout


def test_invalid_argument_exits_before_running_command():
    with pytest.raises(SystemExit, match="2"):
        main(["reports", "store", "output", "--pivot-date", "yesterday"])
