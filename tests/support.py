"""Test data builders and assertion helpers."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reviewtide import schemas
from reviewtide.sources import files


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def review(recommendation_id, created="2024-01-01", **fields):
    return {
        "recommendation_id": str(recommendation_id),
        "appid": 1,
        "review_text": "fun",
        "voted_up": True,
        "timestamp_created": parse_utc(created),
        "timestamp_updated": parse_utc(created),
        **fields,
    }


def score(recommendation_id, label="positive", confidence=0.75):
    return {
        "recommendation_id": str(recommendation_id),
        "sentiment_label": label,
        "sentiment_score": confidence,
    }


def make_review_entry(recommendation_id, author="ann", owned=1, **fields):
    return {
        "recommendationid": str(recommendation_id),
        "author": {"reviewer_id": author, "num_games_owned": owned},
        "review": "fun",
        "timestamp_created": 1_700_000_000,
        "timestamp_updated": 1_700_000_000,
        **fields,
    }


def make_review_page(run_id, page_no, entries=(), cursor="next", **overrides):
    return {
        "run_id": run_id,
        "page_no": page_no,
        "appid": 1,
        "request_cursor": "*",
        "fetched_at": parse_utc("2024-09-01"),
        "body": json.dumps({"success": 1, "cursor": cursor, "reviews": list(entries)}),
        **overrides,
    }


def make_game_details(fetch_id, appid, body):
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "fetch_id": fetch_id,
        "appid": appid,
        "fetched_at": parse_utc("2024-09-01"),
        "body": body_text,
    }


def make_sentiment_weight(token, negative=0, neutral=0, positive=0):
    return dict(
        zip(schemas.SENTIMENT_WEIGHTS.names, (token, negative, neutral, positive))
    )


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.REVIEWS):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


TABLE_SCHEMAS = {
    **schemas.STORE_TABLES,
    **{
        f"local_{name}": schemas.untyped(schema)
        for name, schema in schemas.STORE_TABLES.items()
    },
    "review_pages": schemas.REVIEW_PAGES,
    "game_details": schemas.GAME_DETAILS,
    "sentiment_weights": schemas.SENTIMENT_WEIGHTS,
}


def write_tables(directory, **rows_by_table):
    """Write all input tables to a directory as Parquet; unspecified tables are written empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.pop(name, ()), schema),
            f"{directory}/{name}.parquet",
        )
    assert not rows_by_table
    return str(directory)


def values(df, *columns):
    """Collect the given columns as a sorted list: scalars for one column, tuples for several."""
    table = df.select(*columns).toArrow()
    sorted_rows = sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def compute_pairwise_auc(labels, scores):
    """Compute ROC AUC over all positive/negative pairs. Return None if either class is missing."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores, dtype=float)
    pair_signs = np.sign(np.subtract.outer(scores[labels], scores[~labels]))
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else None


@contextmanager
def failing_writes(table, times=1):
    """Fail the next `times` writes to a table after writing the data files but before commit."""
    original_touch = files.touch
    failures = iter(range(times))

    def touch_or_fail(spark, path):
        if f"/{table}/" in path and next(failures, None) is not None:
            raise OSError("the connection dropped")
        original_touch(spark, path)

    with mock.patch.object(files, "touch", touch_or_fail):
        yield


def list_paths_recursively(directory):
    return sorted(Path(directory).rglob("*"))


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df, statement, data_dir):
    assert_tables_equal(result_df.toArrow(), run_sql(statement, data_dir))


def assert_tables_equal(actual, expected):
    assert [_get_field_signature(field) for field in actual.schema] == [
        _get_field_signature(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _get_field_signature(field):
    if pa.types.is_timestamp(field.type):
        return field.name, "instant"
    if pa.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, str(field.type)


def _to_sorted_rows(table):
    columns = (
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
