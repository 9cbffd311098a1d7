"""Small synthetic tables covering edge cases: ties, nulls, orphans and malformed responses."""

import json
import random
from datetime import timedelta

from tests.support import (
    parse_utc,
    make_game_details,
    make_review_entry,
    make_review_page,
    make_sentiment_weight,
    write_tables,
)

SKEWED_APPID = 7
TEXTS = [
    None,
    "",
    "   ",
    "\n",
    "good",
    "GOOD, bad... Bad!",
    "meh good bad",
    "co-op 10/10 don't",
    "ПЛОХО ÉTÉ été 好",
    "x" * 100,
    "😀" * 100,
    "😀" * 101,
    ' "quoted",\r\n\\ ' * 12,
    "a " * 511 + "bad good good",
    "z" * 1995 + " goodness",
    "é" * 1500,
    "long " * 500,
]
LABELS = ["positive", "negative", "neutral"] * 5
LABELS += [None, "", " Positive ", 'a,"b"\r\nc\\', "😀", "￮"]
CONFIDENCES = [None, 0.0, 0.5, 0.5, 0.5625, 0.75, 0.8, 0.801, 0.8125, 1.0]
COUNTS = [None, 0, 0, 0, 0, 1, 2, 3, -1, 4_294_967_295]
MINUTES = [None, -1, 0, 1, 599, 600, 601, 3_000, 3_001, 11_999, 12_000, 12_001]
VOTE_SCORES = [None, 0, 0.25, "0.5", "1e-3", "", "n/a", "NaN", "1f", "1e999"]
FLAGS = [None, False, True, True, True]
NAMES = [None, "", "Zab", "Zab", " zab", "App 3", "😀", "￮", "50%d"]
TIMESTAMP_STRINGS = [
    "2024-01-01T01:02:03+00:00",
    "2024-01-01 01:02:03",
    " 2024-02-29T23:59:59.5Z ",
    "2024-06-01 00:00:00.123456-03:30",
    "1969-12-31T23:59:59+14:00",
    "2024-01-01T01:02:03.1234567",
    "2024-01-01T01:02:03\n",
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01",
    "2024-1-1 01:02:03",
    "now",
    "",
]
# Deliberately malformed response bodies, plus parseable ones that terminate a run.
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "{}",
    "<html>busy</html>",
    '{"success": 2}',
    '{"success": 1, "cursor": "c", "reviews": null}',
    '{"success": 1, "cursor": "c", "reviews": []}',
    '{"success": null, "cursor": "c", "reviews": [{}]}',
    ' \n{"success": 1, "cursor": "c", "reviews": [{}], "damage": 1, "closed": false}\n',
    '{"success": 1, "cursor": "c", "reviews": [{"recommendationid": "1"}',
    '{"success": 1, "cursor": "c", "reviews": [{}]',
    '{"success": 1, "cursor": "c", "reviews": [{}]} trailing',
    '{"success": 1, "cursor": "c", "reviews": [{}]}}',
    '{"success": 1, "cursor": "c", "reviews": [{}]}]}',
    '{"success": 1, "cursor": "c", "reviews": [{}]}, {}',
    '{"success": 1, "cursor": "c", "reviews": [{}]}{}',
    '[{"success": 1, "cursor": "c", "reviews": [{}]}]',
    "{'success': 1, 'cursor': 'c', 'reviews': [{}]}",
    '{"success": 1, "cursor": "c", "reviews": [{"review": "a\\qb"}]}',
]


def write_edge_case_tables(folder):
    rng = random.Random(1)
    reviews = [_generate_review(rng, index) for index in range(900)]
    review_ids = [row["recommendation_id"] for row in reviews]
    store_tables = {
        "games": [
            {
                "appid": appid,
                "name": name,
                "first_seen_at": rng.choice([None, parse_utc("2023-01-01")]),
            }
            for appid, name in zip(
                [-1, 1, 2, 3, SKEWED_APPID, 20, 21, 98, 99], NAMES, strict=True
            )
        ],
        "reviewers": [
            {
                "reviewer_id": f"u{index}",
                "num_games_owned": rng.choice(COUNTS),
                "num_reviews": rng.choice(COUNTS),
                "first_seen_at": rng.choice([None, parse_utc("2023-01-01")]),
            }
            for index in range(80)
        ],
        "reviews": reviews,
        "review_scores": [
            {
                "recommendation_id": recommendation_id,
                "sentiment_label": rng.choice(LABELS),
                "sentiment_score": rng.choice(CONFIDENCES),
                "scored_at": rng.choice([None, parse_utc("2024-08-01")]),
            }
            for recommendation_id in [*review_ids[:750], "orphan"]
        ],
    }
    untyped_tables = {
        f"local_{name}": [_to_untyped_row(rng, row) for row in rows]
        for name, rows in store_tables.items()
    }
    pages = [row for run_id in range(1, 71) for row in _generate_run_pages(rng, run_id)]
    pages += rng.sample(pages, 30)
    rng.shuffle(pages)
    return write_tables(
        folder,
        **store_tables,
        **untyped_tables,
        review_pages=pages,
        game_details=[
            row for appid in range(-1, 40) for row in _generate_game_details(rng, appid)
        ],
        sentiment_weights=[
            make_sentiment_weight("good", positive=900),
            make_sentiment_weight("bad", negative=900),
            make_sentiment_weight("meh", neutral=900),
            make_sentiment_weight("плохо", negative=2_000_000, neutral=-5),
            make_sentiment_weight("été", positive=40),
            make_sentiment_weight("好", positive=7),
            make_sentiment_weight("co-op", positive=5_000),
            make_sentiment_weight("10", positive=5_000),
        ],
    )


def _generate_review(rng, index):
    appid = rng.choice([SKEWED_APPID] * 5 + [-1, 1, 2, 50, rng.randrange(10, 40)])
    first_day = parse_utc("1969-12-20") if appid == 2 else parse_utc("2024-03-01")
    time_offset = timedelta(microseconds=rng.choice([0, 0, -1, 43_200_000_000]))
    created_at = first_day + timedelta(days=rng.randrange(30)) + time_offset
    edge_case_ids = ["", " 1", "1 ", "😀", "￮", "#,\n"]
    return {
        "recommendation_id": (
            edge_case_ids[index] if index < len(edge_case_ids) else str(index)
        ),
        "appid": appid,
        "reviewer_id": rng.choice([None, "u0", f"u{rng.randrange(100)}"]),
        "review_text": rng.choice(TEXTS),
        "review_length": rng.choice([None, 0, 4, 100]),
        "language": rng.choice([None, "english", "english", "English"]),
        "weighted_vote_score": rng.choice([None, 0.0, -0.0, 0.1, 1e-300, 0.5]),
        "timestamp_created": created_at,
        "timestamp_updated": created_at + timedelta(hours=rng.randrange(-2, 3)),
        **{
            name: rng.choice(COUNTS)
            for name in ("votes_up", "votes_funny", "comment_count")
        },
        **{
            name: rng.choice(MINUTES)
            for name in ("playtime_forever", "playtime_at_review")
        },
        "voted_up": rng.choice(FLAGS),
        **{name: rng.choice(FLAGS) for name in ("store_purchase", "received_for_free")},
        "written_during_early_access": False,
    }


def _to_untyped_row(rng, row):
    timestamp_cols = {
        "first_seen_at",
        "scored_at",
        "timestamp_created",
        "timestamp_updated",
    }

    def to_untyped_value(name, value):
        if name in timestamp_cols:
            return rng.choice(TIMESTAMP_STRINGS)
        return value * rng.choice([1, -2]) if isinstance(value, bool) else value

    return {name: to_untyped_value(name, value) for name, value in row.items()}


def _generate_run_pages(rng, run_id):
    appid = rng.choice([SKEWED_APPID, rng.randrange(45)])
    for page_no in sorted(rng.sample([1, 2, 3, 4, 70_000, 2**31 - 1], 4)):
        yield make_review_page(
            run_id,
            page_no,
            [_generate_entry(rng) for _ in range(rng.randrange(1, 6))],
            rng.choice(["next"] * 12 + [None, "", "*"]),
            appid=appid if run_id > 3 else rng.choice([1, 2]),
            max_reviews=rng.choice([None] * 5 + [7, 7, 0, -1]),
        )
    if run_id <= len(EDGE_CASE_BODIES):
        yield make_review_page(
            run_id, 5, appid=appid, body=EDGE_CASE_BODIES[run_id - 1]
        )


def _generate_entry(rng):
    entry = make_review_entry(
        rng.choice(["", "2000", rng.randrange(850, 1_100)]),
        author=rng.choice(["", "u0", f"u{rng.randrange(120)}"]),
        owned=rng.choice(COUNTS),
        review=rng.choice(TEXTS),
        language="english",
        voted_up=rng.choice(FLAGS),
        votes_up=rng.choice(COUNTS),
        weighted_vote_score=rng.choice(VOTE_SCORES),
        timestamp_created=rng.choice([0, -5, 1_700_000_000]),
        extra={"reviews": [1]},
    )
    for name in list(entry):
        if rng.random() < 0.03:
            del entry[name]
        elif rng.random() < 0.03:
            entry[name] = None
    return entry


def _generate_game_details(rng, appid):
    for fetch_no in range(rng.randrange(4)):
        screenshots = [{"path_thumbnail": f"t{fetch_no}{index}"} for index in range(6)]
        data = {
            "name": rng.choice(NAMES),
            "header_image": rng.choice([None, "", f"h{fetch_no}"]),
            "screenshots": rng.choice(
                [None, [], screenshots, [*screenshots[:4], {}], [*screenshots[:3], {}]]
            ),
        }
        valid_body = {str(appid): {"success": True, "data": data}, "status": "ok"}
        invalid_bodies = [
            None,
            "null",
            json.dumps(valid_body)[:-1],
            {"0": {"data": data}},
            {appid: {}},
        ]
        body = rng.choice(
            [valid_body] * 8 + invalid_bodies + [{appid: {"data": {}}}, {appid: None}]
        )
        yield from [
            make_game_details(100 * appid + fetch_no, appid, body)
        ] * rng.choice([1, 2])
