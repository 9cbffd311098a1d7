"""Extract game names and images from landed game details responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from reviewtide.functions.bodies import parse_strict_json_object
from reviewtide.functions.text import name_or_placeholder
from reviewtide.operators.ordering import deduplicate_by_key
from reviewtide.schemas import GAME_DETAILS_RESPONSE, STRING

MAX_THUMBNAILS = 4
# Fallback URL for games whose details have no header image.
HEADER_URL_TEMPLATE = "https://cdn.example/apps/%d/header.jpg"


def _join_game_details(
    games: DataFrame, details: DataFrame, order_by: Column
) -> DataFrame:
    """Join each game to the ``data`` of its first response by ``order_by``, parsing no others."""
    deduplicated_df = deduplicate_by_key(details, ["appid"], [order_by])
    responses_by_appid = parse_strict_json_object("body", MapType(STRING, STRING))
    response = F.from_json(
        F.try_element_at(responses_by_appid, F.col("appid").cast("string")),
        GAME_DETAILS_RESPONSE,
    )
    return games.join(deduplicated_df, "appid", "left").select(
        "appid", response["data"].alias("data")
    )


def extract_game_names(games: DataFrame, details: DataFrame) -> DataFrame:
    """Return the name from each game's first response, or a placeholder if it has none."""
    name = name_or_placeholder(F.col("data.name"), F.col("appid"))
    return _join_game_details(games, details, F.asc("fetch_id")).select(
        "appid", name.alias("name")
    )


def game_media(
    games: DataFrame, details: DataFrame, header_url_template: str = HEADER_URL_TEMPLATE
) -> DataFrame:
    """Return each game's header URL and first thumbnails from its latest response, or fallbacks."""
    empty_array = F.array().cast("array<string>")
    thumbnails = F.coalesce(
        F.slice("data.screenshots.path_thumbnail", 1, MAX_THUMBNAILS), empty_array
    )
    found = F.col("data").isNotNull() & ~F.exists(thumbnails, F.isnull)
    header_image = F.col("data.header_image")
    header_url = F.when(found & (header_image != ""), header_image).otherwise(
        F.format_string(header_url_template, "appid")
    )
    return _join_game_details(games, details, F.desc("fetch_id")).select(
        "appid",
        found.alias("found"),
        header_url.alias("header_url"),
        F.when(found, thumbnails).otherwise(empty_array).alias("thumbnails"),
    )
