"""Train one logistic regression model per game, in parallel across games.

MLlib fits one model per job, which does not scale to thousands of games. Here each small game is
fitted within a single task. Larger games are fitted together with distributed Newton iterations,
in which each task computes partial sums of the loss and its derivatives over its partition.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from reviewtide.cluster import materialize
from reviewtide.models.newton import (
    MAX_ITERATIONS,
    newton_step,
    column_to_numpy,
    loss_sums,
    minimize,
)
from reviewtide.operators.features import MODEL_INPUTS, input_vector, scaling_statistics
from reviewtide.operators.metrics import roc_auc
from reviewtide.operators.ordering import add_group_position
from reviewtide.operators.skew import look_up
from reviewtide.operators.splits import TEST_SHARE, balanced_weight
from reviewtide.schemas import DOUBLE, BOOLEAN, LONG, record

# Maximum training rows for a single-task fit: about 16 MB of features.
ROWS_PER_TASK = 100_000

# The best coefficients so far, their objective value, and the next coefficients to evaluate.
OPTIMIZER_STATE_SCHEMA = record(
    appid=LONG,
    best=ArrayType(DOUBLE),
    objective=DOUBLE,
    trial=ArrayType(DOUBLE),
    done=BOOLEAN,
)


def fit_logistic_by_game(
    df: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Train a model on each game's earlier reviews and evaluate it on the latest 25%.

    Scaling and class weights are computed from the game's own training rows. If those rows do not
    contain both classes, the game's objective and ROC AUC are null.
    """
    order_cols = ["timestamp_created", "recommendation_id"]
    vectors_df = df.select(
        "appid", "voted_up", *order_cols, input_vector(input_cols).alias("values")
    )
    ranked_df = add_group_position(vectors_df, ["appid"], order_cols)
    is_train = F.col("position") <= F.col("group_size") * float(1 - TEST_SHARE)
    models_df = materialize(_fit_games(ranked_df.where(is_train), rows_per_task))
    # The score is the log-odds up to a per-game constant, which does not affect ranking in a game.
    products = F.zip_with("values", "slopes", lambda value, slope: value * slope)
    score = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    predictions_df = _join_game_stats(ranked_df.where(~is_train), models_df).select(
        "appid", F.col("voted_up").alias("label"), score.alias("score")
    )
    split_stats_df = ranked_df.groupBy("appid").agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        (F.count_if("voted_up") / F.count("*")).alias("base_rate"),
    )
    return (
        split_stats_df.join(models_df.select("appid", "objective"), "appid", "left")
        .join(roc_auc(predictions_df, ["appid"]), "appid", "left")
        .select(*split_stats_df.columns, "objective", "roc_auc")
    )


def _join_game_stats(df: DataFrame, game_stats_df: DataFrame) -> DataFrame:
    """Join per-game statistics to ranked rows without shuffling a large game into one task."""
    return look_up(df, game_stats_df, "appid", "position")


def _fit_games(train_df: DataFrame, rows_per_task: int) -> DataFrame:
    """Fit each game that has both classes; return its objective and unscaled-feature ``slopes``."""
    game_stats_df = train_df.groupBy("appid").agg(
        F.count("*").alias("train_rows"),
        F.count_if("voted_up").alias("positives"),
        *scaling_statistics(F.col("values")),
    )
    games_df = materialize(
        game_stats_df.where(F.col("positives").between(1, F.col("train_rows") - 1))
    )
    examples = _join_game_stats(train_df, games_df).select(
        "appid",
        "position",
        "train_rows",
        F.col("voted_up").cast("double").alias("label"),
        balanced_weight(F.col("positives"), F.col("train_rows")).alias("weight"),
        _design_vector().alias("terms"),
    )
    is_large = F.col("train_rows") > rows_per_task
    models_df = (
        examples.where(~is_large)
        .groupBy("appid")
        .applyInArrow(_fit_small_game, OPTIMIZER_STATE_SCHEMA)
    )
    if not games_df.where(is_large).isEmpty():
        models_df = models_df.unionByName(
            _fit_large_games(games_df.where(is_large), examples.where(is_large))
        )
    slopes = F.transform("scale", lambda scale, index: F.col("best")[index] / scale)
    return games_df.join(models_df, "appid").select(
        "appid", "objective", slopes.alias("slopes")
    )


def _design_vector() -> Column:
    """Return the features as per-game z-scores, followed by a constant 1 for the intercept."""
    centered = F.zip_with("values", "center", lambda value, center: value - center)
    return F.array_append(
        F.zip_with(centered, "scale", lambda value, scale: value / scale), 1.0
    )


def _fit_small_game(examples: pa.Table) -> pa.Table:
    terms, labels, weights = (
        column_to_numpy(examples, name) for name in ("terms", "label", "weight")
    )
    result = minimize(partial(loss_sums, terms, labels, weights), terms.shape[1])
    state = result | {"appid": examples["appid"][0]}
    return pa.Table.from_pylist([state], to_arrow_schema(OPTIMIZER_STATE_SCHEMA))


def _fit_large_games(games_df: DataFrame, examples: DataFrame) -> DataFrame:
    """Fit large games with distributed Newton iterations.

    Each iteration reads the examples in place and shuffles one row of sums per game and task.
    """
    examples = materialize(examples)
    zeros = F.array_repeat(F.lit(0.0), F.array_size("center") + 1)
    initial_state = {
        "best": zeros,
        "objective": F.lit(np.inf),
        "trial": zeros,
        "done": F.lit(False),
    }
    active_df = games_df.withColumns(initial_state).select(
        *OPTIMIZER_STATE_SCHEMA.names
    )
    converged_df = active_df.where("done")
    for _ in range(MAX_ITERATIONS):
        sums_df = (
            _join_game_stats(examples, active_df.select("appid", "trial"))
            .mapInArrow(
                _compute_partial_sums, record(appid=LONG, sums=ArrayType(DOUBLE))
            )
            .groupBy("appid")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        )
        updated_df = materialize(
            active_df.join(sums_df, "appid").mapInArrow(
                _step_game_optimizers, OPTIMIZER_STATE_SCHEMA
            )
        )
        converged_df = converged_df.union(updated_df.where("done"))
        active_df = updated_df.where("NOT done")
        if active_df.isEmpty():
            break
    return converged_df.union(active_df)


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield loss sums for each run of one game's rows, which are contiguous after sorting."""
    for batch in batches:
        columns = ("appid", "terms", "label", "weight", "trial")
        appids, terms, labels, weights, trials = (
            column_to_numpy(batch, name) for name in columns
        )
        starts = np.flatnonzero(np.append(True, appids[1:] != appids[:-1]))
        sums = [
            loss_sums(
                terms[start:end], labels[start:end], weights[start:end], trials[start]
            )
            for start, end in pairwise([*starts, len(appids)])
        ]
        yield pa.record_batch({"appid": appids[starts], "sums": sums})


def _step_game_optimizers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        updated_states = [
            newton_step(state, np.array(state["sums"])) for state in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(
            updated_states, to_arrow_schema(OPTIMIZER_STATE_SCHEMA)
        )
