"""Evaluation metrics for binary classifiers.

The ``cases`` input has a boolean ``label`` and a numeric ``score`` or boolean ``prediction``.
Rows with a null in those columns are excluded. ``by`` lists the columns to group metrics by.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, create_local_df
from reviewtide.functions.numbers import null_to_zero, divide_or_zero
from reviewtide.operators.ordering import (
    NUM_SALT_BUCKETS,
    ROW_INDEX_COL,
    SLICE_COL,
    add_global_position,
    assign_range_slices,
    sum_preceding,
)

CURVE_POINTS = 200
# The approximate AUC has an error of at most 1 / SKETCH_POINTS + 2 / SKETCH_ACCURACY = 0.0007.
SKETCH_POINTS = 2_000
SKETCH_ACCURACY = 10_000

POSITIVES, NEGATIVES = "positives", "negatives"


def _class_counts_by_score(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        cases.dropna(subset=["label", "score"])
        .groupBy(*by, "score")
        .agg(
            F.count_if("label").alias(POSITIVES),
            F.count_if(~F.col("label")).alias(NEGATIVES),
        )
    )


def _with_tied_wins(counts: DataFrame) -> DataFrame:
    return counts.withColumn("wins", F.col(POSITIVES) / 2 * F.col(NEGATIVES))


def _merge_score_ranges(
    ranges: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge disjoint score ranges, adding the concordant pairs across ranges to ``wins``."""
    negatives_below = sum_preceding(NEGATIVES, by, [order_col]).cast("double")
    return (
        ranges.withColumn("wins", F.col("wins") + F.col(POSITIVES) * negatives_below)
        .groupBy(*by)
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in (POSITIVES, NEGATIVES, "wins")
            )
        )
    )


def _roc_auc_column() -> Column:
    pair_count = F.col(POSITIVES).cast("double") * F.col(NEGATIVES)
    return F.try_divide(F.least("wins", pair_count), pair_count).alias("roc_auc")


def roc_auc(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if a class is absent.

    Pairs are counted without a cross join: within slices of distinct scores, then across slices.
    """
    score_counts = assign_range_slices(
        _with_tied_wins(_class_counts_by_score(cases, by)), [*by, "score"]
    )
    slice_counts = _merge_score_ranges(score_counts, [*by, SLICE_COL], "score")
    return _merge_score_ranges(slice_counts, by, SLICE_COL).select(
        *by, POSITIVES, NEGATIVES, _roc_auc_column()
    )


def approx_roc_auc(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate the ROC AUC to within 0.001, in one pass that shuffles only quantile sketches.

    Within each salt bucket of input partitions, each class is summarized by evenly spaced score
    quantiles. This bounds the error in its CDF, regardless of skew or ties in the scores.
    """
    probabilities = F.lit((np.arange(SKETCH_POINTS) + 0.5) / SKETCH_POINTS)
    sketches = (
        cases.dropna(subset=["label", "score"])
        .select(*by, "label", "score")
        .withColumn("lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
        .groupBy(*by, "label", "lane")
        .agg(
            F.count("*").alias("cases"),
            F.percentile_approx("score", probabilities, SKETCH_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    counts = (
        sketches.select(*by, "label", "cases", F.explode("quantiles").alias("score"))
        .groupBy(*by, "score")
        .agg(
            F.sum(F.when(F.col("label"), F.col("cases")).otherwise(0)).alias(POSITIVES),
            F.sum(F.when(~F.col("label"), F.col("cases")).otherwise(0)).alias(
                NEGATIVES
            ),
        )
    )
    exact_counts = (
        (F.col(name) / SKETCH_POINTS).cast("long").alias(name)
        for name in (POSITIVES, NEGATIVES)
    )
    return _merge_score_ranges(_with_tied_wins(counts), by, "score").select(
        *by, *exact_counts, _roc_auc_column()
    )


def compare_splits(auc_by_split: DataFrame) -> DataFrame:
    """Pivot ``roc_auc`` into one column each for the 'random' and 'temporal' ``split``.

    Rows are grouped by all other columns. A small ``gap`` means little degradation over time.
    """
    keys = [name for name in auc_by_split.columns if name not in ("split", "roc_auc")]
    auc_columns = (
        F.max(F.when(F.col("split") == split, F.col("roc_auc"))).alias(f"{split}_auc")
        for split in ("random", "temporal")
    )
    gap = F.col("random_auc") - F.col("temporal_auc")
    return auc_by_split.groupBy(*keys).agg(*auc_columns).withColumn("gap", gap)


def roc_curve(cases: DataFrame, num_points: int = CURVE_POINTS) -> DataFrame:
    """Compute the ROC curve from (0, 0), downsampled to about ``num_points`` for plotting.

    Points between identical steps are dropped. Downsampling may also drop the end point, so the
    AUC must not be computed from this curve.
    """
    counts = materialize(
        assign_range_slices(_class_counts_by_score(cases, []), [F.desc("score")])
    )
    slice_offsets, total_positives, total_negatives = _compute_slice_offsets(counts)
    step = F.struct(POSITIVES, NEGATIVES)
    slice_window = Window.partitionBy(SLICE_COL).orderBy(F.desc("score"))
    is_first = F.col("tp") + F.col("fp") == F.col(POSITIVES) + F.col(NEGATIVES)
    vertices = (
        counts.join(F.broadcast(slice_offsets), SLICE_COL)
        .withColumns(
            {
                "tp": F.col("tp") + F.sum(POSITIVES).over(slice_window),
                "fp": F.col("fp") + F.sum(NEGATIVES).over(slice_window),
                "next_step": F.coalesce(F.lead(step).over(slice_window), "next_step"),
            }
        )
        .filter(is_first | ~step.eqNullSafe(F.col("next_step")))
        .select(
            SLICE_COL,
            F.row_number().over(slice_window).alias(ROW_INDEX_COL),
            "score",
            "fp",
            "tp",
        )
    )
    numbered, vertex_count = add_global_position(materialize(vertices))
    origin = create_local_df(
        cases.sparkSession, [(0, 0, 0)], "position LONG, fp LONG, tp LONG"
    )
    return (
        numbered.filter(
            F.col("position") % max(1, (vertex_count + 1) // num_points) == 0
        )
        .unionByName(origin, allowMissingColumns=True)
        .select(
            F.col("position").alias("point_no"),
            F.col("score").cast("double").alias("threshold"),
            F.try_divide("fp", F.lit(total_negatives)).alias("fpr"),
            F.try_divide("tp", F.lit(total_positives)).alias("tpr"),
        )
    )


def _compute_slice_offsets(counts: DataFrame) -> tuple[DataFrame, int, int]:
    """Return per-slice TP/FP offsets with the next slice's first step, and both class totals."""
    first_step = F.max_by(F.struct(POSITIVES, NEGATIVES), "score").alias("first_step")
    # Safe to collect: one row per partition, regardless of input size.
    slice_totals = (
        counts.groupBy(SLICE_COL)
        .agg(F.sum(POSITIVES), F.sum(NEGATIVES), first_step)
        .collect()
    )
    offsets, tp, fp = [], 0, 0
    for (slice_id, positives, negatives, _), next_slice in pairwise(
        [*sorted(slice_totals), None]
    ):
        offsets.append(
            (slice_id, tp, fp, next_slice and next_slice.first_step.asDict())
        )
        tp, fp = tp + positives, fp + negatives
    schema = f"{SLICE_COL} INT, tp LONG, fp LONG, next_step STRUCT<positives LONG, negatives LONG>"
    return create_local_df(counts.sparkSession, offsets, schema), tp, fp


def confusion_counts(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` counts in one row per group."""
    actual = F.col("label")
    predicted = F.col("prediction")
    return cases.groupBy(*by).agg(
        F.count_if(~actual & ~predicted).alias("tn"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(actual & predicted).alias("tp"),
    )


def confusion_matrix(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per combination of actual and predicted class, including zero counts."""
    cells = {
        "tn": (False, False),
        "fp": (False, True),
        "fn": (True, False),
        "tp": (True, True),
    }
    cell_structs = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("review_count"),
        )
        for cell, (actual, predicted) in cells.items()
    )
    return confusion_counts(cases, by).select(*by, F.inline(F.array(*cell_structs)))


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = F.col(tp_col)
    predicted = tp + F.col(fp_col)
    support = tp + F.col(fn_col)
    return {
        "precision": divide_or_zero(tp, predicted),
        "recall": divide_or_zero(tp, support),
        "f1": divide_or_zero(2 * tp, predicted + support),
    }


def classification_report(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, macro and weighted averages, and accuracy."""
    negative_metrics = _class_metrics("tn", "fn", "fp")
    positive_metrics = _class_metrics("tp", "fp", "fn")
    negatives = F.col("tn") + F.col("fp")
    positives = F.col("tp") + F.col("fn")
    total = negatives + positives

    def build_report_row(
        name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        values = (value.alias(metric) for metric, value in metrics.items())
        return F.struct(F.lit(name).alias("line"), *values, support.alias("support"))

    macro_avg = {
        name: (negative_metrics[name] + positive_metrics[name]) / 2
        for name in negative_metrics
    }
    weighted_avg = {
        name: divide_or_zero(
            negative_metrics[name] * negatives + positive_metrics[name] * positives,
            total,
        )
        for name in negative_metrics
    }
    report_rows = F.array(
        build_report_row("not_recommended", negative_metrics, negatives),
        build_report_row("recommended", positive_metrics, positives),
        build_report_row("macro_avg", macro_avg, total),
        build_report_row("weighted_avg", weighted_avg, total),
    )
    accuracy = divide_or_zero(F.col("tn") + F.col("tp"), total).alias("accuracy")
    return confusion_counts(cases, by).select(*by, F.inline(report_rows), accuracy)


def evaluate_by_game(cases: DataFrame) -> DataFrame:
    """Compute each game's accuracy, negative-class F1, ROC AUC and majority-class baseline."""
    cases = materialize(cases.select("appid", "label", "score", "prediction").dropna())
    total = F.col(POSITIVES) + F.col(NEGATIVES)
    return (
        roc_auc(cases, ["appid"])
        .join(confusion_counts(cases, ["appid"]), "appid")
        .select(
            "appid",
            total.alias("case_count"),
            (F.col(POSITIVES) / total).alias("base_rate"),
            (F.greatest(POSITIVES, NEGATIVES) / total).alias("majority_accuracy"),
            ((F.col("tn") + F.col("tp")) / total).alias("accuracy"),
            _class_metrics("tn", "fn", "fp")["f1"].alias("not_recommended_f1"),
            "roc_auc",
        )
    )
