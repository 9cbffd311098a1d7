"""Build the dashboard's model panels from saved evaluations, without training or review data."""

import logging
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.cluster import run_concurrently
from reviewtide.models.classifiers import TOP_FEATURES
from reviewtide.models.evaluation import read_evaluation
from reviewtide.plans.training import POSSIBLY_CIRCULAR, evaluation_path
from reviewtide.sources.versions import VersionLog

log = logging.getLogger(__name__)

FULL_EVALUATION = "full"


def publish_model_panels(
    spark: SparkSession,
    models_path: str,
    output_path: str,
    exclude: Collection[str] = POSSIBLY_CIRCULAR,
) -> list[str]:
    """Atomically replace the model panels at ``output_path`` and return their names.

    The panels cover the full evaluation saved under ``models_path`` and, if present, the one that
    omits the features in ``exclude``. The ``ablation`` panel requires both. If there is no
    evaluation of a trained model, a warning is logged and nothing is published.
    """
    paths = {evaluation_path(models_path), evaluation_path(models_path, exclude)}
    saved_dfs = [read_evaluation(spark, path) for path in paths]
    valid_dfs = [df for df in saved_dfs if df and df.first().feature_importances]
    if not valid_dfs:
        log.warning("no evaluation of a trained model is saved at %s", models_path)
        return []
    ablation_name = F.concat_ws("_", F.lit("minus"), "excluded_features")
    evaluations_df = reduce(DataFrame.unionByName, valid_dfs).withColumn(
        "evaluation",
        F.when(F.size("excluded_features") > 0, ablation_name).otherwise(
            FULL_EVALUATION
        ),
    )
    panels = {
        "roc_areas": _build_roc_auc_panel(evaluations_df),
        "confusion_matrix": evaluations_df.select(
            "evaluation", "model", "confusion_matrix.*"
        ),
        "roc_curve": _build_roc_curve_panel(evaluations_df),
        "top_inputs": _build_top_features_panel(evaluations_df),
    }
    if len(valid_dfs) > 1:
        panels["ablation"] = _build_ablation_panel(panels["roc_areas"])
    with VersionLog(spark, output_path).write() as version_path:
        run_concurrently(
            partial(panels[name].write.parquet, f"{version_path}/{name}")
            for name in panels
        )
    return list(panels)


def _build_roc_auc_panel(evaluations_df: DataFrame) -> DataFrame:
    auc_df = evaluations_df.select(
        "evaluation", "n_test", "base_rate", F.inline("roc_areas")
    )
    return auc_df.groupBy("evaluation", "model", "n_test", "base_rate").agg(
        *(
            F.max(F.when(F.col("split") == split, F.col("roc_auc"))).alias(
                f"{split}_auc"
            )
            for split in ("random", "temporal")
        )
    )


def _build_ablation_panel(auc_df: DataFrame) -> DataFrame:
    """Compute each model's drop in random-split ROC AUC relative to its full-feature baseline."""
    baseline_df = auc_df.filter(F.col("evaluation") == FULL_EVALUATION)
    return auc_df.join(
        baseline_df.select("model", F.col("random_auc").alias("full_auc")), "model"
    ).select(
        "evaluation",
        "model",
        "full_auc",
        "random_auc",
        (F.col("full_auc") - F.col("random_auc")).alias("auc_drop"),
    )


def _build_roc_curve_panel(evaluations_df: DataFrame) -> DataFrame:
    roc_points = F.posexplode(F.arrays_zip("roc_curve.fpr", "roc_curve.tpr"))
    return evaluations_df.select("evaluation", "model", roc_points).select(
        "evaluation", "model", (F.col("pos") + 1).alias("position"), "col.*"
    )


def _build_top_features_panel(evaluations_df: DataFrame) -> DataFrame:
    ranked_features = F.sort_array(
        F.transform(
            F.map_entries("feature_importances"),
            lambda entry: F.struct(
                (-entry["value"]).alias("rank"), entry.alias("share")
            ),
        )
    )
    top_features_df = evaluations_df.select(
        "evaluation", "model", F.posexplode(F.slice(ranked_features, 1, TOP_FEATURES))
    )
    return top_features_df.select(
        "evaluation",
        "model",
        (F.col("pos") + 1).alias("position"),
        F.col("col.share.key").alias("input"),
        F.col("col.share.value").alias("importance"),
    )
