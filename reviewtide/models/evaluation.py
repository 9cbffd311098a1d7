"""Build, export and read the evaluation document: a model's holdout metrics as nested JSON."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType

from reviewtide.cluster import run_concurrently, create_local_df
from reviewtide.operators import metrics
from reviewtide.schemas import DOUBLE, LONG, STRING, record
from reviewtide.sources.versions import VersionLog

EVALUATION_SCHEMA = record(
    model=STRING,
    n_test=LONG,
    base_rate=DOUBLE,
    excluded_features=ArrayType(STRING),
    roc_auc=DOUBLE,
    accuracy=DOUBLE,
    confusion_matrix=record(tn=LONG, fp=LONG, fn=LONG, tp=LONG),
    classification_report=ArrayType(
        record(line=STRING, precision=DOUBLE, recall=DOUBLE, f1=DOUBLE, support=LONG)
    ),
    roc_curve=record(fpr=ArrayType(DOUBLE), tpr=ArrayType(DOUBLE)),
    feature_importances=MapType(STRING, DOUBLE),
    roc_areas=ArrayType(record(model=STRING, split=STRING, roc_auc=DOUBLE)),
)


def build_evaluation_document(
    model_name: str,
    predictions_df: DataFrame,
    base_rate: float | None,
    excluded_features: Collection[str] = (),
    importances: Mapping[str, float] | None = None,
    roc_aucs: Mapping[tuple[str, str], float | None] | None = None,
) -> DataFrame:
    """Summarize a model's materialized test predictions in one row of a few kilobytes.

    ``roc_aucs`` holds the ROC AUC of every compared model, keyed by model and split.
    """
    counts, auc_row, report, curve = run_concurrently(
        [
            lambda: metrics.confusion_counts(predictions_df).first(),
            lambda: metrics.roc_auc(predictions_df).first(),
            lambda: metrics.classification_report(predictions_df).collect(),
            lambda: metrics.roc_curve(predictions_df).collect(),
        ]
    )
    curve.sort(key=lambda point: point.point_no)
    n_test = sum(counts)
    document = {
        "model": model_name,
        "n_test": n_test,
        "base_rate": base_rate,
        "excluded_features": sorted(set(excluded_features)),
        "roc_auc": auc_row.roc_auc,
        "accuracy": (counts.tn + counts.tp) / n_test if n_test else None,
        "confusion_matrix": counts.asDict(),
        "classification_report": [line.asDict() for line in report],
        "roc_curve": {
            axis: [point[axis] for point in curve] for axis in ("fpr", "tpr")
        },
        "feature_importances": list((importances or {}).items()),
        "roc_areas": [(*key, value) for key, value in (roc_aucs or {}).items()],
    }
    row = tuple(document[name] for name in EVALUATION_SCHEMA.names)
    return create_local_df(predictions_df.sparkSession, [row], EVALUATION_SCHEMA)


def export_evaluation(document_df: DataFrame, path: str) -> None:
    """Write the document as a single JSON file and commit it as the latest version at ``path``."""
    with VersionLog(document_df.sparkSession, path).write() as version_dir:
        document_df.coalesce(1).write.json(version_dir, ignoreNullFields=False)


def read_evaluation(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest document exported to ``path``, or return None if there is none."""
    version_dir = VersionLog(spark, path).latest()
    return (
        spark.read.json(version_dir, EVALUATION_SCHEMA, mode="FAILFAST")
        if version_dir
        else None
    )
