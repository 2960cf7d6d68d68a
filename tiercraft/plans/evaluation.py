"""Evaluation of the models in the prediction log, and experiment history tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.operators import evaluation, failures, history
from tiercraft.operators.features import EXTENDED_FEATURES, build_extended_matrix
from tiercraft.operators.reshape import nullify_non_finite
from tiercraft.schema import COHORT, DEVELOPER_ID, LABEL, ROW_ID
from tiercraft.sources.csv_files import read_csv, write_csv
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import read_profiles, read_table
from tiercraft.storage import glob_paths

LOGGED_MODELS = ("gbm", "mlp", "svm", "logistic", "forest")
LINEAR_BASELINE = "logistic"
KERNEL_BASELINE = "svm"


def _load_predictions(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> DataFrame:
    outputs = read_table(spark, data_dir, "model_outputs")
    return evaluation.labelled_predictions(
        outputs, read_profiles(spark, data_dir), *passthrough_cols
    )


def _load_predictions_with_features(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    outputs = read_table(spark, data_dir, "model_outputs").where(
        F.col("model_name") == model
    )
    matrix = build_extended_matrix(
        read_profiles(spark, data_dir), keys=(ROW_ID, DEVELOPER_ID)
    )
    return evaluation.labelled_predictions(
        outputs, matrix, DEVELOPER_ID, *EXTENDED_FEATURES
    )


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each model's predicted tier to the profile's label, keeping profiles that no model scored."""
    profiles = read_profiles(spark, data_dir).select(ROW_ID, DEVELOPER_ID, LABEL)
    predictions = evaluation.logged_predictions(
        read_table(spark, data_dir, "model_outputs")
    )
    return evaluation.attach_predictions(profiles, predictions, LOGGED_MODELS)


def evaluate_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the logged models by macro F1 and compute their lift over the linear baseline. Writes ``metrics``."""
    results = evaluation.rank_models(
        evaluation.macro_metrics(_load_predictions(spark, data_dir))
    )
    out = OutputFolder.open(spark, out_dir, "evaluate_models")
    return out.csv("metrics", evaluation.with_f1_lift(results, LINEAR_BASELINE))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and tier, with their averages."""
    return evaluation.classification_report(_load_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted tier for every model."""
    return evaluation.confusion_matrix(_load_predictions(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tiers each model confuses and which it misclassifies most often."""
    return evaluation.error_breakdown(_load_predictions(spark, data_dir))


def per_class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the kernel baseline per tier, on the profiles that both have scored."""
    return evaluation.per_class_comparison(
        _load_predictions(spark, data_dir), KERNEL_BASELINE
    )


def cohort_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each model underpredicts or overpredicts the tier, by cohort."""
    return evaluation.cohort_error_rates(_load_predictions(spark, data_dir, COHORT))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with a majority-class baseline fitted on the profiles absent from the prediction log."""
    test_ids = read_table(spark, data_dir, "model_outputs").select(ROW_ID).distinct()
    train = read_profiles(spark, data_dir).join(test_ids, ROW_ID, "left_anti")
    return evaluation.majority_baseline(
        _load_predictions(spark, data_dir), evaluation.majority_tier(train)
    )


def failure_rows(
    spark: SparkSession, data_dir: str, model: str = KERNEL_BASELINE
) -> DataFrame:
    """List every profile that a model misclassifies, with its unscaled features, for review."""
    scored = _load_predictions_with_features(spark, data_dir, model)
    return failures.failure_rows(scored, EXTENDED_FEATURES, (ROW_ID, DEVELOPER_ID))


def failure_explanation(
    spark: SparkSession, data_dir: str, model: str = KERNEL_BASELINE
) -> DataFrame:
    """Explain a model's first five errors by comparing eight key features against all the rows it scored."""
    return failures.explain_failures(
        _load_predictions_with_features(spark, data_dir, model)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored experiment results by macro F1 and identify the best model."""
    return history.leaderboard(read_table(spark, data_dir, "model_history"))


def phase_trajectory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the best macro F1 across experiment phases. Writes ``phases``."""
    trajectory = history.phase_trajectory(read_table(spark, data_dir, "model_history"))
    return OutputFolder.open(spark, out_dir, "phase_trajectory").csv(
        "phases", trajectory
    )


def append_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the logged models' metrics to the CSV table ``results``, which is seeded from ``model_history``.

    New rows go to new files, so a failed append cannot corrupt existing rows. Not idempotent: every run appends.
    """
    path = OutputFolder.open(spark, out_dir, "append_results").path("results")
    model_history = nullify_non_finite(
        read_table(spark, data_dir, "model_history")
    ).withColumn("is_new", F.lit(False))
    if not glob_paths(spark, f"{path}/*.csv"):
        write_csv(model_history.coalesce(1), path, mode="append")
    results = evaluation.macro_metrics(_load_predictions(spark, data_dir)).withColumn(
        "is_new", F.lit(True)
    )
    write_csv(history.as_entries(results, model_history), path, mode="append")
    return read_csv(spark, path, model_history.schema)
