"""Classifiers trained on the 33 extended features, and the main job that combines them into a score.

All use the same stratified 70/15/15 split of the labelled profiles, and none is fitted on the test split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.ml.attribution import group_effects
from tiercraft.ml.base import Model
from tiercraft.ml.binning import fit_bin_edges
from tiercraft.ml.boosting import GradientBoosting
from tiercraft.ml.calibration import CalibratedSvm
from tiercraft.ml.classifier import TierClassifier
from tiercraft.ml.dataset import Dataset
from tiercraft.ml.ensemble import VotingEnsemble
from tiercraft.ml.forest import RandomForest
from tiercraft.ml.importance import importance_report
from tiercraft.ml.logistic import Logistic
from tiercraft.ml.network import PLAIN_NETWORK
from tiercraft.ml.svm import KernelSvm
from tiercraft.ml.tuning import predict_with_each
from tiercraft.operators import evaluation
from tiercraft.operators.distributions import histograms
from tiercraft.operators.encoding import LanguageCodes
from tiercraft.operators.features import (
    BASE_FEATURES,
    FEATURE_GROUPS,
    build_extended_matrix,
)
from tiercraft.operators.sampling import SPLIT_70_15_15
from tiercraft.operators.scoring import (
    DIMENSION_WEIGHTS,
    blended_scores,
    dimension_points,
    score_by_confidence,
    score_summary,
)
from tiercraft.schema import DEVELOPER_ID, LABEL, PROBABILITIES, ROW_ID
from tiercraft.session import run_concurrently
from tiercraft.sources import uploads
from tiercraft.sources.outputs import OutputFolder
from tiercraft.sources.tables import read_profile_csv, read_profiles, read_uploads
from tiercraft.storage import materialize

ENSEMBLE_BOOSTING = GradientBoosting(n_stages=300, min_leaf=1, patience=None)


def _prepare_dataset(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, LanguageCodes]:
    profiles = read_profiles(spark, data_dir)
    codes = LanguageCodes.fit(profiles)
    return (
        Dataset.prepare(build_extended_matrix(profiles, codes), SPLIT_70_15_15),
        codes,
    )


def _predict_tiers(data: Dataset, model: Model) -> DataFrame:
    return model.transform(
        data.rows.select(ROW_ID, "actual", "split_name", "features")
    ).drop("features")


def _fit_and_predict(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    data, _ = _prepare_dataset(spark, data_dir)
    return _predict_tiers(data, estimator.fit(data.split("train")))


def logistic_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with multinomial logistic regression, the baseline model."""
    return _fit_and_predict(spark, data_dir, Logistic())


def rbf_svm_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with an RBF-kernel SVM, which can learn nonlinear decision boundaries."""
    return _fit_and_predict(spark, data_dir, KernelSvm())


def calibrated_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with the kernel SVM, calibrating its margins into probabilities."""
    return _fit_and_predict(spark, data_dir, CalibratedSvm())


def random_forest_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with a random forest of 300 full-depth trees."""
    return _fit_and_predict(spark, data_dir, RandomForest())


def mlp_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with the plain two-layer MLP used in the ensemble."""
    return _fit_and_predict(spark, data_dir, PLAIN_NETWORK)


def gradient_boosting_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with gradient-boosted trees, using early stopping on the validation split."""
    data, _ = _prepare_dataset(spark, data_dir)
    return _predict_tiers(
        data, GradientBoosting().fit(data.split("train"), data.split("validation"))
    )


def fit_profile_classifier(
    spark: SparkSession, data_dir: str, estimator
) -> TierClassifier:
    """Fit an estimator on the labelled profiles' train split and bundle it with the scaler and language codes."""
    data, codes = _prepare_dataset(spark, data_dir)
    return TierClassifier(estimator.fit(data.split("train")), data.scaler, codes)


def load_or_train_classifier(
    spark: SparkSession, data_dir: str, out: OutputFolder, model_dir: str | None
) -> TierClassifier:
    """Load the classifier in ``model_dir``; if None, first train and save the logistic baseline as ``classifier``."""
    if model_dir is None:
        model_dir = out.path("classifier")
        fit_profile_classifier(spark, data_dir, Logistic()).save(spark, model_dir)
    return TierClassifier.load(spark, model_dir)


def batch_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict tiers for uploaded profiles using only a classifier's saved artifacts.

    ``model_dir`` points to a classifier trained on the extended features, e.g. by ``train_and_score``. If omitted,
    the logistic baseline is first trained and saved as ``classifier``.
    """
    classifier = load_or_train_classifier(
        spark, data_dir, OutputFolder.open(spark, out_dir, "batch_predict"), model_dir
    )
    profiles = read_uploads(spark, data_dir)
    scored = classifier.predict(
        build_extended_matrix(profiles, classifier.codes, uploads.RECORD_KEY)
    )
    return scored.selectExpr(
        *uploads.RECORD_KEY, f"{LABEL} AS actual", *PROBABILITIES, "predicted"
    )


def score_new_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    profile_csv: str | None = None,
) -> DataFrame:
    """Compute the 0-100 score, tier and confidence of uploaded profiles using only an ensemble's saved artifacts.

    ``model_dir`` points to the ``classifier`` saved by ``train_and_score``. If omitted, that ensemble is first trained
    and saved as ``classifier``. ``profile_csv`` is a CSV to score instead of the uploads; its ``file_id`` is 0.
    Percentile ranks are computed over the whole batch. Writes ``scores`` and the chart data ``score_by_confidence``.
    """
    out = OutputFolder.open(spark, out_dir, "score_new_profiles")
    batch, _ = _predict_new_batch(data_dir, out, model_dir, profile_csv)
    scores = out.export(
        "scores",
        blended_scores(
            batch, [*uploads.RECORD_KEY, DEVELOPER_ID, "actual", "raw_score"]
        ),
    )
    out.csv("score_by_confidence", score_by_confidence(scores))
    return scores


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    profile_csv: str | None = None,
) -> DataFrame:
    """Explain each profile's score and tier by dimension. Takes the same arguments as ``score_new_profiles``.

    A dimension's ``points`` are its contribution to the score. Its ``effect`` is its Shapley value: how far its
    features move the ensemble's probability for the predicted tier from ``base_probability`` (that of the mean
    training profile) to ``tier_probability``. Writes ``explanations``.
    """
    out = OutputFolder.open(spark, out_dir, "explain_scores")
    keys = list(uploads.RECORD_KEY)
    batch, classifier = _predict_new_batch(data_dir, out, model_dir, profile_csv)
    points = blended_scores(batch, [*keys, *DIMENSION_WEIGHTS]).select(
        *keys, "score", "tier", *dimension_points()
    )
    groups = {f"{name}_effect": features for name, features in FEATURE_GROUPS.items()}
    return out.export(
        "explanations",
        points.join(group_effects(classifier, batch, groups, keys, "predicted"), keys),
    )


def _predict_new_batch(
    data_dir: str, out: OutputFolder, model_dir: str | None, profile_csv: str | None
) -> tuple[DataFrame, TierClassifier]:
    """Return the materialized features and predictions for the new profiles, and the loaded classifier."""
    spark = out.spark
    if profile_csv:
        profiles = read_profile_csv(spark, profile_csv).selectExpr(
            "0L AS file_id", f"{ROW_ID} AS record_no", "*"
        )
    else:
        profiles = read_uploads(spark, data_dir)
    if model_dir is None:
        model_dir, (data, codes) = out.path("classifier"), _prepare_dataset(
            spark, data_dir
        )
        TierClassifier(
            _fit_all(data, only_ensemble=True)["ensemble"], data.scaler, codes
        ).save(spark, model_dir)

    classifier = TierClassifier.load(spark, model_dir)
    keys = [*uploads.RECORD_KEY, DEVELOPER_ID]
    batch = classifier.predict(
        build_extended_matrix(profiles, classifier.codes, keys)
    ).withColumnRenamed(LABEL, "actual")
    return (
        materialize(batch.withColumn(ROW_ID, F.monotonically_increasing_id())),
        classifier,
    )


def train_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train six classifiers and compute the ensemble's tier, confidence and 0-100 score for each test profile.

    Returns every labelled profile with its split; only test rows are scored. Writes ``scores``, ``score_summary``,
    ``score_histogram``, ``confidence_histogram``, ``test_predictions``, ``metrics``, ``confusion_matrices``,
    ``tier_report``, ``gain_over_svm``, ``top_features`` and the ensemble as ``classifier``.
    """
    out = OutputFolder.open(spark, out_dir, "train_and_score")
    data, codes = _prepare_dataset(spark, data_dir)
    models, test = _fit_all(data), data.split("test")
    ensemble = models.pop("ensemble")
    scored_test = materialize(ensemble.transform(test).drop("features"))
    ensemble_df = evaluation.union_predictions({"ensemble": scored_test})
    outputs = run_concurrently(
        spark,
        {
            "scores": lambda: out.export("scores", blended_scores(scored_test)),
            "predictions": lambda: out.export(
                "test_predictions", predict_with_each(models, test).union(ensemble_df)
            ),
            "classifier": lambda: TierClassifier(ensemble, data.scaler, codes).save(
                spark, out.path("classifier")
            ),
        },
    )
    scores = outputs["scores"]
    predictions = outputs["predictions"]
    importances = importance_report(
        spark, data.features, models["gbm"].feature_importances()
    )
    importances = importances.withColumn(
        "is_extended", ~F.col("feature_name").isin(*BASE_FEATURES)
    )
    out.reports(
        {
            "score_summary": lambda: score_summary(scores),
            "score_histogram": lambda: histograms(scores, {"score": 25}, ["tier"]),
            "confidence_histogram": lambda: histograms(scores, {"confidence": 30}),
            "metrics": lambda: evaluation.macro_metrics(predictions),
            "confusion_matrices": lambda: evaluation.confusion_matrix(predictions),
            "tier_report": lambda: evaluation.classification_report(predictions),
            "gain_over_svm": lambda: evaluation.per_class_comparison(
                predictions, "svm"
            ),
            "top_features": lambda: importances.where("importance_rank <= 20"),
        }
    )
    return data.rows.select(ROW_ID, "actual", "split_name").join(scores, ROW_ID, "left")


def _fit_all(data: Dataset, only_ensemble: bool = False) -> dict[str, Model]:
    """Fit the five standalone models and the ensemble concurrently.

    All share the scaled features, the tree models share bin edges, and the two boosters share passes over the data.
    """
    examples = materialize(
        data.rows.where("split_name != 'test'").select(
            ROW_ID, "actual", "split_name", "features"
        )
    )
    train, validation = (
        examples.where(F.col("split_name") == name) for name in ("train", "validation")
    )
    bin_edges = fit_bin_edges(train)
    boosters = {"voting_gbm": ENSEMBLE_BOOSTING} | (
        {} if only_ensemble else {"gbm": GradientBoosting()}
    )
    standalone_tasks = {
        "logistic": lambda: Logistic().fit(train),
        "svm": lambda: KernelSvm().fit(train),
        "forest": lambda: RandomForest().fit(train, bin_edges),
    }
    ensemble_tasks = {
        "mlp": lambda: PLAIN_NETWORK.fit(train),
        "boosters": lambda: GradientBoosting.fit_together(
            list(boosters.values()), train, validation, bin_edges
        ),
        "voting_svm": lambda: CalibratedSvm().fit(train),
    }
    models = run_concurrently(
        train.sparkSession,
        ensemble_tasks if only_ensemble else standalone_tasks | ensemble_tasks,
    )
    models |= zip(boosters, models.pop("boosters"))
    models["ensemble"] = VotingEnsemble(
        models.pop("voting_gbm"), models["mlp"], models.pop("voting_svm")
    )
    return models
