"""Predict the probability that a discipline is approved from its completeness features."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from planloom.functions.expressions import aliased_columns
from planloom.functions.labels import is_approved
from planloom.functions.text import parse_integer
from planloom.operators.picks import last_per_key
from planloom.operators.reuse import materialise, materialise_with_metrics
from planloom.schemas import EVALUATION_TOOLS, SU_WP, WP_DETAIL, WP_MARKUP, TableSpec
from planloom.sources.inputs import read_inputs, create_report_df
from planloom.sources.relations import get_discipline_topics
from planloom.sources.staged import parse_units, unit_contents
from planloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Disciplines whose id is divisible by this are held out as the test set.
TEST_SPLIT_MODULUS = 5

# Number of thresholds used to approximate the ROC curve, regardless of the row count.
ROC_STEPS = 10_000

# Each count column yields two features: a non-zero indicator and its log1p transform.
FEATURE_COLUMNS = (
    "description_length",
    "n_units",
    "n_editors",
    "n_prerequisites",
    "n_outcomes",
    "n_tools",
    "n_check_points",
)

MODEL_QUALITY = TableSpec(
    "reports",
    "approval_model",
    {
        "predictor": "STRING",
        "n_test": "BIGINT",
        "area_under_roc": "DOUBLE",
        "brier": "DOUBLE",
    },
)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Test-set metrics for one predictor. A lower Brier score is better."""

    predictor: str
    n_test: int
    area_under_roc: float | None
    brier: float | None


def build_examples(
    wp_detail: DataFrame,
    su_wp: DataFrame,
    wp_markup: DataFrame,
    evaluation_tools: DataFrame,
) -> DataFrame:
    """Build one example per discipline with ``label``, ``is_test`` and :data:`FEATURE_COLUMNS`.

    No feature is derived from the status, which avoids label leakage.
    """
    observations = wp_detail.selectExpr(
        "id AS wp_id", "update_ts", "status", "description"
    )
    examples = last_per_key(observations, ["wp_id"], ["update_ts"]).selectExpr(
        "wp_id",
        f"INT({is_approved('status')}) AS label",
        f"wp_id % {TEST_SPLIT_MODULUS} = 0 AS is_test",
        "length(description) AS description_length",
    )
    staffing_features = (
        parse_units(unit_contents(su_wp))
        .select("fak_id", "discipline.*")
        .groupBy(*aliased_columns(wp_id=parse_integer("id")))
        .agg(
            *aliased_columns(
                n_units="count(DISTINCT fak_id)", n_editors="max(array_size(editors))"
            )
        )
    )
    markup_features = get_discipline_topics(wp_markup).selectExpr(
        "wp_id", "size(needs) AS n_prerequisites", "size(teaches) AS n_outcomes"
    )
    assessment_features = evaluation_tools.groupBy("wp_id").agg(
        *aliased_columns(n_tools="count(*)", n_check_points="count_if(check_point)")
    )
    for features_df in (staffing_features, markup_features, assessment_features):
        examples = examples.join(features_df, "wp_id", "left")
    return examples.fillna(0, list(FEATURE_COLUMNS))


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the training set and save it to ``model_path``, a new directory.

    Identical examples are collapsed into one weighted row, so each optimiser pass scans few rows.
    """
    weighted_df = (
        examples.filter("NOT is_test").groupBy("label", *FEATURE_COLUMNS).count()
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.01, tol=1e-4, family="binomial"
    )
    estimator.fit(_with_features(materialise(weighted_df))).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the approval ``probability`` predicted by the model saved at ``model_path``."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _with_features(examples)
    )
    return scored_df.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate(scored_df: DataFrame, base_rate: float) -> list[EvaluationMetrics]:
    """Return test-set metrics for the model and for a baseline that always predicts ``base_rate``."""
    bin_aggregations = aliased_columns(
        positives="sum(label)",
        negatives="sum(1 - label)",
        error="sum(pow(probability - label, 2))",
        base_error=f"sum(pow({base_rate}D - label, 2))",
    )
    n_test, auc, brier, baseline_brier = (
        scored_df.filter("is_test")
        .groupBy(*aliased_columns(step=f"floor(probability * {ROC_STEPS})"))
        .agg(*bin_aggregations)
        .selectExpr(
            "*", "sum(negatives) OVER (ORDER BY step) - negatives / 2 AS beaten"
        )
        .selectExpr(
            "coalesce(sum(positives + negatives), 0)",
            "try_divide(sum(positives * beaten), DOUBLE(sum(positives)) * sum(negatives))",
            "sum(error) / sum(positives + negatives)",
            "sum(base_error) / sum(positives + negatives)",
        )
        .first()
    )
    return [
        EvaluationMetrics("model", n_test, auc, brier),
        EvaluationMetrics("constant", n_test, 0.5, baseline_brier),
    ]


def fit_and_score(warehouse: Warehouse, examples: DataFrame, version: str) -> DataFrame:
    """Train a new model version, score all examples and store the evaluation metrics.

    If the training set is missing either class, training is skipped and every example is scored
    with the base rate (0.5 if the training set is empty).
    """
    examples, stats = materialise_with_metrics(
        examples, base_rate="avg(IF(is_test, NULL, label))"
    )
    base_rate = 0.5 if stats["base_rate"] is None else stats["base_rate"]
    if stats["base_rate"] in (None, 0, 1):
        scored_df = examples.withColumn("probability", lit(base_rate))
    else:
        model_path = f"{warehouse.root}/models/approval/{version}"
        train(examples, model_path)
        scored_df = score(examples, model_path)

    metrics = evaluate(scored_df, base_rate)
    log.info("approval model %s: %s", version, metrics)
    report_df = create_report_df(
        warehouse.spark, MODEL_QUALITY.columns, map(astuple, metrics)
    )
    warehouse.table(MODEL_QUALITY).replace(report_df)
    return scored_df.select("wp_id", "label", "is_test", "probability")


def _with_features(df: DataFrame) -> DataFrame:
    feature_exprs = ", ".join(
        f"sign({name}), log1p({name})" for name in FEATURE_COLUMNS
    )
    return df.withColumn("features", array_to_vector(expr(f"array({feature_exprs})")))


def approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on annotation, editor, markup and evaluation tool features; score every discipline."""
    inputs = read_inputs(spark, data_dir, WP_DETAIL, SU_WP, WP_MARKUP, EVALUATION_TOOLS)
    return fit_and_score(Warehouse.scratch(spark), build_examples(*inputs), "v1")
