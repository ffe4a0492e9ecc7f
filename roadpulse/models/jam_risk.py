"""Classifiers that predict the probability of an upcoming traffic jam."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.analytics.features import build_offset_span
from roadpulse.analytics.readings import build_avenue_series
from roadpulse.functions.columns import all_not_null
from roadpulse.functions.congestion import JAMMED_FROM, is_jammed
from roadpulse.models import signals
from roadpulse.models.evaluation import ScoreHistogram, split_last_week
from roadpulse.models.linear import LinearModel
from roadpulse.models.parameters import load_parameters, save_parameters
from roadpulse.models.signals import PRESENT, RECENT
from roadpulse.operators.series import RangeLookup
from roadpulse.workspace import checkpoint

HORIZON_MINUTES = 30

_log = logging.getLogger(__name__)


def train_and_evaluate(
    readings: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train a classifier for jam onset within 30 minutes; return the test predictions and their ROC AUC.

    The last week is held out as the test set. The model is saved together with its test AUC.
    """
    train_df, test_df = split_last_week(readings)
    model = RECENT.fit_classifier(
        RECENT.pool(_build_labeled_examples(train_df), "jam_follows")
    )
    probability = model.probability().alias("jam_probability")
    test_predictions = checkpoint(
        _build_labeled_examples(test_df).select(
            "reading_id", "avenue", "jam_follows", probability
        )
    )
    auc = ScoreHistogram(
        test_predictions, col("jam_probability"), "jam_follows"
    ).area_under_roc()
    _log.info("Area under the ROC curve on the last week: %s", auc)
    save_parameters(
        readings.sparkSession,
        model_path,
        {"model": asdict(model), "test_area_under_roc": auc},
    )
    return test_predictions, auc


def _build_labeled_examples(readings: DataFrame) -> DataFrame:
    """Return non-jammed readings that have a later reading within the horizon, labeled with ``jam_follows``."""
    lookahead_bounds = timedelta.resolution, timedelta(minutes=HORIZON_MINUTES)
    examples = signals.examples(
        readings,
        next_reading=RangeLookup(*lookahead_bounds, "true"),
        next_jam=RangeLookup(
            *lookahead_bounds, f"if(congestion_index >= {JAMMED_FROM}, true, NULL)"
        ),
    )
    return examples.filter(~is_jammed() & all_not_null("next_reading")).withColumn(
        "jam_follows", all_not_null("next_jam")
    )


@dataclass(frozen=True)
class JamRiskModel:
    """Predicts from a single reading whether its avenue will be jammed 30 minutes later."""

    model: LinearModel
    threshold: float

    @classmethod
    def fit(cls, readings: DataFrame) -> JamRiskModel:
        """Fit the classifier and select the alert threshold that maximizes the F1 score."""
        label_lookup = build_offset_span(
            HORIZON_MINUTES, "current_speed <= free_flow_speed / 2"
        )
        labeled = (
            build_avenue_series(readings.filter("free_flow_speed > 0"))
            .with_earliest_after(jammed=label_lookup)
            .rows
        )
        bin_groups = PRESENT.pool(signals.with_present_inputs(labeled), "jammed")
        model = PRESENT.fit_classifier(bin_groups)
        return cls(
            model,
            ScoreHistogram(
                bin_groups, model.probability(), "label", "weight"
            ).best_f1_threshold(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> JamRiskModel:
        params = load_parameters(spark, path)
        return cls(LinearModel(**params["model"]), params["threshold"])

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(spark, path, asdict(self))

    def apply(self, readings: DataFrame) -> DataFrame:
        """Add ``jam_probability`` and ``alert``."""
        probability = self.model.probability().alias("jam_probability")
        scored = signals.with_present_inputs(readings).select(
            *readings.columns, probability
        )
        return scored.withColumn("alert", col("jam_probability") >= self.threshold)
