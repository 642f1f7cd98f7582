"""Predict the probability that an attendance with no care type was an emergency.

The model is a logistic regression with one coefficient (effect) per value of a few categorical
features. Facility cardinality is too high for a coefficient vector, so each feature's coefficients
are stored in a DataFrame. They are fitted by block coordinate descent, where a Newton step for one
feature is a single aggregation.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import month_number, sum_or_zero
from caretally.functions.text import caseless
from caretally.model import (
    CARE_TYPE,
    ELECTIVE_CARE,
    FACILITY,
    FACT,
    PROCEDURE,
    STANDARD_CARE_CODES,
    UNSPECIFIED_CARE,
)
from caretally.operators.joins import lookup_all
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star

log = logging.getLogger(__name__)

# Fit coarse features first, so that an unseen facility or procedure falls back on its category.
FEATURES = ("facility_kind", "subgroup", "facility", "procedure")
HOLDOUT_MONTHS = 6

_L2_PENALTY = 2.0
_MAX_STEP = 2.0
_MAX_LOGIT = 15.0


def _clamp(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


@dataclass
class EmergencyModel:
    """Logistic regression model for emergency care.

    ``base_rate`` is the emergency rate in the training set. Unseen feature values have zero effect.
    """

    base_rate: float
    effects: dict[str, DataFrame] = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and the ``<feature>_effect`` of each fitted feature."""
        intercept = F.lit(math.log(self.base_rate / (1 - self.base_rate)))
        logit = sum(
            (F.zeroifnull(f"{feature}_effect") for feature in self.effects), intercept
        )
        with_effects = lookup_all(df, self.effects, "left", spread_by=FEATURES)
        return with_effects.withColumn(
            "probability", 1 / (1 + F.exp(-_clamp(logit, _MAX_LOGIT)))
        )


def fit(training_df: DataFrame, tolerance: float = 0.005) -> EmergencyModel:
    """Fit the model on rows with the features and a ``label``, pre-aggregated by feature values.

    Coordinate descent stops when a full pass lowers the mean log loss by less than ``tolerance``.
    """
    label_counts = materialize(
        training_df.groupBy(*FEATURES).agg(
            F.count("*").alias("cases"), F.sum("label").alias("positives")
        )
    )
    cases, positives = label_counts.agg(
        sum_or_zero("cases"), sum_or_zero("positives")
    ).first()
    model = EmergencyModel(
        positives / cases if 0 < positives < cases else (positives + 0.5) / (cases + 1)
    )
    previous_loss = math.inf
    loss = _mean_log_loss(model, label_counts)
    while previous_loss - loss >= tolerance:
        _run_coordinate_descent_pass(model, label_counts)
        previous_loss = loss
        loss = _mean_log_loss(model, label_counts)
    return model


def _mean_log_loss(model: EmergencyModel, label_counts: DataFrame) -> float:
    positives = F.col("positives")
    probability = F.col("probability")
    log_likelihood = positives * F.log(probability) + (
        F.col("cases") - positives
    ) * F.log(1 - probability)
    return (
        model.score(label_counts)
        .agg(-F.sum(log_likelihood) / F.sum("cases"))
        .first()[0]
        or 0.0
    )


def _run_coordinate_descent_pass(
    model: EmergencyModel, label_counts: DataFrame
) -> None:
    """Update the model in place with one Newton step for each feature in turn."""
    expected_positives = F.col("cases") * F.col("probability")
    for feature in FEATURES:
        effect_col = f"{feature}_effect"
        effect = F.max(effect_col) if feature in model.effects else F.lit(0.0)
        gradient = F.sum(F.col("positives") - expected_positives) - _L2_PENALTY * effect
        curvature = F.sum(expected_positives * (1 - F.col("probability"))) + _L2_PENALTY
        updated_effect = effect + _clamp(gradient / curvature, _MAX_STEP)
        model.effects[feature] = materialize(
            model.score(label_counts)
            .groupBy(feature)
            .agg(updated_effect.alias(effect_col))
        )


def build_examples(star: Star) -> DataFrame:
    """Build ``month``, features and ``label`` for each distinct view row with a standard care code.

    The label is 0 for elective care, null for "no information" and 1 otherwise. Features are
    hashed, which makes them cheap to shuffle and treats null as an ordinary category.
    """
    facility_kind = F.substring_index(caseless(F.ltrim("nome")), " ", 1)
    care_code = F.col(CARE_TYPE.code)
    tables = {
        FACT: star[FACT],
        FACILITY: star[FACILITY].withColumns(
            {
                "facility_kind": F.xxhash64(facility_kind),
                "facility": F.xxhash64(FACILITY.code),
            }
        ),
        PROCEDURE: star[PROCEDURE].withColumns(
            {
                "subgroup": F.xxhash64("cod_subgrupo"),
                "procedure": F.xxhash64(PROCEDURE.code),
            }
        ),
        CARE_TYPE: star[CARE_TYPE]
        .where(care_code.isin(*STANDARD_CARE_CODES))
        .withColumn(
            "label",
            F.when(
                care_code != UNSPECIFIED_CARE, (care_code != ELECTIVE_CARE).cast("int")
            ),
        ),
    }
    examples = Star(tables).rows(FACT.id, "competencia", "label", *FEATURES)
    return (
        examples.withColumn("month", month_number("competencia"))
        .drop("competencia")
        .distinct()
    )


@dataclass(frozen=True)
class ClassificationResult:
    """Scores, with the holdout log loss of the model and of always predicting the base rate."""

    scores: DataFrame
    log_loss: float | None
    baseline_log_loss: float | None


def classify(star: Star, holdout_months: int = HOLDOUT_MONTHS) -> ClassificationResult:
    """Train on all but the latest months, then score that holdout set and all unlabelled facts."""
    latest_month = (
        star.summable("competencia").agg(month_number(F.max("competencia"))).first()[0]
    )
    examples = build_examples(star)
    label = F.col("label")
    is_training = label.isNotNull() & (
        F.col("month") <= (latest_month or 0) - holdout_months
    )
    model = fit(examples.where(is_training))
    subset = F.when(label.isNull(), "uninformed").otherwise("holdout")
    predictions = model.score(examples.where(~is_training))
    scores = materialize(
        predictions.select(FACT.id, subset.alias("subset"), "label", "probability")
    )

    def log_loss(probability: Column) -> Column:
        return -F.avg(label * F.log(probability) + (1 - label) * F.log(1 - probability))

    losses = scores.agg(
        log_loss(F.col("probability")), log_loss(F.lit(model.base_rate))
    ).first()
    log.info("Held-out log loss %s, against a baseline of %s", *losses)
    return ClassificationResult(scores, *losses)


@report
def classify_uninformed_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each attendance with care code 99 was an emergency.

    A holdout set is also scored. Its model and baseline log losses are logged and stored in
    ``result.schema["probability"].metadata``.
    """
    result = classify(read_star(spark, data_dir))
    losses = {
        "log_loss": result.log_loss,
        "baseline_log_loss": result.baseline_log_loss,
    }
    return result.scores.withMetadata("probability", losses)
