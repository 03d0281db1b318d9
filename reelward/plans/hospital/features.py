"""Patient feature engineering, with the number of hospital stays as the target."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from reelward.functions.numbers import assign_fold
from reelward.operators.modelling.dataset import Dataset
from reelward.operators.modelling.encoding import Encoder, FeatureSpec, to_long_features
from reelward.operators.modelling.selection import anova_f, rank_by_anova
from reelward.plans.hospital.checkups import CORE_MEASURES
from reelward.plans.hospital.cohorts import POST, PRE
from reelward.plans.hospital.patients import load_patients
from reelward.session import map_concurrently
from reelward.sources.schemas import column_range
from reelward.sources.tables import read_table
from reelward.sources.workspace import materialize

_COMMON_CATEGORICAL_FEATURES = (
    "month_name",
    "discharge_type",
    "transfusion",
    "antibiotic",
    "diagnosis",
    "specialty",
    "sex",
    "life_stage",
)

FEATURES = {
    PRE: FeatureSpec(
        scaled=("age", *CORE_MEASURES),
        plain=("yr",),
        categorical=(
            *_COMMON_CATEGORICAL_FEATURES,
            *column_range("checkups", "bmi_class", "copd_grade"),
        ),
    ),
    POST: FeatureSpec(
        scaled=("age", *CORE_MEASURES, "cigarettes", "smoking_years"),
        plain=("yr",),
        categorical=(
            *_COMMON_CATEGORICAL_FEATURES,
            "town",
            *column_range("checkups", "bmi_class", "care_setting"),
            *column_range("checkups", "ankle_index", "needs_doctor"),
        ),
    ),
}


def fold_columns() -> list[Column]:
    """Return the ``fold10`` and ``fold5`` cross-validation columns, derived from ``patient_id``."""
    return [assign_fold(n, "patient_id").alias(f"fold{n}") for n in (10, 5)]


@dataclass(frozen=True)
class ModelInput:
    """Model input for one cohort, limited to patients with a non-null age.

    Attributes:
        patients: Patient rows with their fold assignments.
        spec: The features whose columns remain after cleaning.
    """

    patients: DataFrame
    spec: FeatureSpec

    @classmethod
    def of(cls, patients: DataFrame, spec: FeatureSpec) -> ModelInput:
        """Build the model input from a cohort's patient table."""
        patients_with_age = patients.dropna(subset="age").select("*", *fold_columns())
        return cls(patients_with_age, spec.within(patients.columns))

    def matrix(self) -> DataFrame:
        """Return one row per patient and feature, omitting one-hot values of 0."""
        features = to_long_features(
            self.patients, self.spec, keep=["patient_id", "stays"]
        )
        return features.select("patient_id", "feature", "x", "stays")

    def best_features(self) -> DataFrame:
        """Return the top features by ANOVA F-value against the number of stays."""
        features = self.matrix().selectExpr("0 AS trial", "stays AS y", "feature", "x")
        scores = anova_f(features, self.patients.selectExpr("0 AS trial", "stays AS y"))
        return rank_by_anova(scores).select("rank_no", "feature", "f_value")

    def encode(self, fold: str = "fold5") -> tuple[Encoder, Dataset]:
        """Fit the scaling and categorical encoding, and return the encoder and encoded dataset."""
        encoder = Encoder.fit(self.patients, self.spec)
        return encoder, Dataset.encode(
            self.patients, encoder, "patient_id", "stays", fold
        )


def load_model_inputs(
    spark: SparkSession, input_dir: str, specs: Mapping[str, FeatureSpec]
) -> list[ModelInput]:
    """Build and materialize the model input of each cohort in ``specs`` from the raw tables."""
    columns = {name for spec in specs.values() for name in spec.columns}
    patients = load_patients(spark, input_dir, list(specs), columns)

    def materialize_input(cohort: str) -> ModelInput:
        model_input = ModelInput.of(patients[cohort], specs[cohort])
        return ModelInput(materialize(model_input.patients), model_input.spec)

    return map_concurrently(spark, materialize_input, specs)


def load_pre_input(spark: SparkSession, input_dir: str) -> ModelInput:
    """Load the pre-pandemic model input, which is used for model selection."""
    return load_model_inputs(spark, input_dir, {PRE: FEATURES[PRE]})[0]


def feature_matrix_pre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the pre-pandemic scaled measures and one-hot features, with stay counts."""
    return load_pre_input(spark, input_dir).matrix()


def feature_matrix_post(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the post-pandemic feature matrix, including town and the newer checkup fields."""
    return load_model_inputs(spark, input_dir, {POST: FEATURES[POST]})[0].matrix()


def select_k_best(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 25 pre-pandemic features by ANOVA F-value against the number of stays."""
    return load_pre_input(spark, input_dir).best_features()


def patient_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign cross-validation folds to every patient with a discharge record."""
    patients = (
        read_table(spark, input_dir, "discharges")
        .select("patient_id")
        .dropna()
        .distinct()
    )
    return patients.select("patient_id", *fold_columns())
