"""Storage for feature tables and their fitted parameters, with one folder per run id."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from viewmere.filesystem import Folder
from viewmere.operators.features import (
    FeatureSettings,
    FittedFeatures,
    apply_features,
    fit_features,
)
from viewmere.sources.files import write_table


class FeatureStore:
    """Feature store that saves parameters as plain tables, not pickles, so any tool can inspect or apply them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def runs(self) -> list[str]:
        """Return the ids of runs whose parameters are fully written, oldest first."""
        return [path.partition("/")[0] for path in self.folder.glob("*/settings.json")]

    def save_parameters(self, fitted: FittedFeatures, run_id: str) -> FittedFeatures:
        """Save the scaler's centres and scales, the category levels and the settings, and return them as stored."""
        scaler_df = write_table(fitted.scaler, self.folder / f"{run_id}/scaler")
        levels_df = write_table(fitted.levels, self.folder / f"{run_id}/levels")
        self.folder.write_text(
            f"{run_id}/settings.json", json.dumps(asdict(fitted.settings))
        )
        return FittedFeatures(fitted.settings, scaler_df, levels_df)

    def load_parameters(self, run_id: str) -> FittedFeatures:
        """Load an earlier run's parameters to transform new rows without refitting."""
        return FittedFeatures(
            FeatureSettings(
                **json.loads(self.folder.read_text(f"{run_id}/settings.json"))
            ),
            self.spark.read.parquet(self.folder / f"{run_id}/scaler"),
            self.spark.read.parquet(self.folder / f"{run_id}/levels"),
        )

    def build(self, df: DataFrame, settings: FeatureSettings, run_id: str) -> DataFrame:
        """Fit on ``df``, save the parameters and features, and return the stored features.

        One-hot indicators are always stored in the ``flags`` array, whatever their number. The stored levels label
        its positions: categorical columns in settings order, each with its level codes starting at 1.
        """
        fitted = self.save_parameters(fit_features(df, settings), run_id)
        return write_table(
            apply_features(df, fitted), self.folder / f"{run_id}/features"
        )

    def read_features(self, run_id: str) -> DataFrame:
        """Read the features saved by a run."""
        return self.spark.read.parquet(self.folder / f"{run_id}/features")
