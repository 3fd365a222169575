"""Parquet tables for the damp classifier, used as input by the predefined jobs in ``plans``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from whytable.operators.cells import Cells
from whytable.operators.inputs import prepare_input
from whytable.operators.outcomes import labelled_predictions
from whytable.operators.scoring import scored_cells

FEATURES = ("site", "camera", "scene", "lighting", "angle", "clutter")
MEASUREMENTS = ("sharpness", "size_kb")
EXPORT_HEADER = ("id", *FEATURES, "pred", "target")

# Key columns that identify each candidate table in ``pattern_sets``.
SET_KEYS = ("set_name",)


@dataclass(frozen=True)
class Tables:
    """Catalog of a folder's ``<name>.parquet`` tables, accessed as ``tables["name"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def judged_rows(self, outcome: str = "target") -> DataFrame:
        """Return ``id``, the features and ``p`` for observations with a 0/1 outcome."""
        return prepare_input(
            self["observations"], outcome, features=FEATURES, trust_ids=True
        )

    def judged_photos(self) -> DataFrame:
        """Return ``id``, the object flags and ``p`` for wide-table rows with a 0/1 target."""
        return prepare_input(self["concept_flags"], trust_ids=True)

    def deployed_cells(self) -> Cells:
        """Return the cells of ``judged_rows``, scored with the deployed patterns."""
        return scored_cells(self.judged_rows(), self["deployed_patterns"], FEATURES)

    def labelled_predictions(self, *extra_columns: str) -> DataFrame:
        """Return logged predictions that have a label, with the features and ``extra_columns``."""
        log = self["prediction_log"]
        annotations = self["annotations"]
        return labelled_predictions(log, annotations, [*FEATURES, *extra_columns])


def overwrite_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<name>.parquet`` in a folder and read it back."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
