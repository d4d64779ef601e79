"""Rating, mark and topic models, built on MLlib where available and on custom data-parallel passes otherwise."""

from typing import Protocol

from pyspark.sql import DataFrame


class Model(Protocol):
    def predict(self, df: DataFrame, /) -> DataFrame:
        """Add a prediction column: ``pred_rating`` for products or ``pred_mark`` for reviews."""
