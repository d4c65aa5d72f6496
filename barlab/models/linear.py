"""Fitted linear model parameters, stored as a one-row table and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, create_map, lit

from barlab import schemas
from barlab.sources.tables import replace_table, scan


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: Predictor,
        train_df: DataFrame,
        features: Sequence[str],
        label: Column,
    ) -> "LinearModel":
        """Fit a Spark ML linear estimator. The training data must be non-empty and have no nulls."""
        vector = array_to_vector(array(*features))
        model = estimator.fit(
            train_df.select(vector.alias("features"), label.alias("label"))
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(*scan(spark, path, schemas.LINEAR_MODEL).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, overwriting any existing one."""
        entries = (lit(item) for entry in self.coefficients.items() for item in entry)
        model_df = spark.range(1, numPartitions=1).select(
            lit(self.intercept).alias("intercept"),
            create_map(*entries).alias("coefficients"),
        )
        replace_table(model_df.to(schemas.LINEAR_MODEL), path)

    def predictor(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (
            col(name) * weight for name, weight in sorted(self.coefficients.items())
        )
        return sum(terms, lit(self.intercept))
