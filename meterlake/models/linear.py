"""Linear models trained on pre-aggregated trips.

Trips with identical categorical features are aggregated into one weighted row, called a cell. Every
trip contributes to the fit but is scanned only once, and the optimizer iterates over the cells.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize_with

NUM_HASH_FEATURES = 2**14
# Weight, in trips, of the prior that a category's coefficient is zero.
PRIOR_TRIPS = 10.0


@dataclass(frozen=True)
class Features:
    """Named model inputs, with one coefficient per categorical value and per numeric feature.

    Feature hashing fixes the model size and needs no special handling for null or unseen values.
    """

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]

    def pooled(
        self, trips: DataFrame, label: Column, apart: Sequence[Column] = ()
    ) -> "Cells":
        """Aggregate trips into weighted cells, averaging the label and numeric features.

        `apart` lists grouping keys to use in addition to the categorical features.
        """
        aggregated, metrics = materialize_with(
            trips.groupBy(
                *[column.alias(name) for name, column in self.categories.items()],
                *[column.alias(f"apart_{index}") for index, column in enumerate(apart)],
            ).agg(
                *[F.avg(column).alias(name) for name, column in self.numbers.items()],
                F.avg(label).alias("label"),
                F.count("*").alias("weight"),
            ),
            trips=F.zeroifnull(F.sum("weight")),
            lowest=F.min("label"),
            highest=F.max("label"),
        )
        return Cells(self, self._with_vector(aggregated), **metrics)

    def added_to(self, trips: DataFrame) -> DataFrame:
        """Add the `features` vector column to the trips."""
        return self._with_vector(trips.withColumns({**self.categories, **self.numbers}))

    def _with_vector(self, df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            inputCols=[*self.categories, *self.numbers],
            categoricalCols=list(self.categories),
            numFeatures=NUM_HASH_FEATURES,
            outputCol="features",
        )
        return hasher.transform(df)


@dataclass(frozen=True)
class FeaturesPerGroup(Features):
    """Per-group intercepts and slopes for one categorical feature with values 0 to `groups` - 1."""

    groups: int

    def _with_vector(self, df: DataFrame) -> DataFrame:
        (group,) = map(F.col, self.categories)
        terms = [F.lit(1.0), *map(F.col, self.numbers)]

        def zeros(num_groups: Column) -> Column:
            return F.array_repeat(F.lit(0.0), (len(terms) * num_groups).cast("int"))

        padded = F.concat(zeros(group), F.array(*terms), zeros(self.groups - 1 - group))
        return df.withColumn("features", array_to_vector(padded))


@dataclass(frozen=True)
class Cells:
    """Aggregated training rows with `features`, `label` and `weight`, and their label range."""

    features: Features
    rows: DataFrame
    trips: int
    lowest: float | None
    highest: float | None

    def ridge(self) -> dict:
        """Return estimator parameters for L2 regularization, shrinking rare categories towards 0."""
        reg_param = PRIOR_TRIPS / max(self.trips, 1)
        return {
            "regParam": reg_param,
            "standardization": False,
            "maxIter": 30,
            "tol": 1e-4,
        }

    def fit(self, estimator: Estimator) -> "Fitted":
        """Fit an estimator, skipping training if the label is constant or there is no data."""
        if self.lowest == self.highest:
            return Fitted(self, None)
        return Fitted(self, estimator.setWeightCol("weight").fit(self.rows))


@dataclass(frozen=True)
class Fitted:
    """A fitted model for scoring trips."""

    cells: Cells
    model: Model | None

    def predict(self, trips: DataFrame, output_column: str) -> DataFrame:
        """Add a prediction column, clipped to the range of the training labels.

        Return an empty DataFrame if there was no training data.
        """
        cells = self.cells
        if self.model is None:
            constant = trips.withColumn(
                output_column, F.lit(cells.lowest).cast("double")
            )
            return constant.filter(F.lit(cells.trips > 0))
        scored = self.model.transform(cells.features.added_to(trips))
        is_classifier = self.model.hasParam("probabilityCol")
        raw = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        clipped = F.least(F.greatest(raw, F.lit(cells.lowest)), F.lit(cells.highest))
        return scored.select(*trips.columns, clipped.alias(output_column))


def fit_logistic_regression(
    trips: DataFrame, label: Column, features: Features
) -> Fitted:
    """Fit a logistic regression model for a boolean label."""
    cells = features.pooled(trips, label.cast("double"), apart=[label])
    return cells.fit(LogisticRegression(**cells.ridge()))
