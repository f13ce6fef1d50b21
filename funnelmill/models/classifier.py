"""A persisted logistic regression on numeric and categorical features that always yields a usable model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from funnelmill.errors import FunnelmillError
from funnelmill.functions.numbers import or_zero
from funnelmill.operators.combine import union_by_name
from funnelmill.warehouse import Warehouse

NUM_HASH_BUCKETS = 4096
# L2 regularization strength in equivalent training rows. Its effect diminishes as the training set grows.
PRIOR_STRENGTH = 4.0


@dataclass(frozen=True)
class Classifier:
    """Predicts a boolean ``label``. Feature hashing handles unseen categories; null numeric features are imputed as 0."""

    name: str
    numbers: Sequence[str]
    categories: Sequence[str]

    def train(self, labeled_df: DataFrame, warehouse: Warehouse) -> None:
        """Fit and save a model, registering it for ``predict`` only after the save succeeds.

        One dummy example per class is added so that training works on empty or single-class data.
        """
        dummy_df = labeled_df.sparkSession.range(0, 2, numPartitions=1).select(
            (col("id") == 1).alias("label")
        )
        train_df = self._with_features(union_by_name(labeled_df, dummy_df)).select(
            "features", col("label").cast("double")
        )
        estimator = LogisticRegression(
            family="binomial",
            regParam=PRIOR_STRENGTH / train_df.count(),
            standardization=False,
        )
        model_dir = warehouse.root.new_name(f"_models/{self.name}/")
        estimator.fit(train_df).save(warehouse.root.path(model_dir))
        with warehouse.transaction() as transaction:
            transaction.set_bookmark(
                self.name, {"folder": model_dir, "inputs": self._inputs}
            )

    def predict(
        self, df: DataFrame, warehouse: Warehouse, probability_col: str
    ) -> DataFrame:
        """Add the saved model's positive-class probability to each row as ``probability_col``."""
        metadata = warehouse.snapshot().bookmark(self.name)
        if metadata is None or metadata["inputs"] != self._inputs:
            raise FunnelmillError(
                f"{warehouse.root.location} has no {self.name} for these inputs; train one first"
            )
        model = LogisticRegressionModel.load(warehouse.root.path(metadata["folder"]))
        predictions = model.transform(self._with_features(df))
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias(probability_col)
        )

    @property
    def _inputs(self) -> list[str]:
        return [*self.numbers, *self.categories]

    def _with_features(self, df: DataFrame) -> DataFrame:
        imputed_df = df.withColumns(
            {name: or_zero(name).cast("double") for name in self.numbers}
        )
        hasher = FeatureHasher(
            inputCols=list(self.categories),
            outputCol="_hashed",
            numFeatures=NUM_HASH_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "_hashed"], outputCol="features"
        )
        return assembler.transform(hasher.transform(imputed_df))
