"""One boosted demand model over all products, trained across the cluster by Spark ML.

Sales volumes vary widely by product, so boosting starts from each product's mean training quantity
and the shared trees learn the effect of price, competitor and calendar features on the residual.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from pricetide.functions.numeric import mean_non_null
from pricetide.models.boosted import FEATURE_TYPE
from pricetide.models.trees import BoostingSettings
from pricetide.operators.features import TARGET
from pricetide.runtime import materialize
from pricetide.schemas import DAY_KEY

ROWS_PER_TASK = 500_000
MIN_TASKS = 4


@dataclass(frozen=True)
class PooledModel:
    """A shared GBT model with each product's mean training quantity and price."""

    trees: GBTRegressionModel
    levels: DataFrame
    offer_columns: Sequence[str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        offer_columns: Sequence[str],
        settings: BoostingSettings,
        seed: int,
    ) -> "PooledModel":
        product_means = materialize(
            train_df.groupBy("prod_id").agg(
                avg(TARGET).cast(FEATURE_TYPE).alias("mean_qty"),
                avg("price").cast(FEATURE_TYPE).alias("mean_price"),
            )
        )
        # Spark ML samples its split candidates per partition, so partitioning and row order
        # must be deterministic across runs and clusters.
        examples = (
            _with_feature_vectors(train_df, product_means, offer_columns)
            .withColumn("label", (col(TARGET) - col("mean_qty")).cast(FEATURE_TYPE))
            .repartition(max(MIN_TASKS, train_df.count() // ROWS_PER_TASK), *DAY_KEY)
            .sortWithinPartitions(DAY_KEY)
            .select("features", "label")
        )
        regressor = GBTRegressor(
            maxIter=settings.n_estimators,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.subsample,
            minInstancesPerNode=settings.min_leaf,
            featureSubsetStrategy="sqrt" if settings.sample_features else "all",
            seed=seed,
        )
        return cls(regressor.fit(materialize(examples)), product_means, offer_columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledModel":
        product_means = spark.read.parquet(f"{path}/levels")
        offer_columns = product_means.schema["prod_id"].metadata["offer_columns"]
        return cls(
            GBTRegressionModel.load(f"{path}/trees"), product_means, offer_columns
        )

    def save(self, path: str) -> None:
        self.trees.save(f"{path}/trees")
        product_means = self.levels.withMetadata(
            "prod_id", {"offer_columns": list(self.offer_columns)}
        )
        product_means.write.parquet(f"{path}/levels")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``y_pred`` to the rows of all products that had at least one training row."""
        scored = self.trees.transform(
            _with_feature_vectors(df, self.levels, self.offer_columns)
        )
        y_pred = col("mean_qty") + col("prediction")
        return scored.select(*df.columns, y_pred.alias("y_pred"))


def _with_feature_vectors(
    df: DataFrame, product_means: DataFrame, offer_columns: Sequence[str]
) -> DataFrame:
    """Add the feature vector, using price ratios so that splits are comparable across products.

    If a competitor never offers the product, its price is imputed with the mean of those that do.
    """
    mean_competitor_price = mean_non_null(offer_columns)
    ratios = [
        try_divide("price", "mean_price"),
        *[
            try_divide(coalesce(name, mean_competitor_price), "price")
            for name in offer_columns
        ],
    ]
    feature_values = [
        *[coalesce(ratio, lit(1.0)) for ratio in ratios],
        col("qty_lag_1") - col("mean_qty"),
        *map(col, ("mean_qty", "day_week", "month")),
    ]
    inputs = {
        f"input_{i}": value.cast(FEATURE_TYPE) for i, value in enumerate(feature_values)
    }
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    return assembler.transform(df.join(product_means, "prod_id").withColumns(inputs))
