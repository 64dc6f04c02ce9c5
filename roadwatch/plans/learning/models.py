"""Random forest training and inference for the prediction jobs."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Models train on data before this time, in seconds, and score data at or after it.
TRAIN_TEST_SPLIT_S = 9000

# Sentinel for missing feature values. It is below every real value, so a tree can split it off.
_MISSING_VALUE = -1e6
_RANDOM_FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 7,
    "minInstancesPerNode": 2,
    "seed": 0,
}


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector, rounded so that float summation order cannot affect the model."""
    inputs = {
        f"_{name}": F.coalesce(
            F.rint(F.col(name).cast("double") * 1e6) / 1e6, F.lit(_MISSING_VALUE)
        )
        for name in feature_cols
    }
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    return assembler.transform(df.withColumns(inputs)).drop(*inputs)


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort by ``keys``, as seeded training depends on partitioning and row order."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def classify(
    train_df: DataFrame,
    test_df: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Train a classifier and add the ``predicted`` label and its ``confidence`` to ``test_df``.

    Returns no rows if ``train_df`` is empty.
    """
    if train_df.isEmpty():
        null_cols = {
            "predicted": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return test_df.filter(F.lit(False)).withColumns(null_cols)
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train_df)
    examples = indexer.transform(
        with_features(repartition_deterministically(train_df, keys), feature_cols)
    )
    # Copying drops the training summary, which references the session and can fail task serialisation.
    model = RandomForestClassifier(**_RANDOM_FOREST_PARAMS).fit(examples).copy()
    return model.transform(with_features(test_df, feature_cols)).select(
        *test_df.columns,
        F.get(F.lit(list(indexer.labels)), F.col("prediction").cast("int")).alias(
            "predicted"
        ),
        F.least(F.array_max(vector_to_array("probability")), F.lit(1.0)).alias(
            "confidence"
        ),
    )


def regress(
    train_df: DataFrame,
    test_df: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Train a regressor and add its ``prediction`` to ``test_df``, or 0 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return test_df.withColumn("prediction", F.lit(0.0))
    examples = with_features(
        repartition_deterministically(train_df, keys), feature_cols
    )
    regressor = RandomForestRegressor(
        labelCol=label_col, featureSubsetStrategy="0.5", **_RANDOM_FOREST_PARAMS
    )
    return (
        regressor.fit(examples)
        .transform(with_features(test_df, feature_cols))
        .drop("features")
    )
