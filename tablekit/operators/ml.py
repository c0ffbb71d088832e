"""Machine-learning dataflow on Spark ML: repeatable splits, indexing, tree pipelines, scoring and accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_BUCKETS = 1_000_000


def hash_split_flag(key: Column, test_share: float = 0.3, seed: int = 42) -> Column:
    """True for held-out rows: a hash of seed and key falls in the lowest ``test_share`` of buckets.

    The flag depends only on the seed and the key, never on partitioning or
    row order, so every run and every scale holds out the same keys.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(round(test_share * SPLIT_BUCKETS)))


def split(df: DataFrame, key: str, test_share: float = 0.3, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows) by :func:`hash_split_flag` on ``key``."""
    flag = hash_split_flag(F.col(key), test_share, seed)
    return df.where(~flag), df.where(flag)


def string_indexer(column: str, output: str, keep_unseen: bool = False) -> StringIndexer:
    """Codes from 0, most frequent value first, ties in ascending code-point order."""
    return StringIndexer(inputCol=column, outputCol=output, stringOrderType="frequencyDesc",
                         handleInvalid="keep" if keep_unseen else "error")


def forest_pipeline(features: Sequence[str], label: str, trees: int = 100, depth: int = 12,
                    seed: int = 42) -> Pipeline:
    """Assemble numeric features in order and fit a random forest classifier on a numeric class label."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                               seed=seed, predictionCol="prediction"),
    ])


def accuracy(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, n_correct, accuracy and error (1 − accuracy); NULL rates without rows."""
    out = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"))
    acc = F.try_divide(F.col("n_correct").cast("double"), F.col("n").cast("double"))
    return out.select("n", "n_correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"))


class TreeClassifierJob:
    """Boosted trees predicting a text label from numeric and one-hot-free categorical features.

    Stages: index each categorical text column (unseen values kept as an extra
    code), index the label, assemble features in the given order, mark features
    with at most ``max_categories`` distinct values as categorical, fit
    gradient-boosted trees, and decode predicted codes back to label text.
    All indexers are fitted on the training rows only.
    """

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str], label: str,
                 prediction: str, rounds: int = 10, max_categories: int = 4, seed: int = 42):
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.label = label
        self.prediction = prediction
        self.rounds = rounds
        self.max_categories = max_categories
        self.seed = seed

    def feature_columns(self, order: Sequence[str]) -> list[str]:
        return [f"{c}_code" if c in self.categorical else c for c in order]

    def pipeline(self, feature_order: Sequence[str]) -> Pipeline:
        label_indexer = string_indexer(self.label, "label")
        stages = [string_indexer(c, f"{c}_code", keep_unseen=True) for c in self.categorical]
        stages += [
            label_indexer,
            VectorAssembler(inputCols=self.feature_columns(feature_order), outputCol="raw_features"),
            VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=self.max_categories,
                          handleInvalid="keep"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=self.rounds, seed=self.seed,
                          featureSubsetStrategy="auto", predictionCol="prediction_code"),
        ]
        return Pipeline(stages=stages)

    def fit(self, train: DataFrame, feature_order: Sequence[str]) -> PipelineModel:
        fitted = self.pipeline(feature_order).fit(train)
        labels = fitted.stages[len(self.categorical)].labelsArray[0]
        decoder = IndexToString(inputCol="prediction_code", outputCol=self.prediction, labels=list(labels))
        return PipelineModel(stages=[*fitted.stages, decoder])


def fit_or_load(fit, path: str, reuse: bool = False) -> PipelineModel:
    """Load the model saved at ``path`` when ``reuse`` is set; otherwise fit it and save it, overwriting."""
    if reuse:
        return PipelineModel.load(path)
    model = fit()
    model.write().overwrite().save(path)
    return model
