"""Shared training, persistence and evaluation for random forest classifiers."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.session import cached, estimate_num_partitions
from moneytrail.storage.scratch import ScratchSpace


def train_classifier(
    examples: DataFrame,
    feature_cols: Sequence[str],
    path: str,
    num_trees: int = 30,
    max_depth: int = 7,
) -> None:
    """Train a random forest on the boolean ``label`` and save it to ``path``, which must not exist.

    Duplicate examples are collapsed into one weighted row, and rows are partitioned and sorted by
    content, so the model does not depend on input order. With fewer than two classes, this falls
    back to a model that returns a constant score.
    """
    spark = examples.sparkSession
    weighted = examples.groupBy(
        *feature_cols, F.col("label").cast("double").alias("label")
    ).count()
    with ScratchSpace(spark) as scratch:
        df, (num_rows, positive_rate) = scratch.save_and_measure(
            weighted, F.struct(F.count("*"), F.avg("label"))
        )
        if positive_rate in (None, 0, 1):
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, CAST({positive_rate or 0} AS DOUBLE) AS score FROM __THIS__"
                )
            ]
        else:
            sorted_df = df.repartition(
                estimate_num_partitions(spark, num_rows), *df.columns
            ).sortWithinPartitions(*df.columns)
            assembler = VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            )
            forest = RandomForestClassifier(
                weightCol="count",
                numTrees=num_trees,
                maxDepth=max_depth,
                minInstancesPerNode=5,
                impurity="entropy",
                seed=1,
            )
            # Fitting makes several passes, so cache the input to avoid repeating the shuffle, sort and assembly.
            with cached(
                assembler.transform(sorted_df).select("features", "label", "count")
            ) as train_df:
                stages = [assembler, forest.fit(train_df)]
        PipelineModel(stages).save(path)


class Classifier:
    """A binary classifier loaded from a saved pipeline model."""

    def __init__(self, path: str):
        self._model = PipelineModel.load(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the positive-class probability. ``df`` must contain the model's feature columns."""
        scored = self._model.transform(df)
        score = (
            vector_to_array("probability")[1]
            if "probability" in scored.columns
            else F.col("score")
        )
        return scored.select(*df.columns, score.alias("score"))


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row with counts of ``examples`` and ``positives``, and the ROC AUC if both classes are present."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(scored.select("score", F.col("label").cast("double")))
    counts = scored.agg(
        F.count("*").alias("examples"), F.count_if("label").alias("positives")
    )
    return counts.withColumn(
        "area_under_roc",
        F.when(F.col("positives").between(1, F.col("examples") - 1), auc),
    )
