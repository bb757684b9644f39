"""Streaming fraud scoring for transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.functions.amounts import is_positive
from moneytrail.learning.fraud import FraudModel
from moneytrail.operators.outcomes import filter_valid
from moneytrail.schemas import DOUBLE, LONG, TRANSFER, build_schema
from moneytrail.storage.tables import Table
from moneytrail.streaming.monitor import Monitor


class FraudScoring(Monitor):
    """Writes a fraud score for each valid transfer. The score is null unless the amount is positive and finite."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = FraudModel(spark, model_path)
        self.output = Table(
            spark,
            f"{folder}/scores",
            build_schema(delivery_id=LONG, id=LONG, isFraud=LONG, score=DOUBLE),
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return filter_valid(stream).select("delivery_id", *TRANSFER.names)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        can_score = is_positive(F.col("amount"))
        scored = self.model.score(batch.filter(can_score))
        self.output.append(
            scored.unionByName(batch.filter(~can_score), allowMissingColumns=True),
            batch_id,
        )
