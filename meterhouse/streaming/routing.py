"""Stateless streaming jobs for trip cleaning and fare scoring."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType

from meterhouse.ml.fare_model import PREDICTION, predict
from meterhouse.operators.cleaning import (
    QUALITY_RULES,
    clean,
    get_rejected_trips,
    filter_training_trips,
)
from meterhouse.schema import RAW_SCHEMA, struct_of
from meterhouse.sources.warehouse import QUARANTINE
from meterhouse.streaming.job import StreamJob


class CleanAndQuarantine(StreamJob):
    """Append valid trips to the cleaned table, and quarantine the rest with rejection reasons."""

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "cleaned": self._append_to("cleaned", clean(trips)),
            "quarantine": self._append_to("quarantine", get_rejected_trips(trips)),
        }

    def cleaned(self) -> DataFrame:
        """Return the cleaned trips written so far."""
        return self._appended("cleaned", RAW_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the trips quarantined so far."""
        return self._appended("quarantine", QUARANTINE.schema)

    def read(self) -> DataFrame:
        """Return clean, quarantined and per-rule violation counts for each source file."""
        df = self.cleaned().unionByName(self.quarantined(), allowMissingColumns=True)
        reasons = col("reasons")
        return df.groupBy("source_file").agg(
            count_if(reasons.isNull()).alias("clean_rows"),
            count(reasons).alias("quarantined_rows"),
            *(count_if(reasons.contains(rule)).alias(rule) for rule in QUALITY_RULES),
        )


class FareScoring(StreamJob):
    """Append a predicted total for each incoming trip that passes the model's training filters."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: PipelineModel,
        as_of: date | None = None,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.as_of = as_of

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        scored_df = predict(self.model, filter_training_trips(clean(trips), self.as_of))
        return {"predictions": self._append_to("predictions", scored_df)}

    def read(self) -> DataFrame:
        """Return the trips scored so far."""
        return self._appended(
            "predictions", struct_of(RAW_SCHEMA, **{PREDICTION: DoubleType()})
        )
