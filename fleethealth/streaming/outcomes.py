"""Failure predictions matched with the repairs that follow, as both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import parse_event_date
from ..operators import history
from ..sources.store import BatchLog

CLAIMS = "prediction_id bigint, model_id bigint, component_id bigint, prediction_time timestamp_ntz, low date, high date"
FAILURES = "component_id bigint, event_date date"
MATCHES = ("prediction_id bigint, model_id bigint, component_id bigint, prediction_time timestamp_ntz, "
           "failure_date date, days int")


def match_outcomes(claims: DataFrame, failures: DataFrame) -> DataFrame:
    """Every claim with each failure it covers. Both sides grow over the years, so neither is broadcast."""
    found = claims.join(history.failure_dates(failures).hint("merge"), "component_id").withColumn("failure_date", F.explode(history.covered_dates()))
    return found.select("prediction_id", "model_id", "component_id", "prediction_time", "failure_date",
                        F.datediff("failure_date", "low").alias("days"))


class OutcomeLog:
    """Claims, failures and matches so far, each written once per batch of the stream.

    A pair is found in the batch that brings its later side, so it comes out once, however late that
    is. No watermark drops a side: earlier claims are read back for the days of the batch's new
    failures only. A batch that is replayed after a stop sees the same earlier batches and
    writes only what it had not yet written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.claims, self.failures, self.matches = (BatchLog(spark, f"{root}/{name}") for name in ("claims", "failures", "matches"))

    def _earlier(self, log: BatchLog, schema: str, batch_id: int) -> DataFrame:
        stored = log.read(schema, before=batch_id)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def add(self, predictions: DataFrame, logs: DataFrame, batch_id: int) -> None:
        if self.matches.committed(batch_id) is not None:
            return
        known = self._earlier(self.failures, FAILURES, batch_id)
        self.claims.write(batch_id, history.failure_claims(predictions))
        dated = logs.withColumn("event_date", parse_event_date("event_date"))
        self.failures.write(batch_id, history.component_failures(dated).join(known.hint("merge"), ["component_id", "event_date"], "left_anti"))
        new_claims = self.spark.read.schema(CLAIMS).parquet(self.claims.committed(batch_id))
        new_failures = self.spark.read.schema(FAILURES).parquet(self.failures.committed(batch_id))
        first, last = new_failures.agg(F.min("event_date"), F.max("event_date")).first()
        matches = match_outcomes(new_claims, known.unionByName(new_failures))
        if first is not None:
            open_claims = self._earlier(self.claims, CLAIMS, batch_id).where((F.col("high") >= F.lit(first)) & (F.col("low") <= F.lit(last)))
            matches = matches.unionByName(match_outcomes(open_claims, new_failures))
        self.matches.write(batch_id, matches)


def run_outcome_stream(predictions: DataFrame, logs: DataFrame, root: str, available_now: bool = True, **trigger):
    """Match two streams into the outcome log below ``root``."""
    outcomes = OutcomeLog(predictions.sparkSession, root)
    prediction, log = F.struct(*predictions.columns), F.struct(*logs.columns)
    both = predictions.select(prediction.alias("prediction"), F.lit(None).cast(logs.select(log).schema[0].dataType).alias("log")).union(
        logs.select(F.lit(None).cast(predictions.select(prediction).schema[0].dataType), log))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        outcomes.add(batch.where("prediction is not null").select("prediction.*"), batch.where("log is not null").select("log.*"), batch_id)
        batch.unpersist()

    writer = both.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """All matches so far."""
    found = BatchLog(spark, f"{root}/matches").read(MATCHES)
    return spark.createDataFrame([], MATCHES) if found is None else found
