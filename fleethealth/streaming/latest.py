"""The fleet's newest predictions kept current as predictions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import is_critical_prediction
from ..sources.store import TableStore

COLUMNS = ["prediction_id", "component_id", "model_id", "prediction_type", "predicted_value",
           "confidence", "prediction_time", "failure_mode"]
def newest_first() -> list:
    """Sort order newest first: prediction time (NULLs last), then highest id."""
    return [F.col("prediction_time").desc_nulls_last(), F.col("prediction_id").desc()]


def merge_top(previous: DataFrame | None, batch: DataFrame, n: int = 100) -> DataFrame:
    """The n newest of the previous set and the batch. A prediction already kept is not
    counted twice, so replaying a batch leaves the set unchanged. The batch is first cut to
    its own n newest (a bounded top-n per task), so a large batch is never shuffled whole."""
    cand = batch.select(*COLUMNS).orderBy(*newest_first()).limit(n)
    if previous is not None:
        cand = previous.select(*COLUMNS).unionByName(cand)
    top = cand.dropDuplicates(["prediction_id"]).orderBy(*newest_first()).limit(n)
    # At most n rows: numbering them in one partition is bounded by n.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))
            .withColumn("is_critical", is_critical_prediction()))


def run_latest_stream(predictions: DataFrame, store: TableStore, checkpoint: str, n: int = 100,
                      available_now: bool = True, **trigger):
    """After each batch publish the current top set as a new snapshot of table 'top'."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        previous = store.read("top") if store.exists("top") else None
        store.replace("top", merge_top(previous, batch, n))

    writer = predictions.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()
