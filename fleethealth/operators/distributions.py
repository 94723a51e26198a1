"""How a channel's values are spread: thresholds that foretell failures, and drift between months.

Both need, for every value, the number of readings up to it. Readings are first counted per distinct
value, and running counts are then taken over ranges of values, so one channel fills many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import broadcast_if_small, deal_ranges, running_total


def days_before(failures: DataFrame, lead: int) -> DataFrame:
    """The days that lie 1 to ``lead`` days before a failure of their component."""
    return failures.select("component_id", F.explode(F.sequence(
        F.date_sub("event_date", lead), F.date_sub("event_date", 1))).alias("day")).distinct()


def mark_bad(readings: DataFrame, failures: DataFrame, lead: int) -> DataFrame:
    """Readings with ``bad``, 1 if their component failed 1 to ``lead`` days later and else NULL.

    There are many times more days before failures than failures, so they aren't broadcast, however
    few the failures look.
    """
    bad = days_before(failures, lead).withColumn("bad", F.lit(1))
    return readings.withColumn("day", F.to_date("event_time")).join(bad.hint("merge"), ["component_id", "day"], "left")


def tune_thresholds(readings: DataFrame, rules: DataFrame, failures: DataFrame, lead: int = 30) -> DataFrame:
    """How well each rule's threshold foretells failures, and the threshold that would do so best.

    A reading is bad if its component failed 1 to ``lead`` days later. A threshold is judged by the
    F1 score of the readings it warns of; among equally good ones the one with fewest warnings counts.
    Rules need a comparison as operator and a channel with readings; their scores are NULL if none is bad.
    """
    counted = (mark_bad(readings, failures, lead).groupBy("parameter", "value")
               .agg(F.count(F.lit(1)).alias("n"), F.count("bad").alias("n_bad")))
    dealt = deal_ranges(counted, "parameter", "value")
    totals = dealt.groupBy("parameter").agg(F.sum("n").alias("readings"), F.sum("n_bad").alias("bad_readings"))
    for amount in ("n", "n_bad"):
        dealt = running_total(dealt, ["parameter"], "value", amount, f"{amount}_upto")
    known = (rules.where(F.col("operator").isin("<", "<=", ">", ">=")).withColumnRenamed("sensor_parameter", "parameter")
             .select("rule_id", "parameter", "operator", "threshold_value").join(totals, "parameter"))
    judged = dealt.join(broadcast_if_small(known), "parameter")

    def warned(amount: str, total: str):
        upto = F.col(f"{amount}_upto")
        return (F.when(F.col("operator") == "<", upto - F.col(amount)).when(F.col("operator") == "<=", upto)
                .when(F.col("operator") == ">", F.col(total) - upto).otherwise(F.col(total) - upto + F.col(amount)))
    score = lambda caught, warnings: F.try_divide(2 * caught, warnings + F.col("bad_readings"))
    at = F.struct(score(warned("n_bad", "bad_readings"), warned("n", "readings")).alias("f1"),
                  (-warned("n", "readings")).alias("fewest"), F.col("value"))
    trips = F.expr("CASE operator WHEN '<' THEN value < threshold_value WHEN '<=' THEN value <= threshold_value "
                   "WHEN '>' THEN value > threshold_value ELSE value >= threshold_value END")
    return (judged.groupBy("rule_id", "threshold_value", "readings", "bad_readings")
            .agg(F.max(at).alias("best"), *[F.coalesce(F.sum(F.when(trips, F.col(c))), F.lit(0)).alias(f"now_{c}") for c in ("n", "n_bad")])
            .select("rule_id", "readings", "bad_readings",
                    F.when((F.col("bad_readings") > 0) & ~F.isnan("threshold_value") & F.col("threshold_value").isNotNull(),
                           score(F.col("now_n_bad"), F.col("now_n"))).alias("current_f1"),
                    F.when(F.col("bad_readings") > 0, F.col("best.value")).alias("best_threshold"),
                    F.when(F.col("bad_readings") > 0, F.col("best.f1")).alias("best_f1")))


def monthly_drift(readings: DataFrame, baseline_end: str) -> DataFrame:
    """Distance of each month's values from those before ``baseline_end``, per channel.

    The distance is the largest gap between the two shares of values up to any number (that of
    Kolmogorov and Smirnov). Between two values of a month its share stands still while the baseline's
    grows, so the largest gap lies at one of the month's values or right before it.
    """
    early = F.col("day") < F.lit(baseline_end).cast("date")
    counted = (readings.withColumn("day", F.to_date("event_time")).groupBy("parameter", "value", F.trunc("day", "month").alias("month"))
               .agg(F.count_if(~early).alias("n"), F.count_if(early).alias("n_base")))
    dealt = deal_ranges(counted, "parameter", "value")
    months = dealt.where("n > 0").groupBy("parameter", "month").agg(F.sum("n").alias("readings"))
    totals = months.join(dealt.groupBy("parameter").agg(F.sum("n_base").alias("baseline_readings")), "parameter")
    dealt = running_total(dealt, ["parameter"], "value", "n_base", "base_upto")
    dealt = running_total(dealt, ["parameter", "month"], "value", "n", "upto")
    same_value = Window.partitionBy("range", "parameter", "value")
    gap = lambda n, base: F.abs(n / F.col("readings") - F.try_divide(base, F.col("baseline_readings")))
    return (dealt.withColumn("base_here", F.sum("n_base").over(same_value)).where("n > 0")
            .join(broadcast_if_small(totals), ["parameter", "month"])
            .groupBy("parameter", "month", "readings", "baseline_readings")
            .agg(F.max(F.greatest(gap(F.col("upto"), F.col("base_upto")),
                                  gap(F.col("upto") - F.col("n"), F.col("base_upto") - F.col("base_here")))).alias("drift")))
