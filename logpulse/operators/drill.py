"""Fault drill: minutes as known kinds of outage would make them, judged by fitted models.

Each fault is a change to a service's usual minute, so the drill works on a few vectors per
service, whatever its traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.columns import binary_entropy, confidence
from logpulse.operators.forest import score_vectors
from logpulse.operators.scoring import MIN_CONFIDENCE

MINUTES = 12
#: Hour of day in which the faults happen; its seasonal model judges them, too.
HOUR = 12

#: Scenario: traffic in percent of the usual, then errors and warnings in percent of the traffic, by minute m.
SCENARIOS = {
    "error_spike": ("120", "CASE m WHEN 1 THEN 30 WHEN 2 THEN 55 ELSE 80 END", "10"),
    "silence": ("0", "0", "0"),
    "error_ratio": ("100", "50", "30"),
    "volume_storm": ("1000", "5", "20"),
    "slow_degradation": ("100", "5 + 35 * m div 12", "10 + 10 * m div 12"),
    "cascade": ("150", "70", "20"),
}


def fault_minutes(rolling: DataFrame) -> DataFrame:
    """Feature vectors of every service, scenario and minute, from the service's rolling history.

    The usual minute has the median of logs and of hosts, the lower of two middle values.  Errors are
    spread evenly over the minute and share one message; all other messages differ.
    """
    usual = rolling.groupBy("service").agg(*[
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("long").alias(name)
        for c, name in (("total_logs", "usual_logs"), ("unique_hosts", "usual_hosts"))])
    faults = F.array(*[F.struct(F.lit(name).alias("scenario"), *[F.expr(share).cast("long").alias(part) for part, share in
                                                              zip(("traffic", "errors", "warnings"), shares)])
                       for name, shares in SCENARIOS.items()])
    planned = (usual.withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(MINUTES))))
               .select("*", F.inline(faults)))
    total, errors = F.col("total_logs"), F.col("error_count")
    start = F.make_timestamp(F.lit(2000), F.lit(1), F.lit(1), F.lit(HOUR), F.col("m"), F.lit(0), F.lit("UTC"))
    distinct = total - errors + F.least(errors, F.lit(1))
    return (planned.withColumn("total_logs", F.expr("(usual_logs * traffic + 99) div 100"))
            .withColumn("error_count", F.expr("(total_logs * errors + 99) div 100"))
            .select("service", "scenario", F.col("m").alias("minute"), F.lit(HOUR).alias("hour"),
                    start.alias("window_start"), F.timestamp_add("MINUTE", F.lit(1), start).alias("window_end"),
                    "total_logs", "error_count", F.expr("total_logs * warnings div 100").alias("warn_count"),
                    F.coalesce(F.try_divide(errors.cast("double"), total.cast("double")), F.lit(0.0)).alias("error_ratio"),
                    F.least("usual_hosts", total).alias("unique_hosts"),
                    F.expr("(error_count + 5) div 6").alias("error_burst"),
                    F.coalesce(binary_entropy(distinct, total), F.lit(0.0)).alias("message_entropy")))


def fault_drill(rolling: DataFrame, models: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Score and verdict of every fault minute of the services that have a global model."""
    known = models.where("hour = -1").select("service")
    scored = score_vectors(fault_minutes(rolling).join(known, "service", "left_semi"), models)
    raw = F.least("global_score", "seasonal_score")
    sure = confidence(raw)
    return scored.select("service", "scenario", "minute", "total_logs", "error_count", "warn_count",
                         raw.alias("raw_score"), sure.alias("confidence"),
                         ((raw < 0) & (sure >= min_confidence)).alias("is_alert"))
