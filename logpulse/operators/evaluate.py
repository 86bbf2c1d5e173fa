"""Score stored detections against known incidents.

Matching is an interval join.  Incident windows are cut into hour buckets and
joined to detections on (service, bucket) before the exact time test, so a
service with many detections is never paired with every one of its incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import MICROS

INCIDENT_COLUMNS = ["incident_id", "scenario", "target_service", "description", "scenario_start",
                    "total_cycles", "cycle_seconds"]
MATCH_COLUMNS = ["incident_id", "scenario", "target_service", "scenario_start", "detected_at",
                 "confidence", "error_count", "error_ratio"]
BUCKET_SECONDS = 3600


def incident_windows(incidents: DataFrame) -> DataFrame:
    """Incidents with their watch window [start cut to the second, start + cycles * seconds]."""
    start = F.date_trunc("second", "scenario_start")
    end = F.timestamp_micros(F.unix_micros("scenario_start")
                             + F.col("total_cycles").cast("long") * F.col("cycle_seconds") * MICROS)
    return incidents.withColumn("window_start", start).withColumn("window_end", end)


def _bucket(ts, seconds: int):
    return F.floor(F.unix_seconds(ts) / seconds).cast("long")


def _by_bucket(windows: DataFrame, start: str, end: str, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per window and time bucket that it touches, as an equality key for joins."""
    first, last = _bucket(F.col(start), seconds), _bucket(F.col(end), seconds)
    return windows.withColumn("__bucket", F.explode(F.sequence(first, last)))


def match_detections(incidents: DataFrame, anomalies: DataFrame,
                     bucket_seconds: int = BUCKET_SECONDS, keep_all: bool = False) -> DataFrame:
    """(incident, detection) pairs inside the incident's window; unmatched incidents once with nulls."""
    windows = incident_windows(incidents)
    exploded = _by_bucket(windows, "window_start", "window_end", bucket_seconds)
    detections = anomalies.select(
        F.col("service").alias("__service"), F.col("detected_at"), "confidence", "error_count",
        "error_ratio", _bucket(F.col("detected_at"), bucket_seconds).alias("__bucket"))
    cond = ((exploded["target_service"] == detections["__service"])
            & (exploded["__bucket"] == detections["__bucket"])
            & detections["detected_at"].between(exploded["window_start"], exploded["window_end"]))
    matched = exploded.join(detections, cond, "inner").drop("__service", "__bucket")
    unmatched = (windows.join(matched.select("incident_id").distinct(), "incident_id", "left_anti")
                 .select(*windows.columns,
                         *[F.lit(None).cast(t).alias(c) for c, t in
                           [("detected_at", "timestamp"), ("confidence", "double"),
                            ("error_count", "bigint"), ("error_ratio", "double")]]))
    pairs = matched.select(*windows.columns, "detected_at", "confidence", "error_count",
                           "error_ratio").unionByName(unmatched)
    return pairs if keep_all else pairs.select(*MATCH_COLUMNS)


def incident_scorecard(matches: DataFrame) -> DataFrame:
    """Per incident: detected, cycles to detect and distinct-confidence statistics.

    `matches` is match_detections(..., keep_all=True) output.
    """
    agg = matches.groupBy("incident_id").agg(
        *[F.any_value(c).alias(c) for c in INCIDENT_COLUMNS[1:]],
        F.min("detected_at").alias("__first"),
        F.count_distinct("confidence").alias("__n"),
        F.expr("avg(DISTINCT confidence)").alias("__avg"),
        F.max("confidence").alias("__max"))
    detected = F.col("__first").isNotNull()
    delay = (F.unix_micros("__first") - F.unix_micros("scenario_start")) / MICROS
    cycles = F.greatest(F.lit(1), F.ceil(delay / F.col("cycle_seconds")))
    return agg.select(
        *INCIDENT_COLUMNS, detected.alias("detected"),
        F.when(detected, cycles).cast("int").alias("cycles_to_detect"),
        F.when(detected, F.col("__n")).otherwise(F.lit(0)).cast("bigint").alias("detection_count"),
        F.when(detected, F.bround("__avg", 1)).otherwise(F.lit(0.0)).alias("avg_confidence"),
        F.when(detected, F.bround("__max", 1)).otherwise(F.lit(0.0)).alias("max_confidence"))


def detection_summary(scorecard: DataFrame) -> DataFrame:
    """Incidents scored, detected, missed and the detection rate (one row)."""
    agg = scorecard.agg(F.count(F.lit(1)).alias("total_scenarios"),
                        F.count_if(F.col("detected")).alias("passed"))
    rate = F.coalesce(F.bround(F.try_divide(F.col("passed"), F.col("total_scenarios")) * 100, 1),
                      F.lit(0.0))
    return agg.select(F.col("total_scenarios").cast("bigint"), F.col("passed").cast("bigint"),
                      (F.col("total_scenarios") - F.col("passed")).cast("bigint").alias("missed"),
                      rate.cast("double").alias("detection_rate"))


def threshold_tuning(incidents: DataFrame, anomalies: DataFrame,
                     thresholds: tuple[int, ...] = tuple(range(0, 101, 5))) -> DataFrame:
    """Per service and confidence threshold: alerts, false alarms, incidents and those detected.

    Every detection gets `reached`, the number of thresholds that its confidence
    meets.  Facts are counted by (service, reached) first, so only these few
    counts are repeated for every threshold, not the detections.  Equal
    detections count once.
    """
    levels = F.array(*[F.lit(t) for t in thresholds])
    found = anomalies.distinct().select(
        "service", "detected_at", _bucket(F.col("detected_at"), BUCKET_SECONDS).alias("bucket"),
        F.size(F.filter(levels, lambda t: F.col("confidence") >= t)).alias("reached"))
    windows = _by_bucket(incident_windows(incidents), "window_start", "window_end").select(
        "incident_id", "target_service", "window_start", "window_end", "__bucket")
    inside = ((F.col("service") == F.col("target_service")) & (F.col("bucket") == F.col("__bucket"))
              & F.col("detected_at").between(F.col("window_start"), F.col("window_end")))
    caught = (windows.join(found, inside).groupBy("incident_id", "target_service")
              .agg(F.max("reached").alias("reached")))
    everywhere = F.lit(len(thresholds)).alias("reached")
    counts = ["alerts", "false_alarms", "incidents", "detected"]

    def facts(rows: DataFrame, service: str, reached, counted: str | None) -> DataFrame:
        return rows.select(F.col(service).alias("service"), reached,
                           *[F.lit(int(c == counted)).alias(c) for c in counts])

    every = (facts(found, "service", F.col("reached"), "alerts")
             .union(facts(found.select("service").distinct(), "service", everywhere, None))
             .union(facts(found.join(windows, inside, "left_anti"), "service", F.col("reached"), "false_alarms"))
             .union(facts(incidents.select("incident_id", "target_service").distinct(), "target_service",
                          everywhere, "incidents"))
             .union(facts(caught, "target_service", F.col("reached"), "detected")))
    summed = every.where("reached > 0").groupBy("service", "reached").agg(*[F.sum(c).alias(c) for c in counts])
    return (summed.select("service", F.explode(F.slice(levels, F.lit(1), F.col("reached"))).alias("min_confidence"), *counts)
            .groupBy("service", "min_confidence").agg(*[F.sum(c).alias(c) for c in counts]))


def incident_log_report(incidents: DataFrame, logs: DataFrame) -> DataFrame:
    """Per incident: log rows and errors of its service during the fault and in an equal span before.

    Incidents without logs are kept with counts of 0.  The most frequent error
    message comes from counts per message; ties go to the lowest text.
    """
    length = F.col("total_cycles").cast("long") * F.col("cycle_seconds") * MICROS
    begin = F.unix_micros("scenario_start")
    spans = incidents.select("incident_id", "target_service", "scenario_start",
                             F.timestamp_micros(begin - length).alias("before"),
                             F.timestamp_micros(begin + length).alias("end"))
    rows = logs.select("service", "timestamp", "user_id", F.col("level").eqNullSafe("ERROR").alias("error"), "message",
                       _bucket(F.col("timestamp"), BUCKET_SECONDS).alias("bucket"))
    seen = (_by_bucket(spans, "before", "end")
            .join(rows, (F.col("target_service") == F.col("service")) & (F.col("__bucket") == F.col("bucket"))
                  & (F.col("timestamp") >= F.col("before")) & (F.col("timestamp") < F.col("end")))
            .withColumn("during", F.col("timestamp") >= F.col("scenario_start")))
    fault = F.col("during") & F.col("error")
    totals = seen.groupBy("incident_id").agg(
        F.count_if("during").alias("logs"), F.count_if(fault).alias("errors"),
        F.count_if(~F.col("during")).alias("baseline_logs"),
        F.count_if(~F.col("during") & F.col("error")).alias("baseline_errors"),
        F.min(F.when(fault, F.col("timestamp"))).alias("first_error_at"),
        F.count_distinct(F.when(fault, F.nullif("user_id", F.lit("")))).alias("affected_users"))
    top = (seen.where(fault).groupBy("incident_id", "message").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("incident_id").agg(F.min(F.struct(-F.col("n"), "message")).alias("top"))
           .select("incident_id", F.col("top.message").alias("top_message"),
                   (-F.col("top.col1")).alias("top_message_count")))
    counts = ["logs", "errors", "baseline_logs", "baseline_errors"]
    zero = {c: 0 for c in [*counts, "affected_users", "top_message_count"]}
    return (incidents.select("incident_id", "scenario", "target_service", "scenario_start")
            .join(totals, "incident_id", "left").join(top, "incident_id", "left").fillna(zero)
            .select("incident_id", "scenario", "target_service", "scenario_start", *counts,
                    "first_error_at", "affected_users", "top_message", "top_message_count"))


def incident_spread(incidents: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per incident and service with detections in its window: when they began, and their place in the order.

    `already_alerting` marks services that had detections in an equal span before the window, too.
    Equal detections count once.
    """
    length = F.col("total_cycles").cast("long") * F.col("cycle_seconds") * MICROS
    windows = incident_windows(incidents).withColumn(
        "before", F.timestamp_micros(F.unix_micros("window_start") - length))
    found = anomalies.distinct().select("service", "detected_at", "confidence",
                                        _bucket(F.col("detected_at"), BUCKET_SECONDS).alias("bucket"))
    during = F.col("detected_at") >= F.col("window_start")
    spread = (_by_bucket(windows, "before", "window_end")
              .join(found, (F.col("__bucket") == F.col("bucket"))
                    & F.col("detected_at").between(F.col("before"), F.col("window_end")))
              .groupBy("incident_id", "target_service", "service").agg(
                  F.min(F.when(during, F.col("detected_at"))).alias("first_alert_at"),
                  F.count_if(during).alias("detections"),
                  F.max(F.when(during, F.col("confidence"))).alias("max_confidence"),
                  F.bool_or(~during).alias("already_alerting"))
              .where("detections > 0"))
    order = Window.partitionBy("incident_id").orderBy("first_alert_at", "service")
    return spread.select("incident_id", "service", (F.col("service") == F.col("target_service")).alias("is_target"),
                         F.row_number().over(order).alias("position"), "first_alert_at", "detections",
                         "max_confidence", "already_alerting")


def write_report(scorecard: DataFrame, summary: DataFrame, settings: dict[str, object],
                 path: str) -> None:
    """JSON report: `summary/` holds settings and summary, `scorecard/` one line per incident."""
    settings_col = F.struct(*[F.lit(v).alias(k) for k, v in settings.items()])
    (summary.select(settings_col.alias("settings"), F.struct(*summary.columns).alias("summary"))
     .coalesce(1).write.mode("errorifexists").json(f"{path}/summary"))
    scorecard.write.mode("errorifexists").json(f"{path}/scorecard")
