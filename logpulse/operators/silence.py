"""Services that stopped logging, and whether their silence is unusual.

A silent minute has no log rows and so no feature vector; for the models it is a vector
of seven zeros.  These zeros are never stored: a run of them is the gap between two vectors, and a
training history is filled up with zeros only inside the group that fits it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import MICROS, as_timestamp, confidence
from logpulse.operators.detector import ServiceDetector
from logpulse.operators.forest import FEATURES, GLOBAL_HOUR, python_partitions
from logpulse.operators.history import GLOBAL_CAP, MIN_POINTS
from logpulse.operators.scoring import MIN_CONFIDENCE
from logpulse.session import ship_package

#: The status panel shows a service as down after so many minutes.
LEAST_MINUTES = 5
#: Models are fitted after so many minutes of a service, then every REFIT_MINUTES.
FIRST_FITS = (MIN_POINTS, 60, 360, 1440)
REFIT_MINUTES = 7 * 1440

_RUN = "service string, silent_from timestamp, silent_until timestamp, minutes bigint, ongoing boolean"


def _minute(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (60 * MICROS)).cast("long")


def silent_runs(vectors: DataFrame, least_minutes: int = LEAST_MINUTES) -> DataFrame:
    """Unbroken runs of minutes without a vector, from a service's first vector to the latest one of any service.

    Returns service, silent_from, silent_until, minutes, ongoing (true if the latest vector's minute is silent too),
    first_minute (of the service, since 1970) and n_before, the number of minutes from there to the run.
    """
    latest = vectors.agg(F.max("window_end")).first()[0]
    end = as_timestamp(latest) if latest else F.lit(None).cast("timestamp")
    service = Window.partitionBy("service")
    following = F.lead("window_start").over(service.orderBy("window_start"))
    runs = vectors.select("service", F.col("window_end").alias("silent_from"), following.alias("following"),
                          _minute(F.min("window_start").over(service)).alias("first_minute"))
    runs = runs.withColumn("silent_until", F.coalesce("following", end)) \
        .withColumn("minutes", _minute(F.col("silent_until")) - _minute(F.col("silent_from")))
    return runs.where(F.col("minutes") >= least_minutes).select(
        "service", "silent_from", "silent_until", "minutes", F.col("following").isNull().alias("ongoing"), "first_minute",
        (_minute(F.col("silent_from")) - F.col("first_minute")).alias("n_before"))


def _last_fit(n: Column, refit_minutes: int) -> Column:
    """The last fit after at most n minutes; 0 if there is none yet."""
    last = F.lit(0)
    for first in FIRST_FITS:
        last = F.when(n >= first, first).otherwise(last)
    return F.greatest(last, F.floor(n / refit_minutes) * refit_minutes).cast("long")


def _fits_with(n: Column, refit_minutes: int) -> Column:
    """The fits that have the n-th minute in their history."""
    upcoming, until = F.ceil(n / refit_minutes) * refit_minutes, n + GLOBAL_CAP - 1
    regular = F.when(upcoming <= until, F.sequence(upcoming, until, F.lit(refit_minutes).cast("long")))
    early = F.filter(F.array(*[F.lit(first).cast("long") for first in FIRST_FITS]), lambda fit: fit.between(n, until))
    return F.array_distinct(F.concat(early, F.coalesce(regular, F.array().cast("array<bigint>"))))


def _judge(runs: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """Score the runs of one service that follow one fit, by models fitted on the minutes up to it."""
    if runs.empty:
        return pd.DataFrame(columns=["service", "silent_from", "silent_until", "minutes", "ongoing", "raw_score"])
    fit_at, first_minute = int(runs["fit_at"].iloc[0]), int(runs["first_minute"].iloc[0])
    if not fit_at:
        return runs.assign(raw_score=None)
    size = min(fit_at, GLOBAL_CAP)
    history = np.zeros((size, len(FEATURES)))
    history[vectors["n"].to_numpy(int) - (fit_at - size) - 1] = vectors[FEATURES].to_numpy(float)
    detector = ServiceDetector(runs["service"].iloc[0], fit_at - size)
    detector.remember(history, (first_minute + fit_at - size + np.arange(size)) // 60 % 24)
    detector.fit(GLOBAL_HOUR)
    silence, by_hour = np.zeros((1, len(FEATURES))), {}
    overall, lowest = detector.scores(GLOBAL_HOUR, silence)[0], []
    for start, minutes in zip(first_minute + runs["n_before"], runs["minutes"]):
        hours = range(start // 60, min((start + minutes - 1) // 60, start // 60 + 23) + 1)
        for hour in {hour % 24 for hour in hours} - by_hour.keys():
            detector.fit(hour)
            by_hour[hour] = detector.scores(hour, silence)[0]
        lowest.append(np.fmin(overall, np.fmin.reduce([by_hour[hour % 24] for hour in hours])))
    return runs.assign(raw_score=lowest)


def detect_silence(vectors: DataFrame, least_minutes: int = LEAST_MINUTES, refit_minutes: int = REFIT_MINUTES) -> DataFrame:
    """Silent runs of every service, scored by models fitted before the run began.

    Returns service, silent_from, silent_until, minutes, ongoing, raw_score, confidence and is_alert.

    `vectors` are the minute vectors of all services.  The models are those of the detector, fitted on the latest
    minutes of a service, silent ones included.  They are fitted after 20 minutes, an hour, six hours and a day, and then every
    `refit_minutes`; a run is judged by the last fit before it.  raw_score is the lowest decision
    value of the run's minutes, and null for a run within a service's first 20 minutes.

    A group of the fit holds one service's vectors of at most a day, and its runs up to the next fit.
    """
    ship_package(vectors.sparkSession)
    runs = silent_runs(vectors, least_minutes).withColumn("fit_at", _last_fit(F.col("n_before"), refit_minutes))
    number = _minute(F.col("window_end")) - F.min(_minute(F.col("window_start"))).over(Window.partitionBy("service"))
    history = vectors.withColumn("n", number).select(
        "service", F.explode(_fits_with(F.col("n"), refit_minutes)).alias("fit_at"), "n", *FEATURES)
    # Fitting takes long on little data: keep adaptive execution from putting all groups into few tasks.
    runs, history = [df.repartition(python_partitions(vectors), "service", "fit_at") for df in (runs, history)]
    scored = runs.groupBy("service", "fit_at").cogroup(history.groupBy("service", "fit_at")).applyInPandas(
        lambda left, right: _judge(left, right)[["service", "silent_from", "silent_until", "minutes", "ongoing", "raw_score"]],
        f"{_RUN}, raw_score double")
    sure = confidence(F.col("raw_score"))
    return scored.withColumn("confidence", sure).withColumn(
        "is_alert", F.coalesce((F.col("raw_score") < 0) & (sure >= MIN_CONFIDENCE), F.lit(False)))


def silence_alerts(found: DataFrame, least_minutes: int = LEAST_MINUTES) -> DataFrame:
    """Detections for the anomaly table: no logs, at the time when the silence had lasted `least_minutes`."""
    after = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(least_minutes))
    none = [F.lit(0).cast("long").alias(name) for name in ("error_count", "warn_count", "total_logs")]
    return found.where("is_alert").select(
        (F.col("silent_from") + after).alias("detected_at"), "service", "confidence", "raw_score", *none,
        F.lit(0.0).alias("error_ratio"), F.lit(0).cast("long").alias("unique_hosts"))
