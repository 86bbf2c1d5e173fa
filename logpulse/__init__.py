"""logpulse: log analytics and anomaly detection as Spark DataFrame jobs.

The package turns raw client log posts and landing-stream records into a
day-partitioned log table, answers search and dashboard queries over it,
derives per-service feature vectors, fits isolation forests per service and
per hour of day, turns their scores into alerts and scores the alerts against
known incidents.  Every operator is a function from DataFrames to DataFrames,
so the same code runs in batch jobs and in Structured Streaming.

Layout:
    sources/    declared schemas and readers for the stored tables
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame transformations
    plans/      named jobs over a folder of tables, with their defaults
    streaming/  Structured Streaming jobs built from the same operators
"""

__all__ = ["session"]
