"""Plan shape, approximate counts and the evaluation report."""

import glob
import json
import os

from pyspark.sql import functions as F

from logpulse.operators import features
from logpulse.plans import evaluation, search
from logpulse.sources.tables import read_logs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approximate_distinct_counts_within_ten_percent(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.01"))
    exact = features.window_vectors(logs, 60, None).select(
        "service", "window_start", "unique_hosts", "unique_msgs")
    approx = features.approx_feature_vectors(logs)
    joined = exact.join(approx, ["service", "window_start"])
    worst = joined.agg(
        F.max(F.abs(F.col("unique_hosts_est") - F.col("unique_hosts")) / F.col("unique_hosts")),
        F.max(F.abs(F.col("unique_msgs_est") - F.col("unique_msgs")) / F.col("unique_msgs")),
        F.min("unique_msgs_est"), F.count(F.lit(1))).first()
    assert worst[0] <= 0.1 and worst[1] <= 0.1 and worst[2] >= 1
    assert worst[3] == exact.count()


def test_detection_summary_writes_report(spark, data_dir):
    from logpulse.session import checkpoint_root
    summary = evaluation.detection_summary(spark, os.path.join(data_dir, "sf0.01")).first()
    root = checkpoint_root(spark).replace("file:", "")
    reports = sorted(glob.glob(f"{root}/logpulse/evaluation-report-*/summary/*.json"),
                     key=os.path.getmtime)
    line = json.loads(open(reports[-1]).readline())
    assert line["summary"]["total_scenarios"] == summary["total_scenarios"]
    assert "settings" in line
    cards = glob.glob(os.path.join(os.path.dirname(os.path.dirname(reports[-1])), "scorecard", "*.json"))
    rows = [json.loads(x) for f in cards for x in open(f)]
    assert len(rows) == summary["total_scenarios"]
