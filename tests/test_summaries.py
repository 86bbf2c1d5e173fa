"""Long-term summaries against exact counts; the log rows are made up."""

import datetime as dt
import os
import random
from collections import defaultdict

from logpulse.plans import summaries
from logpulse.sources.schemas import LOG_SCHEMA
from logpulse.sources.tables import read_logs
from tests.helpers import utc


def exact(rows):
    found = defaultdict(lambda: [0, 0, 0, set(), set(), set()])
    last = max(r[0].date() for r in rows)
    for at, level, service, host, _, message, _, user in rows:
        for days in summaries.SPANS:
            for later in range(days):
                day = at.date() + dt.timedelta(days=later)
                if day <= last:
                    own = found[service, day, days]
                    own[0] += 1
                    own[1] += level == "ERROR"
                    own[2] += level == "WARN"
                    own[3].add(host)
                    own[4].add(message)
                    own[5].update({user} - {None, ""})
    return found


def check(found, rows):
    truth = exact(rows)
    assert {(r["service"], r["day"], r["days"]) for r in found} == truth.keys() and len(found) == len(truth)
    for r in found:
        own = truth[r["service"], r["day"], r["days"]]
        assert [r["total_logs"], r["error_count"], r["warn_count"]] == own[:3]
        for name, values in zip(("hosts", "msgs", "users"), own[3:]):
            assert abs(r[f"unique_{name}_est"] - len(values)) <= 0.1 * len(values)


def test_batches_late_rows_and_reruns_add_up(spark, scratch):
    rng, path = random.Random(1), scratch("summaries")
    rows = [(utc(2026, 6, 1) + dt.timedelta(minutes=rng.randrange(60_000)), rng.choice(["ERROR", "WARN", "INFO", "error"]),
             rng.choice(["a", "A"]), rng.choice(["", "h1", "h2"]), "p", f"m{rng.randrange(900)}", "", rng.choice(["", None, "u1", "u2"]))
            for _ in range(3000)]
    for batch, part in (("1", rows[:2000]), ("2", rows[2000:]), ("1", rows[:2000])):
        summaries.add_logs(spark.createDataFrame(part, LOG_SCHEMA), path, batch)
    check(summaries.span_metrics(spark.read.parquet(path)).collect(), rows)


def test_stored_logs(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in read_logs(spark, tables).collect()]
    check(summaries.long_term_metrics(spark, tables).collect(), rows)
