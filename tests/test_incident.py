"""The planted-incident scenario, end to end: score, detect, report."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from callscope.plans import anomaly as A
from callscope.plans import inputs
from callscope.plans import reports as R
from callscope.sources.schemas import MEMBER_CALLS

DAY = dt.datetime(2025, 5, 19)
UTC = dt.timezone.utc


def _calls(spark, n_ordinary=2000, seed=3):
    """Made-up calls for the test: ordinary calls over opening hours, and a
    burst of 90 distressed calls from 10:00 to 14:00 that share three phrases;
    thirty of them rate highly, thirty middling and thirty low."""
    rng = np.random.default_rng(seed)
    rows = []
    minutes = rng.integers(8 * 60, 20 * 60, size=n_ordinary)
    for i, m in enumerate(minutes):
        nps, ncr = int(rng.integers(6, 11)), int(rng.integers(6, 11))
        words = ["the member asked about the cover"] + ["and the agent updated the details"] * int(rng.integers(0, 4))
        words += ["of the policy"] * int(rng.integers(0, 3))
        text = " ".join(words)
        rows.append((i, 1, DAY.replace(tzinfo=UTC), DAY + dt.timedelta(minutes=int(m)), f"{10000000 + i}",
                     f"AG{i % 40:05d}", "Service", ["cover", "claim", "billing"][i % 3], nps, ncr, 1, 300, text, None))
    distressed = ("member is furious: the private hospital gap payment for the infusion therapy was refused, "
                  "called it a stupid pathetic worthless process")
    for j in range(90):
        band = j // 30
        nps = int(rng.integers(*[(9, 11), (5, 7), (1, 3)][band]))
        ncr = int(rng.integers(*[(8, 11), (4, 7), (1, 3)][band]))
        text = distressed + " of delays" * int(rng.integers(1, 6))
        minute = int(rng.integers(10 * 60, 14 * 60))
        rows.append((100000 + j, 2, DAY.replace(tzinfo=UTC), DAY + dt.timedelta(minutes=minute),
                     f"{20000000 + j}", f"AG9{band:04d}", "Service", "claim", nps, ncr, 0, 900, text, None))
    return spark.createDataFrame(rows, MEMBER_CALLS)


def test_incident_is_found(spark):
    calls = _calls(spark)
    scored = inputs.score_calls(calls).checkpoint(eager=True)
    incident = F.col("call_id") >= 100000

    masked = {r.call_id for r in R.masked_distress_of(scored).collect()}
    assert masked == set(range(100000, 100030))

    share = R.hourly_share_of(scored.withColumn("flag", inputs.stand_in_flag()))
    peak = share.filter("flag = 1").orderBy(F.col("calls").desc()).first()
    assert 10 <= peak.hour.hour < 14

    flagged, _, _ = A.fit_detector(scored)
    j = flagged.join(scored.select("call_id", incident.alias("incident")), "call_id")
    counts = j.groupBy("incident").agg(F.sum("AnomalyFlag").alias("f"), F.count(F.lit(1)).alias("n")).collect()
    by = {r.incident: (r.f, r.n) for r in counts}
    flagged_total = by[True][0] + by[False][0]
    assert 0 < flagged_total <= 0.011 * (by[True][1] + by[False][1]) + 1
    # Flags concentrate in the incident: its flag rate is many times the rest's.
    rate_in, rate_out = by[True][0] / by[True][1], max(by[False][0], 1) / by[False][1]
    assert rate_in > 5 * rate_out
