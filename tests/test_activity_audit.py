import math

import pytest

from fleetlens.operators import activity as a
from tests.oracle import duck


def test_wait_type_percentiles_ranks(spark, sf001):
    got = {
        (r.instance_id, r.wait_type, r.day): r
        for r in a.wait_type_percentiles_job(spark, sf001).collect()
    }
    con = duck(sf001)
    groups = con.sql(
        """SELECT instance_id, wait_type, CAST(captured_at AS DATE) AS day, list(wait_duration_ms ORDER BY wait_duration_ms) AS v
           FROM (SELECT DISTINCT ON (instance_id, captured_at, waiting_task_address, blocking_task_address) *
                 FROM wait_samples ORDER BY instance_id, captured_at, waiting_task_address, blocking_task_address, received_at)
           GROUP BY ALL"""
    ).fetchall()
    assert groups and len(groups) == len(got)
    for inst, wt, day, values in groups:
        row = got[(inst, wt, day)]
        n = len(values)
        assert row.sample_count == n
        for q, est in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be a sample value"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
