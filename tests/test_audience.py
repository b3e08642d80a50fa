"""Attendance and similar audiences, over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from linkmart.plans.audience import audience_overlap, build_attendance
from linkmart.session import HadoopFS, run_dir
from linkmart.sources.tables import published_path

DAY, OTHER_DAY = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
SCANS = "scan_id long, client string, performer string, event_date date, scanned_at timestamp_ntz, received_at timestamp_ntz"


def at(minute):
    return dt.datetime(2020, 1, 1, 20, minute)


def test_every_scan_is_accepted_or_rejected_once(spark):
    scans = spark.createDataFrame(
        [
            (1, " Ann@x ", "Owls", DAY, at(5), at(6)),
            (1, "bob@x", "Owls", DAY, at(1), at(9)),
            (2, "ann@x", "Owls", DAY, at(3), at(7)),
            (3, "eve@x", "Owls", DAY, at(3), at(7)),
            (4, "ann@x", "owls", DAY, at(3), at(7)),
            (5, "eve@x", "Owls", OTHER_DAY, at(3), at(7)),
        ],
        SCANS,
    )
    fans = spark.createDataFrame([("ann@x",), ("bob@x",)], "e_mail string")
    concerts = spark.createDataFrame([("Owls", DAY)] * 2, "performer string, event_date date")
    out = run_dir(spark, "test_audience")
    for _ in range(2):
        rows = build_attendance(scans, fans, concerts, out).collect()
        assert [tuple(r) for r in rows] == [("ann@x", "Owls", DAY, at(3), 2)]
    stored = published_path(spark, out, "audience")
    rejects = spark.read.parquet(f"{stored}/rejects").select("scan_id", "missing").collect()
    assert dict(map(tuple, rejects)) == {3: "fan", 4: "concert", 5: "both"}
    counts = spark.read.parquet(f"{stored}/counts").collect()
    assert dict(map(tuple, counts)) == {"accepted": 2, "fan": 1, "concert": 1, "both": 1}
    assert len(HadoopFS(spark, out).list_names(f"{out}/audience/_commits")) == 2


def test_parts_of_a_frequent_client_lose_no_pair(spark):
    seen = [(c, p) for c, performers in {"a": "STUVWXYZ", "b": "STU", "c": "Z", "d": "ST"}.items() for p in performers]
    rows = spark.createDataFrame(seen + seen, "client string, performer string")
    audiences = {p: {c for c, q in seen if q == p} for _, p in seen}
    want = []
    for name, own in audiences.items():
        alike = [(-len(own & a) / len(own | a), other, len(own & a)) for other, a in audiences.items() if other != name and own & a]
        want += [(name, i, other, n, -s) for i, (s, other, n) in enumerate(sorted(alike)[:5], 1)]
    for part in (1, 3, 500):
        assert sorted(map(tuple, audience_overlap(rows, part=part).collect())) == sorted(want)


def test_pairs_of_performers_are_not_shuffled(spark):
    rows = spark.createDataFrame([("a", "S"), ("a", "T"), ("b", "T")], "client string, performer string")
    plan = audience_overlap(rows)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(one#" in plan and not re.search(r"hashpartitioning\(one#\w+, two#", plan)
