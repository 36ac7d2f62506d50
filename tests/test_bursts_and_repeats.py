"""Error bursts per server and repeated attendance rows, on small hand-built inputs.

Each result is compared with a plain-Python count over the same rows.
"""

from __future__ import annotations

import datetime as dt
import itertools

from tidemark.plans import server_logs, workforce
from tidemark.sources.tables import SCHEMAS


def _line(ts: str, server: str, status: int, ms: int = 40) -> str:
    return (f"{ts} [INFO] server={server} endpoint=/api/orders method=GET "
            f"status={status} response_time={ms}ms")


# (timestamp, server, status) of made-up log lines for the burst tests.
LOG_ROWS = [
    # web01: 23:58 hot, 23:59 hot, 00:00 hot on the next day -> one burst across midnight.
    ("2026-02-01 23:58:10", "web01", 500), ("2026-02-01 23:59:40", "web01", 503),
    ("2026-02-01 23:59:50", "web01", 200), ("2026-02-01 23:59:55", "web01", 404),
    ("2026-02-02 00:00:05", "web01", 500),
    # web01 later: exactly 50% is not above the threshold, so 00:10 breaks the run.
    ("2026-02-02 00:09:00", "web01", 500), ("2026-02-02 00:10:00", "web01", 500),
    ("2026-02-02 00:10:30", "web01", 200), ("2026-02-02 00:11:00", "web01", 500),
    # web02: a single hot minute, and a hot minute after a gap -> no burst of two.
    ("2026-02-01 10:00:00", "web02", 500), ("2026-02-01 10:02:00", "web02", 500),
    # web03 hot at 10:01 next to web02's minutes: servers never join runs.
    ("2026-02-01 10:01:00", "web03", 500),
    # web04: three hot minutes, then a calm one, then two hot ones -> two bursts.
    ("2026-02-03 08:00:00", "web04", 500), ("2026-02-03 08:01:00", "web04", 502),
    ("2026-02-03 08:02:00", "web04", 500), ("2026-02-03 08:03:00", "web04", 200),
    ("2026-02-03 08:04:00", "web04", 500), ("2026-02-03 08:05:00", "web04", 500),
]


def _brute_force_bursts(rows, threshold=50.0, min_minutes=2):
    minutes = {}
    for ts, server, status in rows:
        t = dt.datetime.fromisoformat(ts).replace(second=0)
        req, err = minutes.get((server, t), (0, 0))
        minutes[(server, t)] = (req + 1, err + (status >= 400))
    hot = sorted(k for k, (req, err) in minutes.items()
                 if round(err / req * 1000) / 10 > threshold)
    bursts = []
    for server, group in itertools.groupby(hot, key=lambda k: k[0]):
        run = []
        for _, t in group:
            if run and t - run[-1] != dt.timedelta(minutes=1):
                bursts.append((server, run))
                run = []
            run.append(t)
        bursts.append((server, run))
    out = []
    for server, run in bursts:
        if len(run) < min_minutes:
            continue
        req = sum(minutes[(server, t)][0] for t in run)
        err = sum(minutes[(server, t)][1] for t in run)
        out.append((server, run[0], run[-1], len(run), req, err, round(err / req * 1000) / 10))
    return sorted(out)


def test_error_bursts_match_brute_force(spark):
    lines = spark.createDataFrame(
        [("app.log", i, _line(ts, server, status)) for i, (ts, server, status) in
         enumerate(LOG_ROWS)], SCHEMAS["server_log"])
    rows = server_logs.parsed_rows(lines)
    got = sorted(tuple(r) for r in server_logs.server_error_bursts_of(rows).collect())
    expected = _brute_force_bursts(LOG_ROWS)
    assert got == expected
    assert [(r[0], r[3]) for r in got] == [("web01", 3), ("web04", 3), ("web04", 2)]
    midnight = got[0]
    assert midnight[1] == dt.datetime(2026, 2, 1, 23, 58)
    assert midnight[2] == dt.datetime(2026, 2, 2, 0, 0)


def test_error_bursts_single_minute_runs_on_request(spark):
    lines = spark.createDataFrame(
        [("app.log", i, _line(ts, server, status)) for i, (ts, server, status) in
         enumerate(LOG_ROWS)], SCHEMAS["server_log"])
    rows = server_logs.parsed_rows(lines)
    got = sorted(tuple(r) for r in
                 server_logs.server_error_bursts_of(rows, min_minutes=1).collect())
    assert got == _brute_force_bursts(LOG_ROWS, min_minutes=1)
    assert {r[0] for r in got} == {"web01", "web02", "web03", "web04"}


def test_attendance_repeats_count_copies_and_versions(spark):
    day = dt.date(2026, 2, 3)
    rows = [
        ("E1", day, "9:00", "17:00", "present"),
        ("E1", day, "9:00", "17:00", "present"),      # exact repeat
        ("E2", day, "9:00", "17:00", "present"),
        ("E2", day, "9:05", "17:00", "present"),      # conflicting reading
        ("E2", day, None, "17:00", "present"),        # null clock-in is its own reading
        ("E3", day, "9:00", "17:00", "present"),      # single row: not reported
        (None, day, "8:00", "16:00", "present"),
        (None, day, "8:00", "16:00", "present"),      # null employees group together
        ("E4", None, None, None, None),
        ("E4", None, None, None, None),               # all-null readings are one version
    ]
    attendance = spark.createDataFrame(rows, SCHEMAS["attendance"])
    got = sorted((tuple(r) for r in workforce.attendance_repeats_of(attendance).collect()),
                 key=repr)
    expected = sorted([("E1", day, 2, 1), ("E2", day, 3, 3), (None, day, 2, 1),
                       ("E4", None, 2, 1)], key=repr)
    assert got == expected
