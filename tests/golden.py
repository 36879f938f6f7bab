"""A hand-worked day of polls at one stop, with its expected results.

Six polls of stop 22009 on Monday 2026-03-30 (made up for the tests).  Each slot is
written ETA/Load; '-' is an empty slot and 'soon' is literal unreadable text.
"""

from __future__ import annotations

import datetime as dt

from busdrift.sources import schemas

DAY = "2026-03-30"
POLLS = {
    "08:00:00": [("10", "OPA", "08:03:30/SEA", "08:10:00/SDA", "08:20:00/LSD"),
                 ("9", "OPB", "08:20:00/SDA", "-", "-"),
                 ("9A", "OPA", "-", "soon/", "-")],
    "08:02:00": [("10", "OPA", "08:04:00/SEA", "08:13:00/SDA", "08:21:00/LSD"),
                 ("9", "OPB", "08:05:00/SEA", "-", "-")],
    "08:04:00": [("10", "OPA", "08:15:00/SDA", "08:36:00/SEA", "-")],
    "08:06:20": [("10", "OPA", "08:12:00/SEA", "-", "-")],
    "08:08:00": [("10", "OPA", "-", "-", "-")],
    "08:10:00": [("10", "OPA", "08:09:30/XYZ", "08:25:00/SEA", "-")],
}


def slot(text: str):
    if text == "-":
        return {"EstimatedArrival": "", "Load": "", "Monitored": None,
                "Latitude": None, "Longitude": None}
    eta, load = text.split("/")
    if ":" in eta:
        eta = f"{DAY}T{eta}.000"
    return {"EstimatedArrival": eta, "Load": load, "Monitored": "1",
            "Latitude": "1.34", "Longitude": "103.70"}


def poll_rows(stop: str = "22009", extra: list | None = None):
    rows = []
    for hms, services in POLLS.items():
        name = f"{stop}/{DAY}_{hms.replace(':', '-')}.json"
        svcs = [{"ServiceNo": s, "Operator": o, "NextBus": slot(a), "NextBus2": slot(b),
                 "NextBus3": slot(c)} for s, o, a, b, c in services]
        rows.append({"source_file": name, "ingestion_timestamp": f"{DAY}T{hms}",
                     "bus_stop_code": stop,
                     "file_mtime": dt.datetime.fromisoformat(f"{DAY} {hms}") + dt.timedelta(seconds=2),
                     "data": {"Services": svcs}})
    return rows + (extra or [])


def polls_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else poll_rows(), schemas.POLLS)


# Expected KPI rows: (service, operator) -> the twelve measures in order.
KPIS = {
    ("10", "OPA"): (5, 4.33, 17.0, 0.5, 2.6, 1.55, 50.0, -0.75, 6.5, 13.33, 20.0, "high"),
    ("9", "OPB"): (2, 11.5, None, 0.0, 0.0, 0.0, 75.0, -10.0, None, 0.0, 16.67, "medium"),
    ("9A", "OPA"): (1, None, None, 0.0, 0.0, 0.0, 100.0, None, None, 0.0, 0.0, "low"),
}

# Expected matching per (service, poll): eta list, elapsed, shift, expected, drift,
# capped, delay, on-time (lists are buses 1 and 2).
MATCHING = {
    ("10", "08:00:00"): ([3.5, 10, 20], None, 0, [None, None], [None, None], [None, None], [0, 0], [1, 1]),
    ("10", "08:02:00"): ([2, 11, 19], 2, 0, [1.5, 8], [0.5, 3], [0.5, 3], [0.5, 3], [1, 0]),
    ("10", "08:04:00"): ([11, 32, None], 2, 1, [9, 17], [2, 15], [2, 10], [2, 10], [1, 0]),
    ("10", "08:06:20"): ([5.67, None, None], 2.33, 0, [8.67, 29.67], [-3, None], [-3, None], [0, 0], [0, 0]),
    ("10", "08:10:00"): ([-0.5, 15, None], 3.67, 0, [2, None], [-2.5, None], [-2.5, None], [0, 0], [0, 1]),
    ("9", "08:00:00"): ([20, None, None], None, 0, [None, None], [None, None], [None, None], [0, 0], [1, 1]),
    ("9", "08:02:00"): ([3, None, None], 2, 0, [18, None], [-15, None], [-10, None], [0, 0], [0, 1]),
    ("9A", "08:00:00"): ([None, None, None], None, 0, [None, None], [None, None], [None, None], [0, 0], [1, 1]),
}
