"""Trip chains against a direct walk of the links, and against SQL."""

import datetime as dt
import math

import pytest

from busdrift.operators.chains import prediction_errors, trip_chains
from busdrift.operators.matching import match_snapshots
from busdrift.operators.observations import observations
from busdrift.operators.snapshots import snapshots
from busdrift.plans import core, reports
from busdrift.sources.schemas import SERIES_KEY
from tests import golden
from tests.conftest import assert_same_as_sql, data_dir


def walk(matched_rows):
    """Follow the links poll by poll: slot N of a poll continues slot N + shift of the
    previous poll when both ETAs are readable; slot 3 never continues."""
    series = {}
    for r in matched_rows:
        series.setdefault(tuple(r[k] for k in SERIES_KEY), []).append(r)
    chains = []
    for key, rows in series.items():
        rows.sort(key=lambda r: (r.fetch_timestamp_ts, r.source_file))
        open_chains = {}
        for r in rows:
            etas = {n: getattr(r, f"bus{n}_eta_h") for n in (1, 2, 3)}
            shift = r.rollover_shift_1
            current = {}
            for n in (1, 2, 3):
                if etas[n] is None:
                    continue
                prev = open_chains.get(n + shift) if n <= 2 else None
                if prev is None:
                    prev = {"key": key, "first": (r.fetch_timestamp_ts, n, etas[n]), "slots": []}
                    chains.append(prev)
                prev["slots"].append((r.fetch_timestamp_ts, n, etas[n]))
                current[n] = prev
            open_chains = current
    return chains


def expected_rows(chains):
    out = []
    for c in chains:
        (p0, r0, e0), (p1, r1, e1) = c["slots"][0], c["slots"][-1]
        pred = p1 + dt.timedelta(seconds=math.floor(e1 * 6 / 10))
        out.append((*c["key"], p0, r0, p1, r1, len(c["slots"]), e0 / 100, e1 / 100, pred))
    return sorted(out, key=repr)


def _matched_rows(polls):
    return match_snapshots(snapshots(observations(polls))).collect()


def test_golden_chains(spark):
    polls = golden.polls_df(spark)
    got = sorted([tuple(r) for r in trip_chains(
        match_snapshots(snapshots(observations(polls)))).collect()], key=repr)
    assert got == expected_rows(walk(_matched_rows(polls)))
    ten = [g for g in got if g[2] == "10"]
    # bus 2 of 08:00 becomes bus 1 at 08:04 after the rollover and is followed, across
    # the empty 08:08 poll, to 08:10
    assert any(g[4] == dt.datetime(2026, 3, 30, 8, 0) and g[5] == 2 and g[7] == 1 and g[8] == 5
               and g[6] == dt.datetime(2026, 3, 30, 8, 10) for g in ten)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chains_match_walk(spark, scale):
    polls = core.polls_table(spark, data_dir(scale))
    matched = core.matched_of(polls)
    got = sorted([tuple(r) for r in trip_chains(matched).collect()], key=repr)
    assert got == expected_rows(walk(matched.collect()))


def test_prediction_errors_match_walk(spark):
    polls = core.polls_table(spark, data_dir("sf0.01"))
    matched = core.matched_of(polls)
    sums = {}
    for c in walk(matched.collect()):
        if len(c["slots"]) < 2:
            continue
        p1, _, e1 = c["slots"][-1]
        for p, _, e in c["slots"]:
            err_u = (e - e1) * 3 + int((p - p1).total_seconds()) * 5
            k = (c["key"][3], math.floor(e / 500) * 5)
            n, a, s = sums.get(k, (0, 0, 0))
            sums[k] = (n + 1, a + abs(err_u), s + err_u)

    def r(num, den):
        q = (2 * abs(num) + den) // (2 * den)
        return (-q if num < 0 else q) / 100

    want = {k: (n, r(a, 3 * n), r(s, 3 * n)) for k, (n, a, s) in sums.items()}
    got = {(x.operator, x.horizon): (x.slots, x.mean_abs_error, x.mean_error)
           for x in prediction_errors(matched).collect()}
    assert got == want


@pytest.mark.parametrize("job", ["bus_trip_chains", "prediction_error_by_horizon"])
def test_jobs_match_sql(spark, job):
    d = data_dir("sf0.01")
    assert_same_as_sql(getattr(reports, job)(spark, d), getattr(reports, f"{job.upper()}_SQL"), d)
