"""Response validation and landing: against SQL, round trips, and made-up bodies."""

import datetime as dt
import json
import os
import random
import tempfile

import pytest

from busdrift.operators.observations import observations
from busdrift.plans import responses as jobs
from busdrift.sources import responses as rs
from busdrift.sources import schemas
from busdrift.sources.polls import read_envelopes
from tests.conftest import assert_same_as_sql, data_dir, rows_of

JOBS = ["arrival_response_validation", "snapshot_landing", "response_observations",
        "gated_landing_kpis", "response_latency_report"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_sql(spark, scale, job):
    d = data_dir(scale)
    assert_same_as_sql(getattr(jobs, job)(spark, d), getattr(jobs, f"{job.upper()}_SQL"), d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_round_trip(spark, scale):
    responses = jobs.responses_table(spark, data_dir(scale))
    out = os.path.join(tempfile.mkdtemp(prefix="landing-"), "landed")
    rs.land(responses, out)
    read_back = observations(read_envelopes(spark, out))
    direct = observations(rs.landed_as_polls(responses))
    assert rows_of(read_back) == rows_of(direct)


def _responses(spark, bodies):
    t = dt.datetime(2029, 10, 1, 8, 0, 0)
    rows = [(i, "01012", t, t + dt.timedelta(milliseconds=400), 1, status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_verdicts(spark):
    # made-up response bodies, one per verdict
    bodies = [(None, None), (503, "<html>503</html>"), (200, None), (200, ""),
              (200, '{"Services":[{"ServiceNo":"10"'), (200, "[1, 2]"),
              (200, '{"BusStopCode":"01012","Services":[]}'),
              (200, '{"BusStopCode":"01012","Services":[{"ServiceNo":"10"}, {"ServiceNo":"9"}]}'),
              (200, '{"BusStopCode":"01012"}')]
    got = [(r.verdict, r.service_count) for r in
           rs.check_responses(_responses(spark, bodies)).orderBy("response_id").collect()]
    assert got == [("no_response", None), ("http_error", None), ("no_body", None),
                   ("no_body", None), ("bad_json", None), ("bad_json", None), ("ok", 0),
                   ("ok", 2), ("ok", None)]


def test_landing_names_and_keeps_unknown_fields(spark):
    body = ('{"odata.metadata":"x","BusStopCode":"01012","Services":[{"ServiceNo":"10",'
            '"Operator":"OPA","NextBus":{"EstimatedArrival":"2029-10-01T08:05:00+08:00",'
            '"Monitored":1,"Load":"SEA","Feature":"WAB"}}]}')
    out = os.path.join(tempfile.mkdtemp(prefix="landing-"), "landed")
    rs.land(_responses(spark, [(200, body), (200, body)]), out)
    got = rs.read_landed(spark, out).collect()
    assert len(got) == 2
    r = got[0]
    assert (r.source_file, r.ingestion_timestamp, r.bus_stop_code, r.date) == (
        "01012/2029-10-01_08-00-00.json", "2029-10-01T08:00:00", "01012", "2029-10-01")
    assert r.data == body
    obs = observations(read_envelopes(spark, out)).collect()
    assert [(o.bus_rank, o.monitored, o.fetch_timestamp) for o in obs] == [
        (1, "1", "2029-10-01 08:00:00")] * 2


def test_damaged_bodies_are_rejected(spark):
    # made-up bodies: text after the object, a second value, broken ends, spellings that only
    # lenient readers take, and odd but whole ones
    bad = ["{'Services':[]}", '{"a":NaN}', '{"a":+INF}', '{"a":-Infinity}', '{"a":01}', '{"a":1,}', '{a:1}', '{"a":"\\x"}',
           '{"a":1} {"b":2}', '{"Services":[]} x }', '{"a":1},"<end>"', '{"a":1}] [', '"{a}"', '{"a":1', "{", "null", "{'a' 1}"]
    good = ['{"a":1}', ' \n{"Services":"none"}\t', '{"a":1,"a":2}', '{}', '{"a":"]"}']
    got = rs.check_responses(_responses(spark, [(200, b) for b in bad + good])).orderBy("response_id").collect()
    assert [r.verdict for r in got] == ["bad_json"] * len(bad) + ["ok"] * len(good)


def test_verdicts_agree_with_a_strict_parser(spark):
    def refuse(constant):
        raise ValueError(constant)

    def is_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=refuse), dict)
        except ValueError:
            return False

    # one whole body made up for the test, damaged in thousands of ways
    whole = ('{"BusStopCode":"01012","Services":[{"ServiceNo":"10","Monitored":1,"X":-1.5e+3,'
             '"NextBus":{"Load":"S\\u0045A","Rtt":null,"Ok":true}}]}')
    pick = random.Random(5)
    bodies = [whole]
    for _ in range(3000):
        text, i, c = list(whole), pick.randrange(len(whole)), pick.choice("{}[]\",:'\\ntf0+-.eE1 \n#/N")
        text[i: i + pick.randint(0, 1)] = pick.choice((c, ""))
        bodies.append("".join(text))
    want = ["ok" if is_object(b) else "bad_json" for b in bodies]
    assert 100 < want.count("ok") < 2900
    got = rs.check_responses(_responses(spark, [(200, b) for b in bodies])).orderBy("response_id").collect()
    assert [(b, r.verdict) for b, r in zip(bodies, got)] == list(zip(bodies, want))


def test_landings_add_up_and_can_be_repeated(spark):
    # made-up bodies, some with fields of a type that polls do not have
    first = _responses(spark, [(200, '{"Services":"none"}'), (200, '{"Services":[{"ServiceNo":"10","NextBus":""}]}')])
    second = _responses(spark, [(200, '{"Services":[]}')])
    out = os.path.join(tempfile.mkdtemp(prefix="landing-"), "landed")
    for responses, rows in ((first, 2), (second, 3), (first, 3)):
        rs.land(responses, out)
        assert rs.read_landed(spark, out).count() == read_envelopes(spark, out).count() == rows
    assert observations(read_envelopes(spark, out)).count() == 0
