"""Profile parsing, strict validation and upserts against a plain-Python
restatement of the rules, plus the idempotence law."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from glasshouse.operators import profiles as pr
from glasshouse.operators import sampling
from glasshouse.plans import profiles
from glasshouse.sources.tables import read_table
from tests import brute
from tests.compare import normalize, spark_rows


def _events(spark, tables):
    return [(r.event_id, r.received_at, r.payload) for r in read_table(spark, tables, "profile_events").collect()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = [(e, t, *[x for x in [brute.lenient_profile(p)[0]]], *brute.lenient_profile(p)[1])
                for e, t, p in _events(spark, tables)]
    assert normalize(spark_rows(profiles.run_parse_profile_events(spark, tables))) == normalize(expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validate_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = []
    for e, _, p in _events(spark, tables):
        pid, ok, reason, missing = brute.strict_profile(p)
        expected.append((e, pid, ok, reason, missing))
    assert normalize(spark_rows(profiles.run_validate_profile_events(spark, tables))) == normalize(expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    current = [tuple(r) for r in read_table(spark, tables, "profiles").collect()]
    expected = brute.upsert(current, _events(spark, tables))
    assert normalize(spark_rows(profiles.run_upsert_profiles(spark, tables))) == normalize(expected)


def test_upsert_is_idempotent_and_erases(spark, sf0001):
    current = read_table(spark, sf0001, "profiles")
    events = read_table(spark, sf0001, "profile_events")
    once = pr.upsert_profiles(current, events)
    twice = pr.upsert_profiles(once, events)
    assert normalize(spark_rows(once)) == normalize(spark_rows(twice))
    # Made-up accounts: a later login without a picture erases the stored one.
    base = spark.createDataFrame([("7", "a@x", True, "A B", "A", "B", "pic", "ko")], current.schema)
    t = dt.datetime(2024, 5, 1)
    ev = spark.createDataFrame([
        (1, t, '{"id": "7", "email": "a@x", "verified_email": true, "name": "A B", "given_name": "A", "picture": null}'),
        (2, t - dt.timedelta(days=1), '{"id": "7", "email": "old@x"}'),
        (3, t, '{"id": "8", "email": "c@x"'),
    ], events.schema)
    rows = {r.id: r for r in pr.upsert_profiles(base, ev).collect()}
    assert set(rows) == {"7"}
    assert rows["7"].picture is None and rows["7"].family_name == "" and rows["7"].email == "a@x"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_brute_force(spark, request, which, monkeypatch):
    monkeypatch.setattr(sampling, "_BUCKET_BITS", 4)  # buckets of 16 logins
    tables = request.getfixturevalue(which)
    found = profiles.run_profile_history(spark, tables)
    assert normalize(spark_rows(found)) == normalize(brute.history(_events(spark, tables)))
    assert found.schema["login_count"].dataType.simpleString() == "bigint"


def test_history_ends_with_the_stored_profile(spark, sf001):
    events = read_table(spark, sf001, "profile_events")
    last = pr.profile_history(events).where("valid_to is null").select(*brute.PROFILE_KEYS)
    stored = pr.upsert_profiles(read_table(spark, sf001, "profiles").limit(0), events)
    assert normalize(spark_rows(last)) == normalize(spark_rows(stored))


def test_history_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BUCKET_BITS", 1)  # buckets of two logins
    t = dt.datetime(2024, 5, 1)
    # Made-up logins: null and '' differ, a change back counts, two changes within one second.
    names = ["a", "a", "a", "a", "a", None, "", "", "a", "b"]
    payloads = [json.dumps({"id": "7", "name": n}) for n in names]
    events = spark.createDataFrame([(i, t + dt.timedelta(seconds=min(i, 8)), p) for i, p in enumerate(payloads)],
                                   "event_id long, received_at timestamp_ntz, payload string")
    found = [(r.version, r.name, r.valid_from.second, r.valid_to and r.valid_to.second, r.login_count)
             for r in pr.profile_history(events).orderBy("version").collect()]
    assert found == [(1, "a", 0, 5, 5), (2, None, 5, 6, 1), (3, "", 6, 8, 2), (4, "a", 8, 8, 1), (5, "b", 8, None, 1)]


# Made-up payloads: repeated keys, text around the object, and broken JSON.
PAYLOADS = [
    '{"id":"1","id":"2"}', '{"id":"1","id":null}', '{"verified_email":true,"id":"1","verified_email":"x"}',
    '{"id":"1","hd":{"a":1,"a":2}}', '{"id":"1"} x', '{"id":"1"},{"id":"2"}', '{"id":"1"}]', '{"id":"1","hd":[1', "{'id':'1'}",
    '[{"id":"1"}]', "null", "5", '"x"', "", " ", ' {"id":"7"} ', "{}", '{"id":"1",}', '{"id":01}', '{"id":"a\nb"}', None,
]


def test_payload_shapes(spark):
    t = dt.datetime(2024, 5, 1)
    events = spark.createDataFrame([(i, t, p) for i, p in enumerate(PAYLOADS)], "event_id long, received_at timestamp_ntz, payload string")
    lenient = [(i, t, brute.lenient_profile(p)[0], *brute.lenient_profile(p)[1]) for i, p in enumerate(PAYLOADS)]
    assert normalize(spark_rows(pr.parse_profile_events(events))) == normalize(lenient)
    strict = [(i, *brute.strict_profile(p)) for i, p in enumerate(PAYLOADS)]
    assert normalize(spark_rows(pr.validate_profile_events(events))) == normalize(strict)
