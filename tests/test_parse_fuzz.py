"""Generated frame and field lines, parsed by Spark and by a plain
restatement of the rules, must agree line for line."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from glasshouse.operators import frames
from tests import brute

# Made-up keys and values for generated lines, many deliberately malformed.
KEYS = ["IsRun", "SYSFAN", "WPUMP", "LED", "Humidity", "Temperature", "Ground1", "Ground2", "ground 1",
        "HUMIDITY", "Foo", " LED", "﻿IsRun", "Ground2\t"]
VALUES = ["1", "0", "2", "-1", "+1", "x", "", "50.50 %", "22.50 *C", "22.50 °C", "nan %", "inf",
          "-Infinity *C", "1e3", ".5 %", "5.", "1d", "1_0", "99999999999", " 7 ", "1:2", " 12　"]


@st.composite
def frame_lines(draw):
    items = draw(st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(VALUES)), max_size=9))
    seps = draw(st.lists(st.sampled_from([", ", ",", ", ", ", ", " , "]), min_size=len(items), max_size=len(items)))
    line = ""
    for i, (k, v) in enumerate(items):
        line += (seps[i] if i else "") + f"{k}: {v}"
    return line


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(frame_lines(), min_size=50, max_size=120))
def test_frames_agree(spark, lines):
    df = spark.createDataFrame([("d", i, ln) for i, ln in enumerate(lines)], "device_id string, seq long, line string")
    got = {r.seq: r for r in frames.parse_frames(df).collect()}
    for i, ln in enumerate(lines):
        ok, values, _, _, _ = brute.parse_frame(ln)
        row = got[i]
        assert row.ok == ok, ln
        for c in brute.FIELDS:
            assert _same(row[c], values.get(c)), (ln, c, row[c], values.get(c))


# Made-up legacy lines, some deliberately malformed.
FIELD_LINES = ["IsRun : 1", "SYSFAN : 0", "WPUMP : 2", "LED : on", "Humidity : 40.00%", "Temperature : 22.50*C",
               "Ground1 :300", "Ground2 :", "Ground1 : x", "humidity : 1", "IsRun: 1", "", "   ", "Humidity : nan%",
               "Temperature : -inf*C", "LED : +1", "Ground2 :12:34", "SYSFAN : 1 "]


ORDER = ["IsRun", "SYSFAN", "WPUMP", "LED", "Humidity", "Temperature", "Ground1", "Ground2"]
# Made-up value spellings, valid and not, for frames in the device's key order.
FRAME_VALUES = {
    "flag": ["1", "0", "+1", "-1", "2", "x", "01", " 1 "],
    "Humidity": ["50.50 %", "40.55%", "45.0 %RH", "nan %", "1e2", "50 *C", "50.5 % x", "5.", "% 4"],
    "Temperature": ["22.50 *C", "21.7*C", "-inf *C", "22.50 °C", "22", "22.5 *Cx", "*C", "22.5 % "],
    "ground": ["500", "1024", "-3", "99999999999", "5 ", "x"],
}


@st.composite
def ordered_frames(draw):
    parts = []
    for key in ORDER:
        spelled = draw(st.sampled_from([key, key.upper(), key.lower(), " " + key, key + " "]))
        kind = "flag" if key in ORDER[:4] else key if key in FRAME_VALUES else "ground"
        value = draw(st.sampled_from(FRAME_VALUES[kind]))
        colon = draw(st.sampled_from([": ", ":", " : ", ":  "]))
        parts.append(f"{spelled}{colon}{value}")
    count = draw(st.integers(min_value=1, max_value=8))
    return ", ".join(parts[:count]) if count > 1 else parts[draw(st.integers(min_value=0, max_value=7))]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ordered_frames(), min_size=80, max_size=150))
def test_ordered_frames_agree(spark, lines):
    df = spark.createDataFrame([("d", i, ln) for i, ln in enumerate(lines)], "device_id string, seq long, line string")
    got = {r.seq: r for r in frames.parse_frames(df).collect()}
    for i, ln in enumerate(lines):
        ok, values, _, _, _ = brute.parse_frame(ln)
        row = got[i]
        assert row.ok == ok, ln
        for c in brute.FIELDS:
            assert _same(row[c], values.get(c)), (ln, c, row[c], values.get(c))
