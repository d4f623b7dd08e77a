"""Straightforward single-process restatements of the log rules, used as
brute-force references for the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import math
import re

INT_RE = re.compile(r"[+-]?[0-9]+")
FLOAT_RE = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|nan|inf|infinity)", re.I)
FIELDS = ["is_run", "sysfan", "wpump", "led", "humidity", "temperature", "ground1", "ground2"]
FRAME_KEYS = {"isrun": "is_run", "sysfan": "sysfan", "wpump": "wpump", "led": "led",
              "humidity": "humidity", "temperature": "temperature", "ground1": "ground1", "ground2": "ground2"}


def _int32(text):
    if not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def parse_frame(line):
    """(ok, values set, touched, reason, bad_item) for one frame line."""
    values, touched = {}, False
    for item in line.split(", "):
        if item.count(":") != 1:
            return False, values, touched, ("empty" if line == "" else "item_format"), (None if line == "" else item)
        k, v = item.split(":")
        key = k.strip().lower().replace(" ", "")
        raw = v.strip()
        col = FRAME_KEYS.get(key)
        if col is None:
            continue
        if col in ("is_run", "sysfan", "wpump", "led"):
            if not INT_RE.fullmatch(raw):
                return False, values, touched, "bad_value", item
            val = int(raw) != 0
        elif col in ("ground1", "ground2"):
            val = _int32(raw)
            if val is None:
                return False, values, touched, "bad_value", item
        else:
            num = raw.split("%" if col == "humidity" else "*C")[0].strip()
            if not FLOAT_RE.fullmatch(num):
                return False, values, touched, "bad_value", item
            val = float(num)
        values[col] = val
        touched = True
    return True, values, touched, None, None


def first_deliveries(rows):
    """rows: dicts of frame_log; keep the least landed_at per (device_id, seq)."""
    best = {}
    for r in rows:
        k = (r["device_id"], r["seq"])
        cand = (r["landed_at"], r["received_at"], r["line"])
        if k not in best or cand < best[k][0]:
            best[k] = (cand, r)
    return [v[1] for v in best.values()]


def local_time(received_at, clock):
    t = received_at + dt.timedelta(hours=9) if clock == "utc" else received_at
    return t.replace(microsecond=0)


def ingest_frames(frame_rows, clocks):
    """Readings rows the frame ingest writes, as tuples in READINGS order."""
    by_dev = {}
    for r in first_deliveries(frame_rows):
        by_dev.setdefault(r["device_id"], []).append(r)
    out = []
    for dev, lines in by_dev.items():
        lines.sort(key=lambda r: r["seq"])
        state = {"is_run": False, "sysfan": False, "wpump": False, "led": False,
                 "humidity": 0.0, "temperature": 0.0, "ground1": 0, "ground2": 0}
        ts = local_time(lines[0]["received_at"], clocks.get(dev))
        idx = 0
        for r in lines:
            ok, values, touched, _, _ = parse_frame(r["line"])
            state.update(values)
            if touched:
                ts = local_time(r["received_at"], clocks.get(dev))
            if ok:
                idx += 1
                h, t = state["humidity"], state["temperature"]
                out.append((dev, idx, True, state["sysfan"], state["wpump"], state["led"],
                            None if math.isnan(h) else h, None if math.isnan(t) else t,
                            state["ground1"], state["ground2"], ts, ts, None, ts.date()))
    return out


def reject_frames(frame_rows, clocks):
    out = []
    for r in first_deliveries(frame_rows):
        ok, _, _, reason, bad = parse_frame(r["line"])
        if not ok:
            out.append((r["device_id"], r["seq"], local_time(r["received_at"], clocks.get(r["device_id"])),
                        r["line"], reason, bad))
    return out


def min_gap(rows, gap_seconds):
    """rows: (key, order, time) sorted any way; returns kept (key, order)."""
    by_key = {}
    for key, order, t in rows:
        by_key.setdefault(key, []).append((order, t))
    kept = []
    for key, items in by_key.items():
        items.sort(key=lambda x: x[0])
        last = None
        for order, t in items:
            if last is None or (t - last).total_seconds() >= gap_seconds:
                kept.append((key, order))
                last = t
    return kept


FIELD_PREFIXES = [("IsRun : ", "is_run"), ("SYSFAN : ", "sysfan"), ("WPUMP : ", "wpump"), ("LED : ", "led"),
                  ("Humidity : ", "humidity"), ("Temperature : ", "temperature"),
                  ("Ground1 :", "ground1"), ("Ground2 :", "ground2")]


def parse_field_line(line):
    """(field, value, ok, blank) with flags as 1.0/0.0 and NaN kept."""
    blank = line.rstrip() == ""
    for prefix, field in FIELD_PREFIXES:
        if line.startswith(prefix):
            parts = line.split(":")
            text = parts[1].strip() if len(parts) > 1 else ""
            if field in ("is_run", "sysfan", "wpump", "led"):
                if not INT_RE.fullmatch(text):
                    return field, None, False, blank
                return field, 1.0 if int(text) == 1 else 0.0, True, blank
            if field in ("ground1", "ground2"):
                v = _int32(text)
                return (field, None, False, blank) if v is None else (field, float(v), True, blank)
            num = text.split("%" if field == "humidity" else "*C")[0].strip()
            if not FLOAT_RE.fullmatch(num):
                return field, None, False, blank
            return field, float(num), True, blank
    return None, None, True, blank


def field_lines_by_device(field_rows):
    seen, by_dev = set(), {}
    for r in field_rows:
        k = (r["device_id"], r["seq"])
        if k in seen:
            continue
        seen.add(k)
        by_dev.setdefault(r["device_id"], []).append(r)
    for lines in by_dev.values():
        lines.sort(key=lambda r: r["seq"])
    return by_dev


def _typed(state):
    out = []
    for f in FIELDS:
        v = state[f]
        if v is not None and f in ("is_run", "sysfan", "wpump", "led"):
            v = v == 1.0
        elif v is not None and f in ("ground1", "ground2"):
            v = int(v)
        out.append(v)
    return out


def assemble_fields(field_rows):
    out = []
    for dev, lines in field_lines_by_device(field_rows).items():
        state = {f: None for f in FIELDS}
        for r in lines:
            field, value, ok, _ = parse_field_line(r["line"])
            if not ok:
                continue
            if field is not None:
                state[field] = value
            out.append((dev, r["seq"], r["received_at"], *_typed(state)))
    return out


def ingest_fields(field_rows, gap_seconds=1.0):
    out = []
    for dev, lines in field_lines_by_device(field_rows).items():
        state = {f: None for f in FIELDS}
        last, idx = None, 0
        for r in lines:
            field, value, ok, blank = parse_field_line(r["line"])
            if not ok:
                continue
            if field is not None:
                state[field] = value
            if blank:
                continue
            t = r["received_at"]
            if last is None or (t - last).total_seconds() >= gap_seconds:
                last = t
                idx += 1
                vals = _typed(state)
                for i in (4, 5):
                    if vals[i] is not None and math.isnan(vals[i]):
                        vals[i] = None
                ts = t.replace(microsecond=0)
                out.append((dev, idx, *vals, ts, ts, None, ts.date()))
    return out


import json

PROFILE_KEYS = ["id", "email", "verified_email", "name", "given_name", "family_name", "picture", "locale"]


def _decode(payload):
    try:
        v = json.loads(payload)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def lenient_profile(payload):
    v = _decode(payload)
    if v is None:
        return False, [None] * 8
    out = []
    for k in PROFILE_KEYS:
        x = v.get(k)
        if k == "verified_email":
            out.append(x if isinstance(x, bool) else None)
        elif k == "family_name" and k not in v:
            out.append("")
        else:
            out.append(x if isinstance(x, str) else None)
    return True, out


def strict_profile(payload):
    v = _decode(payload)
    if v is None:
        return None, False, "not_json", []
    pid = v.get("id") if isinstance(v.get("id"), str) else None
    missing = [k for k in PROFILE_KEYS if k not in v]
    if missing:
        return pid, False, "missing_key", missing
    if any(v[k] is None for k in ["id", "email", "verified_email", "name", "given_name", "family_name"]):
        return pid, False, "null_value", []
    return pid, True, None, []


def upsert(profiles, events):
    """profiles: list of 8-tuples; events: (event_id, received_at, payload)."""
    table = {p[0]: tuple(p) for p in profiles}
    best = {}
    for event_id, received_at, payload in events:
        ok, fields = lenient_profile(payload)
        if not ok or not isinstance(fields[0], str) or fields[0] == "":
            continue
        key = (received_at, event_id)
        if fields[0] not in best or key > best[fields[0]][0]:
            best[fields[0]] = (key, tuple(fields))
    for pid, (_, fields) in best.items():
        table[pid] = fields
    return list(table.values())


def history(events):
    """Profile versions from (event_id, received_at, payload), as 12-tuples."""
    logins = {}
    for event_id, received_at, payload in events:
        _, fields = lenient_profile(payload)
        if fields[0]:
            logins.setdefault(fields[0], []).append((received_at, event_id, fields))
    out = []
    for pid, seen in logins.items():
        versions = []
        for at, _, fields in sorted(seen, key=lambda e: e[:2]):
            if versions and versions[-1][0] == fields:
                versions[-1][3] += 1
                continue
            if versions:
                versions[-1][2] = at
            versions.append([fields, at, None, 1])
        out += [(pid, n, *fields[1:], *rest) for n, (fields, *rest) in enumerate(versions, 1)]
    return out


def late_frames(frame_rows):
    """(device_id, seq) of first landings that are late: a line of the same
    device with a greater seq landed strictly earlier."""
    by_dev = {}
    for r in frame_rows:
        by_dev.setdefault(r["device_id"], []).append((r["landed_at"], r["seq"]))
    late = set()
    firsts = {(r["device_id"], r["seq"]): r for r in first_deliveries(frame_rows)}
    for dev, items in by_dev.items():
        items.sort()
        best = None
        i = 0
        while i < len(items):
            j = i
            while j < len(items) and items[j][0] == items[i][0]:
                j += 1
            for landed, seq in items[i:j]:
                first = firsts[(dev, seq)]
                if first["landed_at"] == landed and best is not None and seq < best:
                    late.add((dev, seq))
            for _, seq in items[i:j]:
                best = seq if best is None else max(best, seq)
            i = j
    return late
