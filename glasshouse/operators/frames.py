"""Frame lines: the wire format of current sensor nodes.

A frame is one text line of ``Key: value`` items joined by ``", "``, e.g.
``IsRun: 1, SYSFAN: 1, WPUMP: 0, LED: 1, Humidity: 50.50 %, Temperature:
22.50 *C, Ground1: 500, Ground2: 500``. Parsing rules:

* items are separated by exactly ``", "`` and each must hold exactly one
  colon;
* a key is stripped of white space, lower-cased and cleared of spaces;
  unknown keys are ignored and a repeated key's last value wins;
* flags are integers (non-zero is true), humidity is the float before
  ``%``, temperature the float before ``*C`` and soil values are integers;
* the first bad item ends the line: the line is not ok, and the values of
  the items before it still count.

All of it is expressed with Spark's array functions on the line itself, so
parsing is a narrow, per-row projection that runs on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.text import (
    flag_value,
    float_value,
    int_text_fits,
    int_value,
    is_float_text,
    is_int_text,
    strip_ws,
)

# Known frame keys (after normalisation), the column each sets, and its kind.
FRAME_FIELDS = (
    ("isrun", "is_run", "flag"),
    ("sysfan", "sysfan", "flag"),
    ("wpump", "wpump", "flag"),
    ("led", "led", "flag"),
    ("humidity", "humidity", "float"),
    ("temperature", "temperature", "float"),
    ("ground1", "ground1", "int"),
    ("ground2", "ground2", "int"),
)
FIELD_COLUMNS = tuple(col for _, col, _ in FRAME_FIELDS)
FLAG_COLUMNS = ("is_run", "sysfan", "wpump", "led")
_KEYS = tuple(k for k, _, _ in FRAME_FIELDS)
_FLAG_KEYS = tuple(k for k, _, kind in FRAME_FIELDS if kind == "flag")
_INT_KEYS = tuple(k for k, _, kind in FRAME_FIELDS if kind == "int")
# Unit suffixes: the number is the text before the first occurrence.
_UNIT = {"humidity": "%", "temperature": "*C"}
ITEM_SEPARATOR = ", "


def _split_item(x: Column) -> Column:
    colons = F.length(x) - F.length(F.replace(x, F.lit(":"), F.lit("")))
    return F.struct(
        F.replace(F.lower(strip_ws(F.substring_index(x, ":", 1))), F.lit(" "), F.lit("")).alias("key"),
        strip_ws(F.substring_index(x, ":", -1)).alias("raw"),
        (colons != 1).alias("format_bad"),
    )


def _number_text(key: Column, raw: Column) -> Column:
    return (
        F.when(key == "humidity", strip_ws(F.substring_index(raw, _UNIT["humidity"], 1)))
        .when(key == "temperature", strip_ws(F.substring_index(raw, _UNIT["temperature"], 1)))
        .otherwise(raw)
    )


def _value_ok(key: Column, num: Column) -> Column:
    return (
        F.when(key.isin(*_FLAG_KEYS), is_int_text(num))
        .when(key.isin(*_INT_KEYS), int_text_fits(num))
        .when(key.isin("humidity", "temperature"), is_float_text(num))
        .otherwise(F.lit(True))
    )


def _with_number(p: Column) -> Column:
    return F.struct(
        p["key"].alias("key"), _number_text(p["key"], p["raw"]).alias("num"), p["format_bad"].alias("format_bad")
    )


def _with_bad(p: Column) -> Column:
    return F.struct(
        p["key"].alias("key"),
        p["num"].alias("num"),
        p["format_bad"].alias("format_bad"),
        (p["format_bad"] | ~_value_ok(p["key"], p["num"])).alias("bad"),
    )


def _apply_item(acc: Column, p: Column) -> Column:
    """Fold one checked item into the line's running parse state. Items are
    first mapped through :func:`_split_item`, :func:`_with_number` and
    :func:`_with_bad`, each its own pass, so every field is computed once."""
    key, num = p["key"], p["num"]
    stopped = acc["first_bad"] > 0
    applies = ~stopped & ~p["bad"]
    texts = [F.when(applies & (key == k), num).otherwise(acc[k]).alias(k) for k in _KEYS]
    return F.struct(
        (acc["n"] + 1).alias("n"),
        F.when(stopped, acc["first_bad"]).when(p["bad"], acc["n"] + 1).otherwise(F.lit(0)).alias("first_bad"),
        F.when(stopped, acc["format_bad"]).otherwise(p["format_bad"]).alias("format_bad"),
        *texts,
        (acc["_touched"] | (applies & key.isin(*_KEYS))).alias("_touched"),
    )


def _parse_init() -> Column:
    return F.struct(
        F.lit(0).alias("n"),
        F.lit(0).alias("first_bad"),
        F.lit(False).alias("format_bad"),
        *[F.lit(None).cast("string").alias(k) for k in _KEYS],
        F.lit(False).alias("_touched"),
    )

# Fast paths. A line whose items are all known keys with valid values,
# written with ASCII spaces only, parses without the item-by-item fold:
# either a full frame with the eight keys in the device's order (any case,
# optional spaces, units optional) or a line of a single item. Their values
# are read by position with whole-stage-generated code; every other line
# takes the general path. The patterns accept only lines the general path
# would parse with every item applied.
_SP = "[ ]*"
_INT = r"[+-]?[0-9]+"
_INT32 = r"[+-]?[0-9]{1,9}"
_FLOAT = r"(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity))"
# Text after a unit: no colon and, on the fast paths, no comma, so items
# can be cut at single commas.
_TAIL = r"[^:,]*"
_VALUE = {
    "flag": _INT,
    "int": _INT32,
    "humidity": rf"{_FLOAT}{_SP}(?:%{_TAIL})?",
    "temperature": rf"{_FLOAT}{_SP}(?:\*C{_TAIL})?",
}


def _item_pattern(key: str, kind: str) -> str:
    value = _VALUE[key] if key in _VALUE else _VALUE[kind]
    return rf"{_SP}(?i:{key}){_SP}:{_SP}{value}{_SP}"


FULL_FRAME = "^" + ", ".join(_item_pattern(k, kind) for k, _, kind in FRAME_FIELDS) + r"\z"
SINGLE_ITEM = "^(?:" + "|".join(_item_pattern(k, kind) for k, _, kind in FRAME_FIELDS) + r")\z"


def _number_of(item: Column, key: str) -> Column:
    """Number text of a fast-path item for ``key``: right of the colon,
    before the unit, trimmed. The fast-path patterns admit only ASCII
    spaces around keys and values, so a plain space trim is exact here."""
    raw = F.trim(F.substring_index(item, ":", -1))
    if key in _UNIT:
        return F.trim(F.substring_index(raw, _UNIT[key], 1))
    return raw


def _fast_struct(texts: list[Column]) -> Column:
    return F.struct(
        F.lit(0).alias("n"),
        F.lit(0).alias("first_bad"),
        F.lit(False).alias("format_bad"),
        *[t.alias(k) for t, k in zip(texts, _KEYS)],
        F.lit(True).alias("_touched"),
    )


def with_form(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_form``: 1 for a full frame, 2 for a single item, 3 for any other
    line. Kept with persisted lines, it spares :func:`with_items` matching
    the patterns once for each form."""
    full, single = F.col(line_col).rlike(FULL_FRAME), F.col(line_col).rlike(SINGLE_ITEM)
    return lines.withColumn("_form", F.when(full, 1).when(single, 2).when(F.col(line_col).isNotNull(), 3))


def with_items(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse the item structure of every frame line.

    Adds ``_gen`` (a struct with the last applied text of every known key
    and ``_touched``, whether any known key was applied), ``_first_bad``
    (1-based position of the first bad item, 0 if none) and ``_format_bad``
    (that item lacks exactly one colon).

    Full frames and single items (see the fast-path patterns) are read by
    position with whole-stage-generated code. Other lines are split and
    folded item by item with ``aggregate`` in a single projection: items
    apply left to right until the first bad one.
    """
    line = F.col(line_col)
    items = F.transform(F.split(line, ITEM_SEPARATOR, -1), _split_item)
    checked = F.transform(F.transform(items, _with_number), _with_bad)
    general = F.aggregate(checked, _parse_init(), _apply_item)
    # A full frame holds no comma but its seven separators, so one split on
    # the single character (which needs no regular expression) cuts it.
    pieces = F.col("_pieces")
    full = _fast_struct([_number_of(F.try_element_at(pieces, F.lit(i + 1)), k) for i, k in enumerate(_KEYS)])
    key = F.replace(F.lower(F.trim(F.substring_index(line, ":", 1))), F.lit(" "), F.lit(""))
    single = _fast_struct([F.when(key == k, _number_of(line, k)) for k in _KEYS])
    if "_form" in lines.columns:
        is_full, is_single, is_other = (F.col("_form") == n for n in (1, 2, 3))
    else:
        is_full = line.rlike(FULL_FRAME)
        is_single = ~is_full & line.rlike(SINGLE_ITEM)
        is_other = ~is_full & ~line.rlike(SINGLE_ITEM)
    # Separate branches keep the fast paths inside whole-stage code
    # generation; the union keeps the input's partitioning.
    parsed = (
        lines.filter(is_full)
        .withColumn("_pieces", F.split(line, ",", -1))
        .withColumn("_gen", full)
        .drop("_pieces")
        .unionByName(lines.filter(is_single).withColumn("_gen", single))
        .unionByName(lines.filter(is_other).withColumn("_gen", general))
        .drop("_form")
    )
    return parsed.withColumn("_first_bad", F.col("_gen.first_bad")).withColumn(
        "_format_bad", F.col("_gen.format_bad")
    )


def with_frame_values(items: DataFrame) -> DataFrame:
    """Add ``ok``, the eight typed values set by the line (null when not
    set; a repeated key's last value wins) and ``_touched`` (a known key
    was applied) to the output of :func:`with_items`."""
    values = []
    for key, col, kind in FRAME_FIELDS:
        text = F.col(f"_gen.{key}")
        if kind == "flag":
            value = flag_value(text)
        elif kind == "int":
            value = int_value(text)
        else:
            value = float_value(text)
        values.append(value.alias(col))
    return items.select(
        "*", (F.col("_first_bad") == 0).alias("ok"), *values, F.col("_gen._touched").alias("_touched")
    )


def first_deliveries(frame_log: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(device_id, seq)``: the copy with the least ``landed_at``.

    Exact copies and re-deliveries of a line collapse to its first landing;
    ties are broken by the remaining columns, so the choice is deterministic.
    """
    first = F.min(F.struct("landed_at", "received_at", "line")).alias("_first")
    return (
        frame_log.groupBy("device_id", *extra_keys, "seq")
        .agg(first)
        .select("device_id", *extra_keys, "seq", "_first.received_at", "_first.line", "_first.landed_at")
    )


def parse_frames(frames: DataFrame) -> DataFrame:
    """Each frame line as eight typed, nullable values and an ``ok`` flag,
    without carrying state between lines. NaN stays NaN."""
    return with_frame_values(with_items(frames)).select("device_id", "seq", "ok", *FIELD_COLUMNS)


def reject_columns(line_col: str = "line") -> list[Column]:
    """``reason`` and ``bad_item`` of a line from :func:`with_items` that
    writes no reading: ``empty`` for an empty line, otherwise
    ``item_format`` or ``bad_value`` for its first bad item, whose text is
    returned exactly as in the line."""
    line = F.col(line_col)
    first_bad = F.col("_first_bad")
    reason = F.when(line == "", "empty").when(F.col("_format_bad"), "item_format").otherwise("bad_value")
    bad_item = F.when(line != "", F.element_at(F.split(line, ITEM_SEPARATOR, -1), first_bad))
    return [F.when(first_bad > 0, reason).alias("reason"), F.when(first_bad > 0, bad_item).alias("bad_item")]


def reject_reasons(parsed_items: DataFrame) -> DataFrame:
    """Rows of :func:`with_items` output that write no reading, with
    ``reason`` and ``bad_item`` (see :func:`reject_columns`)."""
    return parsed_items.filter(F.col("_first_bad") > 0).select("*", *reject_columns())


FARM_ZONE = "Asia/Seoul"
#: Hours from UTC to farm-local time, also for dates when Seoul kept another time.
FARM_HOURS = 9


def whole_seconds(c: Column) -> Column:
    """Zone-less timestamp cut to whole seconds, built from its own fields so
    the session time zone plays no part."""
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c).cast("decimal(16,6)")
    )


def to_local_time(df: DataFrame, col: str, hours: int = FARM_HOURS) -> DataFrame:
    """Restate a UTC wall-time column in the wall time ``hours`` ahead, cut to
    whole seconds."""
    return df.withColumn(col, whole_seconds(F.timestamp_add("HOUR", F.lit(hours), F.col(col))))


def localize_times(frame_log: DataFrame, devices: DataFrame, hours: int = FARM_HOURS) -> DataFrame:
    """Restate ``received_at`` in farm-local wall time, cut to whole seconds.

    Devices whose registry entry says ``log_clock = 'utc'`` stamp lines in
    UTC; others, and devices missing from the registry, are already local.
    The registry is joined on ``device_id``; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    clocks = devices.select("device_id", F.col("log_clock").alias("_clock"))
    t = F.col("received_at")
    local = F.when(F.col("_clock") == "utc", F.timestamp_add("HOUR", F.lit(hours), t)).otherwise(t)
    return frame_log.join(clocks, "device_id", "left").withColumn("received_at", whole_seconds(local)).drop("_clock")


def format_frames(readings: DataFrame) -> DataFrame:
    """Render readings as frame lines in the device's wire format.

    Flags print as 1 or 0, humidity and temperature with two decimals, soil
    values as integers; an item whose value is null is left out with its
    separator, so a row with every value null gives ``''``.
    """
    items = [
        F.format_string("IsRun: %d", F.col("is_run").cast("int")),
        F.format_string("SYSFAN: %d", F.col("sysfan").cast("int")),
        F.format_string("WPUMP: %d", F.col("wpump").cast("int")),
        F.format_string("LED: %d", F.col("led").cast("int")),
        F.format_string("Humidity: %.2f %%", F.col("humidity")),
        F.format_string("Temperature: %.2f *C", F.col("temperature")),
        F.format_string("Ground1: %d", F.col("ground1")),
        F.format_string("Ground2: %d", F.col("ground2")),
    ]
    sources = ["is_run", "sysfan", "wpump", "led", "humidity", "temperature", "ground1", "ground2"]
    guarded = [F.when(F.col(s).isNotNull(), item) for s, item in zip(sources, items)]
    return (
        readings.select("device_id", "idx", "created_at", *sources)
        .dropDuplicates(["device_id", "idx"])
        .select("device_id", "idx", "created_at", F.concat_ws(ITEM_SEPARATOR, *guarded).alias("line"))
    )
