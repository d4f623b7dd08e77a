"""Declared schemas of every table the library reads or writes.

Schemas are declared rather than inferred so a scan of a large table never
runs an inference pass and a malformed file cannot change a column type.
"""

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

READINGS = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("idx", T.LongType()),
        T.StructField("is_run", T.BooleanType()),
        T.StructField("sysfan", T.BooleanType()),
        T.StructField("wpump", T.BooleanType()),
        T.StructField("led", T.BooleanType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("ground1", T.IntegerType()),
        T.StructField("ground2", T.IntegerType()),
        T.StructField("created_at", NTZ),
        T.StructField("updated_at", NTZ),
        T.StructField("deleted_at", NTZ),
        T.StructField("reading_date", T.DateType()),
    ]
)

READING_COLUMNS = [f.name for f in READINGS.fields]

FRAME_LOG = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", NTZ),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", NTZ),
    ]
)

FIELD_LOG = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", NTZ),
        T.StructField("line", T.StringType()),
    ]
)

LEGACY_READINGS = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("time", NTZ),
        T.StructField("ground1", T.IntegerType()),
        T.StructField("ground2", T.IntegerType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("collector", T.StringType()),
        T.StructField("log_clock", T.StringType()),
        T.StructField("installed_at", NTZ),
        T.StructField("label", T.StringType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("verified_email", T.BooleanType()),
        T.StructField("name", T.StringType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("family_name", T.StringType()),
        T.StructField("picture", T.StringType()),
        T.StructField("locale", T.StringType()),
    ]
)

PROFILE_COLUMNS = [f.name for f in PROFILES.fields]

PROFILE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", NTZ),
        T.StructField("payload", T.StringType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", NTZ),
        T.StructField("kind", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
    ]
)

TABLES = {
    "readings": READINGS,
    "frame_log": FRAME_LOG,
    "field_log": FIELD_LOG,
    "legacy_readings": LEGACY_READINGS,
    "devices": DEVICES,
    "profiles": PROFILES,
    "profile_events": PROFILE_EVENTS,
    "report_requests": REPORT_REQUESTS,
}
