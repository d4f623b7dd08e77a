"""User profiles from login payloads.

A login payload is one JSON object with the keys ``id``, ``email``,
``verified_email``, ``name``, ``given_name``, ``family_name``, ``picture``
and ``locale``. Their values are decoded into Spark's ``VARIANT`` type,
which keeps JSON types, so a missing key (SQL null), an explicit JSON null
and a value of the wrong type can all be told apart with column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.operators.runs import running_sum, with_previous
from glasshouse.operators.sampling import range_buckets
from glasshouse.schemas import PROFILE_COLUMNS

TEXT_FIELDS = ("id", "email", "name", "given_name", "family_name", "picture", "locale")
REQUIRED_KEYS = ("id", "email", "verified_email", "name", "given_name", "family_name", "picture", "locale")
NON_NULL_KEYS = ("id", "email", "verified_email", "name", "given_name", "family_name")


_PAYLOAD = f"array<struct<{', '.join(f'{k} variant' for k in PROFILE_COLUMNS)}, _end string>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _typed(v: Column, key: str, json_type: str, spark_type: str) -> Column:
    return F.when(F.schema_of_variant(v[key]) == json_type, F.try_variant_get(v[key], "$", spark_type))


def decode(payload: Column) -> Column:
    """The payload's eight keys as a struct of VARIANTs when it is a JSON
    object, else null. An absent key is null, a JSON null is a VARIANT; of a
    repeated key the last value counts. Other keys are checked for JSON syntax
    only. A value that itself repeats a key counts as absent.

    The parser ignores text after the first value. The payload is therefore put
    in an array before an element that holds the payload's digest, which no
    payload can contain: it is one whole value if that element comes second.
    """
    digest = F.sha2(payload, 256)
    values = F.from_json(F.concat(F.lit("["), payload, F.lit(',{"_end":"'), digest, F.lit('"}]')), _PAYLOAD, _STRICT_JSON)
    return F.when((F.size(values) == 2) & (values[1]["_end"] == digest), values[0])


def profile_fields(v: Column) -> list[Column]:
    """The eight profile columns from a decoded payload, leniently: strings
    and the boolean are taken only when of that JSON type, a missing key is
    null except ``family_name``, which becomes ``''``."""
    out = []
    for name in PROFILE_COLUMNS:
        if name == "verified_email":
            value = _typed(v, name, "BOOLEAN", "boolean")
        else:
            value = _typed(v, name, "STRING", "string")
            if name == "family_name":
                value = F.when(v.isNotNull() & v[name].isNull(), F.lit("")).otherwise(value)
        out.append(value.alias(name))
    return out


def parse_profile_events(events: DataFrame) -> DataFrame:
    """Every login event with ``parsed`` and the eight lenient fields."""
    return events.withColumn("_v", decode(F.col("payload"))).select(
        "event_id", "received_at", F.col("_v").isNotNull().alias("parsed"), *profile_fields(F.col("_v"))
    )


def validate_profile_events(events: DataFrame) -> DataFrame:
    """Strict checks of every login event, first failure as ``reject_reason``:
    ``not_json``, ``missing_key`` (any of the eight keys absent) or
    ``null_value`` (id, email, verified_email or a name field null)."""
    v = F.col("_v")
    missing = F.filter(
        F.array(*[F.when(v[k].isNull(), F.lit(k)) for k in REQUIRED_KEYS]), lambda k: k.isNotNull()
    )
    any_null = F.lit(False)
    for k in NON_NULL_KEYS:
        any_null = any_null | F.is_variant_null(v[k])
    reason = (
        F.when(v.isNull(), "not_json")
        .when(F.size("_missing") > 0, "missing_key")
        .when(any_null, "null_value")
    )
    return (
        events.withColumn("_v", decode(F.col("payload")))
        .withColumn("_missing", F.when(v.isNotNull(), missing).otherwise(F.array().cast("array<string>")))
        .select(
            "event_id",
            _typed(v, "id", "STRING", "string").alias("id"),
            reason.isNull().alias("ok"),
            reason.alias("reject_reason"),
            F.col("_missing").alias("missing_keys"),
        )
    )


def valid_logins(events: DataFrame) -> DataFrame:
    """``received_at``, ``event_id`` and the eight fields of valid events, whose
    payload is a JSON object with a non-empty string as id."""
    parsed = events.withColumn("_v", decode(F.col("payload"))).select(
        "received_at", "event_id", *profile_fields(F.col("_v"))
    )
    return parsed.filter(F.col("id") != "")


def latest_valid_logins(events: DataFrame) -> DataFrame:
    """Per id, the valid event with the greatest ``(received_at, event_id)``.

    The pick is a partially aggregated ``max`` of a struct, so an account
    that logs in very often contributes one candidate per task, not all of
    its events to one task.
    """
    others = [c for c in PROFILE_COLUMNS if c != "id"]
    pick = F.max(F.struct("received_at", "event_id", *others)).alias("_w")
    return valid_logins(events).groupBy("id").agg(pick).select("id", "_w.*")


def invalid_logins(events: DataFrame) -> DataFrame:
    """Events that cannot update a profile, with the reason."""
    v = decode(F.col("payload"))
    pid = _typed(v, "id", "STRING", "string")
    reason = F.when(v.isNull(), "not_json").when(pid.isNull() | (pid == ""), "no_id")
    return events.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def upsert_profiles(current: DataFrame, events: DataFrame) -> DataFrame:
    """Apply login events to a profiles table: new ids are inserted, known
    ids have their whole row replaced by the latest valid login (a null or
    missing field erases the stored value), ids without valid logins keep
    their row. Applying the same events again changes nothing."""
    winners = latest_valid_logins(events).select(*PROFILE_COLUMNS)
    kept = current.select(*PROFILE_COLUMNS).join(winners.select("id"), "id", "left_anti")
    return kept.unionByName(winners)


def profile_history(events: DataFrame) -> DataFrame:
    """Every version of each profile with the period in which it applied.

    Valid logins are taken per id by ``(received_at, event_id)``; one starts a
    version if any field differs from the login before it, nulls being equal to
    each other and different from ``''``. ``valid_to`` is the start of the next
    version, null for the last, which equals the profile's row after
    :func:`upsert_profiles`. ``login_count`` counts the version's logins.

    Logins are cut into range buckets; a bucket learns the login before it and
    the number of earlier versions from small summaries. An account with very
    many logins or versions therefore uses many tasks.
    """
    order = ["received_at", "event_id"]
    others = [c for c in PROFILE_COLUMNS if c != "id"]
    rows = range_buckets(valid_logins(events), ["id"], order)
    rows = with_previous(rows, ["id"], "_bucket", order, others, "_before")
    starts = F.when(F.col("_before").eqNullSafe(F.struct(*others)), 0).otherwise(1)
    rows = running_sum(rows.withColumn("_starts", starts).drop("_before"), ["id"], "_bucket", order, "_starts", "version")
    versions = rows.groupBy("id", "version").agg(
        *[F.any_value(c).alias(c) for c in others], F.min("received_at").alias("valid_from"), F.count("*").alias("login_count"))
    # A version also tells the one before it when that one ended.
    own = F.struct(F.col("version"), F.struct(*others, "valid_from", "login_count").alias("_own"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    ended = F.struct((F.col("version") - 1).alias("version"), F.lit(None).alias("_own"), F.col("valid_from").alias("valid_to"))
    return (versions.select("id", F.inline(F.array(own, ended))).where("version > 0")
            .groupBy("id", "version").agg(F.max("_own").alias("_own"), F.max("valid_to").alias("valid_to"))
            .select("id", F.col("version").cast("int").alias("version"), *[f"_own.{c}" for c in (*others, "valid_from")], "valid_to", "_own.login_count"))
