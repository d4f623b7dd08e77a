"""Keeping the profiles table current from a stream of login payloads.

The winner per id is the valid login with the greatest
``(received_at, event_id)``, an associative and commutative pick, so each
micro-batch only records its own winners; the current table is the
starting snapshot with every id replaced by its overall winner. Batch cuts,
restarts and re-delivered batches therefore cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glasshouse.operators import profiles as pr
from glasshouse.schemas import PROFILE_COLUMNS
from glasshouse.streaming.io import append_batch


def start_stream_upsert_profiles(
    events: DataFrame, winners_path: str, rejects_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Record every micro-batch's winning login per id under its batch id,
    and quarantine invalid events; :func:`current_profiles` applies them."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(pr.latest_valid_logins(batch), winners_path, batch_id, ["id"])
        append_batch(pr.invalid_logins(batch), rejects_path, batch_id, ["event_id"])

    return (
        events.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_profiles(start: DataFrame, spark: SparkSession, winners_path: str) -> DataFrame:
    """The starting profiles with every id that has a recorded login
    replaced, as a whole row, by its overall winner."""
    recorded = spark.read.parquet(winners_path)
    others = [c for c in PROFILE_COLUMNS if c != "id"]
    pick = F.max(F.struct("received_at", "event_id", *others)).alias("_w")
    winners = recorded.groupBy("id").agg(pick).select("id", *[F.col(f"_w.{c}").alias(c) for c in others])
    kept = start.select(*PROFILE_COLUMNS).join(winners.select("id"), "id", "left_anti")
    return kept.unionByName(winners.select(*PROFILE_COLUMNS))


def write_profiles_snapshot(start: DataFrame, spark: SparkSession, winners_path: str, dest: str) -> DataFrame:
    """Compact the starting profiles and every recorded login into a new
    profiles snapshot at ``dest`` (failing if it exists), which can serve as
    the next starting table. Returns the snapshot as read back."""
    current_profiles(start, spark, winners_path).write.mode("errorifexists").parquet(dest)
    return spark.read.schema(start.schema).parquet(dest)
