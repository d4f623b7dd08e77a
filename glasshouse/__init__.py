"""Greenhouse telemetry on Spark.

Turns raw sensor logs into typed readings tables, in batch or as a stream,
and computes the latest, first-N, hourly, weekly and monthly reports, the
firmware rule checks and the user-profile upserts for any number of devices.
Every operator is a plain function over DataFrames, so jobs chain with
``DataFrame.transform`` and leave physical planning to Catalyst.
"""

__all__ = ["schemas"]
