"""Playback telemetry analytics on Spark.

The package turns raw device and streaming-account polls into one snapshot log,
repairs historical log rows, groups snapshots into viewing and listening
sessions, reports on them, exports them, and decides device failure alerts.
Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; the jobs in :mod:`playlog.plans` wire them to tables.
"""

__version__ = "0.1.0"
