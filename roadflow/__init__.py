"""roadflow: vehicle-telemetry analytics on Apache Spark.

The package turns recorded vehicle trajectories into timestamped JSON position
events, ingests them from a topic (batch or Structured Streaming), keeps
running per-link statistics, stores the raw events and the statistics
changelog, and answers range questions over both stores.

Sub-packages:

* ``functions``  column expressions (time text, JSON codec, null/NaN ordering)
* ``operators``  DataFrame-to-DataFrame operators shared by batch and streaming
* ``sources``    table scans, topic landing/streaming and topic publishing
* ``streaming``  running statistics, idempotent sinks and the ingest pipeline
* ``plans``      runnable jobs that read a folder of tables and return a result
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
