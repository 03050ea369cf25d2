"""meshlake: Spark jobs for the messages and telemetry of mesh radio networks.

The package turns captured device events into a deduplicated, enriched message
history and a time series of battery and sensor metrics, keeps versioned
registries of repeaters, channels, contacts and sessions, and answers paging,
time-range and status queries across many gateways.  Everything runs as
DataFrame plans, Spark SQL expressions or Structured Streaming queries.

Layout:

* ``meshlake.sources``   -- table schemas, typed scans, stores and stream sources
* ``meshlake.functions`` -- column expressions shared by many operators
* ``meshlake.operators`` -- DataFrame-in, DataFrame-out operators
* ``meshlake.plans``     -- whole jobs over a table folder, with their parameters
* ``meshlake.streaming`` -- streaming forms of the ingest and feed jobs
"""

__version__ = "0.1.0"
