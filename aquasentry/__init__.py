"""aquasentry: attack detection on industrial sensor telemetry with Spark.

The package trains and compares classifiers on wide sensor tables, applies one
saved detector to both tables and live JSON message streams, routes verdicts to
normal, anomaly and invalid topics, exports scored records for search, and
reports detection quality and micro-batch latency as tables.

Sub-packages:

* ``functions`` - column expressions (flag encodings, verdict text, keyed split
  buckets, CSV cell typing).
* ``sources``   - table, CSV-landing, message and progress readers and the
  topic / search-index / model sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (preparation, models,
  metrics, verdict routing, latency and progress analysis, audits).
* ``plans``     - end-to-end jobs composed from the operators.
* ``streaming`` - the Structured Streaming detector and its monitoring.
"""

from aquasentry.profiles import PROFILES, Profile

__all__ = ["PROFILES", "Profile"]
