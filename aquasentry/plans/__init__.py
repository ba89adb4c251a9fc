"""End-to-end jobs.  Each job function takes its inputs and output locations as
arguments; the ``run_*`` functions take ``(spark, data_dir)``, read the telemetry
tables from ``data_dir``, keep their outputs in a fresh folder under the
session's shared checkpoint folder and return the job's result table."""
