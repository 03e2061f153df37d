"""End-to-end jobs.  Each takes ``(spark, tables_dir)`` plus optional parameters, reads the
input tables it needs from ``tables_dir`` and returns its result as a DataFrame.  Side outputs
(manifests, exports, snapshots) go to ``out_dir``, by default a fresh folder under the
session's shared checkpoint folder."""
