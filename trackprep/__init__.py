"""trackprep: Spark jobs that turn stored song listings, downloads, subtitles, service replies
and lyric pages into a clean, labelled song table, and fit a valence/arousal model on it.

Layout:
  sources/    declared-schema readers for the input tables and the file sinks (manifests, CSV)
  functions/  column expressions (title keys, gates, text clean-up) and small per-row helpers
  operators/  DataFrame -> DataFrame building blocks (dedupe, ranking, components, lyric choice)
  plans/      end-to-end jobs, each a function of (spark, tables_dir)
  streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
