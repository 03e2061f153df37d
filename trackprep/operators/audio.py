"""Audio-side table work: the language-detection window of a decoded clip and the top
spoken language of a track.  Decoding and the language model run elsewhere; their outputs
arrive as ``clip_samples`` and ``lang_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_language(scores: DataFrame) -> DataFrame:
    """One row per video: the language with the highest probability (ties: any), its
    probability, and whether it is Vietnamese.  Stored copies of a row count once."""
    one = scores.dropDuplicates(["video_id"])
    best = F.array_max(F.transform(F.map_entries("probs"), lambda e: F.struct(e["value"].alias("p"), e["key"].alias("k"))))
    return one.select("video_id", best.alias("_b")).select(
        "video_id",
        F.col("_b.k").alias("top_lang"),
        F.col("_b.p").alias("top_prob"),
        F.coalesce(F.col("_b.k") == "vi", F.lit(False)).alias("passes"),
    )


def clip_window(samples: str = "samples", rate: str = "sample_rate", start_s: int = 60, length_s: int = 30):
    """Samples ``start_s`` to ``start_s + length_s`` seconds when the clip is longer than
    ``start_s`` seconds, else the whole clip; then zero-padded or cut to ``length_s`` seconds."""
    s, r = F.col(samples), F.col(rate)
    n = r * length_s
    long_clip = F.size(s) > r * start_s
    part = F.when(long_clip, F.slice(s, r * start_s + 1, n)).otherwise(s)
    pad = F.array_repeat(F.lit(0.0).cast("float"), F.greatest(n - F.size(part), F.lit(0)))
    return F.slice(F.concat(part, pad), 1, n)
