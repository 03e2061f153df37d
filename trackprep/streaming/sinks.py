"""Idempotent micro-batch sinks.

Each micro-batch is written to its own ``batch_id=N`` folder in overwrite mode.  A batch that
is replayed after a failure rewrites the same folder, so nothing is written twice; the stream
checkpoint records which batches were committed.

A :class:`KeyedTable` holds one row per key instead: a batch is merged into the parts of the table that
its keys fall in, and its cost follows from their size, not from the number of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.session import is_complete_table


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batch folders of ``table`` (only those before ``before`` when given)."""
    if not is_complete_table(spark, table) and not has_batches(spark, table):
        return spark.createDataFrame([], f"{schema}, batch_id INT")
    df = spark.read.schema(f"{schema}, batch_id INT").parquet(table)
    return df.filter(F.col("batch_id") < before) if before is not None else df


def has_batches(spark: SparkSession, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    return any(s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(path))


class KeyedTable:
    """A table with one row per key, kept in hash buckets: ``bucket=<n>/version=<batch>``.

    A merge reads the newest version of the buckets it touches and writes the next one, never over
    what it reads.  A replayed batch starts from the versions before it and writes the same again.
    Versions that no replay can need any more go as soon as a newer one is complete, if this object
    wrote them; those of earlier runs stay and are never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = 32):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, keys, buckets
        self.written: dict[int, list[int]] = {}

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _folder(self, bucket: int, version: int | None = None) -> str:
        folder = f"{self.path}/bucket={bucket}"
        return folder if version is None else f"{folder}/version={version}"

    def _file_system(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _newest(self, bucket: int, before: int | None) -> int | None:
        files, folder = self._file_system(self._folder(bucket))
        if not files.exists(folder):
            return None
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        versions = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
        return max((v for v in versions if before is None or v < before), default=None)

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or some of its buckets, as of now or before a batch."""
        wanted = range(self.buckets) if buckets is None else buckets
        found = [(bucket, self._newest(bucket, before)) for bucket in wanted]
        folders = [self._folder(bucket, version) for bucket, version in found if version is not None]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall in."""
        return [row[0] for row in rows.select(self.bucket()).distinct().collect()]

    def merged(self, rows: DataFrame, buckets: list[int], batch_id: int, order: Column | None = None) -> DataFrame:
        """These ``buckets`` as they were before the batch, with ``rows``, and the ``bucket`` of each row.

        Rows are shuffled once, by bucket, which serves both the choice per key and the writing.
        """
        columns = self.spark.createDataFrame([], self.schema).columns
        values = [column for column in columns if column not in self.keys]
        both = self.read(buckets, before=batch_id).select(columns).unionByName(rows.select(columns))
        both = both.withColumn("bucket", self.bucket()).repartition("bucket")
        return latest_per_key(both, ["bucket", *self.keys], order, values) if values else both.distinct()

    def merge(self, rows: DataFrame, batch_id: int, order: Column | None = None) -> None:
        """Add ``rows``; of those with one key the greatest by ``order`` stays, a struct of all other columns."""
        touched = self.touched(rows)
        if not touched:
            return
        merged = self.merged(rows, touched, batch_id, order).withColumn("version", F.lit(batch_id))
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket", "version").parquet(self.path)
        for bucket in touched:
            made = self.written.setdefault(bucket, [])
            if batch_id not in made:
                made.append(batch_id)
            while len(made) > 2:  # the last but one serves a replay of this batch
                files, folder = self._file_system(self._folder(bucket, made.pop(0)))
                files.delete(folder, True)


def latest_per_key(df: DataFrame, keys: list[str], order: Column, values: list[str]) -> DataFrame:
    """The row with the largest ``order`` per key (a partial aggregation); ``order`` is a struct that has all ``values``."""
    latest = df.groupBy(*keys).agg(F.max(order).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
