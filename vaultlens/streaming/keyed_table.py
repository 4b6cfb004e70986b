"""A stored table with one row per key, updated in place by a stream.

Rows are kept in buckets by key. A micro-batch brings at most one new row per
key; its buckets are read, merged and written anew under the batch's id, all
others stay as they are. A small index of the version that each bucket is in
is written last, so readers see all of a batch or nothing, and a batch that is
delivered again after a restart changes nothing.

Bucket versions that a later batch replaced are removed once they are two
versions old, if this run wrote them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.streaming.ingest import _fs, latest_progress

BUCKETS = 64


class KeyedTable:
    """``merge`` gives, per column, the aggregate that combines two rows of a key."""

    def __init__(self, path: str, key: str, merge: dict[str, Column], buckets: int = BUCKETS):
        self.path, self.key, self.merge, self.buckets = path, key, merge, buckets
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _versions(self, spark: SparkSession, before: int) -> dict[int, int]:
        """Bucket -> the batch that wrote it last, as of the newest finished batch before ``before``."""
        index = latest_progress(spark, f"{self.path}/index", before)
        # At most one row per bucket.
        return {r["bucket"]: r["version"] for r in spark.read.parquet(index).collect()} if index else {}

    def _folder(self, bucket: int, version: int) -> str:
        return f"{self.path}/rows/version={version}/bucket={bucket}"

    def _read(self, spark: SparkSession, versions: dict[int, int]) -> DataFrame | None:
        folders = [self._folder(bucket, version) for bucket, version in sorted(versions.items())]
        return spark.read.parquet(*folders) if folders else None

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch: ``rows`` has the key and the columns of ``merge``, keys may repeat."""
        spark = rows.sparkSession
        index = f"{self.path}/index/batch={batch_id}"
        path, files = _fs(spark, f"{index}/_SUCCESS")
        if files.exists(path):
            return
        combined = [how.alias(name) for name, how in self.merge.items()]
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        new = rows.groupBy(self.key).agg(*combined).persist()
        versions = self._versions(spark, batch_id)
        touched = [r[0] for r in new.select(bucket).distinct().collect()]
        stored = self._read(spark, {b: versions[b] for b in touched if b in versions})
        merged = new if stored is None else stored.unionByName(new).groupBy(self.key).agg(*combined)
        merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket") \
            .parquet(f"{self.path}/rows/version={batch_id}")
        new.unpersist()
        spark.createDataFrame([*(versions | dict.fromkeys(touched, batch_id)).items()], "bucket int, version long") \
            .coalesce(1).write.mode("overwrite").parquet(index)
        self._forget([self._folder(b, versions[b]) for b in touched if b in versions], files)
        self._written.update(self._folder(b, batch_id) for b in touched)

    def _forget(self, replaced: list[str], files) -> None:
        """Removes what the batch before replaced; readers may still hold what this one did."""
        for folder in self._replaced:
            files.delete(_fs(SparkSession.getActiveSession(), folder)[0], True)
        self._replaced = [folder for folder in replaced if folder in self._written]
        self._written.difference_update(self._replaced)

    def read(self, spark: SparkSession, before: int = 1 << 62) -> DataFrame | None:
        """The rows as of the last finished batch (before ``before``), or None if there is none."""
        return self._read(spark, self._versions(spark, before))
