"""A table of current ratings that takes batches as upserts.

Ratings lie in buckets of users. A merge writes new versions of the buckets that its
batch touches; the others stay as they are. A manifest then lists the version of
every bucket. Readers take the newest complete manifest, so a merge that fails leaves
the table unchanged, and merging a batch again changes no rating. One writer at a
time may merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.ratings import RATING_COLUMNS, clean_ratings, merge_ratings
from tessera.streaming.files import committed_batches, write_version

SCHEMA = "user_id bigint, film_id int, rating double, rated_at timestamp_ntz"


class RatingsTable:
    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        """``buckets`` is fixed when the table is made; take about one per 128 MB of ratings."""
        self.spark, self.path, self.buckets = spark, path, buckets

    def _versions(self) -> tuple[int, dict[int, int]]:
        """The newest manifest's number and each bucket's version."""
        known = committed_batches(self.spark, f"{self.path}/manifest")
        if not known:
            return -1, {}
        rows = self.spark.read.parquet(f"{self.path}/manifest/batch_id={known[-1]}").collect()
        return known[-1], {r["bucket"]: r["version"] for r in rows}

    def _read(self, versions: dict[int, int]) -> DataFrame:
        folders = [f"{self.path}/data/batch_id={v}/bucket={b}" for b, v in sorted(versions.items())]
        return self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)

    def read(self) -> DataFrame:
        """The current rating of every user and film."""
        return self._read(self._versions()[1])

    def merge(self, batch: DataFrame) -> None:
        """Upsert raw ratings."""
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")
        fresh = clean_ratings(batch).withColumn("bucket", bucket).checkpoint(eager=True)
        touched = {r["bucket"] for r in fresh.select("bucket").distinct().collect()}
        last, versions = self._versions()
        current = self._read({b: v for b, v in versions.items() if b in touched})
        merged = merge_ratings(current, fresh).select(*RATING_COLUMNS, bucket.alias("bucket"))
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/batch_id={last + 1}")
        versions |= dict.fromkeys(touched, last + 1)
        listed = self.spark.createDataFrame(sorted(versions.items()), "bucket int, version int")
        write_version(listed, f"{self.path}/manifest", last + 1)
