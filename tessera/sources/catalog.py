"""Product catalogue records and known matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import Parsed

LEFT_SOURCE = "a"
RIGHT_SOURCE = "b"


def ingest_listings(listings: DataFrame) -> DataFrame:
    """One ``(record_id, source, text)`` row per record id.

    Rows repeated under one id are exact copies, so one is kept. ``text`` is
    title, description and manufacturer joined by single spaces, a null field
    read as ''. Price is dropped and fields are kept verbatim.
    """
    blank = F.lit("")
    text = F.concat(
        F.coalesce("title", blank), F.lit(" "), F.coalesce("description", blank), F.lit(" "), F.coalesce("manufacturer", blank)
    )
    return listings.select("record_id", "source", text.alias("text")).dropDuplicates(["record_id"])


def ingest_matches(matches: DataFrame, records: DataFrame) -> Parsed:
    """Distinct ``(left_id, right_id)`` pairs whose left id is a source-a record
    and right id a source-b record; every other pair goes to the quarantine."""
    pairs = matches.select("left_id", "right_id").distinct()
    left_ids = records.where(F.col("source") == LEFT_SOURCE).select(F.col("record_id").alias("left_id")).distinct()
    right_ids = records.where(F.col("source") == RIGHT_SOURCE).select(F.col("record_id").alias("right_id")).distinct()
    tagged = (
        pairs.join(left_ids.withColumn("__l", F.lit(True)), "left_id", "left")
        .join(right_ids.withColumn("__r", F.lit(True)), "right_id", "left")
        .withColumn("ok", F.coalesce(F.col("__l") & F.col("__r"), F.lit(False)))
    )
    return Parsed.split(tagged, {"left_id": "left_id", "right_id": "right_id"}, ["left_id", "right_id"])


CSV_FIELDS = ["record_id", "title", "description", "manufacturer", "price"]


def read_catalogue_csv(spark: SparkSession, path: str, source: str) -> Parsed:
    """The products of a CSV text and its malformed lines.

    Every file starts with a header. Fields are separated by commas and may be quoted, with
    inner quotes doubled; backslashes and white space are kept. Lines without exactly five
    fields are quarantined as ``line``.
    """
    schema = ", ".join(f"{c} string" for c in [*CSV_FIELDS, "line"])
    rows = spark.read.schema(schema).csv(path, header=True, quote='"', escape='"', columnNameOfCorruptRecord="line", mode="PERMISSIVE")
    tagged = rows.withColumn("ok", F.col("line").isNull()).withColumn("source", F.lit(source))
    return Parsed.split(tagged, {c: c for c in [*CSV_FIELDS, "source"]}, ["source", "line"])
