"""Profiles of a growing record table, one stored for each monthly delivery.

A delivery's profile holds, for each column, the numbers of rows and nulls and two
sketches: one for distinct values, one for the order of numbers. Sketches of several
deliveries merge into that of all their rows with the same error bounds, so a profile up
to any month comes from stored profiles alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.sources.store import current_version, publish, read_published

#: Base-2 logarithm of a distinct sketch's size: a standard error of 0.8%.
DISTINCT_SIZE = 14
#: Size of an order sketch: ranks are off by some 0.2% of the values.
ORDER_SIZE = 2000
NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType)


def delivery_month() -> F.Column:
    """The UTC month of publication."""
    return F.date_format(F.to_utc_timestamp("published_at", F.current_timezone()), "yyyy-MM")


def profile_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per month and column of the upserts in ``events``; copies of an event count
    once. Values are compared by their 64-bit hashes."""
    records = events.where("change_type = 'upsert'").withColumn("month", delivery_month()).dropDuplicates(["month", "update_id"])
    numeric = [c for c in columns if isinstance(events.schema[c].dataType, NUMERIC)]
    cells = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("value"),
        (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("number")) for c in columns])).alias("cell")
    return records.select("month", cells).select("month", "cell.*").groupBy("month", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_nulls"),
        F.hll_sketch_agg("value", DISTINCT_SIZE).alias("distinct"), F.kll_sketch_agg_double("number", ORDER_SIZE).alias("order"))


def add_deliveries(events: DataFrame, columns: list[str], root: str) -> DataFrame:
    """Store the profiles of deliveries that ``root`` lacks, and return all stored ones.

    Only events from the newest stored month on are read: that month may have grown since,
    while nothing is published in earlier months any more. Readers see the earlier
    profiles until the new ones are complete."""
    spark = events.sparkSession
    known = None
    if current_version(spark, root) is not None:
        known = read_published(spark, root, "profiles")
        newest = known.agg(F.max("month")).first()[0]
        if newest:
            begin = dt.datetime.strptime(newest, "%Y-%m").replace(tzinfo=dt.timezone.utc)
            events = events.where(F.col("published_at") >= F.lit(begin))
            known = known.where(F.col("month") < newest)
    new = profile_events(events, columns)
    publish({"profiles": new if known is None else known.unionByName(new)}, root)
    return read_published(spark, root, "profiles")


def running_profiles(profiles: DataFrame) -> DataFrame:
    """Per delivery and column, the profile of all records up to then: month, column_name,
    n_rows, n_nulls, n_distinct_approx and median_approx (null for text)."""
    months = profiles.select("month").distinct()
    until = months.withColumnRenamed("month", "until")
    # A few rows per month: stored profiles are merged, no records are read.
    merged = profiles.join(F.broadcast(until), F.col("month") <= F.col("until")).groupBy("until", "column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_nulls").alias("n_nulls"),
        F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_double("order").alias("order"))
    median = F.when(F.kll_sketch_get_n_double("order") > 0, F.kll_sketch_get_quantile_double("order", F.lit(0.5)))
    return merged.select(F.col("until").alias("month"), "column_name", "n_rows", "n_nulls",
                         F.hll_sketch_estimate("distinct").alias("n_distinct_approx"), median.alias("median_approx"))
