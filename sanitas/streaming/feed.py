"""Structured Streaming jobs over the inspection change feed.

The feed is read as a file stream. Redelivered events (copies with the same update_id)
are dropped by a stateful ``dropDuplicates`` on update_id, with no watermark, so an event
arriving arbitrarily late is still processed, never discarded. Each micro-batch is
written by ``foreachBatch`` into a folder named after its batch id, in overwrite mode:
when a restarted query replays a batch from its checkpoint, it rewrites the same folder,
so every event lands exactly once. The update_ids seen so far are kept in RocksDB, which
holds them on disk, so they need not fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.parse import us_or_iso_date
from sanitas.plans import end_to_end, staging, updates, visits
from sanitas.session import stable_dir
from sanitas.sources.ranged import RangedTables
from sanitas.sources.tables import RAW_COLUMNS, read_raw, table_path

LATE_AFTER_DAYS = 30


def feed_stream(spark: SparkSession, folder: str, pattern: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream over the files of ``folder`` matching ``pattern``, one
    event per update_id."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).dropDuplicates(["update_id"])


def utc_day(ts) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, query_builder, checkpoint: str):
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    try:  # a query keeps the settings that it starts with
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE_KEY, before)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def ingest_updates(spark: SparkSession, base: DataFrame, feed_path: tuple[str, str], root: str) -> DataFrame:
    """Merge the streamed feed into ``base``; the result equals the batch merge of the
    whole feed.

    The merged table lies under ``root``/merged by ranges of inspection_id. A micro-batch
    rewrites the ranges that its events fall in and makes them current in one step, so its
    cost follows its own size, and readers see a whole table at any time. With each
    inspection goes a mark of the last event applied to it: a replayed batch finds nothing
    newer, and an event that arrives after a later one changes nothing."""
    if not merged_records(spark, root).tables:
        merged_records(spark, root).create(updates.first_tables(base, spark.read.option("pathGlobFilter", feed_path[1]).parquet(feed_path[0])))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store = merged_records(spark, root)
        newer = updates.news(store, batch)
        store.replace(updates.record_changes(store, newer), {"batch": batch_id})

    _run(spark, feed_stream(spark, *feed_path).writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return merged_records(spark, root).read("records")


def merged_records(spark: SparkSession, root: str) -> RangedTables:
    """The tables that ``ingest_updates`` keeps under ``root``."""
    return RangedTables(spark, f"{root}/merged", updates.STORED_KEYS)


def follow_open_failures(spark: SparkSession, base: DataFrame, feed_path: tuple[str, str], root: str) -> DataFrame:
    """The licenses whose latest visit failed, given the records of ``base`` and the streamed
    feed. Each micro-batch brings the list under ``root``/failures up to date, together with
    what it is made of; replayed and late events change nothing, as in ``ingest_updates``."""
    if not stored_failures(spark, root).tables:
        stored_failures(spark, root).create(visits.first_open_failures(base, spark.read.option("pathGlobFilter", feed_path[1]).parquet(feed_path[0])))

    def update(batch: DataFrame, batch_id: int) -> None:
        store = stored_failures(spark, root)
        store.replace(visits.open_failure_changes(store, updates.news(store, batch)), {"batch": batch_id})

    _run(spark, feed_stream(spark, *feed_path).writeStream.foreachBatch(update), f"{root}/checkpoint")
    return stored_failures(spark, root).read("open_failures")


def stored_failures(spark: SparkSession, root: str) -> RangedTables:
    """The tables that ``follow_open_failures`` keeps under ``root``."""
    return RangedTables(spark, f"{root}/failures", visits.OPEN_FAILURE_KEYS)


def unnest_feed(spark: SparkSession, feed_path: tuple[str, str], root: str) -> DataFrame:
    """Unnest the citations of each upsert event as it arrives; rejects are written with
    their update_id. Returns every entry written so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upserts = batch.where(F.col("change_type") == "upsert")
        staging.write_unnested(upserts, f"{root}/unnested/batch={batch_id}", extra=["update_id", "published_at"])

    _run(spark, feed_stream(spark, *feed_path).writeStream.foreachBatch(write), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/unnested").where("kind = 'entry'").select(
        "update_id", "published_at", "inspection_id", "entry_no", "violation_id", "violation_title",
        "violation_comments")


def feed_activity(spark: SparkSession, feed_path: tuple[str, str], root: str) -> DataFrame:
    """Events per UTC publication day and change type: distinct events, distinct
    inspections, and events whose inspection date lies more than 30 days before the day.

    Each batch stores partial counts per (day, change_type, inspection_id); because
    events are deduplicated upstream, the partials add up exactly."""

    def write(batch: DataFrame, batch_id: int) -> None:
        day = utc_day(F.col("published_at"))
        late = F.coalesce(F.datediff(day, us_or_iso_date(F.col("inspection_date"))) > LATE_AFTER_DAYS, F.lit(False))
        partial = batch.groupBy(day.alias("day"), "change_type", "inspection_id").agg(
            F.count(F.lit(1)).alias("n_events"), F.count_if(late).alias("n_late"))
        partial.write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}")

    _run(spark, feed_stream(spark, *feed_path).writeStream.foreachBatch(write), f"{root}/checkpoint")
    partials = spark.read.parquet(f"{root}/partials")
    per_inspection = partials.groupBy("day", "change_type", "inspection_id").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_late").alias("n_late"))
    return per_inspection.groupBy("day", "change_type").agg(
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.count(F.lit(1)).cast("bigint").alias("n_inspections"),
        F.sum("n_late").cast("bigint").alias("n_late"))


# Jobs keep their state per input: called again, they process only what is new. -------------------------------------------------------------------------------------

def feed_and_state(spark: SparkSession, data_dir: str, job: str) -> tuple[tuple[str, str], str]:
    """Where the feed is (the folder of its files and the pattern of their names), and the
    folder for the state of ``job``. The feed is a folder that files are added to, or a
    single file. A stream knows the files it has read by their paths, so a single file that
    was rewritten is a new feed with a state of its own."""
    path = table_path(data_dir, "inspection_updates")
    files = spark.read.format("binaryFile").load(path).select("path", "length", F.unix_micros("modificationTime").alias("modified")).limit(1).collect()
    if files and files[0].path.rstrip("/").endswith("/inspection_updates.parquet"):
        folder = data_dir.rstrip("/")
        return (folder, "inspection_updates.parquet"), stable_dir(spark, job, f"{folder}#{files[0].length}-{files[0].modified}")
    return (path, "*.parquet"), stable_dir(spark, job, data_dir)


def stream_ingest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, state = feed_and_state(spark, data_dir, "stream_ingest_updates")
    # A new export starts anew, with the whole feed.
    export = end_to_end.input_state(spark, data_dir, ["food_inspections"])
    return ingest_updates(spark, read_raw(spark, data_dir), feed, f"{state}/export-{export}")


def stream_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses whose latest visit failed, since when, and at how many visits in a row."""
    feed, state = feed_and_state(spark, data_dir, "stream_open_failures")
    export = end_to_end.input_state(spark, data_dir, ["food_inspections"])
    return follow_open_failures(spark, read_raw(spark, data_dir), feed, f"{state}/export-{export}")


def stream_unnest_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return unnest_feed(spark, *feed_and_state(spark, data_dir, "stream_unnest_violations"))


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_activity(spark, *feed_and_state(spark, data_dir, "stream_feed_activity"))
