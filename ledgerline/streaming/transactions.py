"""Structured Streaming jobs over landing transaction records.

Records land as Parquet files in a folder; each job reads them as a stream
(``readStream``), keeps its state in Spark's checkpointed state store or in
stored tables, and writes results so that a stop and restart neither loses
nor repeats a row:

* file sinks commit each micro-batch through their own log;
* ``foreachBatch`` writers put each micro-batch in a folder named by its
  batch id and overwrite that folder when a batch is replayed.

Aggregations that must stay current use update mode and a change log
(one folder per batch); the current value of a key is its row from the
newest batch. Runs use the ``availableNow`` trigger: they process everything
that has landed and stop, which suits scheduled runs and tests alike.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.measures import money_average, percentage
from ledgerline.operators.joins import skew_join
from ledgerline.plans.staging import clean_transactions, transaction_cast_rejects
from ledgerline.sources.tables import RAW_TRANSACTION_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TRANSACTION_COLUMNS[:-1]]
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

# A record is late when it lands more than this long after its event time.
LATE_AFTER = "48 hours"
# Watermark delay for event-time windows: a little over the lateness bound,
# so no record that lands within the bound is ever dropped as too late.
WINDOW_WATERMARK = "49 hours"


def landing_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Raw transaction records landing as Parquet files under ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_folder(table: str, batch_id: int) -> str:
    return posixpath.join(table, f"batch_id={batch_id}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored rows under ``path`` read with a known schema; no rows when nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the folder does not exist before the first write
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _log_schema(rows: T.StructType) -> T.StructType:
    return T.StructType(list(rows.fields) + [T.StructField("batch_id", T.LongType())])


# A change log gets a snapshot of its current values every this many batches,
# so reading it never scans more than this many batch folders past a snapshot.
SNAPSHOT_EVERY = 50


def _snapshots(table: str) -> str:
    return table + "_snapshots"


def _snapshot_marker(spark: SparkSession, table: str) -> int:
    """Batch id of the newest complete snapshot of ``table``, or -1."""
    marker = read_or_empty(spark, posixpath.join(_snapshots(table), "_latest"), T.StructType([T.StructField("upto", T.LongType())]))
    row = marker.agg(F.max("upto")).first()
    return -1 if row is None or row[0] is None else int(row[0])


def _current_rows(spark: SparkSession, table: str, keys: list[str], rows: T.StructType, upto: int | None = None) -> DataFrame:
    """Newest row of each key, with its batch_id: the newest snapshot plus the batches after it."""
    schema = _log_schema(rows)
    snapshot = _snapshot_marker(spark, table)
    if upto is not None and snapshot > upto:
        snapshot = -1
    log = read_or_empty(spark, table, schema).filter(F.col("batch_id") > snapshot)
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    if snapshot >= 0:
        log = spark.read.schema(schema).parquet(posixpath.join(_snapshots(table), f"upto={snapshot}")).unionByName(log)
    values = [c for c in log.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    latest = log.groupBy(*keys).agg(F.max_by(packed, F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _latest_per_key(spark: SparkSession, table: str, keys: list[str], rows: T.StructType) -> DataFrame:
    """Current value of each key from a change log: its row from the newest batch."""
    return _current_rows(spark, table, keys, rows).drop("batch_id")


def _write_log_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table: str, keys: list[str], snapshot_every: int
) -> None:
    """Append one micro-batch to a change log (idempotently), snapshotting when one is due.

    The snapshot goes to its own folder and the marker naming it is written
    last, so a stop between the two leaves the previous snapshot in use.
    """
    batch.write.mode("overwrite").parquet(_batch_folder(table, batch_id))
    if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
        rows = T.StructType([f for f in batch.schema.fields])
        current = _current_rows(spark, table, keys, rows, upto=batch_id)
        current.write.mode("overwrite").parquet(posixpath.join(_snapshots(table), f"upto={batch_id}"))
        spark.createDataFrame([(batch_id,)], "upto long").write.mode("overwrite").parquet(
            posixpath.join(_snapshots(table), "_latest")
        )


# Staging


def stage_stream(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Stage landing records as they arrive; untypable ones also go to a quarantine table.

    Returns the stored staged rows (every kept raw row, with its loaded_at).
    """
    staged_path = posixpath.join(root, "staged")
    quarantine_path = posixpath.join(root, "quarantine")
    staged = clean_transactions(source, keep=("loaded_at",))
    _run(staged.writeStream.format("parquet").option("path", staged_path), posixpath.join(root, "_checkpoint_staged"))
    rejects = transaction_cast_rejects(source)
    _run(
        rejects.writeStream.format("parquet").option("path", quarantine_path),
        posixpath.join(root, "_checkpoint_quarantine"),
    )
    return read_or_empty(spark, staged_path, staged.schema)


# Running category figures


def category_spend_stream(
    spark: SparkSession, source: DataFrame, root: str, snapshot_every: int = SNAPSHOT_EVERY
) -> DataFrame:
    """Category spend and fraud figures kept current in the state store; returns the final figures."""
    table = posixpath.join(root, "category_figures")
    staged = clean_transactions(source)
    figures = staged.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_spend"),
        F.count("amount").alias("_amounts"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "merchant_category",
            "total_transactions",
            F.col("total_spend").cast("decimal(20,2)").alias("total_spend"),
            money_average("total_spend", "_amounts").alias("avg_transaction_value"),
            "fraud_count",
            percentage("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_log_batch(spark, finish(batch), batch_id, table, ["merchant_category"], snapshot_every)

    _run(figures.writeStream.outputMode("update").foreachBatch(publish), posixpath.join(root, "_checkpoint"))
    published = finish(spark.createDataFrame([], figures.schema)).schema
    return _latest_per_key(spark, table, ["merchant_category"], published)


# Keys seen for the first time


def _new_keys(records: DataFrame, key: str, *values: Column) -> DataFrame:
    """Streaming aggregate that emits a key only in the micro-batch that first holds it.

    The state keeps, besides ``values``, the time of that micro-batch. Spark logs this time before a batch runs and
    uses it again when the batch is repeated, so a restart emits no key twice. The clock must not be set back
    between batches.
    """
    timed = records.withColumn("_now", F.current_timestamp())
    seen = timed.groupBy(key).agg(*values, F.min("_now").alias("_seen"))
    return seen.filter(F.col("_seen") == F.current_timestamp()).drop("_seen")


def _publish_batch(spark: SparkSession, table: str, keys: list[str], snapshot_every: int):
    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_log_batch(spark, batch, batch_id, table, keys, snapshot_every)

    return publish


def dedup_stream(spark: SparkSession, source: DataFrame, landed: Callable[[], DataFrame], root: str) -> DataFrame:
    """Emit each transaction's first-landed record once; return them staged (failed and NULL status dropped).

    Records must land in ``loaded_at`` order from one micro-batch to the next. The state holds ids and two times
    each, no records: those of a batch's new ids are read from ``landed()``, the landed records as a table, of which
    only the time range of the batch is scanned.
    """
    ids, table = posixpath.join(root, "new_ids"), posixpath.join(root, "first_landed")

    def emit(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(ids, batch_id)
        batch.write.mode("overwrite").parquet(folder)
        new = spark.read.schema(batch.schema).parquet(folder)
        first, last = new.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        records = landed().filter(F.col("loaded_at").between(F.lit(first), F.lit(last)))
        records = records.join(new, ["transaction_id", "loaded_at"], "left_semi")
        # Records of one id and one landing time are copies.
        records.dropDuplicates(["transaction_id"]).select(*RAW_SCHEMA.names).write.mode("overwrite").parquet(
            _batch_folder(table, batch_id)
        )

    new = _new_keys(source, "transaction_id", F.min("loaded_at").alias("loaded_at"))
    _run(new.writeStream.outputMode("update").foreachBatch(emit), posixpath.join(root, "_checkpoint"))
    return clean_transactions(read_or_empty(spark, table, _log_schema(RAW_SCHEMA)), keep=("loaded_at",))


# Fraud alerts

ALERT_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "amount", "merchant_category", "loaded_at")


def fraud_alert_stream(spark: SparkSession, source: DataFrame, profiles: DataFrame, root: str) -> DataFrame:
    """One alert per fraud-flagged transaction, from its earliest alerting record, with the profile.

    Only fraud-flagged rows reach the keyed state, so an id alerts once even when more of its records land later,
    also across restarts. The profile lookup runs on each micro-batch's new alerts only.
    """
    table = posixpath.join(root, "alerts")
    alerting = clean_transactions(source, keep=("loaded_at",)).filter(F.col("is_fraud"))
    earliest = F.min_by(F.struct(*ALERT_COLUMNS[1:]), "loaded_at").alias("alert")
    alerts = _new_keys(alerting, "transaction_id", earliest).select("transaction_id", "alert.*")
    profile = profiles.select("customer_id", "account_type", "full_name")

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        skew_join(batch, profile, "customer_id", "left").select(*ALERT_COLUMNS, "account_type", "full_name").write.mode(
            "overwrite"
        ).parquet(_batch_folder(table, batch_id))

    _run(alerts.writeStream.outputMode("update").foreachBatch(raise_alerts), posixpath.join(root, "_checkpoint"))
    with_profile = T.StructType([*alerts.schema.fields, *profile.drop("customer_id").schema.fields])
    return read_or_empty(spark, table, _log_schema(with_profile)).drop("batch_id")


# Hourly event-time windows


def _with_event_time(staged: DataFrame) -> DataFrame:
    """Add ``event_time`` (wall clock, no zone), its hour, and ``event_instant`` for watermarks.

    Watermarks need a zone-aware timestamp; reading the wall clock as UTC
    keeps hours aligned to whole wall-clock hours whatever the session zone.
    """
    text = F.concat(F.col("transaction_date").cast("string"), F.lit(" "), F.col("transaction_time"))
    event = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    instant = F.make_timestamp(
        F.year("transaction_date"),
        F.month("transaction_date"),
        F.dayofmonth("transaction_date"),
        F.substring("transaction_time", 1, 2).cast("int"),
        F.substring("transaction_time", 4, 2).cast("int"),
        F.substring("transaction_time", 7, 2).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return (
        staged.withColumn("event_time", event)
        .filter(F.col("event_time").isNotNull())
        .withColumns(
            {
                "event_hour": F.make_timestamp_ntz(
                    F.year("transaction_date"),
                    F.month("transaction_date"),
                    F.dayofmonth("transaction_date"),
                    F.substring("transaction_time", 1, 2).cast("int"),
                    F.lit(0),
                    F.lit(0),
                ),
                "event_instant": instant,
            }
        )
    )


def hourly_window_stream(
    spark: SparkSession, source: DataFrame, root: str, snapshot_every: int = SNAPSHOT_EVERY
) -> DataFrame:
    """Hourly windows of spend and fraud; records landing over 48 hours late are only counted.

    On-time records feed a watermarked window aggregation, so state for
    windows more than the watermark behind is dropped. Late records are
    counted per window, batch by batch, without state. So are the figures of records
    dated after their landing: in the window aggregation, a single one would move the
    watermark ahead, and records that land on time would be dropped.
    """
    on_time_table = posixpath.join(root, "on_time")
    apart_table = posixpath.join(root, "late_or_ahead")
    events = _with_event_time(clean_transactions(source, keep=("loaded_at",)))
    is_late = F.col("loaded_at") > F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}")
    apart = is_late | (F.col("event_time") > F.col("loaded_at"))

    on_time = (
        events.filter(~apart)
        .withWatermark("event_instant", WINDOW_WATERMARK)
        .groupBy(F.window("event_instant", "1 hour").alias("w"), F.col("event_hour").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("spend"),
            F.count_if(F.col("is_fraud")).alias("fraud_count"),
        )
        .select("window_start", "transactions", "spend", "fraud_count")
    )

    _run(
        on_time.writeStream.outputMode("update").foreachBatch(
            _publish_batch(spark, on_time_table, ["window_start"], snapshot_every)
        ),
        posixpath.join(root, "_checkpoint_on_time"),
    )

    def count_apart(batch: DataFrame, batch_id: int) -> None:
        batch.filter(apart).groupBy(F.col("event_hour").alias("window_start")).agg(
            F.count_if(~is_late).alias("transactions"),
            F.sum(F.when(~is_late, F.col("amount"))).cast("decimal(20,2)").alias("spend"),
            F.count_if(~is_late & F.col("is_fraud")).alias("fraud_count"),
            F.count_if(is_late).alias("late_rows"),
        ).write.mode("overwrite").parquet(_batch_folder(apart_table, batch_id))

    _run(events.writeStream.foreachBatch(count_apart), posixpath.join(root, "_checkpoint_late_or_ahead"))

    current = _latest_per_key(spark, on_time_table, ["window_start"], on_time.schema).withColumn("late_rows", F.lit(0).cast("long"))
    counted_apart = read_or_empty(spark, apart_table, _log_schema(current.schema)).drop("batch_id")
    return current.unionByName(counted_apart).groupBy("window_start").agg(
        F.sum("transactions").alias("transactions"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(20,2)").alias("spend"),
        F.sum("fraud_count").alias("fraud_count"),
        F.sum("late_rows").alias("late_rows"),
    )


# Running totals per customer


def customer_running_spend_stream(
    spark: SparkSession, source: DataFrame, root: str, snapshot_every: int = SNAPSHOT_EVERY
) -> DataFrame:
    """Each customer's running count, spend, fraud count and last landing time, kept in the state store."""
    table = posixpath.join(root, "customer_totals")
    staged = clean_transactions(source, keep=("loaded_at",)).filter(F.col("customer_id").isNotNull())
    totals = staged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("spend"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        F.max("loaded_at").alias("last_loaded_at"),
    )

    publish = _publish_batch(spark, table, ["customer_id"], snapshot_every)
    _run(totals.writeStream.outputMode("update").foreachBatch(publish), posixpath.join(root, "_checkpoint"))
    return _latest_per_key(spark, table, ["customer_id"], totals.schema)


