"""Streaming jobs: land, de-duplicate, window and merge the feed as it arrives.

Every job reads its source as a file stream with a declared schema, keeps its progress in a
checkpoint folder, and writes to a sink that is exactly-once across restarts: either Spark's file
sink (whose commit log ignores files of uncommitted batches) or a ``foreachBatch`` write of one folder per
batch, which a replay after a failure overwrites.

No job keeps a watermark, so no row is lost when files arrive out of order. Lateness is judged per row
(received_at - snapshot_ts), and copies of a row are found in the landed table itself, among the rows
of the same landing day. Neither depends on how the input was split into micro-batches.

Windowed jobs land one (window, key, flight) record for each row. The distinct counts per window are a
rollup over those records (``*_result`` functions), exact and unaffected by repeated rows and restarts,
including for windows still open when the input ends. Consumers that only want settled figures ask for
the windows that no further row can change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skytrace.functions.geo import is_known_code
from skytrace.functions.lookups import Geography
from skytrace.operators import details as D
from skytrace.operators import enrich as E
from skytrace.operators.feed import utc_date
from skytrace.plans.merge import read_batches, write_batch
from skytrace.schemas import DETAILS, ENRICHED_COLUMNS, POSITION_COLUMNS, POSITIONS
from skytrace.sources.snapshots import _Files
from skytrace.sources.tables import stream_table

ALLOWED_LATENESS_SECONDS = 6 * 3600
_LANDED = StructType([*POSITIONS.fields, StructField("landed_on", StringType()), StructField("batch", LongType())])


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job writes: its sink folder and its checkpoint folder."""

    sink: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        return cls(f"{folder.rstrip('/')}/sink", f"{folder.rstrip('/')}/checkpoint")


def _delay_micros() -> Column:
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("snapshot_ts"))


def in_time() -> Column:
    """Row landed within the allowed lateness of its snapshot."""
    return _delay_micros() <= F.lit(ALLOWED_LATENESS_SECONDS * 1_000_000)


def _append(df: DataFrame, paths: StreamPaths, available_now: bool, name: str):
    w = df.writeStream.format("parquet").option("path", paths.sink).option("checkpointLocation", paths.checkpoint)
    w = w.outputMode("append").queryName(name)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def _foreach(df: DataFrame, fn, checkpoint: str, available_now: bool, name: str):
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def _read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    if not _Files(spark).exists(f"{sink}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


# --- landing ------------------------------------------------------------------------------------


def _landed(spark: SparkSession, sink: str) -> DataFrame:
    if not _Files(spark).exists(sink):
        return spark.createDataFrame([], _LANDED)
    return spark.read.schema(_LANDED).parquet(sink)


def _land_distinct(spark: SparkSession, rows: DataFrame, paths: StreamPaths, available_now: bool, name: str):
    """Land position rows once each, in folders by landing day and batch.

    Copies of a row share its landing time, so a batch is compared only with the landing days it
    touches. A batch that is replayed after a failure ignores and replaces what it wrote before.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(utc_date(F.col("received_at")).cast("string"), F.lit("unknown"))
        batch = batch.withColumn("landed_on", day)
        days = [row.landed_on for row in batch.select("landed_on").distinct().collect()]
        earlier = _landed(spark, paths.sink).where(F.col("landed_on").isin(days) & (F.col("batch") != batch_id))
        new = batch.subtract(earlier.select(batch.columns)).withColumn("batch", F.lit(batch_id).cast("bigint"))
        writer = new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("landed_on", "batch").parquet(paths.sink)

    return _foreach(rows, land, paths.checkpoint, available_now, name)


def ingest_positions(spark: SparkSession, root: str, paths: StreamPaths, available_now: bool = True):
    """Land the position feed without duplicate deliveries (identical in all 21 columns)."""
    return _land_distinct(spark, stream_table(spark, root, "flight_positions"), paths, available_now, "ingest_positions")


def ingested_positions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _landed(spark, paths.sink).select(*POSITION_COLUMNS)


def late_rows(spark: SparkSession, root: str, paths: StreamPaths, available_now: bool = True):
    """Side output: distinct rows that landed beyond the allowed lateness."""
    late = stream_table(spark, root, "flight_positions").where(~in_time())
    return _land_distinct(spark, late, paths, available_now, "late_rows")


def late_rows_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The late rows with their delay."""
    delay = F.floor(_delay_micros() / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    return _landed(spark, paths.sink).select("flight_id", "snapshot_ts", "received_at", delay)


# --- windowed distinct counts -------------------------------------------------------------------


def _hour(ts: str) -> Column:
    return F.window(ts, "1 hour").start


def _flights_per_window(spark: SparkSession, paths: StreamPaths, key: str, count_name: str, settled_only: bool) -> DataFrame:
    """Distinct flights per (window, key).

    A window is settled once rows have landed that are past its end by the allowed lateness: a row of
    that window landing from then on is too late to count.
    """
    records = _read_sink(spark, paths.sink, f"window_start timestamp, {key} string, flight_id string, received_at timestamp")
    counts = records.groupBy("window_start", key).agg(F.count_distinct("flight_id").alias(count_name))
    if not settled_only:
        return counts
    settled_from = F.unix_seconds("window_start") + 3600 + ALLOWED_LATENESS_SECONDS
    return counts.where(settled_from <= records.select(F.unix_seconds(F.max("received_at"))).scalar())


def airline_counts_windowed(spark: SparkSession, root: str, paths: StreamPaths, available_now: bool = True):
    """(Hour window of snapshot_ts, airline code, flight) records of rows landing in time."""
    rows = stream_table(spark, root, "flight_positions").where(in_time())
    records = rows.select(_hour("snapshot_ts").alias("window_start"), "airline_iata", "flight_id", "received_at")
    return _append(records, paths, available_now, "airline_counts_windowed")


def airline_counts_windowed_result(spark: SparkSession, paths: StreamPaths, settled_only: bool = False) -> DataFrame:
    return _flights_per_window(spark, paths, "airline_iata", "flights", settled_only)


def airport_traffic(spark: SparkSession, root: str, paths: StreamPaths, available_now: bool = True):
    """(Hour window, origin airport, flight) records of airborne rows landing in time."""
    rows = stream_table(spark, root, "flight_positions").where(
        in_time() & (F.col("on_ground") == 0) & is_known_code(F.col("origin_airport_iata"))
    )
    records = rows.select(_hour("snapshot_ts").alias("window_start"), "origin_airport_iata", "flight_id", "received_at")
    return _append(records, paths, available_now, "airport_traffic")


def airport_traffic_result(spark: SparkSession, paths: StreamPaths, settled_only: bool = False) -> DataFrame:
    return _flights_per_window(spark, paths, "origin_airport_iata", "airborne_flights", settled_only)


def fetch_monitor(spark: SparkSession, root: str, paths: StreamPaths, available_now: bool = True):
    """Fetches with their 15-minute window."""
    src = stream_table(spark, root, "flight_details")
    out = src.select(F.window("fetched_at", "15 minutes").start.alias("window_start"), "http_status", "fetch_id", "flight_id")
    return _append(out, paths, available_now, "fetch_monitor")


def fetch_monitor_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rec = _read_sink(spark, paths.sink, "window_start timestamp, http_status int, fetch_id bigint, flight_id string")
    return rec.groupBy("window_start", "http_status").agg(
        F.count_distinct("fetch_id").alias("fetches"), F.count_distinct("flight_id").alias("flights")
    )


# --- emergencies ---------------------------------------------------------------------------------

#: Transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_CODES = ("7500", "7600", "7700")


def emergency_alerts(spark: SparkSession, root: str, paths: StreamPaths, available_now: bool = True):
    """Write one alert per flight and emergency code, when its first row lands.

    Spark keeps the (flight, code) pairs already seen as keyed state in the checkpoint, so neither later rows
    nor a restart raise an alert again. Emergencies are rare, which keeps this state small.
    """
    alarmed = stream_table(spark, root, "flight_positions").where(F.col("squawk").isin(*EMERGENCY_CODES))
    alerts = alarmed.select("flight_id", "squawk", F.col("snapshot_ts").alias("alerted_for")).dropDuplicates(["flight_id", "squawk"])
    return _append(alerts, paths, available_now, "emergency_alerts")


def emergency_sightings(spark: SparkSession, root: str, paths: StreamPaths, available_now: bool = True):
    """Record every row with an emergency code, from which the extent of each alert is told."""
    alarmed = stream_table(spark, root, "flight_positions").where(F.col("squawk").isin(*EMERGENCY_CODES))
    return _append(alarmed.select("flight_id", "squawk", "snapshot_ts"), paths, available_now, "emergency_sightings")


def raised_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The alert output: each alert once, with the snapshot that raised it."""
    return _read_sink(spark, paths.sink, "flight_id string, squawk string, alerted_for timestamp")


def emergency_alerts_result(spark: SparkSession, alerts: StreamPaths, sightings: StreamPaths) -> DataFrame:
    """Per alert, the first and last snapshot with its code and their number; late rows count too."""
    seen = _read_sink(spark, sightings.sink, "flight_id string, squawk string, snapshot_ts timestamp")
    raised = raised_alerts(spark, alerts).select("flight_id", "squawk")
    return raised.join(seen, ["flight_id", "squawk"]).groupBy("flight_id", "squawk").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.count_distinct("snapshot_ts").alias("snapshots"),
    )


# --- keyed state ----------------------------------------------------------------------------------

LATEST_STATE_COLUMNS = [
    "flight_id",
    "snapshot_ts",
    "received_at",
    "latitude",
    "longitude",
    "altitude",
    "ground_speed",
    "heading",
    "on_ground",
    "airline_iata",
    "origin_airport_iata",
    "destination_airport_iata",
]


def _newest_position(rows: DataFrame) -> DataFrame:
    """Per flight, the greatest ``p`` struct; ``p`` leads with (snapshot_ts, received_at)."""
    return rows.groupBy("flight_id").agg(F.max("p").alias("p"))


def _ordered_position() -> Column:
    rest = [c for c in POSITION_COLUMNS if c not in ("snapshot_ts", "received_at")]
    return F.struct("snapshot_ts", "received_at", *rest)


def latest_state(spark: SparkSession, root: str, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep each flight's newest position in a keyed table, merged batch by batch.

    Each micro-batch is reduced per flight and merged by taking the greatest row ordered by
    (snapshot_ts, received_at, remaining columns), so a late row of an older snapshot never replaces
    a newer one and replaying a batch is harmless.
    """
    src = stream_table(spark, root, "flight_positions")

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("flight_id", _ordered_position().alias("p")), table_path, batch_id, _newest_position)

    return _foreach(src, merge, checkpoint, available_now, "latest_state")


def latest_state_result(spark: SparkSession, table_path: str) -> DataFrame:
    cur = read_batches(spark, table_path, _newest_position)
    if cur is None:
        return spark.createDataFrame([], StructType([POSITIONS[c] for c in LATEST_STATE_COLUMNS]))
    return cur.select(*[F.col(f"p.{c}") for c in LATEST_STATE_COLUMNS])


# --- continuous enrichment ----------------------------------------------------------------------


def _chosen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("flight_id").agg(F.max_by("d", F.struct("d.fetched_at", "d.fetch_id")).alias("d"))


def detail_state(spark: SparkSession, root: str, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep each flight's newest usable payload in a keyed table, merged batch by batch.

    Failed fetches and unusable payloads are passed over, and an older fetch that lands late never
    replaces a newer one. Flights without positions are kept, since their positions may land later.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        payloads = batch.where(D.usable(batch)).select("flight_id", F.struct(*DETAILS.fieldNames()).alias("d"))
        write_batch(payloads, table_path, batch_id, _chosen)

    return _foreach(stream_table(spark, root, "flight_details"), merge, checkpoint, available_now, "detail_state")


def detail_state_result(spark: SparkSession, table_path: str) -> DataFrame:
    cur = read_batches(spark, table_path, _chosen)
    if cur is None:
        return spark.createDataFrame([], "flight_id string, fetch_id bigint, fetched_at timestamp, payload string")
    return cur.select("flight_id", "d.fetch_id", "d.fetched_at", "d.payload")


def _newest_revision(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max_by("e", "rev").alias("e"), F.max("rev").alias("rev"))


class EnrichmentStreams:
    """Continuous enrichment from the position and detail streams, converging on batch enrichment.

    Both sources are read as one stream of envelopes (a position or a fetch), so one micro-batch
    handler owns all state: the newest position per flight, the chosen payload per flight, and the
    enriched rows keyed by id. Unusable payloads (NULL or not a JSON object) are quarantined as
    they land. After each batch, flights touched by it are re-enriched from the current state and
    their rows revised; a payload landing before any position waits in state until the position
    arrives.

    A batch is reduced while it is read and never cached: unpacked, its columns are many times as large as
    its files, and a task would hold a whole split of them.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str, geo: Geography):
        self.spark, self.root, self.folder, self.geo = spark, root, folder.rstrip("/"), geo
        self.positions, self.payloads, self.enriched = (f"{self.folder}/{name}" for name in ("positions", "payloads", "enriched"))

    def _envelopes(self) -> DataFrame:
        pos = stream_table(self.spark, self.root, "flight_positions")
        det = stream_table(self.spark, self.root, "flight_details")
        null_det = F.lit(None).cast(DETAILS)
        null_pos = F.lit(None).cast(pos.select(_ordered_position().alias("p")).schema["p"].dataType)
        return pos.select("flight_id", _ordered_position().alias("p"), null_det.alias("d")).unionByName(
            det.select("flight_id", null_pos.alias("p"), F.struct(*DETAILS.fieldNames()).alias("d"))
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        pos = batch.where(F.col("p").isNotNull()).select("flight_id", "p")
        det = batch.where(F.col("d").isNotNull()).select("flight_id", "d")
        ok = det.select("d.*").where(F.col("http_status") == 200)
        bad = ok.select(
            "fetch_id",
            "flight_id",
            "fetched_at",
            F.when(F.col("payload").isNull(), "null_payload")
            .when(~D.usable(ok), "invalid_json")
            .alias("reason"),
        ).where(F.col("reason").isNotNull())
        bad.write.mode("overwrite").parquet(f"{self.folder}/quarantine/batch={batch_id}")
        usable = ok.where(D.usable(ok)).select("flight_id", F.struct(*DETAILS.fieldNames()).alias("d"))
        write_batch(pos, self.positions, batch_id, _newest_position)
        write_batch(usable, self.payloads, batch_id, _chosen)
        # Both tables now have one row for each flight of the batch, so it need not be read again.
        written = [self.spark.read.parquet(f"{table}/batch={batch_id}").select("flight_id") for table in (self.positions, self.payloads)]
        touched = written[0].union(written[1]).distinct()
        latest = read_batches(self.spark, self.positions, _newest_position, touched)
        attached = latest.join(read_batches(self.spark, self.payloads, _chosen, touched), "flight_id")
        attached = attached.select(*[F.col(f"p.{c}") for c in POSITION_COLUMNS], "d.fetch_id", "d.payload")
        rows = E.project_enriched(attached, self.geo).select("id", F.struct(*ENRICHED_COLUMNS).alias("e"))
        write_batch(rows.withColumn("rev", F.lit(batch_id).cast("bigint")), self.enriched, batch_id, _newest_revision)

    def start(self, available_now: bool = True):
        return _foreach(self._envelopes(), self._handle, f"{self.folder}/checkpoint", available_now, "enrich_flights")

    def result(self) -> DataFrame:
        cur = read_batches(self.spark, self.enriched, _newest_revision)
        if cur is None:
            return self.spark.createDataFrame([], "id string")
        return E.drop_incomplete(cur.select("e.*"))

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine")
