"""Streaming jobs: observation ingest, incremental daily KPIs, the live arrival
board and windowed poll counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busdrift.operators.kpis import daily_kpis
from busdrift.operators.matching import match_snapshots
from busdrift.operators.observations import observations
from busdrift.operators.snapshots import snapshot_columns, snapshots
from busdrift.functions.timeparse import timestamp_text
from busdrift.session import checkpoint_root
from busdrift.sources import schemas
from busdrift.sources.schemas import SERIES_KEY
from busdrift.sources.polls import snapshot_scan
from busdrift.sources.sinks import read_table, write_by_date, write_kpis
from busdrift.streaming.batches import add_batch, read_batch, read_dates

BOARD_KEY = ["bus_stop_code", "service_no", "operator"]
BOARD = [schemas.SNAPSHOTS[n] for n in
         ("bus_stop_code", "service_no", "operator", "fetch_timestamp_ts", "source_file",
          "bus1_eta", "bus2_eta", "bus3_eta", "bus1_load_category", "bus2_load_category",
          "bus3_load_category")]
BOARD_BUCKETS = 16
POLL_COUNTS = schemas.T.StructType([
    schemas.T.StructField("date", schemas.S), schemas.T.StructField("bus_stop_code", schemas.S),
    schemas.T.StructField("window_start", schemas.NTZ), schemas.T.StructField("fetch_timestamp", schemas.S),
    schemas.T.StructField("rows", schemas.L)])
KEEP_ALL = "36500d"
BOARD_SCHEMA = schemas.T.StructType(BOARD + [schemas.T.StructField("bucket", schemas.T.IntegerType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def read_poll_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None, max_file_age: str = KEEP_ALL) -> DataFrame:
    """Poll files as a stream, oldest modification time first.

    A batch takes every new file, or ``max_files_per_trigger`` of them.  Files older
    than the newest one seen by more than ``max_file_age`` are ignored; the default
    ignores none, for which Spark remembers the name of every file it has read, so few
    large files are better than many small ones.

    ``fmt="parquet"`` reads files of landed-poll rows; ``fmt="json"`` reads the JSON
    Lines envelopes the landing job writes (partitioned by date), taking the landing
    time from the envelope's request time or else the file's modification time.
    """
    options = {"maxFileAge": max_file_age}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    if fmt == "json":
        env = spark.readStream.schema(schemas.ENVELOPE).options(**options).json(path)
        landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
        return env.select(
            "source_file", "ingestion_timestamp", "bus_stop_code",
            F.coalesce(F.col("requested_at").try_cast("timestamp_ntz"), landed).alias("file_mtime"),
            "data")
    return spark.readStream.schema(schemas.POLLS).options(**options).format(fmt).load(path)


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="2 minutes")
    return writer.start()


def start_observation_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                             fmt: str = "parquet", as_of: str | None = None,
                             available_now: bool = True, max_files_per_trigger: int | None = None,
                        max_file_age: str = KEEP_ALL) -> StreamingQuery:
    """Append each landed row's observations to ``table``, partitioned by date.

    The file sink's commit log makes every batch land exactly once, also across
    restarts; late files simply append to their own date.
    """
    obs = observations(read_poll_stream(spark, source, fmt, max_files_per_trigger, max_file_age), as_of)
    writer = (obs.writeStream.format("parquet").partitionBy("date")
              .option("checkpointLocation", checkpoint).option("path", table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="2 minutes")
    return writer.start()


def read_observation_table(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table, schemas.OBSERVATIONS)


def incremental_kpis_batch(spark: SparkSession, store: str, kpis: str,
                           as_of: str | None = None):
    """The work of one batch of ``start_incremental_kpis``; safe to run twice.

    A batch's observations are stored under its id, and every date that gained some is
    recomputed whole from that date's observations and replaced.  Dates whose polls carry no
    usable slot gain nothing and keep their KPIs.
    """
    checkpoint_root(spark)

    def each(batch: DataFrame, batch_id: int) -> None:
        dates = add_batch(observations(batch, as_of), store, batch_id, SERIES_KEY)
        if dates:
            stored = read_dates(spark, store, schemas.OBSERVATIONS, dates)
            write_kpis(daily_kpis(match_snapshots(snapshots(stored))), kpis)

    return each


def start_incremental_kpis(spark: SparkSession, source: str, store: str, kpis: str,
                           checkpoint: str, fmt: str = "parquet", as_of: str | None = None,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                        max_file_age: str = KEEP_ALL) -> StreamingQuery:
    """Keep daily KPIs current: after each batch, recompute every date its polls touch
    from all observations of that date received so far, and replace those dates."""
    each = incremental_kpis_batch(spark, store, kpis, as_of)
    return _run(read_poll_stream(spark, source, fmt, max_files_per_trigger, max_file_age), each, checkpoint, available_now)


def read_kpi_table(spark: SparkSession, kpis: str) -> DataFrame:
    return read_table(spark, kpis, schemas.DAILY_KPIS)


def _bucket(cols) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(BOARD_BUCKETS)).cast("int")


def start_arrival_board(spark: SparkSession, source: str, store: str, board: str,
                        checkpoint: str, fmt: str = "parquet", as_of: str | None = None,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        max_file_age: str = KEEP_ALL) -> StreamingQuery:
    """Maintain the latest next-three-bus prediction per (stop, service, operator).

    The board is stored in hash buckets of its key.  Each batch finds, for every key
    it touches, the latest poll time seen so far; rebuilds that poll's snapshot rows
    from the stored observations (so a late duplicate is judged exactly as in the
    batch job); and rewrites only the buckets holding touched keys.  A late file never
    replaces a newer poll.
    """
    each = arrival_board_batch(spark, store, board, as_of)
    return _run(read_poll_stream(spark, source, fmt, max_files_per_trigger, max_file_age), each, checkpoint, available_now)


def arrival_board_batch(spark: SparkSession, store: str, board: str, as_of: str | None = None):
    """The work of one batch of ``start_arrival_board``; safe to run twice."""
    checkpoint_root(spark)
    if not path_exists(spark, board):
        spark.createDataFrame([], BOARD_SCHEMA).write.partitionBy("bucket").parquet(board)

    def each(batch: DataFrame, batch_id: int) -> None:
        dates = add_batch(observations(batch, as_of), store, batch_id, SERIES_KEY)
        if dates:
            update(read_batch(spark, store, schemas.OBSERVATIONS, dates, batch_id))

    def update(seen: DataFrame) -> None:
        current = read_table(spark, board, BOARD_SCHEMA)
        fresh = seen.groupBy(*BOARD_KEY).agg(F.max("fetch_timestamp").alias("t"))
        before = current.select(*[F.col(k).alias(f"_{k}") for k in BOARD_KEY],
                                timestamp_text(F.col("fetch_timestamp_ts")).alias("t0"))
        latest = (fresh.join(before, _same_key(fresh, before), "left")
                  .select(*BOARD_KEY, F.greatest("t", "t0").alias("fetch_timestamp"))
                  .checkpoint(eager=True))
        dates = [r[0] for r in latest.select(F.substring("fetch_timestamp", 1, 10))
                 .distinct().collect()]
        obs = read_dates(spark, store, schemas.OBSERVATIONS, dates)
        wanted = latest.select(*[F.col(k).alias(f"_{k}") for k in BOARD_KEY],
                               F.col("fetch_timestamp").alias("_t"))
        needed = obs.join(wanted, _same_key(obs, wanted)
                          & (obs["fetch_timestamp"] == wanted["_t"]), "left_semi")
        snaps = snapshots(needed).select(*snapshot_columns())
        w = Window.partitionBy(*BOARD_KEY).orderBy(F.col("fetch_timestamp_ts").desc(),
                                                  F.col("source_file").desc())
        best = (snaps.withColumn("_r", F.row_number().over(w)).where("_r = 1")
                .select(*[f.name for f in BOARD]).withColumn("bucket", _bucket(BOARD_KEY)))
        keys = best.select(*[F.col(k).alias(f"_{k}") for k in BOARD_KEY])
        untouched = (current.join(best.select("bucket").distinct(), "bucket", "left_semi")
                     .join(keys, _same_key(current, keys), "left_anti"))
        merged = (untouched.select(*BOARD_SCHEMA.fieldNames())
                  .unionByName(best.select(*BOARD_SCHEMA.fieldNames())).checkpoint(eager=True))
        write_by_date(merged, board, partition_cols=("bucket",))

    return each


def _same_key(left: DataFrame, right: DataFrame) -> F.Column:
    """Null-safe equality of the board key; ``right`` carries it as _-prefixed names."""
    cond = None
    for k in BOARD_KEY:
        c = left[k].eqNullSafe(right[f"_{k}"])
        cond = c if cond is None else cond & c
    return cond


def read_board(spark: SparkSession, board: str) -> DataFrame:
    return read_table(spark, board, BOARD_SCHEMA).drop("bucket")


def window_start(poll: F.Column, window_minutes: int) -> F.Column:
    """Poll time floored to a multiple of ``window_minutes`` from midnight."""
    minutes = (F.substring(poll.cast("string"), 12, 2).cast("int") * 60
               + F.substring(poll.cast("string"), 15, 2).cast("int"))
    floored = F.floor(minutes / window_minutes) * window_minutes
    return poll.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), floored.cast("int"))


def start_poll_counts(spark: SparkSession, source: str, partials: str, checkpoint: str,
                      window_minutes: int = 10, fmt: str = "parquet", as_of: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                        max_file_age: str = KEEP_ALL) -> StreamingQuery:
    """Count landed files and distinct polls per stop in windows of poll time.

    Each batch stores its partial counts per (stop, window, poll time) under its batch
    id; the result sums the partials, so rows landing late are never dropped.
    """
    each = poll_counts_batch(partials, window_minutes, as_of)
    return _run(read_poll_stream(spark, source, fmt, max_files_per_trigger, max_file_age), each, checkpoint, available_now)


def poll_counts_batch(partials: str, window_minutes: int = 10, as_of: str | None = None):
    """The work of one batch of ``start_poll_counts``; safe to run twice."""

    def each(batch: DataFrame, batch_id: int) -> None:
        scan = snapshot_scan(batch, as_of).withColumn(
            "poll", F.col("fetch_timestamp").cast("timestamp_ntz"))
        part = (scan.groupBy("date", "bus_stop_code", window_start(F.col("poll"), window_minutes)
                             .alias("window_start"), "fetch_timestamp")
                .agg(F.count(F.lit(1)).alias("rows")))
        add_batch(part, partials, batch_id, ["bus_stop_code", "fetch_timestamp"])

    return each


def read_poll_counts(spark: SparkSession, partials: str, window_minutes: int = 10) -> DataFrame:
    per_poll = read_dates(spark, partials, POLL_COUNTS).groupBy(
        "bus_stop_code", "window_start", "fetch_timestamp").agg(F.sum("rows").alias("rows"))
    return per_poll.groupBy("bus_stop_code", "window_start").agg(
        F.sum("rows").cast("long").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_polls")).select(
        "bus_stop_code", "window_start",
        (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_minutes)))
        .alias("window_end"), "landed_rows", "distinct_polls")
