"""Streaming versions of the venue load and the homepage scan.

Both read their input folder with the file stream source and keep their
progress in a checkpoint folder, so a stopped query restarts where it left
off and never writes a micro-batch twice.

* ``venue_stream_load``: a streaming aggregation keeps, per store key, the
  row with the lowest ``ord`` seen so far and when it arrived.  A micro-batch
  writes only keys whose row came with it: new ones, and those for which a
  late row replaces the earlier pick.  Seen keys live in the state, so no
  batch reads the store.  Each batch has its own folder; a replayed one finds
  it committed and writes nothing, and nothing is ever deleted.
* ``page_signal_stream``: pages are reduced to small signal rows right away
  (no HTML in state), then a streaming aggregation keeps, per URL, the row
  with the lowest ``ord`` seen so far.  A late page with a lower ``ord``
  replaces the earlier pick whenever it arrives (no watermark), and the
  state holds one small row per URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.load import conform_venue_rows, first_by
from encore.operators.signals import email_expr, homepage_candidates, owner_expr, page_signal_expr, year_expr
from encore.session import checkpoint_root, scratch_path
from encore.sources.tables import SCHEMAS

#: Input that a micro-batch takes, about; a restart repeats one at most.
BATCH_BYTES = 1 << 30

STORE_COLUMNS = ["venue_key", "ord", "name", "city", "region", "country"]


def _committed(spark: SparkSession, path: str) -> bool:
    """True when a Parquet write to ``path`` finished (its success marker
    exists), on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _write_batch(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write one micro-batch's rows to its own folder.  A batch replayed
    after a restart finds its folder committed and writes nothing; a write
    cut short left only uncommitted temporary files, which readers skip."""
    if not _committed(spark, path):
        df.write.mode("append").parquet(path)


def _state_store(spark: SparkSession) -> None:
    """State kept on local disk of each executor (RocksDB), not the heap,
    unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _reader(spark: SparkSession, table: str, files_per_batch: int | None, base_path: str | None):
    """Files of a table as a stream.  A micro-batch opens and commits every
    state partition, whatever it reads, so it takes files by their size: many
    small ones are read side by side.  ``files_per_batch`` sets a number instead."""
    r = spark.readStream.schema(SCHEMAS[table])
    r = r.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else r.option("maxBytesPerTrigger", BATCH_BYTES)
    return r.option("basePath", base_path) if base_path else r


def venue_stream_load(spark: SparkSession, source: str, store_path: str | None = None,
                      checkpoint: str | None = None, files_per_batch: int | None = None,
                      base_path: str | None = None) -> DataFrame:
    """Run the streaming venue load over the Parquet files at ``source``
    (a folder, or a file or glob under ``base_path``) until no input is
    left, and return the store.  Rerunning with the same
    ``store_path`` and ``checkpoint`` continues the same load."""
    checkpoint_root(spark)
    _state_store(spark)
    store_path = store_path or scratch_path(spark, "venue-store")
    checkpoint = checkpoint or scratch_path(spark, "venue-store-checkpoint")
    stream = _reader(spark, "raw_venues", files_per_batch, base_path).parquet(source)
    # Within a micro-batch this time is the same for all rows, and a replay has it again.
    rows = conform_venue_rows(stream).withColumn("arrived", F.current_timestamp())
    values = [c for c in STORE_COLUMNS if c != "venue_key"]
    firsts = rows.groupBy("venue_key").agg(F.min(F.struct(*values, "arrived")).alias("first"), F.max("arrived").alias("latest"))
    changed = firsts.where("first.arrived = latest").select("venue_key", *[f"first.{c}" for c in values])

    def store(batch: DataFrame, batch_id: int) -> None:
        _write_batch(spark, batch, f"{store_path}/batch={batch_id}")

    q = (changed.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return stored_venues(spark, store_path)


def stored_venues(spark: SparkSession, store_path: str) -> DataFrame:
    """The store written by ``venue_stream_load``.  Where a late row made a
    later batch store a key again, the lower ord wins."""
    rows = spark.read.parquet(store_path)
    return first_by(rows, ["venue_key"], ["ord"], STORE_COLUMNS)


SIGNAL_COLUMNS = ["url", "ord", "signal", "email", "year_established", "owner"]


def page_signal_stream(spark: SparkSession, source: str, out_path: str | None = None,
                       checkpoint: str | None = None, files_per_batch: int | None = None,
                       base_path: str | None = None) -> DataFrame:
    """Run the streaming homepage scan over the Parquet files at ``source``
    until no input is left, and return the current signal per URL."""
    checkpoint_root(spark)
    _state_store(spark)
    out_path = out_path or scratch_path(spark, "page-signals")
    checkpoint = checkpoint or scratch_path(spark, "page-signals-checkpoint")
    stream = _reader(spark, "web_pages", files_per_batch, base_path).parquet(source)
    sites = homepage_candidates(stream.where(F.col("kind") == "site"))
    h = F.col("html")
    rows = sites.select("url", "ord", page_signal_expr().alias("signal"), email_expr(h).alias("email"),
                        year_expr(h).alias("year_established"), owner_expr(h).alias("owner"))
    best = rows.groupBy("url").agg(F.min(F.struct(
        "ord", "signal", "email", "year_established", "owner")).alias("b"))

    def store(batch: DataFrame, batch_id: int) -> None:
        _write_batch(spark, batch.select("url", "b.*"), f"{out_path}/batch={batch_id}")

    q = (best.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return current_signals(spark, out_path)


def current_signals(spark: SparkSession, out_path: str) -> DataFrame:
    """Latest pick per URL: updates only ever lower ``ord``, so the lowest
    ``ord`` over all updates is the current one."""
    rows = spark.read.parquet(out_path)
    return first_by(rows, ["url"], ["ord"], SIGNAL_COLUMNS)
