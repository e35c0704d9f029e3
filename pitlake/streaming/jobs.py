"""Streaming jobs over landed files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.operators.fundamentals import build_fundamentals
from pitlake.operators.prices import clean_bars, process_prices
from pitlake.operators.snapshot import StoreTables, point_in_time_snapshot
from pitlake.schemas import PRICE_COLUMNS
from pitlake.session import checkpoint_root, materialize
from pitlake.sources.landed import read_numeric_facts, read_raw_bars, read_submissions
from pitlake.store.writers import read_fundamentals, table_exists, table_path, write_fundamentals

# Ticker buckets of the streaming price store; one bucket is the unit whose
# prices are recomputed, so its size bounds the work per affected bucket.
PRICE_BUCKETS = 64
# Landed files are read in micro-batches of about this size, so that many small
# files do not cost a round of jobs each.
BATCH_BYTES = 512 * 1024 * 1024
# What a stored delivery keeps of a landed bar.
DELIVERY_COLUMNS = ["ticker", "date", "landed_at", "close", "volume", "open", "high", "low", "stock_splits"]


def _file_stream(spark: SparkSession, table: str, schema, batch_bytes: int) -> DataFrame:
    """New Parquet files of a table, which is one file, a folder of part files or a pattern of those."""
    if not set(table) & set("*?[{"):
        table = f"{table[:-1]}[{table[-1]}]"  # as a pattern, since a stream takes a plain path for a folder
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(table)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _for_new_parts(parts: DataFrame, update, checkpoint: str) -> None:
    """Call ``update`` once with the distinct folder values of all stored files that are new since its last success.

    ``parts`` streams one folder column of stored tables.  A run that stopped
    between storing rows and updating what derives from them is made up for by the next.
    """
    def run(batch: DataFrame, epoch_id: int) -> None:
        values = [r[0] for r in batch.distinct().collect()]
        if values:
            update(values)

    _run(parts.writeStream.foreachBatch(run), f"{checkpoint}/derived")


def _bucket(col: str = "ticker", n: int = PRICE_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def stream_price_updates(spark: SparkSession, landing: str, splits: DataFrame, store_root: str,
                         checkpoint: str, buckets: int = PRICE_BUCKETS, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep stored prices current from a stream of landed bar files.

    Each micro-batch adds its clean bars to the ``deliveries`` table, by ticker
    bucket.  Once all landed files are in, the prices of the buckets that got bars
    are recomputed from all their deliveries (winning delivery per session, all
    splits, gap flags against the previous surviving session), so a late or
    re-delivered bar also fixes its neighbour's flag, and a stored price is written
    once for each run, however many files landed.  A replayed micro-batch only
    repeats deliveries.  The final store equals a batch rebuild over every landed bar.
    """
    checkpoint_root(spark)
    sample = spark.read.parquet(landing)
    deliveries = table_path(store_root, "deliveries")
    prices_path = table_path(store_root, "prices_current")

    def land(batch: DataFrame, epoch_id: int) -> None:
        new = clean_bars(read_raw_bars(batch)).select(*DELIVERY_COLUMNS, _bucket(n=buckets).alias("bucket"))
        new.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(deliveries)
        spark.catalog.refreshByPath(deliveries)

    def reprice(hit: list[int]) -> None:
        # Dealt out by ticker once, which serves every step up to the write.
        bars = spark.read.parquet(deliveries).where(F.col("bucket").isin(hit)).repartition("ticker")
        prices = process_prices(bars, splits).withColumn("bucket", _bucket(n=buckets))
        (
            prices.repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(prices_path)
        )
        spark.catalog.refreshByPath(prices_path)

    _run(_file_stream(spark, landing, sample.schema, batch_bytes).writeStream.foreachBatch(land), checkpoint)
    if table_exists(spark, store_root, "deliveries"):
        _for_new_parts(spark.readStream.schema("bucket int").parquet(deliveries).select("bucket"), reprice, checkpoint)
    if not table_exists(spark, store_root, "prices_current"):
        return spark.createDataFrame([], "date date, ticker string, open double, high double, low double, "
                                         "close_unadj double, close_adj double, volume bigint, "
                                         "volume_zero boolean, price_gap_flag boolean")
    return spark.read.parquet(prices_path).select(*PRICE_COLUMNS)


def stream_snapshot_requests(spark: SparkSession, landing: str, tables: StoreTables, out_path: str,
                             checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Answer lookup requests arriving as files against a static store.

    ``tables`` should be written tables, since every micro-batch reads them; the
    fundamentals states are written once if absent.  Small request files are answered
    together, and only prices of requested tickers are sorted for them.  Answers are written as partition
    ``epoch=<id>``, replaced if the batch is replayed, so every request_id
    appears exactly once.
    """
    checkpoint_root(spark)
    static = tables if tables.history is not None else replace(
        tables, history=materialize(spark, tables.fundamentals_history(), "stream-states"))
    sample = spark.read.parquet(landing)

    def answer(batch: DataFrame, epoch_id: int) -> None:
        req = batch.select("request_id", "ticker", "as_of_date")
        asked = static.prices.join(req.select("ticker").distinct(), "ticker", "left_semi")
        out = point_in_time_snapshot(req, replace(static, prices=asked)).withColumn("epoch", F.lit(epoch_id))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(out_path)
        )

    stream = _file_stream(spark, landing, sample.schema, batch_bytes)
    _run(stream.writeStream.foreachBatch(answer), checkpoint)
    spark.catalog.refreshByPath(out_path)
    return spark.read.parquet(out_path).drop("epoch")


def stream_new_filings(spark: SparkSession, filings: str, filing_facts: str, store_root: str, checkpoint: str,
                       batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build fundamentals continuously as filing index and fact files land.

    Both file streams feed one query.  Each micro-batch lands its raw rows in
    ``raw_filings`` and ``raw_facts`` (partition per source quarter and
    micro-batch, replaced on replay).  Once all landed files are in, the
    fundamentals of every source quarter that got rows are rebuilt from all raw
    rows of that quarter, once for each run.  A fact arriving before its filing is
    joined when the filing lands; the final store equals a batch build.
    """
    checkpoint_root(spark)
    schemas = {"raw_filings": spark.read.parquet(filings).schema, "raw_facts": spark.read.parquet(filing_facts).schema}
    subs, facts = (_file_stream(spark, path, schema, batch_bytes).withColumn("_table", F.lit(name))
                   for path, (name, schema) in zip((filings, filing_facts), schemas.items()))

    def land(batch: DataFrame, epoch_id: int) -> None:
        for name, schema in schemas.items():
            path = table_path(store_root, name)
            (
                batch.where(F.col("_table") == name).select(*schema.names, F.lit(epoch_id).alias("epoch"))
                # Several tasks, and so files, for each quarter.
                .repartition("source_quarter", F.pmod(F.xxhash64("adsh"), F.lit(8)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("source_quarter", "epoch")
                .parquet(path)
            )
            spark.catalog.refreshByPath(path)

    def rebuild(quarters: list[str]) -> None:
        s, f = (spark.read.schema(schema).parquet(table_path(store_root, name)).where(F.col("source_quarter").isin(quarters))
                for name, schema in schemas.items())
        write_fundamentals(spark, build_fundamentals(read_submissions(s), read_numeric_facts(f)), store_root)

    _run(subs.unionByName(facts, allowMissingColumns=True).writeStream.foreachBatch(land), checkpoint)
    if all(table_exists(spark, store_root, name) for name in schemas):
        landed = [spark.readStream.schema("source_quarter string").parquet(table_path(store_root, name)).select("source_quarter")
                  for name in schemas]
        _for_new_parts(landed[0].unionByName(landed[1]), rebuild, checkpoint)
    if not table_exists(spark, store_root, "fundamentals"):
        return spark.createDataFrame([], build_fundamentals(
            *(read(spark.createDataFrame([], schema)) for read, schema in zip((read_submissions, read_numeric_facts), schemas.values()))
        ).schema)
    return read_fundamentals(spark, store_root)
