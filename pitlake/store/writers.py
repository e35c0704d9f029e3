"""Validated writes to the store and typed reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlake.schemas import (
    FUNDAMENTALS_COLUMNS,
    FUNDAMENTALS_SCHEMA,
    MEMBERSHIP_SCHEMA,
    PRICE_COLUMNS,
    PRICE_SCHEMA,
)


class SchemaError(ValueError):
    """A batch does not match the stored schema; nothing was written."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def conform_prices(df: DataFrame) -> DataFrame:
    """Check a candidate price batch against the stored schema, then cast and order it.

    Fails when a stored column is missing, another column is present, or a
    non-null value does not convert to its declared type.  Conversion
    failures are counted in one aggregate before anything is written.
    """
    have = set(df.columns)
    want = set(PRICE_COLUMNS)
    if have != want:
        missing = sorted(want - have)
        extra = sorted(have - want)
        raise SchemaError(f"price batch columns differ: missing {missing}, extra {extra}")
    cast = []
    bad = []
    for f in PRICE_SCHEMA.fields:
        c = F.col(f.name)
        src = df.schema[f.name].dataType
        if isinstance(src, T.StringType) and isinstance(f.dataType, T.BooleanType):
            conv = F.lower(F.trim(c)).try_cast("boolean")
        else:
            conv = c if src == f.dataType else c.try_cast(f.dataType)
        cast.append(conv.alias(f.name))
        bad.append(F.sum(F.when(c.isNotNull() & conv.isNull(), 1).otherwise(0)).alias(f.name))
    # Columns that have their stored type already cannot fail.
    bad = [b for b, f in zip(bad, PRICE_SCHEMA.fields) if df.schema[f.name].dataType != f.dataType]
    failed = {k: v for k, v in df.agg(*bad).first().asDict().items() if v} if bad else {}
    if failed:
        raise SchemaError(f"price batch has values that do not convert: {failed}")
    return df.select(*cast)


def write_prices(spark: SparkSession, df: DataFrame, root: str, batch: str) -> DataFrame:
    """Validate processed prices and store them as batch ``batch``, partitioned by date.

    Rewriting a batch replaces all its rows; other batches are kept, so two
    batches may hold the same (ticker, date).  The old rows stay in place until
    the new ones are complete: one commit replaces every date of either, and a date
    that the new rows lack gets a row marked ``emptied``, which no reader returns.
    Returns the stored table.
    """
    path = table_path(root, "prices")
    new = conform_prices(df).withColumns({"written": F.current_timestamp(), "emptied": F.lit(None).cast("boolean")})
    if table_exists(spark, root, "prices"):
        # One row for each session of the batch at most.
        dates = read_prices(spark, root).where(F.col("batch") == batch).select("date").distinct().collect()
        old = spark.createDataFrame(dates, "date date").withColumn("emptied", F.lit(True))
        new = new.unionByName(old, allowMissingColumns=True)
    (new.withColumn("batch", F.lit(batch)).repartition("date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch", "date").parquet(path))
    spark.catalog.refreshByPath(path)
    _write_ranges(spark, root, batch)
    return read_prices(spark, root)


def _write_ranges(spark: SparkSession, root: str, batch: str) -> None:
    """Keep the first and last date of every ticker in the batch just written.

    Only the batch's tickers are read; dates come from folder names.  If a write
    stops before this step, running it again mends the ranges.  A row without dates
    makes sure that a batch left without prices replaces its old ranges too.
    """
    rows = read_prices(spark, root).where(F.col("batch") == batch)
    ranges = rows.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    ranges = ranges.unionByName(spark.createDataFrame([(None, None, None)], ranges.schema))
    (ranges.withColumn("batch", F.lit(batch)).coalesce(8).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table_path(root, "price_ranges")))
    spark.catalog.refreshByPath(table_path(root, "price_ranges"))


def price_ranges(spark: SparkSession, root: str) -> DataFrame:
    """First and last stored date of every ticker, merged from one small part for each batch.

    Only a store written before the parts were kept is scanned.
    """
    if table_exists(spark, root, "price_ranges"):
        parts = spark.read.schema("ticker string, first_date date, last_date date, batch string").parquet(
            table_path(root, "price_ranges")).where("first_date is not null")
    else:
        parts = read_prices(spark, root).select("ticker", F.col("date").alias("first_date"), F.col("date").alias("last_date"))
    return parts.groupBy("ticker").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def read_prices(spark: SparkSession, root: str, written: bool = False) -> DataFrame:
    """Every stored price row with its batch, in the stored column order, and when it was ``written``.

    The time is stored with the rows, so a copied store gives the same answers.
    Only for files written before that was so, it is the time of the file.
    """
    path = table_path(root, "prices")
    schema = T.StructType([*PRICE_SCHEMA.fields]).add("written", "timestamp").add("emptied", "boolean").add("batch", "string")
    df = spark.read.schema(schema).option("basePath", path).parquet(path).where("emptied is null")
    time = F.coalesce("written", F.col("_metadata.file_modification_time")).alias("written")
    return df.select(*PRICE_COLUMNS, "batch", *([time] if written else []))


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices with one row per (ticker, date): the row written last, whatever its batch is called."""
    return newest_prices(read_prices(spark, root, written=True))


def newest_prices(p: DataFrame) -> DataFrame:
    """One row per (ticker, date) of stored prices read with their writing time."""
    best = F.max(F.struct("written", "batch", *[c for c in PRICE_COLUMNS if c not in ("ticker", "date")])).alias("r")
    return p.groupBy("ticker", "date").agg(best).select(
        *[F.col("date"), F.col("ticker")],
        *[F.col(f"r.{c}").alias(c) for c in PRICE_COLUMNS if c not in ("ticker", "date")],
    ).select(*PRICE_COLUMNS)


def write_fundamentals(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Store fundamentals as one replaceable unit per source quarter.

    Dynamic partition overwrite replaces exactly the quarters present in
    ``df`` and leaves every other quarter as it was.
    """
    path = table_path(root, "fundamentals")
    (
        df.select(*FUNDAMENTALS_COLUMNS)
        # Several tasks, and so files, for each quarter.
        .repartition("quarter", F.pmod(F.xxhash64("adsh"), F.lit(8)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("quarter")
        .parquet(path)
    )
    spark.catalog.refreshByPath(path)
    return read_fundamentals(spark, root)


def write_fact_versions(spark: SparkSession, versions: DataFrame, root: str) -> DataFrame:
    """Replace the stored fact versions, in folders by the year in which they were replaced.

    Versions still in force lie in the folder of year 9999, so a lookup reads no
    version that had been replaced in an earlier year.
    """
    path = table_path(root, "fact_versions")
    until = F.coalesce(F.year("known_to"), F.lit(9999)).alias("until_year")
    (versions.select("*", until).repartition("until_year", F.pmod(F.xxhash64("cik"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("until_year").parquet(path))
    spark.catalog.refreshByPath(path)
    return read_fact_versions(spark, root)


def read_fact_versions(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact versions, with ``until_year``, which their folders are named by."""
    return spark.read.parquet(table_path(root, "fact_versions"))


def stored_quarters(spark: SparkSession, root: str) -> DataFrame:
    """The source quarters present in the stored fundamentals (empty if none)."""
    path = table_path(root, "fundamentals")
    if not _exists(spark, path):
        return spark.createDataFrame([], "quarter string")
    return read_fundamentals(spark, root).select("quarter").distinct()


def read_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    path = table_path(root, "fundamentals")
    df = spark.read.schema(FUNDAMENTALS_SCHEMA).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in FUNDAMENTALS_SCHEMA.fields])


def write_membership(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Replace the stored timeline; dates are stored as dates (timestamps are cut to dates)."""
    path = table_path(root, "membership")
    out = df.select(
        F.col("ticker").cast("string"),
        F.to_date("entry_date").alias("entry_date"),
        F.to_date("exit_date").alias("exit_date"),
    )
    out.coalesce(1).write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    return read_membership(spark, root)


def read_membership(spark: SparkSession, root: str) -> DataFrame:
    path = table_path(root, "membership")
    df = spark.read.parquet(path)
    return df.select(*[F.to_date(F.col(f.name)).alias(f.name) if f.dataType == T.DateType()
                       else F.col(f.name) for f in MEMBERSHIP_SCHEMA.fields])


def write_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace a small whole table (splits, dividends, cik map)."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return _exists(spark, table_path(root, name))

