"""Readers for landed raw tables: bars, corporate actions, filings, registry.

Each reader takes the landed DataFrame (from any format) and binds its
columns by name to the declared schema; cells that do not convert become
null.  ``load`` reads one landed Parquet table from a data root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlake.functions.dates import session_date
from pitlake.schemas import (
    CIK_MAP_SCHEMA,
    DIVIDEND_SCHEMA,
    NUMERIC_FACT_SCHEMA,
    SPLIT_SCHEMA,
    SUBMISSION_SCHEMA,
)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, converting each; bad cells become null."""
    cols = []
    for f in schema.fields:
        src = df.schema[f.name].dataType if f.name in df.columns else None
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif src == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_raw_bars(bars: DataFrame) -> DataFrame:
    """Vendor bars with their New York session date; an absent split column reads as 0."""
    if "stock_splits" not in bars.columns:
        bars = bars.withColumn("stock_splits", F.lit(0.0))
    return bars.select(
        session_date("bar_ts").alias("date"),
        "ticker",
        "open",
        "high",
        "low",
        "close",
        F.col("volume").cast("bigint").alias("volume"),
        "dividends",
        "stock_splits",
        "batch",
        "landed_at",
    )


def read_splits(events: DataFrame) -> DataFrame:
    """Split events as (date, split_ratio, ticker), dated by New York session date."""
    return _bind(
        events.select(
            session_date("event_ts").alias("date"), "split_ratio", "ticker"
        ),
        SPLIT_SCHEMA,
    )


def read_dividends(events: DataFrame) -> DataFrame:
    """Dividend events as (date, dividend_amount, ticker); kept, never used to adjust."""
    return _bind(
        events.select(
            session_date("event_ts").alias("date"), "dividend_amount", "ticker"
        ),
        DIVIDEND_SCHEMA,
    )


def read_submissions(filings: DataFrame) -> DataFrame:
    """The filing index with its eight declared columns, bound by name."""
    return _bind(filings, SUBMISSION_SCHEMA)


def read_numeric_facts(facts: DataFrame) -> DataFrame:
    """Numeric facts with the six declared columns plus the data set, bound by name.

    Dimension columns are dropped, so segment rows look like consolidated ones.
    """
    return _bind(facts, NUMERIC_FACT_SCHEMA)


_REGISTRY_ENTRY = "map<string, struct<cik_str: bigint, ticker: string, title: string>>"


def read_cik_map(docs: DataFrame) -> DataFrame:
    """Explode registry JSON documents into one row per entry with its source position."""
    entries = docs.select(F.explode(F.from_json("body", _REGISTRY_ENTRY)).alias("k", "v"))
    return _bind(
        entries.select(
            F.col("k").try_cast("bigint").alias("position"),
            F.col("v.cik_str").alias("cik"),
            F.col("v.ticker").alias("ticker"),
            F.col("v.title").alias("title"),
        ),
        CIK_MAP_SCHEMA,
    )
