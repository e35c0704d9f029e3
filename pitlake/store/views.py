"""Queryable views over a store root, refreshed after writes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.store.writers import current_prices, read_fundamentals, read_membership, table_exists, table_path

VIEW_NAMES = ("prices", "fundamentals", "membership")


@dataclass
class StoreViews:
    """Temp views ``prices``, ``fundamentals`` and, when stored, ``membership``.

    ``prices`` shows one row per (ticker, date) across batches.  Call
    ``refresh`` after a write so the views list the new files.
    """

    spark: SparkSession
    root: str
    registered: list[str] = field(default_factory=list)

    def refresh(self) -> StoreViews:
        self.registered = []
        readers = {
            "prices": lambda: current_prices(self.spark, self.root),
            "fundamentals": lambda: read_fundamentals(self.spark, self.root),
            "membership": lambda: read_membership(self.spark, self.root),
        }
        for name in VIEW_NAMES:
            if table_exists(self.spark, self.root, name):
                self.spark.catalog.refreshByPath(table_path(self.root, name))
                readers[name]().createOrReplaceTempView(name)
                self.registered.append(name)
            elif self.spark.catalog.tableExists(name):
                self.spark.catalog.dropTempView(name)
        return self

    def table_exists(self, view_name: str) -> bool:
        return view_name in self.registered and self.spark.catalog.tableExists(view_name)

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run user SQL over the store's views."""
        return self.spark.sql(query, args=args) if args else self.spark.sql(query)

    def summary(self) -> DataFrame:
        """One row per registered view with the rows a reader sees now."""
        parts = [
            self.spark.table(v).select(F.lit(v).alias("view_name"), F.count(F.lit(1)).alias("rows"))
            for v in self.registered
        ]
        if not parts:
            return self.spark.createDataFrame([], "view_name string, rows bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def open_store(spark: SparkSession, root: str) -> StoreViews:
    """Register the store's views and return a handle to refresh and query them."""
    return StoreViews(spark, root).refresh()
