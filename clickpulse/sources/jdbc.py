"""Lookup databases read over JDBC.

The caller supplies the URL, credentials and driver class; nothing is
stored in code.  A query runs with a timeout, and a table with a numeric
key can be read in parallel slices of that key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

#: Seconds after which the database cancels a lookup query.
QUERY_TIMEOUT_S = 1


@dataclass(frozen=True)
class Database:
    """Connection profile of one lookup database."""

    url: str
    user: str
    password: str = field(repr=False)
    driver: str | None = None
    query_timeout_s: int = QUERY_TIMEOUT_S

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "user": self.user, "password": self.password,
                "queryTimeout": str(self.query_timeout_s)}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def query_options(db: Database, query: str) -> dict[str, str]:
    """Options to read the result of one SQL query."""
    return {**db.options(), "query": query}


def partitioned_table_options(db: Database, table: str, column: str, lower: int, upper: int,
                              partitions: int, fetch_size: int = 10_000) -> dict[str, str]:
    """Options to read ``table`` in ``partitions`` parallel slices of a numeric ``column``."""
    return {**db.options(), "dbtable": table, "partitionColumn": column,
            "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(partitions), "fetchsize": str(fetch_size)}


def read_jdbc(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read with the given options (needs the database's JDBC driver on the classpath)."""
    return spark.read.format("jdbc").options(**options).load()


#: The live-pages query of the page database.
LIVE_PAGES_QUERY = "SELECT page_id, path, section_id FROM page_catalog WHERE is_live"
