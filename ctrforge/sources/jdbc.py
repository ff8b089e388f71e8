"""Relational sources (product, advertiser and media tables, billing facts) over JDBC.

Reads are split on a numeric or date column so that every executor pulls its own
range instead of one connection streaming the whole table; filters and column
selections on the result are pushed to the database where the dialect allows.
The JDBC driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcSource:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    fetch_size: int = 10_000
    extra: dict[str, str] = field(default_factory=dict)

    def options(self, table: str, partition_column: str | None = None, lower: int | str | None = None,
                upper: int | str | None = None, partitions: int | None = None) -> dict[str, str]:
        """Reader options for ``table`` (a table name or a parenthesised query with an alias)."""
        opts = {"url": self.url, "dbtable": table, "fetchsize": str(self.fetch_size), **self.extra}
        for key, value in (("user", self.user), ("password", self.password), ("driver", self.driver)):
            if value is not None:
                opts[key] = value
        split = (partition_column, lower, upper, partitions)
        if any(v is not None for v in split):
            if any(v is None for v in split):
                raise ValueError("a split read needs partition_column, lower, upper and partitions")
            if int(partitions) < 1:
                raise ValueError("partitions must be at least 1")
            opts.update({"partitionColumn": partition_column, "lowerBound": str(lower),
                         "upperBound": str(upper), "numPartitions": str(int(partitions))})
        return opts

    def read(self, spark: SparkSession, table: str, **split) -> DataFrame:
        return spark.read.format("jdbc").options(**self.options(table, **split)).load()
