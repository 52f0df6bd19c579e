"""Reading a source table or a pushed-down query from an operational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table, or a subquery in parentheses with an alias, over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries; without them it is one task, which is
    only right for small results such as pushed-down aggregates.
    """
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a partition count")
        return spark.read.jdbc(url, table_or_query, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table_or_query, properties=properties)
