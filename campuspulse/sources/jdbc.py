"""Database tables over JDBC: read chosen columns, append batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: Sequence[str] | str = "*",
                    properties: Mapping[str, str] | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read the chosen columns of a database table.

    The column list goes to the database as the select list, and filters
    applied later are pushed into the query's ``WHERE`` clause.  Large
    tables should name a numeric ``partition_column`` with bounds, so the
    read is split over ``num_partitions`` parallel queries.
    """
    select = columns if isinstance(columns, str) else ", ".join(columns)
    source = table if select == "*" else f"(SELECT {select} FROM {table}) selected"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 1))
    return reader.load()


def append_to_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                   batch_size: int = 10_000) -> None:
    """Append rows to a database table (at least once: a retried batch may append again)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
