"""Column helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from campuspulse.session import shared_dir

#: The characters that separate words: space, tab, line feed, vertical tab,
#: form feed and carriage return (what ``bytes.split()`` splits on).
BLANKS = " \t\n\x0b\x0c\r"


def text_of(name: str = "text") -> Column:
    """The text column, null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def remove_all(text: Column, characters: str, by: str = "") -> Column:
    """Every given character replaced, one plain byte search each: faster than a pattern or ``translate``."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def words_of(text: Column) -> Column:
    """Array of the words of a text, in order."""
    return F.array_remove(F.split(remove_all(text, BLANKS[1:], " "), " "), "")


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def sample_rows(df: DataFrame, rows: int) -> list[Row]:
    """At most ``rows`` different rows, the same ones however ``df`` is dealt out.

    Rows are picked by hash, with the share to pick worked out first, so that
    tasks send little more than ``rows`` rows to the driver between them.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    share = min(1.0, 3 * rows / max(1, hashed.select("_hash").distinct().count()))
    picked = hashed.filter(F.pmod("_hash", F.lit(1 << 20)) <= int(share * (1 << 20))).distinct()
    return picked.orderBy("_hash", *df.columns).drop("_hash").limit(rows).collect()


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")
