"""Written intermediate tables and text helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.params import quoted
from playpulse.sources.tables import remove_path, temporary_dir

#: A word is a run of characters other than the space and the ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"


class WorkTables:
    """Tables that one job writes and reads again, under the session's shared work folder.

    Writing a table cuts the lineage: a lost executor costs the work since the last table,
    and later steps read the rows instead of computing them again. The tables are deleted when
    the program ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = temporary_dir(spark, purpose)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        remove_path(self.spark, f"{self.folder}/{name}")


def unit_hash(*columns: Column, seed: int = 0) -> Column:
    """A number in (0, 1) that depends only on the columns and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key isn't in ``ids``; rows without a key stay."""
    return docs.join(ids.select(key), key, "left_anti").select(*columns_of(docs))


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of a table, whatever characters their names have."""
    return [quoted(c) for c in df.columns]
