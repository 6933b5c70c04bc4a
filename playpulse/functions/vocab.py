"""Display vocabulary: code -> label maps.

Labels are looked up exactly (case, spaces and Unicode as stored); a code without a
label keeps its value and NULL stays NULL. The vocabulary is what people see on screen,
so it is read once and every map becomes one constant inside the scan's stage.
"""

from __future__ import annotations

import json
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Vocabulary:
    def __init__(self, table: DataFrame):
        self._maps: dict = {}
        for r in table.select("map_name", "code", "label").where(F.col("code").isNotNull()).collect():
            # One label per code and map; copies of a row are identical.
            self._maps.setdefault(r.map_name, {})[r.code] = r.label

    @classmethod
    def from_dict(cls, spark, maps: dict) -> "Vocabulary":
        rows = [(m, c, lab) for m, entries in maps.items() for c, lab in entries.items()]
        df = spark.createDataFrame(rows, "map_name string, code string, label string")
        return cls(df)

    def known_label(self, value: Column, map_name: str) -> Column:
        """Label of ``value`` in ``map_name``; NULL if it has none.

        The labels lie in groups by a checksum of their code, since Spark searches a map from
        its start. A row thus looks through one or two labels, however many there are.
        """
        labels = self._maps.get(map_name, {})
        groups: list[dict] = [{} for _ in range(max(1, len(labels)))]
        for code, label in sorted(labels.items()):
            groups[crc32(code.encode()) % len(groups)][code] = label
        group = F.get(F.from_json(F.lit(json.dumps(groups)), "array<map<string,string>>"), (F.crc32(value) % len(groups)).cast("int"))
        return F.try_element_at(group, value)

    def label(self, value: Column, map_name: str) -> Column:
        """Label of ``value`` in ``map_name``, else ``value``."""
        return F.coalesce(self.known_label(value, map_name), value) if self._maps.get(map_name) else value

    def recode(self, df: DataFrame, columns: dict) -> DataFrame:
        """Replace each ``column`` of ``df`` by its label in ``columns[column]`` (a map name)."""
        return df.withColumns({c: self.label(F.col(c), m) for c, m in columns.items()})
