"""File formats: the JSON-text export, JSON-lines and Parquet round trips, CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

from playpulse.schema import ARRAY_COLUMNS, RAW_EVENT, STRUCT_COLUMNS


def _null_struct(dtype: StructType) -> Column:
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in dtype.fields])


def _with_text_numbers(dtype: DataType) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_text_numbers(dtype.elementType))
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _with_text_numbers(f.dataType)) for f in dtype.fields])
    return StringType() if isinstance(dtype, LongType) else dtype


def decode_json_column(text: Column, dtype: DataType) -> Column:
    """Parse JSON text into ``dtype``. NULL text gives NULL. Empty, ``null`` or malformed text
    gives NULL for arrays and a struct of NULL fields for structs.

    Text after the value is malformed, so the text is read as one member of an object, and the
    member behind it must come out too. Whole numbers are read as text first, since exports also
    write them in quotes.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    around = StructType([StructField("value", _with_text_numbers(dtype)), StructField("end", LongType())])
    read = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), around, options)
    parsed = F.when(read["end"] == 1, read["value"].try_cast(dtype))
    if isinstance(dtype, StructType):
        return F.when(text.isNull(), F.lit(None).cast(dtype)).otherwise(F.coalesce(parsed, _null_struct(dtype)))
    return parsed


def decode_json_export(json_events: DataFrame) -> DataFrame:
    """The JSON-text export in the nested raw schema (same column names and order)."""
    types = {f.name: f.dataType for f in RAW_EVENT.fields}
    cols = []
    for name in json_events.columns:
        if name in STRUCT_COLUMNS or name in ARRAY_COLUMNS:
            cols.append(decode_json_column(F.col(name), types[name]).alias(name))
        elif name in types:
            cols.append(F.col(name).cast(types[name]).alias(name))
        else:
            cols.append(F.col(name))
    return json_events.select(*cols)


def write_decoded(json_events: DataFrame, path: str) -> DataFrame:
    decode_json_export(json_events).write.mode("overwrite").parquet(path)
    return json_events.sparkSession.read.schema(RAW_EVENT).parquet(path)


def jsonl_roundtrip(events: DataFrame, path: str, rows_per_file: int = 200_000) -> DataFrame:
    """Write events as JSON lines and read them back with the declared schema.

    The lines repeat every field name, so they are compressed to a small part of their size. A
    compressed file is read by one task, so ``rows_per_file`` bounds its size.
    """
    rows = events.select(*[f.name for f in RAW_EVENT.fields]).write.mode("overwrite")
    rows.option("maxRecordsPerFile", rows_per_file).json(path, compression="gzip")
    return events.sparkSession.read.schema(RAW_EVENT).json(path)


def null_empty_structs(df: DataFrame, structs=STRUCT_COLUMNS) -> DataFrame:
    """Top-level structs whose fields are all NULL become NULL."""
    cols = []
    for f in df.schema.fields:
        if f.name in structs and isinstance(f.dataType, StructType):
            all_null = None
            for g in f.dataType.fields:
                cond = F.col(f"{f.name}.{g.name}").isNull()
                all_null = cond if all_null is None else all_null & cond
            cols.append(F.when(all_null, F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def parquet_roundtrip(events: DataFrame, path: str) -> DataFrame:
    null_empty_structs(events.select(*[f.name for f in RAW_EVENT.fields])).write.mode("overwrite").parquet(path)
    return events.sparkSession.read.schema(RAW_EVENT).parquet(path)


def header_columns(headers: DataFrame, export_name: str) -> list[str]:
    rows = (
        headers.where(F.col("export_name") == F.lit(export_name))
        .select("position", "column_name")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [r.column_name for r in rows]


def conform(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project onto a target header: missing columns as NULL text, extras dropped, header order.
    Names match exactly (case-sensitive)."""
    present = {c: c for c in df.columns}
    return df.select(*[F.col(f"`{c}`").alias(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])


def arrays_as_json(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, (ArrayType, StructType)) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


#: Quotes are doubled, as the CSV standard has it, and spaces and line breaks stay.
CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write headed CSV files, arrays as JSON. A file with line breaks in its values is read
    by one task, so ``rows_per_file`` bounds its size."""
    rows = arrays_as_json(df).write.mode("overwrite").options(**CSV, maxRecordsPerFile=rows_per_file)
    rows.option("quoteAll", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read such files back, as text or with a schema. Empty text comes back as NULL."""
    reader = spark.read.options(**CSV, multiLine=True)
    back = (reader.schema(schema) if schema else reader).csv(path)
    return back.select(*[F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) if t == "string" else F.col(f"`{n}`") for n, t in back.dtypes])
