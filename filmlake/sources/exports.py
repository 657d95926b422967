"""CSV and JSON exports that round-trip without data loss.

Each export is written to ``<output_dir>/<name>``. An existing export is replaced only after the new
one is fully written, and is archived under ``_replaced``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from filmlake.functions.numbers import finite_or_null
from filmlake.sources.files import Folder

# Quotes are escaped by doubling, per RFC 4180. An explicit line separator stops the parser from
# normalizing line breaks inside fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write CSV with a header and read it back. Nulls and empty strings become empty fields."""
    writer = df.write.format("csv").options(**_CSV_OPTIONS, emptyValue="")
    path = _write_export(writer, Folder(df.sparkSession, output_dir), name)
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``export_csv``, failing on any value that does not match the schema."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )


def export_json(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write JSON Lines with explicit nulls and read it back.

    NaN and infinity are written as null because JSON cannot represent them.
    """
    sanitized_df = df.select(
        *[
            _nullify_non_finite(F.col(f.name), f.dataType).alias(f.name)
            for f in df.schema
        ]
    )
    writer = sanitized_df.write.format("json").option("ignoreNullFields", False)
    path = _write_export(writer, Folder(df.sparkSession, output_dir), name)
    return read_json_export(df.sparkSession, path, df.schema)


def read_json_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines into typed columns, keeping the raw text in the ``line`` column."""
    parsed = F.from_json("value", schema, {"mode": "FAILFAST"})
    lines_df = spark.read.text(path).select(
        F.col("value").alias("line"), parsed.alias("parsed")
    )
    return lines_df.select("line", "parsed.*")


def _write_export(writer: DataFrameWriter, folder: Folder, name: str) -> str:
    run_id = f"{name}-{uuid4().hex}"
    writer.save(f"{folder.path}/_drafts/{run_id}")
    if folder.exists(name):
        folder.rename(name, f"_replaced/{run_id}")
    folder.rename(f"_drafts/{run_id}", name)
    return f"{folder.path}/{name}"


def _nullify_non_finite(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return finite_or_null(value)
    if isinstance(data_type, StructType):
        fields = [
            _nullify_non_finite(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
