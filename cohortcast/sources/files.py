"""Readers for input files delivered by upstream systems."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from cohortcast import schemas
from cohortcast.operators.relational import SkewAwareLookup
from cohortcast.runtime import materialize
from cohortcast.sources.filesystem import Folder
from cohortcast.sources.formats import delimited_format
from cohortcast.sources.stored import StoredTable

_PARQUET_MAGIC = b"PAR1"


def read_input(
    spark: SparkSession,
    source: str,
    schema: StructType,
    separator: str | None = None,
    keep: Iterable[str] = (),
    optional: Iterable[StructField] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read a catalog table ('table:NAME'), a `StoredTable`, Parquet or delimited text, and enforce `schema`.

    Parquet is detected by its magic bytes, so directories can use any partitioning or naming scheme. `optional`
    columns are type-checked when present. NaN, which other tools write for missing numbers, is converted to null so
    it does not propagate through sums. See `read_delimited` for the other arguments.
    """
    if source.startswith("table:"):
        df = spark.table(source.removeprefix("table:"))
    elif versioned_table := StoredTable.find(spark, source):
        df = versioned_table.read()
    elif Folder(spark, source).first_bytes(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
        df = spark.read.parquet(source)
    else:
        df = read_delimited(
            spark, source, StructType([*optional, *schema]), separator, multiline
        )
    schema = schemas.with_optional_fields(schema, optional, df.columns)
    double_columns = [
        field.name for field in schema if field.dataType == schemas.NUMBER
    ]
    return schemas.conform_to_schema(df, schema, keep).withColumns(
        {name: expr(f"nanvl({name}, NULL)") for name in double_columns}
    )


def read_costs(spark: SparkSession, source: str) -> DataFrame:
    """Read a revenue share delivery. Text input may be semicolon- or comma-delimited; names are preserved exactly."""
    return read_input(spark, source, schemas.COSTS, multiline=True)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited text files that share a header.

    Columns are matched to `schema` by name, ignoring order and case; undeclared columns are read as strings. A type
    mismatch or a file with a different header fails the job that reads the rows, even if it does not use the affected
    column. Use `read_raw_lines` to quarantine malformed lines instead.

    Args:
        separator: Defaults to a semicolon or a comma, whichever occurs more often in the header.
        multiline: Allow line breaks in quoted fields. Each file is then read by a single task.
    """
    header = "".join(spark.read.text(path, lineSep="\n").first() or ())
    options = dict(
        delimited_format(separator or max(";,", key=header.count)).read_options,
        multiLine=str(multiline),
    )
    if not multiline or header.endswith("\r"):
        # Without an explicit lineSep, the reader accepts any line ending.
        del options["lineSep"]
    declared_types = {field.name: field.dataType for field in schema}
    columns = spark.read.options(**options).csv(path).columns
    file_schema = StructType(
        [
            StructField(name, declared_types.get(name.lower(), schemas.TEXT))
            for name in columns
        ]
    )
    df = spark.read.options(**options).schema(file_schema).csv(path)
    # Column pruning skips parsing unused columns. This always-true filter forces Spark to parse every typed column.
    typed_columns = [
        f"`{field.name}`" for field in file_schema if field.dataType != schemas.TEXT
    ]
    return df.filter(pmod(xxhash64(lit(0), *typed_columns), lit(1)) == 0)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or compressed files under `path` as rows of `file_name`, `line_no` and `line_text`.

    Large files are split into blocks and read in parallel. Lines are numbered within each block and then offset, so
    only the per-block line counts are shuffled into a single window partition per file.
    """
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = blocks.select(
        "file_name", "block", (last_line_no - col("last_serial")).alias("offset")
    )
    lines_with_offsets = SkewAwareLookup(offsets, ["file_name", "block"]).join_to(
        lines, "inner"
    )
    return lines_with_offsets.select(
        "file_name", (col("serial") + col("offset")).alias("line_no"), "line_text"
    )
