"""File formats and their Spark reader and writer options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)


def delimited_format(
    separator: str, compression: str = "none", fast: bool = False
) -> FileFormat:
    """Build a CSV format with a header row. Strings round-trip exactly, and type mismatches fail the read.

    With `fast`, gzip uses its fastest compression level, which produces slightly larger files.
    """
    common_options = {"sep": separator, "header": "true", "escape": '"'}
    return FileFormat(
        "csv",
        read_options={
            **common_options,
            "mode": "FAILFAST",
            "enforceSchema": "false",
            # Quoted fields may contain line breaks. This makes files unsplittable, so the writer keeps them small.
            "multiLine": "true",
            "lineSep": "\n",
            # Unquoted empty fields are always null. A Unicode noncharacter sentinel preserves "" as an empty string.
            "nullValue": "\uffff",
        },
        write_options={
            **common_options,
            "compression": compression,
            **({"zlib.compress.level": "BEST_SPEED"} if fast else {}),
            "maxRecordsPerFile": "1000000",
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )


PARQUET = FileFormat("parquet")
SEMICOLON_TEXT = delimited_format(";")
GZIP_SEMICOLON_TEXT = delimited_format(";", compression="gzip", fast=True)
COMMA_TEXT = delimited_format(",")
GZIP_EXTRACT = delimited_format(";", compression="gzip")
