"""Parse and validate raw lines from extract files with differing headers.

The input has one row per line: `file_name`, `line_no` and `line_text`. Each file's header is parsed into column
positions, and that layout is joined back to the lines. A file is never shuffled into a single partition, so parsing
one huge file is distributed as evenly as parsing many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    least,
    lit,
    lower,
    map_from_arrays,
    map_values,
    nullif,
    right,
    rlike,
    struct,
    transform,
    when,
)

from cohortcast import schemas
from cohortcast.config import MONTHLY, WEEKLY, Cadence
from cohortcast.functions.curves import curve_total
from cohortcast.functions.delimited import (
    parse_date,
    parse_decimal,
    parse_integer,
    split_fields,
)
from cohortcast.functions.keys import all_not_null
from cohortcast.operators.relational import SkewAwareLookup

# Error responses from the source database contain this text.
SOURCE_ERROR_MARK = "Code: "

FIELDS = {
    "tracking_id": schemas.TEXT,
    "joined_date": schemas.DATE,
    "vintage": schemas.INTEGER,
    **schemas.ATTRIBUTES,
}
_REQUIRED_FIELDS = ("tracking_id", "vintage", "pid", "advertiser_id")
_PARSERS = {
    schemas.INTEGER: parse_integer,
    schemas.NUMBER: parse_decimal,
    schemas.DATE: parse_date,
}


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer each file's cadence and column positions (1-based, or 0 if absent), and flag any header error."""
    header_lookup = SkewAwareLookup(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no")),
        ["file_name", "line_no"],
    )
    headers = header_lookup.join_to(lines, "left_semi").withColumnsRenamed(
        {"line_no": "header_line", "line_text": "header"}
    )
    cadence = when(
        array_contains("names", WEEKLY.vintage_column), WEEKLY.name
    ).otherwise(MONTHLY.name)
    payment_pattern = concat(lit(r"\A"), "cadence", lit(r"[0-9]{2}\z"))

    def get_position(field: str) -> Column:
        return array_position(
            "names", concat(lit("joined_"), "cadence") if field == "vintage" else field
        )

    parsed_headers = (
        headers.distinct()
        .withColumn("names", split_fields(lower("header")))
        .withColumn("cadence", cadence)
        .withColumn(
            "payment_names",
            array_distinct(
                F.filter("names", lambda name: rlike(name, payment_pattern))
            ),
        )
        .withColumn(
            "periods",
            transform("payment_names", lambda name: right(name, lit(2)).cast("int")),
        )
    )
    has_fields = (
        least(*(get_position(field) for field in FIELDS if field != "joined_date")) > 0
    )
    is_complete = (has_fields & array_contains("periods", 1)).eqNullSafe(True)
    header_error = when(col("header").contains(SOURCE_ERROR_MARK), "source_error").when(
        ~is_complete, "missing_columns"
    )
    return parsed_headers.select(
        "file_name",
        "header_line",
        "cadence",
        "periods",
        is_complete.alias("is_complete"),
        header_error.alias("header_fault"),
        array_size("names").alias("width"),
        array(*map(get_position, FIELDS)).alias("field_positions"),
        transform("payment_names", lambda name: array_position("names", name)).alias(
            "payment_positions"
        ),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every line into a validation `status` and, for 'ok' lines, typed values.

    The status is the first match among 'header', 'skipped' (the file lacks a required column), 'bad_width' (malformed
    quoting or a wrong field count), 'missing' (a required field is empty), 'bad_type' and 'ok'. `payments` maps period
    to amount. `line_text` is kept only for lines that are not 'ok'. Materialize the result before filtering it, or
    predicate pushdown repeats the parsing inside the filter.
    """

    def extract_fields(positions_col: str) -> Column:
        return transform(
            positions_col,
            lambda pos: nullif(get("fields", pos.cast("int") - 1), lit("")),
        )

    parsers = {
        field: _PARSERS[data_type]
        for field, data_type in FIELDS.items()
        if data_type in _PARSERS
    }
    tokenized = (
        SkewAwareLookup(infer_file_layouts(lines), ["file_name"])
        .join_to(lines, "inner")
        .withColumn("fields", when(col("is_complete"), split_fields(col("line_text"))))
        .withColumns(
            {
                "texts": extract_fields("field_positions"),
                "payment_texts": extract_fields("payment_positions"),
            }
        )
        .withColumns(
            {f"{field}_text": col("texts")[index] for index, field in enumerate(FIELDS)}
        )
    )
    values = {field: col(f"{field}_text") for field in FIELDS}
    values |= {field: parse(values[field]) for field, parse in parsers.items()}
    typed = tokenized.withColumns(
        {**values, "amounts": transform("payment_texts", parse_decimal)}
    )

    type_error_conditions = [
        f"({field}_text IS NOT NULL AND {field} IS NULL)" for field in parsers
    ]
    type_error_conditions.append(
        "array_size(array_compact(amounts)) < array_size(array_compact(payment_texts))"
    )
    status = (
        when(col("line_no") == col("header_line"), "header")
        .when(~col("is_complete"), "skipped")
        .when(~array_size("fields").eqNullSafe(col("width")), "bad_width")
        .when(~all_not_null(f"{field}_text" for field in _REQUIRED_FIELDS), "missing")
        .when(expr(" OR ".join(type_error_conditions)), "bad_type")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    return typed.withColumn("status", status).select(
        "file_name",
        "line_no",
        "cadence",
        "header_fault",
        array_size("periods").alias("period_columns"),
        "status",
        when(~is_ok, col("line_text")).alias("line_text"),
        *(when(is_ok, col(field)).alias(field) for field in FIELDS),
        when(is_ok, map_from_arrays("periods", "amounts")).alias("payments"),
    )


def data_lines(parsed: DataFrame) -> DataFrame:
    """Return the non-header lines of files that have all required columns."""
    return parsed.filter(~col("status").isin("header", "skipped"))


def build_line_report(parsed: DataFrame) -> DataFrame:
    """Report each data line's status, field values, first payment and total payment."""
    total = when(col("status") == "ok", curve_total(map_values("payments")))
    return data_lines(parsed).select(
        "file_name",
        "line_no",
        "cadence",
        "status",
        *FIELDS,
        col("payments")[1].alias("first_amount"),
        total.alias("total_amount"),
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    malformed = data_lines(parsed).filter(col("status") != "ok")
    return malformed.select(
        "file_name", "line_no", "line_text", col("status").alias("reason")
    )


def get_typed_subscribers(parsed: DataFrame, cadence: Cadence) -> DataFrame:
    """Return a cadence's 'ok' lines in the training extract layout.

    `other_payments` holds the periods outside the horizon.
    """
    return parsed.filter(
        (col("status") == "ok") & (col("cadence") == cadence.name)
    ).selectExpr(
        "file_name",
        "line_no",
        *(
            f"vintage AS {cadence.vintage_column}" if field == "vintage" else field
            for field in FIELDS
        ),
        *(
            f"payments[{period}] AS {column}"
            for period, column in zip(cadence.periods, cadence.payment_columns)
        ),
        f"map_filter(payments, (period, amount) -> period NOT BETWEEN 1 AND {cadence.horizon}) AS other_payments",
    )


def validate_files(parsed: DataFrame) -> DataFrame:
    """Assign each file a `verdict`: 'source_error', 'missing_columns', 'empty', 'bad_rows' or 'accepted'.

    One malformed line rejects the file, since training on a partial extract would silently bias the curves. For a
    rejected file, `offending_line`, `offending_text` and `reason` describe its first malformed line, falling back to
    its header.
    """
    is_header = col("status") == "header"
    is_malformed = ~col("status").isin("header", "skipped", "ok")
    line = struct("line_no", "line_text", "status")
    file_stats = parsed.groupBy("file_name", "header_fault", "period_columns").agg(
        count_if(~is_header).alias("data_lines"),
        count_if(is_malformed).alias("bad_lines"),
        F.min(when(is_malformed, line)).alias("first_bad"),
        F.min(when(is_header, line)).alias("header"),
    )
    data_verdict = (
        when(col("data_lines") == 0, "empty")
        .when(col("bad_lines") > 0, "bad_rows")
        .otherwise("accepted")
    )
    has_valid_header = col("header_fault").isNull()
    offending = when(col("verdict") != "accepted", coalesce("first_bad", "header"))
    return file_stats.withColumn(
        "verdict", coalesce("header_fault", data_verdict)
    ).select(
        "file_name",
        "verdict",
        *(
            when(has_valid_header, col(name)).alias(name)
            for name in ("data_lines", "period_columns", "bad_lines")
        ),
        when(has_valid_header, col("first_bad.line_no")).alias("first_bad_line"),
        offending["line_no"].alias("offending_line"),
        offending["line_text"].alias("offending_text"),
        offending["status"].alias("reason"),
    )
