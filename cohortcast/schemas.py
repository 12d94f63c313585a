"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortcast.config import Cadence

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _numeric_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, NUMBER)


ATTRIBUTES = {
    "region": TEXT,
    "country": TEXT,
    "network_operator": TEXT,
    "pid": INTEGER,
    "advertiser": TEXT,
    "advertiser_id": INTEGER,
    "periodicity": TEXT,
    "price_point": NUMBER,
}

PRIOR_POINTS = _schema(region=TEXT, period=INTEGER, rate=NUMBER, weight=NUMBER)
EXTRACT_LINES = _schema(file_name=TEXT, line_no=INTEGER, line_text=TEXT)
COSTS = _schema(network_operator=TEXT, advertiser=TEXT, country=TEXT, payout=NUMBER)
COST_DELIVERIES = StructType([StructField("delivered_on", DATE), *COSTS])
SIGNUP_COUNTS = _schema(
    joined_week=INTEGER,
    country=TEXT,
    network_operator=TEXT,
    advertiser=TEXT,
    periodicity=TEXT,
    joins=INTEGER,
)
CURVE_POINTS = _schema(
    vintage=INTEGER,
    region=TEXT,
    country=TEXT,
    network_operator=TEXT,
    advertiser=TEXT,
    periodicity=TEXT,
    period_label=TEXT,
    rates=NUMBER,
    lifetime=NUMBER,
)
CURVE_LOADS = StructType(
    [*_schema(line_id=INTEGER, loaded_on=DATE, cadence=TEXT), *CURVE_POINTS]
)
SUBSCRIPTIONS = _schema(
    tracking_id=TEXT, joined_at=TIME, **ATTRIBUTES, cancelled_at=TIME
)
CHARGES = _schema(
    charge_id=INTEGER,
    tracking_id=TEXT,
    network_operator=TEXT,
    charged_at=TIME,
    received_at=TIME,
    amount=NUMBER,
    reply=TEXT,
)


def training_extract_schema(cadence: Cadence) -> StructType:
    """Return the subscriber schema with a payment column for every period."""
    vintage = {cadence.vintage_column: INTEGER}
    return _schema(
        tracking_id=TEXT,
        joined_date=DATE,
        **vintage,
        **ATTRIBUTES,
        **_numeric_fields(cadence.payment_columns),
    )


def scoring_extract_schema(cadence: Cadence) -> StructType:
    """Return the subscriber schema with only the first payment column."""
    vintage = {cadence.vintage_column: INTEGER}
    return _schema(
        tracking_id=TEXT,
        **vintage,
        **ATTRIBUTES,
        **_numeric_fields([cadence.first_payment]),
    )


def priors(cadence: Cadence) -> StructType:
    """Return the schema for regional priors: an expert-defined curve and its weights."""
    return _schema(
        region=TEXT, **_numeric_fields(cadence.rate_columns + cadence.weight_columns)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, unlike one built from an empty Python list."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def _safe_cast_sql(
    name: str, source_type: DataType, target_type: DataType
) -> str | None:
    """Return SQL that casts column `name` to `target_type`, or None if the cast could change its meaning."""
    if source_type == target_type:
        return f"`{name}`"
    if isinstance(source_type, TimestampType) and target_type == TIME:
        return f"timestampadd(MICROSECOND, unix_micros(`{name}`), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    castable_type = {INTEGER: IntegralType, NUMBER: NumericType}.get(
        target_type, NullType
    )
    if isinstance(source_type, (castable_type, NullType)):
        return f"cast(`{name}` AS {target_type.simpleString()})"
    return None


def with_optional_fields(
    schema: StructType, optional: Iterable[StructField], columns: Iterable[str]
) -> StructType:
    """Return `schema` extended with the `optional` fields that appear in `columns`, ignoring case."""
    extra_columns = {name.lower() for name in columns} - set(schema.names)
    return StructType(
        [*schema, *(field for field in optional if field.name in extra_columns)]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Iterable[str] = ()
) -> DataFrame:
    """Select the columns of `schema` by name, ignoring case and order, plus any extra columns in `keep`.

    Narrower numeric types are upcast and timezone-aware timestamps are converted to UTC. Any other mismatch raises a
    `SchemaError` listing every offending column, before any rows are read.
    """
    actual_fields = {field.name.lower(): field for field in df.schema}
    select_exprs, errors = [], []
    for expected in schema:
        field = actual_fields.get(expected.name)
        if field is None:
            errors.append(f"{expected.name} is missing")
        elif cast_expr := _safe_cast_sql(field.name, field.dataType, expected.dataType):
            select_exprs.append(f"{cast_expr} AS `{expected.name}`")
        else:
            errors.append(
                f"{expected.name} is {field.dataType.simpleString()}, not {expected.dataType.simpleString()}"
            )
    extra_columns = [name for name in keep if name not in schema.names]
    errors += [
        f"{name} is missing"
        for name in extra_columns
        if name.lower() not in actual_fields
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(*select_exprs, *(f"`{name}`" for name in extra_columns))
