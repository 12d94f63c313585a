"""Helpers for building test data and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast import schemas
from cohortcast.config import MONTHLY, WEEKLY, Cadence
from cohortcast.sources.filesystem import Folder

DEFAULT_ATTRIBUTES = {
    "region": "R1",
    "country": "AA",
    "network_operator": "o1",
    "pid": 1,
    "advertiser": "x",
    "advertiser_id": 1,
    "periodicity": "WEEK",
    "price_point": 1.0,
}

TABLE_SCHEMAS = {
    "weekly_subscribers": schemas.training_extract_schema(WEEKLY),
    "monthly_subscribers": schemas.training_extract_schema(MONTHLY),
    "weekly_priors": schemas.priors(WEEKLY),
    "monthly_priors": schemas.priors(MONTHLY),
    "daily_priors": schemas.PRIOR_POINTS,
    "payout_costs": schemas.COST_DELIVERIES,
    "signup_counts": schemas.SIGNUP_COUNTS,
    "curve_loads": schemas.CURVE_LOADS,
    "ledger_subscriptions": schemas.SUBSCRIPTIONS,
    "ledger_charges": schemas.CHARGES,
    "extract_lines": schemas.EXTRACT_LINES,
}


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> None:
    """Write every input table as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def subscriber(
    cadence: Cadence,
    tracking_id: str,
    signup_date: str | date,
    payments: Sequence,
    **attributes,
) -> dict:
    joined_date = date.fromisoformat(str(signup_date))
    return {
        "tracking_id": tracking_id,
        "joined_date": joined_date,
        cadence.vintage_column: int(
            joined_date.strftime("%G%V" if cadence == WEEKLY else "%Y%m")
        ),
        **DEFAULT_ATTRIBUTES,
        **dict(zip(cadence.payment_columns, payments)),
        **attributes,
    }


def subscribers(
    spark: SparkSession, cadence: Cadence, rows: Iterable[Mapping]
) -> DataFrame:
    return make_df(spark, schemas.training_extract_schema(cadence), rows)


def make_subscription(
    tracking_id: str, joined_at: str, cancelled_at: str | None = None, **overrides
) -> dict:
    raw_timestamps = {"joined_at": joined_at, "cancelled_at": cancelled_at}
    timestamps = {
        name: datetime.fromisoformat(value)
        for name, value in raw_timestamps.items()
        if value
    }
    return {"tracking_id": tracking_id, **timestamps, **DEFAULT_ATTRIBUTES, **overrides}


def make_charge(
    charge_id: int,
    tracking_id: str | None,
    charged_at: str,
    amount: float | None,
    received: str | None = None,
) -> dict:
    return {
        "charge_id": charge_id,
        "tracking_id": tracking_id,
        "network_operator": "o1",
        "charged_at": datetime.fromisoformat(charged_at),
        "received_at": datetime.fromisoformat(received or charged_at),
        "amount": amount,
    }


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        column.name for column in table.schema if pa.types.is_floating(column.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 9) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance for summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right), f"the values of {name} differ"


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before(table_suffix: str) -> Iterator[None]:
    """Inject and expect a crash between the write and the commit of the table whose path ends with `table_suffix`."""
    original_write_record = Folder.write_record

    def crash_or_write(folder: Folder, name: str, record: dict) -> None:
        if folder.path.endswith(table_suffix):
            raise SimulatedCrash(f"stopped before committing {table_suffix}")
        original_write_record(folder, name, record)

    with patch.object(Folder, "write_record", crash_or_write), pytest.raises(
        Exception, match="stopped before"
    ):
        yield
