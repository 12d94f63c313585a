import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from cohortcast import schemas
from cohortcast.config import MONTHLY
from cohortcast.operators.extracts import snapshot_as_of, shift_late_bills
from cohortcast.plans.staging import (
    StagedExtracts,
    check_files,
    import_lines,
    quarantine_duplicate_ids,
)
from cohortcast.sources.files import read_input, read_raw_lines
from cohortcast.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    make_charge,
    make_df,
    collect_sorted,
    subscriber,
    subscribers,
)

HEADER = ";".join(schemas.scoring_extract_schema(MONTHLY).names)
LINE = "007;202101;NA;AA;o1;1;x;2;MONTH;1.5;3.0"


def make_lines_df(spark, *lines):
    rows = [
        {"file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_df(spark, schemas.EXTRACT_LINES, rows)


def test_staging_round_trips_special_strings(spark, folder):
    texts = [
        None,
        "",
        "NA",
        "null",
        " a ",
        '"',
        '""',
        'a"b;c',
        "a\nb",
        "a\r\nb",
        "\\",
        "#x",
        "é",
        "Зурвекс",
    ]
    texts += ["007", "1e3"]
    rows = [
        subscriber(
            MONTHLY, text or "id", "2020-01-31", [0.1, None, -1e-7], advertiser=text
        )
        for text in texts
    ]
    source_df = subscribers(spark, MONTHLY, rows)
    extracts = StagedExtracts(spark, folder, MONTHLY)
    assert_same_rows(extracts.stage_training(source_df, date(2021, 1, 1)), source_df)
    file = next(Path(extracts.training.data_folders()[0]).glob("*.csv.gz"))
    assert (
        gzip.decompress(file.read_bytes())
        .decode()
        .startswith(";".join(source_df.columns) + "\n")
    )


def test_snapshot_sets_future_periods_to_null(spark):
    rows = [
        subscriber(MONTHLY, day, day, [1, 2, 3])
        for day in ("2021-01-31", "2021-02-01", "2021-03-01")
    ]
    snapshot_df = snapshot_as_of(
        subscribers(spark, MONTHLY, rows), MONTHLY, date(2021, 2, 28)
    )
    assert collect_sorted(
        snapshot_df, "tracking_id", "month01", "month02", "month03"
    ) == [
        ("2021-01-31", 1, 2, None),
        ("2021-02-01", 1, None, None),
    ]


def test_staging_rejects_null_subscriber_identifier(spark, folder):
    extracts = StagedExtracts(spark, folder, MONTHLY)
    subscribers_df = subscribers(
        spark, MONTHLY, [subscriber(MONTHLY, "a", "2021-01-01", [1], pid=None)]
    )
    with pytest.raises(Exception, match="a subscriber lacks one of"):
        extracts.stage_training(subscribers_df, date(2021, 2, 1))
    assert not extracts.training.exists()


def test_shift_late_bills_compacts_payments_in_order(spark):
    subscribers_df = subscribers(
        spark,
        MONTHLY,
        [subscriber(MONTHLY, "a", "2021-01-01", [0, 5, None, 3, -0.0, -1])],
    )
    shifted_df = shift_late_bills(subscribers_df, MONTHLY)
    assert collect_sorted(shifted_df, *MONTHLY.payment_columns) == [
        (5, 3, -1, *[0] * 9)
    ]
    assert_same_rows(shift_late_bills(shifted_df, MONTHLY), shifted_df)


def test_import_parses_valid_lines_and_quarantines_invalid_lines(spark, folder):
    # Synthetic, deliberately malformed lines and their expected quarantine reasons.
    invalid_lines = {
        "": "bad_width",
        f"{LINE};1;1;1": "bad_width",
        f'{LINE};"1;1': "bad_width",
        f"{LINE[3:]};1;1": "missing",
        f"{LINE};2,50;1": "bad_type",
        f"{LINE};1;NaN": "bad_type",
        f"{LINE};1e999;1": "bad_type",
        f"{LINE}; 1;1": "bad_type",
        f"{LINE.replace(';2;', ';9223372036854775808;')};1;1": "bad_type",
    }
    import_lines(
        make_lines_df(
            spark, f"{HEADER};MONTH12;month13", f"{LINE};-.5;7", *invalid_lines
        ),
        folder,
    )
    assert (
        dict(
            collect_sorted(
                StoredTable(spark, f"{folder}/quarantine").read(), "line_text", "reason"
            )
        )
        == invalid_lines
    )
    parsed_df = StoredTable(spark, f"{folder}/month").read()
    columns = (
        "tracking_id",
        "region",
        "month01",
        "month02",
        "month12",
        "other_payments",
    )
    assert collect_sorted(parsed_df, *columns) == [
        ("007", "NA", 3, None, -0.5, {13: 7})
    ]
    assert StoredTable(spark, f"{folder}/week").read().isEmpty()


def test_check_files_reports_first_invalid_line(spark, folder):
    results_df = check_files(
        make_lines_df(spark, HEADER, LINE, "cut;short", HEADER), folder
    )
    assert collect_sorted(
        results_df, "verdict", "bad_lines", "offending_line", "offending_text", "reason"
    ) == [("bad_rows", 2, 3, "cut;short", "bad_width")]


def test_raw_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    text = "".join(f"{line_no}\n" for line_no in range(1, 2001))
    (tmp_path / "plain.csv").write_text(text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_raw_lines(session, str(tmp_path))
    assert collect_sorted(lines_df, "line_no", "line_text") == [
        (line_no, str(line_no)) for line_no in range(1, 2001) for _ in "ab"
    ]


def test_csv_input_resolves_columns_by_name_and_enforces_schema(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(
        b'Payout,note,COUNTRY,advertiser,network_operator\r\n0.5,n,NA,"a,b",\r\n'
    )
    (tmp_path / "bad.csv").write_text(
        "payout,country,advertiser,network_operator\nhalf,AA,x,o1\n"
    )
    assert collect_sorted(
        read_input(spark, str(tmp_path / "good.csv"), schemas.COSTS, ",")
    ) == [(None, "a,b", "NA", 0.5)]
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_input(spark, str(tmp_path / "bad.csv"), schemas.COSTS, ",").collect()
    with pytest.raises(schemas.SchemaError, match="joins is missing"):
        read_input(spark, str(tmp_path / "good.csv"), schemas.SIGNUP_COUNTS, ",")


def test_catalog_input_widens_types_and_converts_nan_to_null(spark):
    costs_sql = "SELECT 'o1' AS network_operator, NULL AS advertiser, 'AA' AS Country, float('NaN') AS payout"
    spark.sql(costs_sql).createOrReplaceTempView("delivered_costs")
    costs_df = read_input(spark, "table:delivered_costs", schemas.COSTS)
    assert costs_df.schema.simpleString() == schemas.COSTS.simpleString()
    assert collect_sorted(costs_df) == [("o1", None, "AA", None)]


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    charges_df = make_df(
        spark, schemas.CHARGES, [make_charge(1, "a", "2021-01-01 03:00", 1.0)]
    )
    tz_aware_df = charges_df.withColumn(
        "charged_at", expr("TIMESTAMP '2021-01-01 04:00:00+01:00'")
    )
    assert_same_rows(
        schemas.conform_to_schema(tz_aware_df, schemas.CHARGES), charges_df
    )


def test_deduplicates_identical_rows_and_quarantines_conflicting_ids(spark, folder):
    unique, duplicate, conflicting = (
        subscriber(MONTHLY, tracking_id, "2021-01-01", [1]) for tracking_id in "abc"
    )
    rows = [
        unique,
        duplicate,
        duplicate,
        conflicting,
        conflicting,
        {**conflicting, "month12": 1},
    ]
    quarantine_duplicate_ids(subscribers(spark, MONTHLY, rows), folder, MONTHLY)
    assert_same_rows(
        StoredTable(spark, f"{folder}/month/clean").read(),
        subscribers(spark, MONTHLY, rows[:2]),
    )
    assert_same_rows(
        StoredTable(spark, f"{folder}/month/quarantine").read(),
        subscribers(spark, MONTHLY, rows[3:]),
    )
