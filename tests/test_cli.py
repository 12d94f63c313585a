import pytest

from cohortcast import schemas
from cohortcast.cli import main
from cohortcast.config import MONTHLY
from cohortcast.operators.models import model_to_long
from cohortcast.operators.training import train_curves
from cohortcast.plans.modelling import ForecastOutputs
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.stored import StoredTable
from cohortcast.sources.warehouse import Warehouse
from tests.support import (
    DEFAULT_ATTRIBUTES,
    assert_same_rows,
    collect_sorted,
    subscriber,
    write_tables,
)


def run(command):
    main(command.split())


def test_individual_commands_match_full_refresh(spark, folder, odd_tables):
    costs_option = f"--costs {odd_tables}/payout_costs.parquet"
    run(
        f"extract {odd_tables}/weekly_subscribers.parquet {folder} week --run-date 2021-03-17"
    )
    run(f"train {folder}/week/training {folder}/models week")
    run(
        f"predict {folder}/week/scoring {folder} {folder}/models week final-curves {costs_option} "
        f"--priors {odd_tables}/weekly_priors.parquet"
    )
    run(f"acquisition {folder} {odd_tables}/signup_counts.parquet {folder}")
    run(f"publish {folder} {folder} week {costs_option}")
    run(f"refresh {odd_tables} {folder}/whole --run-date 2021-03-17")

    def read_table(path):
        return StoredTable.find(spark, f"{folder}/{path}").read()

    assert_same_rows(
        read_table("week/segment_value"),
        read_table("whole/runs/final-curves/202110/week/segment_value"),
    )
    for table in (
        "serving/curves/week/current",
        "serving/curves/week/history",
        "serving/costs",
    ):
        assert_same_rows(read_table(table), read_table(f"whole/{table}"))
    assert len(StoredTable.find(spark, f"{folder}/acquisition").data_folders()) == 4


def test_raw_files_are_imported_and_scored(spark, tmp_path, odd_tables):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    header = ";".join(schemas.scoring_extract_schema(MONTHLY).names)
    (input_dir / "good.csv").write_text(
        f"{header}\na;202103;R1;AA;o1;1;x;1;MONTH;2;2\n"
    )
    # Synthetic source error message.
    (input_dir / "failed.csv").write_text("Code: 1. No data today\n")
    for cadence_name in ("week", "month"):
        run(
            f"train {odd_tables}/{cadence_name}ly_subscribers.parquet {tmp_path}/models {cadence_name} --levels country pid"
        )
    run(f"import-files {input_dir} {tmp_path}/imported")
    run(f"score-files {input_dir} {tmp_path}/scored {tmp_path}/models")
    file_status_df = StoredTable(spark, f"{tmp_path}/imported/verdicts").read()
    assert collect_sorted(file_status_df, "verdict") == [
        ("accepted",),
        ("source_error",),
    ]
    assert collect_sorted(
        StoredTable(spark, f"{tmp_path}/scored/refused").read(), "verdict"
    ) == [("source_error",)]
    forecast_df = ForecastOutputs(spark, f"{tmp_path}/scored", MONTHLY).forecast.read()
    assert collect_sorted(forecast_df, "tracking_id", "month01") == [("a", 2.0)]


def test_report_fails_if_output_path_exists(spark, folder, odd_tables):
    run(f"report curve_load_check {odd_tables} {folder}/report")
    assert spark.read.parquet(f"{folder}/report").count() == 10
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(f"report curve_load_check {odd_tables} {folder}/report")


def test_stream_command_processes_available_data_and_exits(spark, folder, odd_tables):
    charges_df = Warehouse(spark, odd_tables).charges()
    charges_df.write.parquet(f"{folder}/inbox")
    run(f"stream-billing {folder}/inbox {folder}/billing")
    total_df = (
        StoredTable.find(spark, f"{folder}/billing/days")
        .read()
        .selectExpr("sum(attempts + late_charges)")
    )
    assert total_df.first()[0] == charges_df.distinct().count()


def test_predict_supports_model_with_learned_weights(
    spark, folder, sample_tables, capsys
):
    source_path = f"{sample_tables}/monthly_subscribers.parquet"
    run(f"train-learned {source_path} {folder}/models month learned")
    priors_option = capsys.readouterr().out.removeprefix("predict with")
    run(f"predict {source_path} {folder} {folder}/models month learned {priors_option}")
    forecast_df = ForecastOutputs(spark, folder, MONTHLY).forecast.read()
    actual_df = spark.read.parquet(source_path).filter("month01 + month02 IS NOT NULL")
    predicted_rate, actual_rate = (
        df.selectExpr("sum(month02) / sum(month01)").first()[0]
        for df in (forecast_df, actual_df)
    )
    assert predicted_rate == pytest.approx(actual_rate, rel=0.05)


@pytest.mark.parametrize("column", ["pid", "advertiser_id", "price_point"])
def test_train_fails_on_malformed_value_in_unused_column(spark, tmp_path, column):
    valid_row = subscriber(MONTHLY, "a", "2021-01-01", [1] * 12)
    # The second row is deliberately corrupted.
    lines = [valid_row, valid_row.values(), {**valid_row, column: "abc"}.values()]
    (tmp_path / "input.csv").write_text(
        "".join(";".join(map(str, line)) + "\n" for line in lines)
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        run(f"train {tmp_path}/input.csv {tmp_path}/models month")
    spark.read.csv(
        f"{tmp_path}/input.csv", sep=";", header=True, inferSchema=True
    ).write.parquet(f"{tmp_path}/typed")
    with pytest.raises(schemas.SchemaError, match=f"{column} is string"):
        run(f"train {tmp_path}/typed {tmp_path}/models month")
    assert not list(tmp_path.rglob("_commits"))


def test_train_reads_partitioned_parquet(spark, folder, sample_tables):
    subscribers_df = Warehouse(spark, sample_tables).subscribers(MONTHLY)
    subscribers_df.write.partitionBy("region", "periodicity").parquet(f"{folder}/input")
    run(f"train {folder}/input {folder}/models month")
    saved_model = ModelStore(spark, f"{folder}/models").load(MONTHLY)
    assert_same_rows(
        model_to_long(saved_model), model_to_long(train_curves(subscribers_df, MONTHLY))
    )


def test_load_costs_supports_semicolon_and_comma_delimiters(spark, tmp_path):
    files = {
        "first.csv": b'network_operator;advertiser;country;Payout\no1;" a,""b"";";NA;0.5\n;;NA;\n;;NA;\n',
        "second.csv": b'network_operator,advertiser,country,Payout\r\no1," a,""b"";",NA,0.25\r\n,,NA,\r\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
        run(f"load-costs {tmp_path}/{name} {tmp_path}")
    assert collect_sorted(StoredTable(spark, f"{tmp_path}/cost_moves").read()) == [
        (None, None, "NA", 1, 0, None, None),
        ("o1", ' a,"b";', "NA", 1, 1, 0.5, 0.375),
    ]


def test_unify_names_changes_only_advertiser_names(spark, tmp_path):
    spellings = ["Caf\u00e9", "CAF\u00c9 ", "Cafe\u0301", "Cafe", None]
    rows = [
        subscriber(MONTHLY, str(i), "2021-01-01", [i], advertiser=name)
        for i, name in enumerate(spellings)
    ]
    rows[2]["advertiser_id"] = 2
    write_tables(
        tmp_path,
        monthly_subscribers=rows,
        payout_costs=[{**DEFAULT_ATTRIBUTES, "advertiser": spellings[0]}],
    )
    run(f"unify-names {tmp_path} {tmp_path}/unified")
    table_names = ("advertiser_names", "monthly_subscribers")
    mapping_df, normalized_df = (
        StoredTable(spark, f"{tmp_path}/unified/{name}").read() for name in table_names
    )
    assert collect_sorted(mapping_df) == [
        (spellings[1], spellings[0], 1, 0, 0, 2),
        ("Cafe", "Cafe", 1, 0, 0, 1),
        (spellings[2], spellings[0], 1, 0, 0, 2),
        (spellings[0], spellings[0], 1, 1, 0, 2),
    ]
    original_df = Warehouse(spark, str(tmp_path)).subscribers(MONTHLY)
    assert_same_rows(
        normalized_df, original_df.replace(spellings[1:3], spellings[0], "advertiser")
    )
