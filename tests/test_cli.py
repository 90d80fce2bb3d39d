"""End-to-end CLI tests, from a synthetic CSV file to the dashboard."""

from datetime import datetime

import pytest

from tests.comparing import assert_rows_equal
from tests.samples import make_df, make_raw_line, make_messages
from tillroll import cli
from tillroll.jobs.reporting import Dashboard
from tillroll.plans.catalog import QUERIES
from tillroll.settings import Settings
from tillroll.sources.topics import KafkaTopic

SAMPLE_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1,A,MUG,2,3/7/2025 9:05,2.50,17,France
1,A,MUG,2,3/7/2025 9:05,2.50,17,France
C2,A,MUG,-1,3/7/2025 9:30,2.50,17,France
3,B,"POT, LARGE",1,3/8/2025 10:00,9.00,,Spain
4,B
"""


@pytest.fixture
def tillroll(spark, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that uses the test session, keeps all data under `tmp_path` and returns stdout."""
    (tmp_path / "export.csv").write_text(SAMPLE_CSV)
    settings = Settings.from_environment(
        {"TILLROLL_HOME": str(tmp_path), "CSV_PATH": f"{tmp_path}/export.csv"}
    )
    monkeypatch.setattr(Settings, "from_environment", lambda: settings)
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


def test_individual_steps_and_full_rerun_give_same_results(spark, tillroll, tmp_path):
    def read_country_revenue():
        dataset = Dashboard(spark, tmp_path / "dashboard").read("bi_country")
        return dataset.select("country", "total_revenue", "sort_no")

    assert "Published 4 messages" in tillroll("publish")
    tillroll("load", "--drain", "--trigger-interval", "")
    assert "bi_top_products" in tillroll("report")
    assert_rows_equal(read_country_revenue(), [("Spain", 9.0, 1), ("France", 5.0, 2)])

    tillroll("run")
    assert_rows_equal(read_country_revenue(), [("Spain", 9.0, 1), ("France", 5.0, 2)])
    assert "POT LARGE" in tillroll("sql", "SELECT description FROM retail_transactions")


def test_warehouse_supports_export_column_names(spark, tillroll, tmp_path):
    tillroll("--export-names", "run")
    sql = 'SELECT "InvoiceNo", year FROM retail_transactions WHERE "TotalAmount" > 6'
    tillroll("--export-names", "sql", sql, "--output", f"{tmp_path}/answer")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/answer"), [("3", 2025)])

    tillroll("--export-names", "report", "--exact")
    for folder in ("dashboard", "exact_dashboard"):
        customers = Dashboard(spark, tmp_path / folder).read("bi_top_customers")
        assert_rows_equal(
            customers.select("customer_id", "country", "total_spent"),
            [("17", "France", 5.0)],
        )


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "country-totals",
            ["country", "total_units_sold"],
            [("France", 2), ("Spain", 1)],
        ),
        ("sessions", ["invoice_no", "line_count"], [("1", 2), ("C2", 1), ("3", 1)]),
    ],
)
def test_live_table_is_updated_from_topic(
    spark, tillroll, tmp_path, name, columns, expected
):
    tillroll("publish")
    tillroll("watch", name, "--drain", "--trigger-interval", "")
    tillroll("show", name, "--output", f"{tmp_path}/shown")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/shown").select(columns), expected)


def test_streaming_windows_keep_on_time_sales_when_timestamps_decrease(
    spark, tillroll, tmp_path
):
    years = (2025, 1970, 1969)
    messages = make_messages(
        make_raw_line(str(year), "A", invoice_date=f"1/1/{year} 0:00") for year in years
    )
    timestamped_messages = [
        message | {"msg_time": datetime(year, 1, 1)}
        for message, year in zip(messages, years)
    ]
    Settings(home=str(tmp_path)).topic(spark).append(
        make_df(spark, "topic_messages", timestamped_messages)
    )
    tillroll(
        "watch",
        "hourly-windows",
        "--drain",
        "--trigger-interval",
        "",
        "--batch-limit",
        "1",
    )
    tillroll("show", "hourly-windows", "--output", f"{tmp_path}/shown")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/shown").selectExpr("year(window_start)"),
        zip(years),
    )


def test_declared_load_can_be_audited_with_catalog_queries(spark, tillroll, tmp_path):
    (tmp_path / "export.csv").write_text(
        SAMPLE_CSV + "5,A,MUG,2,3/9/2025 9:05,50000000,17,France\n"
    )
    tillroll("publish")
    tillroll("load", "--declared", "--drain", "--trigger-interval", "")
    tillroll("snapshot", f"{tmp_path}/copy")
    audit = QUERIES["reconcile_stored_revenue"](spark, f"{tmp_path}/copy")
    assert_rows_equal(
        audit.groupBy("stored_revenue", "agrees").count(), [(14, True, 7), (5, True, 1)]
    )
    assert "total_amount" in tillroll(
        "sql", "SELECT violation FROM retail_transactions_quarantine"
    )


def test_lists_queries_and_writes_query_output(spark, tillroll, small_data, tmp_path):
    assert len(tillroll("queries").splitlines()) == len(QUERIES)
    tillroll("query", "bi_hour", small_data, "--output", f"{tmp_path}/hours")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/hours"),
        QUERIES["bi_hour"](spark, small_data).collect(),
    )


def test_setting_bootstrap_servers_selects_kafka_topic(spark):
    topic = Settings.from_environment(
        {"KAFKA_BOOTSTRAP_SERVERS": "broker.invalid:9092"}
    ).topic(spark)
    assert isinstance(topic, KafkaTopic) and topic.name == "retail_topic"
