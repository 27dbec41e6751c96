import pytest

from dialhouse.cli import main
from tests.support import write_table
from tests.worked_example import write_feed_folder


def test_load_check_query_and_compact_warehouse(spark, tmp_path, capsys, caplog):
    warehouse_dir = str(tmp_path / "warehouse")
    feed_dir = write_feed_folder(tmp_path / "feeds", channels=["DESK,,"])
    assert (
        main(["check", warehouse_dir], spark) == 1
        and "There is no table" in caplog.text
    )
    assert (
        main(["load", str(tmp_path), warehouse_dir], spark) == 1
        and "subscribers is missing" in caplog.text
    )
    assert (
        main(["create", warehouse_dir], spark)
        == main(["check", warehouse_dir], spark)
        == 0
    )
    assert main(["load", feed_dir, warehouse_dir], spark) == 0
    assert "fact_usage: 4\nfact_billing: 2\n" in capsys.readouterr().out
    assert main(["check", warehouse_dir], spark) == 1
    assert "dim_channel.channel_name breaks not_null" in caplog.text
    assert main(["compact", warehouse_dir], spark) == 0
    assert (
        main(
            ["sql", warehouse_dir, "SELECT max(churn_rate_pct) FROM v_churn_monthly"],
            spark,
        )
        == 0
    )
    assert "66.6667" in capsys.readouterr().out


def test_stream_processes_available_files_into_queryable_table(spark, tmp_path, capsys):
    (tmp_path / "payments").mkdir()
    write_table(
        tmp_path / "payments" / "1.parquet", "payments", [{"payment_id": "P1"}] * 3
    )
    store_dir = str(tmp_path / "store")
    assert (
        main(
            ["stream", str(tmp_path), str(tmp_path), store_dir, "payment_dedup"], spark
        )
        == 0
    )
    assert (
        main(["sql", store_dir, "SELECT payment_id FROM distinct_payments"], spark) == 0
    )
    assert capsys.readouterr().out.count("P1") == 1


def test_report_writes_all_rows(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "coverage")
    query_name = "warehouse.calendar.calendar_coverage"
    assert main(["report", sample_dir, query_name, "--output", output_dir], spark) == 0
    assert spark.read.parquet(output_dir).count() == 7


def test_unknown_report_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["report", "anywhere", "analytics.revenue.nothing"])
    assert "there is no query" in capsys.readouterr().err
