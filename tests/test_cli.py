"""End-to-end CLI tests, from pulling data to querying it with SQL."""

import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.cli import main
from tallyhouse.publish.lanes import DeliveryError
from tests.building import body, document, make_line
from tests.comparing import duckdb_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    return run_cli


def test_pull_sync_resume_and_sql(spark, run, folder, monkeypatch):
    response = body([document(1, 1, [make_line(1, 21)])])
    service = SimpleNamespace(fetch=lambda request: response, refuse=lambda push: False)
    monkeypatch.setitem(sys.modules, "service", service)
    spark.range(1).toDF("account_id").write.parquet(f"{folder}/accounts")

    assert "Landed 10" in run(
        "pull", f"{folder}/accounts", folder, "--fetch", "service:fetch"
    )
    with pytest.raises(DeliveryError):
        run("sync", f"{folder}/responses", folder, "--sender", "service:refuse")
    assert "Sent 1 bodies" in run(
        "resume", folder, "--deliver-to", f"{folder}/delivered"
    )
    assert (
        '"$Units_Sold":42.000000'
        in next(Path(folder, "delivered").iterdir()).read_text()
    )
    assert "42.0" in run("sql", folder, "SELECT sum(quantity) FROM builds", "--synced")
    assert "42.0" in run("metric", "units_shipped", folder, "--account", "0")
    assert "42.0" not in run("metric", "units_shipped", folder, "--account", "1")
    assert spark.read.parquet(*run("folders", f"{folder}/sales").split()).count() == 2
    assert run("folders", f"{folder}/sales", "--unused") == ""


def test_extract_load_and_query(spark, run, data_dirs, folder):
    data_dir = data_dirs["awkward"]
    pages_path = f"{data_dir}/api_pages.parquet"
    [(n_archived,)] = duckdb_rows(
        data_dir,
        "SELECT count(*) FROM page_docs WHERE entity = 'item' AND archived = 'yes'",
    )
    extract_output = run(
        "extract", pages_path, folder, "--entity", "item", "--archived", "yes"
    )
    assert extract_output == f"Wrote {n_archived} rows\n"
    assert "Loaded 0" not in run("load", pages_path, f"{folder}/store")
    assert "Loaded 0" in run("load", pages_path, f"{folder}/store")
    assert "true" in run(
        "sql", f"{folder}/store", "SELECT count(*) > 0 FROM sales", "--synced"
    )
    diff_output = run("diff", data_dir, data_dir, f"{folder}/diff", "--entity", "build")
    assert diff_output == "0 documents differ\n"
    assert "units_built: Units built per day." in run("list")
    run("query", "units_built", data_dir, "--save", f"{folder}/built")
    assert spark.read.parquet(f"{folder}/built").columns == ["date", "value"]
