import csv
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from marketloom import catalog, cli
from marketloom.plans import refresh
from marketloom.plans.segmentation import run_segmentation
from marketloom.reports.views import VIEWS
from marketloom.schemas import SELLERS, STAR_TABLES
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse.star import FACT_TABLE, DerivedStar, StoredStar
from tests.support import assert_matches_sql, collect_rows

STAGES = ("run_audit", "load_warehouse", "publish_views", "run_segmentation")


def stop(*_):
    raise InterruptedError


def test_interrupted_refresh_resumes_in_new_session(spark, messy, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "run_segmentation", stop)
        refresh.run_refresh(RawTables.from_parquet(spark, messy), store)

    monkeypatch.setattr(refresh, "run_audit", stop)
    monkeypatch.setattr(refresh, "load_warehouse", stop)
    session = spark.newSession()
    raw = RawTables.from_parquet(session, messy)
    summary = refresh.run_refresh(raw, TableStore(session, store.root))
    definition = catalog.sql_definitions()["full_refresh_run"]
    assert_matches_sql(summary.columns, collect_rows(summary), definition, messy)

    assert all(session.catalog.tableExists(view) for view in VIEWS)
    written_tables = {
        path.parent.name for path in Path(store.root).glob("*/*/_SUCCESS")
    }
    assert written_tables >= {
        *STAR_TABLES,
        "orders_valid_delivery",
        "column_profile",
        "dim_customer_rfm",
    }
    part_files = Path(store.root).glob("warehouse/customer_rfm.csv/*.csv")
    csv_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    stored_df = session.read.parquet(f"{store.root}/warehouse/dim_customer_rfm")
    assert {(row["customer_unique_id"], row["segment"]) for row in csv_rows} == set(
        collect_rows(stored_df.select("customer_unique_id", "segment"))
    )


@pytest.mark.parametrize("failing", STAGES)
def test_refresh_aborts_on_stage_failure_and_resumes_on_restart(
    store, monkeypatch, failing
):
    monkeypatch.setattr(refresh, "_fingerprint", lambda _: "same")

    def run_stages(fail_at=None, **options):
        calls = []
        for stage in STAGES:
            stub = (
                stop
                if stage == fail_at
                else lambda *_, stage=stage: calls.append(stage)
            )
            monkeypatch.setattr(refresh, stage, stub)
        with pytest.raises(InterruptedError if fail_at else FileNotFoundError):
            refresh.run_refresh(RawTables.of({}), store, **options)
        return tuple(calls)

    failed_index = STAGES.index(failing)
    assert run_stages(fail_at=failing) == STAGES[:failed_index]
    assert run_stages() == STAGES[min(failed_index, STAGES.index("publish_views")) :]
    assert run_stages(fail_at=failing) == STAGES[:failed_index]
    assert run_stages(resume=False) == STAGES


def test_interrupted_refresh_restarts_when_input_changes(
    spark, messy, store, monkeypatch
):
    audited_inputs = []
    monkeypatch.setattr(refresh, "run_audit", lambda raw, _: audited_inputs.append(raw))
    monkeypatch.setattr(refresh, "load_warehouse", stop)
    tables = RawTables.from_parquet(spark, messy).marketplace()
    repartitioned = tables | {"sellers": tables["sellers"].repartition(3)}
    changed = tables | {
        "sellers": tables["sellers"].withColumn("seller_city", lit("moved"))
    }
    inputs = [RawTables.of(version) for version in (tables, repartitioned, changed)]
    for raw in inputs:
        with pytest.raises(InterruptedError):
            refresh.run_refresh(raw, store)
    assert audited_inputs == [inputs[0], inputs[2]]


def test_segmentation_raises_on_missing_fact_column(spark, messy, store):
    store.write(
        FACT_TABLE, DerivedStar.from_parquet(spark, messy).fact().drop("payment_value")
    )
    with pytest.raises(KeyError, match="payment_value"):
        run_segmentation(StoredStar(store), store)


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_list_describes_every_query(self, capsys):
        cli.main(["list"])
        lines = capsys.readouterr().out.splitlines()
        assert [line.split()[0] for line in lines] == list(catalog.queries())
        assert all(line.endswith(".") for line in lines)

    def test_query_prints_and_writes_result(self, messy, store, capsys):
        cli.main(["query", "top_categories", "--input", messy, "--output", store.root])
        assert "fashion" in capsys.readouterr().out
        assert store.read("top_categories").count() == 3

    def test_ingested_files_can_be_queried(self, tmp_path, capsys):
        (tmp_path / "sellers.csv").write_text(",".join(SELLERS) + "\ns1,01037,NA,AA\n")
        cli.main(["ingest", "--input", str(tmp_path), "--output", f"{tmp_path}/raw"])
        cli.main(["query", "dim_seller", "--input", f"{tmp_path}/raw"])
        stdout = capsys.readouterr().out.replace(" ", "")
        assert "|sellers|1|4|1|" in stdout and "|s1|01037|NULL|AA|" in stdout

    def test_warehouse_commands_end_to_end(self, messy, store, capsys):
        warehouse_args = ["--warehouse", store.root]
        cli.main(["load", "--input", messy, *warehouse_args])
        cli.main(["merge", "--input", messy, *warehouse_args])
        cli.main(["compact", *warehouse_args])
        assert store.read(f"{FACT_TABLE}_changes").isEmpty()
        cli.main(["segment", *warehouse_args])
        statement = (
            "SELECT upper(category) FROM v_revenue_by_category WHERE category = :c"
        )
        cli.main(["sql", statement, "--param", "c=home", *warehouse_args])
        stdout = capsys.readouterr().out
        assert (
            stdout.count("PASS") == 6 and "Hibernating" in stdout and "HOME" in stdout
        )

    def test_rfm_segments_buyers_from_custom_table(self, spark, tmp_path, store):
        columns = (
            "id % 2 AS `client no.`",
            "id AS bill",
            "DATE '2024-01-01' AS day",
            "2.5 AS due",
        )
        spark.range(3).selectExpr(*columns).write.parquet(f"{tmp_path}/sales")
        column_args = [
            "--buyer",
            "client no.",
            "--order",
            "bill",
            "--time",
            "day",
            "--amount",
            "due",
        ]
        command = [
            "rfm",
            f"{tmp_path}/sales",
            "--as-of",
            "2024-01-03",
            "--output",
            store.root,
        ]
        cli.main([*command, *column_args])
        metrics = [row[:4] for row in collect_rows(store.read("buyer_segments"))]
        assert sorted(metrics) == [(0, 2, 2, 5), (1, 2, 1, 2.5)]
        with pytest.raises(KeyError, match="paid"):
            cli.main([*command, *column_args[:-1], "paid"])

    def test_shoppers_cleans_and_enriches_csv_export(self, tmp_path, store, caplog):
        (tmp_path / "export.csv").write_text(
            "Customer ID,Age,Gender,Item Purchased,Category,Purchase Amount (USD),Review Rating,"
            "Subscription Status,Shipping Type,Discount Applied,Promo Code Used,"
            "Previous Purchases,Frequency of Purchases,Season\n"
            "1,20,Male,Hat,Wear,53.50,3.0,Yes,Express,Yes,Yes,14,Fortnightly,Winter\n"
            "2,60,Male,Tie,Wear,64,,Yes,Express,Yes,No,2,Never,Spring\n"
        )
        source_args = [
            "--input",
            str(tmp_path),
            "--format",
            "csv",
            "--file-name",
            "shoppers=export.csv",
        ]
        with caplog.at_level(logging.INFO, "marketloom"):
            cli.main(["shoppers", *source_args, "--output", store.root])
        columns = ("review_rating", "age_group", "purchase_frequency_days", "season")
        assert collect_rows(
            store.read("shoppers").orderBy("customer_id").select(*columns)
        ) == [
            (3.0, "Young Adult", 14, "Winter"),
            (3.0, "Senior", None, "Spring"),
        ]
        assert "before filling: {'review_rating': 1}" in caplog.text
        assert "after filling: {'purchase_frequency_days': 1}" in caplog.text
        assert "differ in 1 of 2 rows" in caplog.text
