import math
from pathlib import Path
from urllib.parse import urlparse

import pytest

from marketloom.sources import files
from marketloom.sources.merged import MAX_REVISIONS, MergedTable
from marketloom.sources.raw import RawTables
from marketloom.sources.reports import load_and_report
from marketloom.sources.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_scope
from marketloom.sources.sink import WriteModeError
from marketloom.sources.store import STAGING_FOLDER, REPLACED_FOLDER, TableStore
from tests.support import assert_same_rows, create_df, collect_rows

ENTRIES_SCHEMA = {"k": "string", "version": "int", "v": "string"}


def failing(spark):
    """Return a DataFrame that raises an error when it is written."""
    return spark.range(3).selectExpr("int(raise_error(string(id))) AS id")


def test_snapshot_overwrites_previous_version(spark, store):
    store.snapshot("numbers", spark.range(5))
    assert sorted(collect_rows(store.snapshot("numbers", spark.range(2)))) == [
        (0,),
        (1,),
    ]


def test_failed_overwrite_preserves_existing_rows(spark, store):
    store.write("numbers", spark.range(5))
    assert store.write_all({"numbers": failing(spark)}, keep_going=True) == {
        "numbers": -1
    }
    assert store.read("numbers").count() == 5
    assert not list(Path(store.root, STAGING_FOLDER).iterdir())


def test_overwrite_deletes_only_versions_from_same_run(spark, store):
    store.write("numbers", spark.range(1))
    store.write("numbers", spark.range(2))
    next_run_store = TableStore(spark, store.root)
    next_run_store.write("numbers", spark.range(3))
    next_run_store.write("numbers", spark.range(4))
    (retained_path,) = Path(store.root, REPLACED_FOLDER).iterdir()
    assert (
        spark.read.parquet(str(retained_path)).count(),
        store.read("numbers").count(),
    ) == (2, 4)


def test_read_raises_on_missing_table(store):
    with pytest.raises(FileNotFoundError, match="nothing"):
        store.read("nothing")


@pytest.mark.parametrize("name", ["", ".", "../other", "a/b", "a*"])
def test_rejects_table_names_that_escape_table_directory(spark, store, name):
    with pytest.raises(ValueError):
        store.write(name, spark.range(1))


def test_rejects_unknown_write_mode_before_writing(spark, store):
    with pytest.raises(WriteModeError):
        store.write_all({"first": spark.range(1)}, "merge", keep_going=True)
    assert not store.exists("first")


def test_write_all_fails_fast_and_load_and_report_continues_on_error(
    spark, store, caplog
):
    tables = {"first": spark.range(1), "broken": failing(spark), "last": spark.range(2)}
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.write_all(tables)
    assert not store.exists("last")
    assert collect_rows(load_and_report(store, tables)) == [
        (1, "first", 1, 1),
        (2, "broken", -1, 0),
        (3, "last", 2, 2),
    ]
    assert "table broken was not written" in caplog.text


def test_materialize_writes_to_session_checkpoint_dir(spark):
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    paths = [urlparse(path).path for path in materialize(spark.range(3)).inputFiles()]
    assert paths and all(path.startswith(urlparse(root).path) for path in paths)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_files = materialize(before_df).inputFiles()
        assert all(files.exists(spark, path) for path in scoped_files)
    after_df = materialize(before_df)
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert before_df.count() == after_df.count() == 1


def test_raw_schema_validation_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).toDF("seller_id").write.parquet(f"{tmp_path}/sellers.parquet")
    with pytest.raises(KeyError, match="seller_state"):
        RawTables.from_parquet(spark, tmp_path, verify=True)["sellers"]


class TestMergedTable:
    @pytest.fixture
    def table(self, spark, store):
        table = MergedTable(store, "entries", ENTRIES_SCHEMA, ["k"])
        table.replace(
            create_df(spark, [("a", None, "base"), ("b", None, "base")], ENTRIES_SCHEMA)
        )
        return table

    def test_latest_upsert_replaces_entire_row(self, spark, table):
        table.upsert(
            create_df(spark, [("a", 1, "first"), ("c", 1, "new")], ENTRIES_SCHEMA)
        )
        table.upsert(create_df(spark, [("a", 2, None)], ENTRIES_SCHEMA))
        expected = [("a", 2, None), ("b", None, "base"), ("c", 1, "new")]
        assert_same_rows(collect_rows(table.read()), expected)
        assert_same_rows(collect_rows(spark.sql(table.as_sql())), expected)

    def test_failed_upsert_preserves_table_and_can_be_retried(self, spark, table):
        original_rows = collect_rows(table.read())
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            table.upsert(
                failing(spark).selectExpr("'a' AS k", "id AS version", "'lost' AS v")
            )
        assert_same_rows(collect_rows(table.read()), original_rows)
        table.upsert(create_df(spark, [("a", 1, "again")], ENTRIES_SCHEMA))
        assert_same_rows(
            collect_rows(table.read()), [("a", 1, "again"), ("b", None, "base")]
        )

    def test_replace_discards_previous_upserts(self, spark, table):
        table.upsert(create_df(spark, [("a", 1, "changed")], ENTRIES_SCHEMA))
        table.compact()
        table.replace(create_df(spark, [("a", None, "fresh")], ENTRIES_SCHEMA))
        assert (
            collect_rows(table.read())
            == collect_rows(spark.sql(table.as_sql()))
            == [("a", None, "fresh")]
        )

    def test_failed_replace_preserves_base_table_and_change_log(self, spark, table):
        table.upsert(create_df(spark, [("a", 1, "changed")], ENTRIES_SCHEMA))
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            table.replace(
                failing(spark).selectExpr("'a' AS k", "id AS version", "'lost' AS v")
            )
        for df in (table.read(), spark.sql(table.as_sql())):
            assert_same_rows(
                collect_rows(df), [("a", 1, "changed"), ("b", None, "base")]
            )

    def test_change_log_stays_bounded_across_many_upserts(self, spark, store):
        table = MergedTable(store, "entries", ENTRIES_SCHEMA, ["k"])
        expected = {str(n): (str(n), None, f"{n**7:x}") for n in range(300)}
        table.replace(
            create_df(spark, list(expected.values()), ENTRIES_SCHEMA).coalesce(1)
        )
        base_files = set()
        for version in range(50):
            key = str(version % 11 * 40)
            expected[key] = (key, version, "changed")
            table.upsert(create_df(spark, [expected[key]], ENTRIES_SCHEMA))
            base_files.update(Path(store.path("entries")).glob("*.parquet"))
            assert (
                len(list(Path(store.path("entries_changes")).glob("*.parquet")))
                <= MAX_REVISIONS
            )
        for df in (table.read(), spark.sql(table.as_sql())):
            assert_same_rows(collect_rows(df), expected.values())
        n_rewrites = len({path.name[len("part-00000") :] for path in base_files}) - 1
        assert 0 < n_rewrites < 50 // MAX_REVISIONS
        assert not list(Path(store.root, REPLACED_FOLDER).iterdir())

    def test_read_merges_only_upserts_since_last_compaction(self, spark, table):
        table.upsert(create_df(spark, [("a", 1, "changed")], ENTRIES_SCHEMA))
        table.compact()
        assert all("/entries/" in path for path in table.read().inputFiles())
        table.upsert(create_df(spark, [("b", 1, "later")], ENTRIES_SCHEMA))
        expected = [("a", 1, "changed"), ("b", 1, "later")]
        assert_same_rows(collect_rows(table.read()), expected)
        assert_same_rows(collect_rows(spark.sql(table.as_sql())), expected)
