"""Where jobs put tables, checkpoints and run folders."""

from __future__ import annotations

from scrubline import session


def test_tables_under_the_warehouse_unless_set(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    assert session.tables_dir(spark) == f"{warehouse}/scrubline"
    other = spark.newSession()
    other.conf.set(session.TABLES_DIR_KEY, "/shared/tables/")
    assert session.tables_dir(other) == "/shared/tables"


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert configured.rstrip("/").split("/")[-1] in session.checkpoint_dir(spark)
    stream = session.stream_checkpoint_folder(spark, "ingest", "k1")
    assert stream.startswith(session.checkpoint_dir(spark).rstrip("/")) and stream.endswith("/streams/ingest/k1")


def test_runs_get_their_own_folders_and_databases(spark):
    a, b = session.run_folder(spark, "export"), session.run_folder(spark, "export")
    assert a != b and a.startswith(session.tables_dir(spark) + "/export/run-")
    db = session.run_database(spark, "My-Job")
    assert db.startswith("my_job_") and spark.catalog.databaseExists(db)


def test_input_tables_as_sql_views(spark, data_dir):
    from scrubline.plans import purchases
    from scrubline.sources.tables import INPUT_TABLES, register_tables

    assert register_tables(spark, f"{data_dir}/sf0.001") == list(INPUT_TABLES)
    by_sql = spark.sql(
        "SELECT gender, SUM(purchase_amount) AS total_amount FROM purchase_rows GROUP BY gender"
    ).collect()
    by_job = purchases.total_by_gender(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(map(tuple, by_sql), key=repr) == sorted(map(tuple, by_job), key=repr)
