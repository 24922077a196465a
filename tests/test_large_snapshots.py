"""Plans that must hold when one key has very many rows: their shape, whatever the size of the test's own rows."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from creditlens.jobs import loads
from creditlens.plans import cube


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.fixture
def no_automatic_broadcast(spark):
    """As for tables too large for Spark to broadcast them by itself."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_snapshots_are_written_without_sorting_a_task_s_rows(spark, sf0001, monkeypatch, tmp_path):
    write, sorts = DataFrameWriter.parquet, {}

    def watched(writer, path, *args, **kwargs):
        # Spark plans the insert as it plans the write, by the settings of that moment
        sorts[path.rsplit("/", 1)[-1]] = "Sort [" in spark.sql("EXPLAIN INSERT INTO by_dataset SELECT id, string(id % 3) FROM range(9)").first()[0]
        return write(writer, path, *args, **kwargs)

    spark.sql(f"CREATE TABLE by_dataset (id long, dataset string) USING parquet PARTITIONED BY (dataset) LOCATION '{tmp_path}/by_dataset'")
    try:
        monkeypatch.setattr(DataFrameWriter, "parquet", watched)
        loads.quarterly_loan_refresh(spark, sf0001, f"{tmp_path}/target")
        assert sorts["run_report"] and not sorts["staged"] and not sorts["snapshots"]
    finally:
        spark.sql("DROP TABLE by_dataset")


def test_cube_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(cube, "ROWS_PER_TASK", 2)
    staged = spark.range(400).select(
        F.lit("OH").alias("borrstate"), F.lit("44").alias("sector"), F.lit("7A").alias("program"), F.lit("2024-11-01").cast("date").alias("approvaldate"),
        F.lit(5).cast("decimal(18,2)").alias("grossapproval"), F.lit("BANK").alias("lender"),
        F.format_string("NAME %s", "id").alias("borrname"), F.lit("43004").alias("borrzip"))
    geo = spark.createDataFrame([("OH", "Midwest", "Licking", "39089", 1)], "state string, region string, county string, county_fips string, population long")
    found = cube.funding_cube(staged, geo)
    assert ", 200)" in plan(found)  # rows over rows per task
    assert {(r.n_loans, r.n_lenders, r.n_borrowers) for r in found.collect()} == {(400, 1, 400)}
