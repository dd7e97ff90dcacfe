"""Table storage: schema merging, refusals, reruns and the full refresh."""

import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from bazaar.jobs import builds
from bazaar.plans import gold, refresh
from bazaar.plans.refresh import ORDER, Refresh
from bazaar.session import run_folder
from bazaar.sources.feeds import ORDER_ITEM_FIELDS
from bazaar.sources.storage import Lakehouse, SchemaConflict
from tests.compare import data_dir


@pytest.fixture
def lake(spark):
    return Lakehouse(spark, run_folder(spark, "test"), namespace=f"t{uuid.uuid4().hex[:8]}_")


def test_merge_keeps_stored_columns_and_refuses_type_changes(spark, lake):
    old = spark.createDataFrame([(1, "a", "x")], "id int, name string, legacy string")
    lake.replace(old, "silver", "things")
    new = spark.createDataFrame([(2, "b"), (3, "c")], "id int, name string")
    out = lake.replace_merging_schema(new, "silver", "things")
    assert out.columns == ["id", "name", "legacy"]
    assert sorted(tuple(r) for r in out.collect()) == [(2, "b", None), (3, "c", None)]

    changed = spark.createDataFrame([("4", "d")], "id string, name string")
    with pytest.raises(SchemaConflict):
        lake.replace_merging_schema(changed, "silver", "things")
    assert sorted(tuple(r) for r in lake.table("silver", "things").collect()) == [(2, "b", None), (3, "c", None)]


def test_merge_appends_new_columns(spark, lake):
    lake.replace(spark.createDataFrame([(1,)], "id int"), "gold", "t")
    out = lake.replace_merging_schema(spark.createDataFrame([(2, "z")], "id int, extra string"), "gold", "t")
    assert out.columns == ["id", "extra"]


def test_full_refresh_writes_every_table_with_contract_columns(spark):
    out = builds.full_refresh_all_layers(spark, data_dir("sf0.001"))
    rows = {r.table_name: r for r in out.collect()}
    assert list(rows) == list(ORDER)
    assert rows["fact_order_items"].row_count == rows["silver_order_items"].row_count
    assert rows["fact_order_items"].column_count == 19
    assert rows["bronze_order_items"].column_count == 15
    assert rows["bronze_products"].column_count == 14
    assert rows["dim_products"].column_count == 14
    assert {r.layer for r in rows.values()} == {"bronze", "silver", "gold"}


def test_rerun_gives_the_same_tables(spark, lake):
    base = data_dir("sf0.001")
    run_ts = datetime(2026, 1, 1, tzinfo=timezone.utc)
    first = Refresh(spark, base, lake, run_ts).stored("fact_order_items").collect()
    again = Refresh(spark, base, lake, run_ts).stored("fact_order_items").collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)


def test_bronze_keeps_rows_unchanged(spark):
    base = data_dir("odd")
    bronze = builds.bronze_order_items(spark, base)
    raw = spark.read.parquet(f"{base}/raw_order_items.parquet")
    fields = [c for c in bronze.columns if not c.startswith("_")]
    got = bronze.select(*fields, "_source_file")
    want = raw.select(*fields, F.col("landing_file").alias("_source_file"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert bronze.select("_ingested_at").distinct().count() == 1


def test_reports_over_stored_tables_equal_reports_over_feeds(spark, lake):
    from bazaar.plans import reports
    from bazaar.plans.star import Star, StoredStar

    base = data_dir("sf0.001")
    Refresh(spark, base, lake).run_all()
    stored = StoredStar(lake)
    live = Star(spark, base)
    a = reports.sales_by_category(stored.fact, stored.dim_products)
    b = reports.sales_by_category(live.fact, live.dim_products)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_full_refresh_matches_duckdb(spark):
    from tests.compare import assert_same_rows

    base = data_dir("odd")
    assert_same_rows(builds.full_refresh_all_layers(spark, base), base, builds.FULL_REFRESH_ALL_LAYERS_SQL)


def raw_lines(spark, count):
    """Order lines made up for the test: all in three months but each tenth, which has no date."""
    values = {
        "order_id": F.concat(F.lit("o"), F.col("id")), "item_seq": F.lit("1"), "quantity": F.lit("1"),
        "dt": F.when(F.col("id") % 10 > 0, F.concat(F.lit("2025-0"), F.col("id") % 3 + 1, F.lit("-05"))),
    }
    fields = [values.get(c, F.lit(None)).cast("string").alias(c) for c in ORDER_ITEM_FIELDS]
    return spark.range(count).select(*fields, F.lit("f").alias("landing_file"), F.lit(datetime(2025, 4, 1)).alias("landed_at"))


def test_a_task_sorts_few_fact_lines(spark, lake, monkeypatch):
    monkeypatch.setattr(refresh, "LINES_PER_FILE", 50)
    monkeypatch.setattr(refresh, "SORTED_BYTES", 20_000)
    fact = Refresh(spark, "", lake, reader=lambda name: raw_lines(spark, 1000)).stored("fact_order_items")
    files = fact.groupBy("_metadata.file_path").count()
    assert fact.count() == 1000 and files.agg(F.max("count")).first()[0] <= 50
