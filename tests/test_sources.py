"""CSV landing and SQL over views."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from bazaar.plans import bronze
from bazaar.sources import feeds
from bazaar.sources.sql import sql_over_views
from tests.compare import data_dir


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_landing_round_trips_padding_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    for feed in ("raw_brands", "raw_order_items"):
        source = feeds.read_feed(spark, data_dir("odd"), feed)
        fields = (feeds.ORDER_ITEMS if feed == "raw_order_items" else feeds.SCHEMAS[feed]).fieldNames()
        (source.select(*fields).coalesce(2).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{folder}/{feed}"))
        landed = bronze.bronze_from_csv(spark, f"{folder}/{feed}/*.csv", feed, datetime.now(timezone.utc))
        # CSV has no NULL distinct from an empty field, so empty text is read back as NULL.
        expected = source.select(*[F.when(F.col(f) != "", F.col(f)).alias(f) if t == "string" else F.col(f)
                                   for f, t in source.select(*fields).dtypes])
        _same(landed.select(*fields), expected)
        assert landed.where(~F.col("_source_file").contains(f"{folder}/{feed}/")).count() == 0


def test_sql_over_views_names_the_frames(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    out = sql_over_views(spark, {"one": rows, "two": rows.where("v > 1")}, "SELECT * FROM one JOIN two USING (k)")
    assert [tuple(r) for r in out.collect()] == [("b", 2, 2)]


def test_table_from_query_stores_a_cte_result(spark):
    import uuid

    from bazaar.session import run_folder
    from bazaar.sources.sql import table_from_query
    from bazaar.sources.storage import Lakehouse

    lake = Lakehouse(spark, run_folder(spark, "sql"), namespace=f"q{uuid.uuid4().hex[:8]}_")
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int").createOrReplaceTempView("made_up")
    out = table_from_query(lake, "WITH t AS (SELECT k, sum(v) AS s FROM made_up GROUP BY k) SELECT * FROM t",
                           "gold", "sums")
    assert sorted(map(tuple, out.collect())) == [("a", 3), ("b", 5)]
    assert lake.exists("gold", "sums")
