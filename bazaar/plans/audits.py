"""Data-quality audits of the raw feeds and the star schema.

Audits return DataFrames instead of printing, so they run on the cluster
like any other job and their results can be stored or checked. Each is
one or two aggregations with map-side combining; versions of a key are
counted by first grouping on the key plus all fields, so no key's rows
are ever collected into one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import dates, lookups, money, text
from bazaar.operators.dedupe import split_repeated
from bazaar.plans import silver


def _as_rows(one_row: DataFrame, entries: Sequence[tuple], schema: str) -> DataFrame:
    """Turn a one-row aggregate into rows; each entry lists a row's column expressions."""
    names = [part.strip() for part in schema.split(",")]
    structs = F.array(*[F.struct(*[c.alias(n) for c, n in zip(entry, names)]) for entry in entries])
    return one_row.select(F.inline(structs))


def versioned_keys(df: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Keys on more than one row, with row counts and distinct field combinations (NULL = NULL)."""
    versions = df.groupBy(*key, *[f for f in fields if f not in key]).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    return (
        versions.groupBy(*key)
        .agg(F.sum("__rows").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
        .where(F.col("row_count") > 1)
    )


def duplicate_category_codes(raw_categories: DataFrame) -> DataFrame:
    return (
        raw_categories.groupBy(text.upper_code(F.col("category_code")).alias("category_code_key"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("category_code").alias("spellings"),
            F.countDistinct("category_name").alias("names"),
        )
        .where(F.col("row_count") > 1)
        .withColumnRenamed("category_code_key", "category_code")
    )


def repaired_category_codes(silver_brands: DataFrame, silver_categories: DataFrame) -> DataFrame:
    known = (
        silver_categories.where(F.col("category_code").isNotNull())
        .select("category_code").distinct().withColumn("__known", F.lit(True))
    )
    counts = silver_brands.groupBy("category_code").agg(F.count(F.lit(1)).alias("brand_rows"))
    return counts.join(known, "category_code", "left").select(
        "category_code", "brand_rows", F.coalesce("__known", F.lit(False)).alias("known")
    )


def rating_count_audit(raw_products: DataFrame) -> DataFrame:
    """Negative and missing rating counts before and after the silver repair, in one pass.

    The silver repair is a row-for-row projection, so both sides are
    aggregated over the same scan.
    """
    repaired = silver.numbers.abs_or_zero(F.col("rating_count"))
    return raw_products.agg(
        F.count_if(F.col("rating_count") < 0).alias("negative_before"),
        F.count_if(F.col("rating_count").isNull()).alias("null_before"),
        F.count_if(repaired < 0).alias("negative_after"),
        F.count_if(repaired.isNull()).alias("null_after"),
        F.count_if(repaired == 0).alias("zero_after"),
    )


def row_reconciliation(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``table -> (raw, silver)``: rows before, after and removed for each build.

    Each count is a scalar subquery, so the result is one small projection.
    """
    frames = []
    for name, (raw, built) in pairs.items():
        before = raw.select(F.count(F.lit(1))).scalar()
        after = built.select(F.count(F.lit(1))).scalar()
        counts = raw.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), before.alias("rows_before"), after.alias("rows_after"))
        frames.append(counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def fact_preview(fact: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` fact lines by transaction, line number, then every other column."""
    rest = [c for c in fact.columns if c not in ("transaction_id", "seq_no")]
    order = [F.col(c).asc_nulls_last() for c in ["transaction_id", "seq_no", *rest]]
    return fact.orderBy(*order).limit(n)


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values for every column of every table.

    Each table becomes (column, value) pairs, which are counted once per task
    before they are shuffled. All figures of a column follow from its counts.
    A table without rows has zeros.
    """
    frames = []
    for name, df in tables.items():
        values, none = [], []
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                c = c + F.lit(0).cast(field.dataType)  # makes -0.0 equal to 0.0, also as text
            is_text = F.lit(isinstance(field.dataType, T.StringType)).alias("is_text")
            column = F.lit(field.name).alias("column_name")
            values.append(F.struct(column, is_text, c.cast("string").alias("value")))
            none.append(F.struct(column, is_text, F.lit(None).cast("string").alias("value")))
        counted = df.select(F.inline(F.array(*values))).groupBy("column_name", "is_text", "value").agg(
            F.count(F.lit(1)).alias("lines"))
        every = df.sparkSession.range(1).select(F.inline(F.array(*none))).withColumn("lines", F.lit(0).cast("bigint"))

        def lines_where(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("lines")).otherwise(0))

        frames.append(counted.unionByName(every).groupBy(F.lit(name).alias("table_name"), "column_name").agg(
            F.sum("lines").alias("row_count"),
            lines_where(F.col("value").isNull()).alias("null_count"),
            lines_where(F.col("is_text") & (F.trim("value") == "")).alias("blank_count"),
            F.count("value").alias("distinct_count"),
        ))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def parse_checks() -> dict[str, dict[str, Column]]:
    """Per raw table, the fields that silver parses and their parse expressions."""
    typed = silver.order_item_fields()
    return {
        "raw_order_items": {f: typed[f] for f in
                            ("dt", "order_ts", "item_seq", "quantity", "unit_price", "discount_pct",
                             "tax_amount")},
        "raw_products": {
            "weight_grams": silver.numbers.strip_unit(F.col("weight_grams"), "g"),
            "length_cm": silver.numbers.decimal_comma(F.col("length_cm")),
        },
        "raw_calendar": {"date": dates.date_from_text(F.col("date"), dates.CALENDAR_DATE)},
    }


def parse_failure_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Raw values present but unparseable, per parsed field, repeats included."""
    frames = []
    for name, checks in parse_checks().items():
        aggs, entries = [], []
        for i, (field, parsed) in enumerate(checks.items()):
            raw = F.col(field)
            aggs += [F.count(raw).alias(f"__p{i}"),
                     F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"__f{i}")]
            entries.append((F.lit(name), F.lit(field), F.col(f"__p{i}"), F.col(f"__f{i}")))
        frames.append(_as_rows(tables[name].agg(*aggs), entries,
                               "table_name, column_name, present, failed"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def unmatched_regions(silver_customers: DataFrame) -> DataFrame:
    return (
        silver_customers.where(~lookups.region_matched(F.col("country"), F.col("state")))
        .groupBy("country", "state").agg(F.count(F.lit(1)).alias("customer_rows"))
    )


def fact_orphan_keys(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fact lines whose product or customer id is missing from its dimension (NULL counts as missing).

    Each line counts once for its product and once for its customer. Totals
    are combined before any shuffle and only then looked up, so a best
    seller never skews a join.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("product", "customer")]))
    totals = fact.select(keys.alias("key"), "net_amount_inr").groupBy("key").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("net_amount_inr").cast("bigint").alias("net_amount_inr")
    ).select("key.kind", "key.id", "line_count", "net_amount_inr")
    known = dim_products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id")).union(
        dim_customers.select(F.lit("customer"), "customer_id")
    )
    return totals.join(known, ["kind", "id"], "left_anti")


def currency_coverage(fact: DataFrame) -> DataFrame:
    key = text.upper_code(F.col("unit_price_currency"))
    return fact.groupBy(key.alias("currency_key")).agg(
        F.countDistinct("unit_price_currency").alias("raw_spellings"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("net_amount_inr").isNull()).alias("unconverted_lines"),
    ).select(
        "currency_key",
        money.rate_for(F.col("currency_key")).cast("double").alias("inr_rate"),
        "raw_spellings", "line_count", "unconverted_lines",
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def fact_dates_missing_from_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_key = fact.where(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.min("transaction_date").alias("transaction_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("net_amount_inr").cast("bigint").alias("net_amount_inr"),
    )
    known = dim_date.where(F.col("date_id").isNotNull()).select("date_id")
    return per_key.join(known, "date_id", "left_anti")


QUARANTINE_ORDER = ("dt", "order_ts", "order_id", "item_seq", "product_id", "quantity", "unit_price",
                    "discount_pct", "tax_amount")

QUARANTINE_COLUMNS = ("order_id", "item_seq", "dt", "order_ts", "product_id", "quantity", "unit_price",
                      "discount_pct", "tax_amount", "customer_id", "unit_price_currency", "channel",
                      "coupon_code", "landing_file")


def failed_fields() -> Column:
    """Names of the checks a raw line fails, in check order, each once.

    A parsed field fails when its text is present but does not parse; a
    key field fails when it is missing.
    """
    typed = silver.order_item_fields()
    parsed = {"dt", "order_ts", "item_seq", "quantity", "unit_price", "discount_pct", "tax_amount"}
    keys = {"order_id", "item_seq", "product_id"}
    checks = []
    for field in QUARANTINE_ORDER:
        raw = F.col(field)
        fails = F.lit(False)
        if field in parsed:
            fails = fails | (raw.isNotNull() & typed[field].isNull())
        if field in keys:
            fails = fails | raw.isNull()
        checks.append(F.when(fails, F.lit(field)))
    return F.array_compact(F.array(*checks))


CHECK = "_check"


def checked_order_lines(raw_items: DataFrame) -> DataFrame:
    """Every raw line with its failed checks and ``_check`` = 'quarantine' or 'valid'.

    Written partitioned by ``_check``, one scan of the raw lines yields
    both the quarantine and the lines that go on to silver.
    """
    fails = failed_fields()
    return raw_items.select(
        *raw_items.columns,
        fails.alias("failed_fields"),
        F.when(F.size(fails) > 0, F.lit("quarantine")).otherwise(F.lit("valid")).alias(CHECK),
    )


def order_line_conflicts(raw_items: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Raw (order_id, item_seq) pairs on several lines, with versions, files and landing span.

    Lines whose pair occurs once are left out first. Both distinct counts are
    planned by Spark as one expanded aggregation with map-side combining;
    NULL key parts group together.
    """
    _, repeated = split_repeated(raw_items, silver.ORDER_LINE_KEY)
    return (
        repeated.groupBy("order_id", "item_seq")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct(F.struct(*fields)).alias("version_count"),
            F.countDistinct("landing_file").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("line_count") > 1)
    )


def late_arriving_lines(raw_items: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    ts = dates.timestamp_from_text(F.col("order_ts"))
    delay = F.unix_timestamp("landed_at") - F.unix_timestamp(ts)
    return raw_items.groupBy("landing_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(ts.isNull()).alias("unparsed_ts_lines"),
        F.count_if(delay > late_after_seconds).alias("late_lines"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


def product_category_mismatch(silver_products: DataFrame, silver_brands: DataFrame) -> DataFrame:
    """Distinct products whose own category code differs from their brand's category code.

    Brands are reduced to one category per code first, so a repeated
    brand row never multiplies products.
    """
    brand_category = silver_brands.where(F.col("brand_code").isNotNull()).groupBy("brand_code").agg(
        F.min("category_code").alias("brand_category_code"))
    return (
        silver_products.select("product_id", "brand_code", F.col("category_code").alias("product_category_code"))
        .distinct()
        .join(brand_category, "brand_code")
        .where(~F.col("product_category_code").eqNullSafe(F.col("brand_category_code")))
        .select("product_id", "brand_code", "product_category_code", "brand_category_code")
    )


def landing_latency_daily(raw_items: DataFrame) -> DataFrame:
    """Per landing day: files, lines, unparsed order times, average and worst delay, lines over a day late."""
    ts = dates.timestamp_from_text(F.col("order_ts"))
    delay_minutes = (F.unix_timestamp("landed_at") - F.unix_timestamp(ts)) / 60
    return raw_items.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.countDistinct("landing_file").alias("files"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(ts.isNull()).alias("unparsed_ts_lines"),
        F.avg(delay_minutes).alias("avg_delay_minutes"),
        F.max(delay_minutes).cast("bigint").alias("max_delay_minutes"),
        F.count_if(delay_minutes > 24 * 60).alias("late_lines"),
    )
