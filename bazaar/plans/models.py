"""Behavioural segments, demand forecasts and product recommendations.

All three are fitted with Spark ML on features that Spark aggregates from
the fact, so training data never passes through the driver. Integer ids
for the recommender come from a distributed dense numbering, not from a
label index held on the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.ranking import global_position
from bazaar.plans.basket import frequently_bought_together
from bazaar.plans.reports import one_per_key
from bazaar.session import shared_folder


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments on log-scaled, standardised recency, frequency and spend.

    ``rfm`` has customer_id, recency_days, frequency and monetary. Segments
    are numbered 1..k by their mean spend, so the numbering is stable. The
    features, one row per customer, are checkpointed, so every step of the
    fit reads them rather than the order lines again.
    """
    shared_folder(rfm.sparkSession)
    features = rfm.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("__r"),
        F.log1p(F.col("frequency")).alias("__f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0))).alias("__m"),
    ).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        KMeans(featuresCol="__features", predictionCol="__cluster", k=k, seed=seed, maxIter=50),
    ])
    clustered = pipeline.fit(features).transform(features)
    spend = clustered.groupBy("__cluster").agg(F.avg("monetary").alias("__spend"))
    order = spend.select("__cluster", F.row_number().over(
        Window.orderBy("__spend", "__cluster")).alias("segment"))
    return clustered.join(F.broadcast(order), "__cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )


def daily_category_units(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units per (category, day), pre-aggregated per product before the dimension join."""
    per_product = fact.where(F.col("transaction_date").isNotNull()).groupBy(
        "product_id", "transaction_date"
    ).agg(F.sum("quantity").alias("units"))
    named = per_product.join(one_per_key(dim_products, "product_id", "category_name"), "product_id", "left")
    return named.groupBy("category_name", "transaction_date").agg(
        F.sum("units").cast("bigint").alias("units")
    )


def category_demand_forecast(daily: DataFrame, horizon: int = 28, half_life_weeks: int = 4, as_of=None) -> DataFrame:
    """Seasonal forecast of daily units per category for ``horizon`` days.

    Each forecast day gets its category's mean units on the same weekday,
    over all weeks since the category's first sale up to ``as_of`` (default:
    the last day with sales). A week counts half as much as one that is
    ``half_life_weeks`` newer, and days without sales count as zero. Lines
    without a category form a category of their own. The daily units, one
    row per category and day, are checkpointed, so every step reads them
    rather than the order lines again.
    """
    shared_folder(daily.sparkSession)
    daily = daily.checkpoint()
    last = daily.select(F.max("transaction_date")).scalar() if as_of is None else F.lit(as_of).cast("date")
    fade = 0.5 ** (1 / half_life_weeks)
    age = F.floor(F.datediff(last, F.col("transaction_date")) / 7)
    weighted = F.col("units") * F.pow(F.lit(fade), age)
    sums = daily.where(F.col("transaction_date") <= last).groupBy("category_name").agg(
        F.array(*[F.sum(F.when(F.dayofweek("transaction_date") == d, weighted).otherwise(0)) for d in range(1, 8)]).alias("sums"),
        ((1 - F.pow(F.lit(fade), F.max(age) + 1)) / (1 - fade)).alias("weight"),
    )
    days = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon)))
    return sums.select("category_name", "sums", "weight", days.alias("forecast_date")).select(
        "category_name",
        "forecast_date",
        (F.element_at("sums", F.dayofweek("forecast_date")) / F.col("weight")).cast("double").alias("forecast_units"),
    )


def dense_ids(values: DataFrame, column: str, name: str) -> DataFrame:
    """Number the distinct values of ``column`` 0, 1, 2 ... without a driver-side index."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return global_position(distinct, [F.col(column).asc()], name).withColumn(name, F.col(name).cast("int"))


def _partners(lines: DataFrame, items: DataFrame, partners: int) -> DataFrame:
    """``item, near``: the ``partners`` products most often ordered together with each product."""
    pairs = frequently_bought_together(lines, min_orders=2)
    directions = (("product_a", "product_b", "confidence_a_b"), ("product_b", "product_a", "confidence_b_a"))
    both = pairs.select(F.inline(F.array(*[
        F.struct(F.col(own).alias("product_id"), F.col(other).alias("partner"), F.col(share).alias("share"))
        for own, other, share in directions
    ])))
    strongest = Window.partitionBy("product_id").orderBy(F.desc("share"), "partner")
    near = both.withColumn("__place", F.row_number().over(strongest)).where(F.col("__place") <= partners)
    of_partner = items.select(F.col("product_id").alias("partner"), F.col("item").alias("near"))
    return near.join(items, "product_id").join(of_partner, "partner").select("item", "near")


def _score(rank: int) -> Column:
    """Inner product of a customer's ``taste`` and a product's ``traits``, both of ``rank`` numbers."""
    products = [F.col("taste")[i].cast("double") * F.col("traits")[i] for i in range(rank)]
    return reduce(add, products, F.lit(0.0)).alias("score")


def _best(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best products of each user with their ``rank``; a product scored several times counts once."""
    place = F.dense_rank().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).distinct()


def partners_within_reach(own: DataFrame, near: DataFrame, traits: DataFrame, best: DataFrame, k: int, rank: int) -> DataFrame:
    """``user, item, score`` of the partners of own products that score no less than the user's ``k``-th in ``best``.

    All others can't get among the ``k`` best. They are dropped where they
    are scored, so that they are never shuffled.
    """
    floors = best.where(F.col("rank") == k).select("user", F.col("score").alias("floor"))
    described = near.join(traits.withColumnRenamed("item", "near"), "near")
    scored = own.join(floors, "user", "left").join(described, "item").select("user", F.col("near").alias("item"), _score(rank), "floor")
    return scored.where(F.col("floor").isNull() | (F.col("score") >= F.col("floor"))).drop("floor")


def product_recommendations(
    fact: DataFrame, k: int = 10, rank: int = 16, iterations: int = 10, seed: int = 7, partners: int = 50
) -> DataFrame:
    """Top ``k`` products per customer from implicit-feedback ALS on purchased units; returns are no purchases.

    The model scores what a customer bought, the ``partners`` products most
    often ordered together with each of those, and the ``k`` products with
    most buyers. So the work grows with purchases, not with customers times
    products, and every customer gets ``k`` products if there are as many.
    """
    shared_folder(fact.sparkSession)
    bought = F.col("quantity").isNull() | (F.col("quantity") > 0)
    lines = fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & bought).select(
        "transaction_id", "customer_id", "product_id", "quantity"
    ).checkpoint()
    feedback = lines.groupBy("customer_id", "product_id").agg(
        F.sum(F.coalesce("quantity", F.lit(1))).cast("float").alias("strength")
    ).checkpoint()
    users = dense_ids(feedback, "customer_id", "user")
    items = dense_ids(feedback, "product_id", "item")
    ratings = feedback.join(users, "customer_id").join(items, "product_id").select("user", "item", "strength").checkpoint()
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank,
              maxIter=iterations, regParam=0.05, alpha=2.0, seed=seed, coldStartStrategy="drop",
              nonnegative=True, checkpointInterval=5)
    model = als.fit(ratings)
    tastes, traits = model.userFactors.toDF("user", "taste"), model.itemFactors.toDF("item", "traits")
    own = ratings.select("user", "item").join(tastes, "user")
    buyers = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
    sellers = buyers.orderBy(F.desc("buyers"), "item").limit(k).join(traits, "item")
    popular = tastes.withColumn("__sellers", sellers.agg(F.collect_list(F.struct("item", "traits"))).scalar())
    known = own.join(traits, "item").select("user", "item", _score(rank)).union(
        popular.select("user", "taste", F.inline("__sellers")).select("user", "item", _score(rank))
    )
    best = _best(known, k).checkpoint()
    near = partners_within_reach(own, _partners(lines, items, partners), traits, best, k, rank)
    top = _best(best.drop("rank").union(near), k)
    return top.join(users, "user").join(items, "item").select("customer_id", "rank", "product_id", "score")
