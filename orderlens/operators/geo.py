"""Delivery geography: area ranking, delivery points for a map, totals, the
busiest region's share, and regions for deliveries that no rule maps.

Inputs are valid delivery orders of a period (see :func:`deliveries`), or all
orders for :func:`locate_regions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import NO_ADDRESS
from orderlens.functions.text import blank_to_null
from orderlens.operators.orders import is_valid, top_k
from orderlens.operators.sales import money

# Mean radius of the Earth, and a margin for rounding errors of distances (a millimetre).
EARTH_KM = 6371.0
ROUNDING_KM = 1e-6


def deliveries(orders: DataFrame) -> DataFrame:
    return orders.where(is_valid() & (F.col("order_type") == "delivery"))


def area_ranking(delivery_orders: DataFrame, by: str = "region", k: int = 25,
                 no_address: str = NO_ADDRESS) -> DataFrame:
    """Rank delivery areas by orders with revenue, ticket, customers and mean fee.

    ``by="region"`` falls back to the neighborhood and then ``no_address``;
    ``by="neighborhood"`` uses the neighborhood only. The revenue share is of
    the returned rows.
    """
    if by == "region":
        area = F.coalesce(blank_to_null("region"), blank_to_null("neighborhood"), F.lit(no_address))
    else:
        area = F.coalesce(blank_to_null("neighborhood"), F.lit(no_address))
    g = delivery_orders.groupBy(area.alias("area")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("_rev"),
        money(F.avg("total")).alias("ticket"),
        F.count_distinct("store_id", "customer_id").alias("customers"),
        money(F.avg("delivery_fee")).alias("mean_fee"),
    )
    top = top_k(g, k, [F.col("orders").desc(), F.col("area")])
    share = F.try_divide(100.0 * F.col("_rev").cast("double"), F.sum("_rev").over(Window.partitionBy()).cast("double"))
    return top.select(
        "area", "orders", money("_rev").alias("revenue"), "ticket", "customers", "mean_fee",
        share.alias("revenue_share_pct"), "rank",
    )


def delivery_points(delivery_orders: DataFrame, k: int = 3000) -> DataFrame:
    """The latest ``k`` orders with both coordinates, and their bounding box."""
    pts = delivery_orders.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "store_id", "order_id", "created_at", "lat", "lng", "total"
    )
    latest = pts.orderBy(F.col("created_at").desc(), "store_id", "order_id").limit(k)
    everything = Window.partitionBy()
    return latest.select(
        "store_id", "order_id", "lat", "lng", "total",
        F.min("lat").over(everything).alias("min_lat"),
        F.max("lat").over(everything).alias("max_lat"),
        F.min("lng").over(everything).alias("min_lng"),
        F.max("lng").over(everything).alias("max_lng"),
    )


def delivery_totals(delivery_orders: DataFrame) -> DataFrame:
    return delivery_orders.agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.coalesce(F.sum("total"), F.lit(0))).alias("revenue"),
        F.count("neighborhood").alias("with_neighborhood"),
    )


def top_region_share(delivery_orders: DataFrame) -> DataFrame:
    """The mapped region with most deliveries (ties: smallest) as a % of all deliveries."""
    g = delivery_orders.groupBy(blank_to_null("region").alias("region")).agg(F.count(F.lit(1)).alias("n"))
    agg = g.agg(
        F.sum("n").alias("_all"),
        F.min(F.when(F.col("region").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("region").alias("r")))).alias("_best"),
    )
    return agg.where(F.col("_best").isNotNull()).select(
        F.col("_best.r").alias("region"),
        (-F.col("_best.neg")).alias("orders"),
        F.bround(100.0 * (-F.col("_best.neg")) / F.col("_all"), 1).alias("pct"),
    )


def _distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance (haversine) between points in degrees."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + (
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2))
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(depth: int) -> Column:
    """Grid cell of a point; each cell of 2^-depth degrees splits into smaller ones of a larger depth."""
    return F.struct(*[F.floor((F.col(c) + 180) * F.lit(2.0 ** depth)).alias(c) for c in ("lat", "lng")])


def locate_regions(orders: DataFrame, depths: tuple[int, ...] = (-3, 0, 3, 6, 8, 10, 12, 14)) -> DataFrame:
    """Deliveries without a region, with the region of the nearest delivery that has one.

    The search goes down a grid from cells of 8 degrees to cells of about 7 m. Each occupied
    cell is known by one of its points and the extent of them all. That gives distances within
    which its nearest point must and can lie, so a place keeps only those cells that may hold
    its nearest point, and meets single points in the last ones alone. The nearest point known
    so far rules out most cells before they are shuffled. The result is exact, however far away
    the nearest point is. Places with many orders are looked up once. Equal distances go to the
    smallest region.
    """
    placed = orders.where(
        (F.col("order_type") == "delivery") & F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    ).select("store_id", "order_id", F.col("lat").cast("double").alias("lat"), F.col("lng").cast("double").alias("lng"),
             blank_to_null("region").alias("region"))
    unmapped = placed.where(F.col("region").isNull()).drop("region")
    points = placed.where(F.col("region").isNotNull()).groupBy("lat", "lng").agg(F.min("region").alias("region"))
    # Places are few bytes but much work: with a number given, Spark does not merge their partitions.
    tasks = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = unmapped.select(F.col("lat").alias("at_lat"), F.col("lng").alias("at_lng")).repartition(tasks, "at_lat", "at_lng").distinct()

    def distance(lat: str = "lat", lng: str = "lng") -> Column:
        return _distance_km(F.col("at_lat"), F.col("at_lng"), F.col(lat), F.col(lng))

    place = Window.partitionBy("at_lat", "at_lng")
    near = places.select("*", F.lit(0).alias("parent"), F.lit(float("inf")).alias("known"))
    for above, depth in zip((None, *depths), depths):
        parent = F.lit(0) if above is None else _cell(above)
        cells = points.groupBy(parent.alias("parent"), _cell(depth).alias("cell")).agg(
            F.min(F.struct("lat", "lng")).alias("p"), F.min("lat").alias("bottom"), F.max("lat").alias("top"),
            F.min("lng").alias("left"), F.max("lng").alias("right"))
        # No point of a cell lies farther from the middle of the extent than half the way along both axes.
        half = F.radians(F.hypot(F.col("top") - F.col("bottom"), F.col("right") - F.col("left"))) * (EARTH_KM / 2)
        cells = cells.select("parent", "cell", "p.lat", "p.lng", ((F.col("bottom") + F.col("top")) / 2).alias("mid_lat"),
                             ((F.col("left") + F.col("right")) / 2).alias("mid_lng"), half.alias("half"))
        # The whole globe has at most 1,035 cells of 8 degrees.
        reached = near.join(F.broadcast(cells) if above is None else cells, "parent").select(
            "at_lat", "at_lng", "cell", "known", distance().alias("km"), (distance("mid_lat", "mid_lng") - F.col("half")).alias("least"))
        near = reached.where(F.col("least") <= F.col("known") + ROUNDING_KM).withColumn("best", F.min("km").over(place)).where(
            F.col("least") <= F.col("best") + ROUNDING_KM).select(
            "at_lat", "at_lng", F.col("cell").alias("parent"), F.least("known", "best").alias("known"))
    nearest = near.join(points.withColumn("parent", _cell(depths[-1])), "parent").groupBy("at_lat", "at_lng").agg(
        F.min(F.struct(distance().alias("km"), F.col("region").alias("region"))).alias("n"))
    return unmapped.join(nearest, (F.col("lat") == F.col("at_lat")) & (F.col("lng") == F.col("at_lng"))).select(
        "store_id", "order_id", "n.region", F.col("n.km").alias("distance_km"))
