"""Where sellers are missing: how far buyers are from the nearest seller of what they buy."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.scalar import EARTH_RADIUS_KM, haversine_km
from ordermart.plans.geo import LAT_RANGE, LNG_RANGE, zip_prefix_centroids
from ordermart.plans.learning import stored_examples

CATEGORY, PREFIX = "product_category_name_english", "customer_zip_code_prefix"
WIDEST = max(LAT_RANGE[1] - LAT_RANGE[0], LNG_RANGE[1] - LNG_RANGE[0])
CELL_DEGREES = (0.1, 0.5, 2.5, WIDEST + 1)  # with the last, neighbouring cells hold the whole country


def demand_and_supply(stg_order_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                      stg_products: DataFrame, stg_sellers: DataFrame,
                      centroids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prefix, category, item_lines, lat, lng) of buyers, and (category, s_lat, s_lng) of sellers.

    A line counts once for each area and category, however often its rows are repeated."""
    named = stg_products.where(F.col(CATEGORY) != "unknown").select("product_id", CATEGORY).distinct()
    lines = stg_order_items.select("order_id", "order_item_id", "product_id", "seller_id").join(named, "product_id")
    areas = (stg_orders.select("order_id", "customer_id")
             .join(stg_customers.select("customer_id", PREFIX), "customer_id").select("order_id", PREFIX))
    points = centroids.select(F.col("geolocation_zip_code_prefix").alias(PREFIX), "lat", "lng")
    demand = (lines.join(areas, "order_id").select("order_id", "order_item_id", PREFIX, CATEGORY).distinct()
              .groupBy(PREFIX, CATEGORY).agg(F.count(F.lit(1)).alias("item_lines")).join(points, PREFIX, "left"))
    places = centroids.select(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
                              F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    supply = (lines.select("seller_id", CATEGORY).distinct()
              .join(stg_sellers.select("seller_id", "seller_zip_code_prefix").distinct(), "seller_id")
              .join(places, "seller_zip_code_prefix").select(CATEGORY, "s_lat", "s_lng").distinct())
    return demand, supply


def reach_km(degrees: float) -> float:
    """No point beyond the neighbouring cells is nearer than this, anywhere in the country."""
    narrowest = math.cos(math.radians(max(map(abs, LAT_RANGE))))
    return 2 * EARTH_RADIUS_KM * math.asin(narrowest * math.sin(math.radians(min(degrees, 180) / 2))) * (1 - 1e-9)


def nearest_places(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """``demand`` with ``nearest_km``, null where there is no point or no seller with one.

    Buyers look for sellers in the cells around their own, first in small ones.  Who finds one within
    reach is done, and only the others go on to larger cells, so areas are not compared with all sellers."""
    columns = [PREFIX, CATEGORY, "item_lines"]
    nowhere = demand.where("lat IS NULL").select(*columns, F.lit(None).cast("double").alias("nearest_km"))
    done, left = [nowhere], demand.where("lat IS NOT NULL")
    for degrees in CELL_DEGREES:
        def cell(column: str):
            return F.floor(F.col(column) / degrees)

        around = F.array(*[F.struct((cell("lat") + a).alias("y"), (cell("lng") + b).alias("x"))
                           for a in (-1, 0, 1) for b in (-1, 0, 1)])
        sellers = supply.withColumns({"y": cell("s_lat"), "x": cell("s_lng")})
        near = (left.select(PREFIX, CATEGORY, "lat", "lng", F.inline(around)).join(sellers, [CATEGORY, "y", "x"])
                .groupBy(PREFIX, CATEGORY).agg(F.min(haversine_km("lat", "lng", "s_lat", "s_lng")).alias("nearest_km")))
        found = stored_examples(left.join(near, [PREFIX, CATEGORY], "left").select(*columns, "lat", "lng", "nearest_km"),
                                "nearest-sellers")
        if degrees == CELL_DEGREES[-1]:
            done.append(found.select(*columns, "nearest_km"))
        else:
            sure = F.coalesce(F.col("nearest_km") <= reach_km(degrees), F.lit(False))
            done.append(found.where(sure).select(*columns, "nearest_km"))
            left = found.where(~sure).drop("nearest_km")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def nearest_seller_by_category(stg_order_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                               stg_products: DataFrame, stg_sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per zip area and category bought there: item lines and km to the nearest seller who supplies it."""
    centroids = stored_examples(zip_prefix_centroids(geolocation), "centroids")
    demand, supply = demand_and_supply(stg_order_items, stg_orders, stg_customers, stg_products, stg_sellers, centroids)
    return nearest_places(stored_examples(demand, "demand"), stored_examples(supply, "supply"))
