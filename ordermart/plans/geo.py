"""Geolocation: de-duplication, zip-prefix centroids and seller-customer distance.

Centroids are one row per zip prefix (a bounded set of prefixes), so the
point lookups are small dimension joins that Spark can broadcast when their
measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.scalar import band, haversine_km, title_case

# Plausible coordinate box for the marketplace's country, in degrees
# (south and west negative); samples outside it, such as (0, 0), are noise.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -30.0)


def geolocation_dedup(geolocation: DataFrame) -> DataFrame:
    return geolocation.distinct()


def zip_prefix_centroids(geolocation: DataFrame, lat_range=LAT_RANGE,
                         lng_range=LNG_RANGE) -> DataFrame:
    samples = (geolocation
               .where(F.col("geolocation_lat").between(*lat_range)
                      & F.col("geolocation_lng").between(*lng_range))
               .select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
               .distinct())
    return (samples.groupBy("geolocation_zip_code_prefix")
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
                 F.count(F.lit(1)).alias("points")))


def _points(centroids: DataFrame, prefix: str) -> DataFrame:
    return centroids.select(F.col("geolocation_zip_code_prefix").alias(prefix), "lat", "lng")


def customer_locations(stg_customers: DataFrame, centroids: DataFrame) -> DataFrame:
    pts = _points(centroids, "customer_zip_code_prefix")
    return (stg_customers.join(pts, "customer_zip_code_prefix", "left")
            .select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                    "customer_state", "lat", "lng"))


def order_points(stg_orders: DataFrame, stg_customers: DataFrame,
                 centroids: DataFrame) -> DataFrame:
    """(order_id, customer point) per staged order and matching customer row."""
    cust = (stg_customers.select("customer_id", "customer_zip_code_prefix")
            .join(_points(centroids, "customer_zip_code_prefix"), "customer_zip_code_prefix",
                  "left")
            .select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")))
    return (stg_orders.select("order_id", "customer_id")
            .join(cust, "customer_id", "left")
            .select("order_id", "c_lat", "c_lng"))


def seller_points(stg_sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    return (stg_sellers.select("seller_id", "seller_zip_code_prefix")
            .join(_points(centroids, "seller_zip_code_prefix"), "seller_zip_code_prefix", "left")
            .select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))


def seller_customer_distance(stg_order_items: DataFrame, stg_orders: DataFrame,
                             stg_customers: DataFrame, stg_sellers: DataFrame,
                             geolocation: DataFrame) -> DataFrame:
    """Haversine distance between seller and customer for each staged line."""
    centroids = zip_prefix_centroids(geolocation)
    lines = (stg_order_items.select("order_id", "order_item_id", "seller_id", "freight_value")
             .join(order_points(stg_orders, stg_customers, centroids), "order_id", "left")
             .join(seller_points(stg_sellers, centroids), "seller_id", "left"))
    return lines.select("order_id", "order_item_id", "seller_id", "freight_value",
                        haversine_km("s_lat", "s_lng", "c_lat", "c_lng").alias("distance_km"))


# distance bands in km: [0,100), [100,500), [500,1000), [1000,2000), [2000,inf)
DISTANCE_BAND_EDGES = [0.0, 100.0, 500.0, 1000.0, 2000.0]
DISTANCE_BAND_LABELS = ["0-100", "100-500", "500-1000", "1000-2000", "2000+"]


def freight_by_distance_band(distances: DataFrame) -> DataFrame:
    return (distances.groupBy(band("distance_km", DISTANCE_BAND_EDGES, DISTANCE_BAND_LABELS)
                              .alias("distance_band"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.avg("freight_value").alias("avg_freight"),
                 F.avg("distance_km").alias("avg_distance_km"))
            .orderBy("distance_band"))


def city_name_normalization(customers: DataFrame, sellers: DataFrame,
                            geolocation: DataFrame) -> DataFrame:
    """Every distinct raw city spelling with its title-cased form and the
    number of source columns (1 to 3) it appears in."""
    spellings = None
    for df, col, tag in ((customers, "customer_city", 1), (sellers, "seller_city", 2),
                         (geolocation, "geolocation_city", 3)):
        part = (df.where(F.col(col).isNotNull())
                .select(F.col(col).alias("raw_city"), F.lit(tag).alias("source")).distinct())
        spellings = part if spellings is None else spellings.unionByName(part)
    return (spellings.groupBy("raw_city").agg(F.count(F.lit(1)).cast("int").alias("sources"))
            .select("raw_city", title_case("raw_city").alias("city_title"), "sources")
            .orderBy("raw_city"))
