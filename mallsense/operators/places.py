"""Places: points of interest, mall areas and the cell-to-mall match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallsense.config import DEFAULT, Config
from mallsense.functions.columns import local_hour, starts_with_any

SHOPPING_TOP = "购物服务"

# Second-level POI categories accepted whole, and (second, third) pairs accepted as retail.
RETAIL_LABEL2 = ("商场", "个人用品/化妆品店", "服装鞋帽皮具店", "体育用品店")
RETAIL_PAIRS = (
    ("特色商业街", ("步行街", "特色商业街")),
    ("专卖店", ("儿童用品店", "礼品饰品店", "珠宝首饰工艺品")),
)


def clean_pois(pois: DataFrame) -> DataFrame:
    """Distinct shopping POIs with a real address, with ``label2`` and ``label3`` split out."""
    parts = F.split(F.col("labels"), ";", -1)
    first_alt = F.split(F.split(F.col("labels"), r"\|", 2).getItem(0), ";", -1)
    return (pois.distinct()
            .where((F.col("addr") != "[]") & (F.get(parts, 0) == SHOPPING_TOP))
            .withColumn("label2", F.get(parts, 1))
            .withColumn("label3", F.get(first_alt, 2)))


def poi_category_counts(pois: DataFrame) -> DataFrame:
    """POI counts by top category, by ``label2`` and by ``label2;label3``, each with its share of the level."""
    top = pois.distinct().select(F.lit("top").alias("level"), F.get(F.split("labels", ";", -1), 0).alias("category"))
    clean = clean_pois(pois)
    l2 = clean.select(F.lit("label2").alias("level"), F.col("label2").alias("category"))
    # A pair with a missing part forms the NULL group.
    clean_pair = clean.select(
        F.lit("pair").alias("level"),
        F.when(F.col("label2").isNotNull() & F.col("label3").isNotNull(),
               F.concat(F.col("label2"), F.lit(";"), F.col("label3"))).alias("category"))
    counts = top.unionByName(l2).unionByName(clean_pair).groupBy("level", "category").agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("level").agg(F.sum("cnt").alias("_total"))
    return (counts.join(F.broadcast(totals), "level")
            .select("level", "category", "cnt", (F.col("cnt") / F.col("_total")).alias("share")))


def select_retail_pois(clean: DataFrame) -> DataFrame:
    """Retail POIs by fixed category rules; names ending ``商行`` (wholesalers) are rejected."""
    rule = F.col("label2").isin(*RETAIL_LABEL2)
    for label2, label3s in RETAIL_PAIRS:
        rule = rule | ((F.col("label2") == label2) & F.col("label3").isin(*label3s))
    return clean.where(~F.col("store").endswith("商行") & F.coalesce(rule, F.lit(False))).distinct()


def assign_area(malls: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Replace ``area`` by the first box (in order) that strictly contains the mall; drop the rest."""
    lng, lat = F.col("lng").cast("double"), F.col("lat").cast("double")
    area = None
    for box in config.areas:
        inside = (lng > box.lng_min) & (lng < box.lng_max) & (lat > box.lat_min) & (lat < box.lat_max)
        area = F.when(inside, F.lit(box.name)) if area is None else area.when(inside, F.lit(box.name))
    cols = [c for c in malls.columns if c != "area"]
    return malls.select(*cols, area.alias("area")).where(F.col("area").isNotNull())


def distance_pairs(malls: DataFrame, coords: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Mall and cell-coordinate pairs closer than the match radius, as ``d`` in metres.

    A theta join made an equi-join: coordinates fall into grid squares one radius wide,
    each mall is copied to its 3x3 neighbouring squares, and the exact distance test
    runs only on pairs that share a square.
    """
    r_km = config.match_radius_m / 1000.0
    step_lng, step_lat = r_km / config.km_per_lng, r_km / config.km_per_lat

    def gx(c):
        return F.floor(c / F.lit(step_lng)).cast("long")

    def gy(c):
        return F.floor(c / F.lit(step_lat)).cast("long")

    c = coords.select(F.col("lng").alias("c_lng"), F.col("lat").alias("c_lat"),
                      gx(F.col("lng")).alias("gx"), gy(F.col("lat")).alias("gy"))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    m = (malls.select("store", "area", F.col("lng").cast("double").alias("m_lng"), F.col("lat").cast("double").alias("m_lat"))
         .withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
         .select("store", "area", "m_lng", "m_lat",
                 (gx(F.col("m_lng")) + F.col("dx")).alias("gx"), (gy(F.col("m_lat")) + F.col("dy")).alias("gy")))
    d2 = (F.pow((F.col("m_lng") - F.col("c_lng")) * config.km_per_lng, 2)
          + F.pow((F.col("m_lat") - F.col("c_lat")) * config.km_per_lat, 2))
    return (m.join(c, ["gx", "gy"])
            .where(d2 < r_km * r_km)
            .select("store", "area", F.col("c_lng").alias("lng"), F.col("c_lat").alias("lat"),
                    (F.sqrt(d2) * 1000.0).alias("d")))


def mutual_nearest(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Each coordinate keeps its nearest mall; then each (store, area) keeps its ``k`` nearest coordinates."""
    w1 = Window.partitionBy("lng", "lat").orderBy("d", "store", "area")
    w2 = Window.partitionBy("store", "area").orderBy("d", "lng", "lat")
    nearest = pairs.withColumn("_r", F.row_number().over(w1)).where("_r = 1").drop("_r")
    return nearest.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).drop("_r")


def adaptive_radius(pairs: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per store, in distance order, keep a coordinate while it is inside a radius that shrinks.

    The radius is 100 m once two earlier coordinates lie within 100 m, else 180 m once an
    earlier one lies between 100 and 180 m, else 300 m.
    """
    near, mid, far = config.match_near_radius_m, config.match_mid_radius_m, config.match_radius_m
    earlier = Window.partitionBy("store", "area").orderBy("d", "lng", "lat").rowsBetween(Window.unboundedPreceding, -1)
    n_near = F.coalesce(F.sum(F.when(F.col("d") <= near, 1).otherwise(0)).over(earlier), F.lit(0))
    n_mid = F.coalesce(F.sum(F.when((F.col("d") > near) & (F.col("d") <= mid), 1).otherwise(0)).over(earlier), F.lit(0))
    limit = F.when(n_near >= 2, F.lit(near)).when(n_mid >= 1, F.lit(mid)).otherwise(F.lit(far))
    return pairs.withColumn("_limit", limit).where(F.col("d") < F.col("_limit")).drop("_limit")


def match_mall_cells(malls: DataFrame, cells: DataFrame, anchor: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """``mall_cell_match``: cells of each mall by distance, with the anchor mall's hand-made list.

    ``malls`` carry ``area`` (see :func:`assign_area`); ``cells`` are cleaned cells; ``anchor``
    is the loaded anchor list (``mall, baseid, lng, lat``).
    """
    city_cells = (cells.where(F.col("city") == config.city_code)
                  .select("baseid", F.col("lng").cast("double").alias("lng"), F.col("lat").cast("double").alias("lat")))
    coords = city_cells.select("lng", "lat").distinct()
    kept = adaptive_radius(mutual_nearest(distance_pairs(malls, coords, config), config.match_top_k), config)
    kept = kept.where(~starts_with_any(F.col("store"), config.anchor_prefixes))
    matched = kept.join(city_cells, ["lng", "lat"])
    # One row per distinct (baseid, store): the nearest coordinate wins if a cell id repeats.
    w = Window.partitionBy("baseid", "store").orderBy("d", "lng", "lat")
    matched = matched.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    # Store ids number the matched malls by name; the list is as small as the mall list.
    stores = matched.select("store").distinct()
    stores = stores.withColumn("store_id", F.dense_rank().over(Window.orderBy("store")))
    matched = matched.join(stores, "store").select(
        "baseid", "lng", "lat", "store", "store_id", "area", F.round("d", 2).alias("dis"))
    anchor_rows = (anchor.where(F.col("mall") == config.anchor_mall)
                   .select("baseid", "lng", "lat", F.lit(config.anchor_mall).alias("store"),
                           F.lit(0).alias("store_id"), F.lit(config.anchor_area).alias("area"),
                           F.lit(0.0).alias("dis"))
                   .dropDuplicates(["baseid"]))
    return matched.unionByName(anchor_rows)


def night_homes(trace: DataFrame, cells: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per phone, the coordinate where it connected on the most nights, and their number.

    A night runs from 22:00 to 08:59 and counts once; ties go to the smaller longitude, then latitude.
    """
    tz = config.tz_offset_hours
    spots = cells.select("baseid", F.col("lng").cast("double").alias("lng"), F.col("lat").cast("double").alias("lat")).distinct()
    # Two hours later, all of a night falls on one day.
    night = F.floor((F.col("startt") + (tz + 2) * 3_600_000) / 86_400_000)
    rows = trace.where((F.length("userid") == 11) & ~local_hour("startt", tz).between(9, 21))
    nights = rows.select("userid", "baseid", night.alias("night")).distinct().join(spots, "baseid").select(
        "userid", "lng", "lat", "night").distinct().groupBy("userid", "lng", "lat").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "lng", "lat")).alias("h")
    return nights.groupBy("userid").agg(best).select("userid", "h.lng", "h.lat", (-F.col("h.n")).cast("int").alias("days"))
