"""Places: points of zip prefixes, freight by distance, and spellings of towns."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.joins import look_up

EARTH_RADIUS_KM = 6371
BAND_KM = 100


def full_zip(c: str) -> Column:
    """A zip prefix without surrounding spaces and with lost leading zeros restored to five digits."""
    text = F.trim(c)
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)


def exact_medians(rows: DataFrame, key: str, values: list[str], cells: int = 100) -> DataFrame:
    """``key`` and the exact median of each value column (mean of the middle two for even counts).

    Works for keys with any number of rows: values are first counted in cells of
    width ``1 / cells``, which shows the cell that holds the middle. Only that cell's distinct
    values are then sorted. NULL and NaN values don't count; a key without values has no row.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(v).alias("axis"), F.col(v).cast("double").alias("value")) for v in values)))
    counted = (rows.select(key, pairs.alias("p")).select(key, "p.axis", "p.value")
               .where(F.col("value").isNotNull() & ~F.isnan("value"))
               .withColumn("cell", F.floor(F.col("value") * cells))
               .groupBy(key, "axis", "cell", "value").agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy(key, "axis").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    middle = (counted.groupBy(key, "axis", "cell").agg(F.sum("n").alias("here"))
              .withColumn("earlier", F.coalesce(F.sum("here").over(before), F.lit(0)))
              .withColumn("total", F.sum("here").over(Window.partitionBy(key, "axis")))
              .withColumn("low", F.expr("(total - 1) div 2")).withColumn("high", F.expr("total div 2"))
              .where("low < earlier + here AND high >= earlier").select(key, "axis", "cell", "earlier", "low", "high"))
    within = Window.partitionBy(key, "axis", "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.join(middle, [key, "axis", "cell"]).withColumn("upto", F.col("earlier") + F.sum("n").over(within))

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"{rank} < upto AND {rank} >= upto - n"), F.col("value")))

    found = placed.groupBy(key, "axis").agg(((at("low") + at("high")) / 2).alias("median"))
    return found.groupBy(key).agg(*(F.max(F.when(F.col("axis") == v, F.col("median"))).alias(v) for v in values))


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance on a sphere, by the haversine formula; NULL if a coordinate is."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = (F.pow(F.sin((b - a) / 2), 2)
         + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def freight_by_distance(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                        geolocation: DataFrame) -> DataFrame:
    """Items, mean freight and freight's share of the price per 100 km between seller and buyer.

    An item counts once per buyer of its order, and once if the order is unknown. The
    place of a zip prefix is the median of its recorded points, so stray points hardly
    matter. Items whose distance is unknown are the row with no band.

    Items are summed per seller and buyer's zip prefix, then per pair of prefixes, so the
    distance is worked out once per pair and no join carries single items further than needed.
    """
    points = exact_medians(geolocation.withColumn("zip", full_zip("zip_prefix")), "zip", ["lat", "lng"])
    buyers = look_up(orders.select("order_id", "customer_id").distinct(),
                     customers.select("customer_id", full_zip("zip_prefix").alias("buyer_zip")), "customer_id", "order_id")
    once = items.select("order_id", "item_seq", "seller_id", "price", "freight_value").groupBy("order_id", "item_seq").agg(
        F.min(F.struct("seller_id", "price", "freight_value")).alias("item")).select("order_id", "item.*")
    sums = [F.sum("items").alias("items"), F.sum("freight").alias("freight"), F.sum("price").alias("price")]
    per_seller = (once.join(buyers.select(F.col("order_id").alias("known"), "buyer_zip"), F.col("order_id") == F.col("known"), "left")
                  .groupBy("seller_id", "buyer_zip")
                  .agg(F.count(F.lit(1)).alias("items"), F.sum("freight_value").alias("freight"), F.sum("price").alias("price")))
    pairs = (per_seller.join(sellers.select("seller_id", full_zip("zip_prefix").alias("seller_zip")), "seller_id", "left")
             .groupBy("seller_zip", "buyer_zip").agg(*sums))

    def point(end: str) -> DataFrame:
        return points.select(F.col("zip").alias(f"{end}_zip"), F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"))

    apart = distance_km("seller_lat", "seller_lng", "buyer_lat", "buyer_lng")
    bands = (pairs.join(point("seller"), "seller_zip", "left").join(point("buyer"), "buyer_zip", "left")
             .groupBy((F.floor(apart / BAND_KM) * BAND_KM).cast("int").alias("distance_from_km")).agg(*sums))
    freight, price = F.col("freight").cast("double"), F.col("price").cast("double")
    return bands.select("distance_from_km", "items", (freight / F.col("items")).alias("avg_freight"),
                        F.try_divide(freight, price).alias("freight_share"))


#: White space as Unicode has it, line breaks and separators included.
_SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


@cache
def _accented() -> tuple[str, str]:
    """All characters that are a base character with marks, or another form of it, and their base characters.

    Korean syllables, which are made of several letters, are not among them.
    """
    pairs = []
    for c in map(chr, (*range(0x80, 0xAC00), *range(0xF900, 0x30000))):
        parts = unicodedata.normalize("NFD", c)
        if parts != c and unicodedata.category(c)[0] != "M":
            pairs.append((c, "".join(p for p in parts if unicodedata.category(p)[0] != "M")))
    return "".join(c for c, _ in pairs), "".join(base for _, base in pairs)


def _letters(syllable: Column) -> Column:
    """The two or three letters of a Korean syllable; any other character as it is."""
    at = F.ascii(syllable) - 0xAC00

    def letter(first: int, n: int, number: Column) -> Column:
        return F.get(F.array(*(F.lit(chr(first + i)) for i in range(n))), number.cast("int"))

    last = F.when(at % 28 > 0, letter(0x11A8, 27, at % 28 - 1)).otherwise("")
    parts = F.concat(letter(0x1100, 19, F.floor(at / 588)), letter(0x1161, 21, F.floor(at % 588 / 28)), last)
    return F.when(at.between(0, 11171), parts).otherwise(syllable)


def trimmed(name: str) -> Column:
    """A name without surrounding white space."""
    return F.regexp_replace(name, f"^{_SPACE}|{_SPACE}$", "")


def spelling_key(name: str) -> Column:
    """What all spellings of a name have in common: no case, accents or differences in white space."""
    small = F.lower(name)
    small = F.when(small.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(small, ""), _letters), "")).otherwise(small)
    plain = F.regexp_replace(F.translate(small, *_accented()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(plain, _SPACE, " "))


def town_spellings(*tables: DataFrame) -> DataFrame:
    """One name for all spellings of a town within its state.

    Spellings differ in case, accents and white space only. Takes tables with
    ``state`` and ``city``; returns each distinct pair as stored, the ``rows`` carrying it, and
    ``town``, the spelling that most rows of the town have (the first by code point among equals),
    trimmed. Names are compared once per distinct spelling, not per row.
    """
    places = None
    for table in tables:
        part = table.where("city IS NOT NULL").select("state", "city")
        places = part if places is None else places.unionByName(part)
    names = places.groupBy("state", "city").agg(F.count(F.lit(1)).alias("rows"))
    names = names.select("state", "city", "rows", trimmed("city").alias("trimmed"),
                         F.struct("state", spelling_key("city").alias("key")).alias("place"))
    best = names.groupBy("place").agg(F.min(F.struct(-F.col("rows"), "city", "trimmed")).alias("best"))
    return names.join(best, "place").select("state", "city", "rows", F.col("best.trimmed").alias("town"))


_ZIP = "CASE WHEN length(trim(zip_prefix)) < 5 THEN lpad(trim(zip_prefix), 5, '0') ELSE trim(zip_prefix) END"

FREIGHT_BY_DISTANCE_SQL = f"""
WITH points AS (SELECT {_ZIP} AS zip, median(lat) AS lat, median(lng) AS lng FROM geolocation GROUP BY 1),
i AS (SELECT DISTINCT ON (order_id, item_seq) * FROM order_items),
o AS (SELECT DISTINCT order_id, customer_id FROM purchase_orders),
b AS (SELECT customer_id, lat, lng FROM customers LEFT JOIN points ON {_ZIP} = zip),
s AS (SELECT seller_id, lat, lng FROM sellers LEFT JOIN points ON {_ZIP} = zip),
x AS (
  SELECT price, freight_value,
    2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - s.lat) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - s.lng) / 2), 2))) AS km
  FROM i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN b ON o.customer_id = b.customer_id
         LEFT JOIN s ON i.seller_id = s.seller_id)
SELECT CAST(floor(km / 100) * 100 AS INT) AS distance_from_km, count(*) AS items, avg(freight_value) AS avg_freight,
  CASE WHEN sum(price) <> 0 THEN CAST(sum(freight_value) AS DOUBLE) / CAST(sum(price) AS DOUBLE) END AS freight_share
FROM x GROUP BY 1"""

TOWN_SPELLINGS_SQL = r"""
WITH n AS (
  SELECT state, city, count(*) AS rows,
    trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS k
  FROM (SELECT state, city FROM customers UNION ALL SELECT state, city FROM sellers
        UNION ALL SELECT state, city FROM geolocation)
  WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT state, city, rows, trim(first_value(city) OVER (PARTITION BY state, k ORDER BY rows DESC, city)) AS town
FROM n"""
