"""One clean place per postcode from the noisy geocoding file."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.parsing import double_text, parse_double_sql, strip_blanks, strip_blanks_sql
from bazaar.operators.ranks import group_medians


@cache
def accented_letters() -> tuple[str, str]:
    """Small Latin letters with accents, and the plain letter of each, by their Unicode decomposition."""
    pairs = [(c, unicodedata.normalize("NFD", c)[0]) for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]) if c.islower()]
    found = [(c, plain) for c, plain in pairs if plain != c and plain.isascii()]
    return "".join(c for c, _ in found), "".join(plain for _, plain in found)


def plain_name(name: str) -> Column:
    """A name in small letters without accents, surrounding blanks and repeated blanks; NULL if empty."""
    plain = F.regexp_replace(F.translate(F.lower(F.col(name)), *accented_letters()), r"\p{M}+", "")
    return F.nullif(F.trim(F.regexp_replace(plain, r"\s+", " ")), F.lit(""))


def _most_frequent(rows: DataFrame, column: str) -> DataFrame:
    """The most frequent value per postcode, ties to the first in byte order."""
    counts = rows.where(F.col(column).isNotNull()).groupBy("postcode", column).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("postcode").agg(F.min(F.struct((-F.col("n")).alias("n"), column)).getField(column).alias(column))


def postcode_directory(points: DataFrame) -> DataFrame:
    """City, state and median position of each postcode, and the number of different points behind them.

    Postcodes that lost their leading zeros get them back; exact repeats of a point
    count once.  City names are compared without case, accents and padding.
    """
    prefix = F.expr(strip_blanks("geolocation_zip_code_prefix"))
    postcode = F.when(prefix.rlike("^[0-9]{1,4}$"), F.lpad(prefix, 5, "0")).otherwise(prefix).alias("postcode")
    raw = [c for c in points.columns if c != "geolocation_zip_code_prefix"]
    rows = points.select(postcode, *raw).distinct()
    typed = rows.select(
        "postcode",
        F.expr(double_text("geolocation_lat")).alias("latitude"),
        F.expr(double_text("geolocation_lng")).alias("longitude"),
        plain_name("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )
    sides = typed.select("postcode", F.explode(F.create_map(F.lit("latitude"), "latitude", F.lit("longitude"), "longitude")).alias("side", "degrees"))
    middles = group_medians(sides, ["postcode", "side"], "degrees")
    medians = middles.groupBy("postcode").agg(*[F.max(F.when(F.col("side") == s, F.col("degrees"))).alias(s) for s in ("latitude", "longitude")])
    found = typed.groupBy("postcode").agg(F.count(F.lit(1)).alias("points"))
    for part in (medians, _most_frequent(typed, "city"), _most_frequent(typed, "state")):
        part = part.withColumnRenamed("postcode", "of")
        found = found.join(part, F.col("postcode").eqNullSafe(F.col("of")), "left").drop("of")
    return found.select("postcode", "city", "state", "latitude", "longitude", "points")


# The same result as a DuckDB statement (tests compare the two)


def _median_sql(column: str) -> str:
    return f"""SELECT postcode, avg({column}) AS {column} FROM (SELECT postcode, {column},
    row_number() OVER (PARTITION BY postcode ORDER BY {column}) AS place, count(*) OVER (PARTITION BY postcode) AS n
    FROM typed WHERE {column} IS NOT NULL) WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1"""


def _most_frequent_sql(column: str) -> str:
    return f"""SELECT postcode, {column} FROM (SELECT postcode, {column}, count(*) AS n FROM typed WHERE {column} IS NOT NULL GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY n DESC, {column}) = 1"""


_PREFIX = strip_blanks_sql("geolocation_zip_code_prefix")
POSTCODE_DIRECTORY_SQL = f"""
WITH rows AS (SELECT DISTINCT CASE WHEN regexp_matches({_PREFIX}, '^[0-9]{{1,4}}$') THEN lpad({_PREFIX}, 5, '0') ELSE {_PREFIX} END AS postcode,
  geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM zip_points)
, typed AS (SELECT postcode, {parse_double_sql('geolocation_lat')} AS latitude, {parse_double_sql('geolocation_lng')} AS longitude,
  nullif(trim(regexp_replace(strip_accents(lower(geolocation_city)), '\\s+', ' ', 'g')), '') AS city, geolocation_state AS state FROM rows)
, lat AS ({_median_sql('latitude')}), lng AS ({_median_sql('longitude')})
, cities AS ({_most_frequent_sql('city')}), states AS ({_most_frequent_sql('state')})
SELECT t.postcode, c.city, s.state, a.latitude, o.longitude, t.points
FROM (SELECT postcode, count(*) AS points FROM typed GROUP BY 1) t
LEFT JOIN lat a ON a.postcode IS NOT DISTINCT FROM t.postcode LEFT JOIN lng o ON o.postcode IS NOT DISTINCT FROM t.postcode
LEFT JOIN cities c ON c.postcode IS NOT DISTINCT FROM t.postcode LEFT JOIN states s ON s.postcode IS NOT DISTINCT FROM t.postcode
"""
