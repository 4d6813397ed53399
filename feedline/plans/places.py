"""Case figures per place: followed over days, compared with the report feed, and gathered around sites.

Feeds spell codes and places with differing case and with spaces around them;
here such spellings are one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.geo import EARTH_RADIUS_KM, great_circle_km
from feedline.functions.text import strict_decimal, strict_integer
from feedline.operators.components import connected_components
from feedline.operators.latest import latest_per_key
from feedline.plans.cases import case_topic
from feedline.plans.common import decode_cases, event_day
from feedline.plans.conversions import typed_daily_reports
from feedline.plans.feeds import REPORT_TABLE, decode_daily_reports
from feedline.plans.sites import REGISTRY_TABLE
from feedline.session import materialize
from feedline.sources.tables import read_table
from feedline.sources.topics import read_topic_batch, table_topic

PLACE = ["country_code", "location"]
ARRIVAL = ["timestamp", "partition", "offset"]


def _plain(name: str) -> Column:
    return F.lower(F.trim(name))


def placed_cases(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Decoded case records that name a place and an event time, with the place in plain spelling."""
    cases = decode_cases(spark, messages, keep=ARRIVAL).dropna(subset=[*PLACE, "eventTimeLong"])
    return cases.withColumns({name: _plain(name) for name in PLACE})


def current_places(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """The latest figures and coordinates of each place."""
    return latest_per_key(placed_cases(spark, messages), PLACE, ["eventTimeLong", *ARRIVAL],
                          ["latitude", "longitude", "confirmed", "dead", "velocity_confirmed"])


def daily_curve(cases: DataFrame) -> DataFrame:
    """Per country and day with a record: total, new cases of the day and their seven-day average.

    A place keeps its last figure until the next one, so a country's total moves by
    the changes of the places heard from that day.
    """
    daily = latest_per_key(
        cases.withColumn("day", event_day()).dropna(subset=["day", "confirmed"]).select(
            *PLACE, "day", "eventTimeLong", *ARRIVAL, "confirmed"),
        [*PLACE, "day"], ["eventTimeLong", *ARRIVAL], ["confirmed"])
    before = F.lag("confirmed", 1, 0).over(Window.partitionBy(*PLACE).orderBy("day"))
    changes = daily.withColumn("change", F.col("confirmed") - before).groupBy("country_code", "day").agg(
        F.sum("change").alias("new_confirmed"))
    days = Window.partitionBy("country_code").orderBy(F.unix_date("day"))
    return changes.select(
        "country_code", "day",
        F.sum("new_confirmed").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("confirmed"),
        "new_confirmed", (F.sum("new_confirmed").over(days.rangeBetween(-6, 0)) / F.lit(7.0)).alias("avg_new_7d"))


def daily_new_cases_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily case curve of every country in the case topic."""
    return daily_curve(placed_cases(spark, read_topic_batch(spark, case_topic(tables_dir))))


def current_regions(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """The latest dated report of each region: ``country_code`` and ``confirmed``."""
    decoded = decode_daily_reports(spark, messages, keep=ARRIVAL)
    typed = typed_daily_reports(decoded, keep=ARRIVAL).filter("report_date is not null").withColumns({
        "country_code": _plain("iso2"), "admin_region1": F.coalesce("admin_region1", F.lit("")),
        "admin_region2": F.coalesce("admin_region2", F.lit(""))})
    return latest_per_key(typed, ["country_code", "admin_region1", "admin_region2"], ["report_date", *ARRIVAL], ["confirmed"])


def compare_totals(places: DataFrame, regions: DataFrame) -> DataFrame:
    """Confirmed totals of both feeds side by side, a row per country code found in either."""
    def totals(rows: DataFrame, count: str, total: str) -> DataFrame:
        return rows.filter("country_code != ''").groupBy("country_code").agg(
            F.count("*").alias(count), F.sum("confirmed").alias(total))

    both = totals(places, "n_places", "cases_confirmed").join(
        totals(regions, "n_regions", "reports_confirmed"), "country_code", "full")
    return both.select("country_code", F.coalesce("n_places", F.lit(0)).alias("n_places"),
                       F.coalesce("n_regions", F.lit(0)).alias("n_regions"), "cases_confirmed", "reports_confirmed",
                       (F.col("cases_confirmed") - F.col("reports_confirmed")).alias("difference"))


def reconcile_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each country's confirmed total in the case topic with that in the report topic."""
    return compare_totals(current_places(spark, read_topic_batch(spark, case_topic(tables_dir))),
                          current_regions(spark, read_topic_batch(spark, table_topic(tables_dir, REPORT_TABLE))))


def _on_globe(rows: DataFrame) -> DataFrame:
    """Rows with usable coordinates and their point ``x``, ``y``, ``z`` in km from the Earth's centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return rows.filter((F.abs("latitude") <= 90) & (F.abs("longitude") < float("inf"))).withColumns({
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
        "z": F.sin(lat) * EARTH_RADIUS_KM})


def cases_around(sites: DataFrame, places: DataFrame, within_km: float = 50.0) -> DataFrame:
    """Per row of ``sites``: number, figures and least distance of the places within ``within_km``.

    Space is cut into cubes a little wider than the distance, so a site meets only
    the places in its own cube and those around it, also at the poles and across
    the 180th meridian.
    """
    def cube(axis: str) -> Column:
        return F.floor(F.col(axis) / F.lit(within_km * 1.01))

    spots = _on_globe(sites.select("latitude", "longitude").distinct())
    for axis in "xyz":
        spots = spots.withColumn(f"c{axis}", F.explode(F.sequence(cube(axis) - 1, cube(axis) + 1)))
    found = _on_globe(places).select("confirmed", "dead", F.col("latitude").alias("place_lat"), F.col("longitude").alias("place_lon"),
                                     *[cube(a).alias(f"c{a}") for a in "xyz"])
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("place_lat"), F.col("place_lon"))
    near = spots.join(found, ["cx", "cy", "cz"]).withColumn("km", km).filter(F.col("km") <= within_km)
    figures = near.groupBy("latitude", "longitude").agg(
        F.count("*").alias("n_places"), F.sum("confirmed").alias("confirmed"), F.sum("dead").alias("dead"),
        F.min("km").alias("nearest_km"))
    return sites.select("site_id", "latitude", "longitude").join(figures, ["latitude", "longitude"], "left").select(
        "site_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_places", "confirmed", "dead")], "nearest_km")


def cases_near_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cases in places within 50 km of every registered site."""
    return cases_around(read_table(spark, tables_dir, REGISTRY_TABLE),
                        current_places(spark, read_topic_batch(spark, case_topic(tables_dir))))


def travel_briefs(notices: DataFrame, objects: DataFrame, places: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each location's newest travel notice beside the current case figures of the country of that name.

    ``notices`` are rows of landed files with ``object_key`` and ``place`` in the file.
    The newest is the last one in the file modified last, of equal ones that with the
    greatest key.  A lookup code listed under two names counts for both.
    """
    dated = notices.filter("location is not null").join(objects.select("object_key", "last_modified"), "object_key")
    order = ["last_modified", "object_key", "place"]
    newest = latest_per_key(dated, ["location"], order, ["data", "object_key", "last_modified"])
    counts = dated.groupBy("location").agg(F.count("*").alias("n_notices"))
    names = lookup.select(_plain("country_code").alias("country_code"), F.col("country_name").alias("location")).dropna().distinct()
    figures = places.drop("location").join(names, "country_code").groupBy("location").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("dead").alias("dead"))
    return newest.join(counts, "location").join(figures, "location", "left").select(
        "location", "data", "object_key", F.col("last_modified").alias("notice_time"), "n_notices", "confirmed", "dead")


def join_areas(places: DataFrame, within_km: float = 50.0) -> DataFrame:
    """Join places into areas: two at most ``within_km`` apart share one, and so do chains of such pairs.

    Adds ``area_<column>`` for the columns of a place's name (those of the area's first
    place), and the area's ``n_places`` and ``new_confirmed``.  ``within_km`` is at least 0.1 and
    small beside the Earth's radius.  Places without usable coordinates are left out.

    Space is cut into small cells whose places are all within the distance of each other.  So
    only cells need linking, and the places of two cells are compared only where both lie in
    the same or neighbouring cubes as wide as the distance.
    """
    side = within_km * 0.999 / 3 ** 0.5

    def cell(width: float) -> Column:
        # 21 bits per axis hold all cells down to a width of a few metres.
        return sum((F.floor(F.col(axis) / width) + 2 ** 20) * 2 ** (21 * i) for i, axis in enumerate("xyz"))

    placed = materialize(_on_globe(places).withColumn("cell", cell(side)))
    spots = placed.select("latitude", "longitude", "x", "y", "z", "cell").distinct()
    cube = [F.floor(F.col(axis) / F.lit(within_km * 1.01)).alias(f"c{axis}") for axis in "xyz"]
    there = spots.select("cell", "latitude", "longitude", *cube)
    around = there.select(F.col("cell").alias("_cell"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "cx", "cy", "cz")
    for axis in "xyz":
        around = around.withColumn(f"c{axis}", F.explode(F.sequence(F.col(f"c{axis}") - 1, F.col(f"c{axis}") + 1)))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    links = there.join(around, ["cx", "cy", "cz"]).filter((F.col("cell") < F.col("_cell")) & (km <= within_km)).select(
        F.col("cell").alias("a"), F.col("_cell").alias("b")).distinct()
    areas = placed.join(connected_components(links), F.col("cell") == F.col("node"), "left").withColumn(
        "area", F.coalesce("root", "cell"))
    totals = areas.groupBy("area").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n_places"),
                                       F.sum("velocity_confirmed").alias("new_confirmed"))
    return areas.select(*PLACE, "area").join(totals, "area").select(
        *PLACE, *[F.col(f"first.{name}").alias(f"area_{name}") for name in PLACE], "n_places", "new_confirmed")


def outbreak_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring places with rising case counts, joined into areas across country borders."""
    places = current_places(spark, read_topic_batch(spark, case_topic(tables_dir)))
    return join_areas(places.filter("velocity_confirmed > 0"))


ADDRESS = ["city", "countryCode", "postalCode", "countryName"]
# Addresses carry five decimals and case records six; equal points differ by less than one unit of the fifth.
SAME_POINT = "0.00001"


def with_addresses(places: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every row of ``places`` with the newest address at its coordinates, or nulls.

    An address matches if latitude and longitude each differ by less than 0.00001
    degrees, compared as decimal numbers.  The newest has the greatest
    ``api_timestamp``; ties go to the greatest city, country code, postal code and name.
    """
    unit = F.lit(SAME_POINT).cast("decimal(6,5)")
    point = {name: F.col(name).try_cast("decimal(28,15)") for name in ("latitude", "longitude")}
    order = [strict_integer("api_timestamp"), *ADDRESS]
    # One address per written point first, so repeated files and lines do not multiply anything.
    written = {name: F.when(strict_decimal(name).isNotNull(), F.trim(name).try_cast("decimal(28,15)")) for name in point}
    known = latest_per_key(addresses.withColumns(written).dropna(subset=list(point)), list(point), order, ["api_timestamp", *ADDRESS])
    grid = {name: F.floor(F.col(name) / unit).cast("long") for name in point}
    known = known.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "api_timestamp", *ADDRESS,
                         grid["latitude"].alias("gy"), grid["longitude"].alias("gx"))
    for axis in ("gy", "gx"):
        known = known.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    points = places.select(*[column.alias(name) for name, column in point.items()]).dropna().distinct()
    near = points.withColumns({"gy": grid["latitude"], "gx": grid["longitude"]}).join(known, ["gy", "gx"]).filter(
        (F.abs(F.col("latitude") - F.col("_lat")) < unit) & (F.abs(F.col("longitude") - F.col("_lon")) < unit))
    best = latest_per_key(near, list(point), order, ADDRESS).withColumnsRenamed({name: f"_{name}" for name in point})
    return places.join(best, (point["latitude"] == F.col("_latitude")) & (point["longitude"] == F.col("_longitude")), "left").select(
        *PLACE, *ADDRESS)
