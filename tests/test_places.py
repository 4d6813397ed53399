"""Case figures per place and card travel against the SQL stating them, and around the 180th meridian and a pole."""

from __future__ import annotations

import pytest

from feedline.plans import places, places_sql, transactions, transactions_sql
from tests.oracle import assert_same_rows

QUERIES = {
    "daily_new_cases_per_country": (places.daily_new_cases_per_country, places_sql.DAILY_NEW_CASES_PER_COUNTRY_SQL),
    "reconcile_country_totals": (places.reconcile_country_totals, places_sql.RECONCILE_COUNTRY_TOTALS_SQL),
    "cases_near_sites": (places.cases_near_sites, places_sql.CASES_NEAR_SITES_SQL),
    "outbreak_areas": (places.outbreak_areas, places_sql.OUTBREAK_AREAS_SQL),
    "impossible_card_travel": (transactions.impossible_card_travel, transactions_sql.IMPOSSIBLE_CARD_TRAVEL_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, sf_dir, name):
    job, sql = QUERIES[name]
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def test_sites_meet_places_across_the_meridian_and_the_pole(spark):
    sites = spark.createDataFrame([(1, 0.0, 179.9), (2, 89.9, 0.0), (3, None, 5.0), (4, 10.0, 10.0)],
                                  "site_id long, latitude double, longitude double")
    found = spark.createDataFrame([(0.0, -179.9, 5, None), (0.0, 181.0, 7, 1), (89.9, 180.0, 2, 1), (91.0, 10.0, 9, 9)],
                                  "latitude double, longitude double, confirmed long, dead long")
    got = {r.site_id: (r.n_places, r.confirmed, r.dead, r.nearest_km and round(r.nearest_km, 1))
           for r in places.cases_around(sites, found).collect()}
    assert got == {1: (1, 5, 0, 22.2), 2: (1, 2, 1, 22.2), 3: (0, 0, 0, None), 4: (0, 0, 0, None)}


def test_areas_follow_chains_across_the_meridian(spark):
    # A chain of places 44 km apart over the 180th meridian, two in one spot, one alone, and two without usable coordinates.
    rows = [("fj", "c", 0.0, 179.8, 1), ("to", "b", 0.0, -179.8, 2), ("ws", "a", 0.0, -179.4, 3), ("ws", "z", 0.0, -179.4, 5),
            ("fj", "d", 0.0, 179.3, 7), ("xx", "n", None, 0.0, 9), ("xx", "s", 91.0, 0.0, 9)]
    found = spark.createDataFrame(rows, "country_code string, location string, latitude double, longitude double, velocity_confirmed long")
    got = {tuple(r) for r in places.join_areas(found).collect()}
    assert got == {(code, place, "fj", "c", 4, 11) for code, place in [("fj", "c"), ("to", "b"), ("ws", "a"), ("ws", "z")]} | {
        ("fj", "d", "fj", "d", 1, 7)}
    assert places.join_areas(found.limit(0)).isEmpty()


def test_addresses_match_points_within_a_unit_of_the_fifth_decimal(spark):
    found = spark.createDataFrame([("a", "near", 1.000009, 2.0), ("a", "edge", 1.00002, 2.0), ("a", "none", None, 2.0), ("b", "near", -0.000001, 0.0)],
                                  "country_code string, location string, latitude double, longitude double")
    addresses = [("9", "1.00000", "2.00000", "old"), ("10", "1.00000", "2.00000", "new"), ("x", "1.00001", "2.0", "unread"),
                 ("7", "0.00000", "0", "zero"), ("8", "north", "2.0", "lost")]
    known = spark.createDataFrame(addresses * 2, "api_timestamp string, latitude string, longitude string, city string").selectExpr(
        "*", "'x' AS countryCode", "CAST(NULL AS string) AS postalCode", "'X' AS countryName")
    got = {(r.country_code, r.location): r.city for r in places.with_addresses(found, known).collect()}
    assert got == {("a", "near"): "new", ("a", "edge"): None, ("a", "none"): None, ("b", "near"): "zero"}
