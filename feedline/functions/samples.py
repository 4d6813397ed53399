"""Sample documents that define the record schemas of each feed.

Schemas are derived from these samples (see ``schemas.schema_from_sample``), so
the samples fix field names and types: a JSON integer infers as bigint, a JSON
decimal as double, text as string.  Derived fields come out sorted by name.
The places in them are invented.
"""

# Sample geo record: city, country code, postal code, country name, lat, long as text.
GEO_SAMPLE = """{
  "city": "Rupra", "countryCode": "YUZ", "postalCode": "10557", "countryName": "Raka",
  "lat": "-25.91885", "long": "138.95814"
}"""

# Sample case record: place, country code, coordinates, counts, velocities and times.
CASE_SAMPLE = """{
  "location": "Baqui Ranel", "country_code": "dk", "latitude": 27.782251, "longitude": 32.215434,
  "confirmed": 104, "dead": 1, "recovered": 0,
  "velocity_confirmed": 9, "velocity_dead": 1, "velocity_recovered": 2,
  "updated_date": "2026-03-22 15:45:18.497616+00:00", "eventTimeLong": 1774194318497
}"""

# Sample reverse-geocoding record: seven text fields.
REVERSE_GEO_SAMPLE = """{
  "api_timestamp": "1774194318497", "city": "Rupra", "countryCode": "YUZ", "postalCode": "10557",
  "latitude": "-25.91885", "countryName": "Raka", "longitude": "138.95814"
}"""

# Sample daily report record: fifteen text fields.
DAILY_REPORT_SAMPLE = """{
  "ID": "2", "Updated": "06/02/2026",
  "Confirmed": "90", "ConfirmedChange": "42", "Deaths": "2", "DeathsChange": "1",
  "Recovered": "61", "RecoveredChange": "3", "Latitude": "-18.35672", "Longitude": "-34.77742",
  "ISO2": "UE", "ISO3": "UEM", "Country_Region": "Raka", "AdminRegion1": "Vefen", "AdminRegion2": ""
}"""
