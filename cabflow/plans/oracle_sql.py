"""Plain SQL statements of what the trip jobs compute, written straight from their
definitions over the raw tables (yellow_trips, green_trips, taxi_zones, payment_types,
rate_codes, fhv_trips, fhv_bases). Tests run them on DuckDB and compare with the Spark jobs.
"""

from pyspark.sql.types import StructType

from cabflow.schemas import FHV_TRIPS_SCHEMA, GREEN_SCHEMA, YELLOW_SCHEMA, YELLOW_WIDE_SCHEMA

# Batch-ETL cleaning of one feed, with the feed's pickup and drop-off column prefix.
_VALID_2019 = """{p}_pickup_datetime IS NOT NULL AND {p}_dropoff_datetime IS NOT NULL
    AND {p}_pickup_datetime <> {p}_dropoff_datetime AND year({p}_pickup_datetime) = 2019
    AND passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"""

_CONFORMED = """VendorID, {p}_pickup_datetime AS PickupTime, {p}_dropoff_datetime AS DropTime,
    passenger_count AS PassengerCount, trip_distance AS TripDistance, RatecodeID,
    PULocationID AS PickupLocationId, DOLocationID AS DropLocationId, payment_type, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge"""

YELLOW_TRIP_TABLE_SQL = (
    f"SELECT {_CONFORMED} FROM yellow_trips WHERE {_VALID_2019}".format(p="tpep"))

GREEN_TRIP_TABLE_SQL = (
    f"SELECT {_CONFORMED} FROM green_trips WHERE {_VALID_2019}".format(p="lpep"))

COMBINED_TRIP_TABLE_SQL = (
    f"SELECT {_CONFORMED}, 'Yellow' AS taxiType FROM yellow_trips WHERE {_VALID_2019}".format(p="tpep")
    + " UNION ALL "
    + f"SELECT {_CONFORMED}, 'Green' AS taxiType FROM green_trips WHERE {_VALID_2019}".format(p="lpep"))

_WITH_COMBINED = f"WITH combined AS ({COMBINED_TRIP_TABLE_SQL}) "

_MONTH = "CAST(month(PickupTime) AS INTEGER)"
_HOURS = "date_diff('second', PickupTime, DropTime) / 3600.0::DOUBLE"

FLEET_HOURS_SQL = _WITH_COMBINED + f"""
SELECT taxiType, SUM({_HOURS}) AS TotalTripTimeHours FROM combined GROUP BY taxiType"""

FLEET_MONTHLY_HOURS_SQL = _WITH_COMBINED + f"""
SELECT taxiType, {_MONTH} AS TripMonth, SUM({_HOURS}) AS TotalTripTimeHours
FROM combined GROUP BY 1, 2"""

FLEET_MONTHLY_PASSENGERS_SQL = _WITH_COMBINED + f"""
SELECT taxiType, {_MONTH} AS TripMonth, CAST(SUM(PassengerCount) AS BIGINT) AS TotalPassengers
FROM combined GROUP BY 1, 2"""

FLEET_PAYMENTS_SQL = _WITH_COMBINED + """
SELECT taxiType, payment_type, COUNT(*) AS TotalPayments FROM combined GROUP BY 1, 2"""

LIGHT_TRIPS_SQL = _WITH_COMBINED + """
SELECT taxiType, COUNT(*) AS TotalLightTrips FROM combined WHERE PassengerCount <= 2 GROUP BY 1"""

LIGHT_TRIPS_MONTHLY_SQL = _WITH_COMBINED + f"""
SELECT taxiType, {_MONTH} AS TripMonth, COUNT(*) AS TotalLightTrips FROM combined
WHERE PassengerCount <= 2 GROUP BY 1, 2"""

LOADED_TRIPS_SQL = _WITH_COMBINED + """
SELECT taxiType, COUNT(*) AS TotalFullyLoadedTrips FROM combined WHERE PassengerCount >= 4
GROUP BY 1"""

LOADED_TRIPS_MONTHLY_SQL = _WITH_COMBINED + f"""
SELECT taxiType, {_MONTH} AS TripMonth, COUNT(*) AS TotalFullyLoadedTrips FROM combined
WHERE PassengerCount >= 4 GROUP BY 1, 2"""

MIDNIGHT_TRIPS_SQL = _WITH_COMBINED + """
SELECT taxiType, COUNT(*) AS TotalMidnightTrips FROM combined WHERE hour(PickupTime) < 4
GROUP BY 1"""

MIDNIGHT_TRIPS_MONTHLY_SQL = _WITH_COMBINED + f"""
SELECT taxiType, {_MONTH} AS TripMonth, COUNT(*) AS TotalMidnightTrips FROM combined
WHERE hour(PickupTime) < 4 GROUP BY 1, 2"""

ZONE_PASSENGERS_SQL = _WITH_COMBINED + """
SELECT z.Zone, CAST(SUM(c.PassengerCount) AS BIGINT) AS TotalPassengerCount
FROM combined c JOIN taxi_zones z ON c.PickupLocationId = z.LocationID GROUP BY z.Zone"""

ZONE_TRIP_COUNTS_SQL = _WITH_COMBINED + f"""
SELECT z.Zone, c.taxiType, CAST(month(c.PickupTime) AS INTEGER) AS TripMonth, c.VendorID,
       COUNT(*) AS TotalTripCount
FROM combined c JOIN taxi_zones z ON c.PickupLocationId = z.LocationID GROUP BY 1, 2, 3, 4"""

BOROUGH_HOURS_SQL = _WITH_COMBINED + """
SELECT z.Borough, c.taxiType, CAST(month(c.PickupTime) AS INTEGER) AS TripMonth, c.VendorID,
       SUM(date_diff('second', c.PickupTime, c.DropTime) / 3600.0::DOUBLE) AS TotalTripTimeHours
FROM combined c JOIN taxi_zones z ON c.PickupLocationId = z.LocationID GROUP BY 1, 2, 3, 4"""

SERVICE_ZONE_FARES_SQL = _WITH_COMBINED + """
SELECT z.service_zone, c.taxiType, CAST(month(c.PickupTime) AS INTEGER) AS TripMonth,
       SUM(c.total_amount) AS TotalFare
FROM combined c JOIN taxi_zones z ON c.PickupLocationId = z.LocationID GROUP BY 1, 2, 3"""

PAYMENT_METHODS_SQL = _WITH_COMBINED + """
SELECT c.taxiType, CAST(month(c.PickupTime) AS INTEGER) AS TripMonth, c.VendorID, p.PaymentType,
       COUNT(*) AS PaymentMethodCount
FROM combined c JOIN payment_types p ON c.payment_type = p.PaymentTypeID GROUP BY 1, 2, 3, 4"""

ZONE_PAYMENT_METHODS_SQL = _WITH_COMBINED + """
SELECT z.Zone, c.taxiType, CAST(month(c.PickupTime) AS INTEGER) AS TripMonth, c.VendorID,
       p.PaymentType, COUNT(*) AS PaymentMethodCount
FROM combined c JOIN taxi_zones z ON c.PickupLocationId = z.LocationID
JOIN payment_types p ON c.payment_type = p.PaymentTypeID GROUP BY 1, 2, 3, 4, 5"""

STANDARD_RATE_TRIPS_SQL = _WITH_COMBINED + """
SELECT c.taxiType, COUNT(*) AS StandardRateTripCount
FROM combined c JOIN rate_codes r ON c.RatecodeID = r.RateCodeID
WHERE r.RateCode = 'Standard Rate' GROUP BY 1"""

TRIP_ROLLUP_SQL = _WITH_COMBINED + """
SELECT PickupLocationId, payment_type, RatecodeID, taxiType,
       CAST(month(PickupTime) AS INTEGER) AS TripMonth, VendorID,
       CASE WHEN PassengerCount <= 2 THEN 'light' WHEN PassengerCount >= 4 THEN 'loaded'
            ELSE 'other' END AS PassengerClass,
       hour(PickupTime) < 4 AS Midnight,
       COUNT(*) AS trips, CAST(SUM(PassengerCount) AS BIGINT) AS passengers,
       CAST(SUM(date_diff('second', PickupTime, DropTime)) AS BIGINT) AS seconds,
       SUM(total_amount) AS total_amount
FROM combined GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""

DROPOFF_ZONE_PASSENGERS_SQL = """
SELECT z.Zone, y.VendorID, CAST(SUM(y.passenger_count) AS BIGINT) AS total_passenger_count
FROM yellow_trips y JOIN taxi_zones z ON y.DOLocationID = z.LocationID
WHERE y.tpep_pickup_datetime <> y.tpep_dropoff_datetime AND y.passenger_count <> 0
  AND y.trip_distance <> 0 AND y.total_amount <> 0
GROUP BY 1, 2"""

# Vendor analysis over yellow trips valid for June 2019.
_JUNE = """tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_pickup_datetime <> tpep_dropoff_datetime AND passenger_count > 0
    AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
    AND year(tpep_pickup_datetime) = 2019 AND month(tpep_pickup_datetime) = 6"""

JUNE_VALID_YELLOW_TRIPS_SQL = f"SELECT * FROM yellow_trips WHERE {_JUNE}"

VENDOR_TRIP_COUNT_SQL = f"""
SELECT VendorID, COUNT(*) AS count FROM yellow_trips WHERE {_JUNE} GROUP BY VendorID"""

VENDOR_TRIP_COST_SQL = f"""
SELECT VendorID, SUM(total_amount) AS total_trip_cost FROM yellow_trips WHERE {_JUNE}
GROUP BY VendorID"""

VENDOR_PASSENGERS_SQL = f"""
SELECT VendorID, CAST(SUM(passenger_count) AS BIGINT) AS total_passenger_count FROM yellow_trips
WHERE {_JUNE} GROUP BY VendorID"""

VENDOR_DISTANCE_SQL = f"""
SELECT VendorID, SUM(trip_distance) AS total_trip_distance FROM yellow_trips WHERE {_JUNE}
GROUP BY VendorID"""

DAILY_PASSENGERS_SQL = f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       CAST(SUM(passenger_count) AS BIGINT) AS total_passenger_count
FROM yellow_trips WHERE {_JUNE} GROUP BY 1"""

VENDOR_DAILY_PASSENGERS_SQL = f"""
SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       CAST(SUM(passenger_count) AS BIGINT) AS total_passenger_count
FROM yellow_trips WHERE {_JUNE} GROUP BY 1, 2"""

RAW_VENDOR_TRIP_COUNT_SQL = """
SELECT VendorID, COUNT(*) AS total_trip_count FROM yellow_trips GROUP BY VendorID"""

# SQL-style strict cleaning: batch cleaning plus a 2019 drop-off.
_STRICT_COLUMNS = """VendorID, {p}_pickup_datetime AS pickup_datetime,
    {p}_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID,
    PULocationID AS PickupLocationID, DOLocationID AS DropLocationID, payment_type, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge"""

STRICT_YELLOW_TRIPS_SQL = (
    f"SELECT {_STRICT_COLUMNS} FROM yellow_trips WHERE {_VALID_2019} "
    "AND year(tpep_dropoff_datetime) = 2019").format(p="tpep")

STRICT_GREEN_TRIPS_SQL = (
    f"SELECT {_STRICT_COLUMNS}, ehail_fee, trip_type FROM green_trips WHERE {_VALID_2019} "
    "AND year(lpep_dropoff_datetime) = 2019").format(p="lpep")

TAXI_ZONES_TABLE_SQL = """
SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM taxi_zones"""

PAYMENT_TYPES_TABLE_SQL = """
SELECT CAST(PaymentTypeID AS INTEGER) AS PaymentTypeID, PaymentType FROM payment_types"""

RATE_CODES_TABLE_SQL = """
SELECT CAST(RateCodeID AS INTEGER) AS RateCodeID, RateCode, IsApproved FROM rate_codes"""

ZONE_VALUES_TABLE_SQL = TAXI_ZONES_TABLE_SQL

FHV_TRIP_TABLE_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
       SR_Flag FROM fhv_trips"""

FHV_BASE_TABLE_SQL = """
SELECT license_number, entity_name, telephone_number, shl_endorsed,
       address.Building AS building_no, address.Street AS street, address.City AS city,
       address.State AS state, address.Postcode AS postcode,
       geo_location.Latitude AS latitude, geo_location.Longitude AS longitude,
       geo_location.Location AS location, type_of_base, date, time
FROM fhv_bases"""

FHV_TRIPS_PER_BASE_SQL = """
WITH t AS (SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS b
           FROM fhv_trips),
     r AS (SELECT DISTINCT upper(regexp_replace(license_number, '^\\s+|\\s+$', '', 'g')) AS b
           FROM fhv_bases)
SELECT t.b AS base_num, COUNT(*) AS trips,
       CASE WHEN t.b IS NULL THEN NULL ELSE bool_or(r.b IS NOT NULL) END AS registered
FROM t LEFT JOIN r ON t.b = r.b GROUP BY t.b"""

FHV_ZONE_PICKUPS_SQL = """
SELECT z.Borough, z.Zone, COUNT(*) AS trips, COUNT(*) FILTER (WHERE f.SR_Flag = 1) AS shared_trips
FROM fhv_trips f JOIN taxi_zones z ON f.PULocationID = z.LocationID GROUP BY 1, 2"""

# Raw yellow table extracts.
LOADED_TRIPS_VIEW_SQL = "SELECT * FROM yellow_trips WHERE passenger_count >= 4"

LONG_TRIPS_SORTED_SQL = "SELECT * FROM yellow_trips WHERE trip_distance >= 5 ORDER BY trip_distance"

COSTLY_TRIPS_SORTED_SQL = (
    "SELECT * FROM yellow_trips WHERE total_amount > 50 ORDER BY total_amount DESC")

_HIGH_FARE = """total_amount > 50 AND passenger_count > 0 AND trip_distance > 0
    AND tpep_pickup_datetime <> tpep_dropoff_datetime"""

HIGH_FARE_TRIPS_SQL = f"""
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, PULocationID AS PickupLocationID,
       DOLocationID AS DropLocationID, total_amount
FROM yellow_trips WHERE {_HIGH_FARE}"""

HIGH_FARE_VENDOR_TOTALS_SQL = f"""
SELECT VendorID, SUM(total_amount) AS total_fare_per_Vendor FROM yellow_trips WHERE {_HIGH_FARE}
GROUP BY VendorID ORDER BY 2 DESC"""

HIGH_FARE_VENDOR_PASSENGERS_SQL = f"""
SELECT VendorID, CAST(SUM(passenger_count) AS BIGINT) AS HighFare_PassengerCount_PerVendor
FROM yellow_trips WHERE {_HIGH_FARE} GROUP BY VendorID ORDER BY 2 DESC"""

CROWDED_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS "Number of Loaded Yellow Trips" FROM yellow_trips WHERE passenger_count >= 5"""

VENDOR_FARE_TOTALS_SQL = """
SELECT VendorID, round(SUM(total_amount), 2) AS "Total Fare Amount Per Vendor" FROM yellow_trips
WHERE total_amount > 0 AND passenger_count > 0 AND trip_distance > 0
  AND tpep_pickup_datetime <> tpep_dropoff_datetime GROUP BY VendorID"""

PICKUP_TIME_LABELS_SQL = """
SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       strftime(tpep_pickup_datetime, '%b') AS pickup_month,
       strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_text,
       date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0::DOUBLE AS trip_hours
FROM yellow_trips"""

CLEANING_ROW_COUNTS_SQL = """
WITH y AS (SELECT 'Yellow' AS feed, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dr, *
           FROM yellow_trips),
     g AS (SELECT 'Green' AS feed, lpep_pickup_datetime AS pu, lpep_dropoff_datetime AS dr, *
           FROM green_trips),
     t AS (SELECT feed, pu, dr, passenger_count, trip_distance, fare_amount, total_amount,
                  PULocationID, DOLocationID FROM y
           UNION ALL
           SELECT feed, pu, dr, passenger_count, trip_distance, fare_amount, total_amount,
                  PULocationID, DOLocationID FROM g),
     f AS (SELECT feed,
             (pu IS NOT NULL AND dr IS NOT NULL AND pu <> dr AND passenger_count > 0
              AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0) AS base,
             (year(pu) = 2019 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL) AS f1x,
             (year(pu) = 2019 AND month(pu) = 6) AS june,
             (year(dr) = 2019) AS drop_year,
             (pu <> dr AND passenger_count <> 0 AND trip_distance <> 0 AND total_amount <> 0) AS f4,
             (pu <> dr AND passenger_count > 0 AND trip_distance > 0 AND total_amount > 0) AS f5,
             total_amount > 50 AS over50
           FROM t),
     c AS (SELECT feed, COUNT(*) AS raw,
             COUNT(*) FILTER (WHERE base AND f1x) AS F1,
             COUNT(*) FILTER (WHERE base AND june) AS F2,
             COUNT(*) FILTER (WHERE base AND f1x AND drop_year) AS F3,
             COUNT(*) FILTER (WHERE f4) AS F4,
             COUNT(*) FILTER (WHERE f5) AS F5_0,
             COUNT(*) FILTER (WHERE f5 AND over50) AS F5_50
           FROM f GROUP BY feed),
     feeds AS (SELECT * FROM (VALUES ('Yellow'), ('Green')) v(feed))
SELECT feeds.feed, u.profile, COALESCE(u.rows, 0) AS rows FROM feeds
LEFT JOIN (UNPIVOT c ON raw, F1, F2, F3, F4, F5_0, F5_50 INTO NAME profile VALUE rows) u
  ON u.feed = feeds.feed"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'yellow_raw' AS layer, COUNT(*) AS rows FROM yellow_trips
UNION ALL SELECT 'green_raw', COUNT(*) FROM green_trips
UNION ALL SELECT 'yellow_clean', COUNT(*) FROM yellow_trips WHERE {_VALID_2019.format(p='tpep')}
UNION ALL SELECT 'green_clean', COUNT(*) FROM green_trips WHERE {_VALID_2019.format(p='lpep')}
UNION ALL SELECT 'combined', (SELECT COUNT(*) FROM yellow_trips WHERE {_VALID_2019.format(p='tpep')})
  + (SELECT COUNT(*) FROM green_trips WHERE {_VALID_2019.format(p='lpep')})"""

ZONE_PAIR_TRIPS_SQL = _WITH_COMBINED + """
SELECT PickupLocationId, DropLocationId, p.Zone AS PickupZone, d.Zone AS DropZone,
    count(*) AS trips, CAST(sum(PassengerCount) AS BIGINT) AS passengers,
    median(date_diff('second', PickupTime, DropTime) / 60.0::DOUBLE) AS median_minutes,
    median(total_amount) AS median_charge
FROM combined JOIN taxi_zones p ON PickupLocationId = p.LocationID
JOIN taxi_zones d ON DropLocationId = d.LocationID GROUP BY ALL"""

ZONE_HOURLY_DEMAND_SQL = _WITH_COMBINED + """,
dates AS (SELECT DISTINCT PickupTime::DATE AS day FROM combined),
counted AS (SELECT PickupLocationId AS id, date_trunc('hour', PickupTime) AS hour, count(*) AS n
    FROM combined GROUP BY ALL)
SELECT LocationID, day + to_hours(h) AS pickup_hour, coalesce(c.n, 0) AS trips,
    CASE WHEN day - 7 IN (SELECT day FROM dates) THEN coalesce(b.n, 0) END AS trips_week_before
FROM taxi_zones, dates, (SELECT unnest(range(24)) AS h)
LEFT JOIN counted c ON c.id = LocationID AND c.hour = day + to_hours(h)
LEFT JOIN counted b ON b.id = LocationID AND b.hour = day - 7 + to_hours(h)"""

FLEET_DAILY_SHARE_SQL = _WITH_COMBINED + """,
fleets AS (SELECT PickupTime AS moment, taxiType FROM combined UNION ALL
    SELECT pickup_datetime, 'ForHire' FROM fhv_trips
    WHERE pickup_datetime <> dropoff_datetime AND year(pickup_datetime) = 2019),
daily AS (SELECT strftime(moment, '%Y-%m-%d') AS pickup_date, taxiType, count(*) AS trips FROM fleets GROUP BY ALL)
SELECT *, trips / CAST(sum(trips) OVER (PARTITION BY pickup_date) AS DOUBLE) AS share FROM daily"""

FHV_MONTHLY_TRIPS_SQL = """
SELECT upper(trim(dispatching_base_num)) AS base_num, CAST(year(pickup_datetime) AS INTEGER) AS TripYear,
    CAST(month(pickup_datetime) AS INTEGER) AS TripMonth, count(*) AS trips,
    count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips
FROM fhv_trips GROUP BY 1, 2, 3"""

_BROKEN = """concat_ws(',', CASE WHEN {p}_pickup_datetime IS NULL THEN 'pickup_time' END,
    CASE WHEN {p}_dropoff_datetime IS NULL THEN 'drop_time' END,
    CASE WHEN ({p}_pickup_datetime <> {p}_dropoff_datetime) IS NOT TRUE THEN 'times_differ' END,
    CASE WHEN (year({p}_pickup_datetime) = 2019) IS NOT TRUE THEN 'pickup_year' END,
    CASE WHEN (passenger_count > 0) IS NOT TRUE THEN 'passenger_count' END,
    CASE WHEN (trip_distance > 0) IS NOT TRUE THEN 'trip_distance' END,
    CASE WHEN (fare_amount > 0) IS NOT TRUE THEN 'fare_amount' END,
    CASE WHEN (total_amount > 0) IS NOT TRUE THEN 'total_amount' END,
    CASE WHEN PULocationID IS NULL THEN 'pickup_location' END,
    CASE WHEN DOLocationID IS NULL THEN 'drop_location' END)"""

REJECTED_TRIPS_SQL = " UNION ALL ".join(
    f"SELECT {_CONFORMED}, '{fleet}' AS taxiType, {_BROKEN} AS broken_rules FROM {table} WHERE {_BROKEN} <> ''"
    .format(p=p) for fleet, table, p in (("Yellow", "yellow_trips", "tpep"), ("Green", "green_trips", "lpep")))

TRIP_MONTH_RELOAD_SQL = _WITH_COMBINED + f""",
later AS (SELECT {_CONFORMED.format(p='tpep')}, 'Yellow' AS taxiType
    FROM yellow_trips_wide WHERE {_VALID_2019.format(p='tpep')})
SELECT * FROM combined WHERE taxiType = 'Green' OR month(PickupTime) NOT IN (SELECT month(PickupTime) FROM later)
UNION ALL SELECT * FROM later"""

SHAREABLE_TRIPS_SQL = f"""
WITH trips AS (SELECT row_number() OVER () AS id, * FROM (
    {{}} UNION ALL {{}}))
SELECT PickupLocationId, DropLocationId, count(*) AS trips, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM trips b WHERE b.id <> a.id AND b.PickupLocationId = a.PickupLocationId
      AND b.DropLocationId = a.DropLocationId AND abs(date_diff('second', a.PickupTime, b.PickupTime)) <= 300
      AND a.PassengerCount + b.PassengerCount <= 4)) AS shareable_trips
FROM trips a GROUP BY 1, 2""".format(*[
    f"SELECT {_CONFORMED} FROM (SELECT DISTINCT * FROM {table}) WHERE {_VALID_2019}".format(p=p)
    for table, p in (("yellow_trips", "tpep"), ("green_trips", "lpep"))])


def _profile_sql(feed: str, schema: StructType) -> str:
    parts = []
    for field in schema.fields:
        kind = field.dataType.typeName()
        number = f'CAST("{field.name}" AS DOUBLE)' if kind in ("integer", "long", "double") else "CAST(NULL AS DOUBLE)"
        moment = f'"{field.name}"' if kind == "timestamp_ntz" else "CAST(NULL AS TIMESTAMP)"
        top = f'SELECT max(n) FROM (SELECT count(*) AS n FROM {feed} WHERE "{field.name}" IS NOT NULL GROUP BY "{field.name}")'
        parts.append(f"""SELECT '{feed}' AS feed, '{field.name}' AS column_name, count(*) AS row_count,
    count(*) - count("{field.name}") AS null_count, count(DISTINCT "{field.name}") AS distinct_count,
    coalesce(({top}), 0) AS top_count, min({number}) AS lowest, max({number}) AS highest,
    min({moment}) AS earliest, max({moment}) AS latest FROM {feed}""")
    return "\nUNION ALL ".join(parts)


TRIP_FEED_PROFILE_SQL = "\nUNION ALL ".join(_profile_sql(feed, schema) for feed, schema in (
    ("yellow_trips", YELLOW_SCHEMA), ("green_trips", GREEN_SCHEMA), ("yellow_trips_wide", YELLOW_WIDE_SCHEMA),
    ("fhv_trips", FHV_TRIPS_SCHEMA)))
