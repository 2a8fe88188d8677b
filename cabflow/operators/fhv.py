"""For-hire vehicle jobs: flatten the base registry, keep its current records, and count
trips per base and per pickup zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.operators.joins import aggregate_by_lookup

# The 15 flat registry columns: (output name, path in the nested record).
BASE_COLUMNS = [
    ("license_number", "license_number"),
    ("entity_name", "entity_name"),
    ("telephone_number", "telephone_number"),
    ("shl_endorsed", "shl_endorsed"),
    ("building_no", "address.Building"),
    ("street", "address.Street"),
    ("city", "address.City"),
    ("state", "address.State"),
    ("postcode", "address.Postcode"),
    ("latitude", "geo_location.Latitude"),
    ("longitude", "geo_location.Longitude"),
    ("location", "geo_location.Location"),
    ("type_of_base", "type_of_base"),
    ("date", "date"),
    ("time", "time"),
]


def flatten_fhv_bases(bases: DataFrame) -> DataFrame:
    """One flat 15-column row per nested base record; a null struct gives nulls in all of its
    columns. Values are copied exactly."""
    return bases.select(*[F.col(path).alias(name) for name, path in BASE_COLUMNS])


def normalise_base(c: str | Column) -> Column:
    """A base licence as compared across feeds: surrounding white space removed, upper case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def registration_moment(date_col: str = "date", time_col: str = "time") -> Column:
    """Sort key of a registration: (date, time) parsed from ``MM/dd/yyyy`` and ``HH:mm:ss``.

    An unparseable date is null and sorts below every valid one.
    """
    day = F.try_to_date(F.col(date_col), "MM/dd/yyyy")
    clock = F.when(F.col(time_col).rlike(r"^\d{2}:\d{2}:\d{2}$"), F.col(time_col))
    return F.struct(day.alias("day"), clock.alias("clock"))


def latest_registrations(flat: DataFrame, key: str = "license_number") -> DataFrame:
    """One row per licence: the record with the latest registration moment.

    The choice is a ``max`` over (moment, record) per key: an aggregate with a map-side
    partial stage, so no licence's records are ever gathered into one task. Ties on the moment
    are broken by the record's values, so re-running gives the same row.
    """
    cols = [c for c in flat.columns if c != key]
    best = F.max(F.struct(registration_moment().alias("_moment"), *[F.col(c) for c in cols]))
    return flat.groupBy(key).agg(best.alias("_best")).select(
        F.col(key), *[F.col(f"_best.{c}").alias(c) for c in cols])


def upsert_registrations(current: DataFrame, incoming: DataFrame,
                         key: str = "license_number") -> DataFrame:
    """Merge incoming flat records into the current table's records, latest winning.

    Re-applying the same records leaves the result unchanged.
    """
    return latest_registrations(current.unionByName(incoming.select(*current.columns)), key)


def trips_per_base(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips per normalised dispatching base, flagged when the base is in the registry.

    Trips are counted per base first (partial aggregation absorbs a base holding a third of
    all trips); only the per-base counts meet the registry, through a left join against its
    distinct normalised licences.
    """
    per_base = trips.groupBy(normalise_base("dispatching_base_num").alias("base_num")).agg(
        F.count(F.lit(1)).alias("trips"))
    registry = (bases.select(normalise_base("license_number").alias("_licence"))
                .filter(F.col("_licence").isNotNull()).distinct()
                .withColumn("_known", F.lit(True)))
    joined = per_base.join(registry, per_base["base_num"] == registry["_licence"], "left")
    registered = F.when(F.col("base_num").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("_known"), F.lit(False)))
    return joined.select("base_num", "trips", registered.alias("registered"))


def zone_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """For-hire trips and shared rides per pickup borough and zone name."""
    return aggregate_by_lookup(
        trips, [("PULocationID", zones, "LocationID", ["Borough", "Zone"])], ["Borough", "Zone"],
        {"trips": F.count(F.lit(1)), "shared_trips": F.count_if(F.col("SR_Flag") == 1)})


def monthly_trips(trips: DataFrame) -> DataFrame:
    """Trips and shared rides per normalised base, pickup year and month; null bases and null
    pickup times form groups of their own."""
    return trips.groupBy(normalise_base("dispatching_base_num").alias("base_num"),
                         F.year("pickup_datetime").alias("TripYear"), F.month("pickup_datetime").alias("TripMonth")) \
        .agg(F.count("*").alias("trips"), F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"))
