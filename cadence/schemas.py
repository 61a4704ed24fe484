"""Declared schemas of raw inputs, staging tables and star tables.

Raw schemas spell keys exactly as the files do; staging and star schemas use the
column names and types of the tables they describe.  Two star-schema variants
coexist: the *warehouse* star (snake_case, doubles, text user ids) and the
*hourly* star (lower-case names, whole-number decimals, integer user ids).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, F, T, B = StringType(), IntegerType(), LongType(), DoubleType(), FloatType(), TimestampType(), BooleanType()
WHOLE = DecimalType(18, 0)

# One app event as a JSON log line holds it.
RAW_LOG_EVENT = _schema(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", L),
    ("ts", L), ("userAgent", S), ("userId", S),
)

# One song record as a song JSON file holds it.
RAW_SONG = _schema(
    ("num_songs", L), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", L),
)

# Warehouse staging tables.
STAGING_EVENTS = _schema(
    ("artist", S), ("auth", S), ("first_name", S), ("gender", S), ("item_in_session", I),
    ("last_name", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", L), ("session_id", I), ("song", S), ("status", I),
    ("ts", L), ("user_agent", S), ("user_id", S),
)
STAGING_SONGS = _schema(
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I),
)

# Warehouse star.
SONGPLAYS = _schema(
    ("songplay_id", L), ("start_time", T), ("user_id", S), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
)
USERS = _schema(("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = _schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
ARTISTS = _schema(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
TIME = _schema(("start_time", T), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I), ("weekday", I))

# Hourly staging tables.
HOURLY_STAGING_EVENTS = _schema(
    ("artist", S), ("auth", S), ("firstname", S), ("gender", S), ("iteminsession", I),
    ("lastname", S), ("length", WHOLE), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", WHOLE), ("sessionid", I), ("song", S), ("status", I),
    ("ts", L), ("useragent", S), ("userid", I),
)
HOURLY_STAGING_SONGS = _schema(
    ("num_songs", I), ("artist_id", S), ("artist_name", S), ("artist_latitude", WHOLE),
    ("artist_longitude", WHOLE), ("artist_location", S), ("song_id", S), ("title", S),
    ("duration", WHOLE), ("year", I),
)

# Hourly star.
HOURLY_SONGPLAYS = _schema(
    ("playid", S), ("start_time", T), ("userid", I), ("level", S), ("songid", S),
    ("artistid", S), ("sessionid", I), ("location", S), ("user_agent", S),
)
HOURLY_USERS = _schema(("userid", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
HOURLY_SONGS = _schema(("songid", S), ("title", S), ("artistid", S), ("year", I), ("duration", WHOLE))
HOURLY_ARTISTS = _schema(("artistid", S), ("name", S), ("location", S), ("latitude", WHOLE), ("longitude", WHOLE))
HOURLY_TIME = _schema(
    ("start_time", T), ("hour", I), ("day", I), ("week", I), ("month", S), ("year", I), ("weekday", S),
)

# Sensor lake records.
CUSTOMER = _schema(
    ("customerName", S), ("email", S), ("phone", S), ("birthDay", S), ("serialNumber", S),
    ("registrationDate", L), ("lastUpdateDate", L), ("shareWithResearchAsOfDate", L),
    ("shareWithPublicAsOfDate", L), ("shareWithFriendsAsOfDate", L),
)
ACCELEROMETER = _schema(("user", S), ("timeStamp", L), ("x", D), ("y", D), ("z", D))
# The accelerometer landing table as declared: lower-case timestamp, 32-bit floats.
ACCELEROMETER_LANDING_TABLE = _schema(("user", S), ("timestamp", L), ("x", F), ("y", F), ("z", F))
# The lake's declared tables, with lower-case columns.
CUSTOMER_TABLE = _schema(
    ("customername", S), ("email", S), ("phone", S), ("birthday", S), ("serialnumber", S), ("registrationdate", L),
    ("lastupdatedate", L), ("sharewithresearchasofdate", L), ("sharewithpublicasofdate", L),
)
STEP_TRAINER_TABLE = _schema(("sensorreadingtime", L), ("serialnumber", S), ("distancefromobject", I))
LAKE_TABLES = {
    "customer_landing": CUSTOMER_TABLE, "customer_trusted": CUSTOMER_TABLE, "customers_curated": CUSTOMER_TABLE,
    "accelerometer_landing": ACCELEROMETER_LANDING_TABLE, "accelerometer_trusted": ACCELEROMETER_LANDING_TABLE,
    "step_trainer_trusted": STEP_TRAINER_TABLE,
}
STEP_TRAINER = _schema(("sensorReadingTime", L), ("serialNumber", S), ("distanceFromObject", L))
MACHINE_LEARNING = _schema(
    ("sensorReadingTime", L), ("serialNumber", S), ("distanceFromObject", L),
    ("user", S), ("x", D), ("y", D), ("z", D),
)

# Bike share.
TRIPS = _schema(
    ("trip_id", L), ("start_time", T), ("end_time", T), ("bikeid", L),
    ("tripduration", DecimalType(16, 2)), ("from_station_id", L), ("from_station_name", S),
    ("to_station_id", L), ("to_station_name", S), ("usertype", S), ("gender", S), ("birthyear", I),
)
STATIONS = _schema(
    ("id", L), ("name", S), ("city", S), ("latitude", DecimalType(9, 6)),
    ("longitude", DecimalType(9, 6)), ("dpcapacity", I), ("online_date", T),
)

# Daily event CSV: every field as text.
EVENT_CSV_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
EVENT_CSV = _schema(*[(name, S) for name in EVENT_CSV_COLUMNS])
# The eleven columns kept in the consolidated play file, in file order.
CONSOLIDATED_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]


def ddl(schema: StructType) -> str:
    """Column list of a schema as SQL DDL (``a STRING, b INT``)."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
