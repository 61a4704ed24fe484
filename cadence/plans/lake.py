"""The sensor lake: customer, accelerometer and step-trainer data moving from landing
to trusted to curated zones according to each customer's research consent.

Default forms keep the original job semantics, duplicates included:

* a reading repeats once per trusted customer row with its email;
* a curated customer repeats once per accelerometer reading;
* a step reading repeats once per curated row of its device, which makes it repeat
  once per accelerometer reading of the device's owner;
* the training pairs match on time alone and keep the owner's email.

``semi`` forms keep each input row once.  Both are computed as weighted bags (see
:mod:`cadence.operators.bags`): copies are counted on the small side, joined
many-to-one, and expanded at the end, so the skew of a very active customer never
turns into a pair explosion inside one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.bags import (
    COPIES, collapse, count_by_key, expand_copies, sum_copies_by_key,
)
from cadence.operators.filters import filter_consent

CUSTOMER_COLUMNS = [
    "customerName", "email", "phone", "birthDay", "serialNumber", "registrationDate",
    "lastUpdateDate", "shareWithResearchAsOfDate", "shareWithPublicAsOfDate", "shareWithFriendsAsOfDate",
]
ACCELEROMETER_COLUMNS = ["user", "timeStamp", "x", "y", "z"]
STEP_COLUMNS = ["sensorReadingTime", "serialNumber", "distanceFromObject"]


def _require(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}")


def customer_trusted(customers: DataFrame, keep_null: bool = False) -> DataFrame:
    """Customer records that agreed to research use (consent date set and not 0).

    ``keep_null=True`` reads the consent test literally and keeps records that never
    answered, removing only explicit refusals.
    """
    _require(customers, CUSTOMER_COLUMNS, "customer records")
    return filter_consent(customers.select(*CUSTOMER_COLUMNS), "shareWithResearchAsOfDate", keep_null)


def accelerometer_trusted_weighted(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Readings of trusted customers, weighted by the number of trusted rows of their email."""
    _require(readings, ACCELEROMETER_COLUMNS, "accelerometer readings")
    per_email = count_by_key(trusted.select(F.col("email")), ["email"])
    joined = readings.join(per_email, readings["user"] == per_email["email"], "inner")
    return joined.select(*[readings[c] for c in ACCELEROMETER_COLUMNS], per_email[COPIES])


def accelerometer_trusted(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per (reading, trusted row with email equal to the reading's user):
    user, timeStamp, x, y, z.  Readings from before the consent date are kept."""
    return expand_copies(accelerometer_trusted_weighted(readings, trusted))


def customers_curated_weighted(trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Trusted rows with readings, weighted by their email's number of readings."""
    per_user = count_by_key(readings.select(F.col("user")), ["user"])
    joined = trusted.join(per_user, trusted["email"] == per_user["user"], "inner")
    return joined.select(*[trusted[c] for c in CUSTOMER_COLUMNS], per_user[COPIES])


def customers_curated(trusted: DataFrame, readings: DataFrame, semi: bool = False) -> DataFrame:
    """Trusted customers that have readings: once per reading by default, once per
    trusted row with ``semi``."""
    if semi:
        users = readings.select(F.col("user")).distinct()
        return trusted.join(users, trusted["email"] == users["user"], "left_semi")
    return expand_copies(customers_curated_weighted(trusted, readings), redistribute=True)


def step_trainer_trusted_weighted(steps: DataFrame, curated_weighted: DataFrame) -> DataFrame:
    """Step readings of curated devices, weighted by the total copies of the curated
    rows carrying that serial number."""
    _require(steps, STEP_COLUMNS, "step-trainer readings")
    per_serial = sum_copies_by_key(curated_weighted.select("serialNumber", COPIES), ["serialNumber"])
    joined = steps.join(per_serial, "serialNumber", "inner")
    return joined.select(*STEP_COLUMNS, COPIES)


def step_trainer_trusted(steps: DataFrame, curated: DataFrame, semi: bool = False) -> DataFrame:
    """Step readings of devices that appear among curated customers.

    Default: once per curated row with the same serial number (``curated`` given as
    plain rows).  ``semi``: each reading once.
    """
    if semi:
        serials = curated.select("serialNumber").distinct()
        return steps.select(*STEP_COLUMNS).join(serials, "serialNumber", "left_semi").select(*STEP_COLUMNS)
    weighted = count_by_key(curated.select("serialNumber"), ["serialNumber"])
    return expand_copies(step_trainer_trusted_weighted(steps, weighted), redistribute=True)


def sensor_pairs_weighted(steps_weighted: DataFrame, readings_weighted: DataFrame) -> DataFrame:
    """Pairs of weighted step and accelerometer rows with equal times; a pair's weight is
    the product of its sides' weights."""
    s = steps_weighted.select(*STEP_COLUMNS, F.col(COPIES).alias("_ws"))
    a = readings_weighted.select(*[F.col(c).alias(f"_a_{c}") for c in ACCELEROMETER_COLUMNS],
                                 F.col(COPIES).alias("_wa"))
    joined = s.join(a, F.col("sensorReadingTime") == F.col("_a_timeStamp"), "inner")
    return joined.select(*STEP_COLUMNS, *[F.col(f"_a_{c}").alias(c) for c in ("user", "x", "y", "z")],
                         (F.col("_ws") * F.col("_wa")).alias(COPIES))


def machine_learning_curated(step_trusted: DataFrame, accel_trusted: DataFrame) -> DataFrame:
    """One row per (step row, accelerometer row) taken at the same instant, as plain rows.

    Exact duplicates on each side are first merged with counts (map-side), so a step
    reading repeated ``n`` times and matched to ``m`` readings is joined once and
    expanded to ``n * m`` rows.
    """
    return expand_copies(sensor_pairs_weighted(collapse(step_trusted.select(*STEP_COLUMNS)),
                                               collapse(accel_trusted.select(*ACCELEROMETER_COLUMNS))),
                         redistribute=True)


def consent_early_readings(trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Per trusted email with readings before its earliest research consent date:
    consent_date, early_readings and total_readings (repeats counted)."""
    consent = trusted.groupBy(F.col("email")).agg(F.min("shareWithResearchAsOfDate").alias("consent_date"))
    joined = readings.join(consent, readings["user"] == consent["email"], "inner")
    per_email = joined.groupBy("email", "consent_date").agg(
        F.count_if(F.col("timeStamp") < F.col("consent_date")).alias("early_readings"),
        F.count(F.lit(1)).alias("total_readings"))
    return per_email.where(F.col("early_readings") > 0)


def sensor_coverage(trusted: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Per consenting customer email: accelerometer readings, step-trainer readings of the
    customer's devices, and how many of those step readings have an accelerometer reading
    of the same customer at the same instant (the usable training pairs).

    Readings are first reduced to per-key counts (partial aggregates); the per-instant
    match is a semi join against the distinct (user, time) pairs of the readings.
    """
    devices = trusted.select("email", "serialNumber").distinct()
    accel_counts = count_by_key(readings.select(F.col("user").alias("email")), ["email"], "accelerometer_readings")
    step_rows = steps.select("serialNumber", "sensorReadingTime").join(devices, "serialNumber")
    instants = readings.select(F.col("user").alias("email"), F.col("timeStamp").alias("sensorReadingTime")).distinct()
    matched = step_rows.join(instants, ["email", "sensorReadingTime"], "left_semi")
    step_counts = count_by_key(step_rows.select("email"), ["email"], "step_readings")
    matched_counts = count_by_key(matched.select("email"), ["email"], "matched_step_readings")
    emails = trusted.select("email").distinct()
    return (emails.join(accel_counts, "email", "left").join(step_counts, "email", "left")
            .join(matched_counts, "email", "left")
            .select("email", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                               ("accelerometer_readings", "step_readings", "matched_step_readings")]))
