"""Reliability analysis: what preceded a fault, what follows one, and what to expect.

The jobs take staged faults and repairs (see ``staging``). A vehicle may hold a large
share of all rows, so nothing sorts a vehicle's whole history in one task:
``nearest_before`` works day by day and carries one row per day across days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import month_start
from fleetlens.functions.runs import ts_value

DAY_MICROS = 86_400_000_000


# -- nearest earlier row ---------------------------------------------------------------
def _carry(events: DataFrame, candidates: DataFrame, keys: list[str], at: str) -> DataFrame:
    """Events with the last candidate (``_found``) of their keys strictly before ``at``."""
    rows = events.withColumn("_event", F.lit(True)).unionByName(
        candidates.select(*keys, at, "_found").withColumn("_event", F.lit(False)), allowMissingColumns=True
    )
    # At equal times events come first, so they do not see candidates of their own time.
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(F.asc(at), F.desc("_event"), F.asc("_found"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn("_found", F.last("_found", ignorenulls=True).over(so_far)).where("_event").drop("_event")


def nearest_before(events: DataFrame, candidates: DataFrame, keys: list[str], output: str) -> DataFrame:
    """Events with the latest candidate of the same keys strictly before them, as ``output``.

    Both sides have the non-null keys and ``_at`` (a whole number, usually
    microseconds); candidates have a struct ``_found``, whose greatest value wins
    among equal times and which must start with a value that grows with ``_at``.
    Events without a candidate get NULL. To look forward in time, negate ``_at``.
    """
    day = F.floor(F.col("_at") / DAY_MICROS).alias("_day")
    events = events.select("*", day)
    candidates = candidates.select("*", day)
    same_day = _carry(events, candidates, [*keys, "_day"], "_at")
    last_of_day = candidates.groupBy(*keys, "_day").agg(F.max("_found").alias("_found"))
    earlier_day = _carry(events.select(*keys, "_day").distinct(), last_of_day, keys, "_day")
    return (
        same_day.join(earlier_day.withColumnRenamed("_found", "_earlier"), [*keys, "_day"], "left")
        .withColumn(output, F.coalesce("_found", "_earlier"))
        .drop("_found", "_earlier", "_day", "_at")
    )


def fault_context(faults: DataFrame, telemetry: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each fault with its vehicle's last reading and last charging session before it.

    ``telemetry`` has one row per reading. Faults without a time are left out; a
    fault without an earlier reading or session keeps NULL in those columns.
    """
    micros = F.unix_micros
    events = faults.where(F.col("occurred_at").isNotNull()).select("fault_id", "vehicle_id", "component", "occurred_at")
    readings = telemetry.where(F.col("recorded_at").isNotNull() & F.col("vehicle_id").isNotNull()).select(
        "vehicle_id",
        micros("recorded_at").alias("_at"),
        F.struct("recorded_at", "telemetry_id", "battery_soh_pct", "battery_temp_c", "motor_temp_c",
                 "ota_version").alias("_found"),
    )
    charges = sessions.where(F.col("started_at").isNotNull() & F.col("vehicle_id").isNotNull()).select(
        "vehicle_id",
        micros("started_at").alias("_at"),
        F.struct("started_at", "session_id", "charger_type").alias("_found"),
    )
    at = micros("occurred_at")
    found = nearest_before(events.withColumn("_at", at), readings, ["vehicle_id"], "_reading")
    found = nearest_before(found.withColumn("_at", at), charges, ["vehicle_id"], "_session")
    return found.select(
        "fault_id", "vehicle_id", "component", "occurred_at",
        *[f"_reading.{c}" for c in ("telemetry_id", "recorded_at", "battery_soh_pct", "battery_temp_c",
                                    "motor_temp_c", "ota_version")],
        *[f"_session.{c}" for c in ("session_id", "charger_type", "started_at")],
    )


# -- what follows a fault or a repair -----------------------------------------------------
def _next_fault(events: DataFrame, time_col: str, faults: DataFrame) -> DataFrame:
    """Events with ``_next``: microseconds since 1970 of the next fault of the same vehicle and component."""
    later = faults.where(F.col("occurred_at").isNotNull() & F.col("component").isNotNull()).select(
        "vehicle_id", "component", (-F.unix_micros("occurred_at")).alias("_at")
    )
    later = later.withColumn("_found", F.struct(F.col("_at").alias("negated")))
    found = nearest_before(
        events.withColumn("_at", -F.unix_micros(time_col)), later, ["vehicle_id", "component"], "_next"
    )
    return found.withColumn("_next", -F.col("_next.negated"))


def component_survival(faults: DataFrame, observed_until: dt.datetime) -> DataFrame:
    """Kaplan-Meier estimate of the days from a fault to the next one of that component.

    Spells without another fault before ``observed_until`` count as unfailed until
    then. One row per component and day on which a spell ended in a fault.
    """
    until = ts_value(observed_until)
    known = faults.where(F.col("component").isNotNull() & (F.col("occurred_at") < until))
    known = known.select("vehicle_id", "component", "occurred_at").distinct()
    end = F.coalesce("_next", F.unix_micros(until))
    spells = _next_fault(known, "occurred_at", known).select(
        "component",
        F.floor((end - F.unix_micros("occurred_at")) / DAY_MICROS).cast("int").alias("day"),
        F.col("_next").isNotNull().alias("failed"),
    )
    per_day = spells.groupBy("component", "day").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("failed").alias("failures")
    )
    longer = Window.partitionBy("component").orderBy(F.desc("day"))
    so_far = Window.partitionBy("component").orderBy("day")
    at_risk = per_day.withColumn("at_risk", F.sum("ended").over(longer)).where("failures > 0")
    survived = F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far)
    return at_risk.select("component", "day", "at_risk", "failures", survived.alias("survival"))


def repair_comebacks(repairs: DataFrame, faults: DataFrame, observed_until: dt.datetime, days: int = 30) -> DataFrame:
    """Repairs after which the same component of the vehicle failed again within ``days``.

    Only repairs that were followed for the whole time are counted. One row per
    service center (NULL is one of its own) and component.
    """
    window = days * DAY_MICROS
    ended = F.unix_micros("repair_end")
    followed = repairs.where(
        F.col("vehicle_id").isNotNull() & F.col("component").isNotNull()
        & (ended + window <= F.unix_micros(ts_value(observed_until)))
    ).select("vehicle_id", "component", "service_center", "repair_end")
    wait = F.col("_next") - ended
    back = F.when(wait <= window, wait / DAY_MICROS)
    return (
        _next_fault(followed, "repair_end", faults)
        .groupBy("service_center", "component")
        .agg(F.count(F.lit(1)).alias("repairs"), F.count(back).alias("comebacks"), F.avg(back).alias("mean_days_to_comeback"))
        .select("service_center", "component", "repairs", "comebacks",
                (F.col("comebacks") * 100.0 / F.col("repairs")).cast("double").alias("comeback_pct"),
                "mean_days_to_comeback")
    )


# -- common causes --------------------------------------------------------------------------
def fault_code_pairs(faults: DataFrame) -> DataFrame:
    """Pairs of fault codes that share a vehicle and month, with their lift over chance.

    Vehicle-months with the same set of codes are counted first, so pairs are made
    once per distinct set and not once per vehicle.
    """
    sets = (
        faults.where(F.col("fault_code").isNotNull() & F.col("occurred_at").isNotNull())
        .groupBy("vehicle_id", month_start("occurred_at").alias("_month"))
        .agg(F.array_sort(F.collect_set("fault_code")).alias("codes"))
        .groupBy("codes")
        .agg(F.count(F.lit(1)).alias("months"))
    )
    total = sets.agg(F.sum("months").alias("_all"))
    single = sets.select(F.explode("codes").alias("code"), "months").groupBy("code").agg(F.sum("months").alias("months"))
    pairs = (
        sets.select("codes", "months", F.posexplode("codes").alias("_pos", "code_a"))
        .select("code_a", "months", F.explode(F.expr("slice(codes, _pos + 2, size(codes))")).alias("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.sum("months").alias("months_both"))
    )
    lift = F.col("months_both").cast("double") * F.col("_all") / (F.col("months_a").cast("double") * F.col("months_b"))
    return (
        pairs.join(single.select(F.col("code").alias("code_a"), F.col("months").alias("months_a")), "code_a")
        .join(single.select(F.col("code").alias("code_b"), F.col("months").alias("months_b")), "code_b")
        .join(F.broadcast(total))  # one row
        .select("code_a", "code_b", "months_a", "months_b", "months_both", lift.alias("lift"))
    )


def charging_battery_faults(sessions: DataFrame, vehicles: DataFrame, faults: DataFrame) -> DataFrame:
    """Battery faults per 100 charging sessions, by model and share of fast charging.

    The share is rounded down to a multiple of 25 percent. Vehicles without a
    session of a known charger type are left out.
    """
    fast = F.count_if(F.col("charger_type") == "dc_fast")
    charged = (
        sessions.where(F.col("vehicle_id").isNotNull() & F.col("charger_type").isin("ac", "dc_fast"))
        .distinct()
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("_sessions"), fast.alias("_fast"))
    )
    battery = faults.where(F.col("component") == "battery_pack").groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("_faults")
    )
    return (
        charged.join(vehicles.select("vehicle_id", "vehicle_model"), "vehicle_id", "left")
        .join(battery, "vehicle_id", "left")
        .groupBy("vehicle_model", F.expr("int(_fast * 4 div _sessions) * 25").alias("fast_share_from_pct"))
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.sum("_sessions").alias("sessions"),
            F.coalesce(F.sum("_faults"), F.lit(0)).cast("long").alias("battery_faults"),
        )
        .withColumn("faults_per_100_sessions", (F.col("battery_faults") * 100.0 / F.col("sessions")).cast("double"))
    )


# -- vehicle versions -----------------------------------------------------------------------
ATTRIBUTES = ("vin", "model", "manufactured_date", "battery_capacity_kwh", "odometer_km", "fleet_id")


def vehicle_history(vehicles: DataFrame) -> DataFrame:
    """Every version of each vehicle with the period in which it was valid.

    A delivery that repeats all attributes extends the version before it; a state
    that returns after another one is a new version.
    """
    deliveries = vehicles.dropDuplicates(["vehicle_id", "landed_at"])
    in_order = Window.partitionBy("vehicle_id").orderBy("landed_at")
    state = F.struct(*ATTRIBUTES)
    starts = F.lag(state).over(in_order).isNull() | ~F.lag(state).over(in_order).eqNullSafe(state)
    valid_to = F.lead("landed_at").over(in_order)
    return (
        deliveries.withColumn("_starts", starts).where("_starts")
        .withColumn("valid_to", valid_to)
        .withColumn("is_current", F.lead(F.lit(True)).over(in_order).isNull())
        .select("vehicle_id", *ATTRIBUTES, F.col("landed_at").alias("valid_from"), "valid_to", "is_current")
    )


# -- expected faults --------------------------------------------------------------------------
def _expected(vehicles: DataFrame, faults: DataFrame, telemetry: DataFrame, at: Column, years: int,
              prior_faults: float) -> DataFrame:
    """Expected faults per day of each vehicle and component, from the time before ``at``.

    A vehicle's rate is the fleet's, scaled by how many faults it had against the
    number expected; ``prior_faults`` expected faults are added to both, so a vehicle
    with little history stays near the fleet. The same step then goes from the vehicle
    to its components. ``reporting`` tells whether it sent a reading in the last 90 days.
    """
    span = F.make_dt_interval(F.lit(365 * years))
    days = 365.0 * years
    past = faults.where((F.col("occurred_at") < at) & (F.col("occurred_at") >= at - span))
    counts = past.groupBy("vehicle_id", "component").agg(F.count(F.lit(1)).alias("_n"))
    per_vehicle = counts.groupBy("vehicle_id").agg(F.sum("_n").alias("_vehicle_n"))
    reporting = telemetry.where(
        (F.col("recorded_at") < at) & (F.col("recorded_at") >= at - F.make_dt_interval(F.lit(90)))
    ).select("vehicle_id").distinct().withColumn("reporting", F.lit(True))
    # Components and fleet size: one row per component, a short list.
    fleet = vehicles.agg(F.count(F.lit(1)).alias("_vehicles"))
    known = vehicles.join(counts, "vehicle_id").groupBy("component").agg(F.sum("_n").alias("_component_n"))
    components = faults.select("component").distinct().join(known, "component", "left").join(F.broadcast(fleet))
    base = components.select(
        F.struct("component", ((F.coalesce("_component_n", F.lit(0)) + 0.5) / F.col("_vehicles")).alias("mean")).alias("c")
    ).agg(F.collect_list("c").alias("_components"))
    rows = (
        vehicles.join(F.broadcast(base))
        .withColumn("_fleet_n", F.expr("aggregate(_components, 0D, (total, c) -> total + c.mean)"))
        .select("vehicle_id", "_fleet_n", F.inline("_components"))
        .join(per_vehicle, "vehicle_id", "left")
        .join(counts, ["vehicle_id", "component"], "left")
        .join(reporting, "vehicle_id", "left")
    )
    zero = F.lit(0)
    of_vehicle = F.col("mean") * (F.coalesce("_vehicle_n", zero) + prior_faults) / (F.col("_fleet_n") + prior_faults)
    of_component = of_vehicle * (F.coalesce("_n", zero) + prior_faults) / (of_vehicle + prior_faults)
    return rows.select("vehicle_id", "component", (of_component / days).alias("daily"),
                       F.coalesce("reporting", F.lit(False)).alias("reporting"))


def failure_likelihood(vehicles: DataFrame, faults: DataFrame, telemetry: DataFrame, as_of: dt.datetime,
                       horizon_days: int = 30, years: int = 2, prior_faults: float = 2.0) -> DataFrame:
    """Chance that a vehicle's component has a fault in the ``horizon_days`` after ``as_of``.

    All inputs hold only what was known at ``as_of``; ``vehicles`` has one row per
    vehicle. Rates learned from earlier faults are checked against the last
    ``horizon_days`` before ``as_of``, separately for vehicles that still send
    readings and for silent ones, and scaled by what was seen there.
    """
    now = ts_value(as_of)
    before = now - F.make_dt_interval(F.lit(horizon_days))
    seen = faults.where((F.col("occurred_at") >= before) & (F.col("occurred_at") < now)).groupBy(
        "vehicle_id", "component").agg(F.count(F.lit(1)).alias("_seen"))
    trial = _expected(vehicles, faults, telemetry, before, years, prior_faults)
    scale = trial.join(seen, ["vehicle_id", "component"], "left").groupBy("reporting").agg(
        ((F.coalesce(F.sum("_seen"), F.lit(0)) + prior_faults) / (F.sum("daily") * horizon_days + prior_faults)).alias("_scale")
    )
    rates = _expected(vehicles, faults, telemetry, now, years, prior_faults)
    expected = F.col("daily") * horizon_days * F.coalesce("_scale", F.lit(1.0))
    return rates.join(F.broadcast(scale), "reporting", "left").select(  # at most two rows
        "vehicle_id", "component", (1 - F.exp(-expected)).alias("likelihood")
    )
