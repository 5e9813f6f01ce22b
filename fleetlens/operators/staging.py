"""Staging and enrichment: the cleaned, one-row-per-key views the marts read.

Staging keeps one row per key (the latest landed version, or the single copy
of a re-sent row), applies the row rules of each table and renames columns.
Enrichment adds vehicle attributes and month buckets with left joins, so a
fault or repair without a known vehicle or fault is kept with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exprs import completed_years, in_set, latest_per_key, month_start
from fleetlens.schemas import SEVERITIES


def dedup_vehicles(vehicles: DataFrame) -> DataFrame:
    """One row per vehicle_id, the latest landed version."""
    return latest_per_key(vehicles, "vehicle_id")


def dedup_faults(fault_codes: DataFrame) -> DataFrame:
    """One row per fault_id, the latest landed version (a re-send may resolve it)."""
    return latest_per_key(fault_codes, "fault_id")


def dedup_repairs(repair_logs: DataFrame) -> DataFrame:
    """One row per repair_id; copies are identical, the latest landed wins otherwise."""
    return latest_per_key(repair_logs, "repair_id")


def dedup_telemetry(telemetry: DataFrame) -> DataFrame:
    """One row per telemetry_id; copies differ only in landed_at."""
    return latest_per_key(telemetry, "telemetry_id")


def stg_vehicles(vehicles: DataFrame) -> DataFrame:
    """Current row per vehicle with ``model`` renamed to ``vehicle_model``."""
    return (
        dedup_vehicles(vehicles)
        .where(F.col("vehicle_id").isNotNull())
        .select(
            "vehicle_id",
            "vin",
            F.col("model").alias("vehicle_model"),
            "manufactured_date",
            "battery_capacity_kwh",
            "odometer_km",
            "fleet_id",
        )
    )


def stg_fault_codes(fault_codes: DataFrame) -> DataFrame:
    """Faults with a vehicle and an exactly valid severity."""
    return rename_staged_faults(
        dedup_faults(fault_codes).where(F.col("vehicle_id").isNotNull() & in_set("severity", SEVERITIES))
    )


def rename_staged_faults(faults: DataFrame) -> DataFrame:
    """The staged fault columns of one-row-per-id fault rows."""
    return (
        faults.select(
            "fault_id",
            "vehicle_id",
            "fault_code",
            "component",
            F.col("description").alias("fault_description"),
            "severity",
            "occurred_at",
            "odometer_at_fault_km",
            F.col("resolved").alias("is_resolved"),
        )
    )


def stg_repair_logs(repair_logs: DataFrame) -> DataFrame:
    """Repairs with a positive repair time that end after they start."""
    return (
        dedup_repairs(repair_logs)
        .where((F.col("mttr_hours") > 0) & (F.col("repair_end") > F.col("repair_start")))
        .select(
            "repair_id",
            "fault_id",
            "vehicle_id",
            "component",
            "severity",
            "repair_start",
            "repair_end",
            "mttr_hours",
            "technician_id",
            "service_center",
            "parts_replaced",
            "parts_cost_usd",
            "labor_hours",
            "labor_cost_usd",
            "root_cause",
            F.col("warranty_claim").alias("is_warranty_claim"),
        )
    )


def stg_telemetry(telemetry: DataFrame) -> DataFrame:
    """Readings with a battery state of health within 0-100."""
    return (
        dedup_telemetry(telemetry)
        .where(F.col("battery_soh_pct").between(0, 100))
        .select(
            "telemetry_id",
            "vehicle_id",
            "recorded_at",
            "battery_soh_pct",
            "battery_temp_c",
            "motor_temp_c",
            "odometer_km",
            "charge_cycles",
            F.col("avg_regen_efficiency_pct").alias("regen_efficiency_pct"),
            "ota_version",
            "ota_update_pending",
            "hvac_hours",
        )
    )


def int_vehicle_faults(staged_faults: DataFrame, staged_vehicles: DataFrame) -> DataFrame:
    """Staged faults with their vehicle's attributes, fault month and age at fault.

    The vehicle side is projected to the needed columns before the join. Spark
    broadcasts it when its measured size is small and otherwise sort-merge
    joins; adaptive execution splits the partition of a very busy vehicle.
    """
    v = staged_vehicles.select(
        "vehicle_id", "vehicle_model", "fleet_id", "battery_capacity_kwh", "manufactured_date"
    )
    return staged_faults.join(v, "vehicle_id", "left").select(
        "fault_id",
        "vehicle_id",
        "fault_code",
        "component",
        "fault_description",
        "severity",
        "occurred_at",
        "odometer_at_fault_km",
        "is_resolved",
        month_start("occurred_at").alias("fault_month"),
        "vehicle_model",
        "fleet_id",
        "battery_capacity_kwh",
        "manufactured_date",
        completed_years(F.col("manufactured_date"), F.col("occurred_at")).alias("vehicle_age_years"),
    )


def with_repair_cost(staged_repairs: DataFrame) -> DataFrame:
    """Adds total_repair_cost (NULL if either part is) and repair_month."""
    return staged_repairs.withColumn(
        "total_repair_cost", F.col("parts_cost_usd") + F.col("labor_cost_usd")
    ).withColumn("repair_month", month_start("repair_start"))


def int_repair_enriched(
    staged_repairs: DataFrame, staged_faults: DataFrame, staged_vehicles: DataFrame
) -> DataFrame:
    """Staged repairs with cost, month, their fault's code and time and the vehicle's model."""
    faults = staged_faults.select(
        "fault_id", "fault_code", F.col("occurred_at").alias("fault_occurred_at")
    )
    vehicles = staged_vehicles.select("vehicle_id", "vehicle_model", "fleet_id")
    return (
        with_repair_cost(staged_repairs)
        .join(faults, "fault_id", "left")
        .join(vehicles, "vehicle_id", "left")
        .select(
            "repair_id",
            "fault_id",
            "vehicle_id",
            "component",
            "severity",
            "repair_start",
            "repair_end",
            "mttr_hours",
            "technician_id",
            "service_center",
            "parts_replaced",
            "parts_cost_usd",
            "labor_hours",
            "labor_cost_usd",
            "root_cause",
            "is_warranty_claim",
            "total_repair_cost",
            "repair_month",
            "fault_code",
            "fault_occurred_at",
            "vehicle_model",
            "fleet_id",
        )
    )
