"""Schema definitions for all source system tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RawTable:
    """A source table schema. The first column is the ID, which may contain nulls and duplicates."""

    name: str
    ddl: str

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.columns[0]


_RAW_SCHEMAS = {
    "alerts": """alert_id bigint, sensor_id bigint, machine_id bigint, alert_type string,
        severity string, triggered_at timestamp, acknowledged_at timestamp,
        resolved_at timestamp, resolved_by string""",
    "defects": "defect_id bigint, order_id bigint, defect_type string, corrective_action string",
    "factories": """factory_id bigint, factory_name string, location string, region string,
        manager_name string, total_area_sqm bigint""",
    "machines": """machine_id bigint, line_id bigint, machine_name string, machine_type string,
        manufacturer string, model string, serial_number string, installation_date date,
        operating_hours double, is_active boolean""",
    "maintenance_logs": """log_id bigint, machine_id bigint, performed_by string,
        maintenance_type string, performed_date date, downtime_hours double,
        parts_replaced string, cost double""",
    "maintenance_schedules": """schedule_id bigint, machine_id bigint, maintenance_type string,
        scheduled_date date""",
    "operators": """operator_id bigint, full_name string, employee_code string,
        certification_level string, role_type string, hire_date date""",
    "production_lines": """line_id bigint, factory_id bigint, line_name string, line_type string,
        capacity_units_hour bigint, installed_date date, status string""",
    "production_orders": """order_id bigint, product_code string, quantity_ordered bigint,
        start_date date, target_end_date date, priority string, status string""",
    "production_output": """output_id bigint, order_id bigint, line_id bigint, shift_id bigint,
        production_date date, units_produced bigint, units_defective bigint,
        downtime_minutes bigint, efficiency_percentage double""",
    "quality_checks": """check_id bigint, order_id bigint, line_id bigint, inspector_id bigint,
        check_date date, result string, defects_found bigint, sample_size bigint, notes string""",
    "sensor_readings": """reading_id bigint, sensor_id bigint, machine_id bigint, timestamp string,
        value double, unit string, quality_score bigint, is_anomaly boolean""",
    "sensors": """sensor_id bigint, sensor_name string, sensor_type string, unit string,
        min_threshold double, max_threshold double, machine_name string, is_active boolean""",
    "shifts": """shift_id bigint, shift_name string, start_time string, end_time string,
        shift_duration_hrs bigint""",
}

RAW_TABLES = {name: RawTable(name, ddl) for name, ddl in _RAW_SCHEMAS.items()}

# Tables maintained manually by planners. They never appear in API responses.
ALERT_TARGETS = RawTable(
    "alert_targets",
    "target_id bigint, severity string, ack_target_min bigint, resolve_target_min bigint",
)
TECHNICIAN_ROSTER = RawTable(
    "technician_roster",
    "roster_id bigint, operator_id bigint, factory_id bigint, work_date date, job_slots bigint",
)

# One row per source API response. Responses with the same run_at belong to the same run.
PAYLOADS = RawTable("api_payloads", "payload_id bigint, run_at timestamp, body string")

# Tables that the source never exports as files.
API_ONLY_TABLES = ("defects", "maintenance_schedules", "shifts")

# Conventions of the source system.
SHIFT_MINUTES = 480
BREAKDOWN_REPAIR_TYPE = "corrective"
BROKEN_PROBE_VALUE = -9999.0

# Maintenance is on time if performed within this many days before or after its scheduled date.
LEEWAY_DAYS = 3
