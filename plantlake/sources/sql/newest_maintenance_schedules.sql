SELECT * EXCLUDE (run_at, version)
FROM delivered_maintenance_schedules
QUALIFY version = max(version) OVER ()
