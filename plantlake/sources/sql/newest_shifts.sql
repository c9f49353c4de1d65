SELECT * EXCLUDE (run_at, version)
FROM delivered_shifts
QUALIFY version = max(version) OVER ()
