SELECT * EXCLUDE (run_at, version)
FROM delivered_defects
QUALIFY version = max(version) OVER ()
