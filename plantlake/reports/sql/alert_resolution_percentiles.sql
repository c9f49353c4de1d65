WITH sorted AS (
    SELECT date_trunc('month', date_actual)::DATE AS month_start, severity_level, count(*) AS n,
        list_sort(list(resolution_time_min)) AS times
    FROM fact_alerts
    JOIN dim_date USING (date_sk)
    WHERE resolution_time_min >= 0
    GROUP BY ALL
)
SELECT month_start, severity_level, n AS resolved_alerts, times[(50 * n + 99) // 100] AS p50_min,
    times[(90 * n + 99) // 100] AS p90_min, times[(99 * n + 99) // 100] AS p99_min,
    times[n] AS max_min
FROM sorted
