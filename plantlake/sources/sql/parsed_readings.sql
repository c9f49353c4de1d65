SELECT *,
    if(
        regexp_full_match(timestamp,
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z?')
            AND timestamp NOT LIKE '0000%',
        try_cast(timestamp AS TIMESTAMP),
        NULL
    ) AS reading_time
FROM sensor_readings
