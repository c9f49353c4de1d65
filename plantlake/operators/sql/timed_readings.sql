SELECT * FROM distinct_readings WHERE year(reading_time) BETWEEN 2020 AND 2030
