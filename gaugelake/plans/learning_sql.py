"""DuckDB reference queries for the parts of the learning plans that can be expressed in SQL."""

from gaugelake.plans.shared_sql import DECODED, VALID

# Brute-force search over all threshold pairs, so only suitable for small tables.
LEARNED_THRESHOLDS = f"""
WITH {DECODED}, votes AS (
    SELECT sensor, value, count(*) FILTER (anomaly) AS odd, count(*) FILTER (NOT anomaly) AS normal
    FROM decoded WHERE sensor IS NOT NULL AND isfinite(value) AND anomaly IS NOT NULL GROUP BY ALL
), ends AS (
    SELECT sensor, value, sum(odd + normal) OVER whole::BIGINT AS examples,
        (sum(normal - odd) OVER rising - normal + odd)::BIGINT AS errors_as_min,
        (sum(normal) OVER whole - sum(normal - odd) OVER rising)::BIGINT AS errors_as_max
    FROM votes WINDOW whole AS (PARTITION BY sensor), rising AS (PARTITION BY sensor ORDER BY value)
), best AS (
    SELECT low.sensor, low.examples,
        min({{'errors': low.errors_as_min + high.errors_as_max, 'a': low.value, 'b': -high.value}})
            AS band
    FROM ends low JOIN ends high ON low.sensor = high.sensor AND low.value <= high.value
    GROUP BY ALL
)
SELECT sensor, examples, band.a AS normal_min, -band.b AS normal_max, band.errors AS errors
FROM best
"""

# Expected source_clusters output, excluding the cluster assignment.
SOURCE_CLIMATES = """
SELECT source,
    avg(value) FILTER (sensor_type = 'temperature') AS mean_temperature,
    avg(value) FILTER (sensor_type = 'humidity') AS mean_humidity,
    avg(value) FILTER (sensor_type = 'pressure') AS mean_pressure
FROM archived_readings WHERE source IS NOT NULL GROUP BY source
HAVING mean_temperature + mean_humidity + mean_pressure IS NOT NULL
"""

# Expected temperature_forecast output, excluding the predictions.
HOURLY_TEMPERATURES = f"""
WITH {VALID}
SELECT source, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
    avg(value) AS actual
FROM dated WHERE sensor = 'temperature' AND source IS NOT NULL AND event_time >= '2026-05-27'
GROUP BY ALL
"""
