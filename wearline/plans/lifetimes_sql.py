"""DuckDB SQL equivalents of the ``lifetimes`` jobs."""

from wearline.plans.shared_sql import FLEET_CTES

LABEL_RUL = f"""{FLEET_CTES}
SELECT row_id, unit_number, time_cycles, life_left AS rul, labelled.rul AS rul_capped
FROM labelled"""

LABEL_SUMMARY = f"""{FLEET_CTES}
SELECT count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value, count(*) FILTER (x = 120) AS n_at_cap
FROM (SELECT rul::DOUBLE AS x FROM histories)"""

PREVIEW_LABELS = f"""{FLEET_CTES}
SELECT (row_number() OVER (ORDER BY unit_number, time_cycles, row_id))::INTEGER AS row_no,
       row_id, unit_number, time_cycles, life_left AS rul
FROM histories QUALIFY row_no <= 5"""

UNIT_LIFESPANS = f"{FLEET_CTES} SELECT * FROM lifespans"

LIFESPAN_SUMMARY = f"""{FLEET_CTES}
SELECT count(*) AS n_units, avg(lifespan) AS mean_lifespan, min(lifespan) AS min_lifespan,
       max(lifespan) AS max_lifespan
FROM lifespans"""

LIFESPAN_HISTOGRAM = f"""{FLEET_CTES},
bins AS (
    SELECT unnest(range(min(lifespan), greatest(max(lifespan), min(lifespan) + 1), 10))
               AS bin_start,
           max(lifespan) AS longest
    FROM lifespans)
SELECT bin_start, bin_start + 10 AS bin_end, count(lifespan) AS n_units
FROM bins LEFT JOIN lifespans
     ON lifespan >= bin_start AND (lifespan < bin_start + 10 OR bin_start + 10 = longest)
GROUP BY ALL"""

LIFESPAN_DENSITY = f"""{FLEET_CTES},
spread AS (
    SELECT lifespan, count(*) OVER () AS n, min(lifespan) OVER () AS lo,
           max(lifespan) OVER () AS hi, stddev_samp(lifespan) OVER () * pow(n, -0.2) AS h
    FROM lifespans),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS grid_lifespan
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM spread WHERE lo < hi))
SELECT point_no, grid_lifespan,
       sum(exp(-pow((grid_lifespan - lifespan) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS density
FROM points GROUP BY ALL"""

FLEET_SURVIVAL_CURVE = f"""{FLEET_CTES},
exits AS (SELECT lifespan AS cycle FROM lifespans UNION ALL SELECT last_cycle FROM observed),
failures AS (SELECT lifespan AS age, count(*) AS n_failed FROM lifespans GROUP BY ALL)
SELECT *, product(1 - n_failed / n_at_risk) OVER (ORDER BY age) AS survival
FROM (SELECT age, count(*) AS n_at_risk, n_failed
      FROM failures JOIN exits ON cycle >= age GROUP BY ALL)"""

END_OF_LIFE = f"""{FLEET_CTES}
SELECT unit_number, last_cycle, true_rul, last_cycle + true_rul AS failure_cycle
FROM observed LEFT JOIN truth USING (unit_number)"""

AGE_BASELINE_FORECAST = f"""{FLEET_CTES}
SELECT unit_number, last_cycle, count(lifespan) AS n_peers,
       avg(lifespan - last_cycle) AS prediction,
       avg((lifespan - last_cycle <= 30)::INTEGER) AS failing_share, true_rul
FROM observed LEFT JOIN truth USING (unit_number)
     LEFT JOIN (SELECT lifespan FROM lifespans) ON lifespan >= last_cycle
GROUP BY ALL"""
