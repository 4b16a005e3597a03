"""Plain-SQL statements of what the main jobs return, for cross-checking.

Each constant is a complete query over views named like the input tables
(``gauge_days``, ``gauge_files``, ``basins``, ``manifest_log``). They spell the
definitions out the slow, obvious way (a dense hourly table and window
frames over it), independently of the day-grain shortcuts the Spark jobs
use, and tests compare the two on small inputs with an SQL engine that
reads Parquet directly.
"""

from __future__ import annotations

_HOUR_COLS = ", ".join(f"HRF{i:02d}" for i in range(1, 25))
_REQUIRED = ", ".join(f"'{c}'" for c in ["year", "month", "date"] + [f"HRF{i:02d}" for i in range(1, 25)])

# Common steps: file rejection, first copy of each day, dense hourly grid with
# quality flags.
_CLEAN_HOURS = f"""
files AS (
    SELECT f.source_file, f.station_id,
           NOT list_has_all(string_split(f.header, ','), [{_REQUIRED}]) AS missing
    FROM gauge_files f
),
per_file AS (
    SELECT source_file, count(*) AS n_rows,
           count(*) FILTER (WHERE year IS NULL OR month IS NULL OR date IS NULL
               OR try_strptime(printf('%04d-%02d-%02d', year, month, date), '%Y-%m-%d') IS NULL) AS n_bad
    FROM gauge_days GROUP BY source_file
),
rejected AS (
    SELECT f.source_file, f.station_id,
           CASE WHEN f.missing THEN 'missing_column' WHEN p.n_rows IS NULL THEN 'no_rows'
                WHEN p.n_bad > 0 THEN 'bad_date' END AS reason,
           CASE WHEN NOT f.missing AND p.n_rows IS NOT NULL AND p.n_bad > 0 THEN p.n_bad ELSE 0 END AS n_bad_dates
    FROM files f LEFT JOIN per_file p USING (source_file)
),
valid_rows AS (
    SELECT g.*, make_date(g.year, g.month, g.date) AS day
    FROM gauge_days g
    WHERE g.source_file NOT IN (SELECT source_file FROM rejected WHERE reason IS NOT NULL)
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, day ORDER BY source_file, line_no) AS rn
        FROM valid_rows) WHERE rn = 1
),
spans AS (
    SELECT station_id, min(day) AS first_day, max(day) AS last_day FROM kept GROUP BY station_id
),
grid AS (
    SELECT s.station_id, CAST(d.day AS DATE) AS day
    FROM spans s, LATERAL (SELECT unnest(generate_series(s.first_day, s.last_day, INTERVAL 1 DAY)) AS day) d
),
raw_hours AS (
    SELECT station_id, day, h - 1 AS hour,
           CASE WHEN isnan(v) THEN NULL ELSE v END AS raw_mm
    FROM (SELECT station_id, day, unnest([{_HOUR_COLS}]) AS v,
                 unnest(range(1, 25)) AS h FROM kept)
),
hourly AS (
    SELECT g.station_id,
           CAST(g.day AS TIMESTAMP) + to_hours(CAST(hh.hour AS BIGINT)) AS ts,
           CASE WHEN r.raw_mm >= 0 AND r.raw_mm <= 250 THEN r.raw_mm END AS precip_mm,
           CASE WHEN k.station_id IS NULL THEN 'absent'
                WHEN r.raw_mm IS NULL THEN 'missing'
                WHEN r.raw_mm < 0 THEN 'sentinel'
                WHEN r.raw_mm > 250 THEN 'implausible' ELSE 'valid' END AS qc_flag
    FROM grid g
    CROSS JOIN (SELECT unnest(range(0, 24)) AS hour) hh
    LEFT JOIN (SELECT DISTINCT station_id, day FROM kept) k ON k.station_id = g.station_id AND k.day = g.day
    LEFT JOIN raw_hours r ON r.station_id = g.station_id AND r.day = g.day AND r.hour = hh.hour
)"""

HOURLY_SERIES_SQL = f"""
WITH {_CLEAN_HOURS}
SELECT station_id, ts, precip_mm, qc_flag FROM hourly
"""

STATION_FILE_VALIDATION_SQL = f"""
WITH {_CLEAN_HOURS}
SELECT source_file, station_id, reason, n_bad_dates FROM rejected WHERE reason IS NOT NULL
"""

_YEARS = """
years AS (
    SELECT station_id, year(ts) AS year, count(*) AS n_hours, count(precip_mm) AS n_observed,
           count(precip_mm) / count(*) AS completeness,
           count(precip_mm) / count(*) >= 0.9 AS is_complete
    FROM hourly GROUP BY station_id, year(ts)
)"""

YEAR_COMPLETENESS_SQL = f"""
WITH {_CLEAN_HOURS}, {_YEARS}
SELECT * FROM years
"""

# Rolling sums over the dense hourly grid: 72 hours of window frames.
_WINDOWS = """
rolled AS (
    SELECT h.station_id, h.ts,
           sum(CAST(h.precip_mm AS DECIMAL(18, 6))) OVER w1 AS s1, count(h.precip_mm) OVER w1 AS c1, count(*) OVER w1 AS n1,
           sum(CAST(h.precip_mm AS DECIMAL(18, 6))) OVER w3 AS s3, count(h.precip_mm) OVER w3 AS c3, count(*) OVER w3 AS n3,
           sum(CAST(h.precip_mm AS DECIMAL(18, 6))) OVER w6 AS s6, count(h.precip_mm) OVER w6 AS c6, count(*) OVER w6 AS n6,
           sum(CAST(h.precip_mm AS DECIMAL(18, 6))) OVER w12 AS s12, count(h.precip_mm) OVER w12 AS c12, count(*) OVER w12 AS n12,
           sum(CAST(h.precip_mm AS DECIMAL(18, 6))) OVER w24 AS s24, count(h.precip_mm) OVER w24 AS c24, count(*) OVER w24 AS n24,
           sum(CAST(h.precip_mm AS DECIMAL(18, 6))) OVER w48 AS s48, count(h.precip_mm) OVER w48 AS c48, count(*) OVER w48 AS n48,
           sum(CAST(h.precip_mm AS DECIMAL(18, 6))) OVER w72 AS s72, count(h.precip_mm) OVER w72 AS c72, count(*) OVER w72 AS n72
    FROM hourly h
    WINDOW w1 AS (PARTITION BY h.station_id ORDER BY h.ts ROWS BETWEEN 0 PRECEDING AND CURRENT ROW),
           w3 AS (PARTITION BY h.station_id ORDER BY h.ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
           w6 AS (PARTITION BY h.station_id ORDER BY h.ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
           w12 AS (PARTITION BY h.station_id ORDER BY h.ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
           w24 AS (PARTITION BY h.station_id ORDER BY h.ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
           w48 AS (PARTITION BY h.station_id ORDER BY h.ts ROWS BETWEEN 47 PRECEDING AND CURRENT ROW),
           w72 AS (PARTITION BY h.station_id ORDER BY h.ts ROWS BETWEEN 71 PRECEDING AND CURRENT ROW)
),
windows AS (
    SELECT station_id, ts, duration_hr,
           CASE WHEN n_obs > 0 THEN CAST(depth AS DOUBLE) END AS depth_mm, n_obs, n_win
    FROM (
        SELECT station_id, ts, unnest([1, 3, 6, 12, 24, 48, 72]) AS duration_hr,
               unnest([s1, s3, s6, s12, s24, s48, s72]) AS depth,
               unnest([c1, c3, c6, c12, c24, c48, c72]) AS n_obs,
               unnest([n1, n3, n6, n12, n24, n48, n72]) AS n_win
        FROM rolled)
)"""

ROLLING_DEPTH_SQL = f"""
WITH {_CLEAN_HOURS}, {_WINDOWS}
SELECT station_id, ts, duration_hr, depth_mm FROM windows
"""

WINDOW_COMPLETENESS_SQL = f"""
WITH {_CLEAN_HOURS}, {_WINDOWS}
SELECT station_id, ts, duration_hr, n_obs / n_win AS completeness FROM windows
"""

_AMS = """
best AS (
    SELECT station_id, duration_hr, year(ts) AS year,
           arg_max(depth_mm, (depth_mm, -epoch(ts))) AS depth_mm,
           arg_max(n_obs / n_win, (depth_mm, -epoch(ts))) AS window_completeness,
           arg_max(ts, (depth_mm, -epoch(ts))) AS end_time
    FROM windows WHERE depth_mm IS NOT NULL
    GROUP BY station_id, duration_hr, year(ts)
),
ok_stations AS (
    SELECT station_id FROM hourly GROUP BY station_id HAVING count(precip_mm) >= 4
),
gate AS (
    SELECT s.station_id, d.duration_hr,
           count(b.year) AS n_years_with_window,
           count(b.year) FILTER (WHERE y.is_complete) AS n_years
    FROM ok_stations s
    CROSS JOIN (SELECT unnest([1, 3, 6, 12, 24, 48, 72]) AS duration_hr) d
    LEFT JOIN best b ON b.station_id = s.station_id AND b.duration_hr = d.duration_hr
    LEFT JOIN years y ON y.station_id = b.station_id AND y.year = b.year
    GROUP BY s.station_id, d.duration_hr
),
passing AS (
    SELECT station_id FROM gate GROUP BY station_id HAVING bool_and(n_years >= 15)
),
ams AS (
    SELECT b.* FROM best b
    JOIN years y ON y.station_id = b.station_id AND y.year = b.year AND y.is_complete
    WHERE b.station_id IN (SELECT station_id FROM passing)
)"""

AMS_YEAR_GATE_SQL = f"""
WITH {_CLEAN_HOURS}, {_YEARS}, {_WINDOWS}, {_AMS}
SELECT station_id, duration_hr, n_years_with_window, n_years, n_years >= 15 AS passes FROM gate
"""

ANNUAL_MAXIMA_SQL = f"""
WITH {_CLEAN_HOURS}, {_YEARS}, {_WINDOWS}, {_AMS}
SELECT station_id, duration_hr, year, depth_mm, window_completeness, end_time FROM ams
"""

DAILY_TOTALS_SQL = f"""
WITH {_CLEAN_HOURS}
SELECT station_id, CAST(ts AS DATE) AS day,
       CAST(sum(CAST(precip_mm AS DECIMAL(18, 6))) AS DOUBLE) AS total_mm,
       CAST(count(precip_mm) AS INTEGER) AS n_observed
FROM hourly GROUP BY station_id, CAST(ts AS DATE)
"""

DESCRIPTIVE_STATS_SQL = f"""
WITH {_CLEAN_HOURS}
SELECT station_id, count(precip_mm) AS n_valid, avg(precip_mm) AS mean_mm,
       var_samp(precip_mm) AS variance, stddev_samp(precip_mm) AS std_mm,
       CASE WHEN avg(precip_mm) <> 0 THEN stddev_samp(precip_mm) / avg(precip_mm) END AS cv,
       count(*) FILTER (WHERE precip_mm = 0) / count(precip_mm) AS prob_dry
FROM hourly GROUP BY station_id
"""

STATION_FILE_COLLISIONS_SQL = """
SELECT station_id, count(*) AS n_files, list_sort(list(source_file)) AS files, min(source_file) AS first_file
FROM gauge_files GROUP BY station_id HAVING count(*) >= 2
"""

_BASIN_SCAN = """
scan AS (
    SELECT station_id, region, area_km2, cn,
           CASE WHEN tc_hr IS NOT NULL THEN tc_hr
                WHEN length_m IS NOT NULL AND slope IS NOT NULL AND length_m > 0 AND slope > 0
                THEN 0.0195 * pow(length_m, 0.77) * pow(slope, -0.385) / 60 END AS tc_hr,
           CASE WHEN tc_hr IS NOT NULL THEN 'given'
                WHEN length_m IS NOT NULL AND slope IS NOT NULL AND length_m > 0 AND slope > 0
                THEN 'kirpich' END AS tc_source,
           coalesce(label, station_id) AS basin,
           CASE WHEN tc_hr IS NULL AND length_m IS NOT NULL AND slope IS NOT NULL
                     AND NOT (length_m > 0 AND slope > 0) THEN 'bad_length_slope' END AS load_error
    FROM basins
)"""

BASIN_TABLE_SCAN_SQL = f"""
WITH {_BASIN_SCAN}
SELECT * FROM scan
"""

# Validation at the default wetness class (II) and time step 0.25 h.
BASIN_VALIDATION_SQL = f"""
WITH {_BASIN_SCAN}
SELECT station_id, basin, area_km2, cn, tc_hr, 0.125 + 0.6 * tc_hr AS tp_hr,
       CASE WHEN load_error IS NOT NULL THEN load_error
            WHEN tc_hr IS NULL THEN 'no_tc'
            WHEN area_km2 IS NULL OR area_km2 < 0.05 OR area_km2 > 250 THEN 'area'
            WHEN cn IS NULL OR cn < 30 OR cn > 98 THEN 'cn'
            WHEN 0.125 + 0.6 * tc_hr < 0.5 THEN 'tp' END AS reason
FROM scan
"""

_MANIFEST_OK = """
ok_lines AS (
    SELECT entry_id, json_extract_string(line, '$.station_id') AS station_id
    FROM manifest_log
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.station_id') = 'VARCHAR'
      AND json_type(line, '$.ok') = 'BOOLEAN'
      AND CAST(json_extract(line, '$.ok') AS BOOLEAN)
)"""

MANIFEST_SCAN_SQL = f"""
WITH {_MANIFEST_OK}
SELECT station_id, count(*) AS n_ok_lines, max(entry_id) AS last_entry_id FROM ok_lines GROUP BY station_id
"""

INCREMENTAL_STATIONS_SQL = f"""
WITH {_MANIFEST_OK}
SELECT station_id, count(*) AS n_files FROM gauge_files
WHERE station_id NOT IN (SELECT station_id FROM ok_lines)
GROUP BY station_id
"""
