"""Reference SQL (DuckDB dialect) for the feed and minute-table jobs.

Each statement restates a job's result over the input tables registered as
views under their own names, independently of the Spark plan, so tests can
compare the two.  Times are handled as epoch microseconds, so the result does
not depend on the SQL session's time zone.
"""

# Distinct messages classified into readings; shared by the statements below.
READINGS_CTE = """
msg AS (
  SELECT DISTINCT partition_id, msg_offset, arrival_time, event_time, value
  FROM speed_messages
),
parsed AS (
  SELECT *,
    coalesce(event_time, arrival_time) AS reading_time,
    CASE WHEN json_valid(value) THEN value END AS doc
  FROM msg
),
objects AS (
  SELECT *,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj
  FROM parsed
),
typed AS (
  SELECT *,
    json_type(obj, '$.monitor_id') AS mid_type,
    json_type(obj, '$.speed') AS speed_type,
    json_extract_string(obj, '$.monitor_id') AS mid,
    json_extract_string(obj, '$.speed') AS speed_text
  FROM objects
),
decoded AS (
  SELECT *,
    CASE
      WHEN speed_type = 'VARCHAR' AND regexp_full_match(trim(speed_text), '-?[0-9]+')
        THEN TRY_CAST(trim(speed_text) AS INTEGER)
      WHEN speed_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(speed_text AS INTEGER)
    END AS speed_value
  FROM typed
),
outcomes AS (
  SELECT *,
    CASE
      WHEN NOT is_object THEN 'not_json'
      WHEN mid_type IS NULL OR mid_type <> 'VARCHAR' THEN 'no_monitor_id'
      WHEN speed_type IS NULL OR speed_type = 'NULL' THEN 'no_speed'
      WHEN speed_value IS NULL THEN 'bad_speed'
      ELSE 'valid'
    END AS outcome
  FROM decoded
),
readings AS (
  SELECT partition_id, msg_offset, mid AS monitor_id, speed_value AS speed,
         reading_time AS event_time, epoch_us(reading_time) AS t_us
  FROM outcomes WHERE outcome = 'valid'
)"""

WINDOWS_CTE = (
    READINGS_CTE
    + """,
windows AS (
  SELECT monitor_id,
         (t_us // 10000000) * 10 + 10 * k AS end_s,
         sum(speed)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count
  FROM readings, (SELECT unnest([1, 2]) AS k)
  GROUP BY ALL
),
cells AS (
  SELECT monitor_id, end_s // 60 * 60 AS minute_s,
         arg_max(end_s, end_s) AS end_s,
         arg_max(speed_sum, end_s) AS speed_sum,
         arg_max(vehicle_count, end_s) AS vehicle_count
  FROM windows GROUP BY ALL
),
summary AS (
  SELECT *,
    (speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE AS avg_speed
  FROM cells
),
classed AS (
  SELECT *,
    CASE WHEN avg_speed >= 100 THEN 10
         ELSE trunc(trunc(avg_speed) / 10)::INTEGER END AS speed_class
  FROM summary
)"""
)

TO_SPEED_READINGS = f"""
WITH {READINGS_CTE}
SELECT partition_id, msg_offset, monitor_id, speed, event_time FROM readings
"""

QUARANTINED_MESSAGES = f"""
WITH {READINGS_CTE}
SELECT partition_id, msg_offset, arrival_time, value, outcome AS reason
FROM outcomes WHERE outcome <> 'valid'
"""

ERROR_COUNTS_PER_PARTITION = f"""
WITH {READINGS_CTE},
copies AS (
  SELECT partition_id, msg_offset, count(*) AS n FROM speed_messages GROUP BY ALL
)
SELECT o.partition_id, o.outcome, count(*)::BIGINT AS messages,
       sum(c.n - 1)::BIGINT AS redelivered
FROM outcomes o JOIN copies c USING (partition_id, msg_offset)
GROUP BY ALL
"""

STREAM_ERROR_COUNTS = f"""
WITH {READINGS_CTE}
SELECT partition_id, outcome, count(*)::BIGINT AS messages FROM outcomes GROUP BY ALL
"""

DISTINCT_MESSAGES = """
SELECT DISTINCT partition_id, msg_offset, arrival_time, event_time, value FROM speed_messages
"""

ALL_MESSAGES = """
SELECT partition_id, msg_offset, arrival_time, event_time, value FROM speed_messages
"""

STAMPED_MESSAGES = """
SELECT DISTINCT partition_id, msg_offset, coalesce(event_time, arrival_time) AS event_time,
       CASE WHEN event_time IS NOT NULL THEN 'sensor' ELSE 'arrival' END AS stamped_from
FROM speed_messages
"""

OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT partition_id, msg_offset FROM speed_messages),
n AS (
  SELECT partition_id, msg_offset,
         lead(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS next_offset
  FROM o
)
SELECT partition_id, msg_offset + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - msg_offset - 1 AS missing
FROM n WHERE next_offset > msg_offset + 1
"""

LATENESS_PER_MONITOR = f"""
WITH {READINGS_CTE},
l AS (
  SELECT mid AS monitor_id,
         (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lateness_s
  FROM outcomes WHERE outcome = 'valid' AND event_time IS NOT NULL
)
SELECT monitor_id, count(*)::BIGINT AS readings, max(lateness_s) AS max_lateness_s,
       count(*) FILTER (WHERE lateness_s > 20)::BIGINT AS late_readings,
       count(*) FILTER (WHERE lateness_s > 20) / count(*) AS share_late
FROM l GROUP BY ALL
"""

WINDOW_TOTALS = f"""
WITH {WINDOWS_CTE}
SELECT monitor_id, make_timestamp((end_s - 20) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, speed_sum, vehicle_count
FROM windows
"""

LAST_WINDOW_PER_MINUTE = f"""
WITH {WINDOWS_CTE}
SELECT monitor_id, make_timestamp(minute_s * 1000000) AS minute,
       make_timestamp(end_s * 1000000) AS window_end, speed_sum, vehicle_count
FROM cells
"""

MINUTE_CELLS = f"""
WITH {WINDOWS_CTE}
SELECT monitor_id, make_timestamp(minute_s * 1000000) AS minute, speed_sum, vehicle_count
FROM cells
"""

MINUTE_SPEED_SUMMARY = f"""
WITH {WINDOWS_CTE}
SELECT monitor_id, make_timestamp(minute_s * 1000000) AS minute, speed_sum, vehicle_count,
       avg_speed, speed_class
FROM classed
"""

EXACT_MINUTE_TOTALS = f"""
WITH {READINGS_CTE}
SELECT monitor_id, make_timestamp(t_us // 60000000 * 60000000) AS minute,
       sum(speed)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count,
       sum(speed) / count(*) AS avg_speed
FROM readings GROUP BY ALL
"""

READINGS_PER_MINUTE = f"""
WITH {READINGS_CTE}
SELECT monitor_id, make_timestamp(t_us // 60000000 * 60000000) AS minute,
       sum(speed)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count
FROM readings GROUP BY ALL
"""

MINUTE_CELLS_AS_KEY_VALUE = f"""
WITH {WINDOWS_CTE}
SELECT strftime(make_timestamp(minute_s * 1000000), '%Y%m%d') || '_' || monitor_id AS cell_key,
       strftime(make_timestamp(minute_s * 1000000), '%H%M') AS cell_field,
       speed_sum::VARCHAR || '_' || vehicle_count::VARCHAR AS cell_value
FROM cells
"""

DAILY_ACTIVITY = f"""
WITH {WINDOWS_CTE},
per_day AS (
  SELECT monitor_id, (t_us // 86400000000) AS d, count(*)::BIGINT AS readings,
         avg(speed::DOUBLE) AS avg_speed, min(speed) AS min_speed, max(speed) AS max_speed
  FROM readings GROUP BY ALL
),
cell_days AS (
  SELECT monitor_id, minute_s // 86400 AS d, count(*)::BIGINT AS minute_cells
  FROM cells GROUP BY ALL
)
SELECT p.monitor_id, make_date(1970, 1, 1) + p.d::INTEGER AS day, readings, avg_speed,
       min_speed, max_speed, coalesce(minute_cells, 0)::BIGINT AS minute_cells
FROM per_day p LEFT JOIN cell_days c USING (monitor_id, d)
"""

HOURLY_PROFILE = f"""
WITH {WINDOWS_CTE},
per_hour AS (
  SELECT monitor_id, ((t_us // 3600000000) % 24)::INTEGER AS hour_of_day,
         count(*)::BIGINT AS readings, avg(speed::DOUBLE) AS avg_speed
  FROM readings GROUP BY ALL
),
minute_hours AS (
  SELECT monitor_id, ((minute_s // 3600) % 24)::INTEGER AS hour_of_day,
         count(*)::BIGINT AS minutes,
         count(*) FILTER (WHERE speed_class IN (0, 1))::BIGINT AS congested_minutes
  FROM classed GROUP BY ALL
)
SELECT p.monitor_id, p.hour_of_day, readings, avg_speed,
       coalesce(minutes, 0)::BIGINT AS minutes,
       coalesce(congested_minutes, 0)::BIGINT AS congested_minutes,
       CASE WHEN coalesce(minutes, 0) > 0 THEN congested_minutes / minutes END AS congested_share
FROM per_hour p LEFT JOIN minute_hours m USING (monitor_id, hour_of_day)
"""

CONGESTION_EPISODES = f"""
WITH {WINDOWS_CTE},
c AS (
  SELECT monitor_id, minute_s // 60 AS m, avg_speed FROM classed WHERE speed_class IN (0, 1)
),
i AS (
  SELECT *, m - row_number() OVER (PARTITION BY monitor_id ORDER BY m) AS island FROM c
)
SELECT monitor_id, make_timestamp(min(m) * 60000000) AS start_minute,
       make_timestamp(max(m) * 60000000) AS end_minute, count(*)::BIGINT AS minutes,
       min(avg_speed) AS min_avg_speed
FROM i GROUP BY monitor_id, island
"""

SILENT_GAPS = f"""
WITH {WINDOWS_CTE},
n AS (
  SELECT monitor_id, minute_s // 60 AS m,
         lead(minute_s // 60) OVER (PARTITION BY monitor_id ORDER BY minute_s) AS next_m
  FROM cells
)
SELECT monitor_id, make_timestamp((m + 1) * 60000000) AS gap_start,
       make_timestamp((next_m - 1) * 60000000) AS gap_end, (next_m - m - 1)::BIGINT AS gap_minutes
FROM n WHERE next_m - m - 1 >= 5
"""

MINUTE_COVERAGE = f"""
WITH {WINDOWS_CTE}
SELECT monitor_id, make_timestamp(min(minute_s) * 1000000) AS first_minute,
       make_timestamp(max(minute_s) * 1000000) AS last_minute,
       ((max(minute_s) - min(minute_s)) // 60 + 1)::BIGINT AS span_minutes,
       count(*)::BIGINT AS minutes_with_cell,
       count(*) / ((max(minute_s) - min(minute_s)) // 60 + 1) AS coverage
FROM cells GROUP BY ALL
"""

TOP_CONGESTED = f"""
WITH {WINDOWS_CTE},
per AS (
  SELECT monitor_id, count(*) FILTER (WHERE speed_class IN (0, 1))::BIGINT AS congested_minutes,
         count(*)::BIGINT AS minutes
  FROM classed GROUP BY ALL
),
ranked AS (
  SELECT row_number() OVER (ORDER BY congested_minutes DESC, monitor_id COLLATE "binary") AS rank, *
  FROM per
)
SELECT rank::INTEGER AS rank, monitor_id, congested_minutes, minutes FROM ranked WHERE rank <= 10
"""

CLASS_TRANSITIONS = f"""
WITH {WINDOWS_CTE}
SELECT a.monitor_id, a.speed_class AS from_class, b.speed_class AS to_class,
       count(*)::BIGINT AS transitions
FROM classed a JOIN classed b ON a.monitor_id = b.monitor_id AND b.minute_s = a.minute_s + 60
GROUP BY ALL
"""

SPEED_BANDS = f"""
WITH {READINGS_CTE},
b AS (
  SELECT monitor_id, least(trunc(speed / 10)::INTEGER, 10) AS band FROM readings
),
c AS (SELECT monitor_id, band, count(*)::BIGINT AS readings FROM b GROUP BY ALL)
SELECT monitor_id, band, readings, readings / sum(readings) OVER (PARTITION BY monitor_id) AS share
FROM c
"""

LATE_READING_IMPACT = f"""
WITH {READINGS_CTE},
flagged AS (
  SELECT r.*, coalesce(o.event_time IS NOT NULL
           AND epoch_us(o.arrival_time) - epoch_us(o.event_time) > 20000000, false) AS late
  FROM readings r JOIN outcomes o USING (partition_id, msg_offset)
),
w AS (
  SELECT monitor_id, (t_us // 10000000) * 10 + 10 * k AS end_s,
         sum(speed)::BIGINT AS full_sum, count(*)::BIGINT AS full_count,
         sum(speed) FILTER (WHERE NOT late)::BIGINT AS on_time_sum,
         count(*) FILTER (WHERE NOT late)::BIGINT AS on_time_count
  FROM flagged, (SELECT unnest([1, 2]) AS k) GROUP BY ALL
),
f AS (
  SELECT monitor_id, end_s // 60 * 60 AS minute_s, arg_max(full_sum, end_s) AS full_sum,
         arg_max(full_count, end_s) AS full_count
  FROM w GROUP BY ALL
),
o AS (
  SELECT monitor_id, end_s // 60 * 60 AS minute_s, arg_max(on_time_sum, end_s) AS on_time_sum,
         arg_max(on_time_count, end_s) AS on_time_count
  FROM w WHERE on_time_count > 0 GROUP BY ALL
)
SELECT f.monitor_id, make_timestamp(f.minute_s * 1000000) AS minute, full_sum, full_count,
       on_time_sum, on_time_count
FROM f LEFT JOIN o USING (monitor_id, minute_s)
WHERE on_time_sum IS DISTINCT FROM full_sum OR on_time_count IS DISTINCT FROM full_count
"""

PUBLISHED_MESSAGES = f"""
WITH {READINGS_CTE}
SELECT '{{"monitor_id":' || to_json(monitor_id)::VARCHAR || ',"speed":"'
       || CASE WHEN speed < 0 THEN '-' ELSE '' END || lpad(abs(speed::BIGINT)::VARCHAR, 3, '0')
       || '"}}' AS value,
       event_time
FROM readings
"""

SMOOTHED_SPEEDS = f"""
WITH {WINDOWS_CTE}
SELECT monitor_id, make_timestamp(minute_s * 1000000) AS minute, avg_speed,
       avg(avg_speed) OVER w AS smoothed_speed, count(*) OVER w AS cells_in_frame
FROM summary
WINDOW w AS (PARTITION BY monitor_id ORDER BY minute_s // 60 RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

QUERIES = {
    "smoothed_minute_speeds": SMOOTHED_SPEEDS,
    "read_speed_messages": ALL_MESSAGES,
    "to_speed_readings": TO_SPEED_READINGS,
    "stamp_event_time": STAMPED_MESSAGES,
    "quarantine_bad_messages": QUARANTINED_MESSAGES,
    "message_error_counts": ERROR_COUNTS_PER_PARTITION,
    "dedup_redelivered_messages": DISTINCT_MESSAGES,
    "partition_offset_gaps": OFFSET_GAPS,
    "arrival_lateness_stats": LATENESS_PER_MONITOR,
    "publish_speed_messages": PUBLISHED_MESSAGES,
    "window_speed_totals": WINDOW_TOTALS,
    "minute_last_window": LAST_WINDOW_PER_MINUTE,
    "minute_speed_summary": MINUTE_SPEED_SUMMARY,
    "exact_minute_totals": EXACT_MINUTE_TOTALS,
    "late_reading_impact": LATE_READING_IMPACT,
    "backfill_minute_stats": MINUTE_CELLS,
    "daily_monitor_activity": DAILY_ACTIVITY,
    "hourly_speed_profile": HOURLY_PROFILE,
    "congestion_episodes": CONGESTION_EPISODES,
    "silent_monitor_gaps": SILENT_GAPS,
    "monitor_minute_coverage": MINUTE_COVERAGE,
    "top_congested_monitors": TOP_CONGESTED,
    "class_transition_counts": CLASS_TRANSITIONS,
    "speed_band_histogram": SPEED_BANDS,
}
