"""Reference SQL (DuckDB dialect) stating what the catalog's queries return.

Each constant runs over the project's tables registered as views under their own
names and is used by the test suite to check the Spark result row for row.  Only
queries whose result is fully determined have one; sketches, streams with open
windows and the like are checked by their laws instead.
"""

DECIMAL_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
DATETIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
MEASURE_LIST = ("min_temperature, max_temperature, avg_temperature, min_humidity, max_humidity, "
                "avg_humidity, min_movement, max_movement, avg_movement")

# Feed lines with their parsed fields and the first failing check.
CLASSIFIED_LINES = f"""
split_lines AS (
  SELECT "offset", arrived_at, line, string_split(line, ',') AS f FROM reading_lines
),
typed_lines AS (
  SELECT "offset", arrived_at, line, f, len(f) AS n,
         f[1] AS sensor_id,
         CASE WHEN lower(f[2]) = 'true' THEN true WHEN lower(f[2]) = 'false' THEN false END AS is_active,
         f[3] AS metric,
         CASE WHEN regexp_full_match(f[4], '{DECIMAL_RE}') AND isfinite(TRY_CAST(f[4] AS DOUBLE))
              THEN TRY_CAST(f[4] AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(f[len(f)], '{DATETIME_RE}')
              THEN try_strptime(f[len(f)], '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM split_lines
),
classified AS (
  SELECT *, CASE WHEN n < 5 THEN 'too_few_fields' WHEN sensor_id = '' THEN 'empty_id'
                 WHEN value IS NULL THEN 'bad_value' WHEN event_time IS NULL THEN 'bad_time' END AS reason
  FROM typed_lines
),
readings AS (
  SELECT "offset", arrived_at, sensor_id, is_active, metric, value, event_time
  FROM classified WHERE reason IS NULL
),
metric_readings AS (
  SELECT * FROM readings WHERE metric IN ('temperature', 'humidity', 'movement')
)"""

# Each reading placed in its ten sliding windows, labelled by window end.
WINDOWED_READINGS = """
windowed AS (
  SELECT r.sensor_id, r.metric, r.value,
         date_trunc('minute', r.event_time) + to_minutes(k.range + 1) AS reading_time
  FROM metric_readings r, range(10) k
)"""

WIDE_WINDOW_STATS = """
wide_windows AS (
  SELECT sensor_id, CAST(NULL AS BOOLEAN) AS is_active, reading_time,
    min(value) FILTER (WHERE metric = 'temperature') AS min_temperature,
    max(value) FILTER (WHERE metric = 'temperature') AS max_temperature,
    avg(value) FILTER (WHERE metric = 'temperature') AS avg_temperature,
    min(value) FILTER (WHERE metric = 'humidity') AS min_humidity,
    max(value) FILTER (WHERE metric = 'humidity') AS max_humidity,
    avg(value) FILTER (WHERE metric = 'humidity') AS avg_humidity,
    min(value) FILTER (WHERE metric = 'movement') AS min_movement,
    max(value) FILTER (WHERE metric = 'movement') AS max_movement,
    avg(value) FILTER (WHERE metric = 'movement') AS avg_movement
  FROM windowed GROUP BY sensor_id, reading_time
)"""

PARSE_READINGS_SQL = f"WITH {CLASSIFIED_LINES} SELECT * FROM readings"
FILTER_METRIC_SQL = f"WITH {CLASSIFIED_LINES} SELECT * FROM metric_readings"
READING_LINE_REJECTS_SQL = (f"WITH {CLASSIFIED_LINES} SELECT \"offset\", arrived_at, line, reason "
                            "FROM classified WHERE reason IS NOT NULL")
READING_STREAM_SOURCE_SQL = 'SELECT "offset", arrived_at, line FROM reading_lines'

WINDOW_STATS_SQL = f"WITH {CLASSIFIED_LINES}, {WINDOWED_READINGS}, {WIDE_WINDOW_STATS} SELECT * FROM wide_windows"


def _window_metric_sql(func: str, name: str) -> str:
    return (f"WITH {CLASSIFIED_LINES}, {WINDOWED_READINGS} "
            f"SELECT sensor_id, metric, reading_time, {func}(value) AS {name} "
            "FROM windowed GROUP BY sensor_id, metric, reading_time")


WINDOW_AVG_SQL = _window_metric_sql("avg", "avg_value")
WINDOW_MIN_SQL = _window_metric_sql("min", "min_value")
WINDOW_MAX_SQL = _window_metric_sql("max", "max_value")

READING_DEDUP_SQL = """
SELECT line, min("offset") AS "offset", arg_min(arrived_at, "offset") AS arrived_at, count(*) AS copies
FROM reading_lines GROUP BY line"""

READING_COUNTS_PER_SENSOR_SQL = f"""WITH {CLASSIFIED_LINES}
SELECT sensor_id, metric, count(*) AS readings, min(event_time) AS first_event,
       max(event_time) AS last_event, count(*) / (SELECT count(*) FROM readings) AS share
FROM readings GROUP BY sensor_id, metric"""

UNREGISTERED_SENSORS_SQL = f"""WITH {CLASSIFIED_LINES}
SELECT sensor_id, count(*) AS readings, min(event_time) AS first_event, max(event_time) AS last_event
FROM readings WHERE sensor_id NOT IN (SELECT sensor_id FROM sensor_inventory WHERE sensor_id IS NOT NULL)
GROUP BY sensor_id"""

REJECT_RATES_SQL = f"""WITH {CLASSIFIED_LINES}
SELECT f[1] AS sender, count(*) AS lines, count(reason) AS rejected, count(reason) / count(*) AS rate
FROM classified GROUP BY f[1]"""

LATE_READINGS_SQL = f"""WITH {CLASSIFIED_LINES},
fronted AS (
  SELECT "offset", sensor_id, event_time,
         max(event_time) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
  FROM readings
)
SELECT "offset", sensor_id, event_time, front,
       date_diff('microsecond', event_time, front) / 1e6 AS lag_seconds
FROM fronted WHERE event_time < front - INTERVAL 2 MINUTE"""

# Window rows of the UTC day before 2026-03-03 10:00, strict bounds.
ROLLUP_DAY = """
day_rows AS (
  SELECT * FROM window_stats
  WHERE reading_time > TIMESTAMP '2026-03-02 00:00:00' AND reading_time < TIMESTAMP '2026-03-03 00:00:00'
)"""

DAILY_AGGREGATES = """
    min(min_temperature) AS min_temperature, max(max_temperature) AS max_temperature,
    avg(avg_temperature) AS avg_temperature, min(min_humidity) AS min_humidity,
    max(max_humidity) AS max_humidity, avg(avg_humidity) AS avg_humidity,
    min(min_movement) AS min_movement, max(max_movement) AS max_movement,
    avg(avg_movement) AS avg_movement"""

FILTER_ROLLUP_DAY_SQL = f"WITH {ROLLUP_DAY} SELECT * FROM day_rows"
DAILY_MIN_SQL = (f"WITH {ROLLUP_DAY} SELECT sensor_id, min(min_temperature) AS min_temperature, "
                 "min(min_humidity) AS min_humidity, min(min_movement) AS min_movement "
                 "FROM day_rows GROUP BY sensor_id")
DAILY_MAX_SQL = (f"WITH {ROLLUP_DAY} SELECT sensor_id, max(max_temperature) AS max_temperature, "
                 "max(max_humidity) AS max_humidity, max(max_movement) AS max_movement "
                 "FROM day_rows GROUP BY sensor_id")
DAILY_AVG_SQL = (f"WITH {ROLLUP_DAY} SELECT sensor_id, avg(avg_temperature) AS avg_temperature, "
                 "avg(avg_humidity) AS avg_humidity, avg(avg_movement) AS avg_movement "
                 "FROM day_rows GROUP BY sensor_id")
ROLLUP_INPUT_COUNT_SQL = f"WITH {ROLLUP_DAY} SELECT count(*) AS window_rows FROM day_rows"
DAILY_ROLLUP_SQL = f"""WITH {ROLLUP_DAY}
SELECT sensor_id, TIMESTAMP '2026-03-03 00:00:00' AS date, CAST(NULL AS BOOLEAN) AS is_active,
{DAILY_AGGREGATES}
FROM day_rows GROUP BY sensor_id"""

WINDOW_STATS_SCAN_SQL = "SELECT * FROM window_stats"

LATEST_WINDOW_STATS_SQL = f"""
SELECT sensor_id, reading_time, rank, is_active, {MEASURE_LIST} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY reading_time DESC) AS INTEGER) AS rank
  FROM window_stats) WHERE rank <= 5"""

LATEST_DAILY_ROLLUPS_SQL = f"""
SELECT sensor_id, date, rank, is_active, {MEASURE_LIST} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY date DESC) AS INTEGER) AS rank
  FROM daily_rollup) WHERE rank <= 7"""

WINDOW_COVERAGE_DAILY_SQL = """
SELECT sensor_id, CAST(reading_time AS DATE) AS day, count(*) AS windows, count(*) / 1440.0 AS coverage
FROM window_stats GROUP BY sensor_id, CAST(reading_time AS DATE)"""

WINDOW_STATS_GAPS_SQL = """
SELECT sensor_id, last_before, first_after,
       CAST(floor((date_diff('microsecond', last_before, first_after) - 1) / 60000000) AS BIGINT) AS missing_windows
FROM (SELECT sensor_id, lag(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS last_before,
             reading_time AS first_after
      FROM window_stats)
WHERE last_before IS NOT NULL AND date_diff('microsecond', last_before, first_after) > 60000000"""

HIVE_DAILY_SUMMARY_SQL = f"""
SELECT hive, date, count(*) AS sensors, {DAILY_AGGREGATES}
FROM daily_rollup JOIN (SELECT DISTINCT sensor_id, hive FROM sensor_inventory WHERE hive IS NOT NULL) USING (sensor_id)
GROUP BY hive, date"""

SILENT_SENSORS_SQL = """
SELECT sensor_id, count(*) AS locations FROM sensor_inventory
WHERE sensor_id NOT IN (
  SELECT sensor_id FROM window_stats
  WHERE reading_time >= TIMESTAMP '2026-03-03 00:00:00' AND reading_time < TIMESTAMP '2026-03-04 00:00:00')
GROUP BY sensor_id"""


def _anomaly_codes(m: str) -> str:
    lo, hi, mean = f"min_{m}", f"max_{m}", f"avg_{m}"
    nan = f"(coalesce(isnan({lo}), false) OR coalesce(isnan({hi}), false) OR coalesce(isnan({mean}), false))"
    disorder = (f"(coalesce({lo} > {mean}, false) OR coalesce({mean} > {hi}, false) "
                f"OR coalesce({lo} > {hi}, false))")
    nulls = f"(({lo} IS NULL)::INT + ({hi} IS NULL)::INT + ({mean} IS NULL)::INT)"
    return (f"CASE WHEN {nan} THEN 'nan_{m}' END, "
            f"CASE WHEN NOT {nan} AND {disorder} THEN 'order_{m}' END, "
            f"CASE WHEN {nulls} BETWEEN 1 AND 2 THEN 'partial_{m}' END")


WINDOW_STATS_ANOMALIES_SQL = f"""
SELECT sensor_id, reading_time, problems FROM (
  SELECT sensor_id, reading_time,
         list_sort(list_filter([{_anomaly_codes('temperature')}, {_anomaly_codes('humidity')},
                                {_anomaly_codes('movement')}], lambda c: c IS NOT NULL)) AS problems
  FROM window_stats) WHERE len(problems) > 0"""

# Inventory lines split into their twelve fields.
INVENTORY_FIELDS = """
inventory_split AS (
  SELECT line_no, load_id, line, string_split(line, ',') AS f FROM inventory_lines
)"""


def _inventory_date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{DATE_RE}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS TIMESTAMP) END")


INVENTORY_ROWS = f"""{INVENTORY_FIELDS},
inventory_rows AS (
  SELECT line_no, load_id, f[1] AS vendor_id, f[2] AS sensor_id,
         {_inventory_date('f[3]')} AS manufacture_date, {_inventory_date('f[4]')} AS deployment_date,
         f[5] AS maintenance_history, {_inventory_date('f[6]')} AS retirement_date,
         f[7] AS sensor_type, f[8] AS floor, f[9] AS wing, f[10] AS hive, f[11] || ',' || f[12] AS geolocation
  FROM inventory_split WHERE len(f) = 12 AND f[2] <> ''
)"""

METADATA_LIST = ("vendor_id, sensor_id, manufacture_date, deployment_date, maintenance_history, "
                 "retirement_date, sensor_type, floor, wing, hive, geolocation")
KEY_LIST = "sensor_id, sensor_type, hive, wing, floor, geolocation"

INVENTORY_CSV_SCAN_SQL = f"""WITH {INVENTORY_FIELDS}
SELECT line_no, load_id, CAST(len(f) AS INTEGER) AS n_fields,
       f[1] AS vendor_id, f[2] AS sensor_id, f[3] AS manufacture_date, f[4] AS deployment_date,
       f[5] AS maintenance_history, f[6] AS retirement_date, f[7] AS sensor_type, f[8] AS floor,
       f[9] AS wing, f[10] AS hive, f[11] AS latitude, f[12] AS longitude
FROM inventory_split"""

INVENTORY_TO_METADATA_SQL = f"WITH {INVENTORY_ROWS} SELECT * FROM inventory_rows"

INVENTORY_LINE_REJECTS_SQL = f"""WITH {INVENTORY_FIELDS}
SELECT line_no, load_id, line, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN len(f) <> 12 THEN 'field_count' ELSE 'empty_id' END AS reason
FROM inventory_split WHERE len(f) <> 12 OR f[2] = ''"""


def _merged_inventory(load_filter: str) -> str:
    return f"""WITH {INVENTORY_ROWS},
candidates AS (
  SELECT -1 AS src, {METADATA_LIST} FROM sensor_inventory
  UNION ALL
  SELECT load_id AS src, {METADATA_LIST} FROM inventory_rows WHERE {load_filter}
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {KEY_LIST}
    ORDER BY src DESC, vendor_id DESC NULLS LAST, manufacture_date DESC NULLS LAST,
             deployment_date DESC NULLS LAST, maintenance_history DESC NULLS LAST,
             retirement_date DESC NULLS LAST) AS rn
  FROM candidates
)
SELECT {METADATA_LIST} FROM ranked WHERE rn = 1"""


METADATA_UPSERT_SQL = _merged_inventory("load_id = 2")
INVENTORY_INGEST_SQL = _merged_inventory("true")

INVENTORY_LOAD_CHANGES_SQL = f"""WITH {INVENTORY_ROWS},
keys AS (
  SELECT 0 AS load_id, {KEY_LIST} FROM sensor_inventory
  UNION ALL SELECT load_id, {KEY_LIST} FROM inventory_rows
),
key_first AS (SELECT {KEY_LIST}, min(load_id) AS first_load FROM keys GROUP BY ALL),
sensor_first AS (SELECT sensor_id, min(load_id) AS first_load FROM keys GROUP BY sensor_id),
per_sensor AS (
  SELECT r.load_id, r.sensor_id, max(CASE WHEN k.first_load = r.load_id THEN 1 ELSE 0 END) AS new_key
  FROM (SELECT DISTINCT load_id, {KEY_LIST} FROM inventory_rows) r
  JOIN key_first k USING ({KEY_LIST})
  GROUP BY r.load_id, r.sensor_id
)
SELECT p.load_id, count(*) AS sensors,
       count(*) FILTER (WHERE s.first_load >= p.load_id) AS new_sensors,
       count(*) FILTER (WHERE s.first_load < p.load_id AND new_key = 1) AS moved_sensors,
       count(*) FILTER (WHERE s.first_load < p.load_id AND new_key = 0) AS unchanged_sensors
FROM per_sensor p JOIN sensor_first s USING (sensor_id) GROUP BY p.load_id"""

SENSOR_MOVES_SQL = """
SELECT sensor_id, count(*) AS locations, list_sort(list_distinct(list(hive))) AS hives,
       list_sort(list_distinct(list(wing))) AS wings, list_sort(list_distinct(list(floor))) AS floors
FROM sensor_inventory GROUP BY sensor_id HAVING count(*) > 1"""

COMPLETE_METADATA = f"""
complete AS (
  SELECT * FROM sensor_inventory
  WHERE {' AND '.join(c + ' IS NOT NULL' for c in METADATA_LIST.split(', '))}
)"""

FILTER_COMPLETE_METADATA_SQL = f"WITH {COMPLETE_METADATA} SELECT * FROM complete"
SENSORS_BY_HIVE_SQL = (f"WITH {COMPLETE_METADATA} SELECT DISTINCT hive, wing, floor, sensor_id, sensor_type, "
                       "geolocation FROM complete WHERE hive = '4' AND wing = 'North' ORDER BY ALL")
SENSORS_BY_TYPE_SQL = (f"WITH {COMPLETE_METADATA} SELECT DISTINCT sensor_type, sensor_id, hive, wing, floor, "
                       "geolocation FROM complete WHERE sensor_type = 'humidity' ORDER BY ALL")
SENSORS_BY_ID_SQL = (f"WITH {COMPLETE_METADATA} SELECT DISTINCT sensor_id, hive, wing, floor, sensor_type, "
                     "geolocation FROM complete ORDER BY ALL")
SENSORS_BY_GEOLOCATION_SQL = (f"WITH {COMPLETE_METADATA} SELECT DISTINCT geolocation, hive, wing, floor, "
                              "sensor_type, sensor_id FROM complete WHERE geolocation = '37.2415,-76.5123' "
                              "ORDER BY ALL")
LOOKUP_VIEWS_REFRESH_SQL = f"""WITH {COMPLETE_METADATA},
keys AS (SELECT DISTINCT {KEY_LIST} FROM complete)
SELECT 'by_hive' AS view, * FROM keys UNION ALL SELECT 'by_type', * FROM keys
UNION ALL SELECT 'by_id', * FROM keys UNION ALL SELECT 'by_geolocation', * FROM keys"""

# Searchable inventory: tokens and coordinates.
SEARCHABLE = f"""
geo_parts AS (
  SELECT *, string_split(geolocation, ',') AS g FROM sensor_inventory
),
geo_text AS (
  SELECT *, CASE WHEN len(g) = 2 THEN regexp_replace(g[1], '^\\s+|\\s+$', '', 'g') END AS lat_text,
            CASE WHEN len(g) = 2 THEN regexp_replace(g[2], '^\\s+|\\s+$', '', 'g') END AS lon_text
  FROM geo_parts
),
geo_ok AS (
  SELECT *, coalesce(regexp_full_match(lat_text, '{DECIMAL_RE}') AND regexp_full_match(lon_text, '{DECIMAL_RE}')
            AND abs(TRY_CAST(lat_text AS DOUBLE)) <= 90 AND abs(TRY_CAST(lon_text AS DOUBLE)) <= 180, false) AS ok
  FROM geo_text
),
searchable AS (
  SELECT {METADATA_LIST},
         coalesce(list_transform(regexp_extract_all(vendor_id, '[\\p{{L}}\\p{{N}}]+'), lambda t: lower(t)), [])
           AS vendor_tokens,
         coalesce(list_transform(regexp_extract_all(maintenance_history, '[\\p{{L}}\\p{{N}}]+'), lambda t: lower(t)), [])
           AS maintenance_tokens,
         CASE WHEN ok THEN TRY_CAST(lat_text AS DOUBLE) END AS lat,
         CASE WHEN ok THEN TRY_CAST(lon_text AS DOUBLE) END AS lon
  FROM geo_ok
)"""


def _distance(lat0: float, lon0: float) -> str:
    return (f"2 * 6371.0087714 * asin(sqrt(least(1.0, pow(sin(radians(lat - {lat0}) / 2), 2) + "
            f"cos(radians(lat)) * cos(radians({lat0})) * pow(sin(radians(lon - ({lon0})) / 2), 2))))")


NEAR_SITE = f"""
near_site AS (
  SELECT *, {_distance(37.238754, -76.509674)} AS distance_km FROM searchable WHERE lat IS NOT NULL
)"""

SEARCH_TABLE_SQL = f"WITH {SEARCHABLE} SELECT * FROM searchable"
SEARCH_FIELD_SQL = "SELECT * FROM sensor_inventory WHERE hive = '4' AND sensor_type = 'temperature'"
SEARCH_GEO_RADIUS_SQL = (f"WITH {SEARCHABLE}, {NEAR_SITE} SELECT {METADATA_LIST}, distance_km "
                         "FROM near_site WHERE distance_km <= 500")
SEARCH_TEXT_SQL = (f"WITH {SEARCHABLE} SELECT {METADATA_LIST} FROM searchable "
                   "WHERE list_contains(maintenance_tokens, 'service')")
SEARCH_DATE_RANGE_SQL = ("SELECT * FROM sensor_inventory WHERE retirement_date BETWEEN "
                         "TIMESTAMP '2028-01-01 00:00:00' AND TIMESTAMP '2028-12-31 23:59:59'")
SEARCH_MULTIVALUED_SQL = """
SELECT * FROM (
  SELECT sensor_id, max(vendor_id) AS vendor_id, max(manufacture_date) AS manufacture_date,
         max(maintenance_history) AS maintenance_history, max(retirement_date) AS retirement_date,
         list_sort(list_distinct(list(floor))) AS floor, list_sort(list_distinct(list(sensor_type))) AS sensor_type,
         list_sort(list_distinct(list(deployment_date))) AS deployment_date,
         list_sort(list_distinct(list(wing))) AS wing, list_sort(list_distinct(list(hive))) AS hive,
         list_sort(list_distinct(list(geolocation))) AS geolocation
  FROM sensor_inventory GROUP BY sensor_id) WHERE list_contains(hive, '4')"""
SEARCH_LIMIT_SQL = (f"WITH {SEARCHABLE}, {NEAR_SITE} SELECT {METADATA_LIST}, distance_km FROM near_site "
                    f"WHERE distance_km <= 500 ORDER BY {KEY_LIST} LIMIT 10")
SEARCH_COMPOUND_SQL = (f"WITH {SEARCHABLE}, {NEAR_SITE} SELECT {METADATA_LIST}, distance_km FROM near_site "
                       "WHERE distance_km <= 500 AND hive = '4' AND list_contains(maintenance_tokens, 'replaced') "
                       "AND deployment_date >= TIMESTAMP '2025-08-01 00:00:00' "
                       f"ORDER BY {KEY_LIST} LIMIT 50")
SEARCH_DEMO_HIVE_SQL = (f"SELECT sensor_id, hive, wing, floor FROM sensor_inventory WHERE hive = '4' "
                        f"ORDER BY {KEY_LIST} LIMIT 10")
SEARCH_DEMO_RADIUS_SQL = (f"WITH {SEARCHABLE}, {NEAR_SITE} SELECT sensor_id, sensor_type, hive, wing, floor, "
                          "deployment_date, maintenance_history FROM near_site WHERE distance_km <= 500 "
                          f"ORDER BY {KEY_LIST} LIMIT 100")
RADIUS_DAILY_ROLLUP_SQL = f"""WITH {SEARCHABLE}, {NEAR_SITE}, {ROLLUP_DAY}
SELECT sensor_id, TIMESTAMP '2026-03-03 00:00:00' AS date, CAST(NULL AS BOOLEAN) AS is_active,
{DAILY_AGGREGATES}
FROM day_rows WHERE sensor_id IN (SELECT sensor_id FROM near_site WHERE distance_km <= 500)
GROUP BY sensor_id"""


def _latest_non_null_merge(stored: str, updates: str, key: str, order: str) -> str:
    """Per key and measure, the latest non-null value; stored rows rank before every update."""
    picks = ",\n  ".join(
        f"arg_max({m}, struct_pack(s := src, {order}, v := {m})) FILTER (WHERE {m} IS NOT NULL) AS {m}"
        for m in MEASURE_LIST.split(", "))
    return f"""
SELECT {key}, max(is_active) FILTER (WHERE src = 0) AS is_active,
  {picks}
FROM (SELECT 0 AS src, * FROM ({stored}) UNION ALL BY NAME SELECT 1 AS src, * FROM ({updates}))
GROUP BY {key}"""


WINDOW_STATS_UPSERT_SQL = "SELECT sensor_id, is_active, reading_time, " + MEASURE_LIST + " FROM (" + \
    _latest_non_null_merge(
        "SELECT *, CAST(NULL AS TIMESTAMP) AS written_at, CAST(NULL AS BIGINT) AS batch_id FROM window_stats",
        "SELECT * EXCLUDE (batch_id, written_at), written_at, batch_id, CAST(NULL AS BOOLEAN) AS is_active "
        "FROM stat_writes",
        "sensor_id, reading_time", "w := written_at, b := batch_id") + ")"
STREAM_TO_TABLE_SQL = WINDOW_STATS_UPSERT_SQL
STREAM_READING_REJECTS_SQL = READING_LINE_REJECTS_SQL

WINDOW_STATS_BACKFILL_SQL = (f"WITH {CLASSIFIED_LINES}, {WINDOWED_READINGS}, {WIDE_WINDOW_STATS} "
                             "SELECT sensor_id, is_active, reading_time, " + MEASURE_LIST + " FROM (" +
                             _latest_non_null_merge("SELECT * FROM window_stats", "SELECT * FROM wide_windows",
                                                    "sensor_id, reading_time", "z := 0") + ")")


def _daily_merge(new_rows: str) -> str:
    return ("SELECT sensor_id, date, is_active, " + MEASURE_LIST + " FROM (" +
            _latest_non_null_merge("SELECT * FROM daily_rollup", new_rows, "sensor_id, date", "z := 0") + ")")


DAILY_ROLLUP_JOB_SQL = f"WITH {ROLLUP_DAY} " + _daily_merge(
    f"SELECT sensor_id, TIMESTAMP '2026-03-03 00:00:00' AS date, CAST(NULL AS BOOLEAN) AS is_active, "
    f"{DAILY_AGGREGATES} FROM day_rows GROUP BY sensor_id")
DAILY_ROLLUP_UPSERT_SQL = _daily_merge(
    "SELECT sensor_id, TIMESTAMP '2026-03-01 00:00:00' AS date, CAST(NULL AS BOOLEAN) AS is_active, "
    f"{DAILY_AGGREGATES} FROM window_stats WHERE reading_time > TIMESTAMP '2026-02-28 00:00:00' "
    "AND reading_time < TIMESTAMP '2026-03-01 00:00:00' GROUP BY sensor_id")
DAILY_ROLLUP_BACKFILL_SQL = _daily_merge(
    "SELECT sensor_id, CAST(CAST(reading_time AS DATE) + 1 AS TIMESTAMP) AS date, CAST(NULL AS BOOLEAN) AS is_active, "
    f"{DAILY_AGGREGATES} FROM window_stats GROUP BY sensor_id, CAST(reading_time AS DATE)")

# Windows with a late reading of their sensor, computed anew over all readings.
LATE_WINDOW_REPAIR_SQL = (f"""WITH late AS ({LATE_READINGS_SQL}),
stats AS ({WINDOW_STATS_SQL}), parsed AS ({PARSE_READINGS_SQL}),
late_known AS (
  SELECT DISTINCT p.sensor_id, p.event_time FROM parsed p JOIN late l ON l."offset" = p."offset"
  WHERE p.metric IN ('temperature', 'humidity', 'movement')
),
repaired AS (
  SELECT * FROM stats s WHERE EXISTS (
    SELECT 1 FROM late_known l WHERE l.sensor_id = s.sensor_id
    AND l.event_time >= s.reading_time - INTERVAL 10 MINUTE AND l.event_time < s.reading_time)
)
SELECT sensor_id, is_active, reading_time, """ + MEASURE_LIST + " FROM (" +
    _latest_non_null_merge("SELECT * FROM window_stats", "SELECT * FROM repaired",
                           "sensor_id, reading_time", "z := 0") + ")")

# Daily rows of the days with repaired windows, over the repaired table.
DAILY_ROLLUP_REPAIR_SQL = (f"""WITH repaired_stats AS ({LATE_WINDOW_REPAIR_SQL}), late AS ({LATE_READINGS_SQL}), parsed AS ({PARSE_READINGS_SQL}),
late_days AS (
  SELECT DISTINCT CAST(date_trunc('minute', p.event_time) + to_minutes(k.range + 1) AS DATE) AS day
  FROM parsed p JOIN late l ON l."offset" = p."offset", range(10) k WHERE p.metric IN ('temperature', 'humidity', 'movement')
) """ + _daily_merge(
    "SELECT sensor_id, CAST(CAST(reading_time AS DATE) + 1 AS TIMESTAMP) AS date, CAST(NULL AS BOOLEAN) AS is_active, "
    f"{DAILY_AGGREGATES} FROM repaired_stats WHERE CAST(reading_time AS DATE) IN (SELECT day FROM late_days) "
    "GROUP BY sensor_id, CAST(reading_time AS DATE)"))

# Windows by arrival time, merged into the stored ones, and from them the daily rows of every day that is over.
CONTINUOUS_FEED_JOB_SQL = (f"""WITH {CLASSIFIED_LINES.replace("metric_readings AS", "event_readings AS")},
metric_readings AS (
  SELECT sensor_id, metric, value, arrived_at AS event_time FROM typed_lines
  WHERE n >= 4 AND sensor_id <> '' AND value IS NOT NULL AND metric IN ('temperature', 'humidity', 'movement')
), {WINDOWED_READINGS}, {WIDE_WINDOW_STATS},
merged_stats AS (""" + _latest_non_null_merge("SELECT * FROM window_stats", "SELECT * FROM wide_windows",
                                              "sensor_id, reading_time", "z := 0") + ") " + _daily_merge(
    "SELECT sensor_id, CAST(CAST(reading_time AS DATE) + 1 AS TIMESTAMP) AS date, CAST(NULL AS BOOLEAN) AS is_active, "
    f"{DAILY_AGGREGATES} FROM merged_stats WHERE CAST(reading_time AS DATE) IN (SELECT CAST(reading_time AS DATE) FROM wide_windows) "
    "AND CAST(reading_time AS DATE) < (SELECT CAST(max(arrived_at) AS DATE) FROM reading_lines) "
    "GROUP BY sensor_id, CAST(reading_time AS DATE)"))

_LAST_VALUE = ("arg_max(value, (event_time, \"offset\")) FILTER (WHERE metric = '{m}') AS last_{m}, "
               "max(event_time) FILTER (WHERE metric = '{m}') AS {m}_time")
SENSOR_LAST_VALUES_SQL = (f"WITH {CLASSIFIED_LINES} SELECT sensor_id, first(is_active ORDER BY event_time DESC, \"offset\" DESC) AS is_active, "
                          "max(arrived_at) AS last_arrival, " + ", ".join(_LAST_VALUE.format(m=m) for m in ("temperature", "humidity", "movement"))
                          + " FROM metric_readings GROUP BY sensor_id")

SENSOR_HIVE_DEVIATION_SQL = """WITH means AS (
  SELECT sensor_id, date, 'temperature' AS metric, avg_temperature AS value FROM daily_rollup
  UNION ALL SELECT sensor_id, date, 'humidity', avg_humidity FROM daily_rollup
  UNION ALL SELECT sensor_id, date, 'movement', avg_movement FROM daily_rollup
)
SELECT hive, date, sensor_id, metric, value, count(*) OVER g AS sensors,
       median(value) OVER g AS hive_median, value - median(value) OVER g AS deviation
FROM means JOIN (SELECT DISTINCT sensor_id, hive FROM sensor_inventory WHERE hive IS NOT NULL) USING (sensor_id)
WHERE isfinite(value) WINDOW g AS (PARTITION BY hive, date, metric)"""

SENSOR_PLACEMENT_HISTORY_SQL = f"""WITH {INVENTORY_ROWS},
placed AS (
  SELECT r.sensor_id, r.load_id, l.loaded_at, r.hive, r.wing, r.floor
  FROM inventory_rows r JOIN inventory_lines l ON l.line_no = r.line_no
  QUALIFY row_number() OVER (PARTITION BY r.sensor_id, r.load_id ORDER BY r.line_no DESC) = 1
),
stays AS (
  SELECT * FROM placed
  QUALIFY lag(struct_pack(hive, wing, floor)) OVER (PARTITION BY sensor_id ORDER BY load_id)
          IS DISTINCT FROM struct_pack(hive, wing, floor)
)
SELECT sensor_id, load_id AS from_load, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY sensor_id ORDER BY load_id) AS valid_to, hive, wing, floor
FROM stays"""

# Each reading at the place of the latest load among its sensor's stays that had begun.
FLOOR_WINDOW_STATS_SQL = f"""WITH {CLASSIFIED_LINES}, history AS ({SENSOR_PLACEMENT_HISTORY_SQL}),
placed_readings AS (
  SELECT r.*, h.hive, h.floor FROM metric_readings r JOIN history h ON h.sensor_id = r.sensor_id AND h.valid_from <= r.event_time
  QUALIFY row_number() OVER (PARTITION BY r."offset" ORDER BY h.from_load DESC) = 1
)
SELECT hive, floor, date_trunc('minute', event_time) + to_minutes(k.range + 1) AS reading_time, count(DISTINCT sensor_id) AS sensors,
""" + ", ".join(f"{f}(value) FILTER (WHERE metric = '{m}') AS {f}_{m}" for m in ("temperature", "humidity", "movement")
                for f in ("min", "max", "avg")) + " FROM placed_readings, range(10) k GROUP BY ALL"

# An old window row goes if a daily row of its sensor and day has every measure that the day's windows have.
WINDOW_STATS_EXPIRY_SQL = """WITH days AS (
  SELECT sensor_id, CAST(CAST(reading_time AS DATE) + 1 AS TIMESTAMP) AS date, """ + ", ".join(
    f"count({m}) AS {m}" for m in MEASURE_LIST.split(", ")) + """
  FROM window_stats WHERE reading_time < TIMESTAMP '2026-03-02 00:00:00' GROUP BY ALL
)
SELECT * FROM window_stats w WHERE NOT EXISTS (
  SELECT 1 FROM days d JOIN daily_rollup r ON r.sensor_id = d.sensor_id AND r.date = d.date
  WHERE d.sensor_id = w.sensor_id AND d.date = CAST(w.reading_time AS DATE) + 1 AND """ + " AND ".join(
    f"(d.{m} = 0 OR r.{m} IS NOT NULL)" for m in MEASURE_LIST.split(", ")) + ")"

SENSOR_ALARMS_SQL = f"""WITH {CLASSIFIED_LINES},
counted AS (
  SELECT *, value > CASE metric WHEN 'temperature' THEN 35 ELSE 70 END AS above FROM readings
  WHERE metric IN ('temperature', 'humidity') AND event_time <= arrived_at + INTERVAL 2 MINUTE
  WINDOW earlier AS (PARTITION BY sensor_id, metric ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  QUALIFY event_time > coalesce(max(event_time) OVER earlier, TIMESTAMP '0001-01-01 00:00:00')
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT above) OVER (
    PARTITION BY sensor_id, metric ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM counted
)
SELECT sensor_id, metric, min(event_time) FILTER (WHERE above) AS opened_at, max(event_time) FILTER (WHERE NOT above) AS closed_at,
       count(*) FILTER (WHERE above) AS readings, max(value) FILTER (WHERE above) AS peak
FROM numbered GROUP BY sensor_id, metric, run HAVING bool_or(above)"""
