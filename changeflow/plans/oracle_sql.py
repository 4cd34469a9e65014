"""Reference SQL shared by the query checks: click rows decoded in DuckDB.

The query modules build their reference SQL on these common table
expressions. They decode the same topic records with DuckDB's JSON functions,
independently of Spark's parser, so a test comparing the two checks both the
decoding and the metric.
"""

# Change rows of every valid row-change envelope: the value is a JSON object,
# isDdl is the boolean false and data is an array; one row per element.
CHANGE_ROWS_CTE = r"""
WITH env AS (
  SELECT topic, "partition", "offset", "timestamp", "key", CAST(value AS JSON) AS j
  FROM topic_records
  WHERE value IS NOT NULL AND regexp_matches(value, '[^ \t\r\n]')
    AND json_valid(value) AND json_type(value) = 'OBJECT'
), envelopes AS (
  SELECT topic, "partition", "offset", "timestamp", "key",
         j->>'$.database' AS database, j->>'$.table' AS "table", j->>'$.type' AS op,
         TRY_CAST(j->>'$.es' AS BIGINT) AS es, TRY_CAST(j->>'$.ts' AS BIGINT) AS ts,
         CAST(j->'$.data' AS JSON[]) AS arr, j
  FROM env
  WHERE json_type(j, '$.isDdl') = 'BOOLEAN' AND NOT CAST(j->>'$.isDdl' AS BOOLEAN)
    AND json_type(j, '$.data') = 'ARRAY'
), change_rows AS (
  SELECT topic, "partition", "offset", "timestamp", "key", database, "table", op, es, ts, j,
         CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS row_pos, unnest(arr) AS elem
  FROM envelopes
)"""

# Click rows: INSERT rows of adtrack.user_click_log with the six click fields,
# plus dt when the time has a valid yyyy-MM-dd prefix.
CLICK_ROWS_CTE = CHANGE_ROWS_CTE + r""", click_rows AS (
  SELECT topic, "partition", "offset", "timestamp", row_pos,
         elem->>'user_id' AS user_id, elem->>'ip' AS ip, elem->>'ad_id' AS ad_id,
         elem->>'province' AS province, elem->>'city' AS city, elem->>'c_time' AS c_time,
         elem->>'referrer' AS referrer
  FROM change_rows
  WHERE database = 'adtrack' AND "table" = 'user_click_log' AND op = 'INSERT'
), daily_clicks AS (
  SELECT *, substr(c_time, 1, 10) AS dt
  FROM click_rows
  WHERE regexp_matches(c_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(substr(c_time, 1, 10), '%Y-%m-%d') IS NOT NULL
)"""
