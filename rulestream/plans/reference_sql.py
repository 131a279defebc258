"""Reference SQL for DuckDB over the input tables (as views named after them).

Brute-force formulations of what the jobs compute: plain range joins and
NOT EXISTS instead of bucketed as-of joins, raw readings instead of rollups.
They serve as independent checks of the Spark jobs in the tests. Time is
computed from epoch microseconds, so nothing depends on a time zone.
"""

# ----------------------------------------------------------------- fragments

# Distinct filter changes, flattened, with the first failing validation reason.
_FILTER_CHANGES = r"""
fc_dedup AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn_ FROM filter_changes) WHERE rn_ = 1),
fc_flat AS (
  SELECT seq, region_id, filter_id, is_active, ts, description IS NOT NULL AS has_d,
         description.filter_type AS filter_type, description.operator AS operator, description.value AS operand
  FROM fc_dedup),
fc_checked AS (
  SELECT *, CASE
    WHEN NOT is_active THEN NULL
    WHEN NOT has_d THEN 'no_description'
    WHEN filter_type IS NULL OR filter_type NOT IN ('VALUE', 'TIMESTAMP') THEN 'bad_type'
    WHEN (filter_type = 'VALUE' AND (operator IS NULL OR operator NOT IN ('>', '<', '==', '<=', '>=', '!=')))
      OR (filter_type = 'TIMESTAMP' AND (operator IS NULL OR operator <> 'AFTER')) THEN 'bad_operator'
    WHEN (filter_type = 'VALUE' AND NOT coalesce(regexp_matches(operand,
            '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$'), false))
      OR (filter_type = 'TIMESTAMP' AND NOT coalesce(regexp_matches(operand, '^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'), false))
      THEN 'bad_operand'
  END AS reason
  FROM fc_flat),
fc_valid AS (
  SELECT *,
    CASE WHEN filter_type = 'VALUE' THEN TRY_CAST(regexp_replace(operand, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x,
    CASE WHEN filter_type = 'TIMESTAMP' THEN CAST(split_part(operand, ':', 1) AS BIGINT) * 3600000
      + CAST(split_part(operand, ':', 2) AS BIGINT) * 60000 + CAST(split_part(operand, ':', 3) AS BIGINT) * 1000 END AS cut
  FROM fc_checked WHERE reason IS NULL),
fc_versions AS (
  SELECT *, ts AS valid_from, lead(ts) OVER (PARTITION BY region_id, filter_id ORDER BY ts, seq) AS valid_to FROM fc_valid),
fc_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region_id, filter_id ORDER BY seq DESC) AS rk FROM fc_valid)
  WHERE rk = 1 AND is_active)
"""

# Whether filter f holds for metric m (NULL inputs: false).
_HOLDS = """coalesce(CASE
  WHEN f.filter_type = 'TIMESTAMP' THEN ((epoch_us(m.ts) // 1000) % 86400000) > f.cut
  WHEN isnan(m.value) OR isnan(f.x) THEN f.operator = '!='
  WHEN f.operator = '>' THEN m.value > f.x
  WHEN f.operator = '<' THEN m.value < f.x
  WHEN f.operator = '==' THEN abs(m.value - f.x) <= 0.001
  WHEN f.operator = '<=' THEN m.value < f.x OR abs(m.value - f.x) <= 0.001
  WHEN f.operator = '>=' THEN m.value > f.x OR abs(m.value - f.x) <= 0.001
  WHEN f.operator = '!=' THEN NOT abs(m.value - f.x) <= 0.001
END, false)"""

_IN_FORCE_AT_M = "f.is_active AND f.region_id = m.region_id AND f.valid_from <= m.ts AND (f.valid_to IS NULL OR m.ts < f.valid_to)"

# Distinct rule changes, flattened and validated; versions; current rules.
_RULE_CHANGES = r"""
rc_dedup AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn_ FROM rule_changes) WHERE rn_ = 1),
rc_flat AS (
  SELECT seq, rule_id, is_active, ts, description IS NOT NULL AS has_d, description.applied_on AS scope,
         description.operator AS operator, description.threshold AS threshold,
         CASE WHEN coalesce(map_contains(description.applied_on, 'spaceID'), false) THEN description.applied_on['spaceID'] END AS scope_space,
         CASE WHEN coalesce(map_contains(description.applied_on, 'regionID'), false) THEN description.applied_on['regionID'] END AS scope_region
  FROM rc_dedup),
rc_checked AS (
  SELECT *, CASE
    WHEN NOT is_active THEN NULL
    WHEN NOT has_d THEN 'no_description'
    WHEN operator IS NULL OR operator NOT IN ('>=', '<=', '>', '<') THEN 'bad_operator'
    WHEN threshold IS NULL THEN 'no_threshold'
    WHEN (coalesce(map_contains(scope, 'spaceID'), false) AND scope_space IS NULL)
      OR (coalesce(map_contains(scope, 'regionID'), false) AND scope_region IS NULL) THEN 'null_scope_value'
  END AS reason
  FROM rc_flat),
rc_valid AS (SELECT * FROM rc_checked WHERE reason IS NULL),
rc_versions AS (
  SELECT *, ts AS valid_from, lead(ts) OVER (PARTITION BY rule_id ORDER BY ts, seq) AS valid_to FROM rc_valid),
rc_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY seq DESC) AS rk FROM rc_valid)
  WHERE rk = 1 AND is_active)
"""

_COVERS = "(v.scope_space IS NULL OR v.scope_space = r.space_id) AND (v.scope_region IS NULL OR v.scope_region = r.region_id)"
_KEY = "concat_ws('--', {p}rule_id, coalesce({p}scope_space, ''), coalesce({p}scope_region, ''))"
_CHECK = """(NOT isnan(value) AND NOT isnan(threshold) AND CASE operator
  WHEN '>=' THEN value >= threshold WHEN '<=' THEN value <= threshold
  WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold END)"""
_TS = "(to_timestamp(0) + to_microseconds({us}))"
_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts) + "\n"


def _fanout_as_of() -> str:
    return f"""fan AS (
  SELECT r.space_id, r.region_id, r.ts, r.reading, v.rule_id, v.scope_space, v.scope_region
  FROM space_readings r JOIN rc_versions v ON v.is_active AND v.valid_from <= r.ts
    AND (v.valid_to IS NULL OR r.ts < v.valid_to) AND {_COVERS})"""


def _aggregates(source: str, width_us: int, carry: str = "") -> str:
    return f"""agg AS (
  SELECT rule_id, scope_space, scope_region, {carry}
    {_TS.format(us=f"(epoch_us(ts) // {width_us}) * {width_us}")} AS window_start,
    {_TS.format(us=f"(epoch_us(ts) // {width_us}) * {width_us} + {width_us}")} AS window_end,
    count(*) AS rows, count(reading) AS n, sum(reading) AS total,
    CASE WHEN count(reading) > 0 THEN sum(reading) / count(reading) END AS value,
    max(CASE WHEN reading IS NOT NULL THEN ts END) AS last_ts
  FROM {source} WHERE ts IS NOT NULL GROUP BY ALL)"""


def _alerts_as_of(width_us: int, check: str = _CHECK) -> str:
    return _with(
        _RULE_CHANGES,
        _fanout_as_of(),
        _aggregates("fan", width_us),
        f"""alerts AS (
  SELECT a.rule_id, a.scope_space, a.scope_region, {_KEY.format(p="a.")} AS alert_key, a.window_start, a.window_end,
         a.last_ts AS ts, a.value, a.n, v.operator, v.threshold
  FROM agg a JOIN rc_versions v ON v.is_active AND v.rule_id = a.rule_id
    AND v.valid_from < a.window_end AND (v.valid_to IS NULL OR a.window_end <= v.valid_to)
  WHERE a.n > 0)""",
    ) + f"SELECT * FROM alerts WHERE {check.replace('value', 'alerts.value').replace('threshold', 'alerts.threshold').replace('operator', 'alerts.operator')}"


def _alerts_snapshot(width_us: int) -> str:
    return _with(
        _RULE_CHANGES,
        f"""fan AS (
  SELECT r.space_id, r.region_id, r.ts, r.reading, v.rule_id, v.scope_space, v.scope_region, v.operator, v.threshold
  FROM space_readings r JOIN rc_current v ON {_COVERS})""",
        _aggregates("fan", width_us, carry="operator, threshold,"),
    ) + f"""SELECT rule_id, scope_space, scope_region, {_KEY.format(p="")} AS alert_key, window_start, window_end,
  last_ts AS ts, value, n, operator, threshold FROM agg WHERE n > 0 AND {_CHECK}"""


MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000

# ----------------------------------------------------------------- changelogs

VALID_FILTER_CHANGES_SQL = _with(_FILTER_CHANGES) + (
    "SELECT seq, region_id, filter_id, is_active, reason IS NULL AS valid, reason FROM fc_checked"
)
VALID_RULE_CHANGES_SQL = _with(_RULE_CHANGES) + "SELECT seq, rule_id, is_active, reason IS NULL AS valid, reason FROM rc_checked"
FLAT_FILTER_CHANGES_SQL = _with(_FILTER_CHANGES) + (
    "SELECT seq, region_id, filter_id, is_active, ts, filter_type, operator, operand FROM fc_flat"
)
FLAT_RULE_CHANGES_SQL = _with(_RULE_CHANGES) + """SELECT seq, rule_id, is_active, ts, scope_space, scope_region,
  CASE WHEN NOT has_d THEN NULL WHEN scope IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_sort(map_keys(scope)) END AS scope_keys,
  operator, threshold FROM rc_flat"""
CURRENT_FILTERS_SQL = _with(_FILTER_CHANGES) + (
    "SELECT region_id, filter_id, seq, ts, filter_type, operator, operand FROM fc_current"
)
CURRENT_RULES_SQL = _with(_RULE_CHANGES) + (
    f"SELECT rule_id, seq, ts, scope_space, scope_region, {_KEY.format(p='')} AS alert_key, operator, threshold FROM rc_current"
)
FILTER_VERSIONS_SQL = _with(_FILTER_CHANGES) + (
    "SELECT seq, region_id, filter_id, is_active, valid_from, valid_to, filter_type, operator, operand FROM fc_versions"
)
RULE_VERSIONS_SQL = _with(_RULE_CHANGES) + (
    "SELECT seq, rule_id, is_active, valid_from, valid_to, scope_space, scope_region, operator, threshold FROM rc_versions"
)
COMPACT_RULE_CHANGELOG_SQL = _with(_RULE_CHANGES) + """SELECT rule_id, seq, is_active, ts, scope_space, scope_region, operator, threshold
FROM (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY seq DESC) AS rk FROM rc_valid) WHERE rk = 1"""
INEFFECTIVE_FILTER_CHANGES_SQL = _with(
    _FILTER_CHANGES,
    """prev AS (SELECT *, lag(is_active) OVER w AS p_active, lag(filter_type) OVER w AS p_type, lag(operator) OVER w AS p_op,
  lag(operand) OVER w AS p_operand FROM fc_valid WINDOW w AS (PARTITION BY region_id, filter_id ORDER BY seq))""",
) + """SELECT seq, region_id, filter_id, CASE
  WHEN NOT is_active AND NOT coalesce(p_active, false) THEN 'unknown_delete'
  WHEN is_active AND coalesce(p_active, false) AND filter_type IS NOT DISTINCT FROM p_type
    AND operator IS NOT DISTINCT FROM p_op AND operand IS NOT DISTINCT FROM p_operand THEN 'same_as_current' END AS kind
FROM prev WHERE kind IS NOT NULL"""
INEFFECTIVE_RULE_CHANGES_SQL = _with(
    _RULE_CHANGES,
    """norm AS (SELECT *, CASE WHEN scope IS NULL THEN [] ELSE list_sort(map_entries(scope)) END AS entries FROM rc_valid)""",
    """prev AS (SELECT *, lag(is_active) OVER w AS p_active, lag(entries) OVER w AS p_entries, lag(operator) OVER w AS p_op,
  lag(threshold) OVER w AS p_thr FROM norm WINDOW w AS (PARTITION BY rule_id ORDER BY seq))""",
) + """SELECT seq, rule_id, CASE
  WHEN NOT is_active AND NOT coalesce(p_active, false) THEN 'unknown_delete'
  WHEN is_active AND coalesce(p_active, false) AND entries IS NOT DISTINCT FROM p_entries
    AND operator IS NOT DISTINCT FROM p_op AND threshold IS NOT DISTINCT FROM p_thr THEN 'same_as_current' END AS kind
FROM prev WHERE kind IS NOT NULL"""
COLLIDING_RULE_KEYS_SQL = _with(_RULE_CHANGES, f"cur AS (SELECT rule_id, {_KEY.format(p='')} AS alert_key FROM rc_current)") + (
    "SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, a.alert_key FROM cur a JOIN cur b ON a.alert_key = b.alert_key AND a.rule_id < b.rule_id"
)
REGION_FILTER_TIMELINE_SQL = _with(
    _FILTER_CHANGES,
    "cuts AS (SELECT DISTINCT region_id, valid_from AS t FROM fc_versions)",
    "iv AS (SELECT region_id, t, lead(t) OVER (PARTITION BY region_id ORDER BY t) AS t_end FROM cuts)",
    """sets AS (
  SELECT iv.region_id, iv.t, iv.t_end,
    coalesce(list_sort(list_distinct(list(v.filter_id) FILTER (WHERE v.filter_id IS NOT NULL))), CAST([] AS VARCHAR[])) AS ids
  FROM iv LEFT JOIN fc_versions v ON v.region_id = iv.region_id AND v.is_active AND v.valid_from <= iv.t
    AND (v.valid_to IS NULL OR iv.t < v.valid_to)
  GROUP BY iv.region_id, iv.t, iv.t_end)""",
    """runs AS (SELECT *, sum(CASE WHEN ids IS DISTINCT FROM prev_ids THEN 1 ELSE 0 END) OVER (PARTITION BY region_id ORDER BY t) AS grp
  FROM (SELECT *, lag(ids) OVER (PARTITION BY region_id ORDER BY t) AS prev_ids FROM sets))""",
) + """SELECT region_id, min(t) AS valid_from,
  CASE WHEN bool_or(t_end IS NULL) THEN NULL ELSE max(t_end) END AS valid_to, any_value(ids) AS filter_ids
FROM runs GROUP BY region_id, grp"""

# ----------------------------------------------------------------- filtering

METRICS_SQL = "SELECT sensor_id, region_id, ts, data_type, value FROM sensor_metrics"
READINGS_SQL = "SELECT space_id, region_id, ts, reading FROM space_readings"
PASSING_AS_OF_SQL = _with(_FILTER_CHANGES) + f"""SELECT m.sensor_id, m.region_id, m.ts, m.data_type, m.value FROM sensor_metrics m
WHERE NOT EXISTS (SELECT 1 FROM fc_versions f WHERE {_IN_FORCE_AT_M} AND NOT {_HOLDS})"""
PASSING_SNAPSHOT_SQL = _with(_FILTER_CHANGES) + f"""SELECT m.sensor_id, m.region_id, m.ts, m.data_type, m.value FROM sensor_metrics m
WHERE NOT EXISTS (SELECT 1 FROM fc_current f WHERE f.region_id = m.region_id AND NOT {_HOLDS})"""
PASSING_AS_OF_FINITE_TYPED_SQL = (
    "SELECT * FROM (" + PASSING_AS_OF_SQL + ") WHERE coalesce(isfinite(value) AND data_type IS NOT NULL, false)"
)
VALUE_AT_LEAST_20_SQL = METRICS_SQL + " WHERE NOT isnan(value) AND (value > 20 OR abs(value - 20) <= 0.001)"
AFTER_10_40_SQL = METRICS_SQL + " WHERE ((epoch_us(ts) // 1000) % 86400000) > 38400000"
CONDITION_TREE_SQL = METRICS_SQL + """ WHERE coalesce(
  ((CASE WHEN value IS NULL THEN NULL WHEN isnan(value) THEN false ELSE value > 18 OR abs(value - 18) <= 0.001 END)
   AND (CASE WHEN value IS NULL THEN NULL WHEN isnan(value) THEN false ELSE value < 26 OR abs(value - 26) <= 0.001 END))
  OR NOT (CASE WHEN ts IS NULL THEN NULL ELSE ((epoch_us(ts) // 1000) % 86400000) > 21600000 END), false)"""
FILTER_REJECTIONS_SQL = _with(
    _FILTER_CHANGES, "m AS (SELECT *, row_number() OVER () AS rid FROM sensor_metrics)"
) + f"""SELECT any_value(m.sensor_id) AS sensor_id, any_value(m.region_id) AS region_id, any_value(m.ts) AS ts,
  any_value(m.data_type) AS data_type, any_value(m.value) AS value, list_sort(list_distinct(list(f.filter_id))) AS failed_filters
FROM m JOIN fc_versions f ON {_IN_FORCE_AT_M} AND NOT {_HOLDS} GROUP BY m.rid"""
FILTER_PASS_RATES_SQL = _with(
    _FILTER_CHANGES,
    f"""judged AS (SELECT m.region_id, {_DAY.format(ts='m.ts')} AS day,
  NOT EXISTS (SELECT 1 FROM fc_versions f WHERE {_IN_FORCE_AT_M} AND NOT {_HOLDS}) AS passed FROM sensor_metrics m)""",
) + """SELECT region_id, day, count(*) AS metrics, count(*) FILTER (WHERE passed) AS passed,
  count(*) FILTER (WHERE NOT passed) AS dropped FROM judged GROUP BY ALL"""
FILTER_EFFECTIVENESS_SQL = _with(_FILTER_CHANGES) + f"""SELECT f.seq, f.region_id, f.filter_id,
  count(m.ts) AS evaluated, count(m.ts) FILTER (WHERE NOT {_HOLDS}) AS failed
FROM fc_versions f LEFT JOIN sensor_metrics m ON f.region_id = m.region_id AND f.valid_from <= m.ts
  AND (f.valid_to IS NULL OR m.ts < f.valid_to)
WHERE f.is_active GROUP BY f.seq, f.region_id, f.filter_id"""
UNFILTERED_REGIONS_SQL = _with(_FILTER_CHANGES) + """SELECT region_id, count(*) AS metrics FROM sensor_metrics m
WHERE NOT EXISTS (SELECT 1 FROM fc_valid f WHERE f.is_active AND f.region_id = m.region_id) GROUP BY region_id"""
FILTER_MODE_DIFFERENCES_SQL = _with(
    _FILTER_CHANGES,
    f"""judged AS (SELECT m.*,
  NOT EXISTS (SELECT 1 FROM fc_versions f WHERE {_IN_FORCE_AT_M} AND NOT {_HOLDS}) AS as_of_pass,
  NOT EXISTS (SELECT 1 FROM fc_current f WHERE f.region_id = m.region_id AND NOT {_HOLDS}) AS snapshot_pass
  FROM sensor_metrics m)""",
) + "SELECT sensor_id, region_id, ts, data_type, value, as_of_pass, snapshot_pass FROM judged WHERE as_of_pass <> snapshot_pass"

# ----------------------------------------------------------------- alerting

ALERTS_AS_OF_SQL = _alerts_as_of(MINUTE_US)
ALERTS_AS_OF_HOURLY_SQL = _alerts_as_of(HOUR_US)
ALERTS_SNAPSHOT_SQL = _alerts_snapshot(MINUTE_US)
ALERTS_OUTSIDE_TEN_PERCENT_SQL = _alerts_as_of(
    MINUTE_US,
    check="(NOT isnan(value) AND NOT isnan(threshold) AND (value < threshold - abs(threshold) * 0.1 OR value > threshold + abs(threshold) * 0.1))",
)
RULE_VERSIONS_AT_CLOSE_SQL = _with(
    _RULE_CHANGES,
    f"""fan AS (
  SELECT v.rule_id, v.scope_space, v.scope_region, v.seq, v.operator, v.threshold, r.reading,
    {_TS.format(us=f"(epoch_us(r.ts) // {MINUTE_US}) * {MINUTE_US}")} AS window_start
  FROM (SELECT DISTINCT * FROM reading_arrivals) r JOIN rc_versions v ON v.is_active AND v.valid_from <= r.ts
    AND (v.valid_to IS NULL OR r.ts < v.valid_to) AND {_COVERS}
  WHERE r.reading IS NOT NULL),
sums AS (SELECT *, avg(reading) OVER w AS value FROM fan WINDOW w AS (PARTITION BY rule_id, scope_space, scope_region, window_start)),
scoped AS (
  SELECT rule_id, scope_space, scope_region, window_start, seq AS scoped_seq, operator AS scoped_operator,
    threshold AS scoped_threshold, count(*) AS readings, any_value(value) AS value FROM sums GROUP BY ALL),
judged AS (
  SELECT s.*, v.seq AS judged_seq, v.operator, v.threshold, v.scope_space AS judged_space, v.scope_region AS judged_region
  FROM scoped s JOIN rc_versions v ON v.is_active AND v.rule_id = s.rule_id
    AND v.valid_from < s.window_start + INTERVAL 1 MINUTE AND (v.valid_to IS NULL OR s.window_start + INTERVAL 1 MINUTE <= v.valid_to))""",
) + f"""SELECT rule_id, scope_space, scope_region, window_start, scoped_seq, scoped_operator, scoped_threshold, readings,
  judged_seq, operator AS judged_operator, threshold AS judged_threshold, judged_space, judged_region, value,
  scoped_seq <> judged_seq AS changed FROM judged WHERE {_CHECK}"""
RULE_SCOPE_FANOUT_SQL = _with(_RULE_CHANGES, _fanout_as_of()) + (
    f"SELECT space_id, region_id, ts, reading, rule_id, scope_space, scope_region, {_KEY.format(p='')} AS alert_key FROM fan"
)
RULE_WINDOW_AGGREGATES_SQL = _with(_RULE_CHANGES, _fanout_as_of(), _aggregates("fan", MINUTE_US)) + (
    "SELECT rule_id, scope_space, scope_region, window_start, window_end, n, total, value, last_ts FROM agg"
)
CURRENT_RULE_WINDOW_AGGREGATES_SQL = _with(
    _RULE_CHANGES,
    f"""fan AS (SELECT r.*, v.rule_id, v.scope_space, v.scope_region FROM space_readings r JOIN rc_current v ON {_COVERS})""",
    _aggregates("fan", MINUTE_US),
) + "SELECT rule_id, scope_space, scope_region, window_start, window_end, n, total, value, last_ts FROM agg"
UNMATCHED_READINGS_SQL = _with(_RULE_CHANGES) + f"""SELECT r.space_id, r.region_id, r.ts, r.reading FROM space_readings r
WHERE NOT EXISTS (SELECT 1 FROM rc_versions v WHERE v.is_active AND v.valid_from <= r.ts
  AND (v.valid_to IS NULL OR r.ts < v.valid_to) AND {_COVERS})"""
SPACE_REGION_MINUTE_STATS_SQL = f"""SELECT space_id, region_id,
  {_TS.format(us=f"(epoch_us(ts) // {MINUTE_US}) * {MINUTE_US}")} AS window_start,
  count(*) AS rows, count(reading) AS n, sum(reading) AS total, max(CASE WHEN reading IS NOT NULL THEN ts END) AS last_ts
FROM space_readings WHERE ts IS NOT NULL GROUP BY ALL"""
RULE_BACKTEST_SQL = f"""SELECT {_TS.format(us=f"(epoch_us(ts) // {MINUTE_US}) * {MINUTE_US}")} AS window_start,
  {_TS.format(us=f"(epoch_us(ts) // {MINUTE_US}) * {MINUTE_US} + {MINUTE_US}")} AS window_end,
  max(CASE WHEN reading IS NOT NULL THEN ts END) AS ts, sum(reading) / count(reading) AS value, count(reading) AS n
FROM space_readings WHERE ts IS NOT NULL AND space_id = 'bldg-campus-hq'
GROUP BY ALL HAVING count(reading) > 0 AND NOT isnan(sum(reading) / count(reading)) AND sum(reading) / count(reading) >= 30"""


def _over_alerts(select: str) -> str:
    return "WITH al AS (" + ALERTS_AS_OF_SQL + ")\n" + select


ALERT_COUNTS_BY_RULE_DAY_SQL = _over_alerts(
    f"SELECT rule_id, {_DAY.format(ts='window_start')} AS day, count(*) AS alerts, CAST(sum(n) AS BIGINT) AS readings FROM al GROUP BY ALL"
)
ALERT_EPISODES_SQL = _over_alerts("""SELECT rule_id, scope_space, scope_region, min(window_start) AS episode_start,
  max(window_end) AS episode_end, count(*) AS windows, max(value) AS max_value, min(value) AS min_value
FROM (SELECT *, sum(CASE WHEN prev_end IS NOT DISTINCT FROM window_start THEN 0 ELSE 1 END)
        OVER (PARTITION BY rule_id, scope_space, scope_region ORDER BY window_start) AS ep
      FROM (SELECT *, lag(window_end) OVER (PARTITION BY rule_id, scope_space, scope_region ORDER BY window_start) AS prev_end FROM al))
GROUP BY rule_id, scope_space, scope_region, ep""")
FIRST_ALERT_PER_RULE_SQL = _over_alerts("""SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY rule_id
  ORDER BY window_start, scope_space NULLS FIRST, scope_region NULLS FIRST) AS rk FROM al) WHERE rk = 1""")
TOP_ALERTING_KEYS_SQL = _over_alerts("""SELECT alert_key, alerts, CAST(rk AS INTEGER) AS rank FROM (
  SELECT alert_key, count(*) AS alerts, row_number() OVER (ORDER BY count(*) DESC, alert_key) AS rk FROM al GROUP BY alert_key)
WHERE rk <= 20""")
ALERT_MODE_DIFFERENCES_SQL = (
    "WITH a AS (" + ALERTS_AS_OF_SQL + "), s AS (" + ALERTS_SNAPSHOT_SQL + """)
SELECT coalesce(a.rule_id, s.rule_id) AS rule_id,
  CASE WHEN a.rule_id IS NOT NULL THEN a.scope_space ELSE s.scope_space END AS scope_space,
  CASE WHEN a.rule_id IS NOT NULL THEN a.scope_region ELSE s.scope_region END AS scope_region,
  coalesce(a.window_start, s.window_start) AS window_start,
  CASE WHEN a.rule_id IS NOT NULL THEN 'as_of' ELSE 'snapshot' END AS mode, coalesce(a.value, s.value) AS value
FROM a FULL OUTER JOIN s ON a.rule_id = s.rule_id AND a.scope_space IS NOT DISTINCT FROM s.scope_space
  AND a.scope_region IS NOT DISTINCT FROM s.scope_region AND a.window_start = s.window_start
WHERE a.rule_id IS NULL OR s.rule_id IS NULL"""
)
EPISODE_STARTS_SNAPSHOT_SQL = "WITH al AS (" + ALERTS_SNAPSHOT_SQL + """)
SELECT * FROM al WHERE NOT EXISTS (SELECT 1 FROM al b WHERE b.rule_id = al.rule_id AND b.window_end = al.window_start
  AND b.scope_space IS NOT DISTINCT FROM al.scope_space AND b.scope_region IS NOT DISTINCT FROM al.scope_region)"""
ALERT_CONTRIBUTIONS_BY_ROOM_SQL = "WITH al AS (" + ALERTS_AS_OF_SQL + "), fo AS (" + RULE_SCOPE_FANOUT_SQL + """)
SELECT al.rule_id, al.scope_space, al.scope_region, al.window_start, fo.space_id, fo.region_id, count(*) AS n, avg(fo.reading) AS value,
  al.n AS alert_n, al.value AS alert_value, al.operator, al.threshold
FROM al JOIN fo ON fo.rule_id = al.rule_id AND fo.ts >= al.window_start AND fo.ts < al.window_end AND fo.reading IS NOT NULL
  AND fo.scope_space IS NOT DISTINCT FROM al.scope_space AND fo.scope_region IS NOT DISTINCT FROM al.scope_region
GROUP BY ALL"""
RULE_MATCH_STATS_SQL = (
    "WITH al AS (" + ALERTS_AS_OF_SQL + "), ag AS (" + RULE_WINDOW_AGGREGATES_SQL + "), fo AS (" + RULE_SCOPE_FANOUT_SQL + "),\n"
    + _RULE_CHANGES.strip().rstrip(",")
    + """
SELECT ids.rule_id,
  coalesce((SELECT count(*) FROM fo WHERE fo.rule_id = ids.rule_id), 0) AS matched_rows,
  coalesce((SELECT count(*) FROM ag WHERE ag.rule_id = ids.rule_id AND ag.n > 0), 0) AS windows,
  coalesce((SELECT count(*) FROM al WHERE al.rule_id = ids.rule_id), 0) AS alerts,
  (SELECT min(window_start) FROM al WHERE al.rule_id = ids.rule_id) AS first_alert,
  (SELECT max(window_start) FROM al WHERE al.rule_id = ids.rule_id) AS last_alert
FROM (SELECT DISTINCT rule_id FROM rc_versions WHERE is_active) ids"""
)
OVERLAPPING_RULE_PAIRS_SQL = _with(_RULE_CHANGES) + f"""SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS shared_rows
FROM space_readings r JOIN rc_current a ON {_COVERS.replace('v.', 'a.')} JOIN rc_current b ON {_COVERS.replace('v.', 'b.')}
WHERE a.rule_id < b.rule_id AND r.ts IS NOT NULL GROUP BY a.rule_id, b.rule_id"""

RULE_CHANGE_IMPACT_SQL = _with(
    _RULE_CHANGES,
    """edits AS (SELECT *, lag(seq) OVER w AS previous_seq FROM rc_versions WINDOW w AS (PARTITION BY rule_id ORDER BY ts, seq)),
judges AS (
  SELECT e.seq AS edit, true AS is_new, e.valid_from, e.valid_to, j.scope_space, j.scope_region, j.operator, j.threshold
  FROM edits e JOIN rc_versions j ON j.seq = e.seq WHERE j.is_active
  UNION ALL
  SELECT e.seq, false, e.valid_from, e.valid_to, j.scope_space, j.scope_region, j.operator, j.threshold
  FROM edits e JOIN rc_versions j ON j.seq = e.previous_seq WHERE j.is_active)""",
    f"""averages AS (
  SELECT v.edit, v.is_new, v.operator, v.threshold, epoch_us(r.ts) // {MINUTE_US} AS minute, avg(r.reading) AS value
  FROM judges v JOIN space_readings r ON v.valid_from <= r.ts AND (v.valid_to IS NULL OR r.ts < v.valid_to) AND {_COVERS}
  WHERE r.reading IS NOT NULL GROUP BY ALL)""",
    f"fired AS (SELECT edit, minute, bool_or(is_new) AS n, bool_or(NOT is_new) AS o FROM averages WHERE {_CHECK} GROUP BY ALL)",
) + """SELECT e.seq, e.rule_id, e.valid_from, e.previous_seq, count(*) FILTER (WHERE n AND o) AS kept,
  count(*) FILTER (WHERE n AND NOT o) AS gained, count(*) FILTER (WHERE o AND NOT n) AS lost
FROM edits e LEFT JOIN fired f ON f.edit = e.seq GROUP BY e.seq, e.rule_id, e.valid_from, e.previous_seq"""
# Proposals without the numbers and names they are given.
ROOM_THRESHOLDS_SQL = _with(
    _RULE_CHANGES,
    f"""averages AS (
  SELECT space_id, region_id, avg(reading) AS value FROM space_readings
  WHERE ts IS NOT NULL AND reading IS NOT NULL AND space_id IS NOT NULL AND region_id IS NOT NULL
  GROUP BY space_id, region_id, epoch_us(ts) // {MINUTE_US} HAVING NOT isnan(avg(reading)))""",
    "sizes AS (SELECT space_id, region_id, count(*) AS windows FROM averages GROUP BY ALL)",
    """exceeded AS (SELECT *, rank() OVER (PARTITION BY space_id, region_id ORDER BY value DESC) - 1 AS above FROM averages)""",
) + """SELECT e.space_id AS scope_space, e.region_id AS scope_region, '>' AS operator, min(e.value) AS threshold, s.windows
FROM exceeded e JOIN sizes s USING (space_id, region_id)
WHERE e.above * 100 <= s.windows AND NOT EXISTS (
  SELECT 1 FROM rc_current c WHERE c.scope_space = e.space_id AND c.scope_region = e.region_id)
GROUP BY ALL"""

# ----------------------------------------------------------------- quality

DUPLICATE_METRIC_ROWS_SQL = """SELECT sensor_id, region_id, ts, data_type, value, count(*) AS copies FROM sensor_metrics
GROUP BY ALL HAVING count(*) >= 2"""
DUPLICATE_SPACE_READINGS_SQL = """SELECT space_id, region_id, ts, reading, count(*) AS copies FROM space_readings
GROUP BY ALL HAVING count(*) >= 2"""
METRIC_QUALITY_SQL = f"""SELECT sensor_id, day, CAST(sum(c) AS BIGINT) AS rows,
  CAST(coalesce(sum(c) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS null_value,
  CAST(coalesce(sum(c) FILTER (WHERE isnan(value)), 0) AS BIGINT) AS nan_value,
  CAST(coalesce(sum(c) FILTER (WHERE isinf(value)), 0) AS BIGINT) AS inf_value,
  CAST(coalesce(sum(c) FILTER (WHERE region_id IS NULL), 0) AS BIGINT) AS null_region, CAST(sum(c - 1) AS BIGINT) AS repeated_rows
FROM (SELECT sensor_id, region_id, ts, data_type, value, {_DAY.format(ts='ts')} AS day, count(*) AS c FROM sensor_metrics GROUP BY ALL)
GROUP BY sensor_id, day"""

_PARSED_MESSAGES = r"""
msgs AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY bus_partition, bus_offset) AS rn_ FROM metric_messages) WHERE rn_ = 1),
body AS (SELECT *, regexp_replace(payload, '^\x{FEFF}', '') AS b FROM msgs),
valid AS (SELECT *, CASE WHEN coalesce(json_valid(b), false) THEN b END AS j FROM body),
typed AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM valid),
fields AS (SELECT *,
  json_type(j, '$.sensorID') AS sid_t, json_extract_string(j, '$.sensorID') AS sid,
  json_type(j, '$.timestamp') AS ts_t, json_extract_string(j, '$.timestamp') AS ts_s,
  json_type(j, '$.value') AS v_t FROM typed),
parsed AS (SELECT *,
  CASE WHEN ts_t IN ('BIGINT', 'UBIGINT') THEN to_timestamp(0) + to_milliseconds(CAST(ts_s AS BIGINT))
       WHEN ts_t = 'VARCHAR' AND regexp_matches(ts_s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|\+00:00)$')
         THEN TRY_CAST(ts_s AS TIMESTAMPTZ) END AS ts_v,
  CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT is_obj THEN 'malformed_json'
       WHEN sid_t IS DISTINCT FROM 'VARCHAR' OR sid = '' THEN 'no_sensor_id'
       WHEN NOT (ts_t IN ('BIGINT', 'UBIGINT') OR (ts_t = 'VARCHAR' AND regexp_matches(ts_s,
         '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|\+00:00)$'))) OR ts_t IS NULL THEN 'bad_timestamp'
       WHEN v_t IS NOT NULL AND v_t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_value' END AS reason
  FROM fields)
"""
QUARANTINED_MESSAGES_SQL = _with(_PARSED_MESSAGES) + (
    "SELECT bus_partition, bus_offset, reason, payload, published_at FROM parsed WHERE reason IS NOT NULL"
)
ACCEPTED_MESSAGES_SQL = _with(_PARSED_MESSAGES) + """SELECT bus_partition, bus_offset, sid AS sensor_id,
  json_extract_string(j, '$.regionID') AS region_id, ts_v AS ts, json_extract_string(j, '$.dataType') AS data_type,
  CASE WHEN v_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value, published_at
FROM parsed WHERE reason IS NULL"""
SENSORS_IN_SEVERAL_REGIONS_SQL = f"""SELECT sensor_id, {_DAY.format(ts='ts')} AS day, list_sort(list_distinct(list(region_id))) AS regions,
  count(*) AS metrics FROM sensor_metrics WHERE region_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT region_id) > 1"""
PASSING_MESSAGES_SQL = _with(_FILTER_CHANGES) + f"""SELECT m.* FROM ({ACCEPTED_MESSAGES_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM fc_versions f WHERE {_IN_FORCE_AT_M} AND NOT {_HOLDS})"""
