"""Jobs over raw telemetry: ingest, per-reading rules, wide and scaled tables, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.channels import CHANNELS
from ..functions.exprs import parse_event_date
from ..operators import sequences as seq
from ..operators import telemetry as tel
from ..sources.schemas import MAINTENANCE_LOGS
from .context import FleetContext

CLEAN_SCHEMA_COLUMNS = tel.CLEAN_COLUMNS


def sensor_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed, de-duplicated readings.

    Every raw reading is written once with its parsed time and drop reason; the kept ones are
    the result, the others the quarantine. A one-row report counts the rows per reason.
    """
    ctx = FleetContext.of(spark, data_dir)
    ctx.store("sensor_ingest").replace("ingest_report", tel.ingest_counts(ctx.readings()))
    return ctx.clean()


def quarantined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings that :func:`sensor_readings_ingest` drops, with their reason."""
    return tel.quarantine(FleetContext.of(spark, data_dir).readings()).drop("outcome", "event_time")


def tag_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's engineering unit, and whether the stored unit disagrees."""
    return tel.tag_units(FleetContext.of(spark, data_dir).fleet.sensor_data)


def flag_sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's health flag recomputed from channel minimums, beside the recorder's flag."""
    return tel.flag_sensor_health(FleetContext.of(spark, data_dir).fleet.sensor_data)


def channel_series(spark: SparkSession, data_dir: str, channel: str = "oil_press") -> DataFrame:
    """One channel's values over time per component (readings at one time averaged)."""
    return tel.channel_series(FleetContext.of(spark, data_dir).clean(), channel)


def channel_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate 1st, 50th and 99th percentile of every channel."""
    return tel.channel_value_quantiles(FleetContext.of(spark, data_dir).clean())


def match_failure_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings that trip a failure-mode rule's threshold on their channel."""
    ctx = FleetContext.of(spark, data_dir)
    return tel.match_failure_rules(ctx.clean(), ctx.fleet.failure_mode_rules)


def sensor_health_overview(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01") -> DataFrame:
    """Per component and channel: readings, flagged share, outliers, calibration and status."""
    ctx = FleetContext.of(spark, data_dir)
    return tel.sensor_health_overview(ctx.clean(), ctx.fleet.sensor_calibration, as_of)


def maintenance_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance logs with event dates as calendar dates (NULL when unparseable).
    Writes the normalized table and a report of how many dates became NULL."""
    ctx = FleetContext.of(spark, data_dir)
    store = ctx.store("maintenance_ingest")
    logs = ctx.fleet.maintenance_logs
    normalized = logs.withColumn("event_date", parse_event_date("event_date")).select(
        *[f.name for f in MAINTENANCE_LOGS.fields])
    store.replace("maintenance_logs", normalized)
    out = store.read("maintenance_logs")
    store.replace("ingest_report", out.agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_if(F.col("event_date").isNull()).alias("null_dates")))
    return out


def wide_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings pivoted to one row per component and time, gaps filled. The wide
    table is written once per application for reuse by scaling, windows and features."""
    return FleetContext.of(spark, data_dir).wide().select("component_id", "event_time", *CHANNELS)


def scaled_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled wide telemetry; the per-channel ranges are stored for scoring."""
    return FleetContext.of(spark, data_dir).scaled().select("component_id", "event_time", *CHANNELS)


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-step labelled windows; y_max is kept in the job folder for unscaling."""
    ctx = FleetContext.of(spark, data_dir)
    store = ctx.derived
    if not store.exists("label_scale"):
        store.replace("label_scale", spark.createDataFrame([(ctx.y_max(),)], "y_max double"))
    return ctx.windows()


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling ten-row mean and sample deviation of every channel per component."""
    return seq.rolling_features(FleetContext.of(spark, data_dir).wide())


def window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train or test side of every training window (seeded, repeatable).

    The side follows from a window's component and end time, so the windows aren't made for it."""
    ctx = FleetContext.of(spark, data_dir)
    return seq.window_split(seq.window_keys(ctx.wide(), ctx.fleet.components))


def last_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest step of each labelled window as the forest's feature vector."""
    return FleetContext.of(spark, data_dir).features()


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw readings to labelled windows, in one row."""
    ctx = FleetContext.of(spark, data_dir)
    counts = tel.ingest_counts(ctx.readings())
    wide = ctx.wide().agg(F.count(F.lit(1)).alias("wide_rows"))
    keys = seq.window_keys(ctx.wide(), ctx.fleet.components)
    win = keys.agg(F.count(F.lit(1)).alias("windows"), F.count_distinct("component_id").alias("components"))
    # Three one-row aggregates; their nine numbers are combined on the driver.
    row = {**counts.first().asDict(), **wide.first().asDict(), **win.first().asDict()}
    cols = ["rows_in", "no_component", "bad_time", "bad_channel", "duplicates", "rows_kept",
            "wide_rows", "windows", "components"]
    return spark.createDataFrame([tuple(int(row[c]) for c in cols)],
                                 ", ".join(f"{c} bigint" for c in cols))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, over tables registered as
# views under their own names. Tests run both and compare.
# ---------------------------------------------------------------------------------------
_CH = CHANNELS
_CH_LIST = ", ".join(f"'{c}'" for c in _CH)

CLEAN_READINGS_CTE = rf"""
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp,
      '\d{{4}}-\d{{2}}-\d{{2}}[ T]([01]\d|2[0-3]):\d{{2}}:\d{{2}}(\.\d+)?')
    THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
  FROM sensor_data),
clean AS (
  SELECT sensor_id, component_id, tail_number, parameter,
         CASE WHEN isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) THEN NULL ELSE value END AS value, unit, sensor_health, event_time
  FROM parsed
  WHERE component_id IS NOT NULL AND event_time IS NOT NULL AND parameter IN ({_CH_LIST})
  QUALIFY row_number() OVER (PARTITION BY component_id, event_time, parameter ORDER BY sensor_id) = 1)"""

CLEAN_READINGS_SQL = f"WITH {CLEAN_READINGS_CTE} SELECT * FROM clean"

_PIVOT = ",\n  ".join(f"avg(value) FILTER (WHERE parameter = '{c}') AS {c}" for c in _CH)
_FILL = ",\n  ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY component_id ORDER BY event_time "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER "
    f"(PARTITION BY component_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND "
    f"UNBOUNDED FOLLOWING)) AS {c}" for c in _CH)
_ALL_SET = " AND ".join(f"{c} IS NOT NULL" for c in _CH)

WIDE_TELEMETRY_CTE = f"""{CLEAN_READINGS_CTE},
piv AS (SELECT component_id, event_time,
  {_PIVOT}
  FROM clean WHERE value IS NOT NULL GROUP BY component_id, event_time),
filled AS (SELECT component_id, event_time,
  {_FILL}
  FROM piv),
wide AS (SELECT * FROM filled WHERE {_ALL_SET})"""

WIDE_TELEMETRY_SQL = f"WITH {WIDE_TELEMETRY_CTE} SELECT * FROM wide"

_RANGES = ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in _CH)
_SCALE = ",\n  ".join(f"CASE WHEN {c}_hi = {c}_lo THEN 0.0 ELSE ({c} - {c}_lo) / ({c}_hi - {c}_lo) END AS {c}"
                      for c in _CH)
SCALED_TELEMETRY_CTE = f"""{WIDE_TELEMETRY_CTE},
ranges AS (SELECT {_RANGES} FROM wide),
scaled AS (SELECT component_id, event_time,
  {_SCALE}
  FROM wide, ranges)"""

SCALED_TELEMETRY_SQL = f"WITH {SCALED_TELEMETRY_CTE} SELECT * FROM scaled"

_STEP = "[" + ", ".join(_CH) + "]"
TRAINING_WINDOWS_CTE = f"""{SCALED_TELEMETRY_CTE},
ymax AS (SELECT coalesce(nullif(max(remaining_useful_life), 0), 1) AS y_max FROM components),
seqs AS (SELECT component_id, event_time AS end_time,
    list({_STEP}) OVER (PARTITION BY component_id ORDER BY event_time
                        ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sequence,
    row_number() OVER (PARTITION BY component_id ORDER BY event_time) AS pos
  FROM scaled),
windows AS (SELECT s.component_id, s.end_time, s.sequence, c.remaining_useful_life / y.y_max AS label
  FROM seqs s JOIN components c ON c.component_id = s.component_id, ymax y
  WHERE s.pos >= 10 AND c.remaining_useful_life IS NOT NULL)"""

TRAINING_WINDOWS_SQL = f"WITH {TRAINING_WINDOWS_CTE} SELECT * FROM windows"

LAST_STEP_FEATURES_SQL = f"""WITH {TRAINING_WINDOWS_CTE}
SELECT component_id, end_time, sequence[10] AS features, label FROM windows
WHERE label IS NOT NULL AND NOT isnan(CAST(CAST(label AS VARCHAR) AS DOUBLE))"""

WINDOW_SPLIT_SQL = f"""WITH {TRAINING_WINDOWS_CTE}
SELECT component_id, end_time,
  CASE WHEN ('0x' || substr(md5('42|' || component_id::VARCHAR || '|' || epoch_us(end_time)::VARCHAR), 1, 8))::BIGINT
            < {int(0.2 * 2 ** 32)} THEN 'test' ELSE 'train' END AS split
FROM windows"""

_ROLL = ",\n  ".join(
    f"avg({c}) OVER w AS {c}_mean_10, stddev_samp({c}) OVER w AS {c}_std_10" for c in _CH)
ROLLING_FEATURES_SQL = f"""WITH {WIDE_TELEMETRY_CTE}
SELECT * EXCLUDE (pos) FROM (
  SELECT component_id, event_time,
  {_ROLL},
  row_number() OVER (PARTITION BY component_id ORDER BY event_time) AS pos
  FROM wide
  WINDOW w AS (PARTITION BY component_id ORDER BY event_time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
WHERE pos >= 10"""

SENSOR_READINGS_INGEST_SQL = CLEAN_READINGS_SQL

CHANNEL_SERIES_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT component_id, event_time, avg(value) AS value FROM clean
WHERE parameter = 'oil_press' AND value IS NOT NULL GROUP BY component_id, event_time"""

CLEANING_REPORT_SQL = f"""WITH {TRAINING_WINDOWS_CTE},
cls AS (SELECT CASE WHEN component_id IS NULL THEN 'no_component'
                    WHEN event_time IS NULL THEN 'bad_time'
                    WHEN parameter IS NULL OR parameter NOT IN ({_CH_LIST}) THEN 'bad_channel'
                    WHEN row_number() OVER (PARTITION BY component_id, event_time, parameter ORDER BY sensor_id) > 1
                      AND component_id IS NOT NULL AND event_time IS NOT NULL
                      AND parameter IN ({_CH_LIST}) THEN 'duplicate' END AS reason
        FROM parsed)
SELECT (SELECT count(*) FROM parsed) AS rows_in,
  (SELECT count(*) FROM cls WHERE reason = 'no_component') AS no_component,
  (SELECT count(*) FROM cls WHERE reason = 'bad_time') AS bad_time,
  (SELECT count(*) FROM cls WHERE reason = 'bad_channel') AS bad_channel,
  (SELECT count(*) FROM cls WHERE reason = 'duplicate') AS duplicates,
  (SELECT count(*) FROM clean) AS rows_kept,
  (SELECT count(*) FROM wide) AS wide_rows,
  (SELECT count(*) FROM windows) AS windows,
  (SELECT count(DISTINCT component_id) FROM windows) AS components"""

TAG_UNITS_SQL = """
SELECT sensor_id, parameter, unit, stored_unit, stored_unit IS NULL OR stored_unit <> unit AS unit_mismatch
FROM (SELECT sensor_id, parameter, unit AS stored_unit,
        CASE WHEN parameter IN ('cht', 'oil_temp') THEN '°C' WHEN parameter = 'fuel_flow' THEN 'gph'
             WHEN parameter = 'rpm' THEN 'rpm' WHEN parameter = 'bus_voltage' THEN 'volts'
             WHEN parameter = 'alternator_current' THEN 'amps' ELSE 'psi' END AS unit
      FROM sensor_data)"""

_THRESHOLD = """CASE parameter WHEN 'cht' THEN 100 WHEN 'rpm' THEN 1000 WHEN 'manifold_press' THEN 25
  WHEN 'bus_voltage' THEN 11 WHEN 'alternator_current' THEN 15 WHEN 'hyd_press' THEN 40
  WHEN 'brake_press' THEN 50 WHEN 'oil_press' THEN 30 WHEN 'oil_temp' THEN 90 ELSE 20 END"""
HEALTH_FLAG_SQL = f"CASE WHEN value IS NOT NULL AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) AND value >= {_THRESHOLD} THEN 0 ELSE 1 END"

FLAG_SENSOR_HEALTH_SQL = f"""
SELECT sensor_id, value, sensor_health AS reported, {HEALTH_FLAG_SQL} AS sensor_health,
       sensor_health IS NULL OR sensor_health <> {HEALTH_FLAG_SQL} AS disagrees
FROM sensor_data"""

MATCH_FAILURE_RULES_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT c.sensor_id, r.rule_id, c.component_id, c.event_time, r.failure_mode, c.value,
       r.threshold_value, r.operator
FROM clean c JOIN failure_mode_rules r ON c.parameter = r.sensor_parameter
WHERE c.value IS NOT NULL AND r.threshold_value IS NOT NULL AND CASE r.operator
  WHEN '<' THEN c.value < r.threshold_value WHEN '<=' THEN c.value <= r.threshold_value
  WHEN '>' THEN c.value > r.threshold_value WHEN '>=' THEN c.value >= r.threshold_value
  WHEN '=' THEN c.value = r.threshold_value WHEN '!=' THEN c.value <> r.threshold_value
  ELSE false END"""

SENSOR_HEALTH_OVERVIEW_SQL = f"""WITH {CLEAN_READINGS_CTE},
stats AS (SELECT component_id, parameter, count(*) AS readings, sum({HEALTH_FLAG_SQL}) AS flagged,
                 avg(value) AS mu, stddev_samp(value) AS sd, count(value) AS n
          FROM clean GROUP BY component_id, parameter),
outl AS (SELECT c.component_id, c.parameter, count(*) FILTER (WHERE abs(c.value - s.mu) > 3 * s.sd) AS outliers
         FROM clean c JOIN stats s USING (component_id, parameter)
         WHERE c.value IS NOT NULL AND s.n >= 2 GROUP BY c.component_id, c.parameter),
cal AS (SELECT DISTINCT ON (component_id, parameter) component_id, parameter, calibration_date, next_due_date
        FROM sensor_calibration)
SELECT s.component_id, s.parameter, s.readings, s.flagged::BIGINT AS flagged,
       coalesce(o.outliers, 0) AS outliers, cal.calibration_date, cal.next_due_date,
       CASE WHEN s.flagged / s.readings >= 0.5 THEN 'faulty'
            WHEN s.flagged / s.readings >= 0.1 OR coalesce(cal.next_due_date < DATE '2026-07-01', false) THEN 'degraded'
            ELSE 'healthy' END AS health_status
FROM stats s LEFT JOIN outl o USING (component_id, parameter) LEFT JOIN cal USING (component_id, parameter)"""

MAINTENANCE_LOG_INGEST_SQL = r"""
SELECT log_id, tail_number, component_id,
  CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(event_date AS DATE)
       WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):\d{2}:\d{2}(\.\d+)?')
         THEN CAST(try_cast(event_date AS TIMESTAMP) AS DATE) END AS event_date,
  event_type, description, technician, cost
FROM maintenance_logs"""
