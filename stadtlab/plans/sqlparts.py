"""SQL building blocks (DuckDB dialect) that restate the cleaning rules, for the reference SQL of
the jobs. Each constant is one SELECT over a landed table, used as a common table expression."""

from __future__ import annotations

AIR_MEASURE_LIST = (
    "pm10, pm2_5, carbon_monoxide, carbon_dioxide, nitrogen_dioxide, sulphur_dioxide, ozone, "
    "aerosol_optical_depth, dust, uv_index, uv_index_clear_sky, ammonia, methane"
)
DECIMAL_TEXT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def decimal_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_TEXT}') THEN TRY_CAST({expr} AS DOUBLE) END"


def rounded_mean_sql(expr: str, digits: int = 2) -> str:
    """Mean rounded half away from zero from the exact mean, in integer arithmetic."""
    micro = f"CAST(SUM(CAST({expr} AS DECIMAL(24,6))) * 1000000 AS HUGEINT)"
    n = f"COUNT({expr})"
    unit = 10 ** (6 - digits)
    return (
        f"(CASE WHEN {n} > 0 THEN sign({micro}) * ((2 * abs({micro}) + {n} * {unit}) // (2 * {n} * {unit})) "
        f"/ {10 ** digits}.0 END)"
    )


def rounded_sum_sql(expr: str, digits: int = 2) -> str:
    """Sum rounded half away from zero."""
    micro = f"CAST(SUM(CAST({expr} AS DECIMAL(24,6))) * 1000000 AS HUGEINT)"
    unit = 10 ** (6 - digits)
    return f"(sign({micro}) * ((2 * abs({micro}) + {unit}) // (2 * {unit})) / {10 ** digits}.0)"


# Cleaned weather rows: files from 2020 on, quotes stripped, offset dropped, units cleaned, bounded values.
CLEAN_WEATHER_SQL = f"""
SELECT source_file, year, Datum, Standort, Parameter, Intervall, Einheit,
       CASE WHEN v BETWEEN -1e6 AND 1e6 THEN v END AS Wert, Status
FROM (
  SELECT trim(source_file, '"') AS source_file,
         CASE WHEN regexp_matches(trim(source_file, '"'), '_[0-9]{{4}}\\.csv$')
              THEN CAST(regexp_extract(trim(source_file, '"'), '_([0-9]{{4}})\\.csv$', 1) AS INTEGER) END AS year,
         TRY_CAST(split_part(trim(Datum, '"'), '+', 1) AS TIMESTAMP) AS Datum,
         trim(Standort, '"') AS Standort, trim(Parameter, '"') AS Parameter, trim(Intervall, '"') AS Intervall,
         regexp_replace(trim(Einheit, '"'), '[^\\p{{L}}\\p{{N}}_\\s]', '', 'g') AS Einheit,
         {decimal_sql("trim(Wert, '" + '"' + "')")} AS v,
         trim(Status, '"') AS Status
  FROM weather_readings
) WHERE year >= 2020
"""

# Typed hourly air rows from the all-text CSV rows.
TYPED_AIR_SQL = f"""
SELECT CASE WHEN regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(time AS TIMESTAMP) END AS time,
       {", ".join(decimal_sql(m.strip()) + " AS " + m.strip() for m in AIR_MEASURE_LIST.split(","))},
       {decimal_sql("latitude")} AS latitude, {decimal_sql("longitude")} AS longitude,
       source_file
FROM aq_hourly_raw
"""

# Traffic rows with a parsable hour stamp: exactly YYYY-MM-DDTHH:MM:SS naming a real date and time.
PARSED_TRAFFIC_SQL = """
SELECT *, CAST(ts AS DATE) AS day FROM (
  SELECT *, CASE WHEN regexp_full_match(MessungDatZeit, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 THEN TRY_CAST(MessungDatZeit AS TIMESTAMP) END AS ts
  FROM traffic_counts
) WHERE ts IS NOT NULL
"""


def _num(c: str) -> str:
    return decimal_sql(f"NULLIF({c}, '')")


# Every typed column of the hourly air load, in the order of the typed table.
AIR_HOURLY_LOAD_SQL = f"""
SELECT CASE WHEN regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(time AS TIMESTAMP) END AS time,
       {", ".join(_num(m.strip()) + " AS " + m.strip() for m in AIR_MEASURE_LIST.split(","))},
       {_num("latitude")} AS latitude, {_num("longitude")} AS longitude, {_num("generationtime_ms")} AS generationtime_ms,
       CASE WHEN {_num("utc_offset_seconds")} = floor({_num("utc_offset_seconds")}) THEN TRY_CAST({_num("utc_offset_seconds")} AS INTEGER) END AS utc_offset_seconds,
       NULLIF(timezone, '') AS timezone, NULLIF(timezone_abbreviation, '') AS timezone_abbreviation,
       {_num("elevation")} AS elevation, source_file,
       CAST(year(CASE WHEN regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(time AS TIMESTAMP) END) AS INTEGER) AS year
FROM aq_hourly_raw
"""
