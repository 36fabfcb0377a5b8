"""DuckDB SQL stating what several queries return, over the tables as views by name.

Each constant computes the same rows as the query of the same name in
:mod:`sirocco.plans.runs`; the tests run both and compare them.
"""



def _isnan(c: str) -> str:
    """NaN test that DuckDB cannot fold away from Parquet column statistics."""
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


_CODES = "T2M, RH2M, T2MWET, PRECTOTCORR, WS10M, WD10M, T2MDEW, V10M, PS, QV2M, U10M"
_STORED = ("temperature_air, pression, intensite_vent, humidite_specifique, temperature_point_rosee, "
           "composante_est_ouest_vent, vitesse_vent, humidite_relative, direction_vent, temperature_humide, "
           "precipitations_corrigees")
_DAILY = ("direction_vent, temperature_humide, pression, humidite_specifique, temperature_point_rosee, "
          "vitesse_vent, intensite_vent, temperature_air, humidite_relative, composante_est_ouest_vent, "
          "precipitations_corrigees")
_RENAME = ("T2M AS temperature_air, PS AS pression, WS10M AS intensite_vent, QV2M AS humidite_specifique, "
           "T2MDEW AS temperature_point_rosee, U10M AS composante_est_ouest_vent, V10M AS vitesse_vent, "
           "RH2M AS humidite_relative, WD10M AS direction_vent, T2MWET AS temperature_humide, "
           "PRECTOTCORR AS precipitations_corrigees")

# Raw rows with their time key split: k_date, k_heure, k_ts are null for invalid keys.
_SPLIT = f"""
  SELECT *,
    CASE WHEN k_ok THEN k_day END AS k_date,
    CASE WHEN k_ok THEN substr(date, 9, 2) || ':00:00' END AS k_heure,
    CASE WHEN k_ok THEN timezone('UTC', CAST(k_day AS TIMESTAMP) + to_hours(CAST(substr(date, 9, 2) AS INT))) END AS k_ts
  FROM (
    SELECT *, CAST(try_strptime(substr(date, 1, 8), '%Y%m%d') AS DATE) AS k_day,
      coalesce(regexp_full_match(date, '[0-9]{{10}}')
               AND try_strptime(substr(date, 1, 8), '%Y%m%d') IS NOT NULL
               AND TRY_CAST(substr(date, 9, 2) AS INT) <= 23, false) AS k_ok
    FROM hourly_raw)
"""

_MISSING_CODES = " OR ".join(f"{c} IS NULL OR {_isnan(c)}" for c in
                             ["T2M", "RH2M", "T2MWET", "PRECTOTCORR", "WS10M", "WD10M", "T2MDEW", "V10M", "PS",
                              "QV2M", "U10M"])

_CLEAN = f"""
  SELECT DISTINCT ville, pays, {_RENAME}, k_date AS date, k_heure AS heure
  FROM ({_SPLIT})
  WHERE k_ok AND ville IS NOT NULL AND pays IS NOT NULL AND NOT ({_MISSING_CODES})
    AND T2MWET >= -30 AND RH2M >= -30
"""

SPLIT_DATE_HOUR_SQL = f"""
SELECT date AS time_key, ville, pays, {_CODES}, ingested_at, k_date AS date, k_heure AS heure, k_ts AS ts
FROM ({_SPLIT})
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM hourly_raw
WHERE date IS NOT NULL AND ville IS NOT NULL AND pays IS NOT NULL AND ingested_at IS NOT NULL
  AND NOT ({_MISSING_CODES})
"""

FILTER_VALID_RANGE_SQL = f"""
SELECT * FROM hourly_raw
WHERE T2MWET >= -30 AND RH2M >= -30 AND NOT {_isnan('T2MWET')} AND NOT {_isnan('RH2M')}
"""

CLEAN_OBSERVATIONS_SQL = f"SELECT ville, pays, {_STORED}, date, heure FROM ({_CLEAN})"

CONFORM_SCHEMA_SQL = f"""
SELECT ville, pays, {_RENAME}, k_date AS date, k_heure AS heure FROM ({_SPLIT})
"""

REVISED_READINGS_SQL = f"""
SELECT pays, ville, date, heure, count(*) AS n_versions, min(temperature_air) AS t_min,
       max(temperature_air) AS t_max, min(humidite_relative) AS rh_min, max(humidite_relative) AS rh_max
FROM (SELECT DISTINCT lower(pays) AS pays, ville, {_STORED}, date, heure FROM ({_CLEAN}))
GROUP BY pays, ville, date, heure
HAVING count(*) >= 2
"""

DROP_DUPLICATES_SQL = f"""
SELECT min(id) AS id, ville, pays, {_STORED}, date, heure
FROM meteo_data GROUP BY ALL
"""

QUARANTINE_CODES_SQL = f"""
SELECT h.date, h.ville, h.pays, {', '.join('h.' + c for c in _CODES.split(', '))}, h.ingested_at,
  CASE WHEN NOT h.k_ok THEN 'BAD_KEY'
       WHEN s.pays_l IS NULL THEN 'UNKNOWN_SITE'
       WHEN {_MISSING_CODES.replace('T2M ', 'h.T2M ')} THEN 'MISSING'
       WHEN NOT (h.T2MWET >= -30 AND h.RH2M >= -30) THEN 'OUT_OF_RANGE' END AS error_code
FROM ({_SPLIT}) h
LEFT JOIN (SELECT DISTINCT lower(pays) AS pays_l, ville FROM weather_sites) s
  ON lower(h.pays) = s.pays_l AND h.ville = s.ville
"""

# Every raw row with its first failed rule and the message naming it.
QUARANTINE_ROWS_SQL = f"""
SELECT *,
  CASE error_code
    WHEN 'BAD_KEY' THEN 'invalid time key: ' || coalesce(date, 'null')
    WHEN 'UNKNOWN_SITE' THEN 'no catalogue site for ' || coalesce(pays, 'null') || '/' || coalesce(ville, 'null')
    WHEN 'MISSING' THEN 'a measure is null or NaN'
    WHEN 'OUT_OF_RANGE' THEN 'T2MWET or RH2M below -30' END AS error_message
FROM ({QUARANTINE_CODES_SQL})
"""

# Typed values of the text feed's number, flag and list columns, with the names of those that failed.
CAST_STATION_TEXT_SQL = r"""
WITH v AS (
  SELECT line_id, temp_text, pressure_text, precip_text, manual_flag, tags AS tags_text,
    CASE WHEN regexp_full_match(temp_text, '\s*(-?[0-9]+([.,][0-9]+)?)\s*(°C|°c|C|c)?\s*')
         THEN TRY_CAST(replace(regexp_extract(temp_text, '(-?[0-9]+([.,][0-9]+)?)', 1), ',', '.') AS DOUBLE)
    END AS temp_c,
    CASE WHEN regexp_full_match(trim(pressure_text), '-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?')
           THEN TRY_CAST(replace(trim(pressure_text), ',', '') AS DOUBLE)
         WHEN regexp_full_match(trim(pressure_text), '-?[0-9]{1,3}( [0-9]{3})+(,[0-9]+)?')
           THEN TRY_CAST(replace(replace(trim(pressure_text), ' ', ''), ',', '.') AS DOUBLE)
         WHEN regexp_full_match(trim(pressure_text), '-?[0-9]+([.,][0-9]+)?')
           THEN TRY_CAST(replace(trim(pressure_text), ',', '.') AS DOUBLE) END AS pressure_hpa,
    CASE WHEN regexp_full_match(trim(precip_text), '-?[0-9]+')
         THEN TRY_CAST(trim(precip_text) AS BIGINT) / 100.0 END AS precip_mm,
    CASE WHEN lower(trim(manual_flag)) IN ('true', 'y', '1', 'oui') THEN true
         WHEN lower(trim(manual_flag)) IN ('false', 'n', '0', 'non') THEN false END AS manual,
    CASE WHEN trim(tags) = '[]' THEN CAST([] AS VARCHAR[])
         WHEN regexp_full_match(trim(tags), '\[.*\]')
         THEN string_split(substr(trim(tags), 2, length(trim(tags)) - 2), ',') END AS tags
  FROM station_text_feed)
SELECT line_id, temp_c, pressure_hpa, precip_mm, manual, tags,
  list_filter([CASE WHEN temp_text IS NOT NULL AND temp_c IS NULL THEN 'temp_c' END,
               CASE WHEN pressure_text IS NOT NULL AND pressure_hpa IS NULL THEN 'pressure_hpa' END,
               CASE WHEN precip_text IS NOT NULL AND precip_mm IS NULL THEN 'precip_mm' END,
               CASE WHEN manual_flag IS NOT NULL AND manual IS NULL THEN 'manual' END,
               CASE WHEN tags_text IS NOT NULL AND tags IS NULL THEN 'tags' END], lambda x: x IS NOT NULL) AS bad_columns
FROM v
"""

CLIMATE_BY_CITY_MONTH_SQL = """
SELECT lower(pays) AS pays, ville, CAST(year(date) AS INT) AS annee, CAST(month(date) AS INT) AS mois,
       count(*) AS n, avg(temperature_air) AS temperature_air_moy,
       avg(humidite_relative) AS humidite_relative_moy, avg(temperature_humide) AS temperature_humide_moy
FROM meteo_data
WHERE temperature_air >= -30 AND humidite_relative >= -30 AND temperature_humide >= -30
GROUP BY 1, 2, 3, 4
"""

CLIMATE_CUBE_SQL = """
SELECT CAST(2 - grouping(pays) - grouping(ville) AS INT) AS level_place,
       CAST(4 - grouping(annee) - grouping(mois) - grouping(jours) - grouping(heure) AS INT) AS level_time,
       pays, ville, annee, mois, jours, heure, count(*) AS n,
       avg(temperature_air) AS temperature_air_moy, avg(humidite_relative) AS humidite_relative_moy,
       avg(temperature_humide) AS temperature_humide_moy
FROM (SELECT lower(pays) AS pays, ville, CAST(year(date) AS INT) AS annee, CAST(month(date) AS INT) AS mois,
             CAST(day(date) AS INT) AS jours, heure, temperature_air, humidite_relative, temperature_humide
      FROM meteo_data
      WHERE temperature_air >= -30 AND humidite_relative >= -30 AND temperature_humide >= -30)
GROUP BY ROLLUP (pays, ville), ROLLUP (annee, mois, jours, heure)
"""

DAILY_FROM_HOURLY_SQL = """
SELECT lower(pays) AS pays, ville, date, count(DISTINCT heure) AS n_hours, count(*) AS n_rows,
       min(temperature_air) AS t_min, max(temperature_air) AS t_max, avg(temperature_air) AS t_mean,
       avg(humidite_relative) AS rh_mean, sum(precipitations_corrigees) AS precip_total,
       max(intensite_vent) AS wind_max
FROM meteo_data
WHERE temperature_air >= -30 AND humidite_relative >= -30 AND temperature_humide >= -30
GROUP BY 1, 2, 3
"""

DIM_TIME_SQL = """
SELECT id, CAST(strftime(date, '%Y%m%d') AS INT) AS date_key, heure, CAST(year(date) AS INT) AS annee,
       CAST(month(date) AS INT) AS mois, strftime(date, '%B') AS nom_mois, CAST(day(date) AS INT) AS jours,
       CAST(isodow(date) AS INT) AS jours_semaine, strftime(date, '%A') AS nom_jours
FROM meteo_data
"""

PREVIEW_SQL = """
SELECT * FROM meteo_data ORDER BY date, heure, pays, ville, id LIMIT 5
"""

MISSING_HOURS_BY_SITE_DAY_SQL = """
WITH per_day AS (
  SELECT lower(pays) AS pays, ville, date, count(DISTINCT heure) AS n_hours, count(*) AS n_rows
  FROM meteo_data GROUP BY 1, 2, 3),
span AS (SELECT pays, ville, min(date) AS a, max(date) AS b FROM per_day GROUP BY 1, 2),
days AS (SELECT pays, ville, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT d.pays, d.ville, d.date, coalesce(p.n_hours, 0) AS n_hours, 24 - coalesce(p.n_hours, 0) AS n_missing,
       coalesce(p.n_rows, 0) AS n_rows
FROM days d LEFT JOIN per_day p USING (pays, ville, date)
"""

INGESTION_LAG_BY_SITE_SQL = f"""
SELECT s.site_id, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch(h.ingested_at) - epoch(h.k_ts) > 7 * 86400) AS n_late,
       max((epoch(h.ingested_at) - epoch(h.k_ts)) / 3600.0) AS max_lag_hours,
       max(h.k_ts) AS last_observed, max(h.ingested_at) AS last_ingested
FROM ({_SPLIT}) h JOIN weather_sites s ON lower(h.pays) = lower(s.pays) AND h.ville = s.ville
WHERE h.k_ok
GROUP BY s.site_id
"""

SITES_WITHOUT_READINGS_SQL = """
SELECT site_id, pays, ville FROM weather_sites s
WHERE NOT EXISTS (SELECT 1 FROM hourly_raw h WHERE lower(h.pays) = lower(s.pays) AND h.ville = s.ville)
"""

FETCH_FAILURES_BY_SITE_SQL = """
WITH f AS (
  SELECT *, (http_status <> 200 OR properties IS NULL) AS failed FROM power_payloads)
SELECT lower(pays) AS pays, ville, count(*) AS n_fetches, count(*) FILTER (WHERE failed) AS n_failed,
       max(fetched_at) FILTER (WHERE failed) AS last_failed_at,
       arg_max(http_status, (fetched_at, payload_id)) FILTER (WHERE failed) AS last_status,
       arg_max(error, (fetched_at, payload_id)) FILTER (WHERE failed) AS last_error
FROM f GROUP BY 1, 2 HAVING count(*) FILTER (WHERE failed) > 0
"""

# Exact distinct site-hours per country; the query itself may approximate large groups.
EXACT_SITE_HOURS_SQL = f"""
SELECT lower(pays) AS pays, count(*) AS n_rows, count(DISTINCT (ville, date)) AS n_site_hours
FROM ({_SPLIT}) WHERE k_ok GROUP BY 1
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS n_missing, count(*) AS n_rows, "
     f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS share FROM daily_series" for c in ["date", "pays", "ville"]]
    + [f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL OR {_isnan(c)}), count(*), "
       f"count(*) FILTER (WHERE {c} IS NULL OR {_isnan(c)}) / count(*) FROM daily_series" for c in _DAILY.split(", ")])

DESCRIBE_NUMERIC_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT pays, ville, {_DAILY} FROM daily_series) ON {_DAILY} INTO NAME measure VALUE value),
v AS (SELECT pays, ville, measure, CASE WHEN {_isnan('value')} THEN NULL ELSE value END AS x FROM long)
SELECT pays, ville, measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY 1, 2, 3
"""

DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS "column", sum(cnt) AS n, count(*) AS n_distinct,
       arg_min(v, (-cnt, encode(v))) AS top, max(cnt) AS freq
FROM (SELECT {c} AS v, count(*) AS cnt FROM hourly_raw WHERE {c} IS NOT NULL GROUP BY 1))"""
    for c in ["date", "ville", "pays"])

HISTOGRAM_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT {_DAILY} FROM daily_series) ON {_DAILY} INTO NAME measure VALUE value),
v AS (SELECT measure, value FROM long WHERE value IS NOT NULL AND NOT {_isnan('value')}),
r AS (SELECT measure, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 50 AS width
      FROM v GROUP BY 1),
c AS (SELECT v.measure, CASE WHEN r.width > 0 THEN least(50, greatest(1, CAST(floor((v.value - r.lo) / r.width) AS INT) + 1))
                             ELSE 1 END AS bin, count(*) AS cnt
      FROM v JOIN r USING (measure) GROUP BY 1, 2),
g AS (SELECT measure, lo, width, unnest(range(1, 51)) AS bin FROM r)
SELECT g.measure, CAST(g.bin AS INT) AS bin, g.lo + (g.bin - 1) * g.width AS bin_lo,
       g.lo + (g.bin - 1) * g.width + g.width AS bin_hi, coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c USING (measure, bin)
"""

_PAIRS = [(a, b) for i, a in enumerate(_DAILY.split(", ")) for b in _DAILY.split(", ")]
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0
            THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r
FROM daily_series WHERE {a} IS NOT NULL AND NOT {_isnan(a)} AND {b} IS NOT NULL AND NOT {_isnan(b)}"""
    for a, b in _PAIRS)

MONTHLY_MEANS_SQL = f"""
WITH m AS (
  SELECT pays, ville, last_day(date) AS month_end,
         avg(CASE WHEN NOT {_isnan('temperature_humide')} THEN temperature_humide END) AS temperature_humide,
         avg(CASE WHEN NOT {_isnan('temperature_air')} THEN temperature_air END) AS temperature_air,
         avg(CASE WHEN NOT {_isnan('humidite_specifique')} THEN humidite_specifique END) AS humidite_specifique,
         avg(CASE WHEN NOT {_isnan('temperature_point_rosee')} THEN temperature_point_rosee END) AS temperature_point_rosee,
         avg(CASE WHEN NOT {_isnan('humidite_relative')} THEN humidite_relative END) AS humidite_relative
  FROM daily_series GROUP BY 1, 2, 3),
s AS (SELECT pays, ville, date_trunc('month', min(date)) AS a, date_trunc('month', max(date)) AS b
      FROM daily_series GROUP BY 1, 2),
months AS (SELECT pays, ville, last_day(CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM s)
SELECT months.pays, months.ville, months.month_end, temperature_humide, temperature_air, humidite_specifique,
       temperature_point_rosee, humidite_relative
FROM months LEFT JOIN m USING (pays, ville, month_end)
"""

JOINT_DENSITY_SQL = f"""
WITH v AS (SELECT temperature_air AS x, humidite_relative AS y FROM daily_series
           WHERE x IS NOT NULL AND NOT {_isnan('x')} AND y IS NOT NULL AND NOT {_isnan('y')}),
r AS (SELECT min(x) AS xlo, (max(x) - min(x)) / 50 AS xw, min(y) AS ylo, (max(y) - min(y)) / 50 AS yw FROM v),
b AS (SELECT CASE WHEN xw > 0 THEN least(50, greatest(1, CAST(floor((x - xlo) / xw) AS INT) + 1)) ELSE 1 END AS x_bin,
             CASE WHEN yw > 0 THEN least(50, greatest(1, CAST(floor((y - ylo) / yw) AS INT) + 1)) ELSE 1 END AS y_bin
      FROM v, r)
SELECT x_bin, y_bin, xlo + (x_bin - 1) * xw AS x_lo, xlo + (x_bin - 1) * xw + xw AS x_hi,
       ylo + (y_bin - 1) * yw AS y_lo, ylo + (y_bin - 1) * yw + yw AS y_hi, count(*) AS count
FROM b, r GROUP BY x_bin, y_bin, xlo, xw, ylo, yw
"""

HUMIDITY_FEATURES_SQL = f"""
SELECT pays, ville, date, humidite_relative, direction_vent, temperature_humide, pression, vitesse_vent,
       intensite_vent, composante_est_ouest_vent, precipitations_corrigees,
       CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, CAST(day(date) AS INT) AS day,
       CAST(isodow(date) - 1 AS INT) AS day_of_week, CAST(dayofyear(date) AS INT) AS day_of_year,
       isodow(date) >= 6 AS is_weekend
FROM daily_series
WHERE date IS NOT NULL AND pays IS NOT NULL AND ville IS NOT NULL
  AND NOT (direction_vent IS NULL OR {_isnan('direction_vent')} OR temperature_humide IS NULL OR {_isnan('temperature_humide')}
   OR pression IS NULL OR {_isnan('pression')} OR humidite_specifique IS NULL OR {_isnan('humidite_specifique')}
   OR temperature_point_rosee IS NULL OR {_isnan('temperature_point_rosee')} OR vitesse_vent IS NULL OR {_isnan('vitesse_vent')}
   OR intensite_vent IS NULL OR {_isnan('intensite_vent')} OR temperature_air IS NULL OR {_isnan('temperature_air')}
   OR humidite_relative IS NULL OR {_isnan('humidite_relative')}
   OR composante_est_ouest_vent IS NULL OR {_isnan('composante_est_ouest_vent')}
   OR precipitations_corrigees IS NULL OR {_isnan('precipitations_corrigees')})
"""

LABEL_ENCODE_SQL = """
SELECT 'pays' AS "column", pays AS value, CAST(dense_rank() OVER (ORDER BY encode(pays)) - 1 AS INT) AS code
FROM (SELECT DISTINCT pays FROM daily_series WHERE pays IS NOT NULL)
UNION ALL
SELECT 'ville', ville, CAST(dense_rank() OVER (ORDER BY encode(ville)) - 1 AS INT)
FROM (SELECT DISTINCT ville FROM daily_series WHERE ville IS NOT NULL)
"""

FILTER_INTO_TABLE_SQL = """
SELECT * FROM meteo_data WHERE temperature_air >= 40 OR precipitations_corrigees >= 50
"""

DELETE_BY_KEY_SQL = """
SELECT * FROM meteo_data m
WHERE NOT EXISTS (SELECT 1 FROM meteo_data k WHERE k.temperature_air = -999
                  AND lower(k.pays) = lower(m.pays) AND k.ville = m.ville AND k.date = m.date)
"""

UNIQUE_MATCH_LOOKUP_SQL = f"""
WITH lk AS (
  SELECT lower(pays) AS pl, ville, date, heure, arg_max(id, id) AS stored_id,
         arg_max(temperature_air, id) AS stored_temperature_air
  FROM meteo_data GROUP BY 1, 2, 3, 4)
SELECT h.date AS time_key, h.ville, h.pays, h.k_date AS date, h.k_heure AS heure, h.T2M, h.ingested_at,
       lk.stored_id, lk.stored_temperature_air
FROM ({_SPLIT}) h LEFT JOIN lk
  ON lower(h.pays) = lk.pl AND h.ville = lk.ville AND h.k_date = lk.date AND h.k_heure = lk.heure
"""

INSERT_MISSING_SQL = f"""
WITH c AS ({_CLEAN}),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(pays) AS pl,
           row_number() OVER (PARTITION BY lower(pays), ville, date, heure ORDER BY {_STORED}, pays) AS rn
    FROM c) WHERE rn = 1),
new AS (
  SELECT * FROM best WHERE NOT EXISTS (
    SELECT 1 FROM meteo_data m WHERE lower(m.pays) = best.pl AND m.ville = best.ville
      AND m.date = best.date AND m.heure = best.heure))
SELECT (SELECT coalesce(max(id), 0) FROM meteo_data)
         + row_number() OVER (ORDER BY date, heure, pays, ville) AS id,
       ville, pays, {_STORED}, date, heure
FROM new
"""

ASSIGN_IDS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM meteo_data)
         + row_number() OVER (ORDER BY date, heure, pays, ville, {_STORED}) AS id,
       ville, pays, {_STORED}, date, heure
FROM ({_CLEAN})
"""

STANDARDIZE_SQL = f"""
WITH f AS ({HUMIDITY_FEATURES_SQL}),
s AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in
      ['humidite_relative', 'direction_vent', 'temperature_humide', 'pression', 'vitesse_vent', 'intensite_vent',
       'composante_est_ouest_vent', 'precipitations_corrigees'])} FROM f)
SELECT pays, ville, date,
  {', '.join(f'CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}' for c in
  ['humidite_relative', 'direction_vent', 'temperature_humide', 'pression', 'vitesse_vent', 'intensite_vent',
   'composante_est_ouest_vent', 'precipitations_corrigees'])},
  year, month, day, day_of_week, day_of_year, is_weekend
FROM f, s
"""

DERIVE_PERIODS_SQL = """
WITH b AS (
  SELECT request_id, start_date AS s, end_date AS e FROM archive_requests),
w AS (
  SELECT *, (year(e) * 12 + month(e)) - (year(s) * 12 + month(s)) AS crossed,
            (year(s) * 12 + month(s)) - (year(e) * 12 + month(e)) AS back
  FROM b)
SELECT request_id, CAST(date_trunc('month', s) AS DATE) AS start_month, last_day(e) AS end_month_last,
       CAST(e - s + 1 AS INT) AS n_days, s <= e AS in_order, CAST(crossed AS INT) AS months_crossed,
       CAST(CASE WHEN s <= e THEN crossed - CASE WHEN CAST(s + to_months(crossed) AS DATE) > e THEN 1 ELSE 0 END
                 ELSE -(back - CASE WHEN CAST(e + to_months(back) AS DATE) > s THEN 1 ELSE 0 END) END AS INT)
         AS whole_months
FROM w
"""

ARCHIVE_DAILY_FLATTEN_SQL = """
SELECT request_id, CAST(i AS INT) AS pos, pays, ville, latitude, longitude,
       CAST(try_strptime(daily.time[i], '%Y-%m-%d') AS DATE) AS day,
       daily.temperature_2m_max[i] AS temperature_2m_max, daily.temperature_2m_min[i] AS temperature_2m_min,
       daily.precipitation_sum[i] AS precipitation_sum, daily.windspeed_10m_max[i] AS windspeed_10m_max,
       daily.windgusts_10m_max[i] AS windgusts_10m_max,
       daily.winddirection_10m_dominant[i] AS winddirection_10m_dominant,
       daily.shortwave_radiation_sum[i] AS shortwave_radiation_sum,
       daily.et0_fao_evapotranspiration[i] AS et0_fao_evapotranspiration,
       daily.cloudcover_max[i] AS cloudcover_max, daily.weathercode[i] AS weathercode
FROM (SELECT *, unnest(generate_series(1, len(daily.time))) AS i FROM archive_requests
      WHERE daily IS NOT NULL AND daily.time IS NOT NULL)
"""

RECODE_WEATHER_CODES_SQL = f"""
WITH d AS ({ARCHIVE_DAILY_FLATTEN_SQL}),
c AS (SELECT DISTINCT ON (code) code, label_en, true AS hit FROM weather_codes)
SELECT d.request_id, d.pos, d.day, d.weathercode, CASE WHEN c.hit THEN c.label_en ELSE 'unknown' END AS label
FROM d LEFT JOIN c ON d.weathercode IS NOT DISTINCT FROM c.code
"""

POWER_HOURLY_FLATTEN_SQL = f"""
SELECT payload_id, k AS date, ville, pays,
       {', '.join(f"properties.parameter['{c}'][k] AS {c}" for c in ['T2M', 'RH2M', 'T2MWET'])},
       coalesce(properties.parameter['PRECTOTCORR'], properties.parameter['PRECTOT'])[k] AS PRECTOTCORR,
       {', '.join(f"properties.parameter['{c}'][k] AS {c}" for c in
                  ['WS10M', 'WD10M', 'T2MDEW', 'V10M', 'PS', 'QV2M', 'U10M'])}
FROM (SELECT *, unnest(map_keys(properties.parameter['T2M'])) AS k FROM power_payloads
      WHERE grain = 'hourly' AND properties IS NOT NULL)
"""

TABLE_PROFILE_COUNTS_SQL = """
SELECT count(*) AS n_rows FROM daily_series
"""

STAR_LOAD_FACT_SQL = """
SELECT id AS temps_id, id AS temperature_humide_id, id AS location_id, humidite_relative, temperature_air
FROM meteo_data
"""

CONFORMED_STAR_FACT_SQL = """
WITH loc AS (SELECT pays, ville, row_number() OVER (ORDER BY pays, ville) AS id
             FROM (SELECT DISTINCT lower(pays) AS pays, ville FROM meteo_data)),
tim AS (SELECT date_key, heure, row_number() OVER (ORDER BY date_key, heure) AS id
        FROM (SELECT DISTINCT CAST(strftime(date, '%Y%m%d') AS INT) AS date_key, heure FROM meteo_data)),
wet AS (SELECT temperature_humide, row_number() OVER (ORDER BY temperature_humide) AS id
        FROM (SELECT DISTINCT temperature_humide FROM meteo_data))
SELECT m.id AS source_id, tim.id AS temps_id, wet.id AS temperature_humide_id, loc.id AS location_id,
       m.humidite_relative, m.temperature_air
FROM meteo_data m
JOIN loc ON lower(m.pays) = loc.pays AND m.ville = loc.ville
JOIN tim ON CAST(strftime(m.date, '%Y%m%d') AS INT) = tim.date_key AND m.heure = tim.heure
JOIN wet ON m.temperature_humide = wet.temperature_humide
"""

_DUP_IDS = "(SELECT count(*) FROM (SELECT id FROM meteo_data WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))"
INTEGRITY_CHECK_SQL = f"""
SELECT 'pk_duplicates' AS "check", t AS "table", 'id' AS "column", {_DUP_IDS} AS violations
FROM (VALUES ('dim_location'), ('dim_temps'), ('dim_temperature_humide')) v(t)
UNION ALL
SELECT 'not_null', t, c, (SELECT count(*) FROM meteo_data WHERE id IS NULL OR (c = 'date_key' AND date IS NULL))
FROM (VALUES ('dim_location', 'id'), ('dim_temps', 'id'), ('dim_temps', 'date_key'),
             ('dim_temperature_humide', 'id')) v(t, c)
UNION ALL
SELECT 'orphans', 'meteo_fait', c, 0 FROM (VALUES ('temps_id'), ('temperature_humide_id'), ('location_id')) v(c)
"""

UNION_OBSERVATION_SOURCES_SQL = f"""
SELECT 'hourly_raw' AS source, date, ville, pays, {_CODES}, ingested_at FROM hourly_raw
UNION ALL
SELECT 'power_payloads', f.date, f.ville, f.pays, {', '.join('f.' + c for c in _CODES.split(', '))}, p.fetched_at
FROM ({{power_flat}}) f JOIN power_payloads p USING (payload_id)
"""

HOURLY_BACKFILL_CSV_SQL = f"""
SELECT ville, pays, {_STORED}, date, heure FROM ({_CLEAN.replace("FROM hourly_raw", "FROM hourly_raw WHERE CAST(try_strptime(substr(date, 1, 8), '%Y%m%d') AS DATE) BETWEEN DATE '2024-04-08' AND DATE '2024-06-22'")})
"""

DAILY_CSV_LOAD_SQL = f"""
SELECT row_number() OVER (ORDER BY date NULLS FIRST, pays NULLS FIRST, ville NULLS FIRST,
                          {', '.join(c + ' NULLS FIRST' for c in _DAILY.split(', '))}) AS id,
       date, pays, ville, {_DAILY}
FROM daily_series
"""

TABLE_PROFILE_SQL = """
SELECT CAST(ordinal_position AS INT) AS position, column_name AS "column",
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
                      WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean'
                      ELSE lower(data_type) END AS type,
       (SELECT count(*) FROM daily_series) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'daily_series') AS INT) AS n_columns
FROM information_schema.columns WHERE table_name = 'daily_series'
"""

SELECT_SITES_SQL = """
SELECT site_id, pays, ville, lat, lon FROM weather_sites
"""

POWER_DAILY_FLATTEN_SQL = f"""
SELECT payload_id, CAST(strptime(k, '%Y%m%d') AS DATE) AS day, ville, pays,
       {', '.join(f"properties.parameter['{c}'][k] AS {c}" for c in ['T2M', 'RH2M', 'T2MWET'])},
       coalesce(properties.parameter['PRECTOTCORR'], properties.parameter['PRECTOT'])[k] AS PRECTOTCORR,
       {', '.join(f"properties.parameter['{c}'][k] AS {c}" for c in
                  ['WS10M', 'WD10M', 'T2MDEW', 'V10M', 'PS', 'QV2M', 'U10M'])}
FROM (SELECT *, unnest(map_keys(properties.parameter['T2M'])) AS k FROM power_payloads
      WHERE grain = 'daily' AND properties IS NOT NULL)
WHERE regexp_full_match(k, '[0-9]{{8}}') AND try_strptime(k, '%Y%m%d') IS NOT NULL
"""

# Flattened successful hourly payloads tied to catalogue sites, stored under the catalogue's spelling.
_PAYLOAD_CLEAN = f"""
  SELECT DISTINCT f.ville, s.pays, {_RENAME.replace('T2M AS', 'f.T2M AS')}, f.k_date AS date, f.k_heure AS heure
  FROM (SELECT *, CAST(try_strptime(substr(date, 1, 8), '%Y%m%d') AS DATE) AS k_date,
               substr(date, 9, 2) || ':00:00' AS k_heure,
               coalesce(regexp_full_match(date, '[0-9]{{10}}') AND try_strptime(substr(date, 1, 8), '%Y%m%d') IS NOT NULL
                        AND TRY_CAST(substr(date, 9, 2) AS INT) <= 23, false) AS k_ok
        FROM ({{power_flat_ok}})) f
  JOIN (SELECT DISTINCT ON (lower(pays), ville) lower(pays) AS pl, ville, pays FROM weather_sites ORDER BY lower(pays), ville, pays) s
    ON lower(f.pays) = s.pl AND f.ville = s.ville
  WHERE f.k_ok AND NOT ({_MISSING_CODES}) AND f.T2MWET >= -30 AND f.RH2M >= -30
"""

SCHEDULED_HOURLY_LOAD_SQL = f"""
WITH c AS ({_PAYLOAD_CLEAN}),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(pays) AS pl,
           row_number() OVER (PARTITION BY lower(pays), ville, date, heure ORDER BY {_STORED}, pays) AS rn
    FROM c) WHERE rn = 1),
new AS (
  SELECT * FROM best WHERE NOT EXISTS (
    SELECT 1 FROM meteo_data m WHERE lower(m.pays) = best.pl AND m.ville = best.ville
      AND m.date = best.date AND m.heure = best.heure))
SELECT (SELECT coalesce(max(id), 0) FROM meteo_data)
         + row_number() OVER (ORDER BY date, heure, pays, ville) AS id,
       ville, pays, {_STORED}, date, heure
FROM new
"""

MERGE_UPSERT_SQL = f"""
WITH c AS (
  SELECT ville, pays, {_RENAME}, k_date AS date, k_heure AS heure, ingested_at
  FROM ({_SPLIT})
  WHERE k_ok AND ville IS NOT NULL AND pays IS NOT NULL AND NOT ({_MISSING_CODES})
    AND T2MWET >= -30 AND RH2M >= -30),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(pays) AS pl,
           row_number() OVER (PARTITION BY lower(pays), ville, date, heure
                              ORDER BY ingested_at DESC, {_STORED}) AS rn
    FROM c) WHERE rn = 1),
updated AS (
  SELECT m.id, m.ville, m.pays, {', '.join(f'coalesce(l.{c}, m.{c}) AS {c}' for c in _STORED.split(', '))},
         m.date, m.heure
  FROM meteo_data m LEFT JOIN latest l
    ON lower(m.pays) = l.pl AND m.ville = l.ville AND m.date = l.date AND m.heure = l.heure),
fresh AS (
  SELECT * FROM latest WHERE NOT EXISTS (
    SELECT 1 FROM meteo_data m WHERE lower(m.pays) = latest.pl AND m.ville = latest.ville
      AND m.date = latest.date AND m.heure = latest.heure))
SELECT * FROM updated
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM meteo_data) + row_number() OVER (ORDER BY date, heure, pays, ville),
       ville, pays, {_STORED}, date, heure
FROM fresh
"""

LATE_ROWS_STREAM_SQL = f"""
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT k_ok) AS n_bad_key,
       count(*) FILTER (WHERE k_ok AND epoch(ingested_at) - epoch(k_ts) > 7 * 86400) AS n_late,
       max((epoch(ingested_at) - epoch(k_ts)) / 3600.0) FILTER (WHERE k_ok) AS max_lag_hours
FROM ({_SPLIT}) GROUP BY 1
"""

DAILY_ROLLUP_STREAM_SQL = f"""
WITH v AS (SELECT * FROM ({_SPLIT}) WHERE k_ok),
mb AS (SELECT *, max(k_ts) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING
                                 AND INTERVAL 1 MICROSECOND PRECEDING) AS mb FROM v),
fresh AS (
  SELECT * FROM mb
  WHERE NOT (mb IS NOT NULL AND timezone('UTC', CAST(k_date AS TIMESTAMP) + INTERVAL 1 DAY) < mb - INTERVAL 7 DAY)
    AND ville IS NOT NULL AND pays IS NOT NULL AND NOT ({_MISSING_CODES}) AND T2MWET >= -30 AND RH2M >= -30),
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(pays), ville, k_date, k_heure
                                 ORDER BY ingested_at, T2M, PS, WS10M, QV2M, T2MDEW, U10M, V10M, RH2M, WD10M,
                                          T2MWET, PRECTOTCORR) AS rn
    FROM fresh) WHERE rn = 1)
SELECT lower(pays) AS pays, ville, k_date AS date, count(*) AS n_hours,
       min(T2M) FILTER (WHERE T2M >= -30) AS t_min, max(T2M) FILTER (WHERE T2M >= -30) AS t_max,
       avg(T2M) FILTER (WHERE T2M >= -30) AS t_mean, avg(RH2M) AS rh_mean, sum(PRECTOTCORR) AS precip_total
FROM first GROUP BY 1, 2, 3
"""

def _j(path: str, typ: str) -> str:
    return f"TRY_CAST(json_extract(jb, '{path}') AS {typ})"


def _k(path: str) -> str:
    return f"TRY_CAST(json_extract(jb, '{path}') AS DOUBLE) - 273.15"


def _epoch(path: str) -> str:
    return f"make_timestamptz(TRY_CAST(json_extract(jb, '{path}') AS BIGINT) * 1000000)"


CURRENT_WEATHER_FLATTEN_SQL = f"""
SELECT snapshot_id, query_city, received_at, ok AS body_ok,
       {_j('$.id', 'BIGINT')} AS city_id, json_extract_string(jb, '$.name') AS name,
       json_extract_string(jb, '$.sys.country') AS country,
       {_j('$.coord.lon', 'DOUBLE')} AS lon, {_j('$.coord.lat', 'DOUBLE')} AS lat,
       {_epoch('$.dt')} AS observed_at,
       {_j('$.weather[0].id', 'INT')} AS condition_id,
       json_extract_string(jb, '$.weather[0].main') AS condition,
       json_extract_string(jb, '$.weather[0].description') AS description,
       {_k('$.main.temp')} AS temp_c, {_k('$.main.feels_like')} AS feels_like_c,
       {_k('$.main.temp_min')} AS temp_min_c, {_k('$.main.temp_max')} AS temp_max_c,
       {_j('$.main.pressure', 'INT')} AS pressure, {_j('$.main.humidity', 'INT')} AS humidity,
       {_j('$.visibility', 'INT')} AS visibility, {_j('$.wind.speed', 'DOUBLE')} AS wind_speed,
       {_j('$.wind.deg', 'INT')} AS wind_deg, {_j('$.clouds.all', 'INT')} AS clouds,
       {_epoch('$.sys.sunrise')} AS sunrise, {_epoch('$.sys.sunset')} AS sunset,
       {_j('$.timezone', 'INT')} AS tz_offset_s
FROM (SELECT *, CASE WHEN ok THEN body END AS jb
      FROM (SELECT *, coalesce(json_valid(body), false) AS v FROM current_snapshots) x,
           LATERAL (SELECT v AND json_type(CASE WHEN v THEN body END) = 'OBJECT' AS ok) y)
"""

# Cleaned rows with their arrival, one per site-hour: the latest.
_LATEST = f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT ville, pays, {_RENAME}, k_date AS date, k_heure AS heure, lower(pays) AS pl,
           row_number() OVER (PARTITION BY lower(pays), ville, k_date, k_heure
                              ORDER BY ingested_at DESC, {_STORED}) AS rn
    FROM ({_SPLIT})
    WHERE k_ok AND ville IS NOT NULL AND pays IS NOT NULL AND NOT ({_MISSING_CODES})
      AND T2MWET >= -30 AND RH2M >= -30) WHERE rn = 1
"""

_SITES = "SELECT DISTINCT ON (lower(pays), ville) *, lower(pays) AS pl FROM weather_sites ORDER BY lower(pays), ville, site_id"

HOURLY_TABLE_RELOAD_SQL = f"""
SELECT row_number() OVER (ORDER BY l.date, l.heure, s.pays, l.ville) AS id, l.ville, s.pays,
       {', '.join('l.' + c for c in _STORED.split(', '))}, l.date, l.heure
FROM ({_LATEST}) l JOIN ({_SITES}) s ON l.pl = s.pl AND l.ville = s.ville
"""

MERGE_CONDITIONAL_SQL = f"""
SELECT m.id, m.ville, m.pays,
       {', '.join(f'CASE WHEN l.ville IS NOT NULL THEN l.{c} ELSE m.{c} END AS {c}' for c in _STORED.split(', '))},
       m.date, m.heure
FROM meteo_data m LEFT JOIN ({_LATEST}) l
  ON lower(m.pays) = l.pl AND m.ville = l.ville AND m.date = l.date AND m.heure = l.heure
     AND m.temperature_air = -999 AND l.temperature_air <> -999
"""

GAP_REFILL_PLAN_SQL = """
WITH s AS (
  SELECT w.site_id, w.pays, w.ville, m.date, m.heure
  FROM weather_sites w JOIN meteo_data m ON lower(m.pays) = lower(w.pays) AND m.ville = w.ville),
d AS (SELECT site_id, date, count(DISTINCT heure) AS n FROM s GROUP BY ALL),
r AS (SELECT site_id, any_value(pays) AS pays, any_value(ville) AS ville, min(date) AS a, max(date) AS b FROM s GROUP BY 1),
e AS (SELECT *, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM r),
short AS (
  SELECT e.*, 24 - coalesce(n, 0) AS missing,
         count(*) FILTER (coalesce(n, 0) = 24) OVER (PARTITION BY e.site_id ORDER BY e.date) AS run
  FROM e LEFT JOIN d USING (site_id, date))
SELECT site_id, pays, ville, strftime(min(date), '%Y%m%d') AS start_date, strftime(max(date), '%Y%m%d') AS end_date,
       CAST(count(*) AS INT) AS n_days, CAST(sum(missing) AS BIGINT) AS missing_hours
FROM short WHERE missing > 0 GROUP BY site_id, pays, ville, run
"""

ARCHIVE_AGREEMENT_SQL = f"""
WITH f AS (SELECT DISTINCT ON (request_id, pays, ville, day) * FROM ({ARCHIVE_DAILY_FLATTEN_SQL})
           WHERE day IS NOT NULL ORDER BY request_id, pays, ville, day, pos),
a AS (SELECT lower(pays) AS pays, ville, day, arg_max(struct_pack(h := temperature_2m_max, l := temperature_2m_min), request_id) AS v
      FROM f WHERE NOT coalesce({_isnan('temperature_2m_max')}, true) AND NOT coalesce({_isnan('temperature_2m_min')}, true)
      GROUP BY ALL),
h AS (SELECT lower(pays) AS pays, ville, date AS day, max(temperature_air) AS h, min(temperature_air) AS l
      FROM meteo_data WHERE temperature_air <> -999 AND NOT {_isnan('temperature_air')}
      GROUP BY ALL HAVING count(DISTINCT heure) = 24)
SELECT pays, ville, count(*) AS n_days, avg(v.h - h) AS max_bias, avg(abs(v.h - h)) AS max_mae,
       avg(v.l - l) AS min_bias, avg(abs(v.l - l)) AS min_mae
FROM a JOIN h USING (pays, ville, day) GROUP BY ALL
"""


def _completed(c: str) -> str:
    """A measure of the hourly series, and whether its value was calculated."""
    line = f"(a_{c}.v + (b_{c}.v - a_{c}.v) * (h - a_{c}.h) / (b_{c}.h - a_{c}.h))"
    return f"CASE WHEN {c} IS NULL AND b_{c}.h - a_{c}.h <= 7 THEN {line} END AS f_{c}"


def _neighbours(c: str) -> str:
    point = f"CASE WHEN {c} IS NOT NULL THEN struct_pack(h := h, v := {c}) END"
    return (f"last_value({point} IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS a_{c}, "
            f"first_value({point} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_{c}")


_SERIES = ["temperature_air", "humidite_relative", "temperature_humide"]
COMPLETE_HOURLY_SERIES_SQL = f"""
WITH r AS (SELECT pays, ville, date_diff('hour', TIMESTAMP '1970-01-01', date + CAST(heure AS TIME)) AS h,
                  {', '.join(f'nullif({c}, -999) AS {c}' for c in _SERIES)}
           FROM ({HOURLY_TABLE_RELOAD_SQL})),
e AS (SELECT pays, ville, unnest(generate_series(min(h), max(h))) AS h FROM r GROUP BY 1, 2),
s AS (SELECT e.*, r.ville IS NOT NULL AS stored, {', '.join(_SERIES)}
      FROM e LEFT JOIN r ON e.pays = r.pays AND e.ville = r.ville AND e.h = r.h),
n AS (SELECT *, {', '.join(map(_neighbours, _SERIES))} FROM s WINDOW w AS (PARTITION BY pays, ville ORDER BY h)),
f AS (SELECT *, {', '.join(map(_completed, _SERIES))} FROM n)
SELECT pays, ville, CAST(TIMESTAMP '1970-01-01' + to_hours(h) AS DATE) AS date, printf('%02d:00:00', h % 24) AS heure,
       {', '.join(f'coalesce({c}, f_{c}) AS {c}' for c in _SERIES)}, stored,
       CAST({' + '.join(f'(f_{c} IS NOT NULL)::INT' for c in _SERIES)} AS INT) AS n_filled
FROM f
"""

_ARCHIVE = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "windspeed_10m_max", "windgusts_10m_max",
            "winddirection_10m_dominant", "shortwave_radiation_sum", "et0_fao_evapotranspiration", "cloudcover_max", "weathercode"]
ARCHIVE_DAILY_LOAD_SQL = f"""
WITH m AS (
  SELECT site_id, day,
    {', '.join(f"arg_max({c}, request_id * 1000000 - pos) FILTER (NOT coalesce({_isnan(c)}, true)) AS {c}" for c in _ARCHIVE)},
    count(DISTINCT request_id) AS n_requests
  FROM ({ARCHIVE_DAILY_FLATTEN_SQL}) d JOIN ({_SITES}) s ON lower(d.pays) = s.pl AND d.ville = s.ville
  WHERE day IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT ON (code) code, label_en, true AS hit FROM weather_codes)
SELECT m.* EXCLUDE (n_requests), CASE WHEN c.hit THEN c.label_en ELSE 'unknown' END AS weather_label, n_requests
FROM m LEFT JOIN c ON m.weathercode IS NOT DISTINCT FROM c.code
"""


def _of_type(path: str, kinds: str, cast: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ({kinds}) THEN CAST(json_extract_string(doc, '{path}') AS {cast}) END"


_NUMBERS = "'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'"


def _n_entries(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'OBJECT' THEN CAST(len(json_keys(doc, '{path}')) AS INT) END"


JSON_DOCUMENT_SCAN_SQL = f"""
SELECT response_id, doc IS NOT NULL AS readable, CASE WHEN doc IS NULL THEN body END AS unreadable_text,
       {_of_type('$.geometry.coordinates[0]', _NUMBERS, 'DOUBLE')} AS longitude,
       {_of_type('$.geometry.coordinates[1]', _NUMBERS, 'DOUBLE')} AS latitude,
       {_n_entries('$.properties.parameter')} AS n_parameters, {_n_entries('$.properties.parameter.T2M')} AS n_hours,
       {_of_type('$.message', "'VARCHAR'", 'VARCHAR')} AS message
FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS doc
      FROM power_responses WHERE body IS NOT NULL)
"""


def _readings(code: str) -> str:
    at = f"json_extract(doc, '$.properties.parameter.{code}')"
    return f"CASE WHEN json_type({at}) = 'OBJECT' THEN CAST({at} AS MAP(VARCHAR, JSON)) END AS m_{code}"


def _reading(code: str) -> str:
    value = f"CASE WHEN json_type(m_{code}[k]) IN ({_NUMBERS}) THEN CAST(CAST(m_{code}[k] AS VARCHAR) AS DOUBLE) END"
    return f"CASE WHEN m_PRECTOTCORR IS NULL THEN {_reading('PRECTOT')} ELSE {value} END" if code == "PRECTOTCORR" else value


_ANSWERED = f"""
  SELECT k AS date, pays, ville, NULL AS ingested_at, {', '.join(f'{_reading(c)} AS {c}' for c in _CODES.split(', '))}
  FROM (
    SELECT pays, ville, unnest(map_keys(m_T2M)) AS k, COLUMNS('m_.*') FROM (
      SELECT DISTINCT ON (site_id) pays, ville, {', '.join(map(_readings, [*_CODES.split(', '), 'PRECTOT']))}
      FROM (SELECT *, body AS doc FROM power_responses) JOIN weather_sites USING (site_id)
      WHERE start_date = '20241225' AND end_date = '20241226' AND http_status = 200 AND json_valid(body)
      ORDER BY site_id, response_id))
"""
HOURLY_PULL_LOAD_SQL = INSERT_MISSING_SQL.replace("FROM hourly_raw", f"FROM ({_ANSWERED})")

_POWER_FLAT = POWER_HOURLY_FLATTEN_SQL
_POWER_FLAT_OK = POWER_HOURLY_FLATTEN_SQL.replace("WHERE grain = 'hourly' AND properties IS NOT NULL",
                                                  "WHERE grain = 'hourly' AND properties IS NOT NULL AND http_status = 200")
UNION_OBSERVATION_SOURCES_SQL = UNION_OBSERVATION_SOURCES_SQL.replace("{power_flat}", _POWER_FLAT)
SCHEDULED_HOURLY_LOAD_SQL = SCHEDULED_HOURLY_LOAD_SQL.replace("{power_flat_ok}", _POWER_FLAT_OK)

REFERENCE_SQL: dict[str, str] = {
    "hourly_pull_load": HOURLY_PULL_LOAD_SQL,
    "hourly_table_reload": HOURLY_TABLE_RELOAD_SQL,
    "merge_conditional": MERGE_CONDITIONAL_SQL,
    "json_document_scan": JSON_DOCUMENT_SCAN_SQL,
    "gap_refill_plan": GAP_REFILL_PLAN_SQL,
    "archive_agreement": ARCHIVE_AGREEMENT_SQL,
    "complete_hourly_series": COMPLETE_HOURLY_SERIES_SQL,
    "archive_daily_load": ARCHIVE_DAILY_LOAD_SQL,
    "cast_station_text": CAST_STATION_TEXT_SQL,
    "quarantine_rows": QUARANTINE_ROWS_SQL,
    "split_date_hour": SPLIT_DATE_HOUR_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "filter_valid_range": FILTER_VALID_RANGE_SQL,
    "clean_observations": CLEAN_OBSERVATIONS_SQL,
    "conform_schema": CONFORM_SCHEMA_SQL,
    "revised_readings": REVISED_READINGS_SQL,
    "drop_duplicates": DROP_DUPLICATES_SQL,
    "climate_by_city_month": CLIMATE_BY_CITY_MONTH_SQL,
    "climate_cube": CLIMATE_CUBE_SQL,
    "daily_from_hourly": DAILY_FROM_HOURLY_SQL,
    "dim_time": DIM_TIME_SQL,
    "preview": PREVIEW_SQL,
    "missing_hours_by_site_day": MISSING_HOURS_BY_SITE_DAY_SQL,
    "ingestion_lag_by_site": INGESTION_LAG_BY_SITE_SQL,
    "sites_without_readings": SITES_WITHOUT_READINGS_SQL,
    "fetch_failures_by_site": FETCH_FAILURES_BY_SITE_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "describe_categorical": DESCRIBE_CATEGORICAL_SQL,
    "histogram": HISTOGRAM_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "monthly_means": MONTHLY_MEANS_SQL,
    "joint_density": JOINT_DENSITY_SQL,
    "humidity_features": HUMIDITY_FEATURES_SQL,
    "label_encode": LABEL_ENCODE_SQL,
    "filter_into_table": FILTER_INTO_TABLE_SQL,
    "delete_by_key": DELETE_BY_KEY_SQL,
    "unique_match_lookup": UNIQUE_MATCH_LOOKUP_SQL,
    "insert_missing": INSERT_MISSING_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "standardize": STANDARDIZE_SQL,
    "derive_periods": DERIVE_PERIODS_SQL,
    "archive_daily_flatten": ARCHIVE_DAILY_FLATTEN_SQL,
    "recode_weather_codes": RECODE_WEATHER_CODES_SQL,
    "power_hourly_flatten": POWER_HOURLY_FLATTEN_SQL,
    "power_daily_flatten": POWER_DAILY_FLATTEN_SQL,
    "star_load": STAR_LOAD_FACT_SQL,
    "conformed_star": CONFORMED_STAR_FACT_SQL,
    "integrity_check": INTEGRITY_CHECK_SQL,
    "union_observation_sources": UNION_OBSERVATION_SOURCES_SQL,
    "hourly_backfill_csv": HOURLY_BACKFILL_CSV_SQL,
    "daily_csv_load": DAILY_CSV_LOAD_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "select_sites": SELECT_SITES_SQL,
    "scheduled_hourly_load": SCHEDULED_HOURLY_LOAD_SQL,
    "merge_upsert": MERGE_UPSERT_SQL,
    "current_weather_flatten": CURRENT_WEATHER_FLATTEN_SQL,
}
