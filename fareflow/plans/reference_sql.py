"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each constant computes, over the tables ``trip_records``, ``trip_text_rows``
and ``taxi_zones``, the same rows as the job of the same name in
:mod:`fareflow.plans.jobs`. Tests run both and compare them. Jobs built on
approximate quantiles or random samples have no constant here.

Spark and DuckDB agree on NULL logic, but NaN compares above every number in
both, so every comparison below excludes NaN explicitly. The NaN test compares
the value's text with 'nan': DuckDB evaluates ``isnan`` over a Parquet column
(in WHERE clauses) from the column's min/max statistics, which leave NaN out,
and so finds none.
"""

from __future__ import annotations

from fareflow.schema import DOUBLE_COLUMNS, INT_COLUMNS, NARROWED_MEASURES, NUMERIC_COLUMNS, RAW_COLUMNS

P, D = "lpep_pickup_datetime", "lpep_dropoff_datetime"
NO_EHAIL = [c for c in RAW_COLUMNS if c != "ehail_fee"]
COLS = ", ".join(RAW_COLUMNS)
COLS_NO_EHAIL = ", ".join(NO_EHAIL)


def _isnan(c: str) -> str:
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {_isnan(c)})" if c in DOUBLE_COLUMNS else f"({c} IS NOT NULL)"


NON_NEGATIVE = " AND ".join(f"{_present(c)} AND {c} >= 0" for c in NUMERIC_COLUMNS)
BUSINESS = (
    f"total_amount > 5 AND NOT {_isnan('total_amount')} AND trip_distance > 0 AND NOT {_isnan('trip_distance')} "
    "AND passenger_count > 0 AND RatecodeID NOT IN (3, 4) AND payment_type NOT IN (4, 5)"
)
SURCHARGE_ERA = (
    f"((year({P}) >= 2015 AND improvement_surcharge = 0.3) OR (year({P}) < 2015 AND improvement_surcharge = 0.0))"
)
NARROWED = ", ".join(
    f"CAST({c} AS FLOAT) AS {c}" if c in NARROWED_MEASURES else c for c in NO_EHAIL
)
MINUTES = f"(epoch({D} - {P}) / 60.0)"
WHOLE_MINUTES = f"((epoch(date_trunc('second', {D})) - epoch(date_trunc('second', {P}))) / 60.0)"

BRONZE_STANDARD = f"SELECT {NARROWED} FROM trip_records WHERE {NON_NEGATIVE}"
BRONZE_STRICT = f"SELECT {COLS_NO_EHAIL} FROM trip_records WHERE {NON_NEGATIVE}"
# Silver rows before clipping: every column that clipping leaves alone.
SILVER_ROWS = f"""
SELECT *, {WHOLE_MINUTES} AS trip_duration,
  CASE WHEN {WHOLE_MINUTES} > 0 THEN CAST(trip_distance AS DOUBLE) / ({WHOLE_MINUTES} / 60.0) ELSE 0.0 END
    AS avg_speed_kmh
FROM ({BRONZE_STANDARD}) AS b WHERE {BUSINESS}
"""


def _clip(c: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {_isnan(c)} THEN {c} WHEN {c} < {lo} THEN {lo} WHEN {c} > {hi} THEN {hi} ELSE {c} END"


def _quantile(c: str, p: float, source: str) -> str:
    return f"(SELECT quantile_cont({c}, {p}) FROM {source} WHERE {c} IS NOT NULL AND NOT {_isnan(c)})"


EXPLORE_BASE = f"""
SELECT {COLS_NO_EHAIL}, {MINUTES} AS trip_duration,
  CAST(trip_distance AS DOUBLE) / {MINUTES} AS avg_speed,
  CAST(hour({P}) AS INTEGER) AS hour, CAST(isodow({P}) - 1 AS INTEGER) AS day_of_week,
  isodow({P}) >= 6 AS is_weekend
FROM trip_records WHERE {NON_NEGATIVE} AND {BUSINESS} AND {MINUTES} > 0
"""
_EXPLORE_OUT = ", ".join(
    _clip(c, _quantile(c, 0.05, "base"), _quantile(c, 0.95, "base")) + f" AS {c}"
    if c in ("trip_distance", "fare_amount") else c
    for c in NO_EHAIL + ["trip_duration", "avg_speed", "hour", "day_of_week", "is_weekend"]
)
CLEAN_EXPLORE = f"WITH base AS ({EXPLORE_BASE}) SELECT {_EXPLORE_OUT} FROM base"

TRIP_DURATION = f"SELECT {P}, {D}, {MINUTES} AS trip_duration FROM trip_records"
PICKUP_HOUR = f"SELECT {P}, CAST(hour({P}) AS INTEGER) AS hour FROM trip_records"
WEEKDAY_NAME = f"SELECT {P}, strftime({P}, '%a') AS day_of_week FROM trip_records"
WEEKDAY_INDEX = f"SELECT {P}, CAST(isodow({P}) - 1 AS INTEGER) AS day_of_week FROM trip_records"
WEEKEND_FLAG = (
    f"SELECT {P}, CAST(coalesce(isodow({P}) >= 6, false) AS INTEGER) AS weekend, "
    f"coalesce(isodow({P}) >= 6, false) AS is_weekend FROM trip_records"
)
SPEED_PER_HOUR = (
    f"SELECT trip_distance, {MINUTES} AS trip_duration, "
    f"CASE WHEN {MINUTES} > 0 THEN trip_distance / ({MINUTES} / 60.0) ELSE 0.0 END AS avg_speed_kmh FROM trip_records"
)
SPEED_PER_MINUTE = (
    f"SELECT trip_distance, {MINUTES} AS trip_duration, "
    f"CASE WHEN {MINUTES} > 0 THEN trip_distance / {MINUTES} END AS avg_speed FROM trip_records"
)
CO2_EMISSIONS = "SELECT trip_distance, trip_distance * 170.0 AS co2_emissions_kg FROM trip_records"
DATE_PARTS = f"SELECT {P}, CAST(year({P}) AS INTEGER) AS pickup_year, CAST({P} AS DATE) AS trip_date FROM trip_records"

CAST_MEASURES = "SELECT " + ", ".join(
    f"CAST({c} AS FLOAT) AS {c}" if c in NARROWED_MEASURES else c for c in RAW_COLUMNS
) + " FROM trip_records"
DROP_COLUMNS = f"SELECT {COLS_NO_EHAIL} FROM trip_records"
DROP_SPARSE_COLUMNS = DROP_COLUMNS
NON_NEGATIVE_ROWS = f"SELECT {COLS} FROM trip_records WHERE {NON_NEGATIVE}"
BUSINESS_RULES = f"SELECT {COLS} FROM trip_records WHERE {BUSINESS}"
SURCHARGE_ERA_ROWS = f"SELECT {COLS} FROM trip_records WHERE {SURCHARGE_ERA}"
POSITIVE_DURATION = f"SELECT {COLS} FROM trip_records WHERE {D} > {P}"
DROP_NULL_ROWS = f"SELECT {COLS_NO_EHAIL} FROM trip_records WHERE " + " AND ".join(
    _present(c) for c in NO_EHAIL
)
PREVIEW = f"SELECT {COLS} FROM trip_records ORDER BY " + ", ".join(
    f"{c} ASC NULLS LAST" for c in [P] + [c for c in RAW_COLUMNS if c != P]
) + " LIMIT 20"

CLIP_EXACT = "WITH base AS (SELECT * FROM trip_records) SELECT " + ", ".join(
    _clip(c, _quantile(c, 0.05, "base"), _quantile(c, 0.95, "base")) + f" AS {c}"
    if c in ("trip_distance", "fare_amount") else c
    for c in RAW_COLUMNS
) + " FROM base"
QUANTILES_EXACT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.05) AS q_low, quantile_cont({c}, 0.95) AS q_high "
    f"FROM trip_records WHERE {c} IS NOT NULL AND NOT {_isnan(c)}"
    for c in DOUBLE_COLUMNS
)

DAILY_TRIPS = f"SELECT CAST({P} AS DATE) AS trip_date, count(*) AS daily_trip_count FROM ({SILVER_ROWS}) GROUP BY 1"
DAILY_MOVING_AVG = (
    f"SELECT trip_date, daily_trip_count, avg(daily_trip_count) OVER (ORDER BY trip_date ASC NULLS LAST "
    f"ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d FROM ({DAILY_TRIPS})"
)
DAILY_AVG_FARE = (
    f"SELECT CAST({P} AS DATE) AS trip_date, avg(CAST(total_amount AS DOUBLE)) AS avg_total_amount, "
    f"count(*) AS trip_count FROM ({SILVER_ROWS}) GROUP BY 1"
)
ZONE_DEMAND_PROFILE = f"""
SELECT s.PULocationID, z.Borough, z.Zone, count(*) AS trips,
  sum(CAST(s.total_amount AS DOUBLE)) AS total_revenue, avg(s.avg_speed_kmh) AS avg_speed_kmh
FROM ({SILVER_ROWS}) AS s LEFT JOIN taxi_zones AS z ON s.PULocationID = z.LocationID
GROUP BY s.PULocationID, z.Borough, z.Zone
"""
BOROUGH_FLOWS = f"""
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*) AS trips,
  avg(CAST(s.trip_distance AS DOUBLE)) AS avg_distance
FROM ({SILVER_ROWS}) AS s
LEFT JOIN taxi_zones AS pz ON s.PULocationID = pz.LocationID
LEFT JOIN taxi_zones AS dz ON s.DOLocationID = dz.LocationID
GROUP BY 1, 2
"""
ZONE_HOURLY_PROFILE = f"""
SELECT s.PULocationID, z.Borough, z.Zone, strftime(s.{P}, '%a') AS day_of_week, CAST(hour(s.{P}) AS INTEGER) AS hour,
  count(*) AS trips, sum(CAST(s.total_amount AS DOUBLE)) AS total_revenue, avg(s.avg_speed_kmh) AS avg_speed_kmh
FROM ({SILVER_ROWS}) AS s LEFT JOIN taxi_zones AS z ON s.PULocationID = z.LocationID
GROUP BY s.PULocationID, z.Borough, z.Zone, 4, 5
"""
PAYMENT_MIX_BY_BOROUGH = f"""
SELECT z.Borough AS pickup_borough, strftime(s.{P}, '%a') AS day_of_week, count(*) AS trips,
  count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share,
  count(*) FILTER (WHERE payment_type = 2) / count(*) AS cash_share,
  count(*) FILTER (WHERE payment_type NOT IN (1, 2)) / count(*) AS other_share
FROM ({SILVER_ROWS}) AS s LEFT JOIN taxi_zones AS z ON s.PULocationID = z.LocationID
GROUP BY 1, 2
"""
DROPOFF_ZONE_DEMAND = f"""
SELECT s.DOLocationID, CAST(hour(s.{D}) AS INTEGER) AS hour, any_value(z.Borough) AS Borough, any_value(z.Zone) AS Zone,
  count(*) AS trips, sum(CAST(s.total_amount AS DOUBLE)) AS total_revenue
FROM ({SILVER_ROWS}) AS s LEFT JOIN taxi_zones AS z ON s.DOLocationID = z.LocationID
GROUP BY 1, 2
"""
TRIP_DURATION_BY_BOROUGH_PAIR = f"""
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*) AS trips,
  quantile_cont({MINUTES}, 0.5) AS median_min, quantile_cont({MINUTES}, 0.9) AS p90_min
FROM ({SILVER_ROWS}) AS s
LEFT JOIN taxi_zones AS pz ON s.PULocationID = pz.LocationID
LEFT JOIN taxi_zones AS dz ON s.DOLocationID = dz.LocationID
WHERE {MINUTES} > 0 GROUP BY 1, 2
"""
REJECTED_TRIPS = f"""
WITH judged AS (
  SELECT z.Borough, total_amount, CASE
    WHEN NOT ({" AND ".join(_present(c) for c in NUMERIC_COLUMNS)}) THEN 'missing_number'
    WHEN NOT ({NON_NEGATIVE}) THEN 'negative_number'
    WHEN total_amount <= 5 THEN 'low_total' WHEN trip_distance = 0 THEN 'no_distance'
    WHEN passenger_count = 0 THEN 'no_passengers' WHEN RatecodeID IN (3, 4) THEN 'rate_code'
    WHEN payment_type IN (4, 5) THEN 'payment_type' ELSE 'kept' END AS outcome
  FROM trip_records LEFT JOIN taxi_zones AS z ON PULocationID = LocationID)
SELECT Borough, outcome, count(*) AS trips, sum(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS revenue,
  count(*) / sum(count(*)) OVER (PARTITION BY Borough) AS share
FROM judged GROUP BY Borough, outcome
"""
SEASON_COMPARISON = f"""
WITH days AS (
  SELECT CAST({P} AS DATE) AS d, PULocationID, 1 AS n, CAST(total_amount AS DOUBLE) AS r FROM ({SILVER_ROWS})
  WHERE CAST({P} AS DATE) BETWEEN DATE '2019-10-01' AND DATE '2019-12-31'
  UNION ALL SELECT trip_date, PULocationID, trips, revenue FROM demand_history),
months AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month, Borough, CAST(sum(n) AS BIGINT) AS trips,
    sum(r) / nullif(sum(n) FILTER (WHERE r IS NOT NULL), 0) AS avg_revenue
  FROM days LEFT JOIN taxi_zones ON PULocationID = LocationID GROUP BY 1, 2)
SELECT m.month, m.Borough, m.trips, m.avg_revenue, y.trips AS trips_year_ago,
  100.0 * (m.trips - y.trips) / nullif(y.trips, 0) AS change_pct
FROM months AS m LEFT JOIN months AS y
  ON m.month = y.month + INTERVAL 12 MONTH AND m.Borough IS NOT DISTINCT FROM y.Borough
"""
ZONE_DRIVER_BALANCE = f"""
WITH s AS ({SILVER_ROWS}), moves AS (
  SELECT PULocationID AS id, {P} AS t, 1 AS s, 0 AS e FROM s UNION ALL SELECT DOLocationID, {D}, 0, 1 FROM s)
SELECT id AS LocationID, strftime(t, '%a') AS day_of_week, CAST(hour(t) AS INTEGER) AS hour,
  any_value(Borough) AS Borough, any_value(Zone) AS Zone,
  CAST(sum(s) AS BIGINT) AS starts, CAST(sum(e) AS BIGINT) AS ends, CAST(sum(e) - sum(s) AS BIGINT) AS balance
FROM moves LEFT JOIN taxi_zones ON id = LocationID WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""
CARBON_REPORT = f"""
WITH s AS (SELECT *, {MINUTES} AS m, CAST(trip_distance AS DOUBLE) AS d FROM ({SILVER_ROWS}))
SELECT CAST(date_trunc('month', {P}) AS DATE) AS month, Borough, count(*) FILTER (WHERE d <= 100) AS trips,
  count(*) FILTER (WHERE d > 100) AS left_out, coalesce(sum(d) FILTER (WHERE d <= 100), 0) AS distance_km,
  coalesce(sum(d) FILTER (WHERE d <= 100), 0) * 0.181 AS co2_kg,
  sum(d) FILTER (WHERE d <= 100 AND m > 0 AND m <= 1440) * 60
    / sum(m) FILTER (WHERE d <= 100 AND m > 0 AND m <= 1440) AS avg_speed_kmh
FROM s LEFT JOIN taxi_zones ON PULocationID = LocationID GROUP BY 1, 2
"""
_NOT_NEGATIVE = " AND ".join(
    f"coalesce({c} >= 0" + (f" AND NOT {_isnan(c)}" if c in DOUBLE_COLUMNS else "") + ", true)" for c in NUMERIC_COLUMNS
)
_REAL_TRIPS = f"""
SELECT {P} AS p, {D} AS d, PULocationID, DOLocationID FROM (SELECT DISTINCT * FROM trip_records)
WHERE {_NOT_NEGATIVE} AND coalesce({BUSINESS}, true) AND {D} > {P} AND {D} - {P} <= INTERVAL 1440 MINUTE
"""
BUSY_DRIVERS = f"""
WITH trips AS ({_REAL_TRIPS}), pieces AS (
  SELECT p, d, unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM trips
), levels AS (
  SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS level FROM (
    SELECT p AS moment, 1 AS step FROM trips UNION ALL SELECT d, -1 FROM trips UNION ALL SELECT h, 0 FROM pieces
  ) GROUP BY moment
), peaks AS (SELECT date_trunc('hour', moment) AS h, max(level) AS peak FROM levels GROUP BY 1)
SELECT h AS hour_start, CAST(any_value(peak) AS BIGINT) AS peak_drivers,
  sum(epoch(least(d, h + INTERVAL 1 HOUR) - greatest(p, h))) / 3600 AS busy_hours,
  count(*) FILTER (WHERE p >= h) AS trips_started
FROM pieces JOIN peaks USING (h) GROUP BY h
"""
DRIVER_IDLE_TIME = f"""
WITH trips AS ({_REAL_TRIPS}), waits AS (
  SELECT t.DOLocationID, CAST(hour(t.d) AS INTEGER) AS hour, epoch(n.p - t.d) / 60 AS wait
  FROM trips AS t ASOF LEFT JOIN (SELECT DISTINCT PULocationID, p FROM trips) AS n ON t.DOLocationID = n.PULocationID AND t.d <= n.p)
SELECT DOLocationID, hour, any_value(Borough) AS Borough, any_value(Zone) AS Zone, count(*) AS dropoffs,
  count(*) - count(wait) AS no_pickup, quantile_cont(wait, 0.5) AS median_wait_min, quantile_cont(wait, 0.9) AS p90_wait_min
FROM waits LEFT JOIN taxi_zones ON DOLocationID = LocationID GROUP BY 1, 2
"""
CORRECTED_DEMAND = f"""
SELECT trip_date, hour, PULocationID, CAST(sum(n) AS BIGINT) AS trips, sum(r) FILTER (WHERE NOT {_isnan("r")}) AS revenue,
  CAST(coalesce(sum(n) FILTER (WHERE r IS NULL OR {_isnan("r")}), 0) AS BIGINT) AS trips_without_revenue
FROM (
  SELECT trip_date, hour, PULocationID, trips AS n, revenue AS r FROM demand_history
  UNION ALL SELECT CAST({P} AS DATE), CAST(hour({P}) AS INTEGER), PULocationID, 1, CAST(total_amount AS DOUBLE)
  FROM ({SILVER_ROWS}) WHERE CAST({P} AS DATE) BETWEEN DATE '2019-10-01' AND DATE '2019-12-31')
GROUP BY 1, 2, 3 HAVING sum(n) != 0
"""
DEMAND_CUBE = f"""
WITH days AS (
  SELECT PULocationID, Borough, CAST(date_trunc('month', trip_date) AS DATE) AS month,
    strftime(trip_date, '%a') AS day_of_week, trips, revenue
  FROM ({CORRECTED_DEMAND}) LEFT JOIN taxi_zones ON PULocationID = LocationID)
SELECT CASE WHEN GROUPING(PULocationID) = 0 THEN 'zone' WHEN GROUPING(Borough) = 0 THEN 'borough' ELSE 'city' END AS level,
  Borough, PULocationID, month, day_of_week, CAST(sum(trips) AS BIGINT) AS trips, sum(revenue) AS revenue
FROM days GROUP BY GROUPING SETS ((), (Borough), (Borough, PULocationID)), CUBE (month, day_of_week)
"""
TRAVEL_TIME_MATRIX = f"""
WITH RECURSIVE places AS (SELECT LocationID AS id FROM taxi_zones WHERE Borough != 'Unknown'),
medians AS (
  SELECT PULocationID AS a, DOLocationID AS b, count(*) AS n, quantile_cont({MINUTES}, 0.5) AS m FROM ({SILVER_ROWS})
  WHERE PULocationID != DOLocationID AND {MINUTES} > 0 AND {MINUTES} <= 1440
    AND PULocationID IN (FROM places) AND DOLocationID IN (FROM places) GROUP BY 1, 2),
chains(a, b, m, steps) USING KEY (a, b) AS (
  SELECT a, b, m, 1 FROM medians
  UNION SELECT a, b, min(m), any_value(steps) FROM (
    SELECT c.a, e.b, c.m + e.m AS m, c.steps + 1 AS steps FROM chains AS c JOIN medians AS e ON c.b = e.a AND c.a != e.b
      LEFT JOIN recurring.chains AS k ON k.a = c.a AND k.b = e.b WHERE k.m IS NULL OR c.m + e.m < k.m - 1e-9)
  GROUP BY 1, 2)
SELECT f.id AS from_zone, t.id AS to_zone, coalesce(x.n, 0) AS trips, coalesce(x.m, c.m) AS minutes
FROM places AS f JOIN places AS t ON f.id != t.id
LEFT JOIN medians AS x ON x.a = f.id AND x.b = t.id LEFT JOIN chains AS c ON c.a = f.id AND c.b = t.id
"""
SURGE_ALERTS = f"""
WITH days AS (SELECT isodow(trip_date) AS w, count(DISTINCT trip_date) AS days FROM demand_history GROUP BY 1),
usual AS (
  SELECT PULocationID, isodow(trip_date) AS w, hour, sum(trips) / any_value(days) AS usual
  FROM demand_history JOIN days ON w = isodow(trip_date) GROUP BY 1, 2, 3),
hours AS (
  SELECT date_trunc('hour', {P}) AS hour_start, PULocationID, count(*) AS trips FROM ({SILVER_ROWS})
  WHERE {P} IS NOT NULL GROUP BY 1, 2)
SELECT hour_start, h.PULocationID, Borough, Zone, trips, CAST(coalesce(usual, 0) AS DOUBLE) AS usual_trips
FROM hours AS h LEFT JOIN usual AS u ON u.PULocationID = h.PULocationID AND w = isodow(hour_start) AND u.hour = hour(hour_start)
LEFT JOIN taxi_zones ON h.PULocationID = LocationID
WHERE trips >= 2 * coalesce(usual, 0) AND trips - coalesce(usual, 0) >= 3
"""
SILVER_CHECKS = f"""
SELECT 'fare_non_negative' AS rule, count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0 AND NOT {_isnan("fare_amount")}, false)) AS violations FROM ({SILVER_ROWS})
UNION ALL SELECT 'distance_positive', count(*) FILTER (WHERE NOT coalesce(trip_distance > 0 AND NOT {_isnan("trip_distance")}, false)) FROM ({SILVER_ROWS})
UNION ALL SELECT 'pickup_present', count(*) FILTER (WHERE {P} IS NULL) FROM ({SILVER_ROWS})
"""
VENDOR_ENRICH = f"""
SELECT b.*, CASE b.VendorID WHEN 1 THEN 'Uber' WHEN 2 THEN 'Yellow Taxi' END AS VendorName
FROM ({BRONZE_STANDARD}) AS b
"""

_STRICT_BASE = f"""
SELECT *, {MINUTES} AS trip_duration_min,
  CASE WHEN {MINUTES} > 0 THEN trip_distance / ({MINUTES} / 60.0) ELSE 0.0 END AS avg_speed_kmh
FROM ({BRONZE_STRICT})
"""
SILVER_STRICT = f"WITH base AS ({_STRICT_BASE}) SELECT " + ", ".join(
    _clip(c, _quantile(c, 0.05, "base"), _quantile(c, 0.95, "base")) + f" AS {c}"
    if c in ("fare_amount", "trip_duration_min") else c
    for c in NO_EHAIL + ["trip_duration_min", "avg_speed_kmh"]
) + f" FROM base WHERE {BUSINESS} AND {SURCHARGE_ERA}"
PUBLISH_STRICT = f"""
SELECT 'silver_taxi_trips' AS table_name, count(*) AS row_count FROM ({SILVER_STRICT})
UNION ALL SELECT 'gold_daily_trips', count(DISTINCT CAST({P} AS DATE)) + max(CASE WHEN {P} IS NULL THEN 1 ELSE 0 END)
FROM ({SILVER_STRICT})
"""
PUBLISH_STANDARD = f"""
SELECT 'bronze_standard' AS table_name, count(*) AS row_count FROM ({BRONZE_STANDARD})
UNION ALL SELECT 'silver_standard', count(*) FROM ({SILVER_ROWS})
UNION ALL SELECT 'gold_rev_standard', count(*) FROM (SELECT DISTINCT strftime({P}, '%a'), payment_type FROM ({SILVER_ROWS}))
UNION ALL SELECT 'bronze_rev_lookup_standard', count(*) FROM ({BRONZE_STANDARD})
"""

TRIPS_BY_HOUR = f"SELECT hour, count(*) AS trip_count FROM ({CLEAN_EXPLORE}) WHERE hour IS NOT NULL GROUP BY 1"
TRIPS_BY_WEEKDAY = (
    f"SELECT day_of_week, count(*) AS trip_count FROM ({CLEAN_EXPLORE}) WHERE day_of_week IS NOT NULL GROUP BY 1"
)
SPEED_BY_HOUR = f"SELECT hour, avg(avg_speed) AS mean_speed FROM ({CLEAN_EXPLORE}) WHERE hour IS NOT NULL GROUP BY 1"
DISTANCE_FARE_PAIRS = f"SELECT trip_distance, fare_amount FROM ({CLEAN_EXPLORE})"
TOP_PICKUP_ZONES = f"""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, PULocationID ASC) AS INTEGER) AS rank, PULocationID, trip_count
FROM (SELECT PULocationID, count(*) AS trip_count FROM ({CLEAN_EXPLORE}) WHERE PULocationID IS NOT NULL GROUP BY 1)
ORDER BY trip_count DESC, PULocationID ASC LIMIT 10
"""
EQUALITY_LOOKUP = f"SELECT * FROM ({CLEAN_EXPLORE}) WHERE passenger_count = 2"
LOOKUP_LAYOUT = CLEAN_EXPLORE
JDBC_QUERY = f"""
SELECT CAST({P} AS DATE) AS trip_date, count(*) AS daily_trip_count,
  avg(count(*)) OVER (ORDER BY CAST({P} AS DATE) ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d
FROM ({CLEAN_EXPLORE}) GROUP BY 1
"""
HISTOGRAM = f"""
WITH v AS (SELECT avg_speed AS v FROM ({CLEAN_EXPLORE}) WHERE avg_speed IS NOT NULL AND NOT {_isnan("avg_speed")}),
e AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / 50.0)), 49) AS INTEGER) AS bin FROM v, e),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin, lo + r.bin * ((hi - lo) / 50.0) AS lower,
  CASE WHEN r.bin = 49 THEN hi ELSE lo + (r.bin + 1) * ((hi - lo) / 50.0) END AS upper,
  coalesce(c.n, 0) AS count
FROM (SELECT range AS bin FROM range(50)) AS r CROSS JOIN e LEFT JOIN c ON c.bin = r.bin
"""


def _box(c: str) -> str:
    q = f"(SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3 FROM x WHERE {c} IS NOT NULL AND NOT {_isnan(c)})"
    lo, hi = "(q.q1 - 1.5 * (q.q3 - q.q1))", "(q.q3 + 1.5 * (q.q3 - q.q1))"
    return (
        f"SELECT '{c}' AS column_name, q.q1, q.med AS median, q.q3, "
        f"min({c}) FILTER (WHERE {c} >= {lo}) AS whisker_low, max({c}) FILTER (WHERE {c} <= {hi}) AS whisker_high, "
        f"count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS outliers FROM x, {q} AS q GROUP BY q.q1, q.med, q.q3"
    )


BOX_STATS = f"WITH x AS ({CLEAN_EXPLORE}) {_box('trip_distance')} UNION ALL {_box('fare_amount')}"


def _stat(c: str, quartiles: bool) -> str:
    v = f"(CASE WHEN NOT {_isnan(c)} THEN CAST({c} AS DOUBLE) END)" if c in DOUBLE_COLUMNS else f"CAST({c} AS DOUBLE)"
    parts = [
        f"'{c}' AS column_name", f"count({v}) AS count", f"avg({v}) AS mean",
        f"stddev_samp({v}) AS stddev", f"min({v}) AS min", f"max({v}) AS max",
    ]
    if quartiles:
        parts += [f"quantile_cont({v}, {p}) AS p{int(p * 100)}" for p in (0.25, 0.5, 0.75)]
    return "SELECT " + ", ".join(parts) + " FROM trip_records"


DESCRIBE = " UNION ALL ".join(_stat(c, False) for c in NUMERIC_COLUMNS)
SUMMARY = " UNION ALL ".join(_stat(c, True) for c in NUMERIC_COLUMNS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_isnan(c)})" if c in DOUBLE_COLUMNS else f"({c} IS NULL)"


NULL_COUNTS = "SELECT " + ", ".join(f"count(*) FILTER (WHERE {_missing(c)}) AS {c}" for c in RAW_COLUMNS) + " FROM trip_records"
MISSING_REPORT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(round(CAST(count(*) FILTER (WHERE {_missing(c)}) AS DECIMAL(38,0)) / count(*), 4) AS FLOAT) AS missing_ratio FROM trip_records"
    for c in RAW_COLUMNS
)
ORDERED_REPORT = (
    "SELECT CAST(row_number() OVER (ORDER BY missing_ratio DESC, column_name ASC) AS INTEGER) AS position, "
    f"column_name, missing_ratio FROM ({MISSING_REPORT}) ORDER BY position"
)
FEATURE_CHECKS = f"""
WITH f AS (SELECT trip_distance, {MINUTES} AS d,
  CASE WHEN {MINUTES} > 0 THEN trip_distance / {MINUTES} END AS s FROM trip_records)
SELECT 'duration_positive' AS rule, count(*) FILTER (WHERE NOT coalesce(d > 0, false)) AS violations FROM f
UNION ALL SELECT 'distance_positive', count(*) FILTER (WHERE NOT coalesce(trip_distance > 0 AND NOT {_isnan("trip_distance")}, false)) FROM f
UNION ALL SELECT 'speed_present', count(*) FILTER (WHERE s IS NULL OR {_isnan("s")}) FROM f
"""
ANOMALY_AUDIT = f"""
SELECT 'negative_value' AS rule, count(*) FILTER (WHERE {" OR ".join(f"coalesce({c} < 0, false)" for c in NUMERIC_COLUMNS)}) AS violations FROM trip_records
UNION ALL SELECT 'distance_not_positive', count(*) FILTER (WHERE trip_distance <= 0 AND NOT {_isnan("trip_distance")}) FROM trip_records
UNION ALL SELECT 'total_at_most_5', count(*) FILTER (WHERE total_amount <= 5 AND NOT {_isnan("total_amount")}) FROM trip_records
UNION ALL SELECT 'extreme_distance', count(*) FILTER (WHERE trip_distance > 100 AND NOT {_isnan("trip_distance")}) FROM trip_records
UNION ALL SELECT 'bad_duration', count(*) FILTER (WHERE {MINUTES} <= 0 OR {MINUTES} > 1440) FROM trip_records
"""
HOURLY_TRIP_COUNTS = f"""
SELECT date_trunc('hour', {P}) AS window_start, date_trunc('hour', {P}) + INTERVAL 1 HOUR AS window_end,
  count(*) AS trips, sum(total_amount) AS revenue
FROM trip_records WHERE {NON_NEGATIVE} AND {P} IS NOT NULL GROUP BY 1, 2
"""

# Landing-file text: accepted numbers, flags and timestamps.
_INT_RE = r"^[+-]?[0-9]+$"
_DBL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_US_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"


def _t(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def _ts(c: str) -> str:
    t = _t(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_ISO_RE}') THEN try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '{_US_RE}') THEN try_strptime({t}, '%m/%d/%Y %I:%M:%S %p') END"
    )


def _ok(c: str) -> str:
    t = _t(c)
    if c in INT_COLUMNS:
        return f"({t} IS NULL OR (regexp_full_match({t}, '{_INT_RE}') AND TRY_CAST({t} AS INTEGER) IS NOT NULL))"
    if c in DOUBLE_COLUMNS:
        return f"({t} IS NULL OR (regexp_full_match({t}, '{_DBL_RE}') AND TRY_CAST({t} AS DOUBLE) IS NOT NULL))"
    if c == "store_and_fwd_flag":
        return f"({t} IS NULL OR upper({t}) IN ('Y', 'N'))"
    return "true"


def _typed(c: str) -> str:
    t = _t(c)
    if c in INT_COLUMNS:
        return f"TRY_CAST({t} AS INTEGER) AS {c}"
    if c in DOUBLE_COLUMNS:
        return f"TRY_CAST({t} AS DOUBLE) AS {c}"
    if c in (P, D):
        return f"{_ts(c)} AS {c}"
    if c == "store_and_fwd_flag":
        return f"upper({t}) AS {c}"
    return f"{t} AS {c}"


_HEADER = " AND ".join(f"coalesce({c} = '{c}', false)" for c in RAW_COLUMNS)
_ACCEPTED = " AND ".join(_ok(c) for c in RAW_COLUMNS)
TEXT_TRIP_INGEST = (
    f"SELECT row_id, file_name, {', '.join(_typed(c) for c in RAW_COLUMNS)} FROM trip_text_rows "
    f"WHERE NOT ({_HEADER}) AND {_ACCEPTED}"
)
LANDING_LOAD = f"""
SELECT CAST({P} AS DATE) AS trip_date, count(*) AS trips, sum(total_amount) AS total_revenue,
  CAST(sum(n - 1) AS BIGINT) AS redelivered
FROM (SELECT {COLS}, count(*) AS n FROM ({TEXT_TRIP_INGEST}) GROUP BY ALL)
WHERE {NON_NEGATIVE} AND {BUSINESS} GROUP BY 1
"""
PARSE_TIMESTAMPS = f"SELECT row_id, {_ts(P)} AS {P}, {_ts(D)} AS {D} FROM trip_text_rows"
TEXT_INGEST_REPORT = f"""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE NOT ({_HEADER}) AND {_ACCEPTED}) AS accepted,
  count(*) FILTER (WHERE NOT ({_HEADER}) AND NOT ({_ACCEPTED})) AS quarantined,
  count(*) FILTER (WHERE {_HEADER}) AS headers,
  count(*) FILTER (WHERE NOT ({_HEADER}) AND {_ACCEPTED} AND ({_ts(P)}) IS NULL) AS null_pickups
FROM trip_text_rows GROUP BY file_name
"""


def _silver_clipped(quantile: str) -> str:
    """Silver rows with duration and fare clipped to ``quantile`` bounds."""
    def q(c: str, p: float) -> str:
        return f"(SELECT {quantile}({c}, {p}) FROM s WHERE {c} IS NOT NULL AND NOT {_isnan(c)})"

    return (
        f"WITH s AS ({SILVER_ROWS}) SELECT *, "
        + ", ".join(f"{_clip(f'CAST({c} AS DOUBLE)', q(c, 0.05), q(c, 0.95))} AS {c}_clipped" for c in ("trip_duration", "fare_amount"))
        + " FROM s"
    )


# Gold tables over silver clipped at nearest-rank 5%/95% bounds; the approximate
# clipping of the standard profile must land close to these.
HOURLY_TRAFFIC_NEAREST_RANK = f"""
SELECT CAST(hour({P}) AS INTEGER) AS hour, strftime({P}, '%a') AS day_of_week,
  CAST(coalesce(isodow({P}) >= 6, false) AS INTEGER) AS weekend,
  avg(avg_speed_kmh) AS avg_speed_kmh, avg(trip_duration_clipped) AS avg_duration_min, count({P}) AS total_trips
FROM ({_silver_clipped('quantile_disc')}) GROUP BY 1, 2, 3
"""
REVENUE_METRICS_NEAREST_RANK = f"""
SELECT strftime({P}, '%a') AS day_of_week, payment_type, sum(CAST(total_amount AS DOUBLE)) AS total_revenue,
  avg(fare_amount_clipped) AS avg_fare, sum(CAST(CAST(CAST(trip_distance AS DOUBLE) * 170.0 AS FLOAT) AS DOUBLE)) AS total_co2_kg
FROM ({_silver_clipped('quantile_disc')}) GROUP BY 1, 2
"""
