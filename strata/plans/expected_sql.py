"""What the trip jobs return, stated as SQL for DuckDB over the raw tables registered as views
under their names (``trip_records``, ``trip_arrivals``, ``trip_corrections``, ``zone_snapshot``).

Tests run these statements in DuckDB and compare them with the Spark jobs. Jobs whose output
holds the run's clock, or leaves a choice open (which duplicate survives), have no statement.

DuckDB rounds a double on its binary value (1.005 becomes 1.0) while Spark rounds its shortest
decimal form (1.01), so :func:`round2` goes through that decimal form explicitly.
"""

from __future__ import annotations

from strata.plans.trips import SOURCE_COLUMNS


def round2(x: str) -> str:
    """Half away from zero at 2 places, on the shortest decimal form; NaN and infinity pass."""
    return (
        f"CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
        f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END"
    )


COLS = ", ".join(SOURCE_COLUMNS)
FARE_PER_MILE = f"CASE WHEN trip_distance > 0 THEN {round2('fare_amount / trip_distance')} ELSE 0.0 END"
POSITIVE = "fare_amount > 0 AND trip_distance > 0"


def silver_of(table: str, columns: str = "*") -> str:
    return f"SELECT {columns}, {FARE_PER_MILE} AS fare_per_mile FROM {table} WHERE {POSITIVE}"


def metrics_of(silver: str, keys: str = "pickup_zip") -> str:
    return (
        f"SELECT {keys}, CAST(count(*) AS BIGINT) AS total_trips, "
        f"{round2('sum(fare_amount)')} AS total_revenue, {round2('avg(fare_amount)')} AS avg_fare, "
        f"{round2('avg(fare_per_mile)')} AS avg_fare_per_mile, {round2('avg(trip_distance)')} AS avg_trip_distance "
        f"FROM ({silver}) GROUP BY {keys}"
    )


def rule_counts(table: str, rules: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE coalesce({pred}, false)) AS BIGINT) AS passed, "
        f"CAST(count(*) FILTER (WHERE NOT coalesce({pred}, false)) AS BIGINT) AS failed FROM {table}"
        for name, pred in rules
    )


WARN_RULES = [("valid_fare", "fare_amount > 0"), ("valid_distance", "trip_distance > 0")]
SILVER_RULES = [*WARN_RULES, ("has_pickup_zip", "pickup_zip IS NOT NULL")]
MARK = "(SELECT max(pickup_datetime) FROM trip_records)"

SCAN_TRIPS = "SELECT * FROM trip_records"
POSITIVE_TRIPS = f"SELECT * FROM trip_records WHERE {POSITIVE}"
TRIP_FARE_PER_MILE = f"SELECT trip_id, fare_amount, trip_distance, {FARE_PER_MILE} AS fare_per_mile FROM trip_records"
SILVER_WITHOUT_STAMP = silver_of("trip_records")
ZONE_METRICS_WITHOUT_STAMP = metrics_of(silver_of("trip_records"))
ROUTE_METRICS = metrics_of(silver_of("trip_records") + " AND pickup_zip IS NOT NULL", "pickup_zip, dropoff_zip")
LATEST_PICKUP = "SELECT max(pickup_datetime) AS latest_timestamp FROM trip_records"
ARRIVALS_AFTER_MARK = f"SELECT * FROM trip_arrivals WHERE {MARK} IS NULL OR pickup_datetime > {MARK}"
ARRIVALS_ALL = "SELECT * FROM trip_arrivals"
ARRIVALS_LATE = (
    "SELECT *, CASE WHEN pickup_datetime IS NULL THEN 'no_timestamp' ELSE 'late' END AS reason "
    f"FROM trip_arrivals WHERE pickup_datetime IS NULL OR pickup_datetime <= {MARK}"
)
WARN_COUNTS = rule_counts("trip_records", WARN_RULES)
TRIPS_WITH_ZONE = "SELECT * FROM trip_records WHERE pickup_zip IS NOT NULL"
DUPLICATE_TRIPS = (
    "SELECT trip_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions "
    f"FROM (SELECT {COLS}, count(*) AS n FROM trip_records GROUP BY {COLS}) GROUP BY trip_id HAVING sum(n) >= 2"
)
NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM trip_records"
    for c in SOURCE_COLUMNS
)
INVALID_TRIPS = (
    "SELECT * FROM (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN NOT coalesce({p}, false) THEN '{n}' END" for n, p in SILVER_RULES)
    + "], lambda x: x IS NOT NULL) AS failed_rules FROM trip_records) WHERE len(failed_rules) > 0"
)
CORRECTION_CONFLICTS = (
    "SELECT c.trip_id, CAST(count(*) AS BIGINT) AS source_rows, CAST(t.n AS BIGINT) AS target_rows "
    "FROM trip_corrections c JOIN (SELECT trip_id, count(*) AS n FROM trip_records GROUP BY trip_id) t "
    "ON c.trip_id = t.trip_id GROUP BY c.trip_id, t.n HAVING count(*) >= 2"
)
GOLD_CHANGES = (
    "SELECT CASE WHEN n.pickup_zip IS NOT NULL OR n.total_trips IS NOT NULL THEN n.pickup_zip ELSE o.pickup_zip END AS pickup_zip, "
    "CASE WHEN o.total_trips IS NOT NULL AND n.total_trips IS NOT NULL THEN 'update' "
    "WHEN n.total_trips IS NOT NULL THEN 'insert' ELSE 'keep' END AS change, "
    "o.total_trips AS old_total_trips, n.total_trips AS new_total_trips "
    "FROM zone_snapshot o FULL OUTER JOIN ("
    + metrics_of(silver_of("trip_records") + " AND pickup_zip IS NOT NULL")
    + ") n ON o.pickup_zip = n.pickup_zip"
)
_SPARK_TYPE = (
    "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' "
    "WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' "
    "ELSE lower(data_type) END"
)
_BRONZE_TYPES = [
    ("trip_id", "string"), ("vendor_id", "int"), ("pickup_datetime", "timestamp"), ("dropoff_datetime", "timestamp"),
    ("passenger_count", "int"), ("trip_distance", "double"), ("pickup_longitude", "double"),
    ("pickup_latitude", "double"), ("rate_code_id", "int"), ("store_and_fwd_flag", "string"),
    ("dropoff_longitude", "double"), ("dropoff_latitude", "double"), ("payment_type", "int"),
    ("fare_amount", "double"), ("surcharge", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("total_amount", "double"), ("pickup_zip", "string"), ("dropoff_zip", "string"),
    ("ingestion_timestamp", "timestamp"),
]
ARRIVALS_SCHEMA_DRIFT = (
    "SELECT coalesce(e.name, a.column_name) AS column_name, e.type AS expected_type, a.t AS actual_type, "
    "CASE WHEN a.t IS NULL THEN 'missing' WHEN e.type IS NULL THEN 'extra' "
    "WHEN a.t = e.type THEN 'match' ELSE 'type_conflict' END AS status "
    "FROM (VALUES " + ", ".join(f"('{n}', '{t}')" for n, t in _BRONZE_TYPES) + ") e(name, type) "
    f"FULL OUTER JOIN (SELECT column_name, {_SPARK_TYPE} AS t FROM information_schema.columns "
    "WHERE table_name = 'trip_arrivals') a ON lower(e.name) = lower(a.column_name)"
)
_LATEST_CORRECTION = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC NULLS LAST, "
    "fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST, "
    "total_amount DESC NULLS LAST, payment_type DESC NULLS LAST) AS rn "
    "FROM trip_corrections WHERE trip_id IS NOT NULL) WHERE rn = 1"
)
_CORRECTED = {"fare_amount", "tip_amount", "tolls_amount", "total_amount", "payment_type"}
CORRECTED_TRIPS = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN c.trip_id IS NOT NULL THEN c.{col} ELSE t.{col} END AS {col}" if col in _CORRECTED else f"t.{col}"
        for col in SOURCE_COLUMNS
    )
    + f" FROM trip_records t LEFT JOIN ({_LATEST_CORRECTION}) c ON t.trip_id = c.trip_id"
)
APPENDED_WITH_NEW_COLUMN = (
    f"SELECT {COLS}, CAST(NULL AS DOUBLE) AS congestion_fee FROM trip_records "
    f"UNION ALL SELECT {COLS}, congestion_fee FROM trip_arrivals"
)
SNAPSHOT_EXPORT = "SELECT * FROM zone_snapshot"
HIGH_WATER_MARK_LOADS = (
    "SELECT 1 AS run, count(*) AS rows_read, count(*) AS rows_new, count(*) AS rows_appended, "
    "CAST(NULL AS TIMESTAMPTZ) AS mark FROM trip_records UNION ALL "
    "SELECT 2, (SELECT count(*) FROM trip_arrivals), count(*), count(DISTINCT trip_id), "
    f"{MARK} FROM trip_arrivals WHERE pickup_datetime > {MARK}"
)
_LAYER_COMMENTS = [
    ("bronze_taxi_trips", "Bronze table containing raw NYC Taxi trip data"),
    ("silver_taxi_trips", "Silver table with cleaned and enriched taxi trip data"),
    ("gold_zone_metrics", "Gold table with aggregated taxi metrics by pickup zone"),
    ("reporting_zone_metrics", "Reporting table with gold metrics for downstream consumption and reporting"),
]
_LAYER_KEYS = ["pipelines.autoOptimize.managed", "delta.autoOptimize.optimizeWrite", "delta.autoOptimize.autoCompact"]
LAYER_METADATA = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', '{c}', '{k}', 'true')" for t, c in _LAYER_COMMENTS for k in _LAYER_KEYS
) + ") m(table_name, comment, property_key, property_value)"
ZONE_VARIANTS = (
    "SELECT canonical AS canonical_pickup_zip, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS rows, "
    "CAST(sum(CASE WHEN raw <> canonical THEN n ELSE 0 END) AS BIGINT) AS variant_rows FROM ("
    "SELECT pickup_zip AS raw, regexp_replace(trim(pickup_zip), '-[0-9]{4}$', '') AS canonical, count(*) AS n "
    "FROM trip_records WHERE pickup_zip IS NOT NULL GROUP BY pickup_zip) GROUP BY canonical HAVING count(*) > 1"
)
_VALID_AFTER = "coalesce(new_fare > 0 AND trip_distance > 0 AND pickup_zip IS NOT NULL, false)"
_VALID_BEFORE = "coalesce(fare_amount > 0 AND trip_distance > 0 AND pickup_zip IS NOT NULL, false)"
CORRECTION_AUDIT = (
    "WITH coded AS (SELECT *, CASE WHEN reason IS NULL OR code = '' THEN 'unspecified' "
    "ELSE code END AS reason_code "
    "FROM (SELECT *, regexp_replace(lower(trim(split_part(reason, ':', 1))), '[\\s-]+', '_', 'g') AS code FROM trip_corrections)), "
    "totals AS (SELECT reason_code, count(*) AS corrections FROM coded GROUP BY reason_code), "
    "unmatched AS (SELECT reason_code, count(*) AS unmatched FROM coded c WHERE c.trip_id IS NULL OR NOT EXISTS "
    "(SELECT 1 FROM trip_records t WHERE t.trip_id = c.trip_id) GROUP BY reason_code), "
    "latest AS (SELECT trip_id, fare_amount AS new_fare, reason_code FROM (SELECT *, row_number() OVER (PARTITION BY trip_id "
    "ORDER BY corrected_at DESC NULLS LAST, fare_amount DESC NULLS LAST, reason_code DESC NULLS LAST) AS rn "
    "FROM coded WHERE trip_id IS NOT NULL) WHERE rn = 1), "
    "applied AS (SELECT l.reason_code, count(*) AS applied_rows, "
    "count(*) FILTER (WHERE t.fare_amount IS DISTINCT FROM l.new_fare) AS fare_changed_rows, "
    f"count(*) FILTER (WHERE NOT {_VALID_BEFORE} AND {_VALID_AFTER}) AS entered_silver_rows, "
    f"count(*) FILTER (WHERE {_VALID_BEFORE} AND NOT {_VALID_AFTER}) AS left_silver_rows "
    "FROM trip_records t JOIN latest l ON t.trip_id = l.trip_id GROUP BY l.reason_code) "
    "SELECT o.reason_code, CAST(o.corrections AS BIGINT) AS corrections, CAST(coalesce(u.unmatched, 0) AS BIGINT) AS unmatched, "
    "CAST(coalesce(a.applied_rows, 0) AS BIGINT) AS applied_rows, CAST(coalesce(a.fare_changed_rows, 0) AS BIGINT) AS fare_changed_rows, "
    "CAST(coalesce(a.entered_silver_rows, 0) AS BIGINT) AS entered_silver_rows, CAST(coalesce(a.left_silver_rows, 0) AS BIGINT) AS left_silver_rows "
    "FROM totals o LEFT JOIN unmatched u ON o.reason_code = u.reason_code LEFT JOIN applied a ON o.reason_code = a.reason_code"
)

# Every empty hour of every vendor, gathered into runs.
FEED_GAPS = """
WITH hours AS (
    SELECT vendor_id, CAST(floor(epoch(pickup_datetime) / 3600) AS BIGINT) AS h
    FROM (SELECT vendor_id, pickup_datetime FROM trip_records UNION ALL SELECT vendor_id, pickup_datetime FROM trip_arrivals)
    WHERE pickup_datetime IS NOT NULL
), empty AS (
    SELECT v.vendor_id, s.h
    FROM (SELECT DISTINCT vendor_id FROM hours WHERE vendor_id IS NOT NULL) v,
         (SELECT unnest(generate_series(min(h), max(h))) AS h FROM hours) s
    WHERE NOT EXISTS (SELECT 1 FROM hours t WHERE t.vendor_id = v.vendor_id AND t.h = s.h)
), runs AS (SELECT *, h - row_number() OVER (PARTITION BY vendor_id ORDER BY h) AS run FROM empty)
SELECT vendor_id, to_timestamp(min(h) * 3600) AS gap_start, to_timestamp((max(h) + 1) * 3600) AS gap_end, count(*) AS hours
FROM runs GROUP BY vendor_id, run
"""

# Zone metrics without their time of update, which is the run's clock.
_IN_ZONE = " AND pickup_zip IS NOT NULL"
ZONES_WITHOUT_ERASED_TRIPS = metrics_of(
    silver_of("trip_records") + _IN_ZONE + " AND trip_id NOT IN (SELECT trip_id FROM trip_corrections WHERE trip_id IS NOT NULL)"
)
_LATEST_FARE = (
    "SELECT trip_id, fare_amount AS fare FROM trip_corrections QUALIFY row_number() OVER "
    "(PARTITION BY trip_id ORDER BY corrected_at DESC NULLS LAST, fare_amount DESC NULLS LAST) = 1"
)
_REPRICED = (
    "(SELECT t.pickup_zip, t.trip_distance, CASE WHEN l.trip_id IS NULL THEN t.fare_amount ELSE l.fare END AS fare_amount "
    f"FROM ({silver_of('trip_records')}{_IN_ZONE}) t LEFT JOIN ({_LATEST_FARE}) l ON l.trip_id = t.trip_id)"
)
_MEASURED = "pickup_zip, fare_amount, trip_distance"
GOLD_AFTER_SILVER_CORRECTIONS = metrics_of(
    f"{silver_of(_REPRICED, _MEASURED)} UNION ALL {silver_of('trip_arrivals', _MEASURED)}{_IN_ZONE}"
)


def _one_per_trip(table: str) -> str:
    order = "fare_amount DESC, trip_distance DESC, pickup_zip DESC"
    return f"{silver_of(table, 'trip_id, ' + _MEASURED)}{_IN_ZONE} QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {order}) = 1"


ZONES_AFTER_TWO_DELIVERIES = metrics_of(
    f"SELECT * FROM ({_one_per_trip('trip_records')}) UNION ALL SELECT * FROM ({_one_per_trip('trip_arrivals')}) "
    f"WHERE trip_id NOT IN (SELECT trip_id FROM ({silver_of('trip_records')}{_IN_ZONE}))"
)


FARE_OUTLIERS = """
WITH valid AS (
    SELECT *, floor(trip_distance) AS miles FROM trip_records
    WHERE fare_amount > 0 AND trip_distance > 0 AND isfinite(fare_amount) AND isfinite(trip_distance)
), quartiles AS (
    SELECT rate_code_id, miles, quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3 FROM valid GROUP BY ALL
), limits AS (SELECT rate_code_id, miles, q1 - 3 * (q3 - q1) AS lower_limit, q3 + 3 * (q3 - q1) AS upper_limit FROM quartiles)
SELECT trip_id, v.rate_code_id, trip_distance, fare_amount, lower_limit, upper_limit
FROM valid v JOIN limits l ON v.miles = l.miles AND v.rate_code_id IS NOT DISTINCT FROM l.rate_code_id
WHERE fare_amount < lower_limit - 0.001 OR fare_amount > upper_limit + 0.001
"""

ZONE_DAYS_BY_WEEK = f"""
WITH placed AS (
    SELECT pickup_zip, trip_id, CAST(pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_date, max(fare_amount) AS fare
    FROM (SELECT {COLS} FROM trip_records UNION ALL SELECT {COLS} FROM trip_arrivals)
    WHERE {POSITIVE} AND pickup_zip IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL
), days AS (SELECT pickup_zip, pickup_date, count(*) AS trips, sum(fare) AS revenue FROM placed GROUP BY ALL),
listed AS (SELECT pickup_zip, pickup_date FROM days UNION SELECT pickup_zip, pickup_date + 7 FROM days WHERE pickup_date + 7 <= (SELECT max(pickup_date) FROM days))
SELECT l.pickup_zip, l.pickup_date, coalesce(d.trips, 0) AS trips, round(coalesce(d.revenue, 0), 2) AS revenue,
    coalesce(w.trips, 0) AS trips_week_before, round(coalesce(w.revenue, 0), 2) AS revenue_week_before
FROM listed l LEFT JOIN days d ON d.pickup_zip = l.pickup_zip AND d.pickup_date = l.pickup_date
LEFT JOIN days w ON w.pickup_zip = l.pickup_zip AND w.pickup_date = l.pickup_date - 7
"""

# Every row's fare after each of its corrections in turn; a day's last one against the day before's.
REVENUE_RESTATEMENTS = """
WITH steps AS (
    SELECT t.rowid AS trip, c.*, t.fare_amount AS delivered, t.pickup_zip,
        row_number() OVER (PARTITION BY t.rowid ORDER BY corrected_at NULLS FIRST, c.fare_amount NULLS FIRST) AS k
    FROM (SELECT row_number() OVER () AS rowid, * FROM trip_records) t JOIN trip_corrections c ON t.trip_id = c.trip_id
    WHERE trip_distance > 0 AND pickup_zip IS NOT NULL
), days AS (
    SELECT trip, pickup_zip, delivered, CAST(corrected_at AT TIME ZONE 'UTC' AS DATE) AS corrected_on, arg_max(CAST(struct_pack(f := fare_amount) AS STRUCT(f DOUBLE)), k).f AS after
    FROM steps GROUP BY ALL
), changes AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN delivered ELSE lag(after) OVER w END AS before
    FROM days WINDOW w AS (PARTITION BY trip ORDER BY corrected_on NULLS FIRST)
)
SELECT pickup_zip, corrected_on, CAST(count(*) FILTER (WHERE after > 0) - count(*) FILTER (WHERE before > 0) AS BIGINT) AS trips_change,
    round(sum(CASE WHEN after > 0 THEN after ELSE 0 END - CASE WHEN before > 0 THEN before ELSE 0 END), 2) AS revenue_change
FROM changes WHERE (coalesce(before > 0, false) OR coalesce(after > 0, false)) AND before IS DISTINCT FROM after GROUP BY ALL
"""


def _published(silver: str, publication: int) -> str:
    return f"SELECT {publication} AS publication, * FROM ({metrics_of(silver)})"


_CLEAN = lambda table: f"SELECT {COLS}, {FARE_PER_MILE} AS fare_per_mile FROM {table} WHERE {POSITIVE} AND pickup_zip IS NOT NULL"
# Versions of the zones as each publication leaves them, without the time of the last update.
PUBLISHED = f"{_published(_CLEAN('trip_records'), 2)} UNION ALL {_published(_CLEAN('trip_records') + ' UNION ALL ' + _CLEAN('trip_arrivals'), 3)}"
