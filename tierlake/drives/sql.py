"""The disk drive results stated a second time, in DuckDB's SQL. The tests compare the two."""

_DRIVE_DAYS = """
WITH days AS (
    SELECT drive_model, serial_number, snapshot_date, bool_or(failure = 1) AS failed
    FROM drive_days GROUP BY ALL
)"""

DRIVE_FAILURE_RATE_BY_MODEL = f"""{_DRIVE_DAYS}
SELECT drive_model, count(DISTINCT serial_number) AS drives, count(*) AS observed_days,
    count(*) FILTER (failed) AS failures, failures / observed_days AS daily_rate,
    daily_rate * 36500 AS annual_rate_pct
FROM days GROUP BY drive_model
"""

DRIVE_QUARTERLY_FAILURE_TREND = f"""{_DRIVE_DAYS}, quarters AS (
    SELECT drive_model, date_trunc('quarter', snapshot_date)::date AS quarter_start,
        count(*) AS observed_days, count(*) FILTER (failed) AS failures,
        36500 * failures / observed_days AS annual_rate_pct
    FROM days GROUP BY 1, 2
)
SELECT this.*, earlier.annual_rate_pct AS previous_rate_pct,
    36500 * sum(this.failures) OVER so_far / sum(this.observed_days) OVER so_far AS to_date_rate_pct
FROM quarters this LEFT JOIN quarters earlier ON earlier.drive_model = this.drive_model
    AND earlier.quarter_start + INTERVAL 3 MONTH = this.quarter_start
WINDOW so_far AS (PARTITION BY this.drive_model ORDER BY this.quarter_start)
"""

DRIVE_HEALTH_CHANGES = """
WITH readings AS (
    SELECT serial_number, snapshot_date, max(reallocated_sectors) AS sectors
    FROM drive_days WHERE reallocated_sectors >= 0 GROUP BY ALL
)
SELECT *, sectors - lag(sectors) OVER by_date AS added_sectors,
    (snapshot_date - lag(snapshot_date) OVER by_date)::int AS days_since_previous
FROM readings WINDOW by_date AS (PARTITION BY serial_number ORDER BY snapshot_date)
QUALIFY added_sectors > 0
"""

DRIVE_TEMPERATURE_SERIES = """
WITH days AS (
    SELECT serial_number, snapshot_date, max(temperature) AS celsius
    FROM drive_days WHERE temperature BETWEEN 1 AND 100 GROUP BY ALL
), months AS (
    SELECT serial_number, date_trunc('month', snapshot_date)::date AS month_start,
        count(*) AS measured_days, avg(celsius) AS mean_temperature,
        min(celsius) AS min_temperature, max(celsius) AS max_temperature
    FROM days GROUP BY ALL
)
SELECT this.*, earlier.mean_temperature AS previous_mean
FROM months this LEFT JOIN months earlier ON earlier.serial_number = this.serial_number
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
"""

DRIVE_FAILURE_RATE_BY_WEAR = """
WITH days AS (
    SELECT bool_or(failure = 1) AS failed,
        max(power_on_hours) FILTER (power_on_hours >= 0) // 8760 AS service_years,
        max(reallocated_sectors) FILTER (reallocated_sectors >= 0) > 0 AS has_reallocated
    FROM drive_days GROUP BY drive_model, serial_number, snapshot_date
)
SELECT service_years, has_reallocated, count(*) AS observed_days,
    count(*) FILTER (failed) AS failures, 36500 * failures / observed_days AS annual_rate_pct
FROM days GROUP BY service_years, has_reallocated
"""

DRIVE_MONTHLY_FLEET = """
WITH days AS (
    SELECT serial_number, snapshot_date, bool_or(failure = 1) AS failed,
        max(reallocated_sectors) > 0 AS worn
    FROM drive_days GROUP BY drive_model, serial_number, snapshot_date
)
SELECT date_trunc('month', snapshot_date)::date AS month_start, count(*) AS observed_days,
    count(*) FILTER (failed) AS failures, count(DISTINCT serial_number) AS drives,
    count(DISTINCT serial_number) FILTER (worn) AS worn_drives,
    36500 * failures / observed_days AS annual_rate_pct
FROM days GROUP BY 1
"""
