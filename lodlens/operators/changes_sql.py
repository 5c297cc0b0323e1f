"""DuckDB SQL stating the change-feed delivery reports over ``changesets``."""

_FIRST = """
SELECT * FROM changesets QUALIFY row_number() OVER (PARTITION BY dump_id, seq ORDER BY change_id) = 1"""

CHANGESET_LAG_SQL = f"""
SELECT dump_id, count(*) AS changes, avg(d) AS mean_delay_seconds, max(d) AS max_delay_seconds,
       count(*) FILTER (WHERE d > 3600) AS late
FROM (SELECT dump_id, (epoch_us(arrived_at) - epoch_us(published_at)) / 1e6 AS d FROM ({_FIRST}))
GROUP BY dump_id"""

LATE_CHANGES_SQL = f"""
SELECT change_id, dump_id, seq,
       CAST(floor((epoch_us(arrived_at) - epoch_us(published_at)) / 1e6) AS BIGINT) AS delay_seconds
FROM ({_FIRST}) WHERE epoch_us(arrived_at) - epoch_us(published_at) > 3600000000"""

DUPLICATE_DELIVERIES_SQL = """
SELECT dump_id, seq, count(*) AS deliveries, min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival, count(DISTINCT (published_at, op, line)) = 1 AS same_content
FROM changesets GROUP BY dump_id, seq HAVING count(*) >= 2"""

CHANGES_SQL = {
    "changeset_lag": CHANGESET_LAG_SQL,
    "late_changes": LATE_CHANGES_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
}
