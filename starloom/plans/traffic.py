"""Web-traffic jobs over the raw access-log table.

All of them start from ``parse_lines`` (a projection, no shuffle); counts
include repeated lines unless stated, and invalid lines are never counted
as traffic.  Aggregates combine map-side, so the crawler address that makes
a large share of all lines costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.clock import trunc_hour
from starloom.operators.ranking import attach_total, top_k_per_group
from starloom.operators.sessions import sessionize
from starloom.operators.weblogs import (
    PARSED_COLUMNS,
    assign_agents,
    extract_device,
    format_lines,
    parse_lines,
    valid_parsed,
)
from starloom.plans.reports import device_ranking
from starloom.session import new_run_dir
from starloom.plans.warehouse import Warehouse
from starloom.sources.logfiles import read_log_csv, write_log_csv
from starloom.sources.tables import Sources


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).weblogs


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_parsed(raw_lines(spark, source_dir))


def parse_weblogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw line with a validity flag and its typed fields (UTC times)."""
    p = parse_lines(raw_lines(spark, source_dir))
    return p.select(
        "logs", "valid", "client_ip", "user_name", "time", "request", "url", "response",
        "request_size", "user_agent",
    )


def parse_weblogs_add_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid lines with the zone offset added to the clock time instead of subtracted."""
    p = parse_lines(raw_lines(spark, source_dir), offset_mode="add")
    return p.where("valid").select("logs", "client_ip", "time")


def weblogs_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed web-log table: one row per valid line, duplicates and raw text kept."""
    return _valid(spark, source_dir).select(*PARSED_COLUMNS)


def quarantine_invalid_weblogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write lines that cannot be parsed to a table of their own, each with its reason, and read it back."""
    warehouse = Warehouse.fresh(spark)
    outcome = warehouse.quarantine_weblogs(raw_lines(spark, source_dir))
    if outcome.status != "Completed":
        raise RuntimeError(outcome.error)
    return warehouse.store.read("weblog_quarantine")


def extract_device_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The device name of every agent in the lookup pool."""
    pool = Sources(spark, source_dir).agent_pool
    return extract_device(pool).select("agent_id", "user_agent", "device")


def device_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and share of all valid rows per device."""
    per_device = _valid(spark, source_dir).groupBy("device").agg(F.count(F.lit(1)).alias("used_count"))
    total = per_device.agg(F.sum("used_count").alias("__total"))  # one row, broadcast back
    return attach_total(per_device, total).select(
        "device", "used_count", (F.col("used_count") / F.col("__total")).alias("share")
    )


def top_devices(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent devices over all valid log rows, ties by name."""
    return device_ranking(_valid(spark, source_dir), k)


def error_rate_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, error responses (status >= 400) and their share per device."""
    agg = _valid(spark, source_dir).groupBy("device").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("response") >= 400, 1).otherwise(0)).cast("bigint").alias("errors"),
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


def hourly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, bytes and distinct client addresses per UTC hour."""
    return _valid(spark, source_dir).groupBy(trunc_hour(F.col("time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("request_size").alias("bytes"),
        F.countDistinct("client_ip").alias("clients"),
    )


def status_code_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per month and status, with their share of the month."""
    agg = _valid(spark, source_dir).groupBy(
        F.trunc(F.to_date("time"), "month").alias("month"), "response"
    ).agg(F.count(F.lit(1)).alias("requests"))
    month_total = F.sum("requests").over(Window.partitionBy("month"))
    return agg.withColumn("share", F.col("requests") / month_total)


def top_client_ips(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses with share, distinct users and first/last seen."""
    valid = _valid(spark, source_dir)
    per_ip = valid.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("user_name").alias("users"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )
    top = per_ip.orderBy(F.desc("requests"), F.asc("client_ip")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("client_ip"))).cast("int")
    )
    with_total = attach_total(ranked, valid.agg(F.count(F.lit(1)).alias("__total")))
    return with_total.select(
        "rank", "client_ip", "requests", (F.col("requests") / F.col("__total")).alias("share"),
        "users", "first_seen", "last_seen",
    )


def top_users_by_requests(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Each month's ``k`` named users with the most requests (anonymous '-' excluded)."""
    named = _valid(spark, source_dir).where((F.col("user_name") != "-") & (F.col("user_name") != ""))
    per_user = named.groupBy(F.trunc(F.to_date("time"), "month").alias("month"), "user_name").agg(
        F.count(F.lit(1)).alias("requests")
    )
    top = top_k_per_group(
        per_user, ["month"], [F.desc("requests"), F.asc("user_name")], k, spread_col="user_name"
    )
    return top.select("month", "rank", "user_name", "requests")


def checkout_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per month that go on from a product page to the cart and to the checkout.

    A visit is what a named user requests on one UTC day.  One aggregate per
    visit keeps the first product time and the distinct seconds of its cart and
    checkout requests, at most a day's worth however busy the user is.
    """
    page = F.split_part(F.split_part("request", F.lit(" "), F.lit(2)), F.lit("?"), F.lit(1))
    requests = _valid(spark, source_dir).where("user_name <> '-'").select(
        "user_name", "time", F.to_date("time").alias("day"), page.alias("page")
    )

    def at(name: str) -> Column:
        return F.when(F.col("page") == name, F.col("time"))

    visits = requests.groupBy("user_name", "day").agg(
        F.min(at("/product")).alias("product"), F.collect_set(at("/cart")).alias("carts"),
        F.collect_set(at("/checkout")).alias("checkouts"),
    )
    cart = F.array_min(F.filter("carts", lambda t: t >= F.col("product")))
    checkout = F.array_min(F.filter("checkouts", lambda t: t >= F.col("cart")))
    return visits.withColumn("cart", cart).withColumn("checkout", checkout).groupBy(
        F.trunc("day", "month").alias("month")
    ).agg(
        F.count("*").alias("visits"), F.count("product").alias("product_visits"),
        F.count("cart").alias("cart_visits"), F.count("checkout").alias("checkout_visits"),
    )


def sessionize_weblogs(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per visitor (address and agent), split by ``gap_minutes`` of inactivity.

    Repeated lines are dropped before they are parsed, so only the lines are shuffled.
    """
    valid = valid_parsed(raw_lines(spark, source_dir).distinct())
    return sessionize(valid, ["client_ip", "user_agent"], "time", gap_minutes * 60)


def approx_distinct_visitors_daily(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact requests and estimated distinct client addresses per UTC day.

    A mergeable HyperLogLog sketch (2^``lg_k`` buckets, about 0.8% standard
    error at the default) is built per day and partition and merged, so no
    task ever holds a day's addresses; small days are counted exactly by the
    sketch's list mode.
    """
    return _valid(spark, source_dir).groupBy(F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", lg_k)).alias("visitors"),
    )


def approx_request_size_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per device: exact request count and approximate 50/90/99th size percentiles.

    ``percentile_approx`` keeps a mergeable sketch per device, so the hot
    device costs no single task more than its partial sketches.
    """
    sized = _valid(spark, source_dir).where(F.col("request_size").isNotNull())
    q = F.percentile_approx("request_size", [0.5, 0.9, 0.99], accuracy)
    agg = sized.groupBy("device").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    return agg.select(
        "device", "requests",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def assign_agents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event with the pool agent chosen by ``1 + (event_id mod pool size)``."""
    src = Sources(spark, source_dir)
    return assign_agents(src.events, src.agent_pool).select("event_id", "agent_id", "user_agent")


def format_weblogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render every request event as a combined-format access-log line."""
    src = Sources(spark, source_dir)
    return format_lines(assign_agents(src.events, src.agent_pool))


def export_weblogs_csv(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the raw log table as quoted CSV under header ``logs`` and read it back."""
    path = target_dir or new_run_dir(spark, "weblogs-csv")
    write_log_csv(Sources(spark, source_dir).weblogs, path)
    return read_log_csv(spark, path)


# -- DuckDB SQL stating what the jobs above return ---------------------------
PARSED_WEBLOGS_CTE = r"""
WITH g AS (
  SELECT logs,
         regexp_matches(logs, '^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$') AS layout_ok,
         regexp_extract(logs, '^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$', 4) AS bracket,
         regexp_extract(logs, '^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$', 6) AS status_txt,
         regexp_extract(logs, '^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$', 7) AS size_txt,
         regexp_extract(logs, '^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$', 1) AS client_ip,
         regexp_extract(logs, '^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$', 3) AS user_name,
         regexp_extract(logs, '^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$', 5) AS request,
         regexp_extract(logs, '^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$', 8) AS url,
         regexp_extract(logs, '^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$', 9) AS user_agent
  FROM weblogs
), t AS (
  SELECT *,
         regexp_matches(bracket, '^\d{2}/[A-Za-z]{3}/\d{4}[ :]\d{2}:\d{2}:[0-5]\d [+-]\d{4}$') AS time_shape_ok,
         try_strptime(substr(bracket, 1, 11) || ' ' || substr(bracket, 13, 8), '%d/%b/%Y %H:%M:%S') AS clock,
         (CASE WHEN substr(bracket, 22, 1) = '-' THEN -1 ELSE 1 END)
           * (TRY_CAST(substr(bracket, 23, 2) AS INTEGER) * 3600 + TRY_CAST(substr(bracket, 25, 2) AS INTEGER) * 60) AS off_s,
         (regexp_matches(status_txt, '^[+-]?\d+$') AND TRY_CAST(status_txt AS BIGINT) IS NOT NULL) AS status_ok
  FROM g
), parsed AS (
  SELECT logs,
         (layout_ok AND time_shape_ok AND clock IS NOT NULL AND status_ok) AS valid,
         CASE WHEN NOT layout_ok THEN 'layout'
              WHEN NOT time_shape_ok OR clock IS NULL THEN 'time'
              WHEN NOT status_ok THEN 'number' END AS reason,
         client_ip, user_name,
         clock - to_seconds(off_s) AS time,
         clock + to_seconds(off_s) AS time_added,
         request, url,
         TRY_CAST(status_txt AS BIGINT) AS response,
         CASE WHEN regexp_matches(size_txt, '^[+-]?\d+$') THEN TRY_CAST(size_txt AS BIGINT) END AS request_size,
         user_agent,
         trim(string_split(split_part(user_agent, ';', 1), '(')[-1]) AS device
  FROM t
), v AS (SELECT * FROM parsed WHERE valid)
"""

PARSE_WEBLOGS_SQL = PARSED_WEBLOGS_CTE + """
SELECT logs, valid,
       CASE WHEN valid THEN client_ip END AS client_ip, CASE WHEN valid THEN user_name END AS user_name,
       CASE WHEN valid THEN time END AS time, CASE WHEN valid THEN request END AS request,
       CASE WHEN valid THEN url END AS url, CASE WHEN valid THEN response END AS response,
       CASE WHEN valid THEN request_size END AS request_size, CASE WHEN valid THEN user_agent END AS user_agent
FROM parsed
"""

PARSE_WEBLOGS_ADD_OFFSET_SQL = PARSED_WEBLOGS_CTE + "SELECT logs, client_ip, time_added AS time FROM v"

WEBLOGS_TABLE_SQL = PARSED_WEBLOGS_CTE + """
SELECT client_ip, user_name, time, request, url, response, request_size, user_agent, device, logs FROM v
"""

QUARANTINE_SQL = PARSED_WEBLOGS_CTE + "SELECT logs, reason FROM parsed WHERE NOT valid"

TOP_DEVICES_SQL = PARSED_WEBLOGS_CTE + """
SELECT device, COUNT(*) AS used_count FROM v GROUP BY device ORDER BY used_count DESC, device LIMIT 5
"""

DEVICE_COUNTS_SQL = PARSED_WEBLOGS_CTE + """
SELECT device, COUNT(*) AS used_count, COUNT(*) / (SELECT COUNT(*) FROM v) AS share FROM v GROUP BY device
"""

ERROR_RATE_BY_DEVICE_SQL = PARSED_WEBLOGS_CTE + """
SELECT device, COUNT(*) AS requests, CAST(SUM(CASE WHEN response >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS errors,
       SUM(CASE WHEN response >= 400 THEN 1 ELSE 0 END) / COUNT(*) AS error_rate
FROM v GROUP BY device
"""

HOURLY_TRAFFIC_SQL = PARSED_WEBLOGS_CTE + """
SELECT date_trunc('hour', time) AS hour, COUNT(*) AS requests, CAST(SUM(request_size) AS BIGINT) AS bytes,
       COUNT(DISTINCT client_ip) AS clients
FROM v GROUP BY 1
"""

STATUS_CODE_SUMMARY_SQL = PARSED_WEBLOGS_CTE + """
SELECT month, response, requests, requests / SUM(requests) OVER (PARTITION BY month) AS share FROM (
  SELECT CAST(date_trunc('month', time) AS DATE) AS month, response, COUNT(*) AS requests FROM v GROUP BY 1, 2
)
"""

TOP_CLIENT_IPS_SQL = PARSED_WEBLOGS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY requests DESC, client_ip) AS INTEGER) AS rank, client_ip, requests,
       requests / (SELECT COUNT(*) FROM v) AS share, users, first_seen, last_seen
FROM (SELECT client_ip, COUNT(*) AS requests, COUNT(DISTINCT user_name) AS users, MIN(time) AS first_seen,
             MAX(time) AS last_seen FROM v GROUP BY client_ip)
ORDER BY requests DESC, client_ip LIMIT 10
"""

TOP_USERS_BY_REQUESTS_SQL = PARSED_WEBLOGS_CTE + """
SELECT month, rank, user_name, requests FROM (
  SELECT month, user_name, requests,
         CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY requests DESC, user_name) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', time) AS DATE) AS month, user_name, COUNT(*) AS requests
        FROM v WHERE user_name <> '-' AND user_name <> '' GROUP BY 1, 2)
) WHERE rank <= 5
"""

CHECKOUT_FUNNEL_SQL = PARSED_WEBLOGS_CTE + """
, r AS (
  SELECT user_name, CAST(time AS DATE) AS day, time, split_part(split_part(request, ' ', 2), '?', 1) AS page
  FROM v WHERE user_name <> '-'
), p AS (SELECT user_name, day, MIN(time) AS t FROM r WHERE page = '/product' GROUP BY 1, 2),
c AS (SELECT r.user_name, r.day, MIN(r.time) AS t FROM r JOIN p USING (user_name, day)
      WHERE page = '/cart' AND r.time >= p.t GROUP BY 1, 2),
k AS (SELECT DISTINCT r.user_name, r.day FROM r JOIN c USING (user_name, day)
      WHERE page = '/checkout' AND r.time >= c.t)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS visits, COUNT(p.t) AS product_visits,
       COUNT(c.t) AS cart_visits, COUNT(k.user_name) AS checkout_visits
FROM (SELECT DISTINCT user_name, day FROM r) LEFT JOIN p USING (user_name, day) LEFT JOIN c USING (user_name, day)
     LEFT JOIN k USING (user_name, day)
GROUP BY 1
"""

SESSIONIZE_WEBLOGS_SQL = PARSED_WEBLOGS_CTE + """
, d AS (SELECT DISTINCT ON (logs) client_ip, user_agent, time FROM v),
f AS (
  SELECT *, CASE WHEN date_diff('second', LAG(time) OVER w, time) IS NULL
                   OR date_diff('second', LAG(time) OVER w, time) > 1800 THEN 1 ELSE 0 END AS new_session
  FROM d WINDOW w AS (PARTITION BY client_ip, user_agent ORDER BY time)
), s AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY client_ip, user_agent ORDER BY time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
  FROM f
)
SELECT client_ip, user_agent, CAST(session_index AS INTEGER) AS session_index, MIN(time) AS session_start,
       MAX(time) AS session_end, COUNT(*) AS requests
FROM s GROUP BY 1, 2, 3
"""

EXTRACT_DEVICE_SQL = """
SELECT agent_id, user_agent, trim(string_split(split_part(user_agent, ';', 1), '(')[-1]) AS device FROM agent_pool
"""

ASSIGN_AGENTS_SQL = """
SELECT e.event_id, a.agent_id, a.user_agent
FROM events e LEFT JOIN agent_pool a ON a.agent_id = 1 + (e.event_id % (SELECT COUNT(*) FROM agent_pool))
"""

FORMAT_WEBLOGS_SQL = """
SELECT e.event_id,
  COALESCE(CAST(((167772160 + e.event_id) // 16777216) % 256 AS VARCHAR) || '.' ||
           CAST(((167772160 + e.event_id) // 65536) % 256 AS VARCHAR) || '.' ||
           CAST(((167772160 + e.event_id) // 256) % 256 AS VARCHAR) || '.' ||
           CAST((167772160 + e.event_id) % 256 AS VARCHAR), '-')
  || ' - ' || COALESCE('user' || CAST(e.user_id AS VARCHAR), '-')
  || ' [' || COALESCE(strftime(date_trunc('second', e.ts), '%d/%b/%Y %H:%M:%S') || ' +0500', '-') || '] "'
  || COALESCE('GET /' || e.event_type || ' HTTP/1.1', '-') || '" '
  || CASE WHEN e.event_type = 'error' THEN '400' ELSE '200' END || ' '
  || COALESCE(CAST(100 + e.event_id % 3901 AS VARCHAR), '-')
  || ' "example.com/start" "' || COALESCE(a.user_agent, '-') || '"' AS logs
FROM events e LEFT JOIN agent_pool a ON a.agent_id = 1 + (e.event_id % (SELECT COUNT(*) FROM agent_pool))
"""

HOURLY_DEVICE_COUNTS_SQL = PARSED_WEBLOGS_CTE + """
SELECT date_trunc('hour', time) AS hour, device, COUNT(*) AS requests FROM v GROUP BY 1, 2
"""


def referrer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, distinct visitors (client addresses) and error share per referrer host.

    The host is the referrer up to its first '/', with any scheme removed;
    a referrer of '-' means none was sent and keeps that label.
    """
    valid = _valid(spark, source_dir)
    no_scheme = F.regexp_replace(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.when(F.col("url") == "-", F.lit("-")).otherwise(F.lower(F.substring_index(no_scheme, "/", 1)))
    return valid.groupBy(host.alias("referrer_host")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("client_ip").alias("visitors"),
        (F.sum(F.when(F.col("response") >= 400, 1).otherwise(0)) / F.count(F.lit(1))).alias("error_share"),
    )


REFERRER_SUMMARY_SQL = PARSED_WEBLOGS_CTE + r"""
SELECT CASE WHEN url = '-' THEN '-' ELSE lower(split_part(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '/', 1)) END AS referrer_host,
       COUNT(*) AS requests, COUNT(DISTINCT client_ip) AS visitors,
       SUM(CASE WHEN response >= 400 THEN 1 ELSE 0 END) / COUNT(*) AS error_share
FROM v GROUP BY 1
"""
