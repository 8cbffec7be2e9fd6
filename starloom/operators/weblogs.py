"""Web-log operators: parse raw lines, quarantine bad ones, render and enrich.

Parsing is a pure projection (no shuffle, no Python): two regex passes per
line, then typed fields.  Invalid lines are never dropped silently; they are
returned with a reason so that valid plus quarantined equals the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.weblog import (
    device_of,
    format_ipv4,
    format_log_time,
    line_fields,
    rejection_reason,
)

PARSED_COLUMNS = (
    "client_ip", "user_name", "time", "request", "url", "response", "request_size",
    "user_agent", "device", "logs",
)


def parse_lines(lines: DataFrame, offset_mode: str = "utc") -> DataFrame:
    """Every input line with ``valid``, ``reason`` and the parsed fields.

    Fields are NULL on invalid lines; ``logs`` always keeps the raw text.
    """
    f = line_fields(F.col("logs"), offset_mode)
    valid = f["valid"]
    out = [
        F.col("logs"), valid.alias("valid"),
        F.when(~valid, rejection_reason(F.col("logs"))).alias("reason"),
    ]
    out += [F.when(valid, f[name]).alias(name) for name in PARSED_COLUMNS[:-1]]
    return lines.select(*out)


def valid_parsed(lines: DataFrame, offset_mode: str = "utc") -> DataFrame:
    """Valid lines only, in the parsed web-log table layout.

    The cheap validity test filters first; fields are cut only from lines
    that passed it.
    """
    f = line_fields(F.col("logs"), offset_mode)
    return lines.where(f["valid"]).select(
        *[f[name].alias(name) for name in PARSED_COLUMNS[:-1]], F.col("logs")
    )


def quarantined(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with the reason: layout, time or number."""
    f = line_fields(F.col("logs"))
    return lines.where(~f["valid"]).select("logs", rejection_reason(F.col("logs")).alias("reason"))


def extract_device(agents: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    return agents.withColumn("device", device_of(F.col(agent_col)))


def pool_size(pool: DataFrame) -> int:
    """Number of agents in the lookup pool (a single scalar to the driver)."""
    return pool.count()


def assign_agents(events: DataFrame, pool: DataFrame) -> DataFrame:
    """Give every event the pool agent ``1 + (event_id mod n)``.

    """
    n = pool_size(pool)
    keyed = events.withColumn(
        "agent_id", F.when(F.lit(n) > 0, F.pmod(F.col("event_id"), F.lit(max(n, 1))) + 1).cast("bigint")
    )
    return keyed.join(pool.select("agent_id", "user_agent"), "agent_id", "left")


def format_lines(events_with_agents: DataFrame, keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Render events as combined-format lines; NULL fields print as '-'.

    Returns the ``keep`` columns and ``logs``.
    """
    e = F.col("event_id")
    dash = F.lit("-")
    ip = F.coalesce(format_ipv4(F.lit(167772160) + e), dash)
    user = F.coalesce(F.concat(F.lit("user"), F.col("user_id").cast("string")), dash)
    when = F.coalesce(format_log_time(F.col("ts")), dash)
    request = F.coalesce(F.concat(F.lit("GET /"), F.col("event_type"), F.lit(" HTTP/1.1")), dash)
    status = F.when(F.col("event_type") == "error", F.lit("400")).otherwise(F.lit("200"))
    size = F.coalesce((F.lit(100) + F.pmod(e, F.lit(3901))).cast("string"), dash)
    agent = F.coalesce(F.col("user_agent"), dash)
    line = F.concat(
        ip, F.lit(" - "), user, F.lit(" ["), when, F.lit('] "'), request, F.lit('" '),
        status, F.lit(" "), size, F.lit(' "example.com/start" "'), agent, F.lit('"'),
    )
    return events_with_agents.select(*keep, line.alias("logs"))
