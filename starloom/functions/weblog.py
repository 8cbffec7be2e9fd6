"""Column expressions for combined-format access-log lines.

Line layout (a space, or Apache's colon, between date and time)::

    ip - user [dd/Mon/yyyy HH:MM:SS +zzzz] "request" status size "referrer" "agent"

A line is valid when it matches ``STRICT_PATTERN`` and its bracket time is a
real calendar time.  Validity costs one regex pass; the fields of a valid
line are then cut out with plain substring operations, because the strict
match fixes where every field starts and ends: the bracket ends at the first
'] "' (the tokens before it hold no spaces) and has a fixed width, and the
quoted fields after it hold no double quotes.  The rejection reason is
computed only for lines that fail.  Everything is a built-in expression, so
parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.clock import add_seconds

# ip, -, user, [bracket], "request", status, size, "referrer", "agent"
LAYOUT_PATTERN = r'^(\S+) (-) (\S+) \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "([^"]*)" "([^"]*)"$'
# day/Mon/year, space or colon, HH:MM:SS, space, sign and four offset digits
TIME_PATTERN = r"\d{2}/[A-Za-z]{3}/\d{4}[ :]\d{2}:\d{2}:[0-5]\d [+-]\d{4}"
STATUS_PATTERN = r"[+-]?\d+"
# The layout with the bracket time and the status held to their shapes.
STRICT_PATTERN = (
    r'^\S+ - \S+ \[' + TIME_PATTERN + r'\] "[^"]*" ' + STATUS_PATTERN + r' \S+ "[^"]*" "[^"]*"$'
)
BRACKET_WIDTH = 26  # len("dd/Mon/yyyy HH:MM:SS +zzzz")
# English month abbreviations, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_number(abbrev: Column) -> Column:
    """1..12 for an English month abbreviation (any case), else NULL."""
    pairs = []
    for i, name in enumerate(MONTHS, start=1):
        pairs += [F.lit(name.upper()), F.lit(i)]
    return F.element_at(F.create_map(*pairs), F.upper(abbrev))


def clock_time(text: Column, pos: Column) -> tuple[Column, Column]:
    """(local clock time, offset in seconds) of a bracket time starting at ``pos``.

    The clock time is NULL when the date or time is not a real one (31 Feb).
    """
    def part(offset: int, length: int) -> Column:
        return text.substr(pos + offset, F.lit(length))

    local = F.try_make_timestamp_ntz(
        part(7, 4).try_cast("int"), month_number(part(3, 3)), part(0, 2).try_cast("int"),
        part(12, 2).try_cast("int"), part(15, 2).try_cast("int"), part(18, 2).try_cast("int"),
    )
    magnitude = part(22, 2).try_cast("int") * 3600 + part(24, 2).try_cast("int") * 60
    offset = F.when(part(21, 1) == "-", -magnitude).otherwise(magnitude)
    return local, offset


def device_of(agent: Column) -> Column:
    """The agent cut before its first ';', then after its last '(', trimmed."""
    return F.trim(F.substring_index(F.substring_index(agent, ";", 1), "(", -1))


def _quoted(rest: Column, n: int) -> Column:
    """The n-th double-quoted field of ``rest`` (which starts with a quote)."""
    return F.substring_index(F.substring_index(rest, '"', 2 * n), '"', -1)


def line_fields(logs: Column, offset_mode: str = "utc") -> dict[str, Column]:
    """Fields of a line that matches ``STRICT_PATTERN``; validity included.

    ``offset_mode="utc"`` subtracts the zone offset (true UTC); ``"add"`` adds
    it to the clock time (a shift, not a conversion to UTC).
    """
    if offset_mode not in ("utc", "add"):
        raise ValueError("offset_mode must be 'utc' or 'add'")
    start = F.instr(logs, '] "') - BRACKET_WIDTH
    local, offset = clock_time(logs, start)
    shift = -offset if offset_mode == "utc" else offset
    head = logs.substr(F.lit(1), start - 3)  # "ip - user"
    rest = F.substr(logs, start + BRACKET_WIDTH + 2)  # from the request's quote
    numbers = F.trim(F.substring_index(F.substring_index(rest, '"', 3), '"', -1))  # "status size"
    size_txt = F.substring_index(numbers, " ", -1)
    agent = _quoted(rest, 3)
    response = F.substring_index(numbers, " ", 1).try_cast("bigint")
    return {
        "valid": logs.rlike(STRICT_PATTERN) & local.isNotNull() & response.isNotNull(),
        "client_ip": F.substring_index(logs, " ", 1),
        "user_name": F.substring_index(head, " ", -1),
        "time": add_seconds(local, shift),
        "request": _quoted(rest, 1),
        "url": _quoted(rest, 2),
        "response": response,
        "request_size": F.when(size_txt.rlike(r"^[+-]?\d+$"), size_txt.try_cast("bigint")),
        "user_agent": agent,
        "device": device_of(agent),
    }


def rejection_reason(logs: Column) -> Column:
    """Why a line is invalid: 'layout', 'time' or 'number' (evaluate on invalid lines only)."""
    bracket = F.regexp_extract(logs, LAYOUT_PATTERN, 4)
    status = F.regexp_extract(logs, LAYOUT_PATTERN, 6)
    local, _ = clock_time(bracket, F.lit(1))
    return (
        F.when(~logs.rlike(LAYOUT_PATTERN), F.lit("layout"))
        .when(~bracket.rlike("^" + TIME_PATTERN + "$") | local.isNull(), F.lit("time"))
        .when(~status.rlike("^" + STATUS_PATTERN + "$") | status.try_cast("bigint").isNull(), F.lit("number"))
        .otherwise(F.lit("layout"))
    )


def format_ipv4(n: Column) -> Column:
    """Dotted quad of a 32-bit unsigned number, octets high to low."""
    v = F.pmod(n.cast("bigint"), F.lit(4294967296))
    octets = [F.shiftright(v, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.concat_ws(".", *octets)


def format_log_time(ts: Column, offset: str = "+0500") -> Column:
    """``dd/Mon/yyyy HH:MM:SS +zzzz`` of a zone-less timestamp cut to seconds."""
    clock = F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts).cast("int"))
    return F.when(ts.isNotNull(), F.concat_ws(" ", F.date_format(F.to_date(ts), "dd/MMM/yyyy"), clock, F.lit(offset)))
