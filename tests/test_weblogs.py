import datetime as dt

from pyspark.sql import functions as F

from conftest import write_source_dir
from starloom.functions.weblog import line_fields
from starloom.operators.weblogs import assign_agents, format_lines, parse_lines, quarantined, valid_parsed
from starloom.plans import traffic
from starloom.sources.tables import Sources

# Made-up access-log lines covering the accepted forms and the rejected ones.
LINES = [
    '192.0.2.1 - ada [05/Mar/2021 10:00:00 +0500] "GET /a HTTP/1.1" 200 512 "example.com/s" "Demo/1.0 (iPhone; U; en)"',
    '192.0.2.2 - bo [31/Dec/2021 23:30:00 +0000] "GET /a HTTP/1.1" 403 100 "example.com/s" "Demo/1.0 (Android 2.2; en) Kit (like X)"',
    '192.0.2.3 - cy [31/Dec/2021 23:30:00 -0730] "GET /b HTTP/1.1" 400 4000 "-" "tool/8.0"',
    '192.0.2.4 - - [05/Mar/2021:10:00:00 +0100] "GET /b HTTP/1.1" 304 - "-" "Demo/1.0 (X11) Kit/2"',
    '192.0.2.5 - di [31/Feb/2021 10:00:00 +0100] "GET /a HTTP/1.1" 200 1 "-" "tool/8.0"',
    'not a log line',
    '',
    '192.0.2.6 - ed [05/Mar/2021 10:00:00 +0100] "GET /a HTTP/1.1" OK 1 "-" "tool/8.0"',
    '192.0.2.7 - fy [05/Mar/2021 10:00 +0100] "GET /a HTTP/1.1" 200 1 "-" "tool/8.0"',
]


def _lines(spark):
    return spark.createDataFrame([(x,) for x in LINES], "logs string")


def test_parse_fields_utc(spark):
    rows = {r.logs: r for r in parse_lines(_lines(spark)).collect()}
    r1 = rows[LINES[0]]
    assert r1.valid and r1.client_ip == "192.0.2.1" and r1.user_name == "ada"
    assert r1.time == dt.datetime(2021, 3, 5, 5, 0, 0)
    assert r1.request == "GET /a HTTP/1.1" and r1.url == "example.com/s"
    assert (r1.response, r1.request_size) == (200, 512)
    assert r1.user_agent == "Demo/1.0 (iPhone; U; en)"
    assert rows[LINES[1]].time == dt.datetime(2021, 12, 31, 23, 30)
    assert rows[LINES[2]].time == dt.datetime(2022, 1, 1, 7, 0)
    r4 = rows[LINES[3]]
    assert r4.valid and r4.time == dt.datetime(2021, 3, 5, 9, 0) and r4.request_size is None
    for bad, reason in ((LINES[4], "time"), (LINES[5], "layout"), (LINES[6], "layout"),
                        (LINES[7], "number"), (LINES[8], "time")):
        assert not rows[bad].valid and rows[bad].reason == reason
        assert rows[bad].client_ip is None and rows[bad].time is None


def test_parse_add_offset(spark):
    rows = {r.logs: r.time for r in parse_lines(_lines(spark), offset_mode="add").where("valid").collect()}
    assert rows[LINES[0]] == dt.datetime(2021, 3, 5, 15, 0)
    assert rows[LINES[1]] == dt.datetime(2021, 12, 31, 23, 30)
    assert rows[LINES[2]] == dt.datetime(2021, 12, 31, 16, 0)
    assert rows[LINES[3]] == dt.datetime(2021, 3, 5, 11, 0)


def test_device_rule(spark):
    devices = {r.logs: r.device for r in valid_parsed(_lines(spark)).collect()}
    assert devices[LINES[0]] == "iPhone"
    assert devices[LINES[1]] == "Android 2.2"
    assert devices[LINES[2]] == "tool/8.0"
    assert devices[LINES[3]] == "X11) Kit/2"


def test_valid_plus_quarantined_is_input(spark, odd_dir):
    raw = Sources(spark, odd_dir).weblogs
    assert valid_parsed(raw).count() + quarantined(raw).count() == raw.count()


def test_format_then_parse_round_trip(spark, sf_small):
    src = Sources(spark, sf_small)
    events = assign_agents(src.events, src.agent_pool)
    lines = format_lines(events, keep=("event_id", "ts", "user_id", "event_type", "user_agent"))
    f = line_fields(F.col("logs"))
    parsed = lines.select("*", *[f[k].alias("p_" + k) for k in ("valid", "time", "user_name", "response", "user_agent")])
    complete = parsed.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    assert complete.where(~F.col("p_valid")).count() == 0
    mismatched = complete.where(
        (F.col("p_time") != F.date_trunc("second", "ts").cast("timestamp_ntz") - F.expr("INTERVAL 5 HOURS"))
        | (F.col("p_user_name") != F.coalesce(F.concat(F.lit("user"), F.col("user_id").cast("string")), F.lit("-")))
        | (F.col("p_response") != F.when(F.col("event_type") == "error", 400).otherwise(200))
        | (F.col("p_user_agent") != F.col("user_agent"))
    )
    assert mismatched.count() == 0


def test_top_devices_ties_and_invalid_lines(spark):
    # Made-up lines: two devices tied on count, one invalid line that must not count.
    line = '10.0.0.{i} - u [01/Jan/2021 00:00:0{i} +0000] "GET / HTTP/1.1" 200 1 "-" "A/1 ({d}; x)"'
    rows = [(line.format(i=i, d=d),) for i, d in enumerate(["b", "a", "b", "a", "c"])]
    rows.append(('10.0.0.9 - u [31/Feb/2021 00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "A/1 (c; x)"',))
    src = write_source_dir(spark, {"weblogs": rows})
    got = [(r.device, r.used_count) for r in traffic.top_devices(spark, src).collect()]
    assert got == [("a", 2), ("b", 2), ("c", 1)]


def test_sessions_split_on_gap_over_limit(spark):
    # Made-up requests: gaps of exactly 30 minutes continue a session, longer gaps split it,
    # also across hour buckets.
    times = ["00:10:00", "00:40:00", "01:10:00", "01:40:01", "01:59:00", "03:00:00"]
    rows = [(f'10.0.0.1 - u [01/Jan/2021 {t} +0000] "GET / HTTP/1.1" 200 1 "-" "A/1"',) for t in times]
    rows.append(rows[0])  # exact repeat counts once
    src = write_source_dir(spark, {"weblogs": rows})
    got = sorted((r.session_index, r.requests) for r in traffic.sessionize_weblogs(spark, src).collect())
    assert got == [(1, 3), (2, 2), (3, 1)]


def test_csv_round_trip_keeps_commas_quotes_and_blanks(spark, tmp_path):
    from starloom.sources.logfiles import read_log_csv, read_lookup_csv, write_log_csv

    # Made-up lines with commas, quotes, blanks and spaces.
    lines = ['a,b "c" d', "", "   ", 'x "," y', "plain"]
    df = spark.createDataFrame([(x,) for x in lines], "logs string")
    path = write_log_csv(df, str(tmp_path / "csv"))
    assert sorted(r.logs for r in read_log_csv(spark, path).collect()) == sorted(lines)
    raw = tmp_path / "agents.txt"
    raw.write_text("Mozilla/5.0 (X11; Linux, x86_64)\nother/1.0\n")
    got = [r.user_agent for r in read_lookup_csv(spark, str(raw), "user_agent", header=False).collect()]
    assert got == ["Mozilla/5.0 (X11; Linux, x86_64)", "other/1.0"]


def test_export_reads_back_identical_on_odd_rows(spark, odd_dir):
    got = sorted(r.logs for r in traffic.export_weblogs_csv(spark, odd_dir).collect())
    want = sorted(r.logs for r in Sources(spark, odd_dir).weblogs.collect())
    assert got == want
