import datetime as dt

from starloom.plans.calendar import build_dim_date


def test_calendar_columns_and_sunday_weeks(spark):
    cal = {r.date: r for r in build_dim_date(spark, dt.date(1999, 12, 25), dt.date(2021, 1, 2)).collect()}
    assert len(cal) == (dt.date(2021, 1, 2) - dt.date(1999, 12, 25)).days + 1
    weeks = {d: cal[d].week_of_year for d in (dt.date(2000, 1, 1), dt.date(2000, 1, 2), dt.date(2017, 12, 31),
                                              dt.date(2020, 2, 29), dt.date(2021, 1, 1))}
    assert weeks == {dt.date(2000, 1, 1): "52", dt.date(2000, 1, 2): "01", dt.date(2017, 12, 31): "53",
                     dt.date(2020, 2, 29): "08", dt.date(2021, 1, 1): "52"}
    d = cal[dt.date(2020, 2, 29)]
    assert (d.year, d.month, d.month_of_year, d.day_of_month, d.day, d.day_of_week, d.weekend,
            d.day_of_year, d.quarter) == ("2020", "February", "02", "29", "Saturday", 7, "Weekend", "060", 1)
    # Brute force: the Sunday-based week of every day against Python's %U rule.
    for day, row in cal.items():
        sunday = day - dt.timedelta(days=(day.weekday() + 1) % 7)
        expected = (sunday.timetuple().tm_yday - 1) // 7 + 1
        assert int(row.week_of_year) == expected, day
