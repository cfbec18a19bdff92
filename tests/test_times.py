import datetime as dt
from zoneinfo import ZoneInfo

from tidings.operators.feeds import display_times


def test_display_forms_and_round_trip(spark):
    stamps = [dt.datetime(2026, 3, 2, 2, 4, 5, 123456, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 3, 8, 10, 30, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 11, 1, 8, 30, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 11, 1, 9, 30, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "payload_id long, fetched_at timestamp")
    rows = {r.payload_id: r for r in display_times(df).collect()}
    zone = ZoneInfo("America/Los_Angeles")
    for i, s in enumerate(stamps):
        local = s.astimezone(zone)
        hour = local.hour % 12 or 12
        expected = f"{local:%b} {local.day}, {local.year}, {hour}:{local:%M:%S} {local:%p}"
        assert rows[i].long_form == expected
        assert rows[i].short_form == f"{local:%a}, {local.day} {local:%b} {local.year}"
    assert rows[0].long_form == "Mar 1, 2026, 6:04:05 PM"
    assert rows[0].parsed.replace(tzinfo=dt.timezone.utc) == stamps[0].replace(microsecond=0)
    # 1:30 on the fall-back day happens twice; reading it back takes the earlier offset
    assert rows[2].long_form == rows[3].long_form
    assert rows[3].parsed.replace(tzinfo=dt.timezone.utc) == stamps[2]
