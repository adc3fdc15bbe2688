"""Place versions and opening times on small hand-built tables."""

import datetime

import pytest

from placelens.operators.history import place_history, place_states
from placelens.operators.opening import open_businesses
from placelens.schemas import PLACE_FEED_SCHEMA

PLACES = ", ".join(f"{'misc' if f.name == 'MISC' else f.name} {f.dataType.simpleString()}" for f in PLACE_FEED_SCHEMA.fields)
LANDED = PLACES + ", line_id long, landed_at timestamp"
DAYS = [datetime.datetime(2021, 10, d) for d in range(1, 7)]


def _place(key, name="A", hours=None, state=None, categories=("Cafe",)):
    return (key, name, None, None, None, None, None, list(categories), 4.0, 1, None, hours, None, state, None)


def _history(spark, places, landed):
    zips = spark.createDataFrame([], "zip string, city string, county string, state string")
    mapping = spark.createDataFrame([("Cafe", "Food and Dining", 1.0)], "original_category string, assigned_group string, confidence_score double")
    return place_history(place_states(spark.createDataFrame(places, PLACES), spark.createDataFrame(landed, LANDED), zips, mapping))


def test_versions_begin_only_where_a_place_changes(spark):
    monday, tuesday = ["Monday", "9AM–5PM"], ["Tuesday", "Closed"]
    places = [_place("a", hours=[monday, tuesday]), _place(None)]
    landed = [
        _place("a", hours=[tuesday, monday]) + (1, DAYS[0]),                              # the same hours in another order
        _place("a", "B", [monday, tuesday]) + (2, DAYS[1]),                               # overruled by line 3 of that landing
        _place("a", hours=[monday, tuesday], state="Permanently closed") + (3, DAYS[1]),
        _place("a", hours=[monday, tuesday]) + (4, DAYS[2]),                              # back to the first values
        _place("b", categories=()) + (5, DAYS[3]), _place(None) + (6, DAYS[3]),
        _place("b", "C") + (7, DAYS[4])]
    rows = _history(spark, places, landed).orderBy("business_id", "version").collect()
    assert [(r.business_id, r.version, r.valid_from, r.valid_to, r.changed) for r in rows] == [
        ("a", 1, None, DAYS[1], []), ("a", 2, DAYS[1], DAYS[2], ["is_permanently_closed"]),
        ("a", 3, DAYS[2], None, ["is_permanently_closed"]),
        ("b", 1, DAYS[3], DAYS[4], []), ("b", 2, DAYS[4], None, ["name", "new_category", "original_category"])]

    # A later landing changes nothing in earlier versions but the end of the last.
    earlier = _history(spark, places, landed[:3]).orderBy("business_id", "version").collect()
    assert [r.asDict() | {"valid_to": None} for r in earlier] == [r.asDict() | {"valid_to": None} for r in rows[:2]]
    assert _history(spark, [], []).count() == 0


def _open(spark, hours, weekday, time):
    rows = [(str(i), False, f'{{"{day}":"{text}"}}') for i, (day, text) in enumerate(hours)] + [("closed for good", True, '{"Monday":"Open 24 hours"}')]
    business = spark.createDataFrame(rows, "business_id string, is_permanently_closed boolean, hours string")
    return {int(r.business_id): r.minutes_left for r in open_businesses(business, weekday, time).collect()}


def test_opening_texts(spark):
    texts = ["10AM–2PM, 5–9PM", "open 24 HOURS", "Closed", "6:30am - 7 pm", "12PM–12AM", "11–11AM", "5PM–5PM", "13–5PM", "9AM–5PM or so",
             "9AM–6PM,5PM–8PM", "17:00-21:00", "", "9AM–5PM,", "12AM−5:01PM"]
    hours = [("Monday", t) for t in texts]
    assert _open(spark, hours, "Monday", "17:00") == {0: 240, 1: None, 3: 120, 4: 420, 5: 1080, 6: 1440, 9: 180, 13: 1}


def test_ranges_past_midnight_belong_to_the_next_day(spark):
    hours = [("Sunday", "8PM–2AM"), ("Monday", "8PM–2AM"), ("Sunday", "Open 24 hours"), ("Sunday", "8PM–1AM"), ("Saturday", "8PM–2AM")]
    assert _open(spark, hours, "Monday", "01:00") == {0: 60}
    assert _open(spark, hours, "Sunday", "20:00") == {0: 360, 2: None, 3: 300}
    with pytest.raises(ValueError):
        _open(spark, hours, "monday", "20:00")
    with pytest.raises(ValueError):
        _open(spark, hours, "Monday", "24:00")
