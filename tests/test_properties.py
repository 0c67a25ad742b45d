import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import EDGE_AS_OF, EDGE_HISTORY, HISTORY_SCHEMA, history_rows, write_tables
from playlog.functions.times import parse_play_time
from playlog.plans import charts

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def spellings(draw):
    """An instant and one ISO-8601 spelling of it (fraction width and offset vary)."""
    instant = draw(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2090, 1, 1)))
    digits = draw(st.integers(min_value=0, max_value=6))
    instant = instant.replace(microsecond=(instant.microsecond // 10 ** (6 - digits)) * 10 ** (6 - digits))
    offset_minutes = draw(st.sampled_from([0, 60, -300, 330, 545, -600, 840]))
    style = draw(st.sampled_from(["Z", "hh:mm", "hh"])) if offset_minutes % 60 == 0 else "hh:mm"
    local = instant + dt.timedelta(minutes=offset_minutes)
    text = local.strftime("%Y-%m-%dT%H:%M:%S")
    if digits:
        text += "." + f"{local.microsecond:06d}"[:digits]
    sign = "+" if offset_minutes >= 0 else "-"
    hh, mm = divmod(abs(offset_minutes), 60)
    if style == "Z" and offset_minutes == 0:
        text += "Z"
    elif style == "hh":
        text += f"{sign}{hh:02d}"
    else:
        text += f"{sign}{hh:02d}:{mm:02d}"
    return text, instant


@SETTINGS
@given(st.lists(spellings(), min_size=1, max_size=20))
def test_every_spelling_parses_to_its_instant(spark, cases):
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_play_time("t")).collect()]
    assert got == [want for _, want in cases]


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=len(EDGE_HISTORY) - 1), max_size=15))
def test_repeating_stored_rows_leaves_leaderboards_unchanged(spark, tmp_path_factory, repeats):
    base = history_rows(EDGE_HISTORY)
    folder = str(tmp_path_factory.mktemp("dup"))
    with_repeats = base + [base[i] for i in repeats]
    write_tables(spark, folder, play_history=spark.createDataFrame(with_repeats, HISTORY_SCHEMA))
    got = sorted(charts.top_weekly_artists(spark, folder, EDGE_AS_OF).collect())
    assert [(r.artist_name, r.total) for r in sorted(got, key=lambda r: r.rank)] == [("Bo", 3), ("Ana", 2), ("Cy", 2)]
