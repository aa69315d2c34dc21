"""The mixed-date reader against a plain-Python statement of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAME, YEAR_FIRST, YEAR_LAST, with_sale_date
from ledgerflow.functions.text import WHITE_SPACE


def _date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def python_date(raw):
    if raw is None:
        return None
    t = raw.strip(WHITE_SPACE)
    nums = [int(x) for x in re.findall(r"[0-9]+", t)]
    if re.fullmatch(YEAR_FIRST, t):
        return _date(nums[0], nums[1], nums[2])
    if re.fullmatch(YEAR_LAST, t):
        year = nums[2] + 2000 if len(re.findall(r"[0-9]+", t)[2]) == 2 else nums[2]
        return _date(year, nums[0], nums[1]) or _date(year, nums[1], nums[0])
    if re.fullmatch(MONTH_NAME, t):
        word = re.search(r"[A-Za-z]{3}", t).group(0).lower()
        if word not in MONTH_ABBREVIATIONS:
            return None
        return _date(nums[1], MONTH_ABBREVIATIONS.index(word) + 1, nums[0])
    return None


@st.composite
def date_text(draw):
    y = draw(st.integers(1990, 2030))
    m = draw(st.integers(0, 14))
    d = draw(st.integers(0, 32))
    form = draw(st.sampled_from(["{y}-{m:02d}-{d:02d}", "{y}/{m}/{d}", "{m:02d}/{d:02d}/{y}", "{d}-{m}-{y}",
                                 "{m:02d}-{d:02d}-{yy:02d}", "{d} {mon} {y}", "{y}-{m}/{d}", "{m}/{d}/{yy}"]))
    mon = draw(st.sampled_from(["jan", "FEB", "Mar", "xyz", "dec"]))
    time = draw(st.sampled_from(["", " 10:15", " 10:15:30", "T23:59", " 08:15 PM", " 13:15 am", " 25:00"]))
    pad = draw(st.sampled_from(["", " ", "\t", " "]))
    return pad + form.format(y=y, m=m, d=d, yy=y % 100, mon=mon) + time + pad


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_text(), min_size=1, max_size=400))
def test_dates_match_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "raw string")
    for row in with_sale_date(df, "raw", "d").collect():
        assert row["d"] == python_date(row["raw"]), row["raw"]
