"""Laws of the detection rules and the filter on generated traffic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from clickguard.operators import detection, filtering, reports
from tests.helpers import blocklist_frame, views_frame

traffic = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "", None]),
        st.integers(0, 4),
        st.sampled_from(["mobile", "Mobile", None]),
        st.one_of(st.none(), st.integers(0, 7200)),
    ),
    min_size=0,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(rows=traffic, threshold=st.integers(1, 4))
def test_rule_inclusions_and_filter_laws(spark, rows, threshold):
    views = views_frame(spark, rows)
    avg = {r.ip for r in detection.suspicious_ips_average(views, threshold).collect()}
    sec = {r.ip for r in detection.suspicious_ips(views, threshold).collect()}
    hour = {r.ip for r in detection.suspicious_ips_hourly(views, threshold).collect()}
    assert avg <= sec <= hour
    bl = blocklist_frame(spark, sorted(sec))
    once = filtering.filter_blocked(views, bl)
    assert filtering.filter_blocked(once, bl).count() == once.count()
    assert sum(r.views for r in reports.device_distribution(views).collect()) == len(rows)
