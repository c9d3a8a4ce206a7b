"""Visitor reports against plain Python over the same events."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shoptrail.plans import visits

MINUTE = dt.timedelta(minutes=1)
FUNNEL = ["product_searched", "product_clicked", "added_to_cart", "cart_viewed", "checking_out"]


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(spark, base):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = spark.read.parquet(f"{base}/visitor_events.parquet").collect()
    return sorted({r.event_id: r for r in rows}.values(), key=lambda r: (r.event_time, r.event_id))


@pytest.fixture(scope="module")
def sessions(events):
    """{(visitor, start): events in order}"""
    found, latest = {}, {}
    for r in events:
        if r.visitor_id is None:
            continue
        run = latest.get(r.visitor_id)
        if run is None or r.event_time - run[-1].event_time > 30 * MINUTE:
            run = found[r.visitor_id, r.event_time] = latest[r.visitor_id] = []
        run.append(r)
    return found


def result(df, keys):
    rows = [tuple(r) for r in df.collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows) > 0
    return found


def test_sessions(spark, base, sessions):
    expected = {
        key: (
            run[-1].event_time, len(run), len({r.product_id for r in run} - {None}),
            next((r.user_id for r in reversed(run) if r.user_id is not None), None),
            any(r.topic == "checking_out" for r in run),
        )
        for key, run in sessions.items()
    }
    assert result(visits.visitor_sessions_job(spark, base), 2) == expected


def test_funnel(spark, base, sessions):
    counts = defaultdict(lambda: [0] * 6)
    for (_, start), run in sessions.items():
        stage = 0
        for r in run:
            stage += stage < 5 and r.topic == FUNNEL[stage]
        for k in range(stage + 1):
            counts[start.date()][k] += 1
    expected = {
        (day, k): (FUNNEL[k - 1], n[k], n[k] / n[k - 1] if n[k - 1] else None) for day, n in counts.items() for k in range(1, 6)
    }
    assert result(visits.purchase_funnel(spark, base), 2) == expected


def test_products_carted_together(spark, base, sessions):
    baskets = [{r.product_id for r in run if r.topic == "added_to_cart"} - {None} for run in sessions.values()]
    baskets = [b for b in baskets if b]
    single = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
    found = result(visits.products_carted_together(spark, base), 2)
    assert found.keys() == pairs.keys()
    for (a, b), n in pairs.items():
        assert found[a, b] == (n, pytest.approx(n * len(baskets) / (single[a] * single[b])))


def test_abandoned_carts(spark, base, events, sessions):
    last = max(r.event_time for r in events)
    watermark = last.replace(microsecond=last.microsecond // 1000 * 1000) - MINUTE
    expected = {}
    for key, run in sessions.items():
        paid = max((k for k, r in enumerate(run) if r.topic == "checking_out"), default=-1)
        cart = [r for r in run[paid + 1:] if r.topic == "added_to_cart"]
        if cart and watermark > run[-1].event_time + 30 * MINUTE:
            expected[key] = (cart[-1].event_time, sorted({r.product_id for r in cart} - {None}))
    assert result(visits.abandoned_cart_job(spark, base), 2) == expected


def test_abandoned_carts_go_on_after_a_restart(spark, base, tmp_path):
    where = str(tmp_path / "checkpoint"), str(tmp_path / "carts")
    first = result(visits.abandoned_cart_job(spark, base, *where), 2)
    assert result(visits.abandoned_cart_job(spark, base, *where), 2) == first
    assert len(list((tmp_path / "carts").glob("write_id=*/*.parquet"))) >= 1


def test_distinct_actions(spark, base, events):
    latest, expected = {}, set()
    for r in events:
        key = (r.visitor_id, r.action_type, r.product_id, r.value)
        if r.visitor_id is None or key not in latest or r.event_time - latest[key] > dt.timedelta(seconds=10):
            expected.add(tuple(r))
        latest[key] = r.event_time
    found = [tuple(r) for r in visits.visitor_action_dedupe_job(spark, base).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_search_to_cart(spark, base, events):
    latest, searches, adds = {}, defaultdict(set), Counter()
    for r in events:
        if r.visitor_id is None:
            continue
        if r.topic == "product_searched" and r.value is not None:
            searches[" ".join(unicodedata.normalize("NFC", r.value).lower().split())].add(r.event_id)
            latest[r.visitor_id] = r
        elif r.topic == "added_to_cart" and r.visitor_id in latest:
            if r.event_time - latest[r.visitor_id].event_time <= 30 * MINUTE:
                adds[latest[r.visitor_id].event_id] += 1
    expected = {}
    for term, ids in searches.items():
        sold = sum(adds[k] > 0 for k in ids)
        expected[term,] = (len(ids), sum(adds[k] for k in ids), sold, sold / len(ids))
    assert result(visits.search_to_cart(spark, base), 1) == expected


def test_active_visitors(spark, base, events):
    days = defaultdict(set)
    for r in events:
        if r.visitor_id is not None:
            days[r.event_time.date()].add(r.visitor_id)
    seen, expected = set(), {}
    for day in sorted(days):
        spans = [set().union(*(days.get(day - dt.timedelta(days=k), ()) for k in range(n))) for n in (7, 28)]
        expected[day,] = (len(days[day]), len(days[day] - seen), *map(len, spans))
        seen |= days[day]
    assert result(visits.active_visitors(spark, base), 1) == expected


def test_retention(spark, base, events):
    weeks, first = defaultdict(set), {}
    for r in events:
        if r.visitor_id is not None:
            week = r.event_time.date() - dt.timedelta(days=r.event_time.weekday())
            weeks[first.setdefault(r.visitor_id, week), (week - first[r.visitor_id]).days // 7].add(r.visitor_id)
    expected = {(c, k): (len(v), len(v) / len(weeks[c, 0])) for (c, k), v in weeks.items()}
    assert result(visits.visitor_retention(spark, base), 2) == expected


def test_people(spark, base, events):
    person = {r.visitor_id: r.visitor_id for r in events if r.visitor_id is not None}
    users = defaultdict(set)
    for r in events:
        if r.visitor_id is not None and r.user_id is not None:
            users[r.user_id].add(r.visitor_id)
    changed = True
    while changed:
        changed = False
        for group in users.values():
            least = min(person[v] for v in group)
            for v in group:
                changed |= person[v] != least
                person[v] = least
    assert result(visits.visitor_identity_job(spark, base), 1) == {(v,): (p,) for v, p in person.items()}


def _area(rows):
    """Area under the ROC curve of (score, outcome); ties count half."""
    yes, no = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_checkout_chances(spark, data_dir):
    from tests.helpers import scale_dir

    base = scale_dir(data_dir, "sf0.1")
    found = visits.checkout_prediction_job(spark, base).toPandas()
    assert found.probability.between(0, 1).all() and not found.duplicated(["visitor_id", "session_start"]).any()
    cases = visits.checkout.cart_cases(visits.visits.session_events(spark.read.parquet(f"{base}/visitor_events.parquet"))).toPandas()
    early = cases[cases.session_start < visits.TRAIN_BEFORE]
    later = cases[cases.session_start >= visits.TRAIN_BEFORE]
    assert len(later) == len(found)
    assert abs(found.probability.mean() - early.checked_out.mean()) < 0.05
    signed_in = _area(list(zip(later.signed_in, later.checked_out)))
    assert _area(list(zip(found.probability, found.checked_out))) > signed_in - 0.02
