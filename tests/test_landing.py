"""Landing reduction and feed profiling against brute force on small rows."""

from collections import Counter

from basketlake.operators.landing import current_rows
from basketlake.plans import audits, checks
from basketlake.sources.feeds import read_feed
from tests.fixtures import T0, cart, landed, line, write_landing
import datetime as dt


def test_latest_landing_wins_and_copies_count_once(spark, tmp_path):
    later = T0 + dt.timedelta(hours=20)
    first = landed([cart(1, 7, "1.00", []), cart(2, 7, "2.00", [])], page=0, fetch_id=1)
    rerun = landed([cart(1, 7, "1.50", [line(5, "x", "1.50", 1, "c")])], page=0, fetch_id=9, fetched_at=later)
    repeat = landed([cart(3, 8, "3.00", [])], page=1, fetch_id=2)
    location = write_landing(spark, str(tmp_path), carts=first + rerun + repeat + repeat)
    got = current_rows(read_feed(spark, location, "carts")).collect()
    assert sorted((r.page, r.pos, r.id, r.fetch_id) for r in got) == [(0, 0, 1, 9), (1, 0, 3, 2)]


def _brute_profile(pdf, feed):
    out = {}
    for column in pdf.columns:
        if column in ("page", "pos", "fetch_id", "fetched_at"):
            continue
        values = pdf[column].tolist()
        present = [v for v in values if v is not None and not (isinstance(v, float) and v != v)]
        keyed = {repr(v) for v in present}
        lengths = [len(v) for v in present if isinstance(v, str)]
        out[(feed, column)] = (len(values), len(values) - len(present), len(keyed),
                               min(lengths) if lengths else None, max(lengths) if lengths else None)
    return out


def test_null_profile_matches_brute_force(spark, small):
    from basketlake.sources.feeds import counted_feed
    profile = {(r.feed, r.column_name): (r.rows, r.nulls, r.distinct_values, r.min_length, r.max_length)
               for r in checks.null_profile_job(spark, small).collect()}
    for feed in ("users", "carts"):
        rows = counted_feed(spark, small, feed).collect()
        import pandas as pd
        pdf = pd.DataFrame([r.asDict(recursive=True) for r in rows]).astype(object)
        pdf = pdf.where(pdf.notna(), None)
        expected = _brute_profile(pdf, feed)
        for key, value in expected.items():
            assert profile[key] == value, (key, profile[key], value)


def test_dedup_conflicts_match_brute_force(spark, odd):
    from basketlake.sources.feeds import counted_feed
    got = {(r.feed, r.id): (r.listings, r.kept_page, r.kept_pos, list(r.differing))
           for r in audits.dedup_conflicts_job(spark, odd).collect()}
    expected = {}
    for feed in ("users", "products"):
        rows = [r.asDict(recursive=True) for r in counted_feed(spark, odd, feed).collect()]
        by_id = {}
        for r in rows:
            by_id.setdefault(r["id"], []).append(r)
        for rid, listed in by_id.items():
            content = [tuple(repr(v) for k, v in r.items() if k not in ("page", "pos", "fetch_id", "fetched_at"))
                       for r in listed]
            if len(set(content)) < 2:
                continue
            first = min(listed, key=lambda r: (r["page"], r["pos"]))
            cols = [k for k in listed[0] if k not in ("id", "page", "pos", "fetch_id", "fetched_at")]
            differing = sorted(c for c in cols if len({repr(r[c]) for r in listed}) > 1)
            expected[(feed, rid)] = (len(set(content)), first["page"], first["pos"], differing)
    assert got == expected
    assert Counter(f for f, _ in got) == Counter(f for f, _ in expected)
