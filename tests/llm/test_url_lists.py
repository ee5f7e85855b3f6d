"""Captures judged by the list of their fetch day, against a plain replay of the changes."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from frisk.llm.url_lists import address_of, filter_captures

CHANGES = "entry string, category string, changed_on date, listed boolean"
CAPTURES = "url string, fetched_at timestamp, address string"


def test_addresses(spark):
    urls = ["https://kim@Shop.Example.com:8080/A/b/?q=1#x", "example.com.", "//a.b/", " http://x.y/p#top ", "", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.address for r in df.select(address_of(df.url).alias("address")).collect()]
    assert got == ["shop.example.com/A/b", "example.com", "a.b", "x.y/p", "", None]


def test_captures_follow_the_list_of_their_day(spark):
    rng, start = random.Random(3), date(2024, 1, 1)
    entries = ["example.com", "ads.example.com", "example.com/x", "other.net/a/b", "net"]
    changes = [(rng.choice(entries), rng.choice(["ads", "spam"]), start + timedelta(rng.randrange(40)), rng.random() < 0.6)
               for _ in range(60)]
    urls = ["http://example.com/x/y", "https://ads.example.com/", "http://badexample.com", "http://other.net/a/bc",
            "http://other.net/a/b?c", "http://example.com/xy"]
    captures = [(rng.choice(urls), datetime(2024, 1, 1) + timedelta(rng.randrange(45), rng.randrange(86400)), "mine")
                for _ in range(300)]
    state = {}
    for entry, category, day, listed in changes:
        days = state.setdefault((entry, category), {})
        days[day] = days.get(day, False) or listed

    def blocking(url, when):
        host, _, path = url.split("//")[1].split("?")[0].partition("/")
        found = []
        for (entry, category), days in state.items():
            e_host, _, e_path = entry.partition("/")
            covers = (host == e_host and f"{path}/".startswith(f"{e_path}/")) if e_path else f".{host}".endswith(f".{e_host}")
            past = [d for d in days if d <= when.date()]
            if covers and past and days[max(past)]:
                found.append((len(entry), entry, max(past), category))
        return max(found)[1::2] if found else (None, None)

    got = filter_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES)).collect()
    assert len(got) == 300 and any(r.blocked for r in got) and not all(r.blocked for r in got)
    for r in got:
        assert (r.entry, r.category) == blocking(r.url, r.fetched_at) and r.blocked == (r.entry is not None)
        assert not r.blocked or r.valid_from <= r.fetched_at.date() and (r.valid_to is None or r.fetched_at.date() < r.valid_to)


def test_columns_with_the_same_names_stay(spark):
    captures = spark.createDataFrame([("http://a.b", datetime(2024, 1, 2), "mine", 1, 2, 3)],
                                     "url string, fetched_at timestamp, category string, a int, d int, hit int")
    changes = spark.createDataFrame([("a.b", "ads", date(2024, 1, 1), True)], CHANGES)
    assert filter_captures(captures, changes).drop("fetched_at", "valid_from", "valid_to").first().asDict() == {
        "url": "http://a.b", "category": "mine", "a": 1, "d": 2, "hit": 3, "blocked": True, "entry": "a.b", "_category": "ads"}


def test_odd_rows(spark):
    captures = spark.createDataFrame([(None, datetime(2024, 1, 1), "x"), ("http://a.b", None, None), ("", None, "x"),
                                      ("http://a.b/" + "c/" * 2000, datetime(2024, 1, 2), "x")] * 2, CAPTURES)
    changes = spark.createDataFrame([("a.b", None, date(2024, 1, 1), True), (None, "x", date(2024, 1, 1), True),
                                     ("a.b", "x", None, True), ("", "x", date(2024, 1, 1), True)], CHANGES)
    assert sorted(r.blocked for r in filter_captures(captures, changes).collect()) == [False] * 6 + [True] * 2
    assert filter_captures(captures, changes.limit(0)).where("blocked").count() == 0
    assert filter_captures(captures.limit(0), changes).count() == 0
