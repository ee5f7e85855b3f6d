"""Filtering web captures by dated URL lists, as the lists stood when each page was fetched.

A list changes over time: entries are added, taken off and added again.  The changes of each entry become validity
intervals, and an as-of join gives every capture the entries that were active on its fetch day.  Entries are hosts
(``example.com`` covers its subdomains) or paths (``example.com/ads`` covers what lies below).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frisk.llm.columns import free_name


def address_of(url: Column) -> Column:
    """Host and path of a URL or list entry, without scheme, user, port, query, fragment and closing slash."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.substring_index(bare, "/", 1), r"^.*@|\.?(:[0-9]*)?$", ""))
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, "/.*$", 0), "/+$", ""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(entry, category, periods) from dated ``changes`` (entry, category, changed_on, listed) of a list.

    A period (valid_from, valid_to) runs from the day an entry was listed under a category until its next change there,
    or is open; taking it off one category leaves the others.  Of several changes on one day a listing wins over a
    removal.  There is at most one change per day, so periods stay few however often changes are delivered.  Rows
    without entry or day are ignored.
    """
    daily = changes.select(address_of(F.col("entry")).alias("entry"), "category", F.to_date("changed_on").alias("day"),
                           "listed").where("entry <> '' and day is not null and listed is not null")
    daily = daily.groupBy("entry", "category", "day").agg(F.max("listed").alias("listed"))
    days = daily.groupBy("entry", "category").agg(F.sort_array(F.collect_list(F.struct("day", "listed"))).alias("days"))
    periods = F.transform("days", lambda d, i: F.struct(
        d["day"].alias("valid_from"), F.get("days", i + 1)["day"].alias("valid_to"), d["listed"].alias("listed")))
    return days.select("entry", "category", F.filter(periods, lambda p: p["listed"]).alias("periods")).where(F.size("periods") > 0)


def covering_entries(address: Column) -> Column:
    """Every entry that would cover an address: its host, the host's parents, and each leading part of its path."""
    parts = F.split(address, "/")
    labels = F.split(parts[0], r"\.")
    upto = lambda a: F.sequence(F.lit(1), F.size(a))
    hosts = F.transform(upto(labels), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.concat(hosts, F.transform(upto(parts), lambda i: F.array_join(F.slice(parts, 1, i), "/"))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, ...) with ``blocked`` and the entry that blocks: the longest active one.

    Each distinct address and day is looked up once.  Captures without URL or fetch time are not blocked.  Every row
    is returned, repeated ones too; ``entry``, ``category``, ``valid_from`` and ``valid_to`` are null if not blocked.
    Of several categories the one listed last counts, and of those the last by name.  Where ``captures`` has columns of
    these names already, the new ones get an underscore in front.
    """
    address, day, hit = (free_name(captures, c) for c in ("address", "fetch_day", "hit"))
    keyed = captures.withColumns({address: address_of(F.col("url")), day: F.to_date("fetched_at")})
    wanted = keyed.select(F.col(address).alias("a"), F.col(day).alias("d")).where("a <> '' and d is not null").distinct()
    met = wanted.select("a", "d", F.explode(covering_entries(F.col("a"))).alias("entry")).join(
        validity_intervals(changes), "entry")
    active = met.select("a", "d", "entry", "category", F.explode(F.filter("periods", lambda p: (
        p["valid_from"] <= F.col("d")) & (p["valid_to"].isNull() | (F.col("d") < p["valid_to"])))).alias("p"))
    longest = active.groupBy(F.col("a").alias(address), F.col("d").alias(day)).agg(F.max(F.struct(
        F.length("entry"), "entry", "p.valid_from", "category", "p.valid_to")).alias(hit))
    found = keyed.join(longest, [address, day], "left")
    return found.select(*captures.columns, F.col(hit).isNotNull().alias(free_name(captures, "blocked")), *[
        F.col(hit)[c].alias(free_name(captures, c)) for c in ("entry", "category", "valid_from", "valid_to")])
