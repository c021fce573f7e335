"""Not-modified captures of a web archive, resolved to the response they stand for.

A crawler that asks for a page again may get "304 Not Modified" and stores a
revisit record without a body.  Each one is joined, as of its time, to the latest
earlier full response of the same canonical URL.  The validators of both must
agree, and the headers that a 304 may renew are merged into those of the
response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may renew; all others come from the full response.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "set-cookie")

# Query parameters that name a visitor or a campaign and not a page.
TRACKING = r"(?:^|&)(?:utm_[a-z]+|ref|gclid|fbclid|sessionid|phpsessid)=[^&]*"

# Captures of one URL are put in order slot by slot, so that a URL that is
# fetched all the time is not ordered by one task.
SLOT = "day"


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, tracking parameters and final slash.

    The host is in lower case and the parameters are in order.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "(?i)^https?://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_replace(F.regexp_extract(bare, r"\?(.*)$", 1), TRACKING, "")
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; the last of those that then coincide counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    none = F.lit(None).cast("struct<key: string, value: string>")
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = lambda name: F.aggregate(entries, none, lambda found, e: F.when(e["key"] == name, e).otherwise(found))
    return F.coalesce(F.map_from_entries(F.transform(names, last)), F.create_map().cast("map<string, string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """What each not-modified capture stands for.

    ``captures`` has ``record_id, url, captured_at, status`` and ``headers`` (a
    map).  Status 200 is a full response and 304 a revisit; others and rows
    without URL or time take no part.  Returns a row per revisit:
    ``record_id, canonical_url, captured_at, response_id, outcome, headers``.

    ``outcome`` is ``resolved``; ``no_response`` if there is no earlier one;
    ``changed`` if the entity tags differ (``W/`` is ignored), or, without tags
    on both sides, the modification dates; ``unproven`` if no validator is on
    both sides.  Only a resolved revisit has a ``response_id`` and merged
    headers, the others keep their own.  Of responses at the same time the one
    of largest ``record_id`` counts; one at the time of the revisit is earlier.
    Repeated rows get equal results.

    Each slot of a URL is put in order by itself.  The last response of the
    slots before it comes from a table with one row per slot.
    """
    full = F.col("status") == 200
    response = F.when(full, F.struct("captured_at", "record_id", "headers"))
    rows = captures.where("status in (200, 304) and url is not null and captured_at is not null").select(
        "record_id", "captured_at", "status", canonical_url(F.col("url")).alias("canonical_url"),
        _lower_names(F.col("headers")).alias("headers"), F.date_trunc(SLOT, "captured_at").alias("slot"),
    )
    slot = Window.partitionBy("canonical_url", "slot")
    order = slot.orderBy("captured_at", "status", "record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumn("response", F.last(response, ignorenulls=True).over(order))
    latest = F.max_by(response, F.when(full, F.struct("captured_at", "record_id")))
    slots = rows.groupBy("canonical_url", "slot").agg(latest.alias("latest"))
    before = Window.partitionBy("canonical_url").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("canonical_url", "slot", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    revisits = inside.where("status = 304").join(carried, ["canonical_url", "slot"]).select(
        "record_id", "canonical_url", "captured_at", "headers", F.coalesce("response", "carried").alias("response")
    )

    own, theirs = F.col("headers"), F.col("response.headers")
    tag = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    same = F.coalesce(tag(own) == tag(theirs), _header(own, "last-modified") == _header(theirs, "last-modified"))
    outcome = (
        F.when(F.col("response").isNull(), "no_response").when(same, "resolved").when(~same, "changed").otherwise("unproven")
    )
    renewed = F.map_filter(own, lambda name, _: name.isin(*RENEWED))
    kept = F.map_filter(theirs, lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    return revisits.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", "captured_at",
        F.when(F.col("outcome") == "resolved", F.col("response.record_id")).alias("response_id"),
        "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, renewed)).otherwise(own).alias("headers"),
    )
