"""Resolving "not modified" records of a web archive.

A crawler that gets the answer "not modified" stores a revisit record without a
page.  Its page is that of the latest earlier full response for the same address,
never an error, a redirect or a part of a page, if their validators agree; headers
that may change without the page are taken from the revisit, the others from the
response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Statuses of a complete page, and of a revisit that found it unmodified.
COMPLETE, NOT_MODIFIED = 200, 304
#: Headers that describe the stored page or one connection; a revisit never replaces them.
KEPT_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """``url`` with what doesn't change the page taken out or made uniform.

    Scheme and ``www.`` go, the host is in lower case, default ports, fragments,
    tracking parameters and a final slash are dropped, parameters are sorted.
    """
    whole = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(whole, r"^(?i:https?://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(whole, r"^(?i:https?://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(whole, r"\?(.*)$", 1), "&")
    wanted = F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike("^(?i:utm_[a-z]+|gclid|fbclid)=")))
    return F.concat(host, path, F.when(F.size(wanted) > 0, F.concat(F.lit("?"), F.array_join(wanted, "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """``headers`` with names in lower case; of names that then coincide, the last one counts. Null is empty."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    lowered = F.transform(entries, lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")))
    names = F.transform(lowered, lambda x: x["key"])
    return F.map_from_entries(F.filter(lowered, lambda x, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), x["key"])))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Headers of a stored response, updated by those of a revisit where that is permitted."""
    updates = F.map_filter(fresh, lambda name, _: ~name.isin(KEPT_HEADERS))
    rest = F.map_filter(stored, lambda name, _: ~F.map_contains_key(updates, name))
    return F.map_concat(rest, updates)


def latest_responses(records: DataFrame) -> DataFrame:
    """``record_id`` of each revisit with ``response_id`` of the latest full response before it, or null.

    The search runs within days; each day starts from the last response of the
    days before.  So a much-visited address is spread over many tasks.  Of
    responses at one instant, the largest record_id counts.
    """
    moment = F.unix_micros("captured_at")
    full = F.when(F.col("status") == COMPLETE, F.struct(moment.alias("at"), F.col("record_id").alias("id")))
    timed = records.select(
        "record_id", "status", canonical_url(F.col("url")).alias("page"), moment.alias("at"), full.alias("response")
    ).withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    earlier = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = timed.groupBy("page", "day").agg(F.max("response").alias("last"))
    starts = days.select("page", "day", F.max("last").over(before).alias("carried"))
    revisits = timed.withColumn("found", F.max("response").over(earlier)).where(F.col("status") == NOT_MODIFIED)
    return revisits.join(starts, ["page", "day"], "left").select(
        "record_id", F.coalesce("found.id", "carried.id").alias("response_id")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each record with the response whose page it stands for, and its headers.

    ``records`` has record_id (unique), url, captured_at, status, etag,
    last_modified, digest and headers.  Returned are record_id, page_record_id (the record
    that holds the page, or null), headers and outcome:

    * ``full``: the record holds its own page, or its own error, redirect or part of a page;
    * ``same``: a validator that both records have agrees (entity tag, else
      modification date, else digest of the page);
    * ``unchecked``: they have no validator in common, and the response is taken;
    * ``changed``: the validators disagree, so the page is unknown;
    * ``missing``: there is no earlier full response, or url or time is null.
    """
    facts = records.select(
        "record_id",
        "status",
        F.regexp_replace("etag", "^W/", "").alias("etag"),
        "last_modified",
        "digest",
        lower_names(F.col("headers")).alias("headers"),
    )
    revisits = facts.where(F.col("status") == NOT_MODIFIED).join(latest_responses(records), "record_id", "left")
    responses = facts.where(F.col("status") == COMPLETE).alias("r")
    met = revisits.alias("v").join(responses, F.col("v.response_id") == F.col("r.record_id"), "left")
    agree = F.coalesce(*[F.col(f"v.{x}") == F.col(f"r.{x}") for x in ("etag", "last_modified", "digest")])
    outcome = (
        F.when(F.col("r.record_id").isNull(), "missing").when(agree, "same").when(~agree, "changed").otherwise("unchecked")
    )
    taken = outcome.isin("same", "unchecked")
    resolved = met.select(
        F.col("v.record_id").alias("record_id"),
        F.when(taken, F.col("r.record_id")).alias("page_record_id"),
        F.when(taken, merged_headers(F.col("r.headers"), F.col("v.headers"))).otherwise(F.col("v.headers")).alias("headers"),
        outcome.alias("outcome"),
    )
    own = facts.where(~F.col("status").eqNullSafe(NOT_MODIFIED))
    return own.select("record_id", F.col("record_id").alias("page_record_id"), "headers", F.lit("full").alias("outcome")).unionByName(resolved)


def with_pages(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """``resolved`` with the column ``page``, the payload of the record that holds it."""
    pages = records.select(F.col("record_id").alias("page_record_id"), F.col("payload").alias("page"))
    return resolved.join(pages, "page_record_id", "left")
