"""Resolve "304 Not Modified" captures of a web archive to the full responses they confirm.

A revisit record holds no page, only headers that say the page is as before.  It is joined, by
canonical URL, to the latest earlier full response, if their validators agree; the response's headers
are then updated as a cache would (RFC 9111, section 3.2).

One URL may hold a large share of all captures.  So the as-of join does not gather a URL: captures are
dealt in ranges of URL and time, each range finds the latest response within itself, and only the last
response of each range and URL is carried on to later ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.frames import written

#: Header fields that describe one message or connection, or a body that a revisit lacks.
NOT_MERGED = ["connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "etag", "keep-alive",
              "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One key for the spellings of an address: without scheme, user, ``www.``, default port and fragment, query in order."""
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(plain, r"^([^/?]*)", 1), r"^.*@", ""))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)?$", ""), r"^www\.", "")
    path = F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def status_code(block: Column) -> Column:
    return F.regexp_extract(block, r"^HTTP/[0-9.]+ +([0-9]{3})", 1)


def header_map(block: Column) -> Column:
    """Header fields by lower-case name; the values of a repeated field are joined by commas."""
    lines = F.filter(F.split(block, r"\r?\n"), lambda line: line.rlike(r"^[^\s:]+:"))
    fields = F.transform(lines, lambda line: F.struct(F.lower(F.substring_index(line, ":", 1)).alias("name"), F.trim(F.regexp_replace(line, r"^[^:]*:", "")).alias("value")))
    names = F.array_distinct(F.transform(fields, lambda f: f["name"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.array_join(F.transform(F.filter(fields, lambda f: f["name"] == n), lambda f: f["value"]), ", ")))


def latest_response(records: DataFrame) -> DataFrame:
    """``record_id, response_id`` for each revisit: the latest response of its ``url`` with an earlier ``time``.

    Of several at the same time, the one with the greatest id counts; null if there is none.
    """
    ranged = written(records.repartitionByRange("url", "time").withColumn("range", F.spark_partition_id()), "captures")
    full = F.when(F.col("full"), F.struct("time", "record_id"))
    before = Window.partitionBy("range", "url").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("near", F.max(full).over(before)).where("not full")
    last = ranged.groupBy("url", "range").agg(F.max(full).alias("last"))
    carried = last.withColumn("carried", F.max("last").over(Window.partitionBy("url").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)))
    return (within.join(carried.select("url", "range", "carried"), ["url", "range"])
            .select("record_id", F.coalesce("near", "carried")["record_id"].alias("response_id")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Complete every revisit of ``records(record_id, record_type, target_uri, captured_at, http_headers, payload)``.

    ``record_type`` is ``response`` or ``revisit``, ``http_headers`` the status line and header lines.
    Responses of status 200 are full.  Returns, per revisit, ``record_id, target_uri, captured_at,
    response_id, outcome, headers, payload``.  The outcome is ``resolved``; ``changed`` if the entity
    tags differ (compared weakly) or, without two tags, the times of last modification; ``unchecked`` if
    the two share no validator; or ``no_response``.  Only resolved revisits get headers and a payload.
    Revisits without an address or time find no response; records without an id are left out, and
    records that repeat an id count once.  Other columns are ignored.
    """
    known = records.where("record_id is not null").select(
        F.col("record_id").cast("string").alias("record_id"), F.col("record_type").alias("kind"), "target_uri", "captured_at", "http_headers")
    known = known.dropDuplicates(["record_id"])
    captures = known.select("record_id", canonical_url(F.col("target_uri")).alias("url"), F.unix_micros(F.col("captured_at").cast("timestamp")).alias("time"),
                            ((F.col("kind") == "response") & (status_code(F.col("http_headers")) == "200")).alias("full"), "kind").where("full or kind = 'revisit'")
    found = latest_response(captures.where("url is not null and time is not null").drop("kind"))
    stored = records.where("record_type = 'response'").select(
        F.col("record_id").cast("string").alias("response_id"), header_map(F.col("http_headers")).alias("old"), "payload").dropDuplicates(["response_id"])
    joined = (known.where("kind = 'revisit'").select("record_id", "target_uri", "captured_at", F.coalesce(header_map(F.col("http_headers")), F.create_map().cast("map<string,string>")).alias("new"))
              .join(found, "record_id", "left").join(stored, "response_id", "left"))
    value = lambda side, name: F.try_element_at(F.col(side), F.lit(name))
    tag = lambda side: F.regexp_replace(value(side, "etag"), "^W/", "")
    same = F.coalesce(tag("old") == tag("new"), value("old", "last-modified") == value("new", "last-modified"))
    outcome = F.when(F.col("old").isNull(), "no_response").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    permitted = F.map_filter("new", lambda k, v: ~k.isin(NOT_MERGED))
    merged = F.map_concat(F.map_filter("old", lambda k, v: ~F.map_contains_key(permitted, k)), permitted)
    done = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "target_uri", "captured_at", "response_id", "outcome", F.when(done, merged).alias("headers"), F.when(done, F.col("payload")).alias("payload"))
