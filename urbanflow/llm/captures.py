"""Resolving "not modified" captures of a web archive to the page that they stand for.

A crawler that is told "not modified" stores a revisit without a body.  It stands
for the latest earlier full response from the same address, provided that the
validators (entity tag, modification date) of the two agree.  The headers of the
revisit then replace those of the stored response, as far as a "not modified"
answer may change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body; a revisit never changes them.
BODY_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "content-md5",
                "transfer-encoding", "connection", "keep-alive", "trailer", "upgrade")


def canonical_url(url: Column) -> Column:
    """One form for addresses that name the same page.

    Scheme, "www.", default ports, fragments and a last slash go, the host is
    lower-cased and parameters are sorted.  Null and blank addresses are null.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    plain = F.regexp_replace(plain, r"^(?i:https?)://(?i:www\.)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*", 0), r":(80|443)$", ""))
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/$", "")
    query = F.regexp_extract(plain, r"\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.when(host != "", F.concat(host, path, F.when(ordered != "", F.concat(F.lit("?"), ordered)).otherwise("")))


def _latest_responses(records: DataFrame, partitions: int) -> DataFrame:
    """``records`` with ``full``: the latest earlier full response of the same address, or null.

    Records are dealt by ranges of (address, time), so an address with very
    many captures is cut over tasks.  Each piece looks back within itself; what
    an address's earlier pieces end with is carried over to the later ones.
    """
    order = ["address", "at", "is_full", "id"]  # at one moment, revisits look before responses are stored
    pieces = (records.repartitionByRange(partitions, *order)
              .withColumn("piece", F.spark_partition_id()).checkpoint())
    response = F.when(F.col("is_full"), F.struct("at", "id", "headers"))
    ends = pieces.groupBy("address", "piece").agg(
        F.max_by(response, F.when(F.col("is_full"), F.struct("at", "id"))).alias("last"))
    earlier = Window.partitionBy("address").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("address", "piece", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy("address", "piece").orderBy("at", "is_full", "id").rowsBetween(
        Window.unboundedPreceding, -1)
    return (pieces.withColumn("inside", F.last(response, ignorenulls=True).over(inside)).where(~F.col("is_full"))
            .join(carried, ["address", "piece"])
            .withColumn("full", F.coalesce("inside", "carried")))


def resolve_revisits(captures: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row for each revisit: ``record_id, url, resolved_id, outcome, headers``.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind`` ("response"
    or "revisit"; others are ignored) and ``headers`` (a map).  Outcomes:
    ``resolved``; ``changed`` when a validator differs from the response's;
    ``unchecked`` when the two share no validator; ``missing`` when there is no
    earlier response, or no address or time.  Only resolved rows have a
    ``resolved_id``, and the merged headers; the others keep their own.  Header
    names are lower-cased; of a repeated one the last value counts.  Responses
    of one moment are ordered by id.
    """
    spark = captures.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = F.transform(F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    lowered = F.map_from_entries(F.transform(names, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)))
    records = captures.where(F.col("kind").isin("response", "revisit")).select(
        F.col("record_id").alias("id"), "url", canonical_url(F.col("url")).alias("address"),
        F.col("captured_at").alias("at"), (F.col("kind") == "response").alias("is_full"), lowered.alias("headers"))
    placed = F.col("address").isNotNull() & F.col("at").isNotNull()
    found = _latest_responses(records.where(placed), n).select("id", "url", "headers", "full").unionByName(
        records.where(~placed & ~F.col("is_full")).select("id", "url", "headers"), allowMissingColumns=True)

    def validator(side: str, name: str) -> Column:
        return F.regexp_replace(F.col(side)[name], "^W/", "")

    same = [validator("headers", v) == validator("full.headers", v) for v in ("etag", "last-modified")]
    agrees = F.coalesce(*same)  # the entity tag decides where both have one
    outcome = (F.when(F.col("full").isNull(), "missing").when(agrees.isNull(), "unchecked")
               .when(agrees, "resolved").otherwise("changed"))
    fresh = F.map_filter("headers", lambda k, v: ~k.isin(*BODY_HEADERS))
    stored = F.map_filter("full.headers", lambda k, v: ~F.map_contains_key(fresh, k))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        F.col("id").alias("record_id"), "url", F.when(resolved, F.col("full.id")).alias("resolved_id"), "outcome",
        F.when(resolved, F.map_concat(stored, fresh)).otherwise(F.col("headers")).alias("headers"))
