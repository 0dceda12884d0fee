"""Crawl ingest: fetched landing pages and history documents become region messages.

A landing page embeds an array of provinces, each with its nested cities and
the URL of a history document. The crawl job flattens that into city and
province records stamped with the crawl date, looks up each province's
history document fetched on the same date, and serialises every record as an
integer-keyed JSON message for the region feed.

Pages are rows of a table (``url, body, fetched_at``), so every step is a
column expression or a join over the whole table rather than a loop over one
page. The history lookup is an equi-join on (URL, crawl date) against the
newest fetch per key; the per-key reduction runs before the join so the
document side holds at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.columns import evaluate_once, int_key_bytes, integer_text, json_object, json_objects, lenient_count, local_date
from caseflow.functions.pages import bracketed, has_script, script_content
from caseflow.operators.latest import latest_per_key
from caseflow.schemas import FEED_SCHEMA, HISTORY_DOC_JSON, LEVELS, PROVINCE_ELEMENT_JSON

# Time zone whose calendar date stamps a crawl.
CRAWL_TIME_ZONE = "Asia/Shanghai"

# Number of partitions of the region topic.
REGION_PARTITIONS = 3

# The topic of region messages.
REGION_TOPIC = "region_stats"

# Order of messages in the feed: by page, then by place in the page's array.
PAGE_PLACE, ARRAY_PLACE = "page_place", "array_place"

_DOC_ARRAY = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])


def _kept(pages: DataFrame) -> list[str]:
    """Columns that travel from a page to its records."""
    return [c for c in ("url", "fetched_at", PAGE_PLACE) if c in pages.columns]


def _page_payloads(pages: DataFrame) -> DataFrame:
    body = F.col("body")
    found = F.struct(
        body.isNull().alias("null_body"),
        has_script(body).alias("has_script"),
        F.when(body.isNull(), F.lit("")).otherwise(bracketed(script_content(body))).alias("payload"),
    )
    kept = _kept(pages)
    scanned = pages.select(*kept, evaluate_once(found).alias("_s"))
    payload = F.col("_s.payload")
    parsed = scanned.select(
        *kept, "_s",
        evaluate_once(F.when(payload != "", json_objects(payload, PROVINCE_ELEMENT_JSON))).alias("_provinces"),
    )
    reason = (
        F.when(F.col("_s.null_body"), F.lit("null_body"))
        .when(~F.col("_s.has_script"), F.lit("no_script"))
        .when(payload == "", F.lit("no_array"))
        .when(F.col("_provinces").isNull(), F.lit("bad_json"))
    )
    return parsed.select(*kept, payload.alias("payload"), "_provinces", reason.alias("reason"))


def extract_area_json(pages: DataFrame) -> DataFrame:
    """Per page: the embedded area array text (``""`` when absent), with url and fetch time."""
    return _page_payloads(pages).select("url", "fetched_at", "payload")


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages that yield no province records: ``null_body``, ``no_script``, ``no_array`` or ``bad_json``."""
    return _page_payloads(pages).where(F.col("reason").isNotNull()).select("url", "fetched_at", "reason")


def _province_elements(pages: DataFrame, tz: str) -> DataFrame:
    good = _page_payloads(pages).where(F.col("reason").isNull())
    return good.select(
        *_kept(good), local_date(F.col("fetched_at"), tz).alias("datetime"),
        F.posexplode("_provinces").alias(ARRAY_PLACE, "_p"),
    )


def _provinces(pages: DataFrame, tz: str) -> DataFrame:
    p, elements = F.col("_p"), _province_elements(pages, tz)
    return elements.select(
        *_kept(elements), ARRAY_PLACE, "datetime",
        p["provinceName"].alias("provinceName"),
        p["provinceShortName"].alias("provinceShortName"),
        integer_text(p["locationId"], "int").alias("locationId"),
        p["statisticsData"].alias("statisticsData"),
        F.coalesce(F.size(p["cities"]), F.lit(0)).cast("int").alias("n_cities"),
        *[lenient_count(p[m]).alias(m) for m in LEVELS],
    )


def parse_provinces(pages: DataFrame, tz: str = CRAWL_TIME_ZONE) -> DataFrame:
    """One row per province element of every valid page, stamped with the local crawl date.

    ``statisticsData`` is the history URL as given; ``n_cities`` the length
    of the element's city array (0 when absent).
    """
    return _provinces(pages, tz).drop(ARRAY_PLACE)


def _cities(pages: DataFrame, tz: str) -> DataFrame:
    provinces = _province_elements(pages, tz)
    cities = provinces.select(
        *_kept(provinces), F.col(ARRAY_PLACE).alias("_province_place"), "datetime",
        F.col("_p.provinceName").alias("provinceName"),
        F.col("_p.provinceShortName").alias("provinceShortName"),
        integer_text(F.col("_p.locationId"), "int").alias("pid"),
        F.posexplode("_p.cities").alias("_city_place", "_c"),
    )
    c = F.col("_c")
    return cities.select(
        *_kept(cities), F.struct("_province_place", "_city_place").alias(ARRAY_PLACE), "datetime", "provinceName", "provinceShortName",
        c["cityName"].alias("cityName"),
        integer_text(c["locationId"], "int").alias("locationId"),
        "pid",
        *[lenient_count(c[m]).alias(m) for m in LEVELS],
    )


def flatten_cities(pages: DataFrame, tz: str = CRAWL_TIME_ZONE) -> DataFrame:
    """One row per city element, inheriting the parent's names, crawl date and id (as ``pid``)."""
    return _cities(pages, tz).drop(ARRAY_PLACE)


def newest_documents(docs: DataFrame, tz: str = CRAWL_TIME_ZONE) -> DataFrame:
    """Per (url, local fetch date): the newest fetch, with its history array and failure reason.

    ``history`` is the text of the document's ``data`` array; ``reason`` is
    ``null_body``, ``bad_json`` (not a JSON object) or ``no_data`` (no
    ``data`` array), or NULL for a usable document.
    """
    dated = docs.select("url", local_date(F.col("fetched_at"), tz).alias("doc_date"), "fetched_at", "body")
    newest = latest_per_key(dated, ["url", "doc_date"], ["fetched_at"])
    body = F.col("body")
    both = F.struct(json_object(body, HISTORY_DOC_JSON).alias("doc"),
                    json_object(body, _DOC_ARRAY).alias("arr"))
    parsed = newest.select("url", "doc_date", "body", evaluate_once(both).alias("_p")).select(
        "url", "doc_date", "body", F.col("_p.doc").alias("_doc"), F.col("_p.arr").alias("_arr"))
    is_array = F.col("_arr.data").isNotNull()
    reason = (
        F.when(body.isNull(), F.lit("null_body"))
        .when(F.col("_doc").isNull(), F.lit("bad_json"))
        .when(~is_array, F.lit("no_data"))
    )
    return parsed.select(
        "url", "doc_date",
        F.when(reason.isNull(), F.col("_doc.data")).alias("history"),
        F.when(reason.isNull(), F.size("_arr.data")).cast("int").alias("history_days"),
        reason.alias("reason"),
    )


def _with_history(pages: DataFrame, docs: DataFrame, tz: str) -> DataFrame:
    provinces = _provinces(pages, tz)
    newest = newest_documents(docs, tz)
    joined = provinces.join(
        newest,
        (provinces["statisticsData"] == newest["url"]) & (provinces["datetime"] == newest["doc_date"]),
        "left",
    )
    found = newest["url"].isNotNull()
    return joined.select(
        *(provinces[c] for c in _kept(provinces)), ARRAY_PLACE, "datetime", "provinceName", "provinceShortName", "locationId",
        provinces["statisticsData"].alias("history_url"),
        F.coalesce(F.col("history"), F.lit("[]")).alias("statisticsData"),
        F.coalesce(F.col("history_days"), F.lit(0)).cast("int").alias("history_days"),
        F.when(~found, F.lit("missing")).otherwise(F.col("reason")).alias("history_reason"),
        *LEVELS,
    )


def attach_history(pages: DataFrame, docs: DataFrame, tz: str = CRAWL_TIME_ZONE) -> DataFrame:
    """Each parsed province with its history URL replaced by the array fetched from it that day.

    The document is the newest fetch of that URL on the crawl's local date;
    when there is none, or it is unusable, the history is ``[]``.
    """
    return _with_history(pages, docs, tz).select(
        "url", "fetched_at", "datetime", "provinceShortName", "locationId", "statisticsData", "history_days",
        *LEVELS,
    )


def history_fetch_failures(pages: DataFrame, docs: DataFrame, tz: str = CRAWL_TIME_ZONE) -> DataFrame:
    """Provinces whose history went out empty: ``missing``, ``null_body``, ``bad_json`` or ``no_data``."""
    rows = _with_history(pages, docs, tz)
    return rows.where(F.col("history_reason").isNotNull()).select(
        "url", "fetched_at", "locationId", "history_url", F.col("history_reason").alias("reason")
    )


def _encoded(pages: DataFrame, docs: DataFrame, tz: str) -> DataFrame:
    cities, provinces = _cities(pages, tz), _with_history(pages, docs, tz)
    cities = cities.select(
        *_kept(cities), ARRAY_PLACE,
        F.col("pid").alias("key"),
        F.lit("city").alias("level"),
        F.to_json(F.struct("provinceName", "provinceShortName", "cityName", *LEVELS, "locationId", "pid",
                           "datetime")).alias("value"),
    )
    provinces = provinces.select(
        # A province is sent after its cities.
        *_kept(provinces), F.struct(F.col(ARRAY_PLACE).alias("_province_place"), F.lit(2**31 - 1).alias("_city_place")).alias(ARRAY_PLACE),
        F.col("locationId").alias("key"),
        F.lit("province").alias("level"),
        F.to_json(F.struct("provinceName", "provinceShortName", *LEVELS, "locationId", "statisticsData",
                           "datetime")).alias("value"),
    )
    return cities.unionByName(provinces)


def encode_region_messages(pages: DataFrame, docs: DataFrame, tz: str = CRAWL_TIME_ZONE) -> DataFrame:
    """City and province records as integer-keyed JSON messages.

    ``to_json`` leaves null fields out. Cities are keyed by ``pid`` and
    provinces by ``locationId``, so a province and its cities share a key.
    """
    return _encoded(pages, docs, tz).select("key", "level", "value")


def ordered_messages(pages: DataFrame, docs: DataFrame, tz: str = CRAWL_TIME_ZONE) -> DataFrame:
    """The same messages with their ``timestamp``, the page's fetch time, and their place in the feed.

    Pages go by fetch time, then URL, then body; the records of a page by their places in its array.
    """
    same_fetch = Window.partitionBy("fetched_at", "url").orderBy("body")
    pages = pages.withColumn(PAGE_PLACE, F.row_number().over(same_fetch))
    return _encoded(pages, docs, tz).select(
        "key", "level", "value", F.col("fetched_at").alias("timestamp"),
        F.struct("fetched_at", "url", PAGE_PLACE, ARRAY_PLACE).alias("place"))


def route_messages(messages: DataFrame, partitions: int = REGION_PARTITIONS) -> DataFrame:
    """Topic partition per message: the non-negative remainder of key by ``partitions``."""
    return messages.withColumn("partition", F.pmod(F.col("key"), F.lit(partitions)).cast("int"))


def balanced_partitions(deliveries: DataFrame, partitions: int) -> DataFrame:
    """A topic partition for each ``key``, so that partitions get about equally many deliveries.

    ``deliveries`` has one row per key with its number of ``deliveries``. Keys are laid end to end, each as long
    as its number of deliveries, and the line is cut into equal parts; a key belongs to the part it begins in. No
    part exceeds its share by more than one key. The running total is taken in buckets of keys, then over buckets.
    """
    bucket = F.pmod(F.xxhash64("key"), F.lit(1024))
    rows = deliveries.withColumn("_bucket", bucket)
    buckets = rows.groupBy("_bucket").agg(F.sum("deliveries").alias("_in_bucket"))
    all_buckets = Window.partitionBy(F.lit(0))  # at most 1024 rows
    before = Window.unboundedPreceding, -1
    buckets = buckets.select("_bucket", F.sum("_in_bucket").over(all_buckets).alias("_total"), F.coalesce(
        F.sum("_in_bucket").over(all_buckets.orderBy("_bucket").rowsBetween(*before)), F.lit(0)).alias("_earlier"))
    inside = F.coalesce(F.sum("deliveries").over(Window.partitionBy("_bucket").orderBy("key").rowsBetween(*before)), F.lit(0))
    rows = rows.withColumn("_inside", inside).join(buckets, "_bucket")
    begin = F.col("_earlier") + F.col("_inside")
    return rows.select("key", "deliveries", F.floor(begin * partitions / F.col("_total")).cast("int").alias("partition"))


def write_feed(messages: DataFrame, folder: str, order: Sequence[str], topic: str = REGION_TOPIC, first_offset: int = 0) -> None:
    """Append messages to a feed folder that :func:`~caseflow.sources.tables.read_feed_stream` can read.

    ``messages`` has ``key``, ``value``, ``partition`` and ``timestamp``; further columns are stored too. Offsets
    rise from ``first_offset`` in the order of the ``order`` columns, with gaps: a range sort spreads the messages
    over tasks, and each task numbers its own range. The folder has a sub-folder for each topic partition.
    """
    numbered = messages.orderBy(*order).withColumn("offset", F.monotonically_increasing_id() + first_offset)
    new = [c for c in order if c not in FEED_SCHEMA.names]
    numbered.withColumn("topic", F.lit(topic)).drop(*new).write.mode("append").partitionBy("partition").parquet(folder)


def send_messages(messages: DataFrame, brokers: str, topic: str) -> None:
    """Send routed messages to Kafka, each to its partition, with its key as a 4-byte big-endian integer."""
    (messages.select(int_key_bytes(F.col("key")).alias("key"), "value", "partition", F.lit(topic).alias("topic"))
     .write.format("kafka").option("kafka.bootstrap.servers", brokers).save())


def crawl_national_summary(pages: DataFrame, tz: str = CRAWL_TIME_ZONE) -> DataFrame:
    """National totals per crawl date straight from pages.

    Per (datetime, locationId) the newest fetch counts (ties: greater
    confirmed, then greater current count); cities never count.
    """
    provinces = parse_provinces(pages, tz).select("datetime", "locationId", "fetched_at", *LEVELS)
    newest = latest_per_key(provinces, ["datetime", "locationId"],
                            ["fetched_at", "confirmedCount", "currentConfirmedCount"])
    return newest.groupBy("datetime").agg(*[F.sum(m).cast("bigint").alias(m) for m in LEVELS])
