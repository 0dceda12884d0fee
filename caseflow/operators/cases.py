"""Case analytics: national totals, daily trend, imported cases and snapshots.

Each result has two modes. ``latest`` counts each province's (or city's, or
history day's) newest record once, which is what a keyed table upserted by
every crawl ends up holding. ``additive`` sums every distinct delivery, so a
recrawl adds up again; it is the plain arithmetic of a streaming
job that never deduplicates. Both agree on a date crawled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators import regions
from caseflow.operators.latest import latest_per_key
from caseflow.operators.ranking import global_rank
from caseflow.schemas import LEVELS, RECORD_COLUMNS, TREND

# The pseudo-city that reports cases imported from abroad.
IMPORTED_LABEL = "境外输入"

# The province whose cities the city snapshot table follows by default.
DEFAULT_SNAPSHOT_PROVINCE = "北京"


def _sums(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def national_summary(feed: DataFrame, mode: str = "latest") -> DataFrame:
    """The five case levels summed over provinces per crawl date (cities never count)."""
    if mode == "latest":
        rows = regions.latest_province_rows(feed, RECORD_COLUMNS)
    elif mode == "additive":
        rows = regions.province_records(feed, RECORD_COLUMNS)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return _sums(rows.select("datetime", *LEVELS), ["datetime"], LEVELS)


def national_trend(feed: DataFrame, mode: str = "latest") -> DataFrame:
    """Per calendar day (``dateId``), history values summed over provinces; gaps stay gaps."""
    if mode == "latest":
        rows = regions.latest_history_days(feed)
    elif mode == "additive":
        rows = regions.explode_history(feed)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return _sums(rows.select("dateId", *TREND), ["dateId"], TREND)


def imported_cases(feed: DataFrame, mode: str = "latest", label: str = IMPORTED_LABEL) -> DataFrame:
    """Confirmed imported cases per (datetime, provinceShortName, pid).

    Only city rows named exactly ``label`` count. The name filter runs before
    the newest-row aggregate (it is on a grouping key), so the shuffle carries
    pseudo-city rows only.
    """
    if mode == "latest":
        parsed = regions.parse_region_messages(feed)
        cities = parsed.where(F.col("reason").isNull() & F.col("statisticsData").isNull()
                              & (F.col("cityName") == F.lit(label)))
        rows = latest_per_key(cities.select(*RECORD_COLUMNS), ["datetime", "provinceShortName", "cityName"],
                              ["offset", "partition"])
    elif mode == "additive":
        rows = regions.city_records(feed, RECORD_COLUMNS).where(F.col("cityName") == F.lit(label))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return _sums(rows, ["datetime", "provinceShortName", "pid"], ["confirmedCount"])


def rank_imports(imports: DataFrame) -> DataFrame:
    """Imported-case rows across all dates with rank 1 + rows with a larger count."""
    return global_rank(imports, "confirmedCount").select(
        "datetime", "provinceShortName", "pid", "confirmedCount", "rank"
    )


def province_snapshot(feed: DataFrame) -> DataFrame:
    """Newest province levels per (datetime, locationId), for the province map table."""
    rows = regions.latest_province_rows(feed, RECORD_COLUMNS)
    return rows.select("datetime", "locationId", "provinceShortName", *LEVELS)


def city_snapshot(feed: DataFrame, province: str = DEFAULT_SNAPSHOT_PROVINCE) -> DataFrame:
    """Newest city levels of one province per (datetime, provinceShortName, cityName)."""
    parsed = regions.parse_region_messages(feed)
    cities = parsed.where(F.col("reason").isNull() & F.col("statisticsData").isNull()
                          & (F.col("provinceShortName") == F.lit(province)))
    rows = latest_per_key(cities.select(*RECORD_COLUMNS), ["datetime", "provinceShortName", "cityName"],
                          ["offset", "partition"])
    return rows.select("datetime", "provinceShortName", "cityName", "locationId", *LEVELS)
