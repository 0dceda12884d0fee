"""The stored result tables: their columns, and what divides them into parts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.schemas import HISTORY_MEASURES, LEDGER_COLUMNS, LEVELS, TREND

#: Characters of a crawl date that name its part. Dates are shorter; longer texts share parts.
DATE_PREFIX = 20
#: Parts of the history, whose every crawl brings all days of some provinces.
HISTORY_PARTS = 32


def date_part(date: Column) -> Column:
    """The part of a crawl date; never empty, as an empty folder name would read as null."""
    return F.concat(F.lit("on "), F.left(F.coalesce(date, F.lit("")), F.lit(DATE_PREFIX)))


#: Names the same part for all rows, for tables of few rows.
WHOLE = "'all'"


class Table(NamedTuple):
    """Columns as DDL, and an SQL expression over them that names a row's part."""

    schema: str
    part_by: str = WHOLE

    @property
    def columns(self) -> list[str]:
        return T.StructType.fromDDL(self.schema).names


def _longs(names: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


_BY_DATE = f"concat('on ', left(coalesce(datetime, ''), {DATE_PREFIX}))"
# By the length and first four binary digits of an offset: at most eight parts between a number and its double. So there are
# few parts however far apart the offsets are, and a batch of newer messages changes few of them.
_BY_OFFSET = "concat_ws(' ', 'bits', length(bin(`offset`)), left(bin(`offset`), 4))"
_PLACE = f"{_longs(LEVELS)}, partition int, offset bigint"
_CITIES = Table(f"datetime string, provinceShortName string, cityName string, locationId int, pid int, {_PLACE}", _BY_DATE)
_REJECTS = Table("topic string, partition int, offset bigint, reason string", _BY_OFFSET)

TABLES = {
    # Newest records.
    "province_confirmed_count": Table(f"datetime string, locationId int, provinceShortName string, {_PLACE}", _BY_DATE),
    "city_rows": _CITIES,
    "beijing_confirmed": _CITIES,
    "history_days": Table("locationId int, dateId string, datetime string, offset bigint, partition int, provinceShortName string, "
                          + _longs(HISTORY_MEASURES), f"pmod(hash(locationId), {HISTORY_PARTS})"),
    # Case totals.
    "summary_info": Table(f"datetime string, {_longs(LEVELS)}", _BY_DATE),
    "abroad_import": Table("datetime string, provinceShortName string, pid int, confirmedCount bigint", _BY_DATE),
    "nation_confirmedIncr": Table(f"dateId string, {_longs(TREND)}"),
    "ranked_imports": Table("datetime string, provinceShortName string, pid int, confirmedCount bigint, rank int"),
    # Supplies.
    "supply_ledger": Table(f"name string, {_longs(LEDGER_COLUMNS)}"),
    "supply_hourly_movements": Table("name string, window_start timestamp, movements bigint, net_storage bigint",
                                     "unix_seconds(window_start) div 86400"),
    # Monitoring.
    "region_rejects": _REJECTS,
    "supply_rejects": _REJECTS,
    "t_offset": Table("topic string, partition int, groupid string, offset bigint"),
    "crawl_sessions": Table("key int, session_start timestamp, session_end timestamp, messages bigint", "pmod(hash(key), 32)"),
}
