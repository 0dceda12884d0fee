"""Dashboard reports over the case tables.

A report date can be passed in; when it is not, it is derived from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.schemas import LEVELS


def _on_date(df: DataFrame, date: str | None) -> DataFrame:
    """Rows of one date (default: the newest). Each task keeps only its newest rows before they meet."""
    if date is not None:
        return df.where(F.col("datetime") == F.lit(date))
    newest = F.rank().over(Window.orderBy(F.col("datetime").desc()))
    return df.where(F.col("datetime").isNotNull()).withColumn("_rank", newest).where(F.col("_rank") == 1).drop("_rank")


def newest_date(df: DataFrame) -> DataFrame:
    """One row: the greatest datetime of ``df``."""
    return df.agg(F.max("datetime").alias("_date"))


def top_imports(imports: DataFrame, date: str | None = None, n: int = 10) -> DataFrame:
    """One date's ``n`` provinces with the most imported cases, as position, name and value.

    Without ``date`` it is the date with the most rows, the greatest of several. Ties are broken by province name
    then pid, so exactly min(n, rows) rows come back. One pass over ``imports`` counts each date's rows and keeps its
    top ``n``; the date is chosen among these.
    """
    day = Window.partitionBy("datetime")
    order = day.orderBy(F.col("confirmedCount").desc(), F.col("provinceShortName").asc(), F.col("pid").asc())
    rows = imports if date is None else _on_date(imports, date)
    top = rows.withColumns({"_rows": F.count(F.lit(1)).over(day), "position": F.row_number().over(order)}).where(F.col("position") <= n)
    busiest = F.rank().over(Window.orderBy(F.col("_rows").desc(), F.col("datetime").desc()))
    return top.withColumn("_busiest", busiest).where(F.col("_busiest") == 1).select(
        F.col("position").cast("int").alias("position"),
        F.col("provinceShortName").alias("name"),
        F.col("confirmedCount").cast("bigint").alias("value"),
    )


def import_share_report(top: DataFrame) -> DataFrame:
    """Each top-n row's percentage of the top-n total (NULL when that total is 0).

    ``top`` is a report of a few rows.
    """
    rows = top.withColumn("_total", F.sum("value").over(Window.partitionBy(F.lit(0))))
    share = F.try_divide(F.col("value").cast("double") * F.lit(100.0), F.col("_total").cast("double"))
    share = F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(share)
    return rows.select("position", "name", "value", share.alias("share"))


def summary_report(summary: DataFrame, date: str | None = None) -> DataFrame:
    """The national summary row of one date (default: the newest); empty when absent."""
    return _on_date(summary, date)


def province_map_report(snapshot: DataFrame, date: str | None = None) -> DataFrame:
    """Each province's confirmed count on one date (default: the newest), as name and value."""
    day = _on_date(snapshot, date)
    return day.select(F.col("provinceShortName").alias("name"), F.col("confirmedCount").cast("bigint").alias("value"))


def top_provinces(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """Per crawl date, the ``n`` provinces with the most confirmed cases.

    ``row_number() <= n`` lets Spark keep only n rows per date and task before
    the shuffle (window group limit), so a date's partition stays small.
    """
    order = Window.partitionBy("datetime").orderBy(
        F.col("confirmedCount").desc(), F.col("provinceShortName").asc(), F.col("locationId").asc()
    )
    ranked = snapshot.select("datetime", "locationId", "provinceShortName", "confirmedCount",
                             F.row_number().over(order).alias("position"))
    return ranked.where(F.col("position") <= n).select(
        "datetime", F.col("position").cast("int").alias("position"), "locationId", "provinceShortName",
        F.col("confirmedCount").cast("bigint").alias("confirmedCount"),
    )


# Dashboard labels of the trend chart series, in column order: new confirmed,
# cumulative confirmed, suspected, cumulative cured, cumulative dead.
TREND_LABELS_ZH = ["新增确诊", "累计确诊", "疑似病例", "累计治愈", "累计死亡"]

# Dashboard labels of the supply table, in column order: purchased, allocated,
# donated, consumed, demanded, stock.
SUPPLY_LABELS_ZH = ["采购", "下拨", "捐赠", "消耗", "需求", "库存"]

_TREND_COLUMNS = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
_SUPPLY_COLUMNS = ["buy", "assign", "donate", "consume", "needs", "storage"]


def _figures(report: str, df: DataFrame, name: str, series: dict[str, str]) -> DataFrame:
    """One row per figure: ``series`` maps measures to the names they are shown under."""
    shown = F.explode(F.array(*(F.struct(F.lit(s).alias("series"), F.col(c).cast("bigint").alias("value")) for c, s in series.items())))
    return df.select(F.lit(report).alias("report"), F.col(name).alias("name"), shown.alias("_f")).select("report", "name", "_f.*")


def dashboard(summary: DataFrame, snapshot: DataFrame, trend: DataFrame, imports: DataFrame, ledger: DataFrame) -> DataFrame:
    """All reports of the newest date in ``summary``, one row per displayed figure.

    Trend and supplies don't depend on the date. Without a summary they are all there is.
    """
    date = newest_date(summary).first()[0] or ""
    value = {"value": "value"}
    return (_figures("summary", summary_report(summary, date), "datetime", {m: m for m in LEVELS})
            .union(_figures("map", province_map_report(snapshot, date), "name", value))
            .union(_figures("trend", trend, "dateId", dict(zip(_TREND_COLUMNS, TREND_LABELS_ZH))))
            .union(_figures("imports", top_imports(imports, date), "name", value))
            .union(_figures("supplies", ledger, "name", dict(zip(_SUPPLY_COLUMNS, SUPPLY_LABELS_ZH)))))


def trend_report(trend: DataFrame, labels: str | None = None) -> DataFrame:
    """Every day of the national trend in day order; ``labels="zh"`` gives the chart's column names."""
    names = TREND_LABELS_ZH if labels == "zh" else _TREND_COLUMNS
    return trend.select("dateId", *[F.col(c).alias(n) for c, n in zip(_TREND_COLUMNS, names)]).orderBy("dateId")


def supply_report(ledger: DataFrame, labels: str | None = None) -> DataFrame:
    """Every item with its six ledger totals; ``labels="zh"`` gives the dashboard's column names."""
    names = SUPPLY_LABELS_ZH if labels == "zh" else _SUPPLY_COLUMNS
    return ledger.select("name", *[F.col(c).alias(n) for c, n in zip(_SUPPLY_COLUMNS, names)])
