"""Small feeds built in the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from caseflow.schemas import FEED_SCHEMA

T0 = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)


def feed(spark, values, topic="region_stats", key=110000, partition=0, start=0, copies=()):
    """A feed of ``values`` at consecutive offsets; offsets listed in ``copies`` are delivered twice."""
    rows = []
    for i, v in enumerate(values):
        off = start + i
        row = (key, v, topic, partition, off, T0 + dt.timedelta(minutes=off))
        rows.append(row)
        if off in copies:
            rows.append(row)
    return spark.createDataFrame(rows, FEED_SCHEMA)


# Seven region messages: a missing measure (offset 4), cities that do not add up, a revised history day
# (offset 5) and a second crawl on the same day (offset 6).
REGION_MESSAGES = [
    '{"datetime":"2022-06-01","provinceShortName":"北京","cityName":"朝阳区","locationId":110105,"pid":110000,'
    '"currentConfirmedCount":6,"confirmedCount":60,"suspectedCount":0,"curedCount":53,"deadCount":1}',
    '{"datetime":"2022-06-01","provinceShortName":"北京","cityName":"境外输入","locationId":0,"pid":110000,'
    '"currentConfirmedCount":4,"confirmedCount":30,"suspectedCount":2,"curedCount":26,"deadCount":0}',
    '{"datetime":"2022-06-01","provinceShortName":"北京","locationId":110000,"currentConfirmedCount":10,'
    '"confirmedCount":100,"suspectedCount":2,"curedCount":88,"deadCount":2,"statisticsData":"[{\\"dateId\\":20220531,'
    '\\"confirmedIncr\\":5,\\"confirmedCount\\":95,\\"suspectedCount\\":1,\\"curedCount\\":85,\\"deadCount\\":2}]"}',
    '{"datetime":"2022-06-01","provinceShortName":"上海","cityName":"境外输入","locationId":0,"pid":310000,'
    '"currentConfirmedCount":5,"confirmedCount":70,"suspectedCount":0,"curedCount":65,"deadCount":0}',
    '{"datetime":"2022-06-01","provinceShortName":"上海","locationId":310000,"currentConfirmedCount":20,'
    '"confirmedCount":200,"curedCount":175,"deadCount":5,"statisticsData":"[{\\"dateId\\":20220531,'
    '\\"confirmedIncr\\":10,\\"confirmedCount\\":190,\\"suspectedCount\\":0,\\"curedCount\\":170,\\"deadCount\\":5}]"}',
    '{"datetime":"2022-06-02","provinceShortName":"北京","locationId":110000,"currentConfirmedCount":11,'
    '"confirmedCount":104,"suspectedCount":1,"curedCount":91,"deadCount":2,"statisticsData":"[{\\"dateId\\":20220531,'
    '\\"confirmedIncr\\":6,\\"confirmedCount\\":96,\\"suspectedCount\\":1,\\"curedCount\\":85,\\"deadCount\\":2},'
    '{\\"dateId\\":20220601,\\"confirmedIncr\\":4,\\"confirmedCount\\":100,\\"suspectedCount\\":2,\\"curedCount\\":88,'
    '\\"deadCount\\":2}]"}',
    '{"datetime":"2022-06-02","provinceShortName":"北京","locationId":110000,"currentConfirmedCount":12,'
    '"confirmedCount":105,"suspectedCount":1,"curedCount":91,"deadCount":2,"statisticsData":"[{\\"dateId\\":20220531,'
    '\\"confirmedIncr\\":6,\\"confirmedCount\\":96,\\"suspectedCount\\":1,\\"curedCount\\":85,\\"deadCount\\":2},'
    '{\\"dateId\\":20220601,\\"confirmedIncr\\":4,\\"confirmedCount\\":100,\\"suspectedCount\\":2,\\"curedCount\\":88,'
    '\\"deadCount\\":2}]"}',
]

# Seven supply movements; the last has an unknown kind.
SUPPLY_MESSAGES = [
    '{"count":360,"from":"采购","name":"帐篷/顶"}',
    '{"count":100,"from":"采购","name":"N95口罩/个"}',
    '{"count":50,"from":"下拨","name":"N95口罩/个"}',
    '{"count":25,"from":"捐赠","name":"N95口罩/个"}',
    '{"count":40,"from":"消耗","name":"N95口罩/个"}',
    '{"count":200,"from":"需求","name":"N95口罩/个"}',
    '{"count":9,"from":"退货","name":"N95口罩/个"}',
]
