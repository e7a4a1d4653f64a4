import datetime as dt
import json
import os

import pytest

from jobrefine import schemas

DAY = dt.date(2025, 3, 1)
TS = dt.datetime(2025, 3, 1, 8, 0, tzinfo=dt.timezone.utc)


def responses(spark, rows):
    full = [(r.get("source", "search"), r.get("country", "us"), r.get("query", "data engineer"),
             r.get("run_date", DAY), r.get("page", 1), TS, r.get("status", 200), r.get("body"))
            for r in rows]
    return spark.createDataFrame(full, schemas.RESPONSES)


def page(n, start=0):
    return json.dumps({"count": 9, "results": [{"id": str(start + i), "title": "Data Engineer"} for i in range(n)]})


HTML = """<table>
<tr class="ad"><td>Sponsored</td></tr>
<tr class="job featured" data-id="42" data-url="/jobs/42">
  <td><h2 itemprop="title"> Data <b>Engineer</b> </h2><h3 itemprop="name">Salt &amp; Pine</h3></td>
  <td><a class="tag"><span>sql</span></a><a class="tag"><span>python</span></a></td>
</tr>
<tr class="job" data-id="43"><td><h3 itemprop="name">No Title Co</h3></td>
<tr class="job" data-id="44" data-url="/jobs/44"><td><h2 itemprop="title">Office Manager</h2>
  <a class="tag"><span>database</span></a>
</table>"""


def board(spark, api_status, api_body, html_status=200, day=DAY):
    return [{"source": "board_api", "country": "remote", "query": None, "run_date": day,
             "status": api_status, "body": api_body},
            {"source": "board_html", "country": "remote", "query": None, "run_date": day,
             "status": html_status, "body": HTML}]


def test_reports_leave_long_columns_unread(spark, data_root):
    from jobrefine.plans import queries as Q

    def read(df):
        return df._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]

    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        share, tags = read(Q.remote_share_by_country(spark, f"{data_root}/sf0.001")), read(Q.tag_counts(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", length)
    assert "location:" in share and "description:" not in share and "tags:" not in share
    assert "tags:" in tags and "description:" not in tags
