"""Web fetching tests using a fake HTTP handler. The sites and the sign-in name are fictitious."""

import io
import sys
from email import message_from_string
from urllib import request, response

import pytest
from pyspark import cloudpickle

from shelfwork.operators.pages import extract_links
from shelfwork.plans.crawl import live_crawl
from shelfwork.sources import web_client
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.web_client import WebClient
from tests.odd_pages import FETCHES
from tests.support import assert_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SITE = "http://site.example"
NO_DELAY_OPTIONS = {"pause_seconds": 0, "retry_seconds": 0}


class FakeHttpHandler(request.BaseHandler):
    """Handle every request locally without opening a network connection."""

    flaky_tries = 0

    def default_open(self, req):
        status = 200
        headers = "Content-Type: text/html; charset=latin-1"
        body = req.full_url.encode()
        if req.selector == "/sign-in":
            status = 200 if req.data == b"name=tester" else 403
            headers = "Set-Cookie: signed=in"
        elif req.selector == "/private":
            status = 200 if req.get_header("Cookie") == "signed=in" else 403
            body = b'<a href="caf\xe9">'
        elif req.selector == "/flaky.png":
            self.flaky_tries += 1
            status = 504 if self.flaky_tries == 1 else 200
            headers = "Content-Type: image/png"
            body = b"\x89"
        elif req.selector == "/silent":
            raise TimeoutError
        resp = response.addinfourl(
            io.BytesIO(body), message_from_string(headers), req.full_url, status
        )
        resp.msg = "stand-in"
        return resp


class OfflineClient(WebClient):
    def new_opener(self):
        opener = super().new_opener()
        opener.add_handler(FakeHttpHandler())
        return opener


def test_crawl_appends_every_attempt_with_unique_id(spark, odd_dir, tmp_path):
    urls = [f"{SITE}/private"] * 2 + [
        f"{SITE}/flaky.png",
        f"{SITE}/silent",
        "http://b.example/private",
        "file:///x",
    ]
    StoredTable(spark, f"{tmp_path}/queue").replace(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    client = OfflineClient(
        attempts=2,
        sign_in_url=f"{SITE}/sign-in",
        sign_in_form={"name": "tester"},
        **NO_DELAY_OPTIONS,
    )
    for _ in range(2):
        attempts = live_crawl(
            spark,
            odd_dir,
            log=f"{tmp_path}/log",
            queue=f"{tmp_path}/queue",
            client=client,
        )

    statuses = {
        urls[0]: [200],
        urls[2]: [504, 200],
        urls[3]: [None, None],
        urls[4]: [403],
    }
    assert_rows(
        attempts.select("url", "http_status"),
        [(url, code) for url in statuses for code in statuses[url]],
    )
    fetch_log = spark.read.parquet(f"{tmp_path}/log")
    assert (
        len(
            {row.fetch_id for row in fetch_log.collect()}
            - {fetch[0] for fetch in FETCHES}
        )
        == 12
    )
    assert_rows(extract_links(fetch_log).select("target"), [(f"{SITE}/café",)])


def test_requests_are_rate_limited_and_retries_back_off(monkeypatch):
    delays = []
    monkeypatch.setattr(web_client.time, "sleep", delays.append)
    list(
        OfflineClient(pause_seconds=1, retry_seconds=10).visit(
            "site.example", [f"{SITE}/silent", f"{SITE}/a b"]
        )
    )
    assert delays == [1, 11, 21, 1]


def test_rendered_pages_are_logged_under_original_url():
    client = OfflineClient(
        render_url="http://renderer.example/?url={url}", **NO_DELAY_OPTIONS
    )
    ((url, _, _, html, _),) = client.visit("site.example", [f"{SITE}/?a"])
    assert (url, html) == (
        f"{SITE}/?a",
        "http://renderer.example/?url=http%3A%2F%2Fsite.example%2F%3Fa",
    )


def test_rejected_sign_in_raises_permission_error():
    with pytest.raises(PermissionError, match="403"):
        list(
            OfflineClient(sign_in_url=f"{SITE}/sign-in", **NO_DELAY_OPTIONS).visit(
                "site.example", [f"{SITE}/private"]
            )
        )
