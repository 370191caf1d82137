"""The paged listing source, with an injected transport and clock: no socket, no waiting."""

import json
import sys

import pytest

from repolake.sources.listing import auth_headers, register_listing, scan_organization

# A made-up token for tests.
HEADERS = {"Authorization": "token made-up-for-tests"}


def _body(n, start=0):
    return json.dumps([{"id": start + i} for i in range(n)])


class Script:
    """Serves scripted responses per page; an exception instance is raised as a network error."""

    def __init__(self, pages):
        self.pages = {p: list(r) for p, r in pages.items()}
        self.calls = 0

    def __call__(self, url, headers, timeout):
        self.calls += 1
        page = int(url.rsplit("page=", 1)[1])
        queue = self.pages.get(page, [(200, "[]")])
        item = queue.pop(0) if len(queue) > 1 else queue[0]
        if isinstance(item, Exception):
            raise item
        return item


def _scan(pages):
    script, waits = Script(pages), []
    rows = list(scan_organization("acme", script, HEADERS, "http://listing.invalid", 100, 5, 10,
                                  waits.append))
    return rows, script.calls, waits


def _records(rows):
    return sum(r[5] for r in rows)


@pytest.mark.parametrize("pages, records, requests, waits", [
    ({1: [(200, "[]")]}, 0, 1, []),
    ({1: [(200, _body(100))], 2: [(200, _body(100))], 3: [(200, _body(50))]}, 250, 3, []),
    ({1: [(200, _body(100))], 2: [(200, _body(100))], 3: [(200, "[]")]}, 200, 3, []),
    ({1: [(500, "oops"), TimeoutError(), (200, _body(40))]}, 40, 3, [2, 4]),
    ({1: [(502, ""), (200, _body(100))], 2: [(503, ""), (200, _body(10))]}, 110, 4, [2, 2]),
    ({1: [(200, _body(100))], 2: [(500, "")]}, 100, 6, [2, 4, 8, 16]),
    ({1: [(404, "{}")]}, 0, 5, [2, 4, 8, 16]),
    ({1: [(200, "not json")]}, 0, 5, [2, 4, 8, 16]),
    ({1: [(200, '{"message": "rate limited"}')]}, 0, 5, [2, 4, 8, 16]),
])
def test_paging_retry_and_backoff(pages, records, requests, waits):
    rows, calls, slept = _scan(pages)
    assert (_records(rows), calls, slept) == (records, requests, waits)


def test_exhausted_page_is_reported_and_ends_scan():
    rows, _, _ = _scan({1: [(200, _body(100))], 2: [(500, "")]})
    assert [(r[1], r[2], r[4]) for r in rows] == [(1, "ok", 1), (2, "failed", 5)]


def test_missing_token_and_bad_options():
    with pytest.raises(PermissionError):
        auth_headers(None)
    with pytest.raises(ValueError):
        list(scan_organization("acme", Script({}), HEADERS, "http://x.invalid", retries=0))


def serve_two_orgs(url, headers, timeout):
    """Made-up listing: org 'big' has 230 records, org 'small' has 5."""
    org = url.split("/orgs/")[1].split("/")[0]
    page = int(url.rsplit("page=", 1)[1])
    total = {"big": 230, "small": 5}[org]
    start = (page - 1) * 100
    return 200, _body(max(0, min(100, total - start)), start)


def made_up_token():
    """A made-up token for tests."""
    return "made-up-for-tests"


def test_source_reads_organizations_in_parallel(spark):
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    register_listing(spark, serve_two_orgs, lambda s: None, made_up_token)
    df = spark.read.format("repo_listing").option("orgs", "big,small").load()
    assert df.rdd.getNumPartitions() == 2
    got = sorted((r.org_login, r.page, r.n_records) for r in df.collect())
    assert got == [("big", 1, 100), ("big", 2, 100), ("big", 3, 30), ("small", 1, 5)]
