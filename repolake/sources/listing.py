"""The paged REST listing of organizations' repositories, as a Spark data source.

Reading ``format("repo_listing")`` requests ``/orgs/{org}/repos`` page by page for
every organization in the ``orgs`` option, one input partition per organization,
so organizations are fetched in parallel by the executors. Each page is tried up
to ``retries`` times, waiting 2, 4, 8, 16 ... seconds between tries; a try fails
on a network error, a status other than 200, or a body that is not a JSON array.
A scan ends after a page with fewer than ``per_page`` records (possibly empty) or
after a page that failed every try. One row is produced per page requested:
``status`` is ``ok`` or ``failed``, ``body`` the JSON array text.

The token is read from the executor's environment (variable named by option
``token_env``, default ``GITHUB_TOKEN``), so it never appears in options, plans or
rows. Land the pages (write them out once) before parsing them: a data source is
read again by every action and every task retry.

This module imports only the standard library and PySpark, so executors can load
it by value.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_COLUMNS = ("org_login string, page int, status string, http_status int, attempts int, "
                "n_records int, body string, fetched_at timestamp")

# A transport takes (url, headers, timeout seconds) and returns (HTTP status, body text).
Transport = Callable[[str, dict, float], tuple]


def http_get(url: str, headers: dict, timeout: float) -> tuple:
    """GET ``url`` with the standard library; (status, body), raising on network errors."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def auth_headers(token: str | None) -> dict:
    """Request headers of the listing; a missing token is an error."""
    if not token:
        raise PermissionError("no API token: set the token variable in the executors' environment")
    return {"Authorization": f"token {token}", "Accept": "application/vnd.github.v3+json"}


def _try_page(fetch: Transport, url: str, headers: dict, timeout: float):
    """One try: (ok, http_status, body text, record count)."""
    try:
        status, body = fetch(url, headers, timeout)
    except Exception:
        return False, None, None, 0
    if status != 200:
        return False, status, None, 0
    try:
        records = json.loads(body)
    except (TypeError, ValueError):
        return False, status, None, 0
    if not isinstance(records, list):
        return False, status, None, 0
    return True, status, body, len(records)


def scan_organization(org: str, fetch: Transport, headers: dict, base_url: str,
                      per_page: int = 100, retries: int = 5, timeout: float = 10.0,
                      sleep: Callable[[float], None] = time.sleep, on_error: str = "keep",
                      backoff_base: float = 2.0) -> Iterator[tuple]:
    """Pages of one organization's listing, one tuple per page requested (see PAGE_COLUMNS)."""
    if retries < 1:
        raise ValueError("retries must be at least 1")
    if per_page < 1:
        raise ValueError("per_page must be at least 1")
    page = 1
    while True:
        url = f"{base_url.rstrip('/')}/orgs/{org}/repos?per_page={per_page}&page={page}"
        for attempt in range(1, retries + 1):
            ok, status, body, n = _try_page(fetch, url, headers, timeout)
            if ok:
                break
            if attempt < retries:
                sleep(backoff_base ** attempt)
        fetched_at = dt.datetime.now(dt.timezone.utc)
        if not ok:
            if on_error == "fail":
                raise RuntimeError(f"{org}: page {page} failed {retries} tries")
            yield (org, page, "failed", status, attempt, 0, None, fetched_at)
            return
        yield (org, page, "ok", status, attempt, n, body, fetched_at)
        if n < per_page:
            return
        page += 1


class _Organization(InputPartition):
    def __init__(self, org: str):
        super().__init__(org)
        self.org = org


class ListingReader(DataSourceReader):
    """Reads each organization of the ``orgs`` option in its own task."""

    def __init__(self, options: dict, transport: Transport | None,
                 sleep: Callable[[float], None] | None, token: Callable[[], str | None] | None = None):
        self.orgs = [o.strip() for o in options.get("orgs", "").split(",") if o.strip()]
        self.base_url = options.get("base_url", "https://api.github.com")
        self.per_page = int(options.get("per_page", 100))
        self.retries = int(options.get("retries", 5))
        self.timeout = float(options.get("timeout", 10))
        self.on_error = options.get("on_error", "keep")
        self.token_env = options.get("token_env", "GITHUB_TOKEN")
        self.transport = transport
        self.sleep = sleep
        self.token = token
        if self.retries < 1 or self.per_page < 1:
            raise ValueError("retries and per_page must be at least 1")
        if self.on_error not in ("keep", "fail"):
            raise ValueError("on_error must be 'keep' or 'fail'")

    def partitions(self):
        return [_Organization(org) for org in self.orgs]

    def read(self, partition):
        token = self.token() if self.token else os.environ.get(self.token_env)
        headers = auth_headers(token)
        yield from scan_organization(
            partition.org, self.transport or http_get, headers, self.base_url, self.per_page,
            self.retries, self.timeout, self.sleep or time.sleep, self.on_error)


def listing_source(transport: Transport | None = None,
                   sleep: Callable[[float], None] | None = None,
                   token: Callable[[], str | None] | None = None) -> type:
    """A data source class named ``repo_listing``; ``transport``, ``sleep`` and ``token``
    replace the network, the clock and the environment lookup of the token (tests pass
    fakes, production leaves all three None)."""

    class ListingSource(DataSource):
        @classmethod
        def name(cls):
            return "repo_listing"

        def schema(self):
            return PAGE_COLUMNS

        def reader(self, schema):
            return ListingReader(self.options, transport, sleep, token)

    return ListingSource


def register_listing(spark, transport: Transport | None = None,
                     sleep: Callable[[float], None] | None = None,
                     token: Callable[[], str | None] | None = None) -> None:
    """Register ``repo_listing`` on ``spark``; this module is shipped to executors by value."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(listing_source(transport, sleep, token))
