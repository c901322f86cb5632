"""Polite HTTP requests to one host at a time, for tasks that were handed that host's URLs."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote, urlencode, urlsplit

# The HTTP statuses that may be gone on a later try: timeouts, throttling and server trouble.
RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)

FetchResponse = tuple[int | None, str | None, bytes | None]


@dataclass(frozen=True)
class WebClient:
    """How to fetch. A host sees at most `connections_per_host` requests every `pause_seconds`.

    `sign_in_form` is posted to `sign_in_url` before any other request to that URL's host, and the cookies
    are kept. `render_url` names a service that runs a page's scripts, with `{url}` standing for the page.
    """

    user_agent: str = "shelfwork"
    connections_per_host: int = 2
    pause_seconds: float = 5.0
    attempts: int = 3
    retry_seconds: float = 60.0
    timeout_seconds: float = 60.0
    sign_in_url: str | None = None
    sign_in_form: Mapping[str, str] = field(default_factory=dict, repr=False)
    render_url: str | None = None

    def visit(self, host: str, urls: Iterable[str]) -> Iterator[tuple]:
        """Yield (url, fetched_at, http_status, html, content) for every attempt at one host's URLs."""
        opener = self.new_opener()
        if self.sign_in_url and urlsplit(self.sign_in_url).hostname == host:
            status, _, _ = self._ask(
                opener, self.sign_in_url, urlencode(self.sign_in_form).encode()
            )
            if status != 200:
                raise PermissionError(
                    f"signing in to {host} ended with status {status}"
                )
        for url in urls:
            address = (
                self.render_url.replace("{url}", quote(url, safe=""))
                if self.render_url
                else url
            )
            for attempt in range(self.attempts):
                time.sleep(self.pause_seconds + self.retry_seconds * attempt)
                status, html, content = self._ask(opener, address)
                yield url, datetime.now(UTC).replace(tzinfo=None), status, html, content
                if status is not None and status not in RETRYABLE_STATUS_CODES:
                    break

    def new_opener(self) -> request.OpenerDirector:
        """Start a session with its own cookies."""
        return request.build_opener(request.HTTPCookieProcessor())

    def _ask(
        self, opener: request.OpenerDirector, url: str, form: bytes | None = None
    ) -> FetchResponse:
        """Return (status, markup, other bytes). No usable answer at all has no status."""
        try:
            question = request.Request(
                quote(url, safe="%/:?#[]@!$&'()*+,;="),
                form,
                {"User-Agent": self.user_agent},
            )
            with opener.open(question, timeout=self.timeout_seconds) as response:
                status = response.status
                headers = response.headers
                body = response.read()
        except HTTPError as refusal:
            refusal.close()
            return refusal.code, None, None
        except (OSError, HTTPException, ValueError):
            return None, None, None
        if "html" not in headers.get_content_type():
            return status, None, body
        with suppress(LookupError):
            return (
                status,
                body.decode(headers.get_content_charset("utf-8"), "replace"),
                None,
            )
        return status, body.decode("utf-8", "replace"), None


DEFAULT_CLIENT = WebClient()
