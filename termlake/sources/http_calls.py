"""HTTP client for the matching service. Runs on the executors."""

from __future__ import annotations

import http.client
import secrets
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]

# Authorization header format expected by the service.
AUTHORIZATION = "apikey token={key}"

# Retry on no response (None), rate limiting and transient server errors.
RETRY_STATUSES = (None, 429, 500, 502, 503, 504)


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. Headers are not forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpClient:
    """Sends a task's requests concurrently, retrying transient failures with exponential backoff."""

    api_key: str = field(repr=False)
    connections: int = 4
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    transport: Transport = http_get

    def get(self, url: str) -> tuple[int | None, str | None]:
        """Return the status and body of the last attempt, or ``(None, None)`` if it got no response."""
        headers = {
            "Authorization": AUTHORIZATION.format(key=self.api_key),
            "Accept": "application/json",
        }
        status = body = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, headers, self.timeout_seconds)
            except (OSError, ValueError, http.client.HTTPException):
                status = body = None
            if status not in RETRY_STATUSES:
                break
        return status, body

    def log_calls(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send a request for each (``subject``, ``url``) row and yield batches of call log records."""

        def send_request(subject: str, url: str) -> tuple:
            status, body = self.get(url)
            return (
                secrets.randbits(63),
                subject,
                datetime.now(timezone.utc),
                status,
                body,
            )

        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                yield pd.DataFrame(
                    pool.map(send_request, batch["subject"], batch["url"])
                )
