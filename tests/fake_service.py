"""A transport for the requests package that answers from a script, without any socket.

Tasks run in other processes, so each call is noted as a file. All answers are made up.
"""

from __future__ import annotations

import io
import json
import sys
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import requests
from pyspark import cloudpickle

from pubsync.delivery.http import Endpoint, HttpRegistry

API_URL = "https://registry.example.org/api"
PROBE_URL = "https://registry.example.org/xml"
# Stands for a status in a script, and makes the calling task fail.
CRASH_STATUS = -1


@dataclass
class FakeService(requests.adapters.BaseAdapter):
    """``script`` maps "METHOD address" to its successive (status, body); the last one repeats.

    An address without a query stands for all queries. Every answer has the same ``headers``.
    If a ``search`` is given, it answers the searches for records.
    """

    folder: Path
    script: dict[str, list[tuple[int | None, str]]]
    headers: dict[str, str] = field(default_factory=dict)
    search: Callable[[dict[str, str], list[dict]], tuple[int, str, int]] | None = None

    def registry(self, staged_files=None, **changes) -> HttpRegistry:
        # The token and the login are made up for the test.
        settings = {
            "calls_per_second": 1000,
            "backoff_seconds": 0.01,
            "connections": 2,
        } | changes
        endpoint = Endpoint(
            API_URL,
            "made-up",
            PROBE_URL,
            ("user", "made-up"),
            open_session=self.open_session,
            **settings,
        )
        return HttpRegistry(endpoint, staged_files)

    def routes(self) -> list[str]:
        """The calls to the registry so far, in order, each as its method and path."""
        return [
            call["route"].replace(API_URL, "")
            for call in self.calls()
            if API_URL in call["route"]
        ]

    def calls(self) -> list[dict]:
        return [
            json.loads(path.read_text()) for path in sorted(self.folder.glob("*.call"))
        ]

    def open_session(self) -> requests.Session:
        session = requests.Session()
        session.mount("https://", self)
        return session

    def send(self, request, **_):
        route = f"{request.method} {request.url.split('?')[0]}"
        earlier = [call for call in self.calls() if call["route"] == route]
        call = {
            "route": route,
            "url": request.url,
            "query": dict(parse_qsl(urlsplit(request.url).query)),
            "headers": dict(request.headers),
            "body": (request.body or b"").decode(),
            "at": time.time(),
        }
        draft = self.folder / f"{time.time_ns()}-{uuid.uuid4().hex}"
        draft.write_text(json.dumps(call))
        draft.rename(draft.with_suffix(".call"))

        answers = self.script.get(route, [(404, "unknown")])
        answers = self.script.get(f"{request.method} {request.url}", answers)
        status, body = answers[min(len(earlier), len(answers) - 1)]
        headers = dict(self.headers)
        if self.search and route == f"GET {API_URL}/records":
            status, body, total = self.search(
                call["query"], [each["query"] for each in earlier]
            )
            headers["X-Total-Count"] = str(total)
        if status == CRASH_STATUS:
            raise RuntimeError(body)
        if status is None:
            raise requests.ConnectionError(body)
        response = requests.Response()
        response.status_code, response.request = status, request
        response.raw, response.encoding = io.BytesIO(body.encode()), "utf-8"
        response.headers.update(headers)
        return response

    def close(self) -> None:
        pass


@dataclass
class FakeDateRangeSearch:
    """Answers searches from ids and their days, which become ``later`` after so many calls.

    A range that begins on a day in ``outages`` fails so many times.
    """

    days: dict[int, date]
    later: dict[int, date] | None = None
    changes_after: int = 0
    outages: dict[date, int] = field(default_factory=dict)

    def __call__(
        self, query: dict[str, str], earlier: list[dict]
    ) -> tuple[int, str, int]:
        first, last = (
            datetime.strptime(
                query.get(f"date_first_submitted_{end}", widest), "%m/%d/%Y"
            ).date()
            for end, widest in (("from", "01/01/1900"), ("to", "01/01/2900"))
        )
        if earlier.count(query) < self.outages.get(first, 0):
            return 500, "", 0
        days = (
            self.later
            if self.later and len(earlier) >= self.changes_after
            else self.days
        )
        found = [{"registry_id": n} for n in sorted(days) if first <= days[n] <= last]
        start = int(query["page"]) * int(query["rows"])
        return 200, json.dumps(found[start : start + int(query["rows"])]), len(found)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
