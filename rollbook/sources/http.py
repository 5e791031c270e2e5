"""HTTP transport that calls source APIs from the executors using OAuth 2 client credentials."""

import base64
import json
import os
import re
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.grain import Scope
from rollbook.operators.relational import create_literal_df
from rollbook.runtime import pickle_module_by_value
from rollbook.sources.api import PAGE_KEY

pickle_module_by_value(__name__)

_TIMEOUT_SECONDS = 300
_SOURCE_ERRORS = (OSError, HTTPException, KeyError, ValueError)
_ARRAY_DELIMITER_PATTERN = re.compile(r"\s*([\[,\]])\s*")

type Row = dict[str, Any]


@dataclass(frozen=True)
class Connection:
    """Connection settings for one source API.

    The credentials are read on the executors, from the environment variables named here, so they
    never appear in a query plan or a log.
    """

    data_url: str
    token_url: str
    versions_url: str
    client_id_variable: str
    client_secret_variable: str
    ods_version: str | None = None
    data_model_version: str | None = None
    attempts: int = 5
    first_wait_seconds: float = 1.0


class Response(NamedTuple):
    status: int
    headers: Mapping[str, str]
    body: bytes


def send_request(request: Request) -> Response:
    """Send one request. HTTP error statuses are returned as responses rather than raised."""
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return Response(response.status, response.headers, response.read())
    except HTTPError as error:
        return Response(error.code, error.headers, error.read())


class HttpTransport:
    """A transport that calls each scope's API, using ``send`` to perform each request."""

    def __init__(
        self,
        spark: SparkSession,
        connections: Mapping[Scope, Connection],
        send: Callable[[Request], Response] = send_request,
    ) -> None:
        self.spark = spark
        self.connections = connections
        self.send = send

    def scopes(self) -> DataFrame:
        return create_literal_df(
            self.spark,
            (
                scope._asdict() | asdict(connection)
                for scope, connection in self.connections.items()
            ),
            "tenant_code string, api_year int, ods_version string, data_model_version string",
        )

    def measure(self, feeds: DataFrame) -> DataFrame:
        schema = (
            StructType([*feeds.schema]).add("total_rows", "long").add("error", "string")
        )
        return self._call_each(feeds, _Client.measure, schema)

    def fetch(self, pages: DataFrame) -> DataFrame:
        page_schema = StructType([pages.schema[name] for name in PAGE_KEY])
        schema = (
            page_schema.add("change_version", "long")
            .add("v", "string")
            .add("error", "string")
        )
        return self._call_each(pages, _Client.fetch, schema)

    def _call_each(
        self,
        requests: DataFrame,
        handler: Callable[["_Client", Row], list[Row]],
        schema: StructType,
    ) -> DataFrame:
        connections = {
            tuple(scope): connection for scope, connection in self.connections.items()
        }
        send, schema = self.send, schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            clients = {}
            for batch in batches:
                for request in batch.to_pylist():
                    scope = (request["tenant_code"], request["api_year"])
                    if scope not in clients:
                        clients[scope] = _Client(connections[scope], send)
                    yield pa.RecordBatch.from_pylist(
                        handler(clients[scope], request), arrow_schema
                    )

        return requests.mapInArrow(process_partition, schema)


class _Client:
    """An API client for one source, scoped to a single Spark task."""

    def __init__(
        self, connection: Connection, send: Callable[[Request], Response]
    ) -> None:
        self.connection = connection
        self.send = send
        self.token: str | None = None
        self.newest_version: int | None = None
        self.outage: str | None = None

    def measure(self, feed: Row) -> list[Row]:
        """Count a feed's rows. If the version lookup fails, later calls in this task fail fast."""
        if self.outage:
            return [feed | {"error": self.outage}]
        try:
            if self.newest_version is None:
                versions = json.loads(self._get(self.connection.versions_url).body)
                self.newest_version = versions["newestChangeVersion"]
            if feed["up_to_version"] is None:
                feed = feed | {"up_to_version": self.newest_version}
            _, total_rows = self._read(feed, offset=0, limit=0)
        except _SOURCE_ERRORS as error:
            if self.newest_version is None:
                self.outage = repr(error)
            return [feed | {"error": repr(error)}]
        return [feed | {"total_rows": total_rows}]

    def fetch(self, page: Row) -> list[Row]:
        """Fetch a page's documents. A missing change version defaults to ``up_to_version``."""
        try:
            return [page | document for document in self._documents(page)]
        except _SOURCE_ERRORS as error:
            return [page | {"error": repr(error)}]

    def _documents(self, page: Row) -> list[Row]:
        """Return all documents that were on the page when it was counted and are still in range.

        A record updated during the pull leaves the version range, shifting later records to lower
        offsets. To compensate, one extra row before the page is read for each record that left.
        This may return duplicates, which staging removes, but never misses a row.
        """
        offset = page["page_offset"]
        documents, current_total = self._read(page, offset, page["page_size"])
        while offset > (
            target_offset := max(
                page["page_offset"] - page["total_rows"] + current_total, 0
            )
        ):
            limit = min(offset - target_offset, page["page_size"])
            offset -= limit
            preceding_documents, current_total = self._read(page, offset, limit)
            documents = preceding_documents + documents
        return documents

    def _read(self, feed: Row, offset: int, limit: int) -> tuple[list[Row], int]:
        response = self._get(
            self._url(feed, offset=offset, limit=limit, totalCount="true")
        )
        documents = []
        for text, value in _iter_json_array(response.body.decode("utf-8-sig")):
            version = value.get("changeVersion") if isinstance(value, dict) else None
            documents.append(
                {"change_version": version or feed["up_to_version"], "v": text}
            )
        return documents, int(response.headers["Total-Count"])

    def _url(self, feed: Row, **query_params: int | str) -> str:
        parts = [self.connection.data_url.rstrip("/"), feed["namespace"], feed["name"]]
        if feed["is_delete"]:
            parts.append("deletes")
        if feed["after_version"] is not None:
            query_params["minChangeVersion"] = feed["after_version"] + 1
        query_params["maxChangeVersion"] = feed["up_to_version"]
        return f"{'/'.join(filter(None, parts))}?{urlencode(query_params)}"

    def _get(self, url: str) -> Response:
        """Send a GET request, fetching a token if there is none and refreshing it once on a 401."""
        for needs_token in (self.token is None, True):
            if needs_token:
                self.token = self._sign_in()
            response = self._send_patiently(
                _add_auth_header(Request(url), f"Bearer {self.token}")
            )
            if response.status != HTTPStatus.UNAUTHORIZED:
                break
        return _raise_for_status(response, url)

    def _sign_in(self) -> str:
        connection = self.connection
        client_id = os.environ[connection.client_id_variable]
        client_secret = os.environ[connection.client_secret_variable]
        credentials = base64.b64encode(f"{client_id}:{client_secret}".encode()).decode()
        request = Request(connection.token_url, b"grant_type=client_credentials")
        response = self._send_patiently(
            _add_auth_header(request, f"Basic {credentials}")
        )
        return json.loads(_raise_for_status(response, connection.token_url).body)[
            "access_token"
        ]

    def _send_patiently(self, request: Request) -> Response:
        """Send a request, retrying network errors, 429s and 5xxs with exponential backoff."""
        for attempt in range(self.connection.attempts - 1):
            try:
                response = self.send(request)
            except OSError:
                response = Response(HTTPStatus.SERVICE_UNAVAILABLE, {}, b"")
            if (
                response.status < 500
                and response.status != HTTPStatus.TOO_MANY_REQUESTS
            ):
                return response
            time.sleep(self.connection.first_wait_seconds * 2**attempt)
        return self.send(request)


def _iter_json_array(text: str) -> Iterator[tuple[str, Any]]:
    """Yield the raw text and the parsed value of each element of a JSON array."""
    decoder = json.JSONDecoder()
    position = 0
    expected = "["
    while (delimiter := _ARRAY_DELIMITER_PATTERN.match(text, position)) and delimiter[
        1
    ] in expected:
        if delimiter[1] == "]" or (
            delimiter[1] == "[" and text.startswith("]", delimiter.end())
        ):
            return
        value, position = decoder.raw_decode(text, delimiter.end())
        yield text[delimiter.end() : position], value
        expected = ",]"
    raise ValueError(f"the page is not a JSON array, at character {position}")


def _add_auth_header(request: Request, authorization: str) -> Request:
    request.add_unredirected_header("Authorization", authorization)
    return request


def _raise_for_status(response: Response, url: str) -> Response:
    if response.status != HTTPStatus.OK:
        raise ConnectionError(f"{url} answered with status {response.status}")
    return response
