"""Clients for hosted models: any service that implements the common chat-completions and embeddings HTTP API.

    chat = partial(HostedChat, "https://models.example.com/v1", "chat-small", key_variable="MODEL_KEY")
    product_model_matches(spark, source, output, model=chat, policy=CallPolicy(tasks=16))

Only the environment variable's name is serialized with the job. The API key is read from each executor's environment.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any
from urllib.error import HTTPError, URLError
from urllib.request import Request, urlopen

from tarnworks.models import Prompt, RateLimited, Rejected

RETRYABLE_STATUSES = (
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_MANY_REQUESTS,
    *range(500, 600),
)
BAD_INPUT_STATUSES = (
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)


@dataclass(frozen=True)
class HostedModel:
    """A model served at a base ``url``. ``settings``, such as the temperature, are sent with every request."""

    url: str
    model: str
    key_variable: str | None = None
    settings: Mapping[str, Any] = field(default_factory=dict)
    timeout: float = 120.0

    def post(self, path: str, **body) -> dict:
        payload = json.dumps({"model": self.model, **self.settings, **body}).encode()
        request = Request(
            f"{self.url.rstrip('/')}/{path}",
            payload,
            {"Content-Type": "application/json"},
        )
        if self.key_variable is not None:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        try:
            with urlopen(request, timeout=self.timeout) as response:
                return json.load(response)
        except HTTPError as error:
            if error.code in RETRYABLE_STATUSES:
                raise RateLimited(str(error)) from error
            if error.code in BAD_INPUT_STATUSES:
                raise Rejected(str(error)) from error
            raise
        except (URLError, TimeoutError, ConnectionError) as error:
            raise RateLimited(f"The service can't be reached: {error}") from error


class HostedChat(HostedModel):
    """Chat-completions client. A prompt's schema, if any, is sent as the ``response_format``."""

    def __call__(self, prompt: Prompt) -> str:
        messages = [
            {"role": "system", "content": prompt.instructions},
            {"role": "user", "content": prompt.content},
        ]
        body = {"messages": messages}
        if prompt.schema is not None:
            response_schema = {"name": "reply", "schema": json.loads(prompt.schema)}
            body["response_format"] = {
                "type": "json_schema",
                "json_schema": response_schema,
            }
        return self.post("chat/completions", **body)["choices"][0]["message"]["content"]


@dataclass(frozen=True)
class HostedEmbedder(HostedModel):
    """Embeddings client. ``lead_ins`` maps roles to prefixes for models that need them: ``{"query": "query: "}``."""

    lead_ins: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, texts: list[str], role: str) -> list[list[float]]:
        records = self.post(
            "embeddings", input=[self.lead_ins.get(role, "") + text for text in texts]
        )["data"]
        return [
            record["embedding"]
            for record in sorted(records, key=lambda record: record["index"])
        ]
