"""Tests for model client requests, with HTTP calls mocked. API keys and responses are fake."""

import io
import json
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from tarnworks.models import QUERY, Prompt, Rejected, clients
from tarnworks.operators.inference import CallPolicy

URL = "https://models.invalid/v1/"


@pytest.fixture
def service(monkeypatch):
    """Mock ``urlopen`` to record ``requests`` and serve queued ``replies``. An integer reply raises that HTTP error."""
    state = SimpleNamespace(requests=[], replies=[])

    def fake_urlopen(request, timeout):
        state.requests.append(request)
        response = state.replies.pop(0)
        if isinstance(response, Exception):
            raise response
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "Refused", {}, io.BytesIO())
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(clients, "urlopen", fake_urlopen)
    return state


def test_chat_is_retried_only_on_transient_errors(service, monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "made-up")
    chat = clients.HostedChat(URL, "small", "MODEL_KEY", {"temperature": 0})
    policy = CallPolicy(first_wait=0)
    service.replies += [
        429,
        502,
        TimeoutError(),
        {"choices": [{"message": {"content": "Yes."}}]},
        401,
    ]
    assert policy.call(chat, Prompt("Compare", "a, b")) == "Yes."
    with pytest.raises(HTTPError):
        policy.call(chat, Prompt("Compare", "a, b"))

    request = service.requests[0]
    assert (request.full_url, request.get_header("Authorization")) == (
        f"{URL}chat/completions",
        "Bearer made-up",
    )
    messages = [
        {"role": "system", "content": "Compare"},
        {"role": "user", "content": "a, b"},
    ]
    assert json.loads(request.data) == {
        "model": "small",
        "temperature": 0,
        "messages": messages,
    }
    assert "made-up" not in repr(chat)


def test_schema_is_sent_as_response_format(service):
    service.replies.append({"choices": [{"message": {"content": "{}"}}]})
    clients.HostedChat(URL, "small")(Prompt("Extract", "text", '{"type": "object"}'))
    response_format = json.loads(service.requests[0].data)["response_format"]
    assert response_format == {
        "type": "json_schema",
        "json_schema": {"name": "reply", "schema": {"type": "object"}},
    }


def test_embeddings_are_returned_in_input_order(service):
    service.replies.append(
        {"data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]}
    )
    embedder = clients.HostedEmbedder(URL, "small", lead_ins={QUERY: "query: "})
    assert embedder(["a", "b"], QUERY) == [[1.0], [2.0]]
    assert json.loads(service.requests[0].data)["input"] == ["query: a", "query: b"]


def test_payload_too_large_raises_rejected(service):
    service.replies.append(413)
    with pytest.raises(Rejected):
        clients.HostedChat(URL, "small")(Prompt("Compare", "a, b"))
