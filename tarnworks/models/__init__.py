"""How jobs talk to the caller's language models, embedding models and document converters.

Each is given as a *factory*: something picklable that takes no arguments and returns a callable. A class with
``__call__`` is one, and so is ``functools.partial(Client, model="...")``. Every task calls the factory once, so
connections and credentials are set up on the executors and never travel with the job.
"""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

PASSAGE, QUERY = "passage", "query"

# How the instructions of an extraction end when its text had to be cut inside a line.
FRAGMENT_NOTICE = "This passage is only a part of one long line. Quote just the words with which a record begins."


class Prompt(NamedTuple):
    """What a chat model is sent: a system message, a user message with the data, and any JSON Schema for its reply."""

    instructions: str
    content: str
    schema: str | None = None


class RateLimited(Exception):
    """Raised by a client to ask for a pause and another attempt. Other errors are not retried."""


class Rejected(Exception):
    """Raised by a client when the service works but refuses this one input. Any other error counts as an outage."""


class UnnamedModel(ValueError):
    """Results can't be stored under a model that nothing tells from another."""


ChatModel = Callable[[], Callable[[Prompt], str]]

# Called with texts and their role, PASSAGE or QUERY. Returns one vector per text.
EmbeddingModel = Callable[[], Callable[[list[str], str], Sequence[Sequence[float]]]]

# Called with a file's bytes. Returns its text, or raises if the file is broken.
Converter = Callable[[], Callable[[bytes], str]]


@dataclass(frozen=True)
class NamedModel:
    """Any ``factory`` under a name of the caller's choice. Change the name whenever its results would change."""

    model_name: str
    factory: Callable

    def __call__(self) -> Callable:
        return self.factory()


def model_name(factory: Callable) -> str:
    """What tells a model's stored replies and vectors from another's.

    A class or function at the top of a module goes by its own name, and a ``partial`` adds its arguments. Instances,
    closures and lambdas may differ in ways that can't be seen, so they need an attribute ``model_name``, such as
    :class:`Named` gives them. That also keeps what is stored when a factory is renamed or moved.
    """
    if hasattr(factory, "model_name"):
        return factory.model_name
    if isinstance(factory, partial):
        arguments = json.dumps(
            [factory.args, factory.keywords], sort_keys=True, default=model_name
        )
        return model_name(factory.func) + arguments
    if (
        not (inspect.isclass(factory) or inspect.isfunction(factory))
        or "<" in factory.__qualname__
    ):
        kind = getattr(
            factory, "__qualname__", f"An instance of {type(factory).__qualname__}"
        )
        raise UnnamedModel(
            f'{kind} has no name to store its results under. Pass Named("some-name", factory).'
        )
    return f"{factory.__module__}.{factory.__qualname__}"


def is_named(factory: Callable) -> bool:
    try:
        return bool(model_name(factory))
    except UnnamedModel:
        return False
