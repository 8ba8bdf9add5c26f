"""Fake models that fail or record calls. Each is defined in a function so it is pickled by value for the executors."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

from tarnworks.models import NamedModel, is_named, model_name


def with_call_recording(model, folder: Path):
    """Wrap ``model`` to record the arguments of each call in a separate file in ``folder``."""
    folder.mkdir(exist_ok=True)

    def create_client():
        client = model()

        def record_call(*args):
            (folder / uuid.uuid4().hex).write_text(json.dumps(args, default=repr))
            return client(*args)

        return record_call

    return _copy_model_name(model, create_client)


def with_outage(model):
    """Simulate an outage of ``model`` by raising ``ConnectionError`` on every call."""

    def create_client():
        def fail_call(*args):
            raise ConnectionError("no route to the service")

        return fail_call

    return _copy_model_name(model, create_client)


def fake_clock():
    """Return a clock whose ``sleep`` advances time without blocking and records each duration in ``waits``."""

    class FakeClock:
        def __init__(self):
            self.now, self.waits = 0.0, []

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds
            self.waits.append(seconds)

    return FakeClock()


def read_recorded_calls(folder: Path) -> list[list]:
    return [json.loads(path.read_text()) for path in folder.iterdir()]


def pdf(*lines: str) -> bytes:
    """Build a minimal, uncompressed synthetic PDF containing ``lines``."""
    escaped = (
        line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        for line in lines
    )
    return "\n".join(
        ["%PDF-1.4", *(f"({line}) Tj T*" for line in escaped), "%%EOF", ""]
    ).encode("latin-1")


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def _copy_model_name(model, factory):
    return NamedModel(model_name(model), factory) if is_named(model) else factory
