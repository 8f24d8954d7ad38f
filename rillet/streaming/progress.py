"""Checks for whether a streaming query completed or was stopped early.

Spark reports both the same way, so these checks read the checkpoint logs, which hold one numbered
file per batch.
"""

from __future__ import annotations

import json
from urllib.parse import unquote, urlsplit

from rillet.sources.stream import AVAILABLE_NOW, Stream
from rillet.storage.files import FileStore

FILE_LOG = "sources/0"


def has_finished(stream: Stream, checkpoint: str) -> bool:
    """Return whether a terminated stream has committed all of its input.

    The expected input comes from the stream's ``batch_ids`` or ``files``. For a source with neither,
    such as a Kafka topic, this can only verify that no batch was left uncommitted.
    """
    checkpoint_store = FileStore(stream.rows.sparkSession, checkpoint)
    if stream.trigger != AVAILABLE_NOW or has_uncommitted_batch(checkpoint_store):
        return False
    if stream.batch_ids is not None:
        return _last_batch_id(checkpoint_store, "commits") + 1 >= len(stream.batch_ids)
    return not stream.files or set(
        map(_uri_to_path, stream.files)
    ) <= _list_committed_files(checkpoint_store)


def has_uncommitted_batch(checkpoint_store: FileStore) -> bool:
    return _last_batch_id(checkpoint_store, "offsets") > _last_batch_id(
        checkpoint_store, "commits"
    )


def _list_committed_files(checkpoint_store: FileStore) -> set[str]:
    """Return the input files of all committed batches. A compact entry covers all earlier entries."""
    if (last_committed_id := _last_batch_id(checkpoint_store, "commits")) < 0:
        return set()
    end_offset = json.loads(
        checkpoint_store.read(f"offsets/{last_committed_id}").splitlines()[-1]
    )["logOffset"]
    paths = set()
    for name in sorted(
        _entries(checkpoint_store, FILE_LOG), key=_parse_batch_id, reverse=True
    ):
        if _parse_batch_id(name) <= end_offset or name.endswith(".compact"):
            entries = map(
                json.loads, checkpoint_store.read(f"{FILE_LOG}/{name}").splitlines()[1:]
            )
            paths |= {
                _uri_to_path(entry["path"])
                for entry in entries
                if entry["batchId"] <= end_offset
            }
        if name.endswith(".compact"):
            break
    return paths


def _last_batch_id(checkpoint_store: FileStore, log_dir: str) -> int:
    return max(map(_parse_batch_id, _entries(checkpoint_store, log_dir)), default=-1)


def _entries(checkpoint_store: FileStore, log_dir: str) -> list[str]:
    return [
        name
        for name in checkpoint_store.names(log_dir)
        if name.removesuffix(".compact").isdigit()
    ]


def _parse_batch_id(name: str) -> int:
    return int(name.removesuffix(".compact"))


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
