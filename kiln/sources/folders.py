"""Output folders on any file system Arrow can open, and write-once materialisation.

Jobs that copy files (split folders) or must not run twice (restartable
splits) write under a folder named by a URI or an absolute path: a local or
mounted shared folder, HDFS, or an object store configured for Arrow.  The
same code runs on the Spark driver and inside tasks.

A folder is *complete* once it holds the mark ``_KILN_COMPLETE``, which is
written last.  ``materialize_once`` writes a folder only when it is absent,
reads back a complete one, and refuses a folder that exists without the mark,
since that is the trace of an interrupted run.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable

from pyarrow import fs as pafs

COMPLETE_MARK = "_KILN_COMPLETE"


class IncompleteOutput(RuntimeError):
    """An output folder exists but was never marked complete."""


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri)


# Longest file or folder name, in bytes, that common file systems accept.
MAX_NAME_BYTES = 255


def stored_name(name: str) -> str:
    """The name a file or folder is stored under: its own, or its SHA-256 where that is too long."""
    data = name.encode()
    return name if len(data) <= MAX_NAME_BYTES else hashlib.sha256(data).hexdigest()


def join(uri: str, *parts: str) -> str:
    return posixpath.join(uri, *parts)


def exists(uri: str) -> bool:
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def write_bytes(uri: str, data: bytes) -> None:
    """Write a whole file: a uniquely named sibling first, then a rename.

    A retried task rewrites the same target with the same bytes, and a reader
    never sees a half-written file under the target name.
    """
    filesystem, path = resolve(uri)
    parent = posixpath.dirname(path)
    filesystem.create_dir(parent, recursive=True)
    tmp = posixpath.join(parent, f".tmp-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, path)


def is_complete(uri: str) -> bool:
    return exists(join(uri, COMPLETE_MARK))


def mark_complete(uri: str) -> None:
    write_bytes(join(uri, COMPLETE_MARK), b"")


def materialize_once(uri: str, write: Callable[[str], None]) -> bool:
    """Run ``write(uri)`` and mark the folder complete, unless it is already complete.

    Returns True when this call wrote the folder.  Raises ``IncompleteOutput``
    when the folder exists without the completion mark.
    """
    if is_complete(uri):
        return False
    if exists(uri):
        raise IncompleteOutput(f"{uri} exists but is not marked complete; remove it or pick another folder")
    write(uri)
    mark_complete(uri)
    return True
