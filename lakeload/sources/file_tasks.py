"""File operations that run on executors, so that large numbers of files are processed in parallel.

Python tasks cannot access the Hadoop FileSystem API, so they use PyArrow instead. Tasks may be retried,
so every operation is idempotent.
"""

import codecs
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# (relative path, size in bytes, modification time in epoch seconds)
FileEntry = tuple[str, int, int]

_CHUNK_BYTES = 2**16


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop location to a PyArrow file system and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )


def write_files(folder: str, files: Iterable[tuple[str, str]]) -> None:
    """Write (relative path, text) pairs under `folder`, using hidden temp files so partial writes are not visible."""
    filesystem, root = open_location(folder)
    for name, body in files:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leads out of {folder}")
        parent = posixpath.dirname(f"{root}/{name}")
        temp_path = f"{parent}/.upload-{uuid.uuid4().hex}"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(body.encode())
        filesystem.move(temp_path, f"{root}/{name}")


def move_files(source: str, target: str, files: Iterable[FileEntry]) -> None:
    """Move files from `source` to the same relative paths in `target`.

    Skips files that are missing (already moved) or whose size or modification time changed (re-uploaded).
    Files in `target` are never overwritten: name collisions get a random suffix.
    """
    filesystem, source_root = open_location(source)
    _, target_root = open_location(target)
    for name, size, modified in files:
        info = filesystem.get_file_info(f"{source_root}/{name}")
        if not info.is_file or (info.size, info.mtime_ns // 10**9) != (size, modified):
            continue
        destination = f"{target_root}/{name}"
        if filesystem.get_file_info(destination).type != fs.FileType.NotFound:
            stem, extension = posixpath.splitext(destination)
            destination = f"{stem}.{uuid.uuid4().hex[:12]}{extension}"
        filesystem.create_dir(posixpath.dirname(destination))
        filesystem.move(info.path, destination)


def move_files_without_records(
    source: str, target: str, files: Iterable[FileEntry]
) -> None:
    """Apply `move_files` to the files that are empty or header-only (at most one non-empty line)."""
    filesystem, root = open_location(source)

    def has_no_records(name: str) -> bool:
        info = filesystem.get_file_info(f"{root}/{name}")
        if not info.is_file:
            return False
        with filesystem.open_input_stream(info.path, compression=None) as stream:
            # Count lines in bounded memory: collapse each line's text to "x" and each run of line endings to one LF.
            collapsed, chunk = b"", stream.read(_CHUNK_BYTES).removeprefix(
                codecs.BOM_UTF8
            )
            while chunk and collapsed.count(b"x") <= 1:
                collapsed = re.sub(
                    rb"[\r\n]+", b"\n", re.sub(rb"[^\r\n]+", b"x", collapsed + chunk)
                )
                chunk = stream.read(_CHUNK_BYTES)
        return collapsed.count(b"x") <= 1

    move_files(
        source,
        target,
        (
            (name, size, modified)
            for name, size, modified in files
            if has_no_records(name)
        ),
    )


def list_children(
    folder: str, subfolders: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each subfolder (given by its relative `name`), skipping those Spark treats as hidden.

    Output rows have the `FileEntry` fields; `size` and `modified` are null for folders.
    """
    filesystem, root = open_location(folder)
    for name in (name for batch in subfolders for name in batch["name"].to_pylist()):
        listing = filesystem.get_file_info(
            fs.FileSelector(posixpath.join(root, name), allow_not_found=True)
        )
        visible = [
            info for info in listing if not info.base_name.startswith(("_", "."))
        ]
        columns = {
            "name": pa.array(
                (posixpath.join(name, info.base_name) for info in visible), pa.string()
            ),
            "size": pa.array(
                (info.size if info.is_file else None for info in visible), pa.int64()
            ),
            "modified": pa.array(
                (info.mtime_ns // 10**9 if info.is_file else None for info in visible),
                pa.int64(),
            ),
        }
        yield pa.record_batch(columns)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
