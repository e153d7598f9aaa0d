"""Binary files in shared folders, written and read by tasks.

Every attempt of a task writes files of its own, and only files named in the index that a successful task returns
are ever read. So retried and speculative tasks do no harm.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem


def opened(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a URI such as ``file:/data``, ``hdfs://host/data`` or ``s3://bucket/data``."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """The name of a new file in ``folder`` and a stream to write it."""
    name = uuid.uuid4().hex + suffix
    system, path = opened(folder)
    system.create_dir(path, recursive=True)
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def read_file(folder: str, name: str) -> pa.NativeFile:
    """A file in ``folder``, open for reading at any place."""
    system, path = opened(folder)
    return system.open_input_file(f"{path}/{name}")
