"""Binary files in any store that Arrow reaches, written and read by tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from offerloom.functions.ranking import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a URI or a local path) and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str):
    """Open a new file of unique name in ``folder``; returns (its path, stream).

    A repeated task writes a file of its own.  Only files named in an index
    count, so what a lost task left behind is never read.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, inner = located(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(inner, compression=None)


def opened(path: str):
    """Open a file for reads at any offset."""
    system, inner = located(path)
    return system.open_input_file(inner)
