"""Files in folders that all executors share, local or in an object store."""

from __future__ import annotations

import json
import os
import re
import tempfile
from functools import lru_cache

import numpy as np
from pyarrow import NativeFile, fs


def _place(path: str) -> tuple[fs.FileSystem, str]:
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def create(path: str) -> NativeFile:
    """Open a new file for writing; folders on the way are made."""
    system, name = _place(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name)


@lru_cache(maxsize=4096)
def mapped(path: str) -> np.ndarray:
    """The bytes of a file as a read-only memory map.

    A file in a store that cannot be mapped is first copied to an unnamed
    temporary file of this process, which goes with the process.
    """
    system, name = _place(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(name, np.uint8, "r") if os.path.getsize(name) else np.zeros(0, np.uint8)
    with system.open_input_stream(name) as source, tempfile.TemporaryFile() as copy:
        while chunk := source.read(8 << 20):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, np.uint8, "r") if copy.tell() else np.zeros(0, np.uint8)


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays one after the other, each at a multiple of eight bytes, and an index at the end."""
    index = {}
    with create(path) as file:
        for name, array in arrays.items():
            index[name] = (file.tell(), len(array), array.dtype.str)
            file.write(array.tobytes())
            file.write(bytes(-array.nbytes % 8))
        text = json.dumps(index).encode()
        file.write(text + len(text).to_bytes(8, "little"))


@lru_cache(maxsize=4096)
def load_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file as views of its memory map."""
    data = np.asarray(mapped(path))
    size = int.from_bytes(data[-8:].tobytes(), "little")
    index = json.loads(data[-8 - size : -8].tobytes())
    return {k: data[at : at + n * np.dtype(kind).itemsize].view(kind) for k, (at, n, kind) in index.items()}
