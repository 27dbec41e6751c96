"""Write-once files of independent gzip members that can be read by byte range."""

from __future__ import annotations

import re
import uuid
import zlib

from pyarrow import fs
from pyspark import TaskContext

_GZIP_WBITS = 16 + zlib.MAX_WBITS


class GzipMemberWriter:
    """Write to a hidden file in a shared directory and commit it when the `with` block exits without error.

    The file name is unique to the task attempt, so a retry never overwrites data that an index points to.
    """

    def __init__(self, directory: str, suffix: str):
        self.name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._files, self._folder = _locate(directory)

    def __enter__(self) -> GzipMemberWriter:
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            f"{self._folder}/.{self.name}", None, 1 << 20
        )
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type is None:
            self._files.move(
                f"{self._folder}/.{self.name}", f"{self._folder}/{self.name}"
            )

    def add(self, content: bytes) -> tuple[int, int]:
        """Append `content` as a gzip member and return its offset and compressed length."""
        compressor = zlib.compressobj(wbits=_GZIP_WBITS)
        length = self._stream.write(compressor.compress(content) + compressor.flush())
        self.size += length
        return self.size - length, length


class GzipMemberReader:
    """Read gzip members by byte range from a directory, keeping the most recently used file open."""

    def __init__(self, directory: str):
        self._files, self._folder = _locate(directory)
        self._name = self._file = None

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Read and decompress one member, verifying its checksum."""
        if file_name != self._name:
            self.close()
            self._name, self._file = file_name, self._files.open_input_file(
                f"{self._folder}/{file_name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._name = self._file = None


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
