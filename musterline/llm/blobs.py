"""Multi-member gzip files that tasks write in full and read by byte range.

Files are content-addressed and only moved to their final name once complete. A retried task
therefore produces either the same file or a separate one, never a corrupt one. Readers use the
file names returned by successful tasks instead of listing the folder.
"""

from __future__ import annotations

import zlib
from hashlib import sha256
from uuid import uuid4

from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS


class StorageFolder:
    """A folder on a file system supported by Arrow: a shared disk, HDFS, S3, GCS or Azure."""

    def __init__(self, uri: str) -> None:
        self.system, self.path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self._name = self._file = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress one gzip member. The file stays open until another is requested."""
        if name != self._name:
            self._name, self._file = name, self.system.open_input_file(
                f"{self.path}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)


class GzipMemberWriter:
    """Writes independently readable gzip members to a new file in ``folder``."""

    def __init__(self, folder: StorageFolder, suffix: str) -> None:
        self.size = 0
        self._folder = folder
        self._suffix = suffix
        self._digest = sha256()
        self._draft = f"{folder.path}/_{uuid4().hex}.open"
        self._stream = folder.system.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )

    def add(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its offset and length."""
        member = zlib.compress(content, wbits=_GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self) -> str:
        """Close the file, move it to its content-addressed name and return that name."""
        self._stream.close()
        name = self._digest.hexdigest()[:32] + self._suffix
        self._folder.system.move(self._draft, f"{self._folder.path}/{name}")
        return name
