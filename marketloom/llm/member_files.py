"""Write multi-member gzip files from tasks and read individual members by byte range.

Tasks access storage through ``pyarrow.fs``, so a folder can be on a shared mount, HDFS, S3 or GCS.
"""

import uuid
import zlib
from urllib.parse import urlsplit

from pyarrow import NativeFile, fs

# Selects the gzip container format in zlib.
_GZIP_WBITS = 31


class MemberWriter:
    """Append gzip members to files in ``folder``, rolling over to a new file after ``file_bytes``.

    File names are unique, so task attempts never write to the same file. Each file has an ``.open``
    suffix until it is complete. No committed row references the output of a failed attempt.
    """

    def __init__(self, folder: str, suffix: str, level: int, file_bytes: int = 1 << 30):
        self._store, self._folder = _resolve_filesystem(folder)
        self._suffix = suffix
        self._level = level
        self._file_bytes = file_bytes
        self._name, self._size = "", 0
        self._file: NativeFile | None = None

    def __enter__(self) -> "MemberWriter":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        self._close(is_complete=exc_type is None)

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Write one gzip member and return its file name, byte offset and compressed length."""
        if self._file is None or self._size >= self._file_bytes:
            self._close(is_complete=True)
            self._name, self._size = f"{uuid.uuid4().hex}{self._suffix}", 0
            self._store.create_dir(self._folder)
            self._file = self._store.open_output_stream(
                f"{self._folder}/{self._name}.open",
                compression=None,
                buffer_size=1 << 20,
            )
        member = zlib.compress(content, self._level, _GZIP_WBITS)
        self._file.write(member)
        self._size += len(member)
        return self._name, self._size - len(member), len(member)

    def _close(self, is_complete: bool) -> None:
        file, self._file = self._file, None
        if file is None:
            return
        file.close()
        if is_complete:
            path = f"{self._folder}/{self._name}"
            self._store.move(f"{path}.open", path)


class MemberReader:
    """Read gzip members from files in ``folder``, keeping the most recent file open for reuse."""

    def __init__(self, folder: str):
        self._store, self._folder = _resolve_filesystem(folder)
        self._name = ""
        self._file: NativeFile | None = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Return the decompressed content of one member, verifying its checksum."""
        if name != self._name:
            self.close()
            self._name, self._file = name, self._store.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        """Close the open file, if any."""
        if self._file is not None:
            self._file.close()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(folder).scheme in ("", "file"):
        # Spark paths are not percent-encoded, so local paths must not be parsed as URIs.
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)
