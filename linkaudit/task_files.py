"""Direct file access from tasks, for cases that Spark's readers and writers do not support."""

import pyarrow as pa
from pyarrow import fs


class SharedFolder:
    """A directory shared by all executors, on any file system that Arrow supports."""

    def __init__(self, uri: str):
        self._fs, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self._prefix = f"{path.rstrip('/')}/"

    def sizes(self, subfolder: str = "") -> dict[str, int]:
        """Recursively list file sizes by relative path, including hidden files.

        A missing `subfolder` is treated as empty, but the root directory must exist.
        """
        if self._fs.get_file_info(self._prefix).type == fs.FileType.NotFound:
            raise FileNotFoundError(f"this executor cannot see {self._prefix}")
        selector = fs.FileSelector(
            self._prefix + subfolder, allow_not_found=True, recursive=True
        )
        file_infos = self._fs.get_file_info(selector)
        return {
            info.path.removeprefix(self._prefix): info.size
            for info in file_infos
            if info.is_file
        }

    def create(self, name: str) -> pa.NativeFile:
        path = self._prefix + name
        self._fs.create_dir(path.rpartition("/")[0])
        return self._fs.open_output_stream(path, compression=None, buffer_size=1 << 20)

    def rename(self, name: str, new_name: str) -> None:
        self._fs.move(self._prefix + name, self._prefix + new_name)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for range reads, memory-mapping it if it is on a locally mounted path."""
        if isinstance(self._fs, fs.LocalFileSystem):
            return pa.memory_map(self._prefix + name)
        return self._fs.open_input_file(self._prefix + name)
