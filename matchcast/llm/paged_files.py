"""Range reads from a single-row Arrow file, for stores that do not support memory mapping."""

import numpy as np
import pyarrow as pa

# One page is also large enough to hold all the Arrow metadata at either end of such a file.
PAGE_BYTES = 16 << 10


class PagedFile:
    """An in-memory image of a file. Each page is fetched on first access and then cached."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self.image = np.zeros(source.size(), np.uint8)
        self._missing = np.ones(len(self.image) // PAGE_BYTES + 1, bool)

    def fetch(self, byte_offsets: np.ndarray) -> None:
        """Load uncached pages at the given byte offsets, with one request per contiguous range."""
        pages = np.unique(byte_offsets // PAGE_BYTES)
        pages = pages[self._missing[pages]]
        for page_range in filter(
            len, np.split(pages, np.flatnonzero(np.diff(pages) > 1) + 1)
        ):
            start = int(page_range[0]) * PAGE_BYTES
            target = self.image[start : start + len(page_range) * PAGE_BYTES]
            target[:] = np.frombuffer(
                self._source.read_at(len(target), start), np.uint8
            )
        self._missing[pages] = False

    def lists(self) -> dict[str, pa.Array]:
        """Return each list column's values as a view of the image, fetching only the metadata."""
        size = len(self.image)
        self.fetch(np.array([0, max(0, size - PAGE_BYTES), size - 1]))
        batch = pa.ipc.open_file(pa.py_buffer(self.image)).get_batch(0)
        return {name: batch[name].values for name in batch.schema.names}


class PagedArray:
    """A numeric array backed by a :class:`PagedFile`. Array indexing fetches pages on demand."""

    def __init__(self, file: PagedFile, values: pa.Array):
        self._file = file
        self._values = values.to_numpy(zero_copy_only=True)
        self._start = self._values.ctypes.data - file.image.ctypes.data

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        self._file.fetch(self._start + indexes.astype(np.int64) * self._values.itemsize)
        return self._values[indexes]
