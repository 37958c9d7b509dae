"""Pack fixed-width entries into one message row per non-empty (block, shard) pair. Runs on executors.

One row per entry would be several times larger. As the corpus grows, the number of entries per pair can fall to just
one, so the code is vectorised and never loops over messages.

Messages use a byte-plane layout: the first byte of every entry, then every second byte, and so on. High-order bytes
rarely vary, so storing them contiguously improves shuffle compression.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from stallbook.llm.hashing import counts_to_offsets, to_bytes_and_offsets, run_starts

MESSAGE_DDL = "block int, shard int, entries binary"


def pack_messages(
    blocks: np.ndarray | int, shards: np.ndarray | int, *fields: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same block and shard into a message. Either key may be a scalar."""
    blocks, shards = np.broadcast_arrays(blocks, shards)
    starts = run_starts(blocks, shards)
    planes = _byte_planes(map(np.ascontiguousarray, fields))
    entry_offsets = np.append(starts, len(blocks))
    data = np.empty(len(blocks) * len(planes), np.uint8)
    for plane, positions in zip(
        planes, _byte_plane_offsets(entry_offsets, len(planes)), strict=True
    ):
        data[positions] = plane
    buffers = [None, pa.py_buffer(entry_offsets * len(planes)), pa.py_buffer(data)]
    return pa.table(
        {
            "block": blocks[starts].astype(np.int32),
            "shard": shards[starts].astype(np.int32),
            "entries": pa.Array.from_buffers(
                pa.large_binary(), len(starts), buffers
            ).cast(pa.binary()),
        }
    )


def unpack_messages(messages: pa.Table, *dtypes: type) -> tuple[np.ndarray, ...]:
    """Return the block of every entry, followed by one array per packed field, decoded using `dtypes`."""
    data, byte_offsets = to_bytes_and_offsets(messages["entries"])
    width = sum(np.dtype(dtype).itemsize for dtype in dtypes)
    entry_offsets = byte_offsets // width
    fields = [np.empty(entry_offsets[-1], dtype) for dtype in dtypes]
    for plane, positions in zip(
        _byte_planes(fields), _byte_plane_offsets(entry_offsets, width), strict=True
    ):
        plane[:] = data[positions]
    return np.repeat(messages["block"].to_numpy(), np.diff(entry_offsets)), *fields


def _byte_planes(fields: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return one view per byte position in an entry, selecting that byte across all entries."""
    return [
        plane
        for field in fields
        for plane in field.view(np.uint8).reshape(-1, field.itemsize).T
    ]


def _byte_plane_offsets(entry_offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the buffer positions of each byte plane, where message `i` starts at entry `entry_offsets[i]`."""
    counts = np.diff(entry_offsets)
    positions = np.arange(entry_offsets[-1]) + np.repeat(
        entry_offsets[:-1] * (width - 1), counts
    )
    stride = np.repeat(counts, counts)
    for _ in range(width):
        yield positions
        positions += stride
