"""Compressed serialization of numeric arrays that a shuffle replicates to many tasks.

Shuffle rows use eight bytes per number and interleave unrelated values. A *parcel* is a binary
payload in which each array is compressed separately, in its smallest lossless dtype and split into
byte planes, lowest byte first. Repeated floating-point values are dictionary-encoded.

Every sending task creates a payload for every receiving task, so their count grows quadratically
with the data. Per-array metadata is therefore limited to name, dtype and length.
"""

from __future__ import annotations

import marshal
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_DOWNCAST_TYPES = {"i": (np.int8, np.int16, np.int32), "f": (np.float16,)}
_MAX_CHUNK_BYTES = 16_000_000


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of bounded size that are large enough to compress well."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _MAX_CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast the values to a smaller dtype if the conversion is lossless."""
    for dtype in _DOWNCAST_TYPES[values.dtype.kind]:
        with np.errstate(over="ignore"):
            downcast = values.astype(dtype)
        if np.all((downcast == values) | (values != values)):
            return downcast
    return values


def upcast_to_64_bit(values: np.ndarray) -> np.ndarray:
    """Upcast the values to int64 or float64 for computation."""
    return values.astype(
        np.int64 if values.dtype.kind == "i" else np.float64, copy=False
    )


def pack(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Flatten and serialize named arrays, which may differ in length, into one payload."""
    return marshal.dumps(
        {name: _encode_array(values.ravel()) for name, values in arrays.items()}
    )


def unpack(payload: bytes) -> dict[str, np.ndarray]:
    """Deserialize all arrays in a payload."""
    return {
        name: _decode_array(*parts) for name, parts in marshal.loads(payload).items()
    }


def concat_packed_arrays(payloads: Iterable[bytes], name: str) -> np.ndarray:
    """Concatenate the named array across payloads without decompressing the other arrays."""
    return np.concatenate(
        [_decode_array(*marshal.loads(payload)[name]) for payload in payloads]
    )


def group_indices_by_address(addresses: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct address and the indices where it occurs, in ascending order."""
    sorted_indices = np.argsort(narrowed(addresses), kind="stable")
    group_starts = np.flatnonzero(np.diff(addresses[sorted_indices])) + 1
    return (
        (int(addresses[group[0]]), group)
        for group in np.split(sorted_indices, group_starts)
        if len(group)
    )


def _encode_array(values: np.ndarray) -> tuple:
    """Encode an array as its dtype plus a compressed dictionary (may be empty) and byte planes."""
    dictionary = values[:0]
    if values.dtype == np.float64:
        encoded = pc.dictionary_encode(values.view(np.int64))
        if 2 * len(encoded.dictionary) < len(values):
            dictionary = encoded.dictionary.to_numpy().view(np.float64)
            values = narrowed(encoded.indices.to_numpy())
    parts = [
        dictionary.view(np.uint8),
        *values.view(np.uint8).reshape(-1, values.itemsize).T.copy(),
    ]
    return values.dtype.str, *map(_compress, parts)


def _decode_array(dtype: str, *parts: tuple[int, bytes]) -> np.ndarray:
    dictionary, *byte_planes = (
        np.frombuffer(_decompress(*part), np.uint8) for part in parts
    )
    values = np.stack(byte_planes, axis=1).ravel().view(dtype)
    return dictionary.view(np.float64)[values] if len(dictionary) else values


def _compress(part: np.ndarray) -> tuple[int, bytes]:
    return len(part), pa.compress(part, "zstd", asbytes=True) if len(part) else b""


def _decompress(decompressed_size: int, compressed: bytes) -> bytes:
    return (
        pa.decompress(compressed, decompressed_size, "zstd", asbytes=True)
        if decompressed_size
        else b""
    )
