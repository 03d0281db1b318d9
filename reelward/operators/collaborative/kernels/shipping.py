"""Shuffle probe rows and posting lists to blocks as binary payloads, and run kernels in chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelward.operators import parcels
from reelward.operators.collaborative.kernels import arrays

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

PAYLOAD_SCHEMA = "block int, is_list boolean, parcel binary"
_ROWS_PER_BATCH = 50_000


def send_reads(
    batches: Iterable[pa.RecordBatch], address: str = "block"
) -> Iterator[pa.RecordBatch]:
    """Serialize probe rows into payloads, partitioned by the ``address`` column."""
    for probes in parcels.coalesce_batches(batches):
        columns = _with_null_flags(probes.drop_columns(address))
        for block, row_idx in parcels.group_indices_by_address(
            probes[address].to_numpy()
        ):
            yield _serialize_payload(
                block,
                False,
                {name: values[row_idx] for name, values in columns.items()},
            )


def send_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows into payloads, replicating each row to all of its ``blocks``."""
    for table in parcels.coalesce_batches(batches):
        columns = _with_null_flags(table.drop_columns("blocks"))
        parent_idx = pc.list_parent_indices(table["blocks"]).to_numpy()
        for block, replica_idx in parcels.group_indices_by_address(
            arrays.flatten_field(table, "blocks")
        ):
            row_idx = parent_idx[replica_idx]
            yield _serialize_payload(
                block,
                False,
                {name: values[row_idx] for name, values in columns.items()},
            )


def deserialize_copies(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> pa.Table:
    """Deserialize the rows that ``send_copies`` replicated to one block."""
    return _reads(_split_payloads_by_side(batches)[0], schema)


def send_rows(
    batches: Iterable[pa.RecordBatch], is_list: bool
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into payloads, partitioned by ``task`` and sorted by their first column."""
    for table in parcels.coalesce_batches(batches):
        order = np.argsort(table[0].to_numpy(), kind="stable")
        columns = {name: table[name].to_numpy() for name in table.column_names}
        columns = {
            name: parcels.narrowed(values)[order] for name, values in columns.items()
        }
        for task, row_idx in parcels.group_indices_by_address(columns.pop("task")):
            yield _serialize_payload(
                task,
                is_list,
                {name: values[row_idx] for name, values in columns.items()},
            )


def place_reads(
    batches: Iterable[pa.RecordBatch], of_reads: pa.Schema, n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Add each entity's ``block`` to its probe rows, using round-robin for unassigned entities."""
    probe_payloads, assignment_payloads = _split_payloads_by_side(batches)
    if not probe_payloads:
        return
    probes = _reads(probe_payloads, of_reads)
    blocks = arrays.factorize(probes["entity"].to_numpy()) % n_blocks
    if assignment_payloads:
        assignment_idx, probe_idx = arrays.join_sorted(
            parcels.upcast_to_64_bit(
                parcels.concat_packed_arrays(assignment_payloads, "entity")
            ),
            probes["entity"].to_numpy(),
        )
        blocks[probe_idx] = parcels.concat_packed_arrays(assignment_payloads, "block")[
            assignment_idx
        ]
    yield from probes.append_column("block", [blocks.astype(np.int32)]).to_batches(
        _ROWS_PER_BATCH
    )


def gather_lists(
    batches: Iterable[pa.RecordBatch], names: Sequence[str], only_higher: bool
) -> Iterator[pa.RecordBatch]:
    """Build posting lists from entry payloads and replicate them to each requesting ``block``."""
    request_payloads, entry_payloads = _split_payloads_by_side(batches)
    if not request_payloads or not entry_payloads:
        return
    key, *fields = names
    keys = parcels.upcast_to_64_bit(parcels.concat_packed_arrays(entry_payloads, key))
    order = np.argsort(keys)
    keys, starts = np.unique(keys[order], return_index=True)
    requested_keys, blocks = (
        parcels.upcast_to_64_bit(parcels.concat_packed_arrays(request_payloads, name))
        for name in (key, "block")
    )
    matched_idx = np.flatnonzero(np.isin(requested_keys, keys))
    list_idx = np.searchsorted(keys, requested_keys[matched_idx])
    replica_idx, representative_idx = arrays.group_by(
        list_idx * (blocks.max() + 1) + blocks[matched_idx]
    )
    entry_offsets = np.append(starts, len(order)).astype(np.int32)
    replica_offsets = np.searchsorted(
        list_idx[representative_idx], np.arange(len(keys) + 1)
    ).astype(np.int32)
    lists = {key: keys}
    for name in fields:
        lists[name] = pa.ListArray.from_arrays(
            entry_offsets, parcels.concat_packed_arrays(entry_payloads, name)[order]
        )
    lists["blocks"] = pa.ListArray.from_arrays(
        replica_offsets, blocks[matched_idx[representative_idx]]
    )
    if only_higher:
        probe_entities = parcels.concat_packed_arrays(request_payloads, "entity")[
            matched_idx
        ]
        lower_bounds = probe_entities[representative_idx]
        np.minimum.at(lower_bounds, replica_idx, probe_entities)
        lists["floors"] = pa.ListArray.from_arrays(replica_offsets, lower_bounds)
    yield from send_lists([pa.record_batch(lists)])


def send_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize posting lists into payloads for the blocks that read them.

    Each input row has a key, one array per field and the destination ``blocks``. If the first field
    holds integers, each list is sorted by that field, which is then delta-encoded. The optional
    ``floors`` column gives each block an exclusive lower bound on the first field; entries at or
    below it are not sent.
    """
    for lists in parcels.coalesce_batches(batches):
        key, *names = [
            name for name in lists.column_names if name not in ("blocks", "floors")
        ]
        keys = lists[key].to_numpy()
        lengths = pc.list_value_length(lists[names[0]]).to_numpy()
        starts = np.cumsum(lengths) - lengths
        keys = parcels.narrowed(keys)
        fields = {
            name: parcels.narrowed(arrays.flatten_field(lists, name)) for name in names
        }
        if use_delta_encoding := _is_delta_encoded(lists.schema):
            order = np.lexsort((fields[names[0]], starts.repeat(lengths)))
            fields = {name: values[order] for name, values in fields.items()}
        lower_bounds = (
            arrays.flatten_field(lists, "floors")
            if "floors" in lists.column_names
            else None
        )
        parent_idx = pc.list_parent_indices(lists["blocks"]).to_numpy()
        for block, replica_idx in parcels.group_indices_by_address(
            arrays.flatten_field(lists, "blocks")
        ):
            list_idx = parent_idx[replica_idx]
            entry_idx, n_entries = (
                _expand_ranges(starts[list_idx], lengths[list_idx]),
                lengths[list_idx],
            )
            if lower_bounds is not None:
                entry_to_replica = np.arange(len(list_idx)).repeat(n_entries)
                is_above_bound = (
                    fields[names[0]][entry_idx]
                    > lower_bounds[replica_idx][entry_to_replica]
                )
                entry_idx = entry_idx[is_above_bound]
                n_entries = np.bincount(
                    entry_to_replica[is_above_bound], minlength=len(list_idx)
                ).astype(np.int32)
            columns = {name: values[entry_idx] for name, values in fields.items()}
            if use_delta_encoding:
                columns[names[0]] = _steps(
                    columns[names[0]], (np.cumsum(n_entries) - n_entries)[n_entries > 0]
                )
            yield _serialize_payload(
                block, True, {key: keys[list_idx], "list length": n_entries, **columns}
            )


def run_block(
    batches: Iterable[pa.RecordBatch],
    kernel: Kernel,
    of_reads: pa.Schema,
    of_lists: pa.Schema,
    step_work: int,
) -> Iterator[pa.RecordBatch]:
    """Run the kernel on a block in chunks of entities that read about ``step_work`` entries."""
    probe_payloads, list_payloads = _split_payloads_by_side(batches)
    if not probe_payloads:
        return
    probes = _reads(probe_payloads, of_reads)
    lists = _ReceivedLists(list_payloads, of_lists)
    del probe_payloads, list_payloads
    list_idx, lengths = lists.find(probes[of_lists.names[0]])
    entity = probes["entity"].to_numpy()
    work_offsets = (np.cumsum(lengths + 1) - lengths - 1)[
        np.searchsorted(entity, entity)
    ]
    for _, row_idx in parcels.group_indices_by_address(work_offsets // step_work):
        chunk_list_idx = np.unique(list_idx[row_idx][lengths[row_idx] > 0])
        yield from kernel(
            probes.slice(row_idx[0], len(row_idx)), lists.take(chunk_list_idx)
        ).to_batches()


class _ReceivedLists:
    """The posting lists received by a block, kept in their downcast dtypes until they are read."""

    def __init__(self, payloads: Sequence[bytes], schema: pa.Schema) -> None:
        self._schema, (key, *names) = schema, schema.names
        empty_columns = dict.fromkeys(
            [*schema.names, "list length"], np.empty(0, np.int8)
        )
        payloads = payloads or [parcels.pack(empty_columns)]
        keys = parcels.concat_packed_arrays(payloads, key)
        lengths = parcels.concat_packed_arrays(payloads, "list length")
        order = np.argsort(keys)
        self._keys = parcels.upcast_to_64_bit(keys[order])
        self._lengths = lengths[order]
        self._starts = (np.cumsum(lengths) - lengths)[order]
        self._fields = [parcels.concat_packed_arrays(payloads, name) for name in names]

    def find(self, keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and length of each key's list. Unmatched keys have length 0."""
        lookup_keys = keys.fill_null(0).to_numpy()
        lengths = np.zeros(len(keys), np.int64)
        list_idx = np.searchsorted(self._keys, lookup_keys)
        in_bounds_idx = np.flatnonzero(
            keys.is_valid().to_numpy() & (list_idx < len(self._keys))
        )
        matched_idx = in_bounds_idx[
            self._keys[list_idx[in_bounds_idx]] == lookup_keys[in_bounds_idx]
        ]
        lengths[matched_idx] = self._lengths[list_idx[matched_idx]]
        return list_idx, lengths

    def take(self, list_idx: np.ndarray) -> pa.Table:
        """Decode the lists at the given indices into a table with one row of arrays per list."""
        lengths = self._lengths[list_idx]
        entry_idx = _expand_ranges(self._starts[list_idx], lengths)
        offsets = np.append(0, np.cumsum(lengths))
        fields = [
            parcels.upcast_to_64_bit(values[entry_idx]) for values in self._fields
        ]
        if _is_delta_encoded(self._schema):
            prefix_sums = np.append(0, np.cumsum(fields[0]))
            fields[0] = prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(lengths)
        lists = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), values)
            for values in fields
        ]
        return pa.table([self._keys[list_idx], *lists], self._schema.names).cast(
            self._schema
        )


def _split_payloads_by_side(
    batches: Iterable[pa.RecordBatch],
) -> tuple[list[bytes], list[bytes]]:
    """Split a task's payloads into the probe side and the lookup side."""
    payloads_by_side = [], []
    for batch in batches:
        for row in batch.to_pylist():
            payloads_by_side[row["is_list"]].append(row["parcel"])
    return payloads_by_side


def _with_null_flags(table: pa.Table) -> dict[str, np.ndarray]:
    """Downcast each column to its smallest dtype and add a null mask for it."""
    columns = {}
    for name in table.column_names:
        columns[name] = parcels.narrowed(table[name].fill_null(0).to_numpy())
        columns[f"{name} is null"] = table[name].is_null().to_numpy().view(np.int8)
    return columns


def _reads(payloads: Sequence[bytes], schema: pa.Schema) -> pa.Table:
    """Deserialize a block's probe rows and sort them by entity."""
    order = np.argsort(parcels.concat_packed_arrays(payloads, "entity"), kind="stable")
    columns = []
    for name in schema.names:
        is_null = parcels.concat_packed_arrays(payloads, f"{name} is null")[order].view(
            bool
        )
        values = parcels.upcast_to_64_bit(
            parcels.concat_packed_arrays(payloads, name)[order]
        )
        columns.append(pa.array(values, mask=is_null))
    return pa.table(columns, schema.names).cast(schema)


def _is_delta_encoded(of_lists: pa.Schema) -> bool:
    return pa.types.is_integer(of_lists.types[1].value_type)


def _steps(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Delta-encode the values, leaving the first value of each list unchanged."""
    deltas = np.diff(parcels.upcast_to_64_bit(values), prepend=0)
    deltas[starts] = values[starts]
    return parcels.narrowed(deltas)


def _serialize_payload(
    block: int, is_list: bool, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    row = {
        "block": np.int32([block]),
        "is_list": [is_list],
        "parcel": [parcels.pack(columns)],
    }
    return pa.record_batch(row)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(len(shift))
