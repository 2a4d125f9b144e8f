"""Find duplicate keys across a corpus that has about one key per word or byte.

One Spark row per record is too expensive at that scale, so records are processed one block of text at a time.
Each block pre-aggregates its records, which reduces even a hot key to one record per block. Spark then shuffles
them as compressed messages to the groups that sort and match them, and shuffles the replies back.
"""

import inspect
import math
from collections.abc import Callable, Sequence
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplelake.llm.arrays import change_mask, hashed
from samplelake.llm.corpus import release_memory
from samplelake.operators.frames import union_all
from samplelake.workspace import task_count

# Maximum number of messages per block. Larger block counts use more shuffle rounds to keep messages large.
MAX_FAN_OUT = 1024
BLOCKS_PER_TASK = 8

# Sequential keys that differ only in this many low bits are routed in the same message.
RUN_BITS = 9

MESSAGE_SCHEMA = "block long, sender long, keys binary, summary binary"
INT64_MAX = np.iinfo(np.int64).max


class Records(NamedTuple):
    """A block's key and value columns as 64-bit integers, plus optional context passed through to ``finish``.

    ``repeated`` flags the records that already represent more than one occurrence of their key.
    """

    keys: Sequence[np.ndarray]
    values: Sequence[np.ndarray] = ()
    context: object = None
    repeated: np.ndarray | bool = False


class Matches(NamedTuple):
    """Per-record results: whether the key is duplicated, and the lexicographically smallest values for that key."""

    repeated: np.ndarray
    least: Sequence[np.ndarray]


def match_records(
    rows: DataFrame,
    num_blocks: int,
    records_of: Callable[[pa.Table], Records],
    finish: Callable[[Records, Matches], Sequence],
    schema: str,
    *,
    keys_in_runs: bool = False,
) -> DataFrame:
    """Match each block's records by key against the records of all blocks.

    ``rows`` must have a ``block`` column with values below ``num_blocks``. ``records_of`` extracts a block's
    records from its rows and must not depend on row order. ``finish`` converts the records and their matches
    into the columns of ``schema``. Set ``keys_in_runs`` if keys are mostly sequential; such runs are routed
    together and compress to almost nothing.

    Each shuffle round leaves a copy of the messages on disk. Keys are therefore sent in sequential shards, one
    shard per round, so extra rounds do not increase disk usage. Only the result is kept, in scratch storage.
    """
    # Import locally: this module may be pickled by value, and the scratch storage lock is not serializable.
    from samplelake.workspace import materialize_step

    num_rounds = 1
    while MAX_FAN_OUT**num_rounds < num_blocks:
        num_rounds += 1
    fan_out = math.ceil(num_blocks ** (1 / num_rounds))
    tasks = max(task_count(rows.sparkSession), num_blocks // BLOCKS_PER_TASK)
    route = [
        _ShuffleRound(fan_out, fan_out**digit, keys_in_runs)
        for digit in range(num_rounds)
    ]
    return materialize_step(
        rows.sparkSession,
        lambda: _matched(rows, records_of, finish, schema, route, tasks, num_rounds),
    )


def pack_columns(columns: Sequence[np.ndarray], delta_encode: bool = True) -> bytes:
    """Compress equal-length 64-bit columns, delta-encoding them first unless ``delta_encode`` is false."""
    table = np.array([column.view(np.int64) for column in columns])
    if delta_encode:
        table[:, 1:] -= table[:, :-1]
        table = (table << 1) ^ (table >> 63)
    byte_planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    return bytes([len(table), delta_encode]) + zstandard.compress(
        byte_planes.ravel().data, 1
    )


def unpack_columns(data: bytes) -> np.ndarray:
    """Decompress columns encoded by ``pack_columns``."""
    num_columns, delta_encoded = data[:2]
    byte_planes = np.frombuffer(zstandard.decompress(data[2:]), np.uint8)
    byte_planes = byte_planes.reshape(
        num_columns, 8, len(byte_planes) // (8 * num_columns)
    )
    table = byte_planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
    return (
        ((table.view(np.uint64) >> 1).view(np.int64) ^ -(table & 1)).cumsum(axis=1)
        if delta_encoded
        else table
    )


def first_occurrence_indices(keys: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """Return the index of the first occurrence of each row's key. Sorts by hash and rehashes any collisions."""
    num_rows = len(keys[0])
    index_bits = np.uint64(num_rows.bit_length())
    sort_keys = hashed(keys, seed) >> index_bits << index_bits | np.arange(
        num_rows, dtype=np.uint64
    )
    sort_keys.sort()
    order = (sort_keys & ((np.uint64(1) << index_bits) - np.uint64(1))).view(np.int64)
    group_starts = np.flatnonzero(change_mask(sort_keys >> index_bits))
    first_indices = np.empty(num_rows, np.int64)
    first_indices[order] = np.repeat(
        order[group_starts], np.diff(group_starts, append=num_rows)
    )
    collisions = np.flatnonzero(
        np.any([column != column[first_indices] for column in keys], axis=0)
    )
    if len(collisions):
        first_indices[collisions] = collisions[
            first_occurrence_indices([column[collisions] for column in keys], seed + 1)
        ]
    return first_indices


class _KeyAggregates:
    """A block's records aggregated by key. ``summary`` has one row for ``repeated`` and one per value column."""

    def __init__(self, records: Records):
        first_indices = first_occurrence_indices(records.keys)
        is_duplicate = first_indices != np.arange(len(first_indices))
        unique_indices = np.flatnonzero(~is_duplicate)
        self.keys = [column[unique_indices] for column in records.keys]
        self.of_record = (np.cumsum(~is_duplicate) - 1)[first_indices]
        self.summary = np.full(
            (1 + len(records.values), len(unique_indices)), INT64_MAX
        )
        self.summary[0] = 0
        self.summary[0, self.of_record[is_duplicate | records.repeated]] = 1
        is_candidate = True
        for min_values, column in zip(self.summary[1:], records.values):
            np.minimum.at(
                min_values, self.of_record, np.where(is_candidate, column, INT64_MAX)
            )
            is_candidate &= column == min_values[self.of_record]

    def matches(self) -> Matches:
        repeated, *min_values = (row[self.of_record] for row in self.summary)
        return Matches(repeated > 0, min_values)


class _ShuffleRound(NamedTuple):
    """A shuffle that replaces the block ID digit with place value ``place`` by a digit of the record's key hash."""

    fan_out: int
    place: int
    keys_in_runs: bool

    def parcels(self, block: int, aggregates: _KeyAggregates) -> dict[int, np.ndarray]:
        """Map each receiving block to the indices of the aggregated keys routed to it."""
        keys = (
            [column >> RUN_BITS for column in aggregates.keys]
            if self.keys_in_runs
            else aggregates.keys
        )
        digits = (
            (hashed(keys, -1 - self.place) >> 32) * np.uint64(self.fan_out) >> 32
        ).astype(np.uint16)
        buckets = np.split(
            np.argsort(digits, kind="stable"), np.cumsum(np.bincount(digits))
        )
        base_block = block - block // self.place % self.fan_out * self.place
        return {
            base_block + digit * self.place: indices
            for digit, indices in enumerate(buckets)
            if len(indices)
        }

    def ask(
        self, block: int, aggregates: _KeyAggregates, shard: int = 0, shares: int = 1
    ) -> list[dict]:
        """Build a block's request messages for one shard of its keys, out of ``shares`` shards in total."""
        return [
            {
                "block": receiver,
                "sender": block,
                "keys": pack_columns(
                    [column[indices] for column in aggregates.keys], self.keys_in_runs
                ),
                "summary": pack_columns(aggregates.summary.take(indices, axis=1)),
            }
            for receiver, indices in self.parcels(block, aggregates).items()
            if receiver // self.place % self.fan_out % shares == shard
        ]

    def learn(self, block: int, aggregates: _KeyAggregates, replies: pa.Table) -> None:
        """Apply the deltas in ``replies`` to a block's summary in place."""
        sent_indices = self.parcels(block, aggregates)
        for sender, packed_deltas in zip(
            replies["sender"].to_pylist(), replies["summary"].to_pylist()
        ):
            for row, delta in zip(aggregates.summary, unpack_columns(packed_deltas)):
                row[sent_indices[sender]] += delta


def _decode_messages(parcels: pa.Table) -> Records:
    """Decode messages in sender order, since replies are positional and shuffle read order is nondeterministic."""
    parcels = parcels.sort_by("sender")
    keys, summaries = (
        [unpack_columns(data) for data in parcels[name].to_pylist()]
        for name in ("keys", "summary")
    )
    repeated, *values = np.hstack(summaries)
    return Records(np.hstack(keys), values, (parcels, summaries), repeated > 0)


def _build_replies(records: Records, matches: Matches) -> list:
    """Reply to each request with the delta from its summary, which is zero for keys found in only one block."""
    requests, request_summaries = records.context
    end_offsets = np.cumsum([summary.shape[1] for summary in request_summaries])
    merged_summaries = np.split(
        np.stack([matches.repeated.astype(np.int64), *matches.least]),
        end_offsets,
        axis=1,
    )
    deltas = [
        pack_columns(merged - summary)
        for merged, summary in zip(merged_summaries, request_summaries)
    ]
    return [
        requests["sender"],
        requests["block"],
        [None] * len(request_summaries),
        deltas,
    ]


def releasing(function: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap ``function`` to release unused memory after each block is processed."""

    @wraps(function)
    def wrapper(*tables: pa.Table | None) -> pa.Table:
        result = function(*tables)
        release_memory()
        return result

    # Preserve the signature: Spark uses the parameter count to decide which arguments to pass.
    wrapper.__signature__ = inspect.signature(function)
    return wrapper


def _matched(
    rows: DataFrame,
    records_of,
    finish,
    schema: str,
    route: Sequence[_ShuffleRound],
    tasks: int,
    shares: int = 1,
) -> DataFrame:
    from samplelake.llm.corpus import stage

    output_schema, message_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (schema, MESSAGE_SCHEMA)
    )
    rows = rows.repartition(tasks, "block")

    def get_replies(shard: int) -> DataFrame:
        @releasing
        def build_requests(table: pa.Table) -> pa.Table:
            block = table["block"][0].as_py()
            aggregates = _KeyAggregates(records_of(table))
            return pa.Table.from_pylist(
                route[0].ask(block, aggregates, shard, shares), message_schema
            )

        requests_df = (
            rows.alias("asking")
            .groupBy("block")
            .applyInArrow(build_requests, MESSAGE_SCHEMA)
        )
        return _matched(
            requests_df,
            _decode_messages,
            _build_replies,
            MESSAGE_SCHEMA,
            route[1:],
            tasks,
        )

    @releasing
    def finalize_block(table: pa.Table, replies: pa.Table | None) -> pa.Table:
        records = records_of(table)
        aggregates = _KeyAggregates(records)
        if replies is not None:
            route[0].learn(table["block"][0].as_py(), aggregates, replies)
        return pa.table(
            list(finish(records, aggregates.matches())), schema=output_schema
        )

    def match_locally(table: pa.Table) -> pa.Table:
        return finalize_block(table, None)

    if not route:
        return rows.groupBy("block").applyInArrow(match_locally, schema)
    replies_df = (
        get_replies(0)
        if shares == 1
        else union_all([stage(get_replies(shard)) for shard in range(shares)])
    )
    return (
        rows.alias("waiting")
        .groupBy("block")
        .cogroup(replies_df.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )
