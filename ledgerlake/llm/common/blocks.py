"""Corpus-wide n-gram statistics for every text position, without shuffling one row per position.

Documents are stored in compressed blocks. Each block pre-aggregates its n-grams into distinct hashed keys with a
small integer payload, and sends them as requests to the shards that own the keys. A shard receives all entries for
its keys and responds to each block in request order, so responses can omit the keys. The block then recomputes its
keys and matches the responses by position (as in Brants et al., 2007).

Each key therefore costs one entry per block regardless of its frequency, shards are balanced and bounded in size,
and entries are packed into one shuffled row per (block, shard) pair. Blocks and responses are materialized in the
shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common.arrays import factorize, offsets
from ledgerlake.llm.common.texts import Texts, chunk_slices, utf8, values
from ledgerlake.operators.reshape import union_labelled
from ledgerlake.sources.parquet import measured
from ledgerlake.sources.scratch import materialize

# A key's high bits determine its shard; only its low bytes are shuffled.
KEY_BYTES = 6
# Values below this take one byte. Others are written as this marker, with the 8-byte value in the ``large`` column.
ESCAPE = 255
PACKED_COLUMNS = "block long, shard long, small binary, large binary"


@dataclass(frozen=True)
class Block:
    """A batch of whole documents, with its side-input rows (``mail``) and the shard count of each request round."""

    id: int
    rows: pa.RecordBatch
    texts: Texts
    mail: pa.Table | None
    shard_counts: tuple[int, ...]

    def replies(self, step: int, keys: np.ndarray, width: int) -> np.ndarray:
        """Return a response row of ``width`` integers per key. ``keys`` must match the request in round ``step``."""
        packed = self.mail.filter(pc.equal(self.mail["step"], step)).sort_by("shard")
        responses = np.empty((len(keys), width), np.int64)
        responses[_sort_by_shard(keys, self.shard_counts[step])[0]] = _decode(
            packed
        ).reshape(-1, width)
        return responses


# Maps a block to its distinct keys and a payload matrix with one row per key.
RequestFn = Callable[[Block], tuple[np.ndarray, np.ndarray]]
# Maps a shard's (key code per entry, first entry index per key, payload rows) to one response row per entry.
ResponseFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
BlockFn = Callable[[Block], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class BlockStore:
    """A corpus stored as blocks, with the materialized responses from each completed request round."""

    blocks: DataFrame
    text_bytes: int
    replies: tuple[DataFrame, ...] = ()
    shard_counts: tuple[int, ...] = ()

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> BlockStore:
        """Materialize ``docs``, with all columns, as blocks of at most ``block_bytes`` of ``text`` plus one row."""
        pack_fn = partial(_pack, block_bytes=block_bytes)
        packed = docs.withColumn("text", utf8("text")).mapInArrow(
            pack_fn, "content binary, size long"
        )
        packed, get_text_bytes = measured(
            packed.withColumn("block", F.monotonically_increasing_id()), F.sum("size")
        )
        return cls(materialize(packed).drop("size"), get_text_bytes() or 0)

    def consult(
        self, ask: RequestFn, reply: ResponseFn, shard_bytes: int
    ) -> BlockStore:
        """Run one request round and return a new store that includes its responses.

        ``ask`` runs on each block and ``reply`` on each shard, with one shard per ``shard_bytes`` of text.
        """
        shards = self.text_bytes // shard_bytes + 1
        build_requests = partial(_build_requests, ask=ask, shards=shards)
        requests = self.map(build_requests, f"{PACKED_COLUMNS}, keys binary").groupBy(
            "shard"
        )
        responses = materialize(
            requests.applyInArrow(
                lambda rows: _build_responses(rows, reply), PACKED_COLUMNS
            )
        )
        return replace(
            self,
            replies=(*self.replies, responses),
            shard_counts=(*self.shard_counts, shards),
        )

    def map(
        self, block_fn: BlockFn, schema: str, mail: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return the output rows.

        ``mail`` is a side input joined on ``block``. It defaults to the stored responses.
        """
        blocks_df = self.blocks
        shard_counts = self.shard_counts
        if mail is None and self.replies:
            mail = union_labelled(dict(enumerate(self.replies)), "step")
        if mail is not None:
            side_df = mail.groupBy("block").agg(
                F.collect_list(F.struct(*mail.drop("block").columns)).alias("mail")
            )
            blocks_df = blocks_df.join(side_df.hint("merge"), "block", "left")

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from block_fn(
                        _unpack(batch.slice(row_index, 1), shard_counts)
                    )

        return blocks_df.mapInArrow(process_blocks, schema)

    def reply_totals(
        self, step: int, width: int, count: Callable[[np.ndarray], Sequence[int]]
    ) -> list[int]:
        """Apply ``count`` to each matrix of responses from round ``step`` and sum the results element-wise."""

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in chunk_slices(batch["small"])
            ):
                counts = np.array(count(_decode(chunk).reshape(-1, width)), np.int64)
                yield pa.record_batch({"cell": np.arange(len(counts)), "count": counts})

        partial_counts_df = self.replies[step].mapInArrow(
            compute_partial_counts, "cell long, count long"
        )
        totals = dict(partial_counts_df.groupBy("cell").sum("count").collect())
        return [
            totals.get(index, 0)
            for index in range(len(count(np.empty((0, width), np.int64))))
        ]


def _pack(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], block_bytes)
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch(
            {"content": [sink.getvalue().to_pybytes()], "size": [chunk["text"].nbytes]}
        )


def _unpack(row: pa.RecordBatch, shard_counts: tuple[int, ...]) -> Block:
    rows = pa.ipc.open_stream(row["content"][0].as_buffer()).read_next_batch()
    mail = (
        pa.Table.from_struct_array(row["mail"].flatten())
        if "mail" in row.schema.names
        else None
    )
    return Block(
        row["block"][0].as_py(),
        rows,
        Texts.of(values(rows["text"])),
        mail,
        shard_counts,
    )


def _sort_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the keys by shard, and the shard ids in that order."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order].astype(np.int64)


def _build_requests(
    block: Block, ask: RequestFn, shards: int
) -> Iterator[pa.RecordBatch]:
    keys, payload = ask(block)
    order, shard_ids = _sort_by_shard(keys, shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    bounds = np.append(starts, len(keys))
    short_keys = _to_binary_array(
        keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES],
        bounds * KEY_BYTES,
    )
    routing_columns = {
        "block": np.full(len(starts), block.id),
        "shard": shard_ids[starts],
    }
    yield pa.record_batch(
        {**routing_columns, **_encode(payload[order], bounds), "keys": short_keys}
    )


def _build_responses(requests: pa.Table, response_fn: ResponseFn) -> pa.Table:
    short_keys = _concat_to_numpy(requests["keys"], np.uint8).reshape(-1, KEY_BYTES)
    keys = np.pad(short_keys, [(0, 0), (0, 8 - KEY_BYTES)]).view(np.uint64).ravel()
    responses = response_fn(*factorize(keys), _decode(requests).reshape(len(keys), -1))
    bounds = offsets(pc.binary_length(requests["keys"]).to_numpy()) // KEY_BYTES
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            **_encode(responses, bounds),
        }
    )


def _encode(payload: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode a matrix into the ``small`` and ``large`` binary columns, one value per row range in ``bounds``."""
    flat = payload.astype(np.uint64).ravel()
    bounds = bounds * payload.shape[1]
    escaped = np.flatnonzero(flat >= ESCAPE)
    small = _to_binary_array(np.minimum(flat, ESCAPE).astype(np.uint8), bounds)
    return {
        "small": small,
        "large": _to_binary_array(flat[escaped], np.searchsorted(escaped, bounds) * 8),
    }


def _decode(packed: pa.Table | pa.RecordBatch) -> np.ndarray:
    payload = _concat_to_numpy(packed["small"], np.uint8).astype(np.int64)
    payload[payload == ESCAPE] = _concat_to_numpy(packed["large"], np.int64)
    return payload


def _to_binary_array(content: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(content.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _concat_to_numpy(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(values(column)), dtype)
