"""Count-based language models, sharded across tasks because the counts grow with the corpus.

Nothing is broadcast. For scoring, documents are packed into blocks. Each block sends its *distinct*
events as lookup requests to the model shards that hold them and receives one value per event. Even
the most frequent word therefore costs one entry per block, and the texts are shuffled only once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, monotonically_increasing_id

from rinkstats.llm.arrays import find_run_offsets
from rinkstats.llm.batches import Batches, slices
from rinkstats.llm.workspace import workspace
from rinkstats.operators.stack import union_by_name
from rinkstats.session import stage

BLOCK_BYTES = 8 << 20
# Blocks served by one shard replica. Larger inputs replicate each shard across several tasks.
_BLOCKS_PER_COPY = 4096
# The `cell` column holds a serialized, compressed Arrow table.
_CELL_DDL = "model int, shard int, block bigint, cell binary"
_CELL_SCHEMA = pa.schema(
    {"model": "int32", "shard": "int32", "block": "int64", "cell": "binary"}
)


class Scorer(Protocol):
    """Executor-side model interface. ``outputs`` is the DDL schema of its result columns."""

    outputs: str

    def events(self, texts: pa.Array) -> pa.ListArray:
        """Extract the events from each text. Every text must produce at least one."""

    def route(self, events: pa.Array) -> np.ndarray:
        """Return a partitioning hash, equal for events whose counts must be in the same shard."""

    def load(
        self, events: pa.Array, counts: np.ndarray
    ) -> Callable[[pa.Array], np.ndarray]:
        """Load a shard's counts and return a function that evaluates any event routed to it."""

    def summarize(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Aggregate per-event values into the output columns for each text."""


class CountModel(NamedTuple):
    """A scorer and its sharded count table, as built by :func:`count_events`."""

    scorer: Scorer
    counts: DataFrame
    shards: int


def count_events(
    docs: DataFrame, scorer: Scorer, shards: int | None = None
) -> CountModel:
    """Count the events in all texts across ``shards`` shards (default: one per shuffle partition).

    The count table has one row per shard, with the serialized counts in ``cell`` and the number of
    ``distinct`` and ``total`` events. A shard's distinct events must fit in one task's memory.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_block_events(batches: Batches) -> Batches:
        for block in slices(batches, "text", BLOCK_BYTES):
            block_events = _BlockEvents(block, scorer, shards)
            yield _build_cell_batch(block_events.cells(count=block_events.counts()))

    def merge_counts(batches: Batches) -> Batches:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            merged = []
            for chunk in _chunk_rows(rows, 4 * shards):
                table = pa.concat_tables(
                    [*merged, *(deserialize_table(row["cell"]) for row in chunk)]
                )
                table = table.group_by("event", use_threads=False).aggregate(
                    [("count", "sum")]
                )
                merged = [table.rename_columns({"count_sum": "count"})]
            counts = merged[0]["count"].to_numpy()
            stats = {"distinct": [len(counts)], "total": [counts.sum()]}
            yield pa.record_batch(
                {
                    "shard": [np.int32(shard)],
                    "cell": [_serialize_table(*merged)],
                    **stats,
                }
            )

    with workspace(docs.sparkSession) as persist_result:
        partial_counts_df = docs.select("text").mapInArrow(
            count_block_events, _CELL_DDL
        )
        sharded_df = partial_counts_df.repartitionById(
            shards, "shard"
        ).sortWithinPartitions("shard")
        counts_df = sharded_df.mapInArrow(
            merge_counts, "shard int, cell binary, distinct long, total long"
        )
        return CountModel(scorer, persist_result(counts_df), shards)


def score_documents(docs: DataFrame, *models: CountModel) -> DataFrame:
    """Score the full ``text`` of each row, returning ``doc_id`` and the outputs of all ``models``.

    Null text is treated as empty. Rows are scored independently, regardless of id, so duplicate
    rows produce duplicate results. Other columns are ignored.
    """
    scorers = [(model.scorer, model.shards) for model in models]

    def pack_blocks(batches: Batches) -> Batches:
        for block in slices(batches, "text", BLOCK_BYTES):
            yield pa.record_batch({"cell": [_serialize_table(block)]})

    with workspace(docs.sparkSession) as persist_result:
        # Stage the blocks so that a retried task reads the same ones that produced the requests.
        blocks_df = stage(
            docs.select(col("doc_id").cast("bigint"), "text")
            .mapInArrow(pack_blocks, "cell binary")
            .withColumn("block", monotonically_increasing_id())
        )
        num_replicas = blocks_df.count() // _BLOCKS_PER_COPY + 1
        replica_expr = f"explode(sequence(0L, {num_replicas - 1})) AS copy"
        count_dfs = [
            model.counts.selectExpr(
                f"{model_idx} AS model", "shard", "cell", replica_expr
            )
            for model_idx, model in enumerate(models)
        ]
        requests_df = blocks_df.mapInArrow(
            partial(_emit_lookup_requests, scorers=scorers), _CELL_DDL
        )
        responses_df = (
            union_by_name(
                [
                    requests_df.selectExpr(
                        "*", f"pmod(xxhash64(block), {num_replicas}) AS copy"
                    ),
                    *count_dfs,
                ]
            )
            .repartition("model", "shard", "copy")
            .sortWithinPartitions("model", "shard", "copy", asc_nulls_first("block"))
            .mapInArrow(partial(_resolve_lookup_requests, scorers=scorers), _CELL_DDL)
        )
        output_schema = ", ".join(
            ["doc_id bigint", *(model.scorer.outputs for model in models)]
        )
        return persist_result(
            union_by_name([responses_df, blocks_df])
            .repartition("block")
            .sortWithinPartitions("block", asc_nulls_first("model"), "shard")
            .mapInArrow(partial(_score_blocks, scorers=scorers), output_schema)
        )


def deserialize_table(cell: bytes) -> pa.Table:
    """Deserialize ``cell`` to an Arrow table. Model shards have ``event`` and ``count`` columns."""
    return pa.ipc.open_stream(
        cell, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for part in slices(batches, "cell") for row in part.to_pylist())


def _chunk_rows(rows: Iterator[dict], size: int) -> Iterator[list[dict]]:
    return iter(lambda: list(islice(rows, size)), [])


def _build_cell_batch(rows: Iterable[dict], **common_fields: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [row | common_fields for row in rows], _CELL_SCHEMA
    )


class _BlockEvents:
    """A block's ``distinct`` events, with a shard ordering that is deterministic for that block."""

    def __init__(self, block: pa.RecordBatch, scorer: Scorer, shards: int):
        events = [scorer.events(part["text"]) for part in slices([block], "text")]
        encoded = (
            pa.chunked_array([part.values for part in events])
            .dictionary_encode()
            .chunks
        )
        self.offsets = [part.offsets.to_numpy().astype(np.int64) for part in events]
        self.codes = [part.indices.to_numpy() for part in encoded]
        self.distinct = encoded[-1].dictionary
        self.shard = (scorer.route(self.distinct) % shards).astype(np.int32)
        self.order = np.argsort(self.shard, kind="stable")

    def counts(self) -> np.ndarray:
        counts = np.zeros(len(self.distinct), np.int64)
        for codes in self.codes:
            np.add.at(counts, codes, 1)
        return counts

    def cells(self, **extra_columns: np.ndarray) -> Iterator[dict]:
        table = pa.record_batch({"event": self.distinct, **extra_columns})
        for start, end in pairwise(find_run_offsets(self.shard[self.order])):
            event_idx = self.order[start:end]
            yield {
                "shard": self.shard[event_idx[0]],
                "cell": _serialize_table(table.take(event_idx)),
            }


def _emit_lookup_requests(
    batches: Batches, scorers: Sequence[tuple[Scorer, int]]
) -> Batches:
    for row in _iter_rows(batches):
        (block,) = deserialize_table(row["cell"]).to_batches()
        for model_idx, (scorer, shards) in enumerate(scorers):
            requests = _BlockEvents(block, scorer, shards).cells()
            yield _build_cell_batch(requests, model=model_idx, block=row["block"])


def _resolve_lookup_requests(
    batches: Batches, scorers: Sequence[tuple[Scorer, int]]
) -> Batches:
    """Evaluate lookup requests. Each shard's counts, if any, must be sorted before its requests."""
    for (model_idx, *_), rows in groupby(
        _iter_rows(batches), itemgetter("model", "shard", "copy")
    ):
        (scorer, shards), evaluate = scorers[model_idx], None
        for chunk in _chunk_rows(rows, 2 * shards):
            if chunk[0]["block"] is None:
                events, counts = deserialize_table(chunk.pop(0)["cell"]).columns
                evaluate = scorer.load(events.combine_chunks(), counts.to_numpy())
            if requests := [
                deserialize_table(row["cell"])["event"].combine_chunks()
                for row in chunk
            ]:
                evaluate = evaluate or scorer.load(
                    requests[0][:0], np.empty(0, np.int64)
                )
                values = evaluate(pa.concat_arrays(requests))
                values = np.split(
                    values, np.cumsum([len(events) for events in requests])[:-1]
                )
                cells = (
                    _serialize_table(pa.table({"value": response}))
                    for response in values
                )
                yield _build_cell_batch(
                    row | {"cell": cell} for row, cell in zip(chunk, cells)
                )


def _score_blocks(batches: Batches, scorers: Sequence[tuple[Scorer, int]]) -> Batches:
    """Score each block. The block row must come first, then its responses in request order."""
    for _, rows in groupby(_iter_rows(batches), itemgetter("block")):
        (block,) = deserialize_table(next(rows)["cell"]).to_batches()
        result = {"doc_id": block["doc_id"]}
        for model_idx, responses in groupby(rows, itemgetter("model")):
            values = np.concatenate(
                [deserialize_table(row["cell"])["value"] for row in responses]
            )
            result |= _compute_block_outputs(block, values, *scorers[model_idx])
        yield pa.record_batch(result)


def _compute_block_outputs(
    block: pa.RecordBatch, response_values: np.ndarray, scorer: Scorer, shards: int
) -> dict:
    block_events = _BlockEvents(block, scorer, shards)
    values = np.empty_like(response_values)
    values[block_events.order] = response_values
    parts = [
        scorer.summarize(values[codes], offsets)
        for codes, offsets in zip(block_events.codes, block_events.offsets)
    ]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
