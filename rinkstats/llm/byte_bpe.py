"""Byte-level BPE encoding and decoding using a pretrained token rank table.

Encoding has two stages. A vectorized minimal perfect hash lookup resolves pre-tokens that are
already in the vocabulary. The rest go through BPE merges, using a heap over a linked list of bytes.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from rinkstats.llm.arrays import TextBuffer, lists, sizes_to_offsets, decode_strings
from rinkstats.llm.batches import broadcast_with_code, with_arrow_columns
from rinkstats.llm.bpe_merging import BpeMerger
from rinkstats.llm.perfect_hash import PerfectHash

# Pre-tokenization regex used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger than the default slice size, since each distinct pre-token is encoded only once per slice.
_SLICE_BYTES = 4 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, with one Base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full ``text`` of each row into an ``ids`` column, using ranks as token ids.

    Each match of ``pattern`` is encoded separately, and special tokens are treated as plain text.
    Null or empty text produces no tokens, and invalid UTF-8 is encoded as U+FFFD. Rows are encoded
    independently, regardless of id. An existing ``ids`` column is replaced; others pass through.
    """
    encoder_bc = broadcast_with_code(docs.sparkSession, _Encoder(ranks, pattern))
    return with_arrow_columns(
        docs,
        ["text"],
        lambda texts: [encoder_bc.value.encode(texts)],
        "ids array<int>",
        _SLICE_BYTES,
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode the token ``ids`` into a binary ``decoded`` column.

    The output is binary because a token can end in the middle of a character. A null list decodes
    to empty bytes, and a list containing a null or unknown id decodes to null. An existing
    ``decoded`` column is replaced; others pass through.
    """
    token_table_bc = broadcast_with_code(
        encoded.sparkSession, _build_token_table(ranks)
    )
    return with_arrow_columns(
        encoded,
        ["ids"],
        lambda ids: [_decode(ids, token_table_bc.value)],
        "decoded binary",
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply the equivalent of :func:`encode` then :func:`decode` in a single Python pass."""
    codec_bc = broadcast_with_code(
        docs.sparkSession, (_Encoder(ranks, pattern), _build_token_table(ranks))
    )

    def encode_and_decode(texts: pa.Array) -> tuple:
        encoder, token_table = codec_bc.value
        ids = encoder.encode(texts)
        return ids, _decode(ids, token_table)

    output_schema = "ids array<int>, decoded binary"
    return with_arrow_columns(
        docs, ["text"], encode_and_decode, output_schema, _SLICE_BYTES
    )


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    token_by_rank = {rank: token for token, rank in ranks.items()}
    # The extra null entry at the end is the sentinel for out-of-range ids.
    return pa.array(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 2)], pa.binary()
    )


def _decode(id_lists: pa.ListArray, token_table: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_table) - 1
    tokens = token_table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(lists(tokens, offsets), b"")


class _Encoder:
    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self.merger = BpeMerger(ranks)
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        tokens = pa.array(list(ranks), pa.binary())
        hashes = TextBuffer.of(tokens).hashes()
        self.perfect_hash = PerfectHash(hashes)
        slot_order = np.argsort(self.perfect_hash.slots(hashes))
        self.tokens = tokens.take(slot_order)
        self.ids = np.fromiter(ranks.values(), np.int32)[slot_order]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        split_texts = [self._split(text) for text in decode_strings(texts)]
        pretokens = pa.concat_arrays(split_texts).dictionary_encode()
        ids = self._encode_distinct(pretokens.dictionary).take(pretokens.indices)
        return lists(
            ids.values,
            ids.offsets.to_numpy()[sizes_to_offsets(list(map(len, split_texts)))],
        )

    def _split(self, text: str) -> pa.BinaryArray:
        # Hold the GIL: releasing it around every match would take a third of the runtime.
        return pa.array(self.pattern.findall(text, concurrent=False), pa.binary())

    def _encode_distinct(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        slots = self.perfect_hash.slots(TextBuffer.of(pretokens).hashes())
        in_vocab = pc.equal(self.tokens.take(slots), pretokens).to_numpy(
            zero_copy_only=False
        )
        hits = np.flatnonzero(in_vocab)
        misses = np.flatnonzero(~in_vocab)
        hit_ids = lists(self.ids[slots[hits]], np.arange(len(hits) + 1))
        all_ids = pa.concat_arrays([hit_ids, self.merger.merge(pretokens.take(misses))])
        return all_ids.take(np.argsort(np.concatenate([hits, misses])))
