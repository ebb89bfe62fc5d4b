"""Byte-level byte-pair encoding (BPE) and decoding with precomputed merge ranks.

Texts are pre-tokenized into pieces with a regex. Each chunk's distinct pieces are bucketed by length into padded
matrices. Each iteration merges the leftmost lowest-rank pair in every row and compacts the row; pair ranks are
looked up in a hash table. No shuffle is needed, and tasks share only the vocabulary.
"""

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.batches import (
    GOLDEN_GAMMA,
    Ragged,
    chunks,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from ledgercast.llm.pieces import SPLIT_PATTERN, split
from ledgercast.models.shards import ship_package

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Sentinel used both for row padding and as the rank of an unmergeable pair.
_NO_RANK = np.iinfo(np.int32).max
_FREE_SLOT = np.iinfo(np.uint64).max
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class PairTable:
    """An open-addressing hash table mapping a pair of token IDs to the merged token's ID, which is also its rank."""

    keys: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "PairTable":
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        capacity = 4 << len(merges).bit_length()
        table = cls(
            np.full(capacity, _FREE_SLOT, np.uint64),
            np.full(capacity, _NO_RANK, np.int32),
        )
        keys, slots = table._locate(left, right)
        while len(keys):
            is_free = table.keys[slots] == _FREE_SLOT
            table.keys[slots[is_free]] = keys[is_free]
            inserted = table.keys[slots] == keys
            table.merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left.ravel(), right.ravel())
        slot_keys = self.keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _FREE_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _FREE_SLOT)]
        return self.merged[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        return keys, (
            keys * GOLDEN_GAMMA >> np.uint64(65 - len(self.keys).bit_length())
        ).view(np.int64)

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until no mergeable pairs remain.

        Rows must be padded at both ends so that every pair has two neighbors.
        """
        result = np.full_like(ids, _NO_RANK)
        row_ids = np.arange(len(ids))
        ranks = self.lookup(ids[:, :-1], ids[:, 1:])
        while True:
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ids)), pos]
            if not (active := min_rank != _NO_RANK).all():
                result[row_ids[~active], : ids.shape[1]] = ids[~active]
                if not active.any():
                    return result
                ids = ids[active]
                ranks = ranks[active]
                row_ids = row_ids[active]
                pos = pos[active]
                min_rank = min_rank[active]

            rows = np.arange(len(ids))
            keep_mask = np.ones(ids.shape, bool)
            keep_mask[rows, pos] = False
            ids = ids[keep_mask].reshape(len(rows), -1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), -1)
            ids[rows, pos] = min_rank
            ranks[rows, pos - 1] = self.lookup(ids[rows, pos - 1], min_rank)
            ranks[rows, pos] = self.lookup(min_rank, ids[rows, pos + 1])


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the token-ID-to-bytes mapping and the merge tables. It has no special tokens."""

    tokens: Ragged
    byte_ids: np.ndarray
    pairs: PairTable
    pattern: str

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        byte_tokens = [bytes([value]) for value in range(256)]
        if not all(token in ranks for token in byte_tokens):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = Ragged.of_bytes(
            pa.array(
                [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)]
            )
        )
        return cls(
            tokens,
            np.array([ranks[token] for token in byte_tokens], np.int32),
            PairTable.of(ranks),
            pattern,
        )

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. Defaults to the 50k ranks in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as ranks_file:
            entries = [line.split() for line in ranks_file if line.strip()]
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, offsets = split(texts, self.pattern)
        dict_encoded = pieces.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(ids.values, ids.offsets[offsets]).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        ids = Ragged.of_lists(id_lists)
        in_vocab = (ids.values >= 0) & (ids.values < len(self.tokens))
        token_bytes = self.tokens.take(ids.values[in_vocab].astype(np.int64))
        return Ragged(
            token_bytes.values,
            token_bytes.offsets[lengths_to_offsets(ids.sums(in_vocab))],
        ).to_binary()

    def _encode_pieces(self, pieces: pa.BinaryArray) -> Ragged:
        """Encode each piece by direct vocabulary lookup, falling back to byte-level BPE merges."""
        piece_bytes = Ragged.of_bytes(pieces)
        starts = piece_bytes.offsets[:-1]
        lengths = piece_bytes.lengths
        ids = np.full(len(piece_bytes.values), _NO_RANK, np.int32)
        ids[starts] = (
            pc.index_in(pieces, self.tokens.to_binary()).fill_null(_NO_RANK).to_numpy()
        )

        oov_rows = np.flatnonzero(ids[starts] == _NO_RANK)
        buckets = np.ceil(3 * np.log2(lengths[oov_rows]))
        for bucket in np.unique(buckets):
            bucket_rows = oov_rows[buckets == bucket]
            byte_indices = concat_ranges(starts[bucket_rows], lengths[bucket_rows])
            columns = np.arange(lengths[bucket_rows].max() + 2)
            data_mask = (columns > 0) & (columns <= lengths[bucket_rows, None])
            padded_ids = np.full(data_mask.shape, _NO_RANK, np.int32)
            padded_ids[data_mask] = self.byte_ids[piece_bytes.values[byte_indices]]
            ids[byte_indices] = self.pairs.merge_rows(padded_ids)[data_mask]
        return Ragged(
            ids[ids != _NO_RANK], lengths_to_offsets(piece_bytes.sums(ids != _NO_RANK))
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's ``text`` independently into an ``ids`` column. Null or empty text yields an empty array.

    Special-token strings are encoded as ordinary text. A piece of n bytes takes up to n merge iterations.
    """
    return docs.withColumn(
        "ids", map_texts(docs, vocabulary.encode, "array<int>", _CHUNK_BYTES)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null arrays, null IDs and unknown IDs produce no bytes."""
    ship_package(df.sparkSession)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [vocabulary.decode(chunk) for chunk in chunks(id_lists, _CHUNK_BYTES // 8)]
        )

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("ids"))
