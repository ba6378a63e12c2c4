"""Pack documents into full training sequences with balanced compute cost.

With per-document attention masking, a piece of n tokens costs `a * n + b * n * n`. Two full sequences can therefore
differ widely in cost, and a training step waits for its most expensive one. Pieces are assigned greedily, longest
first, to the lowest-cost sequence that still has room for them.

Documents are hashed into groups of a fixed expected size, regardless of source, and each group is packed
independently. Each group is a representative sample of the corpus, so costs are also balanced across groups.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brokerlake.llm.batches import to_binary_array, lengths_to_offsets, concat_ranges
from brokerlake.llm.frames import get_shuffle_partitions
from brokerlake.llm.tokens import TOKEN_ID_DTYPE, TextEncoder

_PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "cost": pa.float64(),
        "pieces": pa.list_(_PIECE_TYPE),
        "ids": pa.binary(),
    }
)

# Per-row overhead added to each document's text size, so that groups of empty texts are also bounded.
_ROW_BYTES = 64
_CHUNKS_PER_GROUP = 8
_SEQUENCE_BITS = 24


class Piece(NamedTuple):
    """A span of `length` tokens starting at position `start` of the document in row `row`."""

    row: int
    start: int
    length: int


@dataclass(frozen=True)
class Packer:
    """Packs documents into sequences of up to `capacity` tokens using a quadratic cost model.

    The default costs model a transformer with hidden size 1024, where attention matches all other compute at
    6 * 1024 tokens. `slack` is the fraction of padding allowed in exchange for splitting fewer documents.
    """

    capacity: int = 2048
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / 6144
    slack: float = 0.005

    def cost(self, length: int) -> float:
        """Estimate the compute cost of a piece of `length` tokens."""
        return self.linear_cost * length + self.quadratic_cost * length * length

    def pack(self, lengths: Sequence[int]) -> list[list[Piece]]:
        """Pack documents of the given lengths into sequences. Long documents first fill whole sequences alone."""
        full_sequences, remainders = [], []
        for row, length in enumerate(lengths):
            remainder = length % self.capacity
            full_sequences += (
                [Piece(row, start, self.capacity)]
                for start in range(0, length - remainder, self.capacity)
            )
            if remainder:
                remainders.append(Piece(row, length - remainder, remainder))
        return full_sequences + self._balance(remainders)

    def _balance(self, pieces: Sequence[Piece]) -> list[list[Piece]]:
        """Assign pieces to the fewest sequences, within `slack`. If none has room, split to fill the emptiest."""
        min_sequences = sum(piece.length for piece in pieces) / self.capacity
        sequences = [
            []
            for _ in range(
                max(math.ceil(min_sequences), int(min_sequences * (1 + self.slack)))
            )
        ]
        pending = sorted((-piece.length, piece) for piece in pieces)
        # Piece lengths never increase, so a sequence with enough space stays in `cost_heap` until it receives a piece.
        cost_heap = []
        space_heap = [
            (-self.capacity, 0.0, seq_idx) for seq_idx in range(len(sequences))
        ]
        while pending:
            _, piece = heapq.heappop(pending)
            while not cost_heap or (space_heap and -space_heap[0][0] >= piece.length):
                neg_free_space, cost, seq_idx = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, seq_idx, -neg_free_space))
            cost, seq_idx, free_space = heapq.heappop(cost_heap)
            length = min(piece.length, free_space)
            sequences[seq_idx].append(piece._replace(length=length))
            heapq.heappush(
                space_heap, (length - free_space, cost + self.cost(length), seq_idx)
            )
            if remainder := piece.length - length:
                heapq.heappush(
                    pending,
                    (-remainder, Piece(piece.row, piece.start + length, remainder)),
                )
        return [sequence for sequence in sequences if sequence]


def pack_documents(
    docs_df: DataFrame,
    encoder: TextEncoder,
    packer: Packer = Packer(),
    group_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenize each `text` and pack every token exactly once, in groups of about `group_bytes` of text.

    Returns one row per sequence: `sequence_id` (unique but not consecutive), `cost`, unpadded `ids`, and ordered
    `pieces`, each with `doc_id`, `start` in the document, `length`, `doc_tokens` and `offset` in the sequence.
    Null text is treated as empty and yields only the end token. Rows with a null or duplicate `doc_id` are packed
    normally, and duplicate rows that would overflow a group are salted across several. Length ties are broken by
    `doc_id`, so the result is independent of partitioning. Empty input produces no sequences.
    """
    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    row_hash = F.xxhash64("doc_id", "text")
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
    sizes_df = texts_df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("all"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
    )
    total_bytes, max_duplicate_bytes = sizes_df.agg(
        F.sum("all"), F.zeroifnull(F.max("repeated"))
    ).first()
    if max_duplicate_bytes > group_bytes:
        chunks_df = _chunk_duplicate_rows(
            texts_df, F.ceil(group_bytes / _CHUNKS_PER_GROUP / row_bytes)
        )
    else:
        chunks_df = texts_df.withColumns({"lot": F.lit(0), "repeats": F.lit(1)})
    group_id = F.pmod(
        F.xxhash64(row_hash, "lot"), F.lit(math.ceil((total_bytes or 1) / group_bytes))
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        table = table.take(
            np.repeat(np.arange(len(table)), table["repeats"].to_numpy())
        )
        token_ids, doc_offsets = encoder.encode(table["text"])
        doc_tokens = np.diff(doc_offsets)
        sequences = packer.pack(doc_tokens.tolist())
        row_indices, starts, lengths = np.array(
            [piece for sequence in sequences for piece in sequence]
        ).T
        piece_offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
        token_offsets = lengths_to_offsets(lengths)
        offsets_in_sequence = token_offsets[:-1] - np.repeat(
            token_offsets[piece_offsets[:-1]], np.diff(piece_offsets)
        )
        fields = [
            table["doc_id"].take(row_indices).combine_chunks(),
            starts,
            lengths,
            doc_tokens[row_indices],
            offsets_in_sequence,
        ]
        columns = [
            (table["group"][0].as_py() << _SEQUENCE_BITS) + np.arange(len(sequences)),
            np.add.reduceat(packer.cost(lengths), piece_offsets[:-1]),
            pa.ListArray.from_arrays(
                piece_offsets,
                pa.StructArray.from_arrays(fields, fields=list(_PIECE_TYPE)),
            ),
            to_binary_array(
                token_ids[concat_ranges(doc_offsets[row_indices] + starts, lengths)],
                token_offsets[piece_offsets],
            ),
        ]
        return pa.table(columns, schema=_SEQUENCE_SCHEMA)

    # Groups are about equal in size, so assigning them round-robin balances tasks better than hash partitioning.
    partitioned_df = chunks_df.withColumn(
        "group", group_id.cast("int")
    ).repartitionById(get_shuffle_partitions(docs_df), "group")
    return partitioned_df.groupBy("group").applyInArrow(
        pack_group, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and its slice of `ids`."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def with_ids(piece: Column) -> Column:
        return piece.withField(
            "ids",
            F.substring(
                "ids",
                piece["offset"] * bytes_per_token + 1,
                piece["length"] * bytes_per_token,
            ),
        )

    return sequences_df.select("sequence_id", F.inline(F.transform("pieces", with_ids)))


def _chunk_duplicate_rows(texts_df: DataFrame, chunk_size: Column) -> DataFrame:
    """Collapse duplicate rows into chunks numbered by `lot`, each representing up to `chunk_size` `repeats`."""
    counts_df = texts_df.groupBy("doc_id", "text").count()
    chunks_df = counts_df.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.ceil(F.col("count") / chunk_size) - 1))
    )
    return chunks_df.withColumn(
        "repeats", F.least(chunk_size, F.col("count") - F.col("lot") * chunk_size)
    ).drop("count")
