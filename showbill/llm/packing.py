"""Pack document pieces into as few training sequences as possible, without splitting them further.

Spark computes a histogram of piece lengths, whose size is bounded by the sequence capacity, and `bin_patterns`
turns it into bin-packing patterns. Spark then ranks the pieces and assigns each a sequence and offset. The result
is equivalent to a single packing run over the entire corpus, regardless of its size and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.numbering import number_rows
from showbill.llm.bin_patterns import BinPattern, pack_sizes
from showbill.sources.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` (from 0) and `offset` (gapless from 0) to `pieces(doc_id, piece, length, ...)`.

    Existing columns with those two names are replaced. Every row is packed, including duplicates and null ids.
    Pieces of equal length are assigned in hash order to spread adjacent documents across sequences. Raises
    ValueError if a length is null or not between 1 and `capacity`. Empty input produces no sequences.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    row_struct = F.struct("*").alias("columns")
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(row_id, row_struct)
    )
    piece_lengths = indexed_pieces.select(
        "row", "columns.doc_id", "columns.piece", "columns.length"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length that is not from 1 to {capacity}"
        )

    # Safe to broadcast: the pattern count is at most a small multiple of the capacity, regardless of input size.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(pack_sizes(histogram, capacity))
        )
    )
    ranked = number_rows(
        piece_lengths, ["length", F.xxhash64("doc_id", "piece"), "row"], "rank"
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    assignments = ranked.join(slots, "length").where(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("pieces"))
    )
    # Assign pieces round-robin to spread copies of a duplicated document across sequences.
    num_sequences = F.expr("pieces div per_sequence")
    assignments = assignments.select(
        "row",
        (F.col("first_sequence") + rank_in_slot % num_sequences).alias("sequence_id"),
        (
            F.col("first_offset")
            + F.call_function("div", rank_in_slot, num_sequences) * F.col("length")
        ).alias("offset"),
    )
    return indexed_pieces.join(assignments, "row").select(
        "columns.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, length, concatenated `ids`, and its pieces' doc_ids and offsets."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias("ids")
    piece_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return sequences.select("sequence_id", "length", token_ids, *piece_columns)


def _build_slot_table(patterns: Sequence[BinPattern]) -> pa.Table:
    """Build a lookup table from piece rank ranges to sequences and offsets, with one row per pattern and length."""
    slots, sequence_id = [], 0
    for num_bins, items in patterns:
        offset = 0
        for length, count in items:
            slots.append((length, num_bins * count, count, sequence_id, offset))
            offset += length * count
        sequence_id += num_bins

    rows, rank = [], 1
    for length, num_pieces, *placement in sorted(slots):
        rows.append(dict(zip(_SLOT_COLUMNS, (length, rank, num_pieces, *placement))))
        rank += num_pieces
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )
