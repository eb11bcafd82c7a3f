"""Pack documents into training sequences in Hilbert curve order, so that similar documents share a sequence."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from fitloom.llm.corpus import Corpus
from fitloom.llm.tasks import map_rows, stored
from fitloom.llm.tokenizing import Vocabulary
from fitloom.operators.ordered import running_totals

BUCKET_BITS = 12
HASH_MULTIPLIER = 0x9E3779B1
PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over a grid of ``2**bits`` cells per dimension, with a seeded random projection onto the grid."""

    dimensions: int = 6
    bits: int = 10
    seed: int = 0

    def __post_init__(self):
        if min(self.dimensions, self.bits) < 1 or self.dimensions * self.bits > 63:
            raise ValueError(
                "A curve needs at least one dimension and bit, and at most 63 bits in all."
            )

    def projection(self) -> np.ndarray:
        return (
            np.random.RandomState(self.seed)
            .standard_normal((2**BUCKET_BITS, self.dimensions))
            .astype(np.float32)
        )

    def cell(self, token_ids: np.ndarray, projection: np.ndarray) -> list[int]:
        """Hash token ids into buckets and project the unit vector of square-root frequencies onto a grid cell."""
        buckets = (token_ids * np.uint32(HASH_MULTIPLIER)) >> np.uint32(
            32 - BUCKET_BITS
        )
        vector = np.sqrt(
            np.bincount(buckets, minlength=len(projection)), dtype=np.float32
        )
        point = np.tanh(vector @ projection / max(len(token_ids), 1) ** 0.5)
        return ((point + 1) / 2 * (2**self.bits - 1)).round().astype(int).tolist()

    def key(self, cell: Sequence[int]) -> int:
        """Return the cell's Hilbert index (Skilling, "Programming the Hilbert curve", 2004)."""
        coords, gray = list(cell), 0
        for level in reversed(range(self.bits)):
            low_mask = (1 << level) - 1
            for axis in range(self.dimensions):
                is_set = coords[axis] >> level & 1
                gray = gray << 1 | is_set
                if is_set:
                    coords[0] ^= low_mask
                else:
                    swap_mask = (coords[0] ^ coords[axis]) & low_mask
                    coords[0] ^= swap_mask
                    coords[axis] ^= swap_mask
        for shift in (1, 2, 4, 8, 16, 32):
            gray ^= gray >> shift
        return gray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Concatenate tokenized documents in curve order, each followed by ``end_id``, and split them into sequences.

    Every sequence except the last is full. Only keys and lengths are range-sorted, and a running
    total gives each document its global offset, so the result is independent of partitioning.
    Documents in the same cell are ordered by id.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``ids`` as little-endian uint32, its zero-based
    ``sequence_id`` and its ``offset`` in that sequence. Null or empty text yields only ``end_id``.
    Duplicate rows and rows with a null id are all packed. Other columns are ignored, and empty
    input gives an empty result.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one id.")
    vocabulary = Vocabulary.from_file(tokenizer_file)
    token_dtype = np.dtype("<u2" if max(vocabulary.size - 1, end_id) < 2**16 else "<u4")

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = vocabulary.encoder()
        projection = curve.projection()
        end_bytes = np.array(end_id, token_dtype).tobytes()
        for serial, doc_id, text in rows:
            token_ids = encode(text)
            curve_key = curve.key(curve.cell(token_ids, projection))
            yield serial, doc_id, curve_key, len(token_ids) + 1, token_ids.astype(
                token_dtype
            ).tobytes() + end_bytes

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, token_bytes, doc_offset in rows:
            token_ids = np.frombuffer(token_bytes, token_dtype).astype("<u4")
            start = 0
            while start < len(token_ids):
                sequence_id, offset = divmod(doc_offset + start, sequence_length)
                piece = token_ids[start : start + sequence_length - offset]
                yield doc_id, start, len(piece), piece.tobytes(), len(
                    token_ids
                ), sequence_id, offset
                start += len(piece)

    schema = "serial long, doc_id long, curve_key long, tokens long, ids binary"
    tokenized = stored(map_rows(Corpus.of(docs).texts(), tokenize, schema))
    sort_keys = [col("curve_key"), col("serial")]
    totals = running_totals(
        tokenized.select(*sort_keys, "tokens"), [], sort_keys, {"ids": col("tokens")}
    )
    offsets = totals.select(
        "serial", (col("running_ids") - col("tokens")).alias("ids_before")
    )
    return map_rows(
        tokenized.join(offsets, "serial").select("doc_id", "ids", "ids_before"),
        split_documents,
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence: ``sequence_id``, unpadded ``length``, ``ids`` and piece ``offsets``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = call_function(
        "rpad", token_ids, lit(4 * sequence_length), lit(pad_id.to_bytes(4, "little"))
    )
    token_ids = when(bit_count("length") == 1, token_ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )
