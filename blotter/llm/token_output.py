"""Packed token matrices, ready for a training loop."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.packing import SEQUENCE_TOKENS, best_fit_decreasing, groups_for, in_groups
from blotter.llm.token_pieces import token_pieces

#: Documents whose ids are gathered in one task, and bytes of their texts; long texts make more groups.
GROUP_DOCUMENTS, GROUP_BYTES = 2048, 16 << 20
#: Sequences in one matrix.
MATRIX_ROWS = 64
#: Fills the end of a sequence that its pieces leave free.
PADDING_ID = 0

_SCHEMA = ("matrix_id long, n_rows int, n_columns int, n_tokens long, ids binary, cu_seqlens array<int>, "
           "position_resets array<int>, doc_ids array<long>, pieces array<int>")
_ARROW = pa.schema([
    ("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("n_columns", pa.int32()), ("n_tokens", pa.int64()),
    ("ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())), ("position_resets", pa.list_(pa.int32())),
    ("doc_ids", pa.list_(pa.int64())), ("pieces", pa.list_(pa.int32()))])


def token_matrices(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, matrix_rows: int = MATRIX_ROWS,
                   group_documents: int = GROUP_DOCUMENTS, group_bytes: int = GROUP_BYTES, **options) -> DataFrame:
    """All tokens of all documents in matrices of up to `matrix_rows` sequences of `capacity` ids.

    - ids: the matrix row by row, as little-endian unsigned 32-bit numbers;
      the free end of a row is filled with the id 0;
    - cu_seqlens: where each segment begins in the flat matrix, and its end
      as last value; a free row end is a segment of its own;
    - position_resets: the begin of every segment within its row, where
      position numbers start again from 0;
    - doc_ids and pieces: the document and the piece number in each segment;
      null and -1 for a free row end.

    Pieces are packed by best fit, large ones first, and joined in order of
    piece they give back every document. Null and empty texts are a single
    end id; repeated rows are packed like any other; an empty table gives no
    matrices.
    """

    def fill(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sizes = rows.column("length").to_numpy()
        bins, offsets = best_fit_decreasing(sizes, capacity)
        order = np.lexsort((offsets, bins))
        docs_, pieces_, ids = rows.column("doc_id").to_pylist(), rows.column("piece").to_pylist(), rows.column("ids")
        edges = np.searchsorted(bins[order], np.arange(0, bins.max() + 1 + matrix_rows, matrix_rows))
        made = []
        for number, (first, last) in enumerate(zip(edges[:-1], edges[1:])):
            members = order[first:last]
            if not len(members):
                continue
            lines = int(bins[members[-1]]) - number * matrix_rows + 1
            matrix = np.full((lines, capacity), PADDING_ID, dtype="<u4")
            starts, names = [], []
            filled = np.zeros(lines, dtype=np.int64)
            for k in members.tolist():
                line, at, size = int(bins[k]) - number * matrix_rows, int(offsets[k]), int(sizes[k])
                matrix[line, at:at + size] = np.frombuffer(ids[k].as_py(), dtype="<u4")
                starts.append(line * capacity + at)
                names.append((docs_[k], pieces_[k]))
                filled[line] += size
            for line in np.flatnonzero(filled < capacity).tolist():
                starts.append(line * capacity + int(filled[line]))
                names.append((None, -1))
            by_place = np.argsort(starts)
            starts = np.array(starts, dtype=np.int32)[by_place]
            made.append({
                "matrix_id": (key[0].as_py() << 32) + number, "n_rows": lines, "n_columns": capacity,
                "n_tokens": int(filled.sum()), "ids": matrix.tobytes(), "cu_seqlens": [*starts.tolist(), lines * capacity],
                "position_resets": (starts % capacity).tolist(),
                "doc_ids": [names[k][0] for k in by_place], "pieces": [names[k][1] for k in by_place]})
        return pa.Table.from_pylist(made, schema=_ARROW)

    pieces = token_pieces(docs, capacity, **options)
    text_bytes = docs.agg(F.sum(F.octet_length(options.get("text_col", "text")))).first()[0] or 0
    groups = max(groups_for(docs, group_documents), ceil(text_bytes / group_bytes))
    return in_groups(pieces, groups, "__group").groupBy("__group").applyInArrow(fill, _SCHEMA)


def write_token_matrices(docs: DataFrame, path: str, **options) -> None:
    """Store the matrices of all documents as a new Parquet folder at `path`, which must not exist."""
    token_matrices(docs, **options).write.parquet(path)


def build_token_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table documents as packed token matrices."""
    return token_matrices(spark.read.parquet(f"{source_dir}/documents.parquet"))
