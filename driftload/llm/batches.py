"""Working on Arrow batches inside tasks, in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES = 2 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each piece has about ``PIECE_BYTES`` of ``column``, or one longer value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        cuts = np.flatnonzero(
            np.diff(np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def arrow_schema(columns: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(columns) if isinstance(columns, str) else columns
    )


def map_batches(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    columns: StructType | str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain lists or arrays, one for each of ``columns``."""
    schema = arrow_schema(columns)
    return frame.mapInArrow(
        lambda batches: (
            pa.record_batch([*out], schema=schema) for out in work(batches)
        ),
        columns,
    )


def map_texts(
    frame: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    columns: StructType | str,
) -> DataFrame:
    """Apply ``work`` to each piece of a frame with the column ``text``."""
    return map_batches(
        frame, lambda batches: map(work, split_batches(batches)), columns
    )


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """One list per array; there must be one at least."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)]), np.concatenate(rows)
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles; there must be one at least."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(len(lists), -1)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of the half-open ranges, as the number of each one's range and the member itself."""
    sizes = stops - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (stops - np.cumsum(sizes))[owners]


@dataclass(frozen=True)
class Words:
    """The words of some texts, split at ASCII white space.

    Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts)
        # White space at either end of a text leaves an empty part.
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        offsets = np.concatenate(([0], np.cumsum(is_word)))[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
