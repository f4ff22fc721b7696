"""Working on many texts at once inside a task: Arrow batches of bounded size, and their words as NumPy arrays."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
WHITESPACE_BYTES = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _split_batch(
    batch: pa.RecordBatch | pa.Array, max_bytes: int
) -> Iterator[pa.RecordBatch | pa.Array]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from _split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def map_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute`, which returns columns by name, to slices of at most `max_bytes` or of a single row."""
    columns = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _split_batch(batch, max_bytes):
                yield pa.RecordBatch.from_pydict(compute(part), arrow_schema)
            # Workers are reused, and would otherwise hold their peak for the rest of the application.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, columns)


def apply_batch_predicate(
    values: Column, flag: Callable[[pa.Array], pa.Array], max_bytes: int = SLICE_BYTES
) -> Column:
    """A condition that `flag` decides for slices of one column, so that the other columns stay in the JVM."""

    @F.arrow_udf("boolean")
    def flagged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(flag, _split_batch(batch, max_bytes))
            pa.default_memory_pool().release_unused()

    return flagged(values)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between which each text lies."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets between which groups of these sizes lie when put end to end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes put end to end, each element's group and its index within the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def find_true_runs(flags: np.ndarray) -> np.ndarray:
    """The start and exclusive end of each run of true values, a run per row."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one. The shifts and factors are those of the SplitMix64 generator."""
    mixed = values >> 30
    mixed ^= values
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def window_fingerprints(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit fingerprint of every `width` consecutive values, by the position of the first."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        fingerprints = mix64(fingerprints[:-step]) + fingerprints[step:]
        covered += step
    return mix64(fingerprints + np.uint64(width))


class TokenizedTexts:
    """The words of many texts, with A to Z in lower case. Text i has the words `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE_BYTES):
        data, offsets = to_utf8_buffer(texts)
        self._bytes = data.tobytes().lower()
        self._in_word = np.frombuffer(
            self._bytes.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = self._in_word[:-1] & self._in_word[1:]
        joined[offsets] = False
        self._starts = np.flatnonzero(self._in_word & ~joined[:-1])
        self._lengths = np.flatnonzero(self._in_word & ~joined[1:]) + 1 - self._starts
        self.bounds = np.searchsorted(self._starts, offsets)

    def spellings(self) -> pa.Array:
        """Every word's bytes."""
        letters = np.frombuffer(self._bytes, np.uint8)[self._in_word]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self._lengths)),
            pa.py_buffer(letters),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)

    def fingerprints(self) -> np.ndarray:
        """A 64-bit fingerprint of every word, which is read eight bytes at a time."""
        eight_bytes_at = np.ndarray(
            len(self._bytes) + 1, "<u8", self._bytes + bytes(8), strides=(1,)
        )

        def mixed(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = eight_bytes_at[starts] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            return mix64(mix64(chunks) + remaining.view(np.uint64))

        fingerprints = mixed(self._starts, self._lengths)
        longer = np.flatnonzero(self._lengths > 8)
        owner, index = counts_to_group_indices((self._lengths[longer] - 1) >> 3)
        word, read = longer[owner], 8 * index + 8
        np.add.at(
            fingerprints,
            word,
            mixed(self._starts[word] + read, self._lengths[word] - read),
        )
        return fingerprints
