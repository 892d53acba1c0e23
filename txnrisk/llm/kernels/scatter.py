"""Scatter-add kernels for counts and sums in tables that are much larger than the CPU caches.

Random access to such a table costs more than the addition itself, so updates are sorted or applied to whole rows.
A slot is an index into the flattened table.
"""

from __future__ import annotations

import numpy as np

from txnrisk.llm.kernels.ragged import fixed_size_slices
from txnrisk.ml.batches import register_pickle_by_value

# Chunk sizes, in rows and in scalar values, that stay in the CPU cache between array operations.
CACHED_ROWS = 1024
CACHED_VALUES = 8192

# Two cache lines, which CPUs fetch together.
_ALIGNMENT_BYTES = 128
_SLOTS_SORTED_TOGETHER = 1 << 21
# Flush single-precision partial sums after this many input rows, so rounding error does not grow with the input.
_RECENT_VALUES = 1 << 19


class SlotCounter:
    """Counts the occurrences of each slot."""

    def __init__(self, rows: int, columns: int) -> None:
        self._counts = np.zeros((rows, columns), np.uint32)
        self._waiting = np.empty(
            _SLOTS_SORTED_TOGETHER, np.min_scalar_type(rows * columns)
        )
        self._size = 0

    def add(self, slots: np.ndarray) -> None:
        for chunk in fixed_size_slices(slots.size, len(self._waiting)):
            new_slots = slots.ravel()[chunk]
            if self._size + len(new_slots) > len(self._waiting):
                self._settle()
            self._waiting[self._size : self._size + len(new_slots)] = new_slots
            self._size += len(new_slots)

    def add_columns(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Increment column ``columns[i]`` in each of ``rows[:, i]``."""
        self.add(rows * self._counts.shape[1] + columns)

    def counts(self) -> np.ndarray:
        self._settle()
        return self._counts

    def _settle(self) -> None:
        slots, self._size = self._waiting[: self._size], 0
        slots.sort()
        for chunk in fixed_size_slices(len(slots), CACHED_VALUES):
            np.add.at(self._counts.ravel(), slots[chunk], np.uint32(1))


class ScatterAccumulator:
    """Accumulates double-precision sums, with a scatter-add method for each access pattern."""

    def __init__(self, rows: int, columns: int) -> None:
        self._sums = np.zeros((rows, columns))
        self._recent = aligned_zeros(rows, columns)
        self._recent_values = 0
        self._fetched = aligned_zeros(CACHED_ROWS, columns)

    def add(self, slots: np.ndarray, values: np.ndarray) -> None:
        """Add ``values[i]`` to each of ``slots[:, i]``."""
        values = values.astype(np.float64).ravel()
        for target_slots in slots:
            np.add.at(self._sums.ravel(), target_slots.ravel(), values)

    def add_repeated_rows(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Add the row ``values[i]`` to each of ``rows[:, i]``. Optimised for many duplicate row indices."""
        # Viewing the data as complex numbers adds two columns per operation.
        scatter_add_rows(
            self._sums.view(np.complex128), rows, values.view(np.complex64)
        )

    def add_scattered_rows(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Add the row ``values[i]`` to each of ``rows[:, i]``. Optimised for few duplicate row indices."""
        row_dtype = np.dtype((np.void, self._recent.strides[0]))
        table = self._recent.view(row_dtype)
        for chunk in fixed_size_slices(len(values), CACHED_ROWS):
            updates = values[chunk]
            sums = self._fetched[: len(updates)]
            for target_rows in rows[:, chunk]:
                self._recent.take(target_rows, axis=0, out=sums, mode="clip")
                sums += updates
                table.put(target_rows, sums.view(row_dtype))
        overwritten_rows, value_indices = _find_overwritten_rows(rows, len(table))
        self.add_repeated_rows(
            overwritten_rows[None], values.take(value_indices, axis=0)
        )
        self._recent_values += len(values)
        if self._recent_values >= _RECENT_VALUES:
            self._settle()

    def sums(self) -> np.ndarray:
        self._settle()
        return self._sums

    def _settle(self) -> None:
        if self._recent_values:
            self._sums += self._recent
            self._recent.fill(0)
        self._recent_values = 0


def scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add the row ``values[i]`` to each of ``table[rows[:, i]]``. Uses flat arrays, which are much faster in NumPy."""
    width = table.shape[1]
    columns = np.tile(np.arange(width), min(len(values), CACHED_ROWS))
    for chunk in fixed_size_slices(len(values), CACHED_ROWS):
        updates = values[chunk].astype(table.dtype).ravel()
        for starts in rows[:, chunk] * width:
            slots = starts.repeat(width)
            slots += columns[: len(slots)]
            np.add.at(table.ravel(), slots, updates)


def align_to_cache_lines(table: np.ndarray) -> np.ndarray:
    """Return the single-precision ``table``, copied to aligned memory if needed so its rows span fewer cache lines."""
    if table.ctypes.data % _ALIGNMENT_BYTES == 0:
        return table
    aligned = aligned_zeros(*table.shape)
    aligned[:] = table
    return aligned


def aligned_zeros(rows: int, columns: int) -> np.ndarray:
    num_bytes = rows * columns * np.dtype(np.float32).itemsize
    buffer = np.zeros(num_bytes + _ALIGNMENT_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _ALIGNMENT_BYTES :][:num_bytes]
        .view(np.float32)
        .reshape(rows, columns)
    )


def _find_overwritten_rows(
    rows: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and value indices of updates lost because ``put`` keeps only the last write to each row."""
    bits = (CACHED_ROWS - 1).bit_length()
    overwritten_rows = []
    value_indices = []
    for chunk in fixed_size_slices(rows.shape[1], CACHED_ROWS):
        keys = rows[:, chunk].astype(np.min_scalar_type(num_rows << bits)) << bits
        keys |= np.arange(keys.shape[1], dtype=keys.dtype)
        keys.sort()
        keys = keys[:, :-1][keys[:, :-1] ^ keys[:, 1:] < 1 << bits].astype(np.int64)
        overwritten_rows.append(keys >> bits)
        value_indices.append(chunk.start + (keys & (1 << bits) - 1))
    return np.concatenate(overwritten_rows), np.concatenate(value_indices)


register_pickle_by_value(__name__)
