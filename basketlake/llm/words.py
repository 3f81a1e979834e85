"""Words of a text as 64-bit hashes, made in the JVM so that Python tasks get plain number arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def word_hashes(text: Column) -> Column:
    """One hash per word, in text order; a word is a run of anything but space, tab and line breaks (null: none)."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and where each row starts (with the total as last entry)."""
    starts = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    return values[starts[0]:starts[-1]], (starts - starts[0]).astype(np.int64)


def slices_of(starts: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut rows into consecutive runs of at most ``most`` values each (a longer row stands alone)."""
    cuts, first = [], 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, side="right")) - 1)
        cuts.append((first, last))
        first = last
    return cuts
