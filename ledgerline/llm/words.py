"""Words and word shingles of Arrow text columns, as hash arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Python touches each distinct word of a batch once;
everything else runs over whole arrays. Hashes are 64 bits wide and the same in
every process.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Ragged(NamedTuple):
    """Values of all texts in a row; text i owns ``values[starts[i]:starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> Ragged:
    """A hash per word, A-Z lower-cased first. A null text has no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    counts = np.bincount(owner.filter(real).to_numpy(zero_copy_only=False), minlength=len(texts))
    return Ragged(hashes[coded.indices.to_numpy(zero_copy_only=False)], np.append(0, np.cumsum(counts)))


def shingles(words: Ragged, size: int) -> Ragged:
    """A hash per run of ``size`` words, in text order; a shorter text with any word is one run."""
    values, starts = words
    length = np.diff(starts)
    runs = np.where(length >= size, length - size + 1, np.minimum(length, 1))
    firsts = np.append(0, np.cumsum(runs))
    owner = np.repeat(np.arange(len(length)), runs)
    at = starts[owner] + np.arange(firsts[-1]) - firsts[owner]
    width = np.minimum(length, size)[owner]
    out = mix(values[at] + width.astype(np.uint64))
    for k in range(1, size):
        more = width > k
        out[more] = mix(out[more] * np.uint64(0x9E3779B97F4A7C15) + values[at[more] + k])
    return Ragged(out, firsts)


def distinct(items: Ragged) -> Ragged:
    """The distinct values of every text, ascending."""
    parts = [np.unique(items.values[a:b]) for a, b in zip(items.starts[:-1], items.starts[1:])]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return Ragged(np.concatenate(parts) if parts else items.values[:0], np.append(0, np.cumsum(sizes)))
