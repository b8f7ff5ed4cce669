"""One shard of one level of an Elias-Fano n-gram trie (Pibiri and Venturini, 2017), and its file format.

An entry consists of a context (a node in the parent level) and the symbol that follows it. Entries are sorted, so
the pointers to each context's range are monotone. Symbols are offset by the end of the previous range, which makes
them monotone too, and an entry is found by a successor search from that offset.
"""

import re
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from starwright.llm.arrays import sizes_to_offsets, runs
from starwright.llm.elias_fano import EliasFano

_FILE_SCHEMA = pa.schema(
    [
        ("low_bits", pa.int8()),
        ("lower", pa.large_binary()),
        ("upper", pa.large_binary()),
    ]
)


@dataclass(frozen=True)
class TrieLevel:
    """Trie entries with their cumulative counts and one-byte quantised probabilities."""

    contexts: EliasFano
    pointers: EliasFano
    symbols: EliasFano
    count_totals: EliasFano
    codes: np.ndarray

    @classmethod
    def of(
        cls,
        contexts: np.ndarray,
        symbols: np.ndarray,
        counts: np.ndarray,
        codes: np.ndarray,
    ) -> "TrieLevel":
        """Encode distinct entries that are sorted by context and symbol. Counts or codes may be left empty."""
        starts, sizes = runs(contexts)
        bases = sizes_to_offsets(symbols[starts + sizes - 1] + 1)[:-1]
        sequences = (
            contexts[starts],
            sizes_to_offsets(sizes),
            np.repeat(bases, sizes) + symbols,
            sizes_to_offsets(counts),
        )
        return cls(*map(EliasFano.of, sequences), codes)

    def find(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the index of each entry, or -1 if it is missing. A run of equal contexts is looked up once."""
        starts, sizes = runs(contexts)
        ranks, context_found = self.contexts.successor(contexts[starts])
        range_starts = self.pointers[ranks]
        range_ends = self.pointers[ranks + context_found]
        bases = np.zeros(len(range_starts), np.int64)
        bases[range_starts > 0] = self.symbols[range_starts[range_starts > 0] - 1] + 1
        indexes, symbol_found = self.symbols.successor(
            np.repeat(bases, sizes) + symbols
        )
        return np.where(
            symbol_found & (indexes < np.repeat(range_ends, sizes)), indexes, -1
        )

    def counts(self, indexes: np.ndarray) -> np.ndarray:
        """Return the counts of the entries at the given indexes."""
        return self.count_totals[indexes + 1] - self.count_totals[indexes]

    def save(self, location: str) -> None:
        """Write an Arrow file atomically, so that a retried task can safely overwrite it."""
        sequences = self.contexts, self.pointers, self.symbols, self.count_totals
        rows = [
            (sequence.low_bits, sequence.lower.tobytes(), sequence.upper.tobytes())
            for sequence in sequences
        ]
        table = pa.table(
            list(zip(*rows, (8, self.codes.tobytes(), b""))), schema=_FILE_SCHEMA
        )
        file_system, path = _resolve_filesystem(location)
        temp_path = f"{path}.{uuid4().hex}.pending"
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, _FILE_SCHEMA
        ) as writer:
            writer.write_table(table)
        file_system.move(temp_path, path)

    @classmethod
    def open(cls, location: str) -> "TrieLevel":
        """Memory-map the file if its file system is mounted locally; otherwise read it into memory."""
        file_system, path = _resolve_filesystem(location)
        with file_system.open_input_file(path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        *sequences, codes = (
            EliasFano(
                low_bits.as_py(),
                *(np.frombuffer(part.as_buffer(), np.uint8) for part in parts),
            )
            for low_bits, *parts in zip(*batch.columns)
        )
        return cls(*sequences, codes.lower)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if location.startswith(("file:", "/")):
        return LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    # Normalize Hadoop's s3a and s3n schemes, because Arrow only recognizes s3.
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
