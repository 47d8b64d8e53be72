"""A memory-mappable, minimal acyclic finite-state transducer (FST) from words to id sequences.

Each arc consumes one byte and emits zero or more ids. Ids are emitted as soon as the input prefix
determines them, and equivalent states are merged, so words share both prefixes and suffixes
(Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers").
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.batches import take_and_concat, lengths_to_offsets

# End-of-word sentinel. This byte never occurs in UTF-8, so no terminated word prefixes another.
END = b"\xff"


@dataclass(frozen=True)
class Transducer:
    """An FST whose arcs are stored in three parallel arrays, sorted by `state * 256 + byte`.

    The start state has the highest state id.
    """

    keys: np.ndarray
    targets: np.ndarray
    outputs: pa.ListArray

    @classmethod
    def compile(cls, entries: Mapping[str, Sequence[int]]) -> "Transducer":
        """Build the minimal transducer that maps exactly the given words to their ids."""
        state_registry: dict[tuple, int] = {(): 0}

        def build_state(
            group: list[tuple[bytes, tuple]], depth: int, n_emitted: int
        ) -> int:
            outgoing_arcs = []
            for byte, subgroup in groupby(group, lambda entry: entry[0][depth]):
                subgroup = list(subgroup)
                output_prefix = (
                    commonprefix([ids for _, ids in subgroup])
                    if subgroup[1:]
                    else subgroup[0][1]
                )
                target = (
                    0
                    if byte == END[0]
                    else build_state(subgroup, depth + 1, len(output_prefix))
                )
                outgoing_arcs.append((byte, target, output_prefix[n_emitted:]))
            return state_registry.setdefault(tuple(outgoing_arcs), len(state_registry))

        build_state(
            sorted((word.encode() + END, tuple(ids)) for word, ids in entries.items()),
            0,
            0,
        )
        arcs = [
            (state, *arc)
            for outgoing_arcs, state in state_registry.items()
            for arc in outgoing_arcs
        ]
        return cls(
            np.array([state * 256 + byte for state, byte, _, _ in arcs], np.int64),
            np.array([target for _, _, target, _ in arcs], np.int64),
            pa.array([ids for _, _, _, ids in arcs], pa.list_(pa.int32())),
        )

    @classmethod
    def memory_map(cls, path: str) -> "Transducer":
        """Memory-map a `to_bytes` file without copying. Processes on one host share its pages."""
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(arcs["key"].to_numpy(), arcs["target"].to_numpy(), arcs["output"])

    def to_bytes(self) -> bytes:
        """Serialize the arcs as an uncompressed Arrow IPC file."""
        arcs = pa.record_batch(
            {"key": self.keys, "target": self.targets, "output": self.outputs}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, arcs.schema) as writer:
            writer.write_batch(arcs)
        return sink.getvalue().to_pybytes()

    @property
    def n_states(self) -> int:
        return int(self.keys[-1]) // 256 + 1 if len(self.keys) else 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a boolean mask of the known words and the id sequences for those words.

        The lookup is vectorized, advancing all words by one byte per iteration.
        """
        byte_lengths = pc.binary_length(words).to_numpy() + 1
        input_bytes = np.frombuffer(
            END.join([*words.cast(pa.binary()).to_pylist(), b""]), np.uint8
        )
        traversed_arcs = np.zeros(len(input_bytes), np.int64)
        is_known = np.zeros(len(words), bool)

        word_indices = np.arange(len(words) if len(self.keys) else 0)
        positions = lengths_to_offsets(byte_lengths)[word_indices]
        states = np.full(len(word_indices), self.n_states - 1)
        while len(word_indices):
            current_bytes = input_bytes[positions]
            lookup_keys = states * 256 + current_bytes
            arc_indices = np.searchsorted(self.keys[:-1], lookup_keys)
            has_arc = self.keys[arc_indices] == lookup_keys
            traversed_arcs[positions] = arc_indices
            is_known[word_indices[has_arc & (current_bytes == END[0])]] = True
            is_active = has_arc & (current_bytes != END[0])
            word_indices = word_indices[is_active]
            positions = positions[is_active] + 1
            states = self.targets[arc_indices[is_active]]
        return is_known, take_and_concat(
            self.outputs,
            traversed_arcs[np.repeat(is_known, byte_lengths)],
            byte_lengths[is_known],
        )
