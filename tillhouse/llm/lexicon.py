"""A minimal acyclic transducer: distinct words in, lists of numbers out.

Words share their beginnings and, where the same endings are possible, their
endings. A transition tells how many words come before those behind it, so the
sum along a word is its rank, and the rank finds its list. All states lie in a few
flat arrays of one file. Tasks on a machine map that file into memory together.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillhouse.llm.words import text_bytes

ARRAYS = ("transitions", "targets", "earlier", "final", "offsets", "outputs")


def minimal_states(words: Sequence[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States (is a word's end, transitions) for sorted distinct words; targets come before, the start comes last."""
    known: dict[tuple, int] = {}
    line: list[list] = [[False, []]]  # the states of the last word, not yet shared

    def close(length: int) -> None:
        while len(line) > length:
            final, transitions = line.pop()
            number = known.setdefault((final, tuple(transitions)), len(known))
            if line:
                line[-1][1][-1] = (line[-1][1][-1][0], number)

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared + 1)
        for byte in word[shared:]:
            line[-1][1].append((byte, -1))
            line.append([False, []])
        line[-1][0], last = True, word
    close(0)
    return list(known)


def write_lexicon(path: str, entries: dict[str, Sequence[int]]) -> None:
    """Compiles the words and their lists into a file."""
    words = sorted((word.encode(), numbers) for word, numbers in entries.items())
    states = minimal_states([word for word, _ in words])
    sizes, rows = np.zeros(len(states), np.int64), []
    for number, (final, transitions) in enumerate(states):
        count = int(final)
        for byte, target in transitions:
            rows.append((number << 8 | byte, target, count))
            count += int(sizes[target])
        sizes[number] = count
    transitions = np.array(sorted(rows), np.int64).reshape(-1, 3)
    arrays = (
        transitions[:, 0], transitions[:, 1], transitions[:, 2], np.array([final for final, _ in states], np.int64),
        np.cumsum([0, *(len(numbers) for _, numbers in words)]), np.array([x for _, numbers in words for x in numbers], np.int64),
    )
    table = pa.table({name: pa.array([values], pa.list_(pa.int64())) for name, values in zip(ARRAYS, arrays)})
    with pa.ipc.new_file(path, table.schema) as out:
        out.write(table)


class Lexicon:
    def __init__(self, path: str) -> None:
        table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        arrays = {name: table[name].chunk(0).flatten().to_numpy() for name in ARRAYS}
        self.transitions, self.targets, self.earlier, self.final = (arrays[name] for name in ARRAYS[:4])
        self.lists = pa.ListArray.from_arrays(pa.array(arrays["offsets"], pa.int32()), pa.array(arrays["outputs"], pa.int32()))

    def ranks(self, words: pa.Array) -> np.ndarray:
        """The rank of each word among those of the lexicon, -1 for others. All words take their next step together."""
        data, offsets = text_bytes(words)
        lengths = np.diff(offsets)
        out = np.full(len(words), -1)
        going = np.arange(len(words))
        state, rank = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        for place in range(int(lengths.max(initial=0)) + 1):
            ended = lengths[going] == place
            here = ended & (self.final[state] == 1)
            out[going[here]] = rank[here]
            going, state, rank = going[~ended], state[~ended], rank[~ended]
            wanted = state << 8 | data[offsets[going] + place]
            found = np.minimum(np.searchsorted(self.transitions, wanted), max(len(self.transitions) - 1, 0))
            known = self.transitions[found] == wanted if len(self.transitions) else np.zeros(len(wanted), bool)
            going, found = going[known], found[known]
            state, rank = self.targets[found], rank[known] + self.earlier[found]
            if not len(going):
                break
        return out
