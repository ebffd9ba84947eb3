"""Run a deterministic token-counting transducer over many input chunks in parallel.

A chunk's entry state depends on all preceding chunks, so each chunk is first reduced to a state map from its possible
entry states to the resulting exit state and token count. State maps compose associatively, which lets a parallel
prefix scan resolve each chunk's actual entry state (Mytkowicz, Musuvathi and Schulte,
"Data-parallel finite-state machines", ASPLOS 2014).
"""

from collections.abc import Callable, Hashable

import numpy as np

# Maps a state and an input symbol to the next state and the number of tokens emitted.
TransitionFunction = Callable[[Hashable, int], tuple[Hashable, int]]

_START_STATE = 0
_SYMBOL_BITS = 21
_COUNT_BITS = 24
_STATE_BITS = 32
_SLOT_BITS = 21
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    """A finite-state transducer whose transition table is compiled lazily from `transition_fn`.

    Each transition maps a packed key (state, symbol) to a packed arc (next state, count). Compiled transitions are
    stored in a dictionary, with recently used ones also held in a direct-mapped cache for vectorized lookups. Both are
    cleared once `max_transitions` is exceeded, which bounds memory without affecting results.
    """

    def __init__(
        self,
        transition_fn: TransitionFunction,
        start: Hashable,
        max_transitions: int = 1_000_000,
    ):
        self._step = transition_fn
        self._start = start
        self._max_transitions = max_transitions
        self._clear()

    def emitted_per_chunk(self, chunks: np.ndarray, lanes: int = 8_192) -> np.ndarray:
        """Return the token count for each row of `chunks`.

        The rows form one continuous input, read from the start state in batches of `lanes` rows.
        """
        state, batch_counts = self._start, []
        for offset in range(0, len(chunks), lanes):
            if len(self._arcs) > self._max_transitions:
                self._clear()
            exit_states, counts = self._scan(
                chunks[offset : offset + lanes], self._number(state)
            )
            state = self._states[exit_states[-1]]
            batch_counts.append(counts)
        return np.concatenate(batch_counts)

    def _scan(
        self, chunks: np.ndarray, entry_state: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Resolve each chunk's actual exit state and token count with a prefix scan."""
        entries, exit_states, counts = self._state_maps(chunks, entry_state)
        # Pointer jumping: `jump` links an entry of one chunk to an entry of the next. Each round composes it with
        # itself, doubling both its span and the prefix of chunks whose actual entry is known.
        jump = np.searchsorted(
            entries, _advance_to_next_chunk(entries, exit_states)
        ).clip(max=len(entries) - 1)
        path = np.zeros(1, np.int64)
        while len(path) < len(chunks):
            path = np.concatenate([path, jump[path]])[: len(chunks)]
            jump = jump[jump]
        return exit_states[path], counts[path]

    def _state_maps(
        self, chunks: np.ndarray, entry_state: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build all state maps as one sorted table of packed (chunk, state) entries, with exit states and counts.

        Each map covers only the start state and the previous chunk's possible exit states. Runs from different states
        converge quickly on typical text, so there are about two entries per chunk.
        """
        frontier = np.arange(len(chunks)) << _STATE_BITS | _START_STATE
        frontier[0] = entry_state
        runs, visited = [], set()
        while len(frontier):
            exit_states, counts = self._run(
                chunks[frontier >> _STATE_BITS], frontier % 2**_STATE_BITS
            )
            runs.append((frontier, exit_states, counts))
            visited.update(frontier.tolist())
            reached = _advance_to_next_chunk(frontier, exit_states)
            frontier = np.fromiter(
                set(reached[reached >> _STATE_BITS < len(chunks)].tolist()) - visited,
                np.int64,
            )
        entries, exit_states, counts = map(np.concatenate, zip(*runs))
        order = np.argsort(entries)
        return entries[order], exit_states[order], counts[order]

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all chunks in lockstep, each from its own entry state."""
        counts = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            arcs = self._look_up(states << _SYMBOL_BITS | symbols)
            states = arcs >> _COUNT_BITS
            counts += arcs & (2**_COUNT_BITS - 1)
        return states, counts

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        cached = self._table.take(slots, axis=0)
        if len(misses := np.flatnonzero(cached[:, 0] != keys)):
            cached[misses, 0] = keys[misses]
            cached[misses, 1] = [self._compile(key) for key in keys[misses].tolist()]
            self._table[slots[misses]] = cached[misses]
        return cached[:, 1]

    def _compile(self, key: int) -> int:
        if (arc := self._arcs.get(key)) is None:
            state_id, symbol = divmod(key, 2**_SYMBOL_BITS)
            next_state, count = self._step(self._states[state_id], symbol)
            arc = self._arcs[key] = self._number(next_state) << _COUNT_BITS | count
        return arc

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _clear(self) -> None:
        self._states, self._numbers, self._arcs = (
            [self._start],
            {self._start: _START_STATE},
            {},
        )
        self._table = np.full((2**_SLOT_BITS, 2), -1, np.int64)


def _advance_to_next_chunk(entries: np.ndarray, states: np.ndarray) -> np.ndarray:
    return ((entries >> _STATE_BITS) + 1) << _STATE_BITS | states
