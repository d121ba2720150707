"""Probabilistic automata for credential formats, learned by ALERGIA (Carrasco and Oncina, ICGI 1994)."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

# Credential characters, grouped into classes that generators usually sample from uniformly.
CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# A symbol is an index into the alphabet. Any other byte maps to the end-of-string symbol.
END = len(ALPHABET)
NUM_SYMBOLS = END + 1
BYTE_TO_SYMBOL = bytes(ALPHABET.find(chr(byte)) % NUM_SYMBOLS for byte in range(256))

_SYMBOL_TO_CLASS = [
    class_id for class_id, chars in enumerate([*CHARACTER_CLASSES, " "]) for _ in chars
]

# Probability mass that each state reserves for symbols from unseen classes.
_SMOOTHING_EPSILON = 1e-4


def to_symbols(value: str) -> bytes:
    return value.encode().translate(BYTE_TO_SYMBOL) + bytes([END])


@dataclass(eq=False)
class _State:
    """A state and its observed symbol counts. Its subtree of the prefix tree is built lazily."""

    counts: Counter[int] = field(default_factory=Counter)
    unplaced: list[memoryview] = field(default_factory=list)
    placed: dict[int, _State] = field(default_factory=dict)

    def add(self, suffix: memoryview) -> None:
        self.counts[suffix[0]] += 1
        if len(suffix) > 1:
            self.unplaced.append(suffix)

    def successors(self) -> dict[int, _State]:
        while self.unplaced:
            suffix = self.unplaced.pop()
            if suffix[0] not in self.placed:
                self.placed[suffix[0]] = _State()
            self.placed[suffix[0]].add(suffix[1:])
        return self.placed

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the relative frequency of each symbol and of each symbol class."""
        freqs = np.zeros(NUM_SYMBOLS)
        freqs[list(self.counts)] = list(self.counts.values())
        freqs /= freqs.sum()
        return freqs, np.bincount(_SYMBOL_TO_CLASS, freqs)


@dataclass(frozen=True)
class Automaton:
    """Transition and log probability tables, indexed by state and symbol. State 0 is the initial state."""

    transitions: list[list[int]]
    log_probabilities: list[list[float]]

    @classmethod
    def learn(cls, examples: Iterable[str], significance: float = 0.05) -> Automaton:
        """Learn a compact automaton from the examples' prefix tree by red-blue state merging.

        The most frequent frontier (blue) state is merged into the closest finalized (red) state that
        is compatible under a Hoeffding test at level `significance`. If there is none, it is promoted
        to red. A fixed prefix thus becomes a chain of states, and a random body becomes a loop.
        """
        red_states = [_State()]
        for example in examples:
            red_states[0].add(memoryview(to_symbols(example)))
        # Apply a Bonferroni correction, since every symbol class is tested.
        tolerance = math.sqrt(math.log(2 * len(CHARACTER_CLASSES) / significance) / 2)
        while frontier := _get_frontier_edges(red_states):
            parent, symbol, state = max(
                frontier, key=lambda edge: edge[2].counts.total()
            )
            suffixes = _get_suffixes(state)
            compatible = [
                other
                for other in reversed(red_states)
                if _are_compatible(other, state, tolerance)
            ]
            if not compatible:
                red_states.append(state)
                continue
            parent.placed[symbol] = min(
                compatible, key=lambda other: _state_distance(other, state)
            )
            for suffix in suffixes:
                parent.placed[symbol].add(suffix)
        return cls(
            [_build_transitions(state, red_states) for state in red_states],
            list(map(_smooth_distribution, red_states)),
        )

    def log_likelihood(self, symbols: bytes) -> float:
        state, total = 0, 0.0
        for symbol in symbols:
            total += self.log_probabilities[state][symbol]
            state = self.transitions[state][symbol]
        return total

    @classmethod
    def of_pairs(cls, bigram_counts: np.ndarray, noise: float = 0.05) -> Automaton:
        """Build a first-order Markov chain from symbol bigram counts, mixed with uniform `noise`."""
        counts = (
            np.roll(bigram_counts.reshape(NUM_SYMBOLS, NUM_SYMBOLS), 1, axis=0)
            + 1 / NUM_SYMBOLS
        )
        probs = (1 - noise) * counts / counts.sum(
            axis=1, keepdims=True
        ) + noise / NUM_SYMBOLS
        return cls(
            [[(symbol + 1) % NUM_SYMBOLS for symbol in range(NUM_SYMBOLS)]]
            * NUM_SYMBOLS,
            np.log(probs).tolist(),
        )


def _get_frontier_edges(red_states: list[_State]) -> list[tuple[_State, int, _State]]:
    """Propagate pending suffixes through the red states, then return the edges from red to blue states."""
    while pending := [state for state in red_states if state.unplaced]:
        for state in pending:
            state.successors()
    red_set = set(red_states)
    edges = (
        (parent, symbol, state)
        for parent in red_states
        for symbol, state in sorted(parent.placed.items())
    )
    return [edge for edge in edges if edge[2] not in red_set]


def _get_suffixes(state: _State) -> list[memoryview]:
    """Return the remaining suffix of every string that reaches a frontier state."""
    return [
        *state.unplaced,
        *[memoryview(bytes([END]))] * (state.counts.total() - len(state.unplaced)),
    ]


def _are_compatible(red_state: _State, blue_state: _State, tolerance: float) -> bool:
    """Check whether two states, and all successor pairs reached by the same symbols, pass the Hoeffding test."""
    pairs = [(red_state, blue_state)]
    while pairs:
        first, second = pairs.pop()
        bound = tolerance * (
            first.counts.total() ** -0.5 + second.counts.total() ** -0.5
        )
        if bound >= 1:
            continue
        if _state_distance(first, second) > bound:
            return False
        first_next, second_next = _peek_successors(first), _peek_successors(second)
        pairs += [
            (first_next[symbol], second_next[symbol])
            for symbol in first_next.keys() & second_next.keys()
        ]
    return True


def _peek_successors(state: _State) -> dict[int, _State]:
    """Return a state's successors without modifying it, so that non-red states stay unexpanded."""
    return state.placed or _State(unplaced=list(state.unplaced)).successors()


def _state_distance(first: _State, second: _State) -> float:
    return max(np.abs(p - q).max() for p, q in zip(first.shares(), second.shares()))


def _build_transitions(state: _State, red_states: list[_State]) -> list[int]:
    """Map symbols to next states. Unseen symbols back off to the most frequent one in their class, else overall."""
    seen = sorted(state.placed, key=lambda symbol: (state.counts[symbol], symbol))
    targets = {symbol: red_states.index(state.placed[symbol]) for symbol in seen}
    class_targets = {_SYMBOL_TO_CLASS[symbol]: targets[symbol] for symbol in seen}
    fallback = targets[seen[-1]] if seen else red_states.index(state)
    return [
        targets.get(symbol, class_targets.get(_SYMBOL_TO_CLASS[symbol], fallback))
        for symbol in range(NUM_SYMBOLS)
    ]


def _smooth_distribution(state: _State) -> list[float]:
    """Return log probabilities smoothed toward each class's mean, more strongly for states with fewer observations."""
    freqs, class_freqs = state.shares()
    prior = (class_freqs / np.bincount(_SYMBOL_TO_CLASS))[_SYMBOL_TO_CLASS]
    weight = state.counts.total() / (state.counts.total() + len(state.counts) ** 2)
    return np.log(
        (1 - _SMOOTHING_EPSILON) * (weight * freqs + (1 - weight) * prior)
        + _SMOOTHING_EPSILON / NUM_SYMBOLS
    ).tolist()
