"""Probabilistic automata inferred from examples by state merging (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END = "$"


@dataclass(frozen=True)
class Automaton:
    """Per-state mappings from symbol to (log probability, next state). The initial state is 0."""

    states: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, symbols: str) -> float:
        """Return the log probability of this exact string, or -inf if it cannot be generated."""
        total, state = 0.0, 0
        for symbol in symbols + END:
            if symbol not in self.states[state]:
                return -math.inf
            log_prob, state = self.states[state][symbol]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    following: dict[str, _State] = field(default_factory=dict)


def _are_compatible(examples: Iterable[str], significance: float = 1e-3) -> Automaton:
    """Infer an automaton by building a prefix tree of `examples` and merging compatible states.

    Frontier states are visited most frequent first. Each is merged into the first red (finalized)
    state that is compatible under a Hoeffding test at the given `significance`. If there is none,
    it is promoted to red.
    """
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.following.get(symbol) or state.following.setdefault(
                symbol, _State()
            )
        state.counts[END] += 1

    red_states = {root: 0}
    while frontier := [
        (parent, symbol)
        for parent in red_states
        for symbol, child in parent.following.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.following[symbol]
        target = next(
            (red for red in red_states if _merge_states(red, state, significance)), None
        )
        if target:
            parent.following[symbol] = target
            _fold(target, state)
        else:
            red_states[state] = len(red_states)

    def build_transitions(state: _State) -> dict[str, tuple[float, int]]:
        total = state.counts.total()
        return {
            symbol: (
                math.log(count / total),
                red_states[state.following.get(symbol, root)],
            )
            for symbol, count in state.counts.items()
        }

    return Automaton([build_transitions(state) for state in red_states])


def _merge_states(red_state: _State, candidate: _State, significance: float) -> bool:
    """Return whether symbol frequencies agree within the Hoeffding bound, descendants included."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(red_state, candidate)]
    while stack:
        left, right = stack.pop()
        m, n = left.counts.total(), right.counts.total()
        tolerance = bound_factor * (m**-0.5 + n**-0.5)
        for symbol in left.counts.keys() | right.counts.keys():
            if abs(left.counts[symbol] / m - right.counts[symbol] / n) > tolerance:
                return False
            if symbol in left.following and symbol in right.following:
                stack.append((left.following[symbol], right.following[symbol]))
    return True


def _fold(red_state: _State, candidate: _State) -> None:
    """Merge the counts and transitions of the subtree at `candidate` into `red_state`."""
    stack = [(red_state, candidate)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.following.items():
            if target.following.setdefault(symbol, child) is not child:
                stack.append((target.following[symbol], child))
