"""Infer a string format from examples as a probabilistic finite automaton.

Implements ALERGIA (Carrasco and Oncina, ICGI 1994). The examples form a prefix tree with frequency
counts. Starting from the root, each candidate state is merged into a retained state whose suffix
distribution is indistinguishable under a Hoeffding test, or is retained if there is none. A fixed
prefix remains a chain of states, while a run of random characters collapses into a loop.
"""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass, field

END_SYMBOL = ""
SIGNIFICANCE = 0.001

# Total pseudocount per state, spread over the alphabet so unseen symbols have nonzero probability.
_SMOOTHING = 0.5
_ALPHABET_SIZE = len(string.printable)


@dataclass(eq=False, slots=True)
class _State:
    counts: dict[str, int] = field(default_factory=dict)
    successors: dict[str, "_State"] = field(default_factory=dict)
    visits: int = 0

    def observe(self, symbol: str, count: int = 1) -> None:
        self.counts[symbol] = self.counts.get(symbol, 0) + count
        self.visits += count

    def share(self, symbol: str) -> float:
        return self.counts.get(symbol, 0) / self.visits


@dataclass(frozen=True)
class Automaton:
    """A transition table of (log2 probability, next state) per symbol, including ``END_SYMBOL``.

    State 0 is the initial state. A symbol with no transition gets the state's ``unseen`` log2
    probability and leaves the state unchanged.
    """

    moves: list[dict[str, tuple[float, int]]]
    unseen: list[float]

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability that the automaton generates exactly ``text``."""
        total, state = 0.0, 0
        for symbol in (*text, END_SYMBOL):
            log_prob, state = self.moves[state].get(symbol) or (
                self.unseen[state],
                state,
            )
            total += log_prob
        return total


def infer_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Learn an automaton from strings. A lower ``significance`` merges more states."""
    retained_states = [_build_prefix_tree(sorted(examples))]
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := _frontier_transitions(retained_states):
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.successors[symbol]
        compatible_states = [
            other
            for other in retained_states
            if _are_compatible(other, state, hoeffding_factor)
        ]
        if not compatible_states:
            retained_states.append(state)
            continue
        # A low-count state is compatible with every state, so choose by maximum likelihood.
        merge_target = max(
            compatible_states, key=lambda other: _log_likelihood(other, state)
        )
        parent.successors[symbol] = merge_target
        _merge_subtree(state, merge_target)

    state_ids = {state: state_id for state_id, state in enumerate(retained_states)}
    transitions = [
        {
            s: (_log_probability(state, s), state_ids[state.successors.get(s, state)])
            for s in state.counts
        }
        for state in retained_states
    ]
    return Automaton(
        transitions, [_log_probability(state, None) for state in retained_states]
    )


def _build_prefix_tree(examples: list[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.observe(symbol)
            state = state.successors.setdefault(symbol, _State())
        state.observe(END_SYMBOL)
    return root


def _frontier_transitions(retained_states: list[_State]) -> list[tuple[_State, str]]:
    """Return the transitions from retained states to unprocessed candidate states."""
    retained_set = set(retained_states)
    return [
        (state, symbol)
        for state in retained_states
        for symbol, successor in state.successors.items()
        if successor not in retained_set
    ]


def _are_compatible(
    retained: _State, candidate: _State, hoeffding_factor: float
) -> bool:
    stack = [(retained, candidate)]
    while stack:
        left, right = stack.pop()
        tolerance = hoeffding_factor * (left.visits**-0.5 + right.visits**-0.5)
        if tolerance >= 1:
            continue
        for symbol in left.counts.keys() | right.counts.keys():
            if abs(left.share(symbol) - right.share(symbol)) > tolerance:
                return False
        common_symbols = left.successors.keys() & right.successors.keys()
        stack += [
            (left.successors[symbol], right.successors[symbol])
            for symbol in common_symbols
        ]
    return True


def _merge_subtree(subtree: _State, merge_target: _State) -> None:
    """Add a subtree's counts to the states reached by the same symbols from ``merge_target``."""
    stack = [(subtree, merge_target)]
    while stack:
        source, target = stack.pop()
        for symbol, count in source.counts.items():
            target.observe(symbol, count)
        for symbol, successor in source.successors.items():
            if symbol in target.successors:
                stack.append((successor, target.successors[symbol]))
            else:
                target.successors[symbol] = successor


def _log_likelihood(retained: _State, candidate: _State) -> float:
    return sum(
        count * _log_probability(retained, symbol)
        for symbol, count in candidate.counts.items()
    )


def _log_probability(state: _State, symbol: str | None) -> float:
    smoothed_count = state.counts.get(symbol, 0) + _SMOOTHING / _ALPHABET_SIZE
    return math.log2(smoothed_count / (state.visits + _SMOOTHING))
