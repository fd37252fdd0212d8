"""Infer probabilistic automata from example strings by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). The examples form a prefix tree with counts. From
the root outwards, a state is merged into an earlier one if their suffix distributions are
indistinguishable under the Hoeffding bound. Fixed parts of a format remain chains of states, while
random parts collapse into loops.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END = ""


@dataclass(frozen=True)
class Automaton:
    """Transition table from state and symbol to (log2 probability, next state), starting at 0."""

    states: tuple[dict[str, tuple[float, int]], ...]

    @property
    def prefix(self) -> str:
        """The common prefix of all strings the automaton generates."""
        prefix, state = "", self.states[0]
        while len(state) == 1 and END not in state:
            ((symbol, (_, next_state)),) = state.items()
            prefix = prefix + symbol
            state = self.states[next_state]
        return prefix

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability that the automaton generates ``text``."""
        total, state = 0.0, 0
        for symbol in (*text, END):
            if symbol not in self.states[state]:
                return -math.inf
            log_prob, state = self.states[state][symbol]
            total += log_prob
        return total


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton. A lower ``significance`` merges more states and accepts more strings."""
    retained = [_build_prefix_tree(examples)]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, symbol)
        for state in retained
        for symbol in state.next
        if state.next[symbol] not in retained
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.next[symbol]
        # A low-count state is compatible with any state, so try its parent, the likeliest, first.
        candidates = (parent, *reversed(retained))
        if target := next(
            (
                candidate
                for candidate in candidates
                if _are_compatible(candidate, state, tolerance)
            ),
            None,
        ):
            parent.next[symbol] = target
            _merge_subtree(state, target)
        else:
            retained.append(state)
    return Automaton(tuple(_build_transitions(state, retained) for state in retained))


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    next: dict[str, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.next:
                state.next[symbol] = _State()
            state = state.next[symbol]
        state.counts[END] += 1
    return root


def _are_compatible(candidate: _State, subtree: _State, tolerance: float) -> bool:
    stack = [(candidate, subtree)]
    while stack:
        first, second = stack.pop()
        first_total = first.counts.total()
        second_total = second.counts.total()
        bound = tolerance * (first_total**-0.5 + second_total**-0.5)
        if bound >= 1:
            continue
        for symbol in first.counts.keys() | second.counts.keys():
            difference = (
                first.counts[symbol] / first_total
                - second.counts[symbol] / second_total
            )
            if abs(difference) > bound:
                return False
        stack += [
            (first.next[sym], second.next[sym])
            for sym in second.next
            if sym in first.next
        ]
    return True


def _merge_subtree(subtree: _State, destination: _State) -> None:
    stack = [(subtree, destination)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if symbol in target.next:
                stack.append((child, target.next[symbol]))
            else:
                target.next[symbol] = child


def _build_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[float, int]]:
    total = state.counts.total()
    return {
        symbol: (math.log2(count / total), states.index(state.next.get(symbol, state)))
        for symbol, count in state.counts.items()
    }
