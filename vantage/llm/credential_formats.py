"""Probabilistic automata of credential formats, inferred from examples.

The examples form a prefix tree.  States whose next characters and endings
are statistically alike are merged, so the tree becomes a small automaton with
loops that gives any string a likelihood.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

#: Probability that a state leaves for characters it has not seen, spread over the alphabet.
UNSEEN = 0.01
ALPHABET = 70


@dataclass
class State:
    visits: int = 0
    ends: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    to: dict[str, State] = field(default_factory=dict)


def prefix_tree(examples: list[str]) -> State:
    root = State()
    for text in examples:
        node = root
        node.visits += 1
        for c in text:
            node.counts[c] = node.counts.get(c, 0) + 1
            node = node.to.setdefault(c, State())
            node.visits += 1
        node.ends += 1
    return root


def compatible(a: State, b: State, risk: float) -> bool:
    """Whether two states and what follows them may have the same distribution (Hoeffding bounds)."""
    factor = math.sqrt(0.5 * math.log(2 / risk))
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        bound = factor * (a.visits**-0.5 + b.visits**-0.5)
        if abs(a.ends / a.visits - b.ends / b.visits) > bound:
            return False
        for c in a.counts.keys() | b.counts.keys():
            if abs(a.counts.get(c, 0) / a.visits - b.counts.get(c, 0) / b.visits) > bound:
                return False
        pairs += [(a.to[c], b.to[c]) for c in a.to.keys() & b.to.keys()]
    return True


def fold(into: State, tree: State) -> None:
    """Add the counts of a subtree to a state and what follows it."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.visits += b.visits
        a.ends += b.ends
        for c, n in b.counts.items():
            a.counts[c] = a.counts.get(c, 0) + n
            if c in a.to:
                pairs.append((a.to[c], b.to[c]))
            else:
                a.to[c] = b.to[c]


@dataclass
class Automaton:
    """A merged automaton; ``least`` is the mean log-likelihood that nearly all examples reach."""

    states: list[tuple[float, dict[str, tuple[float, int]]]]
    least: float = 0.0

    def likelihood(self, text: str) -> float:
        """Mean log-likelihood per character, the end included."""
        total, at, unseen = 0.0, 0, math.log(UNSEEN / ALPHABET)
        for c in text:
            step = self.states[at][1].get(c)
            if step is None:
                total += unseen
            else:
                total += step[0]
                at = step[1]
        return (total + self.states[at][0]) / (len(text) + 1)


def infer(examples: list[str], risk: float = 0.05) -> Automaton:
    """Merge the examples' prefix tree state by state, the most visited first."""
    root = prefix_tree(examples)
    fixed = [root]
    while True:
        known = set(map(id, fixed))
        edge = [(s.to[c].visits, c, i) for i, s in enumerate(fixed) for c in s.to if id(s.to[c]) not in known]
        if not edge:
            break
        _, c, i = max(edge)
        new = fixed[i].to[c]
        same = next((s for s in fixed if compatible(s, new, risk)), None)
        if same is None:
            fixed.append(new)
        else:
            fixed[i].to[c] = same
            fold(same, new)
    number = {id(s): i for i, s in enumerate(fixed)}
    states = []
    for s in fixed:
        share = lambda n: math.log((1 - UNSEEN) * n / s.visits) if n else math.log(UNSEEN / ALPHABET)
        states.append((share(s.ends), {c: (share(n), number[id(s.to[c])]) for c, n in s.counts.items()}))
    automaton = Automaton(states)
    own = sorted(map(automaton.likelihood, examples))
    automaton.least = own[len(own) // 100]
    return automaton
