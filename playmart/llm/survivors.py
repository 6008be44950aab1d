"""Online Viterbi decoding that emits each label as soon as later input cannot change it."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A state transition. Transitions from the same state need distinct, sortable labels."""

    source: int
    target: int
    cost: int
    label: Any


@dataclass(eq=False)
class _Node:
    """A path node, holding the path's last `label` and a backpointer.

    `references` counts the node's children, plus one while it is the tip of a survivor path.
    """

    parent: "_Node | None"
    label: Any
    cost: int
    order: int
    references: int = 1
    children: list["_Node"] = field(default_factory=list)


class SurvivorPaths:
    """The minimum-cost path to each state, stored as a reference-counted tree of backpointers.

    Branches with no surviving descendant are freed immediately. When the root has one reference
    left, all survivors share its child, whose label is then final and is emitted. Memory therefore
    scales with the number of steps over which the survivors diverge, not with the input length.

    Cost ties go to the lexicographically smallest label sequence. Each survivor's `order` ranks its
    full unresolved suffix, so a tie is broken by the first label at which two paths differ, however
    far back that is.
    """

    def __init__(
        self,
        initial_state: int,
        select_viable: Callable[[Mapping[int, int]], Iterable[int]] = iter,
    ):
        """`select_viable` takes per-state costs and returns the states that may be on a best path."""
        self._root = _Node(None, None, cost=0, order=0)
        self._tips = {initial_state: self._root}
        self._viable = select_viable
        self.nodes = 1

    def advance(self, transitions: Iterable[Transition]) -> list:
        """Extend the survivor paths by one step and return the newly finalised labels."""
        best = {}
        for source, target, cost, label in transitions:
            if tip := self._tips.get(source):
                candidate = (tip.cost + cost, tip.order, label, source)
                best[target] = min(best.get(target, candidate), candidate)
        states = self._viable(
            {state: candidate[0] for state, candidate in best.items()}
        )

        tips = {}
        for order, state in enumerate(
            sorted(states, key=lambda state: best[state][1:])
        ):
            cost, _, label, source = best[state]
            parent = self._tips[source]
            tips[state] = _Node(parent, label, cost, order)
            parent.children.append(tips[state])
            parent.references += 1
        self.nodes += len(tips)
        for tip in self._tips.values():
            self._release(tip)
        self._tips = tips
        return self._coalesce()

    def unresolved(self) -> list[tuple[int, int, list]]:
        """Return (state, cost, pending labels) for each survivor, in lexicographic label order."""
        paths = []
        for state, tip in self._tips.items():
            node, labels = tip, []
            while node is not self._root:
                labels.append(node.label)
                node = node.parent
            paths.append((state, tip.cost, labels[::-1]))
        return paths

    def _release(self, node: _Node) -> None:
        node.references -= 1
        while not node.references and node.parent:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1
            self.nodes -= 1

    def _coalesce(self) -> list:
        finalised_labels = []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children.pop()
            self._root.parent = None
            self.nodes -= 1
            finalised_labels.append(self._root.label)
        return finalised_labels
