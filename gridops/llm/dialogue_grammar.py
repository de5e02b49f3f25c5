"""The grammar of a valid conversation and its repair edits, as stages for :mod:`gridops.llm.edit_search`.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn pairs. The search
only sees a conversation's *shape*, a string with two characters per turn: the initial of its role ("?" for an
unknown role) and the initial of its defect ("-" for none). `END` follows the last turn.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

from gridops.llm.edit_search import Move, Stage

EMPTY, PROMPTED, ASKED, ANSWERED = range(4)
END = "$$"

# Maps each state to (expected role, next state).
_TRANSITIONS = {
    EMPTY: ("user", ASKED),
    PROMPTED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}


@dataclass(frozen=True)
class EditCosts:
    """Costs of changing a turn's role, deleting a turn, inserting an empty turn, and keeping a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if (
            not all(isinstance(cost, int) and cost >= 0 for cost in astuple(self))
            or not self.insert
        ):
            raise ValueError(
                "costs are whole numbers from 0, and inserting is not free"
            )


class Grammar:
    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        codes = [role + defect for role in "sua?" for defect in "-BDT"]
        self._stages = {code: self._stage(code) for code in (*codes, END)}

    def stages(self, shape: str) -> list[Stage]:
        return [self._stages[shape[i : i + 2]] for i in range(0, len(shape), 2)]

    def _stage(self, code: str) -> Stage:
        """Return one turn's cheapest edits per pair of states. A third insertion would reach the same state as the first."""
        moves = []
        for source in _TRANSITIONS:
            state = source
            for num_inserts in range(3):
                for cost, edit, target in self._edits(code, state):
                    moves.append(
                        Move(
                            num_inserts * self._costs.insert + cost,
                            "I" * num_inserts + edit,
                            source,
                            target,
                        )
                    )
                state = _TRANSITIONS[state][1]
        return tuple(
            {
                (move.source, move.target): move for move in sorted(moves, reverse=True)
            }.values()
        )

    def _edits(self, code: str, state: int) -> Iterator[tuple[int, str, int]]:
        if code == END:
            if state in (EMPTY, ANSWERED):
                yield 0, "", ANSWERED
            return
        yield self._costs.delete, "D", state
        (role_code, defect), (expected_role, next_state) = code, _TRANSITIONS[state]
        if defect in "-T":
            penalty = self._costs.truncated if defect == "T" else 0
            yield (
                (penalty, "K", next_state)
                if role_code == expected_role[0]
                else (penalty + self._costs.rerole, "R", next_state)
            )
            if (role_code, state) == ("s", EMPTY):
                yield penalty, "K", PROMPTED


def apply_edits(shape: str, edit_script: str, state: int) -> Iterator[dict]:
    """Yield each turn left after `edit_script`: its `edit`, `place` (turn index, None if inserted) and any new `role`."""
    turn_index = 0
    for edit in edit_script:
        if edit != "D":
            role, state = (
                ("system", PROMPTED)
                if edit == "K" and shape[2 * turn_index] == "s"
                else _TRANSITIONS[state]
            )
            yield {
                "edit": edit,
                "place": None if edit == "I" else turn_index,
                "role": None if edit == "K" else role,
            }
        turn_index += edit != "I"
