"""A weighted finite-state grammar of abusive clauses, composed of five small transducers.

Each transducer consumes and emits one symbol per token, optionally adding or changing its pattern. Weights multiply
across the composition, so "he said you are not an idiot" scores insult x aimed x negated x reported.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from typing import NamedTuple

# English words and punctuation recognized by the grammar, by token kind. All other tokens are of kind "other".
VOCABULARY = {
    "insult": "asshole bastard bitch clown coward cretin disgusting dumb dumbass fool freak idiot idiotic idiots "
    "imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash vermin worthless",
    "violence": "beat choke destroy drown hang hurt kill murder punch shoot slap stab strangle torture",
    "intent": "go going gonna i'll shall should wanna want we'll will would",
    "target": "u y'all you you're youre yourself yourselves",
    "link": "a absolute absolutely all an are be being bunch complete completely fucking just like little look of "
    "piece really seem so sound such total totally utter utterly very were",
    "negator": "ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody not wasn't won't wouldn't",
    "speaker": "i we",
    "report": "according alleged called calls claimed claims quoted reported said says shouted told writes wrote",
    "quote": '" “ ” „ « »',
    "pause": ", : although but however",
    "end": ". ! ? ;",
}
TOKEN_KINDS = (*VOCABULARY, "other")

# Maximum distance, in tokens, from an intent marker, a threat's object and a negator to the token each relates to.
_INTENT_REACH = 3
_OBJECT_REACH = 3
_NEGATION_REACH = 4
_BOUNDARY_KINDS = ("pause", "end")


class Symbol(NamedTuple):
    """A token's kind and the pattern that ends at that token, if any."""

    kind: str
    pattern: str = ""


Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer. `step` maps (state, symbol) to (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` into `second`."""

    def step(state: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def build_transition_table(
    transducer: Transducer, kinds: Iterable[str] = TOKEN_KINDS
) -> list[dict[str, tuple[int, str, float]]]:
    """Map each reachable state and token kind to (next state id, pattern, weight). The start state has id 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    while len(table) < len(states):
        arcs = {}
        for kind in kinds:
            next_state, output, weight = transducer.step(
                states[len(table)], Symbol(kind)
            )
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[kind] = state_ids[next_state], output.pattern, weight
        table.append(arcs)
    return table


def _insult_step(insulted: bool, symbol: Symbol) -> Arc:
    """Tag insults, giving a higher weight to subsequent insults in the same clause."""
    if symbol.kind != "insult":
        return insulted and symbol.kind != "end", symbol, 1
    return (
        (True, Symbol("insult", "further insult"), 3.5)
        if insulted
        else (True, Symbol("insult", "insult"), 3)
    )


def _threat_step(reach: int, symbol: Symbol) -> Arc:
    """Tag a violent verb as a threat if it follows an intent marker or opens a clause as an imperative."""
    if symbol.kind == "violence" and reach:
        return 0, symbol._replace(pattern="threat"), 0.5
    return (
        {"intent": _INTENT_REACH, "end": 1, "quote": 1}.get(
            symbol.kind, max(reach - 1, 0)
        ),
        symbol,
        1,
    )


def _target_step(state: tuple[bool, int], symbol: Symbol) -> Arc:
    """Tag targeted abuse: the addressee is a threat's object, or precedes an insult with only linking words between."""
    addressed, reach = state
    if symbol.pattern == "threat":
        return (False, _OBJECT_REACH), symbol, 1
    if symbol.kind == "target":
        return (
            ((True, 0), symbol._replace(pattern="aimed threat"), 7)
            if reach
            else ((True, 0), symbol, 1)
        )
    if symbol.kind == "insult" and addressed:
        return (True, 0), symbol._replace(pattern=f"aimed {symbol.pattern}"), 2
    return (
        (
            (addressed, max(reach - 1, 0))
            if symbol.kind in ("link", "negator")
            else (False, 0)
        ),
        symbol,
        1,
    )


def _negation_step(reach: int, symbol: Symbol) -> Arc:
    """Down-weight negated patterns. Each one extends the negation scope, which ends at a phrase boundary."""
    if symbol.pattern and reach:
        return (
            _NEGATION_REACH,
            symbol._replace(pattern=f"negated {symbol.pattern}"),
            0.1,
        )
    if symbol.kind == "negator":
        return _NEGATION_REACH, symbol, 1
    return 0 if symbol.kind in _BOUNDARY_KINDS else max(reach - 1, 0), symbol, 1


def _reported_speech_step(voice: str, symbol: Symbol) -> Arc:
    """Down-weight patterns in the clause or quotation after a reporting verb, unless it is first person ("I said")."""
    if voice in ("own", "speaker"):
        starts_report = symbol.kind == "report" and voice == "own"
        return (
            (
                "reported"
                if starts_report
                else "speaker" if symbol.kind == "speaker" else "own"
            ),
            symbol,
            1,
        )
    if symbol.pattern:
        return voice, symbol._replace(pattern=f"reported {symbol.pattern}"), 0.25
    transitions = {
        ("reported", "quote"): "quoted",
        ("reported", "end"): "own",
        ("quoted", "quote"): "own",
    }
    return transitions.get((voice, symbol.kind), voice), symbol, 1


GRAMMAR = reduce(
    compose,
    (
        Transducer(False, _insult_step),
        Transducer(1, _threat_step),
        Transducer((False, 0), _target_step),
        Transducer(0, _negation_step),
        Transducer("own", _reported_speech_step),
    ),
)
