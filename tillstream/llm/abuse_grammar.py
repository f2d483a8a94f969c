"""A weighted finite-state grammar for scoring abusive clauses.

Words are mapped to symbols. Five small transducers each rewrite and weight the symbols, and are
composed into one transition table. A clause's score is the sum, over the attacks emitted by the
last transducer, of the product of the transducers' weights. So "you are an idiot" scores higher
than "idiot", while "you are not an idiot" and "she said you are an idiot" score lower.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

import numpy as np


class Symbol(IntEnum):
    """The role of a word in a clause. ``ABUSE`` and ``THREAT`` are emitted by the transducers."""

    OTHER = 0
    LINK = 1
    INSULT = 2
    HARM = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    ABUSE = 8
    THREAT = 9


ATTACKS = {Symbol.ABUSE, Symbol.THREAT}

# Common English, German, French and Spanish words, grouped by role. Apostrophes split tokens, so
# "don't" becomes "don" and "t", and "I'll" becomes "i" and "ll".
SEED_WORDS = {
    Symbol.INSULT: """
        asshole bastard bitch clown coward cretin disgusting dumb dumbass fool freak idiot idiotic
        idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash
        ugly vermin worthless
        abschaum arschloch dumm dummkopf trottel versager widerlich
        abruti connard crétin débile imbécile ordure salaud stupide
        asqueroso cabrón escoria estúpido gilipollas idiota imbécil perdedor
    """,
    Symbol.HARM: """
        destroy hurt kill murder punch shoot stab strangle torture
        erschieße töte töten umbringen frapper tuer matar mataré
    """,
    Symbol.INTENT: "going gonna ll shall wanna want will werde vais voy",
    Symbol.TARGET: "u you your yourself dich dir du euch toi tu vous eres tú usted",
    Symbol.NEGATION: "hardly neither never no nor not t kein keine nicht nie jamais pas nunca",
    Symbol.REPORT: """
        according alleged called claimed claims quoted reported said says shouted wrote
        nannte sagte schrieb déclaré disait dit dijo escribió llamó
    """,
    Symbol.LINK: """
        a absolute all an are complete fucking is just little look re really so such to total
        totally very was were
        bist ein eine ist seid es est êtes un une una
    """,
}


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``step(state, symbol)`` returns (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

    def then(self, second: "Transducer") -> "Transducer":
        """Compose with ``second``, which consumes this transducer's output. Weights multiply."""

        def step(states: tuple, symbol: Symbol) -> tuple[tuple, Symbol, float]:
            first_state, first_output, first_weight = self.step(states[0], symbol)
            second_state, output, second_weight = second.step(states[1], first_output)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, second.start), step)

    def compile(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the transition and attack-weight tables, indexed by reachable state and symbol."""
        states = [self.start]
        transitions = []
        weights = []
        for state in states:
            arcs = [self.step(state, symbol) for symbol in Symbol]
            states.extend(
                dict.fromkeys(dest for dest, _, _ in arcs if dest not in states)
            )
            transitions.append([states.index(dest) for dest, _, _ in arcs])
            weights.append([weight * (output in ATTACKS) for _, output, weight in arcs])
        return np.array(transitions), np.array(weights)


def insults(consecutive_weight: float = 1.5) -> Transducer:
    """Build a transducer that rewrites insults as ``ABUSE``, weighting consecutive ones higher."""

    def step(after_insult: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
        if symbol == Symbol.INSULT:
            return True, Symbol.ABUSE, consecutive_weight if after_insult else 1.0
        return False, symbol, 1.0

    return Transducer(False, step)


def threats(intent_weight: float = 5.0, base_weight: float = 0.5) -> Transducer:
    """Build a transducer that emits ``THREAT`` for a harm verb with a target.

    The threat is weighted higher when it follows an intent word.
    """

    def step(seen: frozenset, symbol: Symbol) -> tuple[frozenset, Symbol, float]:
        if symbol == Symbol.LINK:
            return seen, symbol, 1.0
        if symbol == Symbol.INTENT:
            return frozenset({symbol}), symbol, 1.0
        # The target follows the verb in "will kill you", and precedes it in "werde dich töten".
        if symbol == Symbol.HARM or (symbol == Symbol.TARGET and seen):
            seen |= {symbol}
            if {Symbol.HARM, Symbol.TARGET} <= seen:
                return (
                    frozenset(),
                    Symbol.THREAT,
                    intent_weight if Symbol.INTENT in seen else base_weight,
                )
            return seen, symbol, 1.0
        return frozenset(), symbol, 1.0

    return Transducer(frozenset(), step)


def build_scope_transducer(
    trigger: Symbol, passthrough: set[Symbol], weighted: set[Symbol], weight: float
) -> Transducer:
    """Build a transducer that applies ``weight`` to ``weighted`` symbols following ``trigger``.

    The scope stays open as long as only ``weighted`` and ``passthrough`` symbols follow.
    """

    def step(is_open: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
        stays_open = symbol == trigger or (is_open and symbol in passthrough | weighted)
        return stays_open, symbol, weight if is_open and symbol in weighted else 1.0

    return Transducer(False, step)


def targets(weight: float = 2.5) -> Transducer:
    return build_scope_transducer(Symbol.TARGET, {Symbol.LINK}, {Symbol.ABUSE}, weight)


def negations(weight: float = 0.05) -> Transducer:
    return build_scope_transducer(
        Symbol.NEGATION, {Symbol.LINK, Symbol.INTENT, Symbol.HARM}, ATTACKS, weight
    )


def reported_speech(weight: float = 0.15) -> Transducer:
    return build_scope_transducer(Symbol.REPORT, set(Symbol), ATTACKS, weight)


GRAMMAR = reduce(
    Transducer.then, [insults(), threats(), targets(), negations(), reported_speech()]
)
