"""Abusive language grammar, defined as five weighted finite-state transducers over word classes.

The transducers are composed into one that scans each clause in a single pass. It rewrites words
that match a pattern to ``MATCH``, down-weights matches in negated or reported speech, and weights
the end of the clause by whether the clause targets a person.
"""

from enum import IntEnum
from functools import reduce

from rollbook.llm.transducers import Transducer


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    HARM = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    END = 10
    MATCH = 11


# Closed word classes in English, German, French and Spanish. Insults are an open class.
WORD_CLASSES = {
    Symbol.INTENSIFIER: "absolute bloody complete damn filthy such total utter verdammter sale "
    "espèce maldito",
    Symbol.INTENT: "will i'll we'll gonna going shall should deserve deserves werde werden vais "
    "allons voy vamos",
    Symbol.HARM: "kill hurt stab shoot strangle punch beat destroy burn töten umbringen schlagen "
    "tuer frapper matar golpear",
    Symbol.TARGET: "you you're your yourself he's she's they're him her them du dich dir euch tu "
    "toi vous tú eres usted",
    Symbol.NEGATION: "not no never nobody isn't aren't wasn't don't doesn't won't wouldn't nicht "
    "kein keine nie pas jamais nunca",
    Symbol.REPORT: "said says wrote writes called told claimed shouted quoted sagte schrieb nannte "
    "dit écrit dijo escribió llamó",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", but however aber mais pero",
    Symbol.END: ".",
}

# Seed lexicon, used before any insults are learned. Words with a benign sense have lower weights.
KNOWN_INSULTS = dict.fromkeys(
    "idiot idiots moron morons imbecile cretin scum scumbag bastard asshole dumbass jerk loser "
    "dummkopf trottel arschloch abruti connard crétin imbécile idiota imbécil estúpido".split(),
    1.0,
) | dict.fromkeys(
    "stupid dumb pathetic worthless disgusting ugly freak fool".split(), 0.6
)

INTENSIFIER_WEIGHT = 1.5
THREAT_WEIGHT = 2.0
TARGETED_WEIGHT = 3.0
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.1
# Number of subsequent words that an intent or negation word applies to.
CONTEXT_WINDOW = 3

_BOUNDARY_SYMBOLS = (Symbol.PAUSE, Symbol.END)


def build_abuse_grammar() -> Transducer:
    rules = [
        (_insult_rule, False),
        (_threat_rule, 0),
        (_negation_rule, 0),
        (_reported_speech_rule, None),
        (_target, False),
    ]
    transducers = (
        Transducer.from_rule(rule, start_state, len(Symbol))
        for rule, start_state in rules
    )
    return reduce(Transducer.compose, transducers)


def _insult_rule(stressed: bool, symbol: int) -> tuple[bool, int, float]:
    """Match insults, with a higher weight directly after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.MATCH, INTENSIFIER_WEIGHT if stressed else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_rule(reach: int, symbol: int) -> tuple[int, int, float]:
    """Match harm verbs only within the context window of an intent word."""
    if symbol == Symbol.HARM and reach:
        return 0, Symbol.MATCH, THREAT_WEIGHT
    return _update_context_window(reach, symbol, Symbol.INTENT), symbol, 1.0


def _negation_rule(reach: int, symbol: int) -> tuple[int, int, float]:
    """Down-weight matches within the context window of a negation."""
    weight = NEGATION_WEIGHT if symbol == Symbol.MATCH and reach else 1.0
    return _update_context_window(reach, symbol, Symbol.NEGATION), symbol, weight


def _reported_speech_rule(
    opener: int | None, symbol: int
) -> tuple[int | None, int, float]:
    """Down-weight matches in reported speech: inside quotes or after a reporting verb."""
    weight = REPORTED_SPEECH_WEIGHT if symbol == Symbol.MATCH and opener else 1.0
    if symbol == Symbol.END or symbol == opener == Symbol.QUOTE:
        opener = None
    elif symbol == Symbol.QUOTE or (symbol == Symbol.REPORT and not opener):
        opener = symbol
    return opener, symbol, weight


def _target(aimed: bool, symbol: int) -> tuple[bool, int, float]:
    """Up-weight the whole clause if it refers to a person at any position."""
    if symbol == Symbol.END:
        return False, symbol, TARGETED_WEIGHT if aimed else 1.0
    return aimed or symbol == Symbol.TARGET, symbol, 1.0


def _update_context_window(reach: int, symbol: int, opener: Symbol) -> int:
    if symbol == opener:
        return CONTEXT_WINDOW
    return 0 if symbol in _BOUNDARY_SYMBOLS else max(reach - 1, 0)
