"""A weighted grammar for abusive clauses, composed of five small transducers over word classes.

Each transducer consumes the output of the previous one. The first two tag insults and violent intent. The others
weight those tags by their context in the clause: who is targeted, and whether they are negated or reported speech.
"""

import re
from collections.abc import Collection, Iterator
from enum import IntEnum, auto
from functools import cache, reduce
from typing import NamedTuple

import ahocorasick

from tillhouse.llm.transducers import Transducer

STEM_WILDCARD = "*"


class Symbol(IntEnum):
    """The word classes, followed by the three tags that the transducers emit."""

    WORD = auto()
    FILLER = auto()
    INTENSIFIER = auto()
    INSULT = auto()
    INTENT = auto()
    HARM = auto()
    TARGET = auto()
    SELF = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    ABUSE = auto()
    MENACE = auto()
    THREAT = auto()


# The words in each class: English first, then German, French and Spanish.
LEXICON = {
    Symbol.FILLER: "a all am an are be go is just the to was bist ein eine ist sind es est un une êtes eres una",
    Symbol.INTENSIFIER: "complete fucking really so such total utter very völlig vraiment muy",
    Symbol.INSULT: (
        "asshole bastard bitch clown clowns disgusting dumb idiot idiots imbecile loser losers moron morons pathetic "
        "scum stupid trash worthless abschaum arschloch trottel abruti connard crétin estúpido idiota imbécil"
    ),
    Symbol.INTENT: "going gonna must shall should wanna want will werde werden allons vais vamos voy",
    Symbol.HARM: "hang hurt kill murder punch shoot stab strangle töten umbringen frapper tuer golpear matar",
    Symbol.TARGET: "he her him she them they you your yourself dich du euch te toi tu vous tú usted",
    Symbol.SELF: "i myself ich je yo",
    Symbol.NEGATION: "never no nobody not kein keine nicht nie jamais ne pas nunca",
    Symbol.REPORT: "called claimed quoted said says shouted told wrote nannte sagte schrieb dit écrit dijo escribió",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", but aber mais pero",
}

_CONTRACTIONS = {
    "won't": "will not",
    "n't": " not",
    "'ll": " will",
    "'re": " are",
    "'m": " am",
    "'s": " is",
}
_CONTRACTION = re.compile(rf"(?:{'|'.join(_CONTRACTIONS)})\b")
_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r'[^\W_]+|[,"“”„«»]')
_TOXIC_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)
_NEGATION_WINDOW = 3


def _insult_step(stressed: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    """Tag an insult as `ABUSE`, with a higher weight if it follows an intensifier or another insult."""
    if symbol is Symbol.INSULT:
        return True, Symbol.ABUSE, 1.25 if stressed else 1.0
    return (
        symbol is Symbol.INTENSIFIER or (stressed and symbol is Symbol.FILLER),
        symbol,
        1.0,
    )


def _threat_step(intended: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    """Tag a harm verb as `MENACE` if it follows an intent word or starts the clause as an imperative."""
    if symbol is Symbol.HARM:
        return False, Symbol.MENACE if intended else Symbol.WORD, 1.0
    preserves_intent = symbol in (
        Symbol.FILLER,
        Symbol.INTENSIFIER,
        Symbol.NEGATION,
        Symbol.TARGET,
    )
    return symbol is Symbol.INTENT or (intended and preserves_intent), symbol, 1.0


def _target_step(last: Symbol, symbol: Symbol) -> tuple[Symbol, Symbol, float]:
    """Double the weight of targeted abuse, downweight self-directed abuse, and tag a targeted `MENACE` as `THREAT`."""
    if {last, symbol} == {Symbol.MENACE, Symbol.TARGET}:
        return Symbol.TARGET, Symbol.THREAT, 4.0
    if symbol is Symbol.ABUSE:
        return last, symbol, {Symbol.TARGET: 2.0, Symbol.SELF: 0.3}.get(last, 1.0)
    if symbol in (Symbol.TARGET, Symbol.SELF, Symbol.MENACE):
        return symbol, symbol, 1.0
    return (
        (
            last
            if symbol in (Symbol.FILLER, Symbol.INTENSIFIER, Symbol.NEGATION)
            else Symbol.WORD
        ),
        symbol,
        1.0,
    )


def _negation_step(reach: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Heavily downweight matches after a negation, up to the next `PAUSE` or the third plain `WORD`."""
    transitions = {
        Symbol.NEGATION: _NEGATION_WINDOW,
        Symbol.PAUSE: 0,
        Symbol.WORD: max(reach - 1, 0),
    }
    return (
        transitions.get(symbol, reach),
        symbol,
        0.1 if reach and symbol in _TOXIC_SYMBOLS else 1.0,
    )


class _SpeechState(NamedTuple):
    """Whether the current token is in reported speech or inside quotes, and whether the subject is the author."""

    reported: bool = False
    quoted: bool = False
    own: bool = False


def _reported_speech_step(
    voice: _SpeechState, symbol: Symbol
) -> tuple[_SpeechState, Symbol, float]:
    """Downweight matches that are quoted or follow a reporting verb. "I said" does not count as reported speech."""
    weight = 0.2 if voice.reported else 0.4 if voice.quoted else 1.0
    next_state = _SpeechState(
        reported=voice.reported or (symbol is Symbol.REPORT and not voice.own),
        quoted=voice.quoted != (symbol is Symbol.QUOTE),
        own=symbol is Symbol.SELF or (voice.own and symbol is Symbol.INTENSIFIER),
    )
    return next_state, symbol, weight if symbol in _TOXIC_SYMBOLS else 1.0


@cache
def composed_grammar() -> Transducer:
    initial_states = {
        _insult_step: False,
        _threat_step: True,
        _target_step: Symbol.WORD,
        _negation_step: 0,
        _reported_speech_step: _SpeechState(),
    }
    return reduce(
        Transducer.then,
        (
            Transducer.build(state, list(Symbol), step)
            for step, state in initial_states.items()
        ),
    )


class ClauseScorer:
    """Score clauses using the built-in lexicon plus extra `insults`, given as whole words or stems ending in `*`."""

    def __init__(self, insults: Collection[str] = ()):
        self._stems = tuple(
            term.removesuffix(STEM_WILDCARD)
            for term in insults
            if term.endswith(STEM_WILDCARD)
        )
        self._symbols = {
            term: Symbol.INSULT for term in insults if not term.endswith(STEM_WILDCARD)
        }
        self._symbols |= {
            word: symbol for symbol, words in LEXICON.items() for word in words.split()
        }
        # Prefilter: a clause can only match if it contains a trigger term, and most texts contain none.
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        words = (
            word
            for word, symbol in self._symbols.items()
            if symbol in (Symbol.INSULT, Symbol.HARM)
        )
        for trigger in (*words, *self._stems):
            self._triggers.add_word(trigger)
        self._triggers.make_automaton()

    def matched_clauses(self, text: str) -> Iterator[tuple[int, int, str, float]]:
        """Yield the start, end, most severe match kind and total weight of each clause that the grammar matches."""
        if not self._is_triggered(text):
            return
        for clause in _CLAUSE.finditer(text):
            if self._is_triggered(clause[0]):
                outputs = composed_grammar().run(self._classified(clause[0]))
                if matches := [
                    (symbol, weight)
                    for symbol, weight in outputs
                    if symbol in _TOXIC_SYMBOLS
                ]:
                    yield *clause.span(), max(matches)[0].name.lower(), sum(
                        weight for _, weight in matches
                    )

    def _is_triggered(self, text: str) -> bool:
        return any(self._triggers.iter(text.lower()))

    def _classified(self, clause: str) -> Iterator[Symbol]:
        expanded = _CONTRACTION.sub(
            lambda match: _CONTRACTIONS[match[0]], clause.lower().replace("’", "'")
        )
        for token in _TOKEN.findall(expanded):
            yield self._symbols.get(token) or (
                Symbol.INSULT if token.startswith(self._stems) else Symbol.WORD
            )
