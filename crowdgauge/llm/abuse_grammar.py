"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

The lexicon maps each token to a symbol. The insult and threat transducers detect attacks, the
target transducer weights them by their target, and the negation and reported-speech transducers
down-weight those that are negated, quoted or reported. They compose into one transition table
with a single lookup per token. Weights are multiplied along the cascade and summed per clause.
"""

import re
from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum, auto
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import ahocorasick


class Symbol(IntEnum):
    """Token classes, plus THREAT and ABUSE, which are only emitted by transducers."""

    WORD = 0
    INSULT = auto()
    INTENSIFIER = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    REFLEXIVE = auto()
    NEGATOR = auto()
    WRITER = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    NEW_LINE = auto()
    THREAT = auto()
    ABUSE = auto()


# English words and punctuation for each token class.
_WORD_LISTS = {
    Symbol.INSULT: """
        asshole assholes bastard bastards bitch bitches brainless clown clowns cretin cretins
        dimwit disgusting dumb dumbass fool fools garbage halfwit idiot idiotic idiots imbecile
        imbeciles jackass jerk jerks loser losers lowlife moron moronic morons nitwit pathetic
        scum scumbag stupid trash vermin worthless""",
    Symbol.INTENSIFIER: "absolute bloody complete damn filthy fucking such total utter",
    Symbol.HARM: """
        beat burn choke destroy drown hang hurt kill murder punch shoot stab strangle torture""",
    Symbol.INTENT: "going gonna i'd i'll must shall should wanna want we'll will would",
    Symbol.TARGET: "u ur you you're your youre",
    Symbol.REFLEXIVE: "yourself yourselves",
    Symbol.NEGATOR: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody nor not
        shouldn't wasn't weren't won't wouldn't""",
    Symbol.WRITER: "i we",
    Symbol.REPORT: """
        alleged called claimed claims quoted replied reported said says shouted testified told
        tweeted writes wrote yelled""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", :",
    Symbol.STOP: ". ! ? ; but however",
}
_BUILT_IN_LEXICON = {"\n": Symbol.NEW_LINE} | {
    word: symbol for symbol, words in _WORD_LISTS.items() for word in words.split()
}

WORD_TOKEN = re.compile(r"[^\W_]+(?:['’](?i:t|d|ll|re)\b)?")
_TOKEN = re.compile(WORD_TOKEN.pattern + r'|["“”„«»,:.!?;\n]')
_CLAUSE_ENDS = (Symbol.STOP, Symbol.NEW_LINE)

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A start state and a `step` function from (state, input) to (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


class Clause(NamedTuple):
    """An abusive clause with its code point offsets (end exclusive) and weight.

    `learned` is true if all its weight comes from insults added to the built-in lexicon.
    """

    start: int
    end: int
    weight: float
    learned: bool


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return the transducer that feeds the output of `first` to `second`."""

    def step(state: tuple, symbol: Symbol) -> Arc:
        first_state, first_output, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def _decrement_scope(reach: int, symbol: Symbol) -> int:
    """Decrement the tokens left in a scope; a pause or clause boundary resets it to zero."""
    return 0 if symbol in (Symbol.PAUSE, *_CLAUSE_ENDS) else max(reach - 1, 0)


def _insult_step(stressed: bool, symbol: Symbol) -> Arc:
    """Emit ABUSE for an insult, weighted higher directly after an intensifier or another insult."""
    if symbol is Symbol.INSULT:
        return True, Symbol.ABUSE, 1.5 if stressed else 1.0
    return symbol is Symbol.INTENSIFIER, symbol, 1.0


def _threat_step(reach: int, symbol: Symbol) -> Arc:
    """Emit THREAT for a harm verb within three tokens after an intent word."""
    if symbol is Symbol.HARM and reach:
        return 0, Symbol.THREAT, 1.0
    return (
        3 if symbol is Symbol.INTENT else _decrement_scope(reach, symbol),
        symbol,
        1.0,
    )


def _target_step(state: tuple[bool, Symbol | None], symbol: Symbol) -> Arc:
    """Double insult weights once the reader is addressed; flag harm only if it targets them."""
    addressed, verb = state
    if symbol in (Symbol.TARGET, Symbol.REFLEXIVE):
        if verb is None:
            return (True, None), symbol, 1.0
        has_intent = verb is Symbol.THREAT or symbol is Symbol.REFLEXIVE
        return (True, None), Symbol.ABUSE, 3.0 if has_intent else 0.3
    weight = 2.0 if addressed and symbol is Symbol.ABUSE else 1.0
    verb = symbol if symbol in (Symbol.HARM, Symbol.THREAT) else None
    return (addressed and symbol not in _CLAUSE_ENDS, verb), symbol, weight


def _negation_step(reach: int, symbol: Symbol) -> Arc:
    """Down-weight abuse within four tokens after a negator."""
    weight = 0.05 if reach and symbol is Symbol.ABUSE else 1.0
    return (
        4 if symbol is Symbol.NEGATOR else _decrement_scope(reach, symbol),
        symbol,
        weight,
    )


def _reported_speech_step(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Down-weight abuse after a reporting verb in the same clause, or in quotes on the same line.

    First-person forms such as "I said" and "we told" report the writer's own words, so they
    do not reduce the weight.
    """
    reported, quoted, first_person = state
    weight = 0.1 if (reported or quoted) and symbol is Symbol.ABUSE else 1.0
    starts_report = symbol is Symbol.REPORT and not first_person
    reported = (reported or starts_report) and symbol not in _CLAUSE_ENDS
    quoted = quoted != (symbol is Symbol.QUOTE) and symbol is not Symbol.NEW_LINE
    return (reported, quoted, symbol is Symbol.WRITER), symbol, weight


CASCADE = (
    Transducer(False, _insult_step),
    Transducer(0, _threat_step),
    Transducer((False, None), _target_step),
    Transducer(0, _negation_step),
    Transducer((False, False, False), _reported_speech_step),
)


@cache
def composed_table() -> list[list[tuple[int, float]]]:
    """Return (next state, abuse weight) indexed by state and symbol; 0 is the start state."""
    transducer = reduce(compose, CASCADE)
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    while len(table) < len(states):
        arcs = []
        for symbol in Symbol:
            state, output, weight = transducer.step(states[len(table)], symbol)
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            arcs.append((state_ids[state], weight if output is Symbol.ABUSE else 0.0))
        table.append(arcs)
    return table


def folded(text: str) -> str:
    """Normalize text to match the lexicon: lowercase, with ASCII apostrophes."""
    # Dotted capital I is the only letter that expands when lowercased, which would shift offsets.
    return text.replace("İ", "i").replace("’", "'").lower()


@lru_cache(maxsize=1)
def _build_stem_automaton(stems: frozenset[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for stem in stems:
        automaton.add_word(stem, len(stem))
    automaton.make_automaton()
    return automaton


class Grammar:
    """The composed transducers and a lexicon that can be extended with lowercase insults.

    `extra_insults` match whole words, while `stems` match any word that starts with them.
    Neither overrides a built-in word.
    """

    def __init__(self, extra_insults: Iterable[str] = (), stems: Iterable[str] = ()):
        self.lexicon = dict.fromkeys(extra_insults, Symbol.INSULT) | _BUILT_IN_LEXICON
        self._attacks = {
            word
            for word, symbol in self.lexicon.items()
            if symbol in (Symbol.INSULT, Symbol.HARM)
        }
        self.stems = frozenset(stems)

    def abusive_clauses(self, text: str) -> list[Clause]:
        """Return the clauses of `text` in which the grammar detects abuse."""
        text = folded(text)
        stem_offsets = self._stemmed_words(text)
        if not stem_offsets and self._attacks.isdisjoint(WORD_TOKEN.findall(text)):
            return []
        table, clauses = composed_table(), []
        state = 0
        start = None
        total_weight = 0.0
        learned = True
        for token in _TOKEN.finditer(text + "\n"):
            default_symbol = (
                Symbol.INSULT if token.start() in stem_offsets else Symbol.WORD
            )
            symbol = self.lexicon.get(token[0], default_symbol)
            state, weight = table[state][symbol]
            if weight:
                total_weight += weight
                learned = learned and token[0] not in _BUILT_IN_LEXICON
            if symbol in _CLAUSE_ENDS:
                if total_weight:
                    clauses.append(Clause(start, token.start(), total_weight, learned))
                start, total_weight, learned = None, 0.0, True
            elif start is None:
                start = token.start()
        return clauses

    def _stemmed_words(self, text: str) -> set[int]:
        """Return the start offsets of the words that begin with a stem."""
        if not self.stems:
            return set()
        starts = (
            last + 1 - length
            for last, length in _build_stem_automaton(self.stems).iter(text)
        )
        return {start for start in starts if not text[start - 1 : start].isalnum()}
