"""A weighted finite-state grammar for scoring abusive clauses.

A lexicon maps each word to a symbol. Five transducers, composed into one, rewrite the symbols in sequence, each
multiplying in a weight. A clause's weight is the sum of the weights of the ``MATCH`` symbols it emits. So
"you are such an idiot" scores higher than a bare "idiot", while "you are not an idiot", "she said you are an
idiot" and "kill the process" score low or zero.
"""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

# Input symbols from the lexicon, followed by the symbols that only the transducers emit.
WORD, INSULT, STRESS, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, END = (
    'wisvftnr",.'
)
ABUSE, THREAT, HARM, MATCH = "ATHM"

# Common words of each class in English, German, French and Spanish. Insults are also learned from labels.
LEXICON = {
    INSULT: """
        idiot idiots moron morons imbecile cretin fool stupid dumb loser losers jerk scum scumbag bastard bitch
        asshole pathetic worthless dummkopf arschloch trottel vollidiot abschaum imbécile crétin connard abruti
        salaud idiota imbécil estúpido estúpida gilipollas cabrón
    """,
    STRESS: "such total totally complete completely utter absolute fucking damn völlig verdammter maldito",
    VIOLENCE: """
        kill murder hurt beat stab shoot strangle punch destroy töten töte erschlagen tuer frapper matar mataré
    """,
    INTENT: "will i'll we'll shall gonna going should werde werden vais allons voy vamos",
    TARGET: "you you're your yourself yourselves him her them dich dir euch bist tu toi vous eres usted",
    NEGATION: """
        not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't can't nicht kein
        keine nie niemals pas jamais nunca
    """,
    REPORT: """
        said says wrote writes called told claimed claims shouted quoted reported according sagte schrieb nannte
        dit écrit selon dijo escribió según
    """,
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
    END: ". ! ? ; but however aber sondern mais pero",
}
WORD_TO_SYMBOL = {
    word: symbol for symbol, words in LEXICON.items() for word in words.split()
} | {"\n": END}

TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[.!?;,\n"“”„«»]""")

# A scorer resets its word-to-symbol cache once it exceeds this many entries.
WORD_CACHE_SIZE = 500_000


class Transducer(NamedTuple):
    """A deterministic transducer: ``step(state, symbol)`` returns the next state, output symbol and weight."""

    start: Hashable
    step: Callable[[Hashable, str], tuple[Hashable, str, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying their weights."""

    def step(state: tuple, symbol: str) -> tuple:
        first_state, symbol, first_weight = first.step(state[0], symbol)
        second_state, symbol, second_weight = second.step(state[1], symbol)
        return (first_state, second_state), symbol, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def build_transition_table(
    transducer: Transducer, symbols: str
) -> list[dict[str, tuple[int, float]]]:
    """Map each reachable state and input symbol to ``(next state id, match weight)``. The start state has id 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append({})
        for symbol in symbols:
            next_state, output_symbol, weight = transducer.step(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            table[-1][symbol] = (
                state_ids[next_state],
                weight if output_symbol == MATCH else 0.0,
            )
    return table


def _insult_step(stressed: int, symbol: str) -> tuple:
    """Rewrite an insult as ``ABUSE``, with a higher weight within two words after an intensifier."""
    if symbol == INSULT:
        return 0, ABUSE, 1.5 if stressed else 1.0
    return 2 if symbol == STRESS else max(stressed - 1, 0), symbol, 1.0


def _threat_step(intended: int, symbol: str) -> tuple:
    """Rewrite violence as ``THREAT`` within three words after a statement of intent, and as ``HARM`` otherwise."""
    if symbol == VIOLENCE:
        return 0, THREAT if intended else HARM, 1.0
    return 3 if symbol == INTENT else max(intended - 1, 0), symbol, 1.0


def _target_step(state: tuple[str, int], symbol: str) -> tuple:
    """Emit ``MATCH`` for abuse, at double weight after a target, and for violence only when it is next to a target."""
    last_symbol, tokens_remaining = state
    if symbol == ABUSE:
        return state, MATCH, 2.0 if last_symbol == TARGET else 1.0
    if symbol == TARGET and last_symbol in (THREAT, HARM):
        return (TARGET, 4), MATCH, 4.0 if last_symbol == THREAT else 1.5
    if symbol == THREAT and state == (TARGET, 4):
        return (WORD, 0), MATCH, 4.0
    if symbol in (TARGET, THREAT, HARM):
        return (symbol, 4 if symbol == TARGET else 2), symbol, 1.0
    return (
        (last_symbol, tokens_remaining - 1) if tokens_remaining > 1 else (WORD, 0),
        symbol,
        1.0,
    )


def _negation_step(denied: int, symbol: str) -> tuple:
    """Down-weight a match within four words after a negation, unless a comma separates them."""
    weight = 0.15 if denied and symbol == MATCH else 1.0
    return {NEGATION: 4, PAUSE: 0}.get(symbol, max(denied - 1, 0)), symbol, weight


def _reported_speech_step(state: tuple[bool, bool], symbol: str) -> tuple:
    """Down-weight a match in reported speech: after a reporting verb or inside quotation marks."""
    is_reported, is_quoted = state
    weight = 0.25 if symbol == MATCH and (is_reported or is_quoted) else 1.0
    return (
        (is_reported or symbol == REPORT, is_quoted != (symbol == QUOTE)),
        symbol,
        weight,
    )


CASCADE = (
    Transducer(0, _insult_step),
    Transducer(0, _threat_step),
    Transducer((WORD, 0), _target_step),
    Transducer(0, _negation_step),
    Transducer((False, False), _reported_speech_step),
)


def tokenize(text: bytes) -> list[str]:
    """Split a text into lowercase words and the punctuation that marks clauses and quotations."""
    return TOKEN_PATTERN.findall(
        text.decode(errors="replace").lower().replace("’", "'")
    )


class ClauseScorer:
    """Scores clauses with the composed grammar.

    ``stems`` maps the prefixes of additional insults to weights; a trailing space requires a whole-word match.
    ``harmless`` is an allowlist of words that are excluded from stem matching.
    """

    def __init__(self, stems: Mapping[str, float], harmless: Iterable[str] = ()):
        self._stems = dict(stems)
        self._stem_of = re.compile(
            "|".join(map(re.escape, sorted(stems, reverse=True))) or "(?!)"
        ).match
        self._table = build_transition_table(
            reduce(compose, CASCADE), "".join([WORD, *LEXICON])
        )
        self._listed = dict.fromkeys(harmless, WORD) | WORD_TO_SYMBOL
        self._symbols = dict(self._listed)

    def clauses(self, tokens: list[str]) -> Iterator[tuple[float, int, int]]:
        """Yield the weight, start token index and exclusive end index of each clause that has a match."""
        symbols, start = self._symbols_of(tokens), 0
        for clause in symbols.split(END):
            if INSULT in clause or VIOLENCE in clause:
                state, total_weight = 0, 0.0
                for token_index, symbol in enumerate(clause, start):
                    state, weight = self._table[state][symbol]
                    if weight:
                        total_weight += weight * self._weight(tokens[token_index])
                if total_weight:
                    yield total_weight, start, start + len(clause)
            start += len(clause) + 1

    def _symbols_of(self, tokens: list[str]) -> str:
        if len(self._symbols) > WORD_CACHE_SIZE:
            self._symbols = dict(self._listed)
        for word in set(tokens).difference(self._symbols):
            self._symbols[word] = INSULT if self._stem_of(word + " ") else WORD
        return "".join(map(self._symbols.__getitem__, tokens))

    def _weight(self, word: str) -> float:
        return (
            1.0 if word in WORD_TO_SYMBOL else self._stems[self._stem_of(word + " ")[0]]
        )
