"""Weighted grammar for toxic clauses: (insult | threat) composed with target, negation and reported speech.

The insult and threat transducers each mark one token in a clause as the *hit*. The other three reweight the hit based
on its context. Each token is marked on at most one path, so a clause's weight is the sum over its hits.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

from holdfast.llm.transducers import Arc, Transducer

INSULT = "insult"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
OTHER = "other"
HIT = "hit"
SYMBOLS = (INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, OTHER, HIT)

# Built-in lexicon for English, German, French and Spanish. Additional insults are learned from labeled data.
WORD_CLASSES = {
    INSULT: """asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag
        arschloch dummkopf trottel abruti connard crétin imbécile estúpido gilipollas idiota imbécil""",
    HARM: """beat burn choke destroy hurt kill murder punch shoot stab strangle
        töten umbringen verprügeln frapper tuer golpear matar""",
    INTENT: "going gonna i'll shall should we'll will werde werden allons vais vamos voy",
    TARGET: "you you're your yourself yourselves dich dir du euch te toi tu vous eres tú usted",
    NEGATION: """aren't can't didn't doesn't don't isn't never no nor not wasn't won't wouldn't
        kein keine nicht nie jamais pas nunca""",
    REPORT: """according called calls claimed claims quoted reported said says told wrote
        nannte sagte schrieb disait dit écrit dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but aber mais pero",
}
BUILT_IN_TOXIC_WORDS = frozenset(f"{WORD_CLASSES[INSULT]} {WORD_CLASSES[HARM]}".split())

# An insult ending in this wildcard is a stem: it matches any word with that prefix that has no class of its own.
SUFFIX_WILDCARD = "*"

CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]")
TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|["“”„«»,]""")

# Maximum number of tokens between a hit and a context word, and the weight multiplier for each kind of context.
MAX_TOKEN_DISTANCE = 3
AIMED, NEGATED, REPORTED = 1.5, 0.12, 0.12


def tokens_of(text: str) -> list[str]:
    """Tokenize text into case-folded words, quotation marks and commas."""
    return TOKEN_PATTERN.findall(text.casefold().replace("’", "'"))


@dataclass(frozen=True)
class ToxicityGrammar:
    """The composed transducer and the lexicon that maps words to its input symbols."""

    machine: Transducer
    symbols: dict[str, str]
    triggers: frozenset[str]
    stems: dict[int, set[str]]

    @classmethod
    def with_insults(cls, insults: Iterable[str] = ()) -> Self:
        """Build the grammar with additional insult words or stems. Built-in word classes take precedence."""
        symbols = dict.fromkeys(insults, INSULT)
        symbols |= {
            word: symbol
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        triggers = frozenset(
            word for word, symbol in symbols.items() if symbol in (INSULT, HARM)
        )
        stems = {}
        for stem in sorted(
            (
                word.removesuffix(SUFFIX_WILDCARD)
                for word in triggers
                if word.endswith(SUFFIX_WILDCARD)
            ),
            key=len,
        ):
            stems.setdefault(len(stem), set()).add(stem)
        return cls(
            (_build_insult_transducer() | _build_threat_transducer())
            @ _build_target_transducer()
            @ _build_negation_transducer()
            @ _build_reported_speech_transducer(),
            symbols,
            triggers,
            stems,
        )

    def matches(self, text: str) -> Counter[str]:
        """Return the total weight of matching clauses, keyed by the word or stem that triggered the match."""
        weights = Counter()
        if entries := self._trigger_entries(set(tokens_of(text))):
            for clause in map(tokens_of, CLAUSE_END_PATTERN.split(text)):
                if not entries.keys().isdisjoint(clause):
                    normalized = (entries.get(word, word) for word in clause)
                    tagged = (
                        (word, self.symbols.get(word, OTHER)) for word in normalized
                    )
                    weights.update(self.machine.marked_weights(tagged, HIT))
        return weights

    def _trigger_entries(self, words: set[str]) -> dict[str, str]:
        """Map each trigger word to its lexicon entry: an exact match, or else the longest matching stem."""
        stem_matches = {
            word: word[:length] + SUFFIX_WILDCARD
            for length, stems in self.stems.items()
            for word in words
            if word[:length] in stems and word not in self.symbols
        }
        return stem_matches | {word: word for word in words & self.triggers}


def _build_insult_transducer() -> Transducer:
    """Build a transducer that marks exactly one insult as the hit on each accepting path."""

    def transition(has_hit: bool, symbol: str) -> Iterator[Arc]:
        yield Arc(has_hit, symbol)
        if symbol == INSULT and not has_hit:
            yield Arc(True, HIT)

    return Transducer.of(SYMBOLS, False, transition, float)


def _build_threat_transducer() -> Transducer:
    """Build a transducer that marks a harm verb directly before a target, or after an intent in a clause with a target."""

    def transition(state: tuple[str, bool], symbol: str) -> Iterator[Arc]:
        phase = state[0]
        has_target = state[1] or symbol == TARGET
        if phase == "needs object":
            if symbol == TARGET:
                yield Arc(("matched", True), symbol)
            return
        yield Arc(
            ("intended" if phase == "open" and symbol == INTENT else phase, has_target),
            symbol,
        )
        if symbol == HARM and phase != "matched":
            yield Arc(
                ("matched" if phase == "intended" else "needs object", has_target), HIT
            )

    return Transducer.of(
        SYMBOLS, ("open", False), transition, lambda state: state == ("matched", True)
    )


def _build_target_transducer() -> Transducer:
    """Build a transducer that upweights a hit with a second-person target shortly before or after it."""

    def transition(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
        last_seen, remaining = state
        if last_seen == "aimed":
            yield Arc(state, symbol)
        elif {last_seen, symbol} == {TARGET, HIT}:
            yield Arc(("aimed", 0), symbol, AIMED)
        elif symbol in (TARGET, HIT):
            yield Arc((symbol, MAX_TOKEN_DISTANCE), symbol)
        else:
            yield Arc((last_seen, remaining - 1) if remaining else (None, 0), symbol)

    return Transducer.of(SYMBOLS, (None, 0), transition)


def _build_negation_transducer() -> Transducer:
    """Build a transducer that downweights a hit shortly after a negation. A comma or "but" ends the negation scope."""

    def transition(scope: int, symbol: str) -> Iterator[Arc]:
        next_scope = {NEGATION: MAX_TOKEN_DISTANCE + 1, PAUSE: 0}.get(
            symbol, max(scope - 1, 0)
        )
        yield Arc(next_scope, symbol, NEGATED if symbol == HIT and scope else 1.0)

    return Transducer.of(SYMBOLS, 0, transition)


def _build_reported_speech_transducer() -> Transducer:
    """Build a transducer that downweights a hit inside quotation marks or after a reporting verb."""

    def transition(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        is_reported, is_quoted = state
        next_state = is_reported or symbol == REPORT, is_quoted != (symbol == QUOTE)
        yield Arc(next_state, symbol, REPORTED if symbol == HIT and any(state) else 1.0)

    return Transducer.of(SYMBOLS, (False, False), transition)
