"""Cheap, noisy labelling functions (voters) that either flag a text as toxic or abstain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlake.llm.terms import Matches, match_terms, select_predictive_terms

MAX_VOTERS = 20

_HIGH_PRECISION = 0.98
_MODERATE_PRECISION = 0.7
_SIGNIFICANCE_THRESHOLD = 6.5

# Common abusive terms by category and language. A trailing asterisk marks a stem of four to eight characters.
LEXICONS = {
    "insults": (
        "bastard*",
        "cretin*",
        "dimwit*",
        "dumbass*",
        "idiot*",
        "imbecil*",
        "loser*",
        "moron*",
        "scum*",
    ),
    "contempt": (
        "brainless",
        "disgusting",
        "dumb",
        "filthy",
        "pathetic",
        "repulsive",
        "stupid*",
        "worthless",
    ),
    "profanity": (
        "asshole*",
        "bitch*",
        "bullshit*",
        "dickhead*",
        "fuck*",
        "shit",
        "shitty",
        "wanker*",
    ),
    "german_abuse": (
        "abschaum*",
        "arschloch",
        "dreckskerl",
        "dummkopf*",
        "trottel*",
        "vollidiot",
        "wichser*",
    ),
    "french_abuse": (
        "abruti*",
        "connard*",
        "connasse*",
        "crétin*",
        "enfoiré*",
        "imbécile*",
        "salaud*",
        "salope*",
    ),
    "spanish_abuse": (
        "cabrón",
        "escoria*",
        "estúpid*",
        "gilipollas",
        "imbécil",
        "mierda*",
        "pendej*",
    ),
}
# Phrase patterns in RE2 syntax, matched case-insensitively.
PATTERNS = {
    "name_calling": r"you(?:'re| are) (?:an? |so |such an? )*(?:disgrace|failure|fool|joke|liar|ugly|useless)",
    "threat": r"(?:i will|i'll|gonna|going to) (?:beat|destroy|hurt|kill|shoot) you",
    "wish_of_harm": r"kill yourself|drop dead|hope you die|rot in hell|go to hell",
    "dismissal": r"shut up|shut your mouth|get lost|nobody (?:likes|wants) you|waste of (?:air|space)",
    "masked_word": r"f[*#]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|m0r[o0]n|stup[1!]d",
}


class Lexicon(NamedTuple):
    """Flags a text when at least ``min_words`` of its words match ``terms``."""

    terms: Sequence[str]
    min_words: int = 1


@dataclass(frozen=True)
class Voters:
    """Named lexicons and patterns. A text's ballot is a bitmask of their votes, with lexicons in the low bits."""

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"At most {MAX_VOTERS} voters, mined ones included, keep the table of ballots small."
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return list(
            dict.fromkeys(
                term for lexicon in self.lexicons.values() for term in lexicon.terms
            )
        )

    def lexicon_votes(self, matches: Matches, terms: Sequence[str]) -> np.ndarray:
        """Return one vote column per lexicon from matches against ``terms``, which must include all lexicon terms."""
        votes = np.zeros((matches.words.n_texts, len(self.lexicons)), bool)
        for column, (lexicon_terms, min_words) in enumerate(self.lexicons.values()):
            in_lexicon = np.append(
                pc.is_in(
                    pa.array(terms, pa.string()), pa.array(lexicon_terms, pa.string())
                ),
                False,
            )
            is_match = in_lexicon[matches.numbers].any(axis=1)
            votes[:, column] = (
                matches.words.total(is_match[matches.words.codes]) >= min_words
            )
        return votes

    def _pattern_votes(self, texts: pa.Array) -> np.ndarray:
        """Return one vote column per pattern. Matches are rare, so texts are prefiltered with a combined regex."""
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern in self.patterns.values()
        )
        candidates = np.flatnonzero(
            pc.match_substring_regex(texts, combined_pattern, ignore_case=True)
        )
        votes = np.zeros((len(texts), len(self.patterns)), bool)
        for column, pattern in enumerate(self.patterns.values()):
            votes[candidates, column] = pc.match_substring_regex(
                texts.take(candidates), pattern, ignore_case=True
            )
        return votes

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a binary matrix with one row per text and one column per voter."""
        lexicon_votes = self.lexicon_votes(match_terms(texts, self.terms), self.terms)
        return np.hstack([lexicon_votes, self._pattern_votes(texts)]).astype(np.int64)

    def ballots(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.votes(texts) @ (1 << np.arange(len(self.names))))


DEFAULT_VOTERS = Voters(
    {name: Lexicon(terms) for name, terms in LEXICONS.items()}, PATTERNS
)


def with_mined_lexicons(voters: Voters, labelled: DataFrame, max_terms: int) -> Voters:
    """Add lexicons mined from ``(text, label)`` rows to cover abusive terms missing from the predefined lists.

    High-precision terms form one lexicon. Terms with at least moderate precision form three more, requiring one,
    two and three matches: a single match is often a false positive, and the label model estimates how often.
    """
    precisions = select_predictive_terms(
        labelled, _MODERATE_PRECISION, max_terms, _SIGNIFICANCE_THRESHOLD
    )
    if not precisions:
        return voters
    high_precision = Lexicon(
        [term for term, precision in precisions.items() if precision >= _HIGH_PRECISION]
    )
    moderate_precision = {
        f"mined_suspects_{count}": Lexicon(list(precisions), count)
        for count in (1, 2, 3)
    }
    return replace(
        voters,
        lexicons={
            **voters.lexicons,
            "mined_sure": high_precision,
            **moderate_precision,
        },
    )
