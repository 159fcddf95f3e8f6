"""Cheap, noisy labelling functions (voters) for toxicity: lexicons and regexes, predefined or learned from labels.

A term is a lowercase word or a stem: ``idio*`` matches a text containing a word with that prefix, and
``idio**`` requires at least two distinct such words. A single word may resemble an insult by chance,
but several rarely do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripclock.llm.words import NOT_ALPHANUMERIC, split_words

STEM_LENGTHS = (4, 5, 6, 7)

# Common abusive words, by category and language.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin dimwit halfwit dumbass jerk loser losers scum scumbag",
    "belittling": "stupid dumb brainless idiotic moronic pathetic worthless ignorant",
    "contempt": "disgusting despicable repulsive filthy vile vermin trash garbage clown",
    "profanity": "fuck* shit bullshit shitty asshole assholes bastard bastards bitch bitches dickhead",
    "german": "arschloch vollidiot dummkopf trottel abschaum mistkerl scheiße drecksau",
    "french": "connard connasse salaud salope abruti crétin imbécile merde enfoiré",
    "spanish": "idiota imbécil estúpido gilipollas cabrón pendejo mierda escoria",
}

# RE2 patterns for abusive phrases and obfuscated spellings.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? (?:\w+ )?(?:idiot|moron|loser|fool|pig|freak|waste)\b",
    "threats": r"(?i)\b(?:kill yourself|go die|drop dead|i(?:'ll| will) (?:kill|hurt|destroy) you)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|nobody likes you|i hate you)\b",
    "masked_words": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d(?:1[o0]|i0)t|m0r[o0]n)",
}

_PUNCTUATION_BEYOND_ASCII = "“”„‘’«»—–…¡¿ "


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words followed by their stems of each length, and each occurrence's word id and row."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    distinct_words = pc.utf8_lower(
        pc.utf8_trim(encoded.dictionary.cast(pa.string()), _PUNCTUATION_BEYOND_ASCII)
    )
    lengths = pc.utf8_length(distinct_words)
    term_arrays = [distinct_words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, length), "*", ""
        )
        term_arrays.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return pa.concat_arrays(term_arrays), encoded.indices.to_numpy(), words.owners


class Occurrences(NamedTuple):
    """A sparse document-term matrix: term ``terms[i]`` matches ``counts[i]`` distinct words in text ``rows[i]``."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _count_occurrences(
    term_ids: pa.Array, word_ids: np.ndarray, word_rows: np.ndarray
) -> Occurrences:
    ids_by_type = term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    matches = np.flatnonzero((ids_by_type >= 0).any(axis=0)[word_ids])
    row_word_keys = np.unique(
        word_rows[matches] << 32 | word_ids[matches], return_counts=True
    )[0]
    matched_ids = ids_by_type[:, row_word_keys & 0xFFFFFFFF]
    row_term_keys, counts = np.unique(
        (row_word_keys >> 32 << 32 | matched_ids)[matched_ids >= 0], return_counts=True
    )
    return Occurrences(row_term_keys >> 32, row_term_keys & 0xFFFFFFFF, counts)


def build_vocabulary(texts: pa.Array) -> tuple[pa.Array, Occurrences]:
    """Return the distinct terms in ``texts`` and their occurrences."""
    terms, word_ids, word_rows = _extract_terms(texts)
    encoded = terms.dictionary_encode()
    base = _count_occurrences(encoded.indices, word_ids, word_rows)
    base_terms = encoded.dictionary
    repeated_ids, inverse = np.unique(base.terms[base.counts > 1], return_inverse=True)
    repeated = Occurrences(
        base.rows[base.counts > 1],
        len(base_terms) + inverse,
        base.counts[base.counts > 1],
    )
    vocabulary = pa.concat_arrays(
        [
            base_terms,
            pc.binary_join_element_wise(base_terms.take(repeated_ids), "*", ""),
        ]
    )
    return vocabulary, Occurrences(*map(np.concatenate, zip(base, repeated)))


def find_terms(texts: pa.Array, vocabulary: Sequence[str]) -> Occurrences:
    """Return the occurrences of the ``vocabulary`` terms in ``texts``."""
    terms, word_ids, word_rows = _extract_terms(texts)
    base_terms = list(dict.fromkeys(term.replace("**", "*") for term in vocabulary))
    rows, hits, counts = _count_occurrences(
        pc.index_in(terms, pa.array(base_terms, pa.string())), word_ids, word_rows
    )
    term_to_id = {term: idx for idx, term in enumerate(vocabulary)}
    base, repeated = (
        np.array([term_to_id.get(t + suffix, -1) for t in base_terms], int)[hits]
        for suffix in ("", "*")
    )
    term_ids = np.concatenate([base, np.where(counts > 1, repeated, -1)])
    return Occurrences(
        np.tile(rows, 2)[term_ids >= 0],
        term_ids[term_ids >= 0],
        np.tile(counts, 2)[term_ids >= 0],
    )


@dataclass(frozen=True)
class Voters:
    """Named labelling functions. A lexicon fires if a text contains any of its terms, a pattern if it matches."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def features(self, texts: pa.Array, terms: Sequence[str] = ()) -> Occurrences:
        """Extract sparse features: a binary indicator for each voter, followed by a count for each of ``terms``."""
        vocabulary = list(
            dict.fromkeys(
                [
                    *terms,
                    *(term for lexicon in self.lexicons.values() for term in lexicon),
                ]
            )
        )
        rows, term_ids, counts = find_terms(texts, vocabulary)
        voter_rows = [
            np.unique(rows[np.isin(vocabulary, lex)[term_ids]])
            for lex in map(list, self.lexicons.values())
        ]
        for pattern in self.patterns.values():
            matches = pc.match_substring_regex(texts, pattern).fill_null(False)
            voter_rows.append(np.flatnonzero(matches.to_numpy(zero_copy_only=False)))
        voter_ids = np.repeat(np.arange(len(voter_rows)), list(map(len, voter_rows)))
        in_terms = term_ids < len(terms)
        return Occurrences(
            np.concatenate([*voter_rows, rows[in_terms]]),
            np.concatenate([voter_ids, term_ids[in_terms] + len(voter_rows)]),
            np.concatenate([np.ones_like(voter_ids), counts[in_terms]]),
        )


STANDARD_VOTERS = Voters(
    {name: words.split() for name, words in LEXICONS.items()}, PATTERNS
)
