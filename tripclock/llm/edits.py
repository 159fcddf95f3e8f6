"""SQL expressions that test whether two word arrays of any length are within a given edit distance.

Spark's Levenshtein distance works on characters, so each pair is dictionary-encoded: a word becomes
one character, its first position in the first array. Different words never match across the arrays.

Levenshtein distance takes quadratic time, so long arrays are split at *anchors* (n-grams that occur
exactly once in each array) and then into short chunks. The chunk distances sum to the cost of a valid
alignment, so there are no false positives, and the check needs only one sort plus linear work.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Small enough to encode a chunk's words as single-byte characters.
PIECE_WORDS = 127
ANCHOR_WORDS = 4
# Up to this many words, fall back to the exact distance when the anchor alignment needs too many edits.
EXACT_WORDS = 4096
# Count occurrences of each shared word only if the longer line is at least this many times the shared vocabulary size.
REPETITIONS = 8

# Moved passages produce outlier anchors. Each attempt drops those beyond a different fraction of the maximum shift.
_SHIFT_DIVISORS = "array(1, 4, 16, 64)"


def _let_sql(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once as ``name`` in ``body``. The optimiser would inline a plain column into each loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _short_distance_sql(first: str, second: str) -> str:
    encode_word = f"word -> char(array_position({first}, word))"
    encoded = (
        f"array_join(transform({words}, {encode_word}), '')"
        for words in (first, second)
    )
    return f"IF({first} = {second}, 0, levenshtein({', '.join(encoded)}))"


def _within_distance_sql(first: str, second: str, max_edits: str) -> str:
    encode_word = f"word -> lpad(hex(65536 + array_position({first}, word)), 8, '0')"
    encoded = (
        f"decode(unhex(array_join(transform({words}, {encode_word}), '')), 'UTF-32')"
        for words in (first, second)
    )
    return f"levenshtein({', '.join(encoded)}, {max_edits}) >= 0"


def _may_be_within(first: str, second: str, max_edits: str) -> str:
    """Prefilter for :func:`_within_distance_sql` without position lookups. Hash collisions only lower the distance."""
    encoded = (
        f"array_join(transform({words}, word -> char(hash(word) & 127)), '')"
        for words in (first, second)
    )
    return f"levenshtein({', '.join(encoded)}, {max_edits}) >= 0"


def _insufficient_overlap_sql(
    first: str, second: str, max_length: str, max_edits: str
) -> str:
    """Return SQL testing whether the multiset intersection has fewer than ``max_length - max_edits`` words.

    Repetitive lines have no anchors and few distinct words, so rejecting them would otherwise need the exact distance.
    """
    counts = ", ".join(
        f"size({words}) - size(array_remove({words}, word))"
        for words in (first, second)
    )
    overlap = f"aggregate(common, 0, (total, word) -> total + least({counts}))"
    is_cheap = f"size(common) <= least({PIECE_WORDS}, {max_length} div {REPETITIONS})"
    predicate = f"IF({is_cheap}, {max_length} - {overlap} > {max_edits}, false)"
    return _let_sql("common", f"array_intersect({first}, {second})", predicate)


def _anchors_sql(first: str, second: str) -> str:
    """Return SQL for the positions (``x``, ``y``) of n-grams that occur exactly once in each array, sorted by ``x``."""

    def ngrams_sql(words: str, side: int) -> str:
        ngram = ", ".join(
            f"get({words}, place + {offset})" for offset in range(ANCHOR_WORDS)
        )
        entry = (
            f"named_struct('run', xxhash64({ngram}), 'side', {side}, 'place', place)"
        )
        return f"transform({words}, (word, place) -> {entry})"

    def same_ngram_sql(offset: int) -> str:
        return f"get(marks, n + {offset}).run <=> mark.run"

    is_anchor = f"mark.side < get(marks, n + 1).side AND {same_ngram_sql(1)} AND NOT ({same_ngram_sql(-1)} OR {same_ngram_sql(2)})"
    anchor = f"IF({is_anchor}, named_struct('x', mark.place, 'y', get(marks, n + 1).place), NULL)"
    anchors = f"sort_array(filter(transform(marks, (mark, n) -> {anchor}), anchor -> anchor IS NOT NULL))"
    return _let_sql(
        "marks",
        f"sort_array({ngrams_sql(first, 0)} || {ngrams_sql(second, 1)})",
        anchors,
    )


def _cuts(anchors: str, max_shift: str) -> str:
    """Return SQL for anchors within ``max_shift`` that have the same rank in both arrays and start a new diagonal."""
    in_band = f"filter({anchors}, anchor -> abs(anchor.x - anchor.y) <= {max_shift})"
    chain = _let_sql(
        "near",
        in_band,
        _let_sql(
            "ys", "sort_array(near.y)", "filter(near, (anchor, n) -> anchor.y = ys[n])"
        ),
    )
    split_points = "filter(chain, (anchor, n) -> anchor.x - anchor.y <> nvl(get(chain, n - 1).x - get(chain, n - 1).y, 0))"
    return _let_sql("chain", chain, split_points)


def _aligned_distance_sql(first: str, second: str, split_points: str) -> str:
    """Return SQL for the edit cost of the alignment through ``split_points``, summed over the chunks between them."""

    def chunk_sql(words: str, axis: str) -> str:
        # Unlike slice(), this doesn't copy the whole array for each chunk.
        size = f"least(ends[n].{axis} - start.{axis} - step, {PIECE_WORDS})"
        return f"transform(array_repeat(start.{axis} + step, {size}), (place, further) -> {words}[place + further])"

    chunk_pair = (
        f"named_struct('x', {chunk_sql(first, 'x')}, 'y', {chunk_sql(second, 'y')})"
    )
    offsets = f"sequence(0, greatest(ends[n].x - start.x, ends[n].y - start.y), {PIECE_WORDS})"
    chunk_costs = f"transform({offsets}, step -> {_let_sql('pieces', chunk_pair, _short_distance_sql('pieces.x', 'pieces.y'))})"
    all_costs = f"flatten(transform(array(named_struct('x', 0, 'y', 0)) || {split_points}, (start, n) -> {chunk_costs}))"
    ends = f"{split_points} || array(named_struct('x', size({first}), 'y', size({second})))"
    return _let_sql(
        "ends", ends, f"aggregate({all_costs}, 0, (total, more) -> total + more)"
    )


@dataclass(frozen=True)
class EditSimilarity:
    """Lines are similar if their word-level edit distance is at most ``1 - threshold`` times the longer length.

    Unless ``exact`` is set, lines longer than ``EXACT_WORDS`` rely on anchor alignment, with no exact fallback.
    """

    threshold: Decimal
    exact: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("need 0 < min_similarity <= 1")

    def allowed(self, n_words: str) -> str:
        """Return SQL for the maximum edit distance between similar lines when the longer has ``n_words`` words."""
        numerator, denominator = (1 - self.threshold).as_integer_ratio()
        return f"int(({n_words}) * {numerator}L div {denominator})"

    def holds(self, first: str, second: str) -> str:
        """Return SQL testing whether two word arrays are similar. Cheap bounds are checked first."""
        a = "pair.x"
        b = "pair.y"
        max_length = "greatest(size(pair.x), size(pair.y))"
        upper_bound = f"size(array_remove(zip_with({a}, {b}, (one, other) -> one <=> other), true))"
        lower_bound = (
            f"greatest(size(array_except({a}, {b})), size(array_except({b}, {a})))"
        )
        alignments = f"array_distinct(transform({_SHIFT_DIVISORS}, divisor -> {_cuts('anchors', 'allowed / divisor')}))"
        within_limit = f"cuts -> {_aligned_distance_sql(a, b, 'cuts')} <= allowed"
        has_alignment = f"exists({_let_sql('anchors', _anchors_sql(a, b), alignments)}, {within_limit})"
        is_similar = f"""CASE WHEN {upper_bound} <= allowed THEN true
            WHEN {lower_bound} > allowed THEN false
            WHEN {max_length} <= {PIECE_WORDS} THEN {_short_distance_sql(a, b)} <= allowed
            WHEN {_insufficient_overlap_sql(a, b, max_length, "allowed")} THEN false
            WHEN {has_alignment} THEN true
            WHEN NOT {self.exact} AND {max_length} > {EXACT_WORDS} THEN false
            WHEN {_may_be_within(a, b, "allowed")} THEN {_within_distance_sql(a, b, "allowed")}
            ELSE false END"""
        pair = f"named_struct('x', {first}, 'y', {second})"
        return _let_sql(
            "pair", pair, _let_sql("allowed", self.allowed(max_length), is_similar)
        )
