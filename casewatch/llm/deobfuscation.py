"""Text deobfuscation with a noisy-channel model.

The channel model covers three kinds of obfuscation: homoglyphs (`1d10t`), inserted separators (`i d i o t`,
`id.iot`) and repetition (`idiooot`). Each input character gets a few candidate readings, which form a lattice.
A run of separators is kept or dropped as a unit. The source model is a character 4-gram model of the corpus.
Viterbi decoding finds the most likely path under both models.

After three unambiguous characters all paths converge to the same state, so the lattice splits into short,
independent segments. These are decoded in vectorised batches of thousands, one position per step.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import accumulate
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casewatch.llm.arrays import (
    binary_to_ragged,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from casewatch.llm.corpus import sanitize_text
from casewatch.llm.tasks import (
    SMALL_SLICE_BYTES,
    share,
    distributed_bincount,
    with_computed_columns,
)

ORDER = 4

# Maps each homoglyph to the letters it can replace.
HOMOGLYPHS = dict(
    pair.split("=")
    for pair in "0=o 1=il 2=z 3=e 4=a 5=s 6=gb 7=t 8=b 9=g @=a $=s !=i |=il +=t (=c €=e *=aeiou".split()
)
# Characters that may be inserted between the letters of a word.
SEPARATORS = " .-_*,~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel probabilities that a letter is replaced by a homoglyph, doubled once, or followed by an inserted separator.
LOOK_ALIKE_RATE = 0.02
DOUBLING_RATE = 0.001
SPLIT_RATE = 0.02
# Probability that a space is inserted after a letter, in a word that is not fully spaced out.
SPACE_RATE = 0.001
# Probability that a digit or gap symbol is written as one particular homoglyph.
SPECIAL_CHAR_RATE = 0.03

# Model alphabet: a to z with their accented forms, four buckets for other letters, digits, and everything else (gap).
_BITS = 5
_OTHER_LETTERS = 26
_DIGIT = 30
_GAP = 31
_NUM_STATES = 1 << _BITS * (ORDER - 1)

# A segment can have hundreds of active paths, so this bounds memory use on homoglyph-heavy text.
_SEGMENT_BATCH_SIZE = 4096

# Sentinel values for readings that are not a letter.
_AS_WRITTEN, _DROPPED = -1, -2

# Insertion types and their probabilities. A `_NEEDED` character is never treated as an insertion.
_NEEDED, _DOUBLED, _SPLITTING, _SPLITTING_SPACE, _FILLER = range(5)
_INSERTION_RATES = (0, DOUBLING_RATE, SPLIT_RATE, SPACE_RATE, 1)


class CharacterModel:
    """Character n-gram model with Witten-Bell interpolation. All-zero counts give a uniform distribution."""

    def __init__(self, counts: np.ndarray):
        num_symbols = 1 << _BITS
        probs = np.full((1, num_symbols), 1 / num_symbols)
        for order in range(ORDER):
            ngram_counts = counts.reshape(-1, num_symbols**order, num_symbols).sum(
                axis=0
            )
            num_types = np.maximum(
                np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
            )
            backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
            probs = (ngram_counts + num_types * backoff_probs) / (
                ngram_counts.sum(axis=1, keepdims=True) + num_types
            )
        self.log_chances = np.log(probs, dtype=np.float32).ravel()

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on the full `text` of each row. N-grams containing homoglyphs are excluded so that the model
        does not learn obfuscations as valid spellings."""
        texts = docs.select(sanitize_text().alias("text"))
        return cls(
            distributed_bincount(
                texts,
                lambda batch: extract_ngrams(batch["text"], with_signs=False),
                _NUM_STATES << _BITS,
            )
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original of each text, in lower case."""
        return _from_code_points(*self._decode(texts))

    def restore_words(self, texts: pa.Array) -> pa.Array:
        """Like `restore`, but replace every non-letter with a space."""
        codes, offsets = self._decode(texts)
        return _from_code_points(
            np.where(_to_symbols(codes) < _DIGIT, codes, ord(" ")), offsets
        )

    def _decode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, offsets = _to_code_points(texts)
        collapsed, run_positions = _collapse_separators(codes)
        readings = self._best_readings(collapsed)
        readings = np.insert(readings, run_positions, readings[run_positions])
        codes[readings >= 0] = ord("a") + readings[readings >= 0]
        dropped = readings == _DROPPED
        return codes[~dropped], offsets - np.searchsorted(
            np.flatnonzero(dropped), offsets
        )

    def _best_readings(self, codes: np.ndarray) -> np.ndarray:
        symbols = _to_symbols(codes)
        nodes = _build_lattice(codes, symbols)
        best = np.full(len(codes), _AS_WRITTEN, np.int8)
        ambiguous_positions = np.flatnonzero(nodes)
        starts = ambiguous_positions[
            np.diff(ambiguous_positions, prepend=-ORDER) >= ORDER
        ]
        stops = (
            ambiguous_positions[
                np.diff(ambiguous_positions, append=len(nodes) + ORDER) >= ORDER
            ]
            + ORDER
        )
        # Fast path: most segments are a single space between words, so their two paths can be compared directly.
        is_simple = (stops - starts == ORDER) & (nodes[starts] < len(_INSERTION_RATES))
        simple_starts = starts[is_simple]
        starts = starts[~is_simple]
        stops = stops[~is_simple]
        best[simple_starts[self._is_better_dropped(symbols, nodes, simple_starts)]] = (
            _DROPPED
        )
        # A batch takes as many steps as its longest segment, so batch segments of similar length together.
        by_length = np.argsort(starts - stops, kind="stable")
        for batch_start in range(0, len(starts), _SEGMENT_BATCH_SIZE):
            batch = np.sort(by_length[batch_start : batch_start + _SEGMENT_BATCH_SIZE])
            positions, readings = self._best_paths(
                symbols, nodes, starts[batch], stops[batch]
            )
            best[positions] = readings
        return best

    def _is_better_dropped(
        self, symbols: np.ndarray, nodes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        def score(window: list[np.ndarray]) -> np.ndarray:
            ngrams = list(
                accumulate(
                    window,
                    lambda ngram, symbol: (ngram & _NUM_STATES - 1) << _BITS | symbol,
                )
            )
            return sum(map(self.log_chances.take, ngrams[ORDER - 1 :]))

        context = [
            symbols.take(positions + shift).astype(np.int32)
            for shift in range(1 - ORDER, ORDER)
        ]
        channel_score = np.log(
            np.take(_INSERTION_RATES, nodes[positions]), dtype=np.float32
        )
        return channel_score + score(context[: ORDER - 1] + context[ORDER:]) > score(
            context
        )

    def _best_paths(
        self, symbols: np.ndarray, nodes: np.ndarray, pos: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi decoding on each segment [`pos`, `stop`). Return the positions and their best readings."""
        arc_offsets, arc_reading, arc_score = _build_arcs()
        arc_count = np.diff(arc_offsets)
        state = sum(
            symbols[pos - lag].astype(np.int64) << _BITS * (lag - 1)
            for lag in range(1, ORDER)
        )
        score = np.zeros(len(pos), np.float32)
        backpointers = np.zeros(len(pos), np.int64)

        steps = []
        while len(pos):
            node = nodes[pos]
            path = np.repeat(np.arange(len(pos)), arc_count[node])
            arc = concat_ranges(arc_offsets[node], arc_count[node])
            pos, stop, state, reading = (
                pos[path],
                stop[path],
                state[path],
                arc_reading[arc],
            )
            ngram = state << _BITS | np.where(reading < 0, symbols[pos], reading)
            emitted = reading != _DROPPED
            score = score[path] + arc_score[arc] + emitted * self.log_chances[ngram]
            ended = pos + 1 == stop
            state = np.where(emitted, ngram & _NUM_STATES - 1, state) * ~ended
            best = _argmax_by_key(pos * _NUM_STATES + state, score)
            steps.append(
                (
                    pos[best],
                    reading[best],
                    backpointers[path[best]],
                    np.flatnonzero(ended[best]),
                )
            )
            backpointers = np.flatnonzero(~ended[best])
            active = best[backpointers]
            pos, stop, state, score = (
                pos[active] + 1,
                stop[active],
                state[active],
                score[active],
            )

        positions, readings, on_path = [pos], [pos], pos
        for pos, reading, backpointers, ended in reversed(steps):
            on_path = np.concatenate([on_path, ended])
            positions.append(pos[on_path])
            readings.append(reading[on_path])
            on_path = backpointers[on_path]
        return np.concatenate(positions), np.concatenate(readings)


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add or replace `restored`, the lower-cased, deobfuscated `text`. Null text becomes an empty string."""
    shared_model = share(docs, model)
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: {"restored": shared_model.value.restore(texts)},
        "restored string",
        SMALL_SLICE_BYTES,
    )


def extract_ngrams(texts: pa.Array, with_signs: bool = True) -> np.ndarray:
    codes = _to_code_points(texts)[0]
    symbols = _to_symbols(codes).astype(np.int32)
    is_plain_char = _special_char_table().take(codes, mode="clip") == 0
    ngrams = symbols[: 1 - ORDER]
    is_plain_ngram = is_plain_char[: 1 - ORDER]
    for shift in range(1, ORDER):
        ngrams = ngrams << _BITS | symbols[shift : shift + len(ngrams)]
        is_plain_ngram = is_plain_ngram & is_plain_char[shift : shift + len(ngrams)]
    return ngrams if with_signs else ngrams[is_plain_ngram]


def _collapse_separators(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of separators to one character, a space if it contains any. Return the collapsed text and,
    for each removed character, the new position of its run. Separators that are also homoglyphs are not collapsed.
    """
    collapsible = _separator_table().take(codes, mode="clip") & (
        _special_char_table().take(codes, mode="clip") == 0
    )
    continues_run = collapsible & np.roll(collapsible, 1)
    collapsed = codes[~continues_run]
    removed_positions = np.flatnonzero(continues_run)
    run_positions = removed_positions - np.arange(len(removed_positions)) - 1
    collapsed[run_positions[codes[removed_positions] == ord(" ")]] = ord(" ")
    return collapsed, run_positions


def _build_lattice(codes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return each character's node type, which `_build_arcs` maps to readings. Type 0 is always read as written.

    A homoglyph may decode to a letter if its word, spaced out or not, contains a letter. Standalone numbers are
    left unchanged. Any separator between word fragments may be an insertion.
    """
    is_letter = symbols < _DIGIT
    homoglyph_ids = _special_char_table().take(codes, mode="clip")
    is_separator = _separator_table().take(codes, mode="clip")
    is_space = codes == ord(" ")
    letter_like = is_letter | (homoglyph_ids > 0) & ~is_separator
    isolated = letter_like & ~np.roll(letter_like, 1) & ~np.roll(letter_like, -1)
    letter_spacing = _find_enclosed_runs(
        is_separator, isolated, isolated | is_letter & ~np.roll(is_letter, -1)
    )
    is_joiner = letter_spacing | is_separator & (
        ~is_space | np.roll(isolated & is_letter, 1) | np.roll(isolated & is_letter, -1)
    )
    non_letter_in_token = (letter_like | is_joiner) & ~is_letter
    homoglyph_ids *= ~_find_enclosed_runs(non_letter_in_token, ~is_letter, ~is_letter)
    in_word = is_letter | (homoglyph_ids > 0)

    repeated = in_word & ~is_separator & (codes == np.roll(codes, 1))
    elongated = repeated & (np.roll(repeated, 1) | np.roll(repeated, -1))
    splits_word = (
        is_separator
        & np.roll(in_word | letter_spacing, 1)
        & np.roll(in_word | letter_spacing, -1)
    )

    insertion_types = repeated + splits_word * np.where(
        is_space, np.uint8(_SPLITTING_SPACE), np.uint8(_SPLITTING)
    )
    insertion_types[elongated | letter_spacing & splits_word] = _FILLER
    return homoglyph_ids * np.uint8(len(_INSERTION_RATES)) + insertion_types


def _find_enclosed_runs(
    mask: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Mark the maximal runs in `mask` that are preceded by a `before` position and followed by an `after` position."""
    starts, stops = (np.flatnonzero(np.diff(mask)) + 1).reshape(-1, 2).T
    is_enclosed = before[starts - 1] & after[stops]
    result = np.zeros(len(mask), bool)
    result[concat_ranges(starts[is_enclosed], (stops - starts)[is_enclosed])] = True
    return result


@cache
def _build_arcs() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a ragged array of readings and their channel log-probabilities, with one row per node type."""
    nodes = [
        [(_AS_WRITTEN, SPECIAL_CHAR_RATE if letters else 1)]
        + [
            (ascii_lowercase.index(letter), LOOK_ALIKE_RATE / len(letters))
            for letter in letters
        ]
        + [(_DROPPED, rate)] * (rate > 0)
        for letters in ("", *HOMOGLYPHS.values())
        for rate in _INSERTION_RATES
    ]
    readings, probs = zip(*(arc for node in nodes for arc in node))
    return (
        lengths_to_offsets([len(node) for node in nodes]),
        np.array(readings),
        np.log(probs, dtype=np.float32),
    )


def _argmax_by_key(keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score for each distinct key. Ties go to the first occurrence."""
    order = np.argsort(keys, kind="stable")
    keys, scores = keys[order], scores[order]
    starts = run_starts(keys)
    max_indices = np.flatnonzero(
        scores
        == np.repeat(
            np.maximum.reduceat(scores, starts), np.diff(starts, append=len(keys))
        )
    )
    return order[max_indices[run_starts(keys[max_indices])]]


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased texts as one code point array with offsets. Newline padding keeps texts independent."""
    padding = "\n" * (ORDER - 1)
    lowered = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", padding
    )
    joined = padding + str(binary_to_ragged(lowered)[0], "utf-8")
    codes = np.frombuffer(bytearray(joined, "utf-32-le"), "<u4")
    return codes, lengths_to_offsets(pc.utf8_length(lowered).to_numpy()) + len(padding)


def _from_code_points(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    joined = str(codes, "utf-32-le")
    starts = offsets.tolist()
    return pa.array(
        [joined[start : end - ORDER + 1] for start, end in zip(starts, starts[1:])],
        pa.string(),
    )


def _to_symbols(codes: np.ndarray) -> np.ndarray:
    return _symbol_table().take(codes, mode="clip")


@cache
def _symbol_table() -> np.ndarray:
    def to_symbol(character: str) -> int:
        if not character.isalpha():
            return _DIGIT if character.isdigit() else _GAP
        base = unicodedata.normalize("NFD", character)[0]
        return (
            ascii_lowercase.index(base)
            if base in ascii_lowercase
            else _OTHER_LETTERS + ord(character) % 4
        )

    return np.array([to_symbol(chr(code)) for code in range(1 << 16)], np.uint8)


@cache
def _special_char_table() -> np.ndarray:
    table = np.zeros(1 << 16, np.uint8)
    table[[ord(homoglyph) for homoglyph in HOMOGLYPHS]] = np.arange(len(HOMOGLYPHS)) + 1
    return table


@cache
def _separator_table() -> np.ndarray:
    return np.isin(np.arange(1 << 16), [ord(separator) for separator in SEPARATORS])
