"""Byte-pair encoding in linear time, by backtracking over longest matches (van Antwerpen and Neubeck, 2024).

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that encoding the
pair's text yields the same pair. The encoder greedily takes the longest token compatible with the previous one and
backtracks at a dead end. Only one compatible sequence ends at any position, so dead ends never need to be
revisited and the running time is linear in the length of the piece.
"""

from __future__ import annotations

import ahocorasick

# The pair compatibility cache is populated lazily and cleared when it exceeds this size.
PAIR_CACHE_SIZE = 300_000

# Code point offset that shifts a word's last symbol out of the byte alphabet, making it a distinct symbol.
_WORD_END_OFFSET = 0x400

_NO_TOKEN = -1


class BacktrackingEncoder:
    """BPE encoder built from the `model` section of a byte-level BPE tokenizer file."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain byte-level BPE models are supported")
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix")
        self._size = max(vocab.values()) + 1

        id_to_text = {
            token_id: token for token, token_id in vocab.items() if len(token) == 1
        }
        if self._suffix:
            id_to_text |= {
                vocab[symbol + self._suffix]: _mark_word_end(symbol)
                for symbol in id_to_text.values()
            }
        self._rank = [_NO_TOKEN] * self._size
        self._parts = [(_NO_TOKEN, _NO_TOKEN)] * self._size
        self._merges: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[first]
            right = vocab[second]
            merged = vocab[first + second]
            # Skip unreachable merges, whose parts are never adjacent because earlier merges consume their symbols.
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                id_to_text[merged] = id_to_text[left] + id_to_text[right]
                self._rank[merged], self._parts[merged] = rank, (left, right)
                self._merges[left * self._size + right] = rank

        text_to_id = {text: token_id for token_id, text in id_to_text.items()}
        self._length = [
            len(id_to_text.get(token_id, "")) for token_id in range(self._size)
        ]
        self._shorter = [_NO_TOKEN] * self._size
        self._matcher = ahocorasick.Automaton()
        for text, token_id in text_to_id.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token_id] = next(
                (text_to_id[prefix] for prefix in prefixes if prefix in text_to_id),
                _NO_TOKEN,
            )
            self._matcher.add_word(text, (len(text) - 1, token_id))
        self._matcher.make_automaton()
        self._compatible: dict[int, bool] = {}

    def encode(self, piece: str) -> list[int]:
        """Return the token ids of a non-empty piece given in the tokenizer's byte alphabet."""
        end = len(piece)
        longest_match = [_NO_TOKEN] * end
        # Matches are ordered by end position, so the last match for each start position is the longest.
        for match_end, (offset, token) in self._matcher.iter(
            _mark_word_end(piece) if self._suffix else piece
        ):
            longest_match[match_end - offset] = token

        pair_cache = self._compatible
        lengths = self._length
        longest_prefix = self._shorter
        vocab_size = self._size
        if len(pair_cache) > PAIR_CACHE_SIZE:
            pair_cache.clear()
        tokens: list[int] = []
        is_dead_end = bytearray(end + 1)
        position, token = 0, longest_match[0]
        while True:
            if token == _NO_TOKEN:
                is_dead_end[position] = True
                token = tokens.pop()
                position -= lengths[token]
            elif not is_dead_end[next_position := position + lengths[token]]:
                is_compatible = (
                    pair_cache.get(pair_key := tokens[-1] * vocab_size + token)
                    if tokens
                    else True
                )
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
                if is_compatible:
                    tokens.append(token)
                    if next_position == end:
                        return tokens
                    position = next_position
                    token = longest_match[next_position]
                    continue
            token = longest_prefix[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible, i.e. BPE would not merge across their boundary.

        Undoes both tokens' merges in reverse rank order, looking for a cross-boundary merge that would apply earlier.
        Ties go to the leftmost merge, so a cross-boundary merge takes priority over the right token's own.
        """
        ranks = self._rank
        parts = self._parts
        merges = self._merges
        vocab_size = self._size
        rank_limit = float("inf")
        while merges.get(left * vocab_size + right, rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], parts[left][1]
            elif ranks[right] != _NO_TOKEN:
                rank_limit = ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False


def _mark_word_end(piece: str) -> str:
    return piece[:-1] + chr(ord(piece[-1]) + _WORD_END_OFFSET)
