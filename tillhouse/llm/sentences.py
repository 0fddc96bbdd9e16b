"""Split texts into sentences of lowercase words without punctuation, stored as dictionary-encoded arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.texts import byte_offsets

# Words and sentences that exceed these limits are split.
MAX_WORD_CHARACTERS = 64
MAX_SENTENCE_WORDS = 32


@dataclass(frozen=True)
class Sentences:
    """A batch of texts split into sentences, each stored as a set of words.

    Every text has at least one sentence, even if it contains only the empty string.
    """

    vocabulary: pa.Array
    words: np.ndarray
    sentence_starts: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        tokens, text_offsets = _tokenize(texts)
        encoded = tokens.dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", ""
        ).dictionary_encode()
        ends_sentence = pc.match_substring_regex(encoded.dictionary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        token_ids = encoded.indices.to_numpy()

        starts_sentence = np.append(True, ends_sentence[token_ids[:-1]])
        starts_sentence[text_offsets] = True
        positions = np.arange(len(starts_sentence))
        starts_sentence = (
            positions - np.maximum.accumulate(positions * starts_sentence)
        ) % MAX_SENTENCE_WORDS == 0
        sentence_ids = np.cumsum(starts_sentence) - 1
        packed_pairs = np.sort(
            sentence_ids << 32 | normalized.indices.to_numpy()[token_ids]
        )
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
        sentence_starts = np.flatnonzero(np.diff(packed_pairs >> 32, prepend=-1))
        return cls(
            normalized.dictionary,
            packed_pairs & 0xFFFFFFFF,
            sentence_starts,
            sentence_ids[text_offsets],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one scalar or row per vocabulary word, over the words of each sentence."""
        return np.add.reduceat(values[self.words], self.sentence_starts)

    def word_lists(self) -> pa.LargeListArray:
        offsets = np.append(self.sentence_starts, len(self.words))
        return pa.LargeListArray.from_arrays(offsets, self.vocabulary.take(self.words))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the tokens and the index of each text's first token.

    Runs of three or more single-character tokens are merged into one token.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(token_lists.values).to_numpy()
    if lengths.max() > MAX_WORD_CHARACTERS:
        wrapped_texts = pc.replace_substring_regex(
            texts, rf"([^\s\v]{{{MAX_WORD_CHARACTERS}}})([^\s\v])", r"\1 \2"
        )
        token_lists = pc.ascii_split_whitespace(wrapped_texts)
        lengths = pc.utf8_length(token_lists.values).to_numpy()
    text_offsets = token_lists.offsets.to_numpy()[:-1]
    continues_run = np.append(False, (lengths[1:] == 1) & (lengths[:-1] == 1))
    continues_run[text_offsets] = False
    starts_token = ~(
        continues_run
        & (np.append(False, continues_run[:-1]) | np.append(continues_run[1:], False))
    )
    offsets = byte_offsets(token_lists.values)[np.append(starts_token, True)]
    tokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), token_lists.values.buffers()[2]
    )
    return tokens, np.cumsum(starts_token)[text_offsets] - 1
