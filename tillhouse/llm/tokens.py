"""Tokenisation from a ``tokenizers`` definition, encoding each distinct word once when that gives identical ids."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.texts import WordCache, concat_list_groups

ID_LIST_TYPE = pa.large_list(pa.uint32())
# Latin-1 letters stay letters under any normalisation, so punctuation after them always starts a new token.
PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?]*)$"
LOWER_CASE = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PROBE_TEXT = " It's  THE end,\tof Ärger!? Straße.\n\n3.14 é, (naïve)... x;y 語 'll\r\n"


def text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.LargeListArray]:
    """Build a function that encodes texts as token ids, without added special tokens, padding or truncation.

    If the tokenizer has an end-of-word suffix and ignores case and spacing in ``PROBE_TEXT``, texts are encoded word
    by word, which is several times faster and gives the same ids. Otherwise each text is encoded in full.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_texts(texts: pa.Array) -> pa.LargeListArray:
        return pa.array(
            [_encode(tokenizer, text) for text in texts.to_pylist()], ID_LIST_TYPE
        )

    if not (
        getattr(tokenizer.model, "end_of_word_suffix", None) and tokenizer.pre_tokenizer
    ):
        return encode_texts
    encode_by_word = partial(_encode_by_word, WordCache(_word_encoder(tokenizer)))
    probe = pa.array([PROBE_TEXT], pa.large_string())
    return (
        encode_by_word
        if encode_by_word(probe).to_pylist() == encode_texts(probe).to_pylist()
        else encode_texts
    )


def _encode_by_word(memo: WordCache, texts: pa.Array) -> pa.LargeListArray:
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.values.dictionary_encode()
    letters, punctuation = pc.extract_regex(
        encoded.dictionary, PLAIN_WORD_PATTERN
    ).flatten()
    part_tokens = memo(
        pa.concat_arrays(
            [
                pc.coalesce(pc.utf8_lower(letters), encoded.dictionary),
                punctuation.fill_null(""),
            ]
        )
    )
    interleaved = part_tokens.take(np.arange(len(part_tokens)).reshape(2, -1).T.ravel())
    word_tokens = concat_list_groups(interleaved, np.arange(0, len(part_tokens) + 1, 2))
    return concat_list_groups(
        word_tokens.take(encoded.indices), word_lists.offsets.to_numpy()
    )


def _word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.LargeListArray]:
    """Build a function that encodes individual words as token ids.

    Plain lower-case words need no normalising or splitting, so they are mapped to the model's alphabet and passed
    to it directly.
    """
    tokenize = tokenizer.model.tokenize
    char_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in LOWER_CASE
    }

    def encode_word(word: str) -> list[int]:
        if word.strip(LOWER_CASE):
            return _encode(tokenizer, word)
        return [token.id for token in tokenize(word.translate(char_map))]

    return lambda words: pa.array(
        [encode_word(word) for word in words.to_pylist()], ID_LIST_TYPE
    )


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
