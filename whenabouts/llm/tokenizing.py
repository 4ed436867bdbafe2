"""Encode batches of documents with a ``tokenizers`` model, tokenizing each distinct word only once."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from whenabouts.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from whenabouts.llm.texts import Words, byte_class, classify

# A task clears its word cache once it exceeds this many words or token ids.
MEMO_WORDS, MEMO_IDS = 900_000, 2**23
WORDS_PER_CALL = 200

ASCII_LETTER = byte_class(rb"[A-Za-z]")
PUNCTUATION = byte_class(rb"[!-/:;=?@]")
# ASCII and Latin-1 letters. In UTF-8 the latter are 0xC3 followed by a byte in LATIN_TAIL.
PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
LATIN_TAIL = byte_class(rb"[\x80-\x96\x98-\xB6\xB8-\xBF]")
# Sample texts used to verify that word-by-word and whole-text tokenization produce the same ids.
PROBE_TEXTS = (
    ". ".join([PLAIN_LETTERS, *PLAIN_LETTERS]),
    "The quick  brown fox's dog,\tand 1,234.5 Éclairs...\n\nIt isn't e.g. x.y,z\r\n",
    " lead\x0bing\x0c \u0301 Straße, ΟΔΟΣ. 東京 \U0001f600 trailing ",
)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON definition, which is sent to the executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @staticmethod
    def from_file(path: str | Path, end_id: int) -> Encoding:
        return Encoding(Path(path).read_text(encoding="utf-8"), end_id)


class Encoder:
    """Encodes each text as token ids, without special tokens, and appends the end id. Null is treated as empty.

    Most words in a corpus are repeats. A tokenizer that uses an end-of-word suffix and drops whitespace
    encodes a word independently of its context, so the ids are cached per word. Other tokenizers, and
    any that fail the ``PROBE_TEXTS`` check, fall back to encoding whole texts.
    """

    def __init__(self, encoding: Encoding) -> None:
        self.end_id = encoding.end_id
        self.tokenizer = Tokenizer.from_str(encoding.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if isinstance(self.tokenizer.model, BPE):
            # The model's internal word cache outlives it, so a worker would leak memory with every task.
            self.tokenizer.model._resize_cache(0)
        self.n_ids = max(self.end_id, *self.tokenizer.get_vocab().values()) + 1
        self.memo = None
        if (
            getattr(self.tokenizer.model, "end_of_word_suffix", None)
            and self.tokenizer.pre_tokenizer is not None
        ):
            cache = WordTokenCache(self.tokenizer)
            probes = [
                *PROBE_TEXTS,
                *map(str, self.tokenizer.get_added_tokens_decoder().values()),
            ]
            if np.array_equal(
                cache.encode(pa.array(probes)).values,
                _encode_each(self.tokenizer, probes).values,
            ):
                self.memo = cache

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = (
            self.memo.encode(texts)
            if self.memo
            else _encode_each(self.tokenizer, texts.fill_null("").to_pylist())
        )
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )


class WordTokenCache:
    """Caches token ids per word. Words are split at ASCII whitespace and at punctuation that follows a letter."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

        # Words made of PLAIN_LETTERS are normalized and pre-tokenized per letter, then passed directly to the model.
        self.model_only = Tokenizer(tokenizer.model)
        self.model_only.pre_tokenizer = WhitespaceSplit()
        self.prepared = list(map(chr, range(0x100)))
        for letter in PLAIN_LETTERS:
            normalized = (
                letter
                if tokenizer.normalizer is None
                else tokenizer.normalizer.normalize_str(letter)
            )
            self.prepared[ord(letter)] = "".join(
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if len(self.numbers) > MEMO_WORDS or len(self.ids.values) > MEMO_IDS:
            self._forget()
        data = RaggedArray.from_binary(texts).values
        punct_offsets = np.flatnonzero(classify(data[2:], PUNCTUATION)) + 2
        after_latin = classify(data[punct_offsets - 1], LATIN_TAIL) & (
            data[punct_offsets - 2] == 0xC3
        )
        words = Words(
            texts,
            breaks=punct_offsets[
                classify(data[punct_offsets - 1], ASCII_LETTER) | after_latin
            ],
        )

        dict_encoded = words.take().dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self.numbers.__getitem__, unique_words), np.int64, len(unique_words)
        )
        new_ids = self._encode_words(
            dict_encoded.dictionary.filter(cache_indices >= len(self.ids)).cast(
                pa.large_string()
            )
        )
        self.ids = RaggedArray(
            np.append(self.ids.values, new_ids.values),
            np.append(self.ids.offsets, self.ids.offsets[-1] + new_ids.offsets[1:]),
        )
        word_indices = dict_encoded.indices.to_numpy()
        ids = self.ids.slices(
            self.ids.offsets[cache_indices][word_indices],
            self.ids.lengths[cache_indices][word_indices],
        )
        return RaggedArray(ids.values, ids.offsets[words.offsets])

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words, batching plain-letter ones: each has a single end-of-word token to split the output on."""
        is_plain = pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        batch_offsets = np.append(
            np.arange(0, len(plain_words), WORDS_PER_CALL), len(plain_words)
        )
        lines = pc.binary_join(
            pa.LargeListArray.from_arrays(batch_offsets, plain_words),
            pa.scalar(" ", words.type),
        ).to_pylist()
        plain_ids = _encode_each(
            self.model_only, [line.translate(self.prepared) for line in lines]
        ).values
        word_ends = np.flatnonzero(self.ends_word[plain_ids])
        if len(word_ends) != len(plain_words):
            return _encode_each(self.tokenizer, words.to_pylist())

        other_ids = _encode_each(self.tokenizer, words.filter(~is_plain).to_pylist())
        lengths = np.empty(len(words), np.int64)
        lengths[is_plain], lengths[~is_plain] = (
            np.diff(word_ends, prepend=-1),
            other_ids.lengths,
        )
        ids = RaggedArray(np.empty(lengths.sum(), "<u4"), lengths_to_offsets(lengths))
        for mask, values in ((is_plain, plain_ids), (~is_plain, other_ids.values)):
            ids.values[concat_ranges(ids.offsets[:-1][mask], lengths[mask])] = values
        return ids

    def _forget(self) -> None:
        # Each new word is assigned the next index, which is also its row in ``ids``.
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.ids = RaggedArray(np.empty(0, "<u4"), lengths_to_offsets([]))


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), "<u4"),
        lengths_to_offsets(list(map(len, ids))),
    )
