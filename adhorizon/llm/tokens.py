"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from string import ascii_lowercase
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Maximum number of distinct words in each worker's token id cache; about 30 bytes per entry.
WORD_CACHE_SIZE = 1_500_000
# Number of texts per tokenizer call.
ENCODE_BATCH_SIZE = 128
# Lowercase Latin-1 letters and common trailing punctuation.
LETTERS = ascii_lowercase + "".join(filter(str.islower, map(chr, range(0xDF, 0x100))))
PUNCTUATION = ".,:;!?#$%&*"
# Synthetic text for detecting whether case, spacing or punctuation make per-word and full-text encoding differ.
PROBE_TEXT = f"{LETTERS}{PUNCTUATION} The Cat's  hat,\tred. It\nwasn't 12.50!!. Éa ΟΔΟΣ, é. 東京, a.b., 's. "


def _encode_and_concat(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct part once and concatenate the results within each list."""
    dict_array = parts.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            parts.offsets, encode(dict_array.dictionary).take(dict_array.indices)
        ),
        b"",
    )


class Encoder:
    """Encodes text as token ids followed by ``end_id``, packed as little-endian integers of ``id_bytes`` bytes.

    ``path`` defaults to a vocabulary in ``TOKENIZER_DIR``. The file is read on the driver, but the tokenizer
    is built lazily where texts are encoded. If the tokenizer ignores case and whitespace, each worker
    encodes each distinct word only once, which produces the same ids several times faster.
    """

    def __init__(
        self, path: str | None = None, end_id: int = 1, id_bytes: Literal[2, 4] = 2
    ):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        self.end_id = end_id
        self.id_bytes = id_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, Tokenizer)
        }

    @cached_property
    def works_by_word(self) -> bool:
        """Whether per-word and full-text encoding produce the same ids for ``PROBE_TEXT``."""
        return self._by_word(pa.array([PROBE_TEXT])) == self._whole(
            pa.array([PROBE_TEXT])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition)
        if (
            max_id := max(tokenizer.get_vocab_size() - 1, self.end_id)
        ) >> 8 * self.id_bytes:
            raise ValueError(f"Id {max_id} does not fit into {self.id_bytes} bytes.")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _pack(self, ids) -> bytes:
        return np.asarray(ids).astype(f"<u{self.id_bytes}").tobytes()

    def _whole(self, texts: pa.Array) -> pa.Array:
        packed = []
        for offset in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = texts.slice(offset, ENCODE_BATCH_SIZE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed += [self._pack(encoding.ids) for encoding in encodings]
        return pa.array(packed, pa.binary())

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each character in ``LETTERS`` to its pre-tokenized form."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            {
                ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
                for letter in LETTERS
            }
            if pre_tokenizer
            else {}
        )

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words.

        Words containing only ``LETTERS`` need no normalising or splitting, so they are passed directly to the model.
        """
        is_plain = pc.match_substring_regex(words, f"^[{LETTERS}]+$")
        plain_words = (
            " ".join(words.filter(is_plain).to_pylist())
            .translate(self._spelling)
            .split()
        )
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        offsets = array("i", [0])
        for word in plain_words:
            ids.extend([token.id for token in tokenize(word)])
            offsets.append(len(ids) * self.id_bytes)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._pack(ids))]
        id_arrays = [
            pa.Array.from_buffers(pa.binary(), len(plain_words), buffers),
            self._whole(words.filter(pc.invert(is_plain))),
        ]
        return pa.concat_arrays(id_arrays).take(
            pc.sort_indices(pc.sort_indices(pc.invert(is_plain)))
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding any misses.

        The hash table is built from ``words`` because the cache is much larger.
        """
        match_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._word_ids, self._new_words(new_words)])
        self._words = pa.concat_arrays(
            [self._words, new_words[: WORD_CACHE_SIZE - len(self._words)]]
        )
        self._word_ids = ids[: len(self._words)]
        return ids.take(cache_indices)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        def encode_words(words: pa.Array) -> pa.Array:
            """Encode plain words and trailing punctuation separately, so "Cat," reuses the cache entry for "cat"."""
            lowercased = pc.ascii_lower(words)
            suffixes = pc.utf8_ltrim(lowercased, LETTERS)
            separated = pc.binary_join_element_wise(
                pc.ascii_rtrim(lowercased, PUNCTUATION), suffixes, " "
            )
            normalised = pc.if_else(
                pc.equal(pc.ascii_ltrim(suffixes, PUNCTUATION), ""), separated, words
            )
            return _encode_and_concat(
                pc.ascii_split_whitespace(normalised), self._recalled
            )

        return _encode_and_concat(pc.ascii_split_whitespace(texts), encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. A null or empty text produces only ``end_id``."""
        texts = texts.cast(pa.string()).fill_null("")
        ids = self._by_word(texts) if self.works_by_word else self._whole(texts)
        return pc.binary_join_element_wise(ids, self._pack([self.end_id]), b"")
