"""Pretrained tokenizer loading and the storage format for token ids.

Token ids are packed into a binary value of little-endian unsigned 32-bit integers, which
`numpy.frombuffer(ids, "<u4")` can read and Spark can slice, concatenate and hash natively.
Each tokenizer file is read once on the driver, and its content is sent to the executors.
"""

import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from itertools import batched, filterfalse, pairwise, product
from pathlib import Path
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

ID_BYTES = 4

_CACHE_BYTES = 160 << 20
_ENTRY_BYTES = 130
_WORDS_PER_CALL = 256
_PROBE_WORDS = ["ab", "Z", "7", "?", "'s", "é"]


@dataclass(frozen=True)
class VocabularyFile:
    """An in-memory tokenizer file. Equality is based on name and digest."""

    name: str
    digest: bytes
    content: bytes = field(repr=False, compare=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "VocabularyFile":
        """Read a tokenizer file from a local directory, defaulting to `$TOKENIZER_DIR`."""
        content = (Path(directory or os.environ["TOKENIZER_DIR"]) / name).read_bytes()
        return cls(name, sha256(content).digest(), content)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceCache(dict):
    """A cache from text pieces to packed token ids that encodes misses in one batch.

    When full, it evicts the newest entries first, since frequent pieces tend to be seen early.
    """

    def __init__(
        self, encode_fn: Callable[[list[str]], Iterable[bytes]], max_bytes: int
    ):
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._bytes = 0

    def look_up(self, pieces: Sequence[str]) -> list[bytes]:
        """Return the packed token ids for each piece, encoding and caching any misses."""
        if self._bytes > self._max_bytes:
            while self._bytes > self._max_bytes * 3 // 4:
                piece, ids = self.popitem()
                self._bytes -= _ENTRY_BYTES + len(piece) + len(ids)
        misses = list(set(filterfalse(self.__contains__, pieces)))
        encoded = list(self._encode(misses))
        self.update(zip(misses, encoded, strict=True))
        self._bytes += (
            _ENTRY_BYTES * len(misses) + sum(map(len, misses)) + sum(map(len, encoded))
        )
        return list(map(self.__getitem__, pieces))


class JsonTokenizer:
    """Wrapper for a `tokenizers` file that encodes without truncation, padding or added specials.

    `reach` is the length of the longest special token, which bounds how far from a chunk edge
    tokenization can be affected.
    """

    def __init__(self, content: bytes):
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        special_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self.reach = max(map(len, special_tokens), default=0)
        self._words = PieceCache(self._encode_words, _CACHE_BYTES)
        self._by_word = (
            set(whitespace).isdisjoint("".join(special_tokens))
            and self._drops_white_space()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids.

        If whitespace acts only as a word separator, each distinct word is encoded once and cached.
        """
        if not self._by_word:
            return pa.array(
                [pack_ids(self._ids(text)) for text in texts.to_pylist()], pa.binary()
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        dictionary_ids = self._words.look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.array(dictionary_ids, pa.binary()).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Return the token ids and each pre-token's starting (character offset, token index)."""
        encoding = self._library.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        start_indices = [
            i
            for i, word_id in enumerate(word_ids)
            if i == 0 or word_id != word_ids[i - 1]
        ]
        return encoding.ids, [
            (offsets[token_index][0], token_index) for token_index in start_indices
        ]

    def _ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Yield packed token ids for each word, encoding in batches to reduce per-call overhead."""
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._library.encode(" ".join(batch), add_special_tokens=False)
            ids, token_starts = pack_ids(encoding.ids), [
                start for start, _ in encoding.offsets
            ]
            word_starts = np.cumsum([0, *map(len, batch)]) + np.arange(len(batch) + 1)
            byte_offsets = ID_BYTES * np.searchsorted(token_starts, word_starts)
            yield from [
                ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())
            ]

    def _drops_white_space(self) -> bool:
        return all(
            self._ids(left + separator + right) == self._ids(left) + self._ids(right)
            for left, separator, right in product(
                _PROBE_WORDS, [*whitespace, "  "], _PROBE_WORDS
            )
        )


class SentencePieceTokenizer:
    """Wrapper for a `sentencepiece` model whose pieces do not span words. Adds no BOS or EOS."""

    reach = 0

    def __init__(self, content: bytes):
        self._library = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        encoded = self._library.encode(texts.to_pylist(), num_threads=1)
        return pa.array(map(pack_ids, encoded), pa.binary())

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Return the token ids and each word's starting (character offset, token index)."""
        encoding = self._library.encode(text, return_type="offset_mapping")
        word_starts = [
            (start, token_index)
            for token_index, (start, stop) in enumerate(encoding["offsets"])
            if text[start:stop].startswith(" ") and text[start - 1] != " "
        ]
        return encoding["ids"], word_starts


@lru_cache(maxsize=1)
def load_tokenizer(file: VocabularyFile) -> JsonTokenizer | SentencePieceTokenizer:
    """Load the tokenizer for `file`, caching it across tasks in each Python worker."""
    tokenizer_cls = (
        SentencePieceTokenizer if file.name.endswith(".model") else JsonTokenizer
    )
    return tokenizer_cls(file.content)
