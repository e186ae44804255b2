"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's texts are cut before pairs merge: contractions, words,
# numbers and other signs, each with one leading space, and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CUT = "\x01"
PART_BYTES = 2 << 20  # texts encoded at a time, a longer one alone; bounds a task's memory


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's file in ``folder``, or else in the folder ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write bytes as visible signs: printable Latin-1 as
    itself, the other bytes in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes columns of texts, each different word of a column once."""

    def __init__(self, vocabulary: bytes):
        parsed = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        signs = _byte_of_sign()
        ranks = {bytes(signs[c] for c in token): i
                 for token, i in parsed["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._markers = list(special)
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._bytes[list(ranks.values())] = [len(token) for token in ranks]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many belong to each.

        Words with one leading space and no other white space at their ends
        keep their ids when written one after another, so they are encoded as
        a single text and cut apart by their bytes.
        """
        trimmed = pc.utf8_trim_whitespace(words)
        joinable = pc.and_(pc.starts_with(words, " "),
                           pc.equal(pc.binary_length(trimmed), pc.subtract(pc.binary_length(words), 1)))
        joinable = pc.and_(joinable, pc.greater(pc.binary_length(trimmed), 0)).to_numpy(zero_copy_only=False)
        regular = words.filter(pa.array(joinable))
        joined = np.array(self._bpe.encode_ordinary("".join(regular.to_pylist())), np.int32)
        ends = np.cumsum(pc.binary_length(regular).to_numpy(zero_copy_only=False))
        cuts = np.searchsorted(np.cumsum(self._bytes[joined]), ends) + 1
        others = [self._bpe.encode_ordinary(w) for w in words.filter(pa.array(~joinable)).to_pylist()]
        sizes = np.zeros(len(words), np.int64)
        sizes[joinable] = np.diff(cuts, prepend=0)
        sizes[~joinable] = [len(ids) for ids in others]
        of_joined = np.repeat(joinable, sizes)
        flat = np.empty(len(of_joined), np.int32)
        flat[of_joined] = joined
        flat[~of_joined] = np.fromiter(chain.from_iterable(others), np.int32)
        return flat, sizes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null and empty texts have none.

        A single space between two words always starts a new piece of the
        split pattern, so texts are cut there and each different word is
        encoded once. Texts with longer runs of spaces are encoded whole, and so
        are those with a marker such as ``<|endoftext|>``, which is a single id.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring(texts, "  ")
        for found in (_CUT, *self._markers):
            whole = pc.or_(whole, pc.match_substring(texts, found))
        cut = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", _CUT + " "), _CUT)
        words = cut.flatten().dictionary_encode()
        flat, sizes = self._words(words.dictionary)
        codes = words.indices.to_numpy(zero_copy_only=False)
        length = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(length)])
        first = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        ids = flat[np.arange(ends[-1]) + np.repeat(first, length)]
        offsets = ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        if pc.any(whole).as_py():
            parts = np.split(ids, offsets[1:-1])
            for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
                parts[i] = np.array(self._bpe.encode(texts[i].as_py(), allowed_special="all"), np.int32)
            ids = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=2)
def text_encoder(vocabulary: bytes) -> TextEncoder:
    return TextEncoder(vocabulary)


def parts_of(rows: pa.Array, sizes: pa.Array, most: int) -> list[pa.Array]:
    """``rows`` in parts of about ``most`` in all, by the ``sizes`` of the rows; at least one part."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), len(rows)]
    return [rows[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _per_text(spark: SparkSession, tokenizer: str, returns: str, result) -> callable:
    with open(tokenizer, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())  # one file of fixed size

    @F.arrow_udf(returns)
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(vocabulary.value)
        return pa.concat_arrays([result(encoder.encode(part)) for part in parts_of(texts, pc.binary_length(texts), PART_BYTES)])

    return encoded


def token_ids(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """The token ids of ``text`` as an array."""
    return _per_text(spark, tokenizer, "array<int>", lambda ids: ids)(text)


def token_count(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """The number of tokens of ``text``."""
    return _per_text(spark, tokenizer, "int", pc.list_value_length)(text)
