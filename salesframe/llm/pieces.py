"""Encoding and decoding with a vocabulary of scored pieces.

A text's ids are those of its likeliest segmentation (Viterbi search over a
unigram model). Spaces become a marker inside the pieces, and signs without a
piece are written as bytes, so that decoding gives back every text exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from salesframe.llm.tokens import parts_of, tokenizer_file
from salesframe.sources.tables import read_table

MARKER = "▁"
BYTE_PENALTY = 10.0  # below the lowest score of a piece, for each sign written as bytes
GROUP_BYTES = 1 << 18
PART_BYTES, PART_IDS = 1 << 20, 1 << 18  # of texts and of ids handled at a time, a longer one alone; bounds a task's memory
CUT = "\x01"


def log_scores(model: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Log probabilities of the pieces.

    Unigram models hold them. Merge-based models score pieces with their
    negative rank instead, 0, -1, -2 and so on; by Zipf's law, the piece of
    rank r then has a probability in proportion to 1 / (r + 1).
    """
    scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
    if scores.min() < -1000:
        scores = -np.log1p(-scores)
        scores -= np.log(np.exp(scores).sum())
    return scores


class DoubleArray:
    """A trie of byte strings in two arrays: from node s, byte b leads to
    ``base[s] + b``, if ``check`` there is s."""

    def __init__(self, entries: dict[bytes, int]):
        size = 1 << 12
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        self.check[0] = 0
        waiting, free, top = [(0, 0, sorted(entries))], 256, 256
        while waiting:
            node, depth, keys = waiting.pop()
            if len(keys[0]) == depth:
                self.value[node] = entries[keys[0]]
                keys = keys[1:]
            if not keys:
                continue
            groups: dict[int, list[bytes]] = {}
            for key in keys:
                groups.setdefault(key[depth], []).append(key)
            signs = np.fromiter(groups, np.int64)
            if len(signs) == 1:  # fills a gap that wider nodes left
                while self.check[free] >= 0:
                    free += 1
                    self._reserve(free + 512)
                base, top = free - int(signs[0]), max(top, free + 1)
            else:
                base = top - int(signs.min())
                top += int(signs.max() - signs.min()) + 1
            self._reserve(max(top, free) + 512)
            self.base[node] = base
            self.check[base + signs] = node
            waiting += [(base + sign, depth + 1, below) for sign, below in groups.items()]

    def _reserve(self, size: int) -> None:
        while len(self.check) < size:
            grown = len(self.check)
            self.base = np.concatenate([self.base, np.zeros(grown, np.int32)])
            self.check = np.concatenate([self.check, np.full(grown, -1, np.int32)])
            self.value = np.concatenate([self.value, np.full(grown, -1, np.int32)])


class PieceCoder:
    """Encodes and decodes texts with a model's pieces. Inside it, a space stands
    for the marker, so a marker sign in a text is a sign like any other."""

    def __init__(self, model_file: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        usable = {model.id_to_piece(i).replace(MARKER, " ").encode(): i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.first_byte = model.piece_to_id("<0x00>")
        self.scores = log_scores(model)
        self.penalty = self.scores[list(usable.values())].min() - BYTE_PENALTY
        self.trie = DoubleArray(usable)
        self.longest = max(map(len, usable))
        written = [b""] * model.get_piece_size()
        for piece, i in usable.items():
            written[i] = piece
        written[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]
        self.sizes = np.array([len(piece) for piece in written])
        self.written = np.frombuffer(b"".join(written), np.uint8)

    def _segment(self, signs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi search over many words at once, one row each: ids and how many a word has."""
        rows, width = signs.shape
        best = np.full((rows, width + 1), -np.inf)
        best[:, 0] = 0
        piece, start = np.zeros((2, rows, width + 1), np.int32)
        trie = self.trie
        for at in range(width):
            here = np.flatnonzero((best[:, at] > -np.inf) & (lengths > at))
            lead = signs[here, at]
            sign_size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            single = np.zeros(len(here), bool)
            live, node = np.arange(len(here)), np.zeros(len(here), np.int32)
            for end in range(at + 1, min(width, at + self.longest) + 1):
                below = trie.base[node] + signs[here[live], end - 1]
                found = trie.check[below] == node
                live, node = live[found], below[found]
                if not len(live):
                    break
                ids = trie.value[node]
                hits = ids >= 0
                of, ids = live[hits], ids[hits]
                single[of[sign_size[of] == end - at]] = True
                row = here[of]
                score = best[row, at] + self.scores[ids]
                better = score > best[row, end]
                row = row[better]
                best[row, end], piece[row, end], start[row, end] = score[better], ids[better], at
            row, size = here[~single], sign_size[~single]
            better = best[row, at] + self.penalty > best[row, at + size]
            row, size = row[better], size[better]
            best[row, at + size] = best[row, at] + self.penalty
            for i in range(1, 1 + size.max(initial=0)):
                own = row[size >= i]
                piece[own, at + i], start[own, at + i] = self.first_byte + signs[own, at + i - 1].astype(np.int32), at + i - 1
        counts, backwards, at = np.zeros(rows, np.int64), [], lengths.copy()
        while (open_rows := np.flatnonzero(at > 0)).size:
            backwards.append((open_rows, counts[open_rows].copy(), piece[open_rows, at[open_rows]]))
            counts[open_rows] += 1
            at[open_rows] = start[open_rows, at[open_rows]]
        ends, ids = np.cumsum(counts), np.zeros(counts.sum(), np.int32)
        for row, from_end, found in backwards:
            ids[ends[row] - 1 - from_end] = found
        return ids, counts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has. Words of like length are searched together."""
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        starts, counts, parts = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64), []
        group = np.ceil(np.log2(np.maximum(sizes, 4)) * 2)
        for key in np.unique(group):
            own = np.flatnonzero(group == key)
            width = int(sizes[own].max())
            for some in np.array_split(own, 1 + len(own) * width // GROUP_BYTES):
                places = starts[some, None] + np.arange(width)
                inside = np.arange(width) < sizes[some, None]
                signs = np.where(inside, joined[np.minimum(places, len(joined) - 1)], 0) if len(joined) else np.zeros(places.shape, int)
                ids, counts[some] = self._segment(signs.astype(np.uint8), sizes[some])
                parts.append((some, ids))
        first, flat = np.cumsum(counts) - counts, np.zeros(counts.sum(), np.int32)
        for some, ids in parts:
            flat[spread(first[some], counts[some])] = ids
        return flat, counts

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null and empty texts have none.

        No piece goes on after a space that follows another sign, so texts are
        cut there and each different word is searched once.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        space, nothing = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
        marked = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        clashing = pc.match_substring(marked, CUT)
        cut = pc.replace_substring_regex(pc.if_else(clashing, "", marked), "([^ ])( )", r"\1" + CUT + r"\2")
        words = pc.split_pattern(cut, CUT)
        distinct = words.flatten().dictionary_encode()
        flat, counts = self._encode_words(distinct.dictionary)
        codes = distinct.indices.to_numpy(zero_copy_only=False)
        ids = flat[spread((np.cumsum(counts) - counts)[codes], counts[codes])]
        ends = np.concatenate([[0], np.cumsum(counts[codes])])
        found = pa.ListArray.from_arrays(pa.array(ends[words.offsets.to_numpy()], pa.int32()), pa.array(ids, pa.int32()))
        if not pc.any(clashing).as_py():
            return found
        # Texts that hold the sign for a cut are searched whole.
        lists, whole = found.to_pylist(), np.flatnonzero(clashing.to_numpy(zero_copy_only=False))
        for i in whole:
            lists[i] = self._encode_words(marked[i:i + 1])[0]
        return pa.array(lists, found.type)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null and empty lists give empty texts."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        signs = self.written[spread((np.cumsum(self.sizes) - self.sizes)[flat], self.sizes[flat])].tobytes()
        ends = np.concatenate([[0], np.cumsum(self.sizes[flat])])
        cuts = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]).astype(np.int64)]
        return pa.array([signs[a + 1:b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])], pa.string())


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``starts`` and have ``sizes``, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def piece_columns(spark: SparkSession, model_path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Functions that encode a column of texts to ids, and decode ids to texts."""
    with open(model_path, "rb") as file:
        coder = spark.sparkContext.broadcast(PieceCoder(file.read()))  # as large as the vocabulary

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([coder.value.encode(part) for part in parts_of(texts, pc.binary_length(texts), PART_BYTES)])

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays([coder.value.decode(part) for part in parts_of(ids, pc.list_value_length(ids), PART_IDS)])

    return encode, decode


def run_piece_ids(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives its text back."""
    encode, decode = piece_columns(spark, model_path or tokenizer_file(name="piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", encode("text").alias("piece_ids"))
    return docs.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"),
                       (decode("piece_ids") == F.coalesce("text", F.lit(""))).alias("restored"))
