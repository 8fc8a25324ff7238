"""SentencePiece encoding and decoding for merge-type vocabularies.

A text becomes symbols of one character each.  An agenda ordered by score
holds the adjacent pairs that form a piece; the best pair merges first, and
its new neighbours join the agenda.  Pieces never reach across the start of a
word, so each word is merged on its own and kept in the worker's cache.

The new words of a batch are merged side by side: each row of an array is one
word's agenda, and a step merges the best pair of every row.  Long words use a
heap each.  All new words are then checked against the sentencepiece library
together, and where the two differ the library's ids count.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.common import read_table, text_slices

SPACE = "▁"  # the vocabulary's visible space
NEVER = np.int32(2**31 - 1)  # the rank of a pair that forms no piece
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
CACHED_WORDS, CACHED_LENGTH = 200_000, 40  # words a worker keeps, and the longest of them


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """The pieces of ``text``: of all adjacent pairs that form a piece, the one
    with the best score merges first, the leftmost among equals."""
    symbols: list[str] = list(text)
    after = [*range(1, len(symbols)), -1]
    before = [*range(-1, len(symbols) - 1)]
    agenda = [(-scores[pair], i, pair) for i in range(len(symbols) - 1) if (pair := symbols[i] + symbols[i + 1]) in scores]
    heapify(agenda)
    while agenda:
        _, left, pair = heappop(agenda)
        right = after[left]
        if right < 0 or not symbols[left] or symbols[left] + symbols[right] != pair:
            continue  # one of the two has merged with another neighbour meanwhile
        symbols[left], symbols[right] = pair, ""
        after[left] = after[right]
        if after[left] >= 0:
            before[after[left]] = left
        for first, second in ((before[left], left), (left, after[left])):
            if first >= 0 and second >= 0 and (pair := symbols[first] + symbols[second]) in scores:
                heappush(agenda, (-scores[pair], first, pair))
    return [s for s in symbols if s]


class PairTable:
    """Which two neighbouring pieces form a piece, as arrays."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float]):
        self.size = max(ids.values()) + 1
        pairs = {
            ids[piece[:cut]] * self.size + ids[piece[cut:]]: ids[piece]
            for piece in scores
            for cut in range(1, len(piece))
            if piece[:cut] in scores and piece[cut:] in scores
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.formed = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        order = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = np.zeros(self.size, np.int32)
        self.rank[[ids[p] for p in scores]] = [order[score] for score in scores.values()]

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece each pair forms and its rank by score, ``NEVER`` where it forms none."""
        wanted = left * self.size + right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        formed = self.formed[place]
        return formed, np.where((self.pairs[place] == wanted) & (left >= 0) & (right >= 0), self.rank[formed], NEVER)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merges every row of ids as far as it goes.  -1 fills the rows up, at
        least in the last column."""
        done = np.full_like(symbols, -1)
        rows = np.arange(len(symbols))
        formed, rank = self.join(symbols[:, :-1], symbols[:, 1:])
        while True:
            best = rank.argmin(axis=1)
            going = rank[np.arange(len(rows)), best] < NEVER
            done[rows[~going], : symbols.shape[1]] = symbols[~going]
            if not going.any():
                return done
            rows, best, symbols, formed, rank = (x[going] for x in (rows, best, symbols, formed, rank))
            each = np.arange(len(rows))
            symbols[each, best] = formed[each, best]
            symbols = symbols[np.arange(symbols.shape[1]) != best[:, None] + 1].reshape(len(rows), -1)
            others = np.arange(rank.shape[1]) != best[:, None]
            formed, rank = formed[others].reshape(len(rows), -1), rank[others].reshape(len(rows), -1)
            for left in (best - 1, best):
                near = (left >= 0) & (left < rank.shape[1])
                at, where = each[near], left[near]
                formed[at, where], rank[at, where] = self.join(symbols[at, where], symbols[at, where + 1])


class PieceEncoder:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, model_file: str):
        self.library = library = SentencePieceProcessor(model_file=model_file)
        pieces = range(library.get_piece_size())
        special = {i for i in pieces if library.is_control(i) or library.is_unknown(i) or library.is_unused(i) or library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in pieces}
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in pieces if i not in special}
        if library.normalize("a") != f"{SPACE}a" or any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("the vocabulary must mark the start of words, and only there")
        # Ids by code point; a character outside the vocabulary has -2 minus its code point.
        self.characters = -2 - np.arange(sys.maxunicode + 1)
        for piece in self.scores:
            if len(piece) == 1:
                self.characters[ord(piece)] = self.ids[piece]
        self.table = PairTable(self.ids, self.scores)
        self.cache: dict[str, bytes] = {}

    def character_bytes(self, character: str) -> list[int]:
        """Ids that stand for a character outside the vocabulary."""
        return [self.ids.get(f"<0x{b:02X}>", self.library.unk_id()) for b in character.encode()]

    def word_ids(self, word: str) -> list[int]:
        pieces = merged(word, self.scores)
        return [i for p in pieces for i in ([self.ids[p]] if p in self.scores else self.character_bytes(p))]

    def words_ids(self, words: list[str], block: int = 4096) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Words of similar length, their ids in one array and the number of each word's ids."""
        words = sorted(words, key=len)
        short = sum(len(w) <= CACHED_LENGTH for w in words)
        for start in range(0, short, block):
            part = words[start : min(short, start + block)]
            lengths = np.array([len(w) for w in part])
            symbols = np.full((len(part), lengths[-1] + 1), -1, np.int64)
            points = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32)
            symbols[np.arange(symbols.shape[1]) < lengths[:, None]] = self.characters[points]
            joined = self.table.merge(symbols)
            used = joined != -1
            ids, counts = joined[used], used.sum(axis=1)
            if (ids < 0).any():
                owner = np.repeat(np.arange(len(part)), counts)
                spelt = [[i] if i >= 0 else self.character_bytes(chr(-2 - i)) for i in ids.tolist()]
                counts = np.bincount(np.repeat(owner, [len(x) for x in spelt]), minlength=len(part))
                ids = np.fromiter(chain.from_iterable(spelt), np.int64)
            yield part, ids, counts
        for word in words[short:]:
            ids = np.array(self.word_ids(word), np.int64)
            yield [word], ids, np.array([len(ids)])

    def learn(self, words: list[str]) -> None:
        """Puts new words into the cache, checked against the library."""
        for part, ids, counts in self.words_ids(words):
            # The library puts the first space before a text itself.
            expected = self.library.encode([w[1:].replace(SPACE, " ") for w in part if w != SPACE], num_threads=1)
            if SPACE in part:
                expected.insert(part.index(SPACE), [self.ids[SPACE]])
            if counts.tolist() != [len(x) for x in expected] or ids.tolist() != list(chain.from_iterable(expected)):
                counts = np.array([len(x) for x in expected])
                ids = np.fromiter(chain.from_iterable(expected), np.int64)
            packed, ends = ids.astype("<u4").tobytes(), (4 * counts.cumsum()).tolist()
            self.cache.update(zip(part, (packed[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids with begin and end, as little-endian 32-bit integers."""
        words = [WORDS.findall(t) for t in self.library.normalize(texts)]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = list(set(chain.from_iterable(words)).difference(self.cache))
        self.learn(new)
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        encoded = [b"".join([begin, *map(self.cache.__getitem__, w), end]) for w in words]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.cache[word]
        return encoded

    def decode(self, encoded: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(ids, "<u4").tolist() for ids in encoded], num_threads=1)


@lru_cache(maxsize=1)
def encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder; its cache serves all tasks that the worker runs."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id``, ``token_ids`` (packed little-endian
    32-bit ids with begin and end), ``n_tokens`` and ``decoded``, the text that
    the ids give back.

    NULL encodes as the empty text, which has the two marks alone.  Whole
    texts are encoded; a very long one is held in its worker alone.  Repeated
    rows give repeated results, and other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in batches:
            start = 0
            for texts in text_slices(batch["text"], 1 << 18):
                encoded = pieces.encode(texts)
                columns = [
                    batch["doc_id"].slice(start, len(texts)),
                    pa.array(encoded, pa.binary()),
                    pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                    pa.array(pieces.decode(encoded), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "n_tokens", "decoded"])
                start += len(texts)
        # The worker lives on and may serve other operators next.
        pieces.cache.clear()
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, token_ids binary, n_tokens bigint, decoded string")


def model_path(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of every document's ids and of the decoded text."""
    return encode_documents(read_table(spark, folder, "documents"), model_path()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
