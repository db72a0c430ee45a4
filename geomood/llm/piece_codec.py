"""SentencePiece encoding and decoding for merge-type vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of
the piece they form.  The best pair merges first, the leftmost on ties, and
its new neighbours join the agenda.  Spaces and line ends bound the pieces
of such vocabularies, so a text is encoded word by word and each word's ids
are remembered while the word keeps coming up.  If no piece joins a letter to
another character than a space, words end there too, so that a word is learnt
once and not again before each mark.  Every new word is also encoded by the
sentencepiece library in the same Arrow batch, and the two must agree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from geomood.llm.store import send_file
from geomood.sources.tables import read_table

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
LETTERS = "A-Za-z\u00C0-\u024F"
#: Words that also end between letters and other characters.
LETTER_WORDS = re.compile(f"{SPACE}*(?:[{LETTERS}]+|[^{LETTERS}{SPACE}\n]+)|{SPACE}+|\n").findall
MIXED = re.compile(f"[{LETTERS}][^{LETTERS}{SPACE}]|[^{LETTERS}{SPACE}][{LETTERS}]").search
REMEMBERED = 250_000
REMEMBERED_LENGTH = 40
POSITION = (1 << 32) - 1


class PieceCodec:
    """Encoder over one model.

    ``words`` holds the ids of words met lately.  Once it is full it becomes
    ``earlier`` and starts anew, and words met again move back to it, so only
    words that stay away are forgotten.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        library, size = self.library, len(self.library)
        kept = [i for i in range(size)
                if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in kept}
        scores = sorted({library.get_score(i) for i in kept}, reverse=True)
        place = {score: rank for rank, score in enumerate(scores)}
        self.ranks = {piece: place[library.get_score(i)] for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.names = [str(i) for i in range(size)]
        joined = any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece) for piece in self.ids)
        probe = library.encode("\n ")
        if joined or len(probe) != 3 or any(library.is_unused(i) for i in kept):
            raise ValueError("not a merge vocabulary whose pieces end at spaces")
        self.split = WORDS if any(map(MIXED, self.ids)) else LETTER_WORDS
        self.words: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}

    def merge(self, word: str) -> tuple[int, ...]:
        """Ids of one word from the score-ordered agenda."""
        pieces = self.merge_short(word) if len(word) <= REMEMBERED_LENGTH else self.merge_long(word)
        try:
            return tuple([self.ids[piece] for piece in pieces])
        except KeyError:
            spelt = [[self.ids[piece]] if piece in self.ids
                     else [self.bytes[b] for b in piece.encode("utf-8", "replace")] for piece in pieces]
            return tuple(chain.from_iterable(spelt))

    def merge_short(self, word: str) -> list[str]:
        """Pieces of a short word; its agenda is a list, searched for the best pair."""
        symbols, rank_of = [*word], self.ranks.get
        agenda = [rank_of(a + b, POSITION) for a, b in pairwise(word)]
        while agenda and (best := min(agenda)) < POSITION:
            at = agenda.index(best)
            piece = symbols[at] + symbols.pop(at + 1)
            symbols[at] = piece
            del agenda[at]
            if at:
                agenda[at - 1] = rank_of(symbols[at - 1] + piece, POSITION)
            if at < len(agenda):
                agenda[at] = rank_of(piece + symbols[at + 1], POSITION)
        return symbols

    def merge_long(self, word: str) -> list[str]:
        """Pieces of a word of any length; its agenda is a heap over linked symbols."""
        size, rank_of = len(word), self.ranks.get
        symbols = [*word, ""]
        agenda = [rank << 32 | at for at in range(size - 1)
                  if (rank := rank_of(word[at:at + 2])) is not None]
        if agenda:
            heapify(agenda)
            after, before = list(range(1, size + 1)), list(range(-1, size))
            while agenda:
                top = heappop(agenda)
                at = top & POSITION
                follower = after[at]
                piece = symbols[at] + symbols[follower]
                if not symbols[at] or rank_of(piece) != top >> 32:
                    continue
                symbols[at], symbols[follower] = piece, ""
                after[at] = follower = after[follower]
                before[follower] = at
                if follower < size:
                    if (rank := rank_of(piece + symbols[follower])) is not None:
                        heappush(agenda, rank << 32 | at)
                if (previous := before[at]) >= 0:
                    if (rank := rank_of(symbols[previous] + piece)) is not None:
                        heappush(agenda, rank << 32 | previous)
        return [symbol for symbol in symbols if symbol]

    def learn(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """Ids of new words, each compared with the library's.

        The library sees a word after a line end, where it adds no space of
        its own; the first two ids are that space and the line end.
        """
        expected = self.library.encode(["\n" + word for word in words], num_threads=1)
        found = {}
        for word, ids in zip(words, expected, strict=True):
            found[word] = self.merge(word)
            if found[word] != tuple(ids[2:]):
                raise ValueError(f"encoding differs from the library's for {word[:80]!r}")
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin and end ids."""
        if not text:
            return []
        words = self.split(SPACE + text.replace(" ", SPACE))
        new = []
        for word in set(words).difference(self.words):
            if ids := self.earlier.get(word):
                self.words[word] = ids
            else:
                new.append(word)
        if new:
            self.words.update(self.learn(new))
        ids = list(chain.from_iterable(map(self.words.__getitem__, words)))
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.words[word]
        if len(self.words) > REMEMBERED:
            self.earlier, self.words = self.words, {}
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids) if ids else ""


_loaded: dict[int, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The model's codec, kept while the Python worker lives."""
    key = hash(model)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceCodec(model)
    return _loaded[key]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text: doc_id, ids (array<int>), decoded.

    One row per input row; a null text encodes as an empty one, to no ids
    and an empty string.  Repeated rows and null ids pass through; other
    columns are ignored.  No rows are shuffled.
    """
    model = send_file(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [pieces.encode(text.as_py() or "") for text in part.column(1)]
                decoded = [pieces.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Digests of every text's encoding: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are taken where a text is encoded, so ids never leave the
    Python worker.  Rows are treated as in ``encode_pieces``.
    """
    model = send_file(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model.value)
        name = pieces.names.__getitem__
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = pieces.encode(text.as_py() or "")
                rows.append((len(ids), sha256(",".join(map(name, ids)).encode()).hexdigest(),
                             sha256(pieces.decode(ids).encode()).hexdigest()))
            counts, encoded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; its token count and the digests of both results."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(read_table(spark, data_dir, "documents"), path)
