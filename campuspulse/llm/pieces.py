"""SentencePiece encoding and decoding with a given vocabulary, word by word.

Pieces never hold a space after another character, so a text splits into
marked words (spaces written as ``▁``, then other characters) that are encoded
by themselves.  The distinct marked words of a batch are sorted, which makes
them a trie walked depth first: the forward state of a prefix (the last piece
of its encoding) is worked out once and used by every word that begins with it.

The forward pass is Viterbi's with the vocabulary's own order of merges as the
score: of the pieces that may end a prefix, exactly one follows the piece
before it without a merge that should have come first.  The ids are those that
the vocabulary's own library gives.

Defined results: a null or empty text has no ids and decodes to an empty text;
characters outside the vocabulary, and a ``▁`` of the text itself, are written
as their bytes; decoding gives the text back exactly.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campuspulse.llm.text import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_MARKED_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

#: Texts that are worked on at a time, and words whose ids a worker remembers; they bound a task's memory.
ROWS_HELD, WORDS_KNOWN = 500, 600_000
#: What a worker keeps per vocabulary: which pairs of pieces (as one number) stay apart, and the ids of words.
_KEPT: dict[int, tuple[dict[int, bool], dict[str | None, bytes]]] = {}


class PieceEncoder:
    """Encodes and decodes with the pieces and merge order of a SentencePiece model file."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.bytes = [0] * 256
        self.written = [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes[value], self.written[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.rank[piece] = i, -model.get_score(i)
                self.written[i] = piece.replace(SPACE, " ").encode()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces with a space after another character cannot be encoded word by word")
        #: Lengths, longest first, of the pieces that may end where these three characters end.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for piece in sorted(self.ids, key=len):
            if len(piece) > 2 and len(piece) not in (known := self.lengths.get(piece[-3:], (2, 1))):
                self.lengths[piece[-3:]] = (len(piece), *known)
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.name = zlib.crc32(model.serialized_model_proto())
        self.apart, self.known = _KEPT.setdefault(self.name, ({}, {}))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("apart", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.apart, self.known = _KEPT.setdefault(self.name, ({}, {}))

    def merge(self, characters: str) -> list[str]:
        """Pieces of a short string by merging, best pair first: what the vocabulary means by its order."""
        parts = list(characters)
        while True:
            best = min(((self.rank.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))),
                       default=(np.inf, 0))
            if best[0] == np.inf:
                return parts
            k = best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def stay_apart(self, before: int, piece: int) -> bool:
        """Whether two pieces do not merge next to each other; ``before`` is 0 at a start and after an unknown character."""
        parts = [self.pieces[i] for i in (before, piece) if i]
        return self.merge("".join(parts)) == parts

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids (as 32-bit numbers) of distinct marked words: depth first over their trie, with one forward state per prefix."""
        encoded, last = {}, ""
        begins, ids = [0], [0]  # the forward states: where the last piece of each prefix begins, and its id
        id_of, lengths_at, apart, many = self.ids.get, self.lengths.get, self.apart, len(self.written)
        for word in sorted(words):
            shared, most = 0, min(len(last), len(word))
            while shared < most and last[shared] == word[shared]:
                shared += 1
            del begins[shared + 1:], ids[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths_at(word[end - 3:end], (2, 1)) if end > 2 else (2, 1)[2 - end:]:
                    begin = end - length
                    if begin < 0:
                        continue
                    piece = id_of(word[begin:end], 0)
                    if piece:
                        pair = ids[begin] * many + piece
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self.stay_apart(ids[begin], piece)
                    else:
                        fits = length == 1
                    if fits:
                        begins.append(begin)
                        ids.append(piece)
                        break
            found, at = [], len(word)
            while at:
                piece, begin = ids[at], begins[at]
                if piece:
                    found.append(piece)
                else:
                    found += [self.bytes[b] for b in reversed(word[begin:at].encode())]
                at = begin
            encoded[word], last = array("i", reversed(found)).tobytes(), word
        return encoded

    def _marked_words(self, text: str) -> list[str | None]:
        """The marked words of a text; None stands for a mark that the text itself has."""
        if SPACE not in text and "  " not in text and text[:1] not in ("", " "):
            return (SPACE + text).replace(" ", " " + SPACE).split(" ")
        words: list[str | None] = []
        for k, part in enumerate(text.split(SPACE) if text else ()):
            words += [None] * (k > 0) + _MARKED_WORD.findall(SPACE * (k == 0) + part.replace(" ", SPACE))
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  Words met before, in this call or an earlier one of the worker, are remembered."""
        known, split = self.known, [self._marked_words(text) for text in texts]
        met = set(chain.from_iterable(split))
        if len(known) > WORDS_KNOWN:  # go on with those in use
            recent = {w: known[w] for w in met if w in known}
            known.clear()
            known.update(recent)
        known[None] = array("i", [self.bytes[b] for b in SPACE.encode()]).tobytes()
        known.update(self.encode_words(met - known.keys()))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.written.__getitem__, ids))[1:].decode("utf-8", "replace")


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_and_decode(docs: DataFrame, text: str = "text", model_file: str | None = None) -> DataFrame:
    """``docs`` with ``pieces`` (in place of a column of that name): the ids of each text and the text they decode to.

    The model file is read once, here; tasks get its vocabulary with the function.
    """
    encoder = PieceEncoder(model_file or model_path())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, ROWS_HELD) for k in range(0, batch.num_rows, ROWS_HELD)):
                ids = encoder.encode([t or "" for t in pc.struct_field(part["doc"], text).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([encoder.decode(x.tolist()) for x in ids], pa.string())], ["doc", "ids", "decoded"])

    whole = docs.select(F.struct("*").alias("doc"))
    schema = StructType([*whole.schema.fields, *StructType.fromDDL("ids array<int>, decoded string").fields])
    return whole.mapInArrow(of_batches, schema).select(
        *(F.col("doc")[c].alias(c) for c in docs.columns if c != "pieces"), F.struct("ids", "decoded").alias("pieces"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    return encode_and_decode(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), F.col("pieces.ids").alias("piece_ids"),
        F.col("pieces.decoded").alias("decoded_text"))
