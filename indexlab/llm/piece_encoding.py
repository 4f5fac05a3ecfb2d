"""Encode texts with a SentencePiece BPE model by backtracking, and decode them.

Merging neighbours by score gives every text exactly one encoding, and a row of pieces
is that encoding if every two neighbours, merged on their own, come out as the same two.
So the encoder takes the longest piece that matches and suits its left neighbour,
and goes back for a shorter one where nothing follows; positions that failed are marked
and not tried again.  The time is linear in the text, without a queue of merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from indexlab.llm.rows import add_arrays, add_columns, read_rows

SPACE = "▁"
#: Words, and pairs of pieces, that a task remembers before it forgets those it met earlier.
REMEMBERED = 1 << 17
#: Longer words are encoded anew each time.
LONG_WORD = 64
#: Score of neighbours that no piece joins.
NEVER = float("-inf")

ENCODED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("packed", T.BinaryType())])


class Remembered(dict):
    """Results of a function by argument, for the arguments met last."""

    def __init__(self, compute: Callable):
        self.compute, self.earlier = compute, {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        if len(key) <= LONG_WORD:
            self[key] = value
        return value


class PieceEncoder:
    """A model's pieces and the search for their only valid row."""

    def __init__(self, model: bytes):
        self.library = sp = library(model)
        ids = range(sp.get_piece_size())
        self.ids = {sp.id_to_piece(i): i for i in ids
                    if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.score = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [i for i in ids if sp.is_byte(i)]
        letters = set("".join(self.ids))
        if len(self.bytes) != 256 or any(map(sp.is_unused, ids)) or not letters <= self.ids.keys():
            raise ValueError("the model needs a piece for every byte and letter, and no unused pieces")
        self.begin, self.end = pack([sp.bos_id()]), pack([sp.eos_id()])
        self.width = max(map(len, self.ids))
        #: Length of the next shorter piece that begins like a piece.
        self.shorter = {piece: next((n for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), 0)
                        for piece in self.ids}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        # where no piece reaches into the next word, words and line ends are encoded on their own
        ends = "".join(c for c in "\n\r\t" if c not in letters)
        apart = not any(re.search(rf"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile(rf"{SPACE}*[^{SPACE}{ends}]+|{SPACE}+|[{ends or SPACE}]" if apart else r"(?s).+")
        self.suits = Remembered(lambda pair: self.merged("".join(pair)) == [p for p in pair if p])
        self.packed = Remembered(lambda piece: pack([self.ids[piece]] if piece in self.ids
                                                    else [self.bytes[b] for b in piece.encode()]))
        self.encoded = Remembered(lambda word: b"".join(map(self.packed.__getitem__, self.pieces(word))))

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours of a short text, the leftmost of equals, until none is left."""
        parts, score = list(text), self.score.get
        scores = [score(a + b, NEVER) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
        return parts

    def longest(self, word: str, at: int) -> int:
        """Length of the longest piece that starts at a position; a letter without a piece stands for itself."""
        end, length = next(self.matches.iter_long(word[at:at + self.width]), (0, 0))
        return length if end + 1 == length else 1

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word."""
        failed = bytearray(len(word) // 8 + 1)  # a bit per position
        suits, shorter = self.suits, self.shorter
        found, last, at, length = [], "", 0, self.longest(word, 0)
        while True:
            while length:
                piece, end = word[at:at + length], at + length
                if not failed[end >> 3] >> (end & 7) & 1 and suits[last, piece]:
                    break
                length = shorter.get(piece, 0)
            if length:
                found.append(piece)
                if end == len(word):
                    return found
                last, at, length = piece, end, self.longest(word, end)
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                last, at, length = found[-1] if found else "", at - len(piece), shorter.get(piece, 0)

    def encode(self, text: str) -> bytes:
        """The ids of a text, begin and end included, four bytes each."""
        words = self.words.findall(self.library.normalize(text))
        return self.begin + b"".join(map(self.encoded.__getitem__, words)) + self.end


def pack(ids: list[int]) -> bytes:
    return np.array(ids, "<i4").tobytes()


@lru_cache(maxsize=2)
def library(model: bytes) -> SentencePieceProcessor:
    """The library's reader of a model file's content."""
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model file's content, built once in each Python process."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Append the whole text's encoding, with begin and end ids, as ``ids`` and as ``packed``.

    ``packed`` holds the same ids in four bytes each, lowest first, as token files do.
    Null and empty texts give the two ids alone.  Existing columns with the new names
    are replaced; repeated rows are encoded alike.
    """
    def compute(texts: list[str | None]) -> list[pa.Array]:
        coder = encoder(model)
        found = [coder.encode(text or "") for text in texts]
        ends = np.cumsum([0] + [len(ids) // 4 for ids in found]).astype("i4")
        return [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4")), pa.array(found, pa.binary())]

    return add_columns(docs, text_col, ENCODED, compute)


def decode(encoded: DataFrame, model: bytes, packed_col: str = "packed") -> DataFrame:
    """Append ``decoded``, the text that packed ids stand for; null or no ids give an empty text."""
    def compute(packed: pa.Array) -> list[pa.Array]:
        text = library(model).decode
        return [pa.array([text(np.frombuffer(ids, "<i4").tolist()) if ids else "" for ids in packed.to_pylist()],
                         pa.string())]

    return add_arrays(encoded, packed_col, T.StructType([T.StructField("decoded", T.StringType())]), compute)


def encoded_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Size and digests of the encoding of every row of ``documents`` and of its decoded text.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names,
    unless a path is given.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_rows(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, model).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "packed")
    return decode(encoded, model).select("doc_id", "n_tokens", F.sha2("packed", 256).alias("ids_sha256"),
                                         F.sha2("decoded", 256).alias("decoded_sha256"))
