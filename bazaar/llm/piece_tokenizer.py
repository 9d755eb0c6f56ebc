"""Exact merge-type subword encoding by backtracking over longest matches, and decoding.

A merge tokenizer joins the best-ranked adjacent pair again and again. Its
result is the only sequence of pieces in which every two neighbours are
*compatible*: merging the text of both from scratch gives exactly these two.
So the encoder walks the text from the left, takes the longest piece that the
Aho-Corasick automaton reports, checks it against the piece before it, tries
shorter ones where the check fails, and steps back where none is left. A
bitfield of failed positions keeps it from trying a dead end twice.

Such models hold no piece that joins letters, digits and marks, or anything and
a following space. Where that is so, texts are cut there first, which changes
no result, and each process remembers the parts it has encoded.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from bazaar.llm.tables import read_corpus_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED_PARTS = 250_000
REMEMBERED_PAIRS = 200_000

# Raised digits and fractions go with the marks, as in "m²."
LETTERS, DIGITS, MARKS = r"[^\W\d_¹²³¼½¾]+", r"\d+", rf"(?:[^{SPACE}\w]|[_¹²³¼½¾])+"

_NORMAL, _BYTE = 1, 6


class _Remembered(dict):
    """A dictionary that works out the missing values."""

    def __init__(self, work_out):
        self.work_out = work_out

    def __missing__(self, key):
        value = self[key] = self.work_out(key)
        return value


class PieceTokenizer:
    """Encoder and decoder for a byte-fallback merge model that leaves text as it is.

    ``model``: the bytes of a SentencePiece model of type BPE with an identity
    normaliser, a dummy prefix and byte fallback. Others are refused.
    """

    def __init__(self, model: bytes):
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        norm, train = proto.normalizer_spec, proto.trainer_spec
        if train.model_type != 2 or not train.byte_fallback or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only byte-fallback BPE models with an identity normaliser and a dummy prefix are supported")
        self.ids, self.byte_ids, self.score = {}, [0] * 256, {}
        self.surface: list[bytes] = []
        self.is_byte: list[bool] = []
        for i, piece in enumerate(proto.pieces):
            surface = piece.piece.replace(SPACE, " ").encode()
            if piece.type == _BYTE:
                value = int(piece.piece[3:5], 16)
                self.byte_ids[value] = i
                surface = bytes([value])
            elif piece.type == _NORMAL:
                self.ids[piece.piece] = i
                self.score[piece.piece] = piece.score
            elif piece.type in (4, 5):
                raise ValueError("user-defined and unused pieces are not supported")
            else:
                surface = b""
            self.surface.append(surface)
            self.is_byte.append(piece.type == _BYTE)
        # pieces that merging their own text does not give back never stand in a result
        self.reachable = {p for p in self.ids if len(p) == 1 or self._merge(p) == [p]}
        self.automaton = ahocorasick.Automaton()
        for p in self.reachable:
            self.automaton.add_word(p, (len(p), p))
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.reachable), None) for p in self.reachable}
        self.parts = self._part_pattern()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known = _Remembered(self.encode_part)
        self.written = _Remembered(self._write)

    def _part_pattern(self) -> re.Pattern:
        """Cut before spaces and between letters, digits and marks, if no piece crosses such a border."""
        part = re.compile(f"{SPACE}*(?:{LETTERS}|{DIGITS}|{MARKS})|{SPACE}+")
        if all(part.fullmatch(p) for p in self.ids):
            return part
        return re.compile(".+", re.DOTALL)

    def _merge(self, text: str) -> list[str]:
        """Join the best-scored adjacent pair, leftmost among equals, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the text of both gives these two pieces again; remembered."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > REMEMBERED_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._merge(left + right) == [left, right]
        return known

    def encode_part(self, text: str) -> tuple[int, ...]:
        """Ids of a text by backtracking; see the module's description."""
        ids, pairs, longest = self.ids, self.pairs, {}
        for end, (length, piece) in self.automaton.iter(text):
            longest[end - length + 1] = piece  # ends only grow, so the longest piece is written last
        size, at, failed = len(text), 0, 0
        chosen: list[str] = []
        piece = longest.get(0, text[:1])
        while at < size:
            before = chosen[-1] if chosen else None
            while piece is not None:
                if not failed >> (at + len(piece)) & 1:
                    # characters outside the vocabulary become bytes and join nothing
                    if before is None or pairs.get((before, piece)) or piece not in ids or before not in ids or self._compatible(before, piece):
                        break
                piece = self.shorter.get(piece)
            if piece is None:  # nothing fits here: give up this position and shorten the piece before it
                failed |= 1 << at
                piece = chosen.pop()
                at -= len(piece)
                piece = self.shorter.get(piece)
                continue
            chosen.append(piece)
            at += len(piece)
            if at < size:
                piece = longest.get(at) or text[at]
        out: list[int] = []
        for piece in chosen:
            i = ids.get(piece)
            if i is None:
                out += [self.byte_ids[b] for b in piece.encode()]
            else:
                out.append(i)
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, without begin or end ids; an empty text has none."""
        if not text:
            return []
        return list(chain.from_iterable(map(self.known.__getitem__, self.cut(text))))

    def cut(self, text: str) -> list[str]:
        """Parts whose encodings, one after another, are the encoding of the text."""
        for memory in (self.known, self.written):
            if len(memory) > REMEMBERED_PARTS:
                memory.clear()
        return self.parts.findall(SPACE + text.replace(" ", SPACE))

    def _write(self, part: str) -> tuple[str, bytes]:
        ids = self.encode_part(part)
        return ",".join(map(str, ids)), b"".join(map(self.surface.__getitem__, ids))

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids as text, and the text decoded from them.

        Same as ``encode`` and ``decode``, but remembers both results by part.
        """
        if not text:
            return 0, "", ""
        ids, surfaces = zip(*map(self.written.__getitem__, self.cut(text)))
        written = ",".join(ids)
        # parts end at whole characters, so decoding them one by one decodes the text
        return written.count(",") + 1, written, b"".join(surfaces)[1:].decode("utf-8", "replace")

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``; one space that the dummy prefix put in front goes, bad bytes become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids))
        if ids and not self.is_byte[ids[0]] and text[:1] == b" ":
            text = text[1:]
        return text.decode("utf-8", "replace")


@lru_cache(1)
def _tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode the text of every row: all columns of ``docs`` plus ``token_ids``; a null text counts as empty."""
    kept = [c for c in docs.columns if c != "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = pa.array([tokenizer.encode(t.as_py() or "") for t in part.column("text")], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*kept, "token_ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[F.col(f"`{c}`") for c in kept]).schema)
    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, f"{schema}, token_ids array<int>")


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per doc_id: number of ids, digests of the ids and of the text decoded from them.

    Encodes and decodes in one step, so the ids never leave the process that made them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n, ids, decoded = tokenizer.round_trip(text.as_py() or "")
                rows.append((n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model's bytes, read once by the calling process and sent along with the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and round-trip digests of every document."""
    return token_digests(read_corpus_table(spark, data_dir, "documents"), read_model())
