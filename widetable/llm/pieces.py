"""SentencePiece encoding that keeps track of the original text.

Text is first normalised by the model's compiled character map: at each position the longest
mapped prefix is replaced, and each normalised character remembers the bytes that it came from.
Pieces are then projected back to byte spans of the original text.
"""

from __future__ import annotations

import hashlib
import re
import struct
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # stands for a space inside pieces

# Distinct words whose pieces one Python worker keeps at hand; characters and texts taken together.
CACHED_WORDS = 500_000
CHUNK_CHARS = 1_000_000
CHUNK_TEXTS = 500


class CharacterMap:
    """The compiled character map: a double-array trie over UTF-8 prefixes and their replacements.

    The blob holds the trie's size in bytes, the trie as 32-bit units, and the replacements, each
    ended by a zero byte.
    """

    def __init__(self, blob: bytes):
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.texts = blob[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data[start:]``."""
        found, node = None, self._child(0)
        for i in range(start, len(data)):
            node ^= data[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[i]:
                break
            has_value = self.units[node] >> 8 & 1
            node ^= self._child(node)
            if has_value:
                at = self.units[node] & 0x7FFFFFFF
                found = i + 1 - start, self.texts[at : self.texts.index(b"\0", at)]
        return found

    def _child(self, node: int) -> int:
        """Offset from a unit to the block of its children."""
        unit = self.units[node]
        return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceEncoder:
    """Encodes text with a SentencePiece model given as bytes, as the library itself does without
    sampling or begin and end ids."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec.normalizer_spec.Clear()
        for rule in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(spec.normalizer_spec, rule, False)
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        pieces = [p.piece for p in spec.pieces]
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        special = any(p.type == p.USER_DEFINED for p in spec.pieces)
        bpe = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        # If no piece runs across the start of a word, words can be encoded one by one.
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+") if apart and bpe and not special else None
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers
        self.decimals = list(map(str, range(len(pieces))))
        size = {spec.pieces[0].BYTE: lambda p: 1, spec.pieces[0].UNKNOWN: lambda p: 0}
        self.lengths = np.array([size.get(p.type, lambda p: len(p.piece.encode()))(p) for p in spec.pieces])

    def normalize(self, text: str) -> tuple[str, np.ndarray | None]:
        """Normalised text, and for each of its UTF-8 bytes and the end the byte offset in
        ``text`` that it came from. None: offsets follow from the text alone (no mapped prefix)."""
        rules = self.rules
        if self.map.units or rules.remove_extra_whitespaces:
            return self._normalize_mapped(text.encode("utf-8"))
        if text and rules.add_dummy_prefix:
            text = " " + text
        return (text.replace(" ", SPACE) if rules.escape_whitespaces else text), None

    def _normalize_mapped(self, data: bytes) -> tuple[str, np.ndarray]:
        rules, out, origin, i = self.rules, bytearray(), [], 0
        space = SPACE.encode() if rules.escape_whitespaces else b" "

        def put(value: bytes, at: int) -> None:
            out.extend(value)
            origin.extend([at] * len(value))

        parts = []
        while i < len(data):
            n, value = (self.map.units and self.map.longest(data, i)) or (0, b"")
            if not n:
                n = 1 + sum(data[i] >= x for x in (0xC0, 0xE0, 0xF0))
                value = data[i : i + n]
            parts.append((i, value))
            i += n
        if rules.remove_extra_whitespaces:
            while parts and not parts[0][1].strip(b" "):
                parts.pop(0)
        if parts and rules.add_dummy_prefix:
            put(space, parts[0][0])
        after_space = rules.remove_extra_whitespaces
        for at, value in parts:
            for c in value.decode("utf-8"):
                if c == " " and after_space and rules.remove_extra_whitespaces:
                    continue
                put(space if c == " " else c.encode(), at)
                after_space = c == " "
        if rules.remove_extra_whitespaces:
            while out.endswith(space):
                del out[-len(space) :], origin[-len(space) :]
        return out.decode("utf-8"), np.array([*origin, i])

    def _encode_normalized(self, texts: list[str]) -> list[list[int]]:
        if self.words is None:
            return self.plain.encode(texts, num_threads=1)
        words = [self.words.findall(t) for t in texts]
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, set().union(*words)
        new = list(new)
        for word, ids in zip(new, self.plain.encode(new, num_threads=1)):
            self.known[word] = array("i", ids).tobytes()
        return [array("i", b"".join(map(self.known.__getitem__, w))).tolist() for w in words]

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Piece ids of each text."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(self.normalize(text)[0])
            size += len(text)
            if size > CHUNK_CHARS:
                yield from self._encode_normalized(chunk)
                chunk, size = [], 0
        yield from self._encode_normalized(chunk)

    def spans(self, text: str, ids: list[int]) -> np.ndarray:
        """The bytes ``[start, end)`` of the original UTF-8 text behind each of its pieces. The
        added first space has no bytes; bytes that normalisation drops belong to the piece before."""
        data = text.encode("utf-8")
        normal, origin = self.normalize(text)
        if origin is None:
            added = int(bool(text) and self.rules.add_dummy_prefix)
            source = np.frombuffer(b" " * added + data, np.uint8)
            grown = len(SPACE.encode()) if self.rules.escape_whitespaces else 1
            origin = np.repeat(np.arange(len(source)), np.where(source == ord(" "), grown, 1))
            origin = np.maximum(np.append(origin, len(source)) - added, 0)
        lengths = self.lengths[ids]
        if (lengths == 0).any():  # unknown characters, one piece each
            rest = normal.encode("utf-8")
            for i in np.flatnonzero(lengths == 0):
                at = int(lengths[:i].sum())
                lengths[i] = 1 + sum(rest[at] >= x for x in (0xC0, 0xE0, 0xF0))
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return np.stack([origin[bounds[:-1]], origin[bounds[1:]]], axis=1)

    def digests(self, texts: list[str]) -> Iterator[tuple[int, str, str, str]]:
        """Per text: the number of ids, and the SHA-256 of the ids as comma-joined decimals, of the text
        that they decode to, and of the pieces' byte spans as pairs of little-endian 32-bit integers."""
        for text, ids in zip(texts, self.encode(texts)):
            joined = ",".join(map(self.decimals.__getitem__, ids))
            back = self.decoder.decode(ids) if ids else ""
            spans = self.spans(text, ids).astype("<i4").tobytes()
            yield len(ids), _sha256(joined), _sha256(back), hashlib.sha256(spans).hexdigest()


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process and model."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the array columns ``ids``, ``starts`` and ``ends``: the pieces of each text and
    their byte spans in it. A null text counts as empty and has no pieces."""
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    names = ["ids", "starts", "ends"]
    kept = [c for c in docs.columns if c not in names]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for at in range(0, len(batch), CHUNK_TEXTS):
                part = batch.slice(at, CHUNK_TEXTS)
                texts = [t or "" for t in part.column(len(kept)).to_pylist()]
                ids = list(encoder.encode(texts))
                spans = np.concatenate([encoder.spans(t, i) for t, i in zip(texts, ids)])
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                flat = [np.concatenate(ids), spans[:, 0], spans[:, 1]]
                yield pa.record_batch(
                    [*part.columns[:-1], *[pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in flat]],
                    names=[*kept, *names],
                )

    schema = docs.select(*kept).schema
    for name in names:
        schema = schema.add(name, ArrayType(IntegerType()))
    return docs.select(*kept, docs[text].alias("encoded text")).mapInArrow(encode, schema)


def piece_digests(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and
    ``spans_sha256``: digests of each text's ids, of the text that they decode to, and of the bytes of
    the text that each piece stands for, made without moving the ids. A null text counts as empty."""
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"]

    @F.pandas_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string,spans_sha256:string>")
    def digests(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(_encoder(model.value).digests(texts.fillna("").tolist())), columns=names)

    kept = [docs[c] for c in docs.columns if c not in (*names, text)]
    return docs.select(F.struct(*kept).alias("row"), digests(docs[text]).alias("pieces")).select("row.*", "pieces.*")
