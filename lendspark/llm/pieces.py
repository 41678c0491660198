"""SentencePiece encoding that keeps every piece's place in the original bytes, and decoding.

A model's compiled character map rewrites text before it is cut into pieces. The longest prefix
known to the map is replaced, again and again, while every byte written notes the source byte
that it comes from. Pieces are then cut from the normalised text and projected back through
those notes.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.frames import worker_memory
from lendspark.sources.inputs import read_table

SPACE = "▁"  # stands for a space in pieces


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.targets = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known string that starts at ``at``."""
        if not self.units:
            return None
        found, node = None, self._child(self.units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._child(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.targets[start:self.targets.index(0, start)]
        return found

    @staticmethod
    def _child(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)

    def normalise(self, data: bytes, one_space: bool = False) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each and for their end the source offset.

        With ``one_space``, spaces at the ends go and runs of spaces become one.
        """
        out, source, at = bytearray(), [], 0
        while at < len(data):
            length, new = self.longest(data, at) or (1, None)
            if new is None:  # one whole character as it is
                while at + length < len(data) and data[at + length] & 0xC0 == 0x80:
                    length += 1
                new = data[at:at + length]
            if one_space and (not out or out[-1] == 32):
                new = new.lstrip(b" ")
            out += new
            source += [at] * len(new)
            at += length
        while one_space and out and out[-1] == 32:
            out.pop()
            at = source.pop()
        return bytes(out), np.array([*source, at], np.int64)


def _plain_spaces(data: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Write the sign for a space, where a text has it itself, as a space."""
    mark = SPACE.encode()
    starts = np.array([m.start() for m in re.finditer(mark, data)], np.int64)
    return data.replace(mark, b" "), np.delete(source, np.concatenate([starts + 1, starts + 2]))


class PieceCodec:
    """Encodes and decodes texts exactly as the model's own library does."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        spec = model.normalizer_spec
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.as_is = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
        self.one_space, self.prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        # The cutter gets text that is normalised already and must leave it alone.
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.cutter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in model.pieces])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with the end id last, and the source byte at which each piece ends."""
        data = text.encode()
        source = None
        if not self.as_is:
            data, source = self.map.normalise(data, self.one_space)
        if SPACE in text or source is not None:
            data, source = _plain_spaces(data, np.arange(len(data) + 1) if source is None else source)
            text = data.decode()
        prefix = int(self.prefix and bool(data))
        ids = np.array(self.cutter.encode(SPACE * prefix + text.replace(" ", SPACE)), np.int32)
        ends = np.clip(np.cumsum(self.sizes[ids]) - prefix, 0, len(data))
        if source is not None:
            ends = source[ends]
        last = ends[-1] if len(ends) else 0
        return np.append(ids, self.library.eos_id()), np.append(ends, last)

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def _codec(path: str) -> PieceCodec:
    return worker_memory(f"pieces {path}", lambda: PieceCodec(path))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.int32)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encode_pieces(docs: DataFrame, model: str, decode: bool = False, rows: int = 256) -> DataFrame:
    """(doc_id, ids, ends, decoded) of every document; needs doc_id and text.

    ``ids`` has the end id last. ``ends`` holds the source byte after each piece; a piece begins
    where the one before it ended. ``decoded`` is the text that the ids give back if ``decode``
    is set, else NULL. A missing text is empty. Results leave a task ``rows`` documents at a time.
    """
    def run(batches):
        codec = _codec(model)
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                found = [codec.encode(t or "") for t in batch["text"].to_pylist()]
                decoded = [codec.decode(ids.tolist()) if decode else None for ids, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], _lists([x[0] for x in found]), _lists([x[1] for x in found]),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "ends", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, ids array<int>, ends array<int>, decoded string")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's pieces and of the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = encode_pieces(read_table(spark, data_dir, "documents"), path, decode=True)
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
