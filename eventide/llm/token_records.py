"""Token ids as length-delimited binary records, with a separate index of offsets.

A record is a header (payload length as uint64, its masked checksum), the
payload (document id, a flag for a null id, ids as uint16 or uint32) and the
payload's masked checksum, all little-endian. Documents are range-partitioned by
id, so file after file holds them in ascending order and no task needs more than
its own range. Files are written through a file system that any executor reaches
and get a name of their own for each attempt; the index, which Spark commits,
names the files that count, so a lost or repeated task leaves no trace in it.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from eventide.llm.storage import stored
from eventide.session import scratch_path

# Payload length and its checksum; document id, whether it is null, and bytes an id takes.
HEAD, PAYLOAD_HEAD = "<QI", "<qBB"
# How byte-level BPE cuts a text before merging: each piece is encoded on its own.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BEYOND_BMP = re.compile("[\U00010000-\U0010ffff]")
# Pieces that a worker remembers; beyond that it starts anew.
MEMORY = 1_000_000


@cache
def _bmp_piece() -> re.Pattern:
    """``PIECE`` for texts of the Basic Multilingual Plane, with its classes spelled out: ``re`` is several times faster than ``regex``."""
    every = "".join(map(chr, range(1 << 16)))
    letter, number, space = ("".join(f"\\u{m.start():04x}-\\u{m.end() - 1:04x}" for m in regex.finditer(kind, every))
                             for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))
    return re.compile(rf" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


def pieces_of(text: str) -> list[str]:
    """``PIECE.findall(text)``."""
    return (PIECE if BEYOND_BMP.search(text) else _bmp_piece()).findall(text)


def masked(data: bytes) -> int:
    """A rotated and shifted CRC-32, so that checksums of data that hold checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class Encoder:
    """Encodes texts to packed ids, as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    For byte-level BPE files each distinct piece of text is encoded once and
    remembered; texts that hold an added token's string, and files of any other
    kind, go through the tokenizer whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        probe = "It's  12 cafés,\n\n ok "
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(probe) if self.tokenizer.pre_tokenizer else []
        self.by_piece = (self.tokenizer.normalizer is None
                         and [probe[a:b] for _, (a, b) in pieces] == PIECE.findall(probe))
        self.known: dict[str, bytes] = {}

    def _pack(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        if not self.by_piece or any(a in text for a in self.added):
            return self._pack([text])[0]
        pieces = pieces_of(text)
        known = self.known
        new = [p for p in dict.fromkeys(pieces) if p not in known]
        if new:
            if len(known) + len(new) > MEMORY:
                known.clear()
                new = list(dict.fromkeys(pieces))
            known.update(zip(new, self._pack(new)))
        return b"".join(map(known.__getitem__, pieces))


@cache
def encoder(path: str) -> Encoder:
    """One encoder a worker: workers are reused from task to task, and keep what they have learned."""
    return Encoder(path)


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``text`` of every row, append ``end_id`` and write record files to ``folder``.

    Returns the committed index: ``file, record, offset, length, doc_id, n_tokens``.
    Null texts are empty and hold only the end id; rows with equal ids follow
    each other; other columns are ignored; an empty table gives an empty index.
    """
    run = uuid.uuid4().hex[:8]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        end = np.array([end_id], code.dtype).tobytes()
        context = TaskContext.get()
        name = f"{run}-{context.partitionId():06d}-{context.taskAttemptId()}.records"
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        offset = record = 0
        out = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = code.encode(text or "") + end
                payload = struct.pack(PAYLOAD_HEAD, doc_id or 0, doc_id is None, code.dtype.itemsize) + ids
                size = struct.pack("<Q", len(payload))
                out = out or system.open_output_stream(f"{root}/{name}")
                out.write(b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload)))))
                length = struct.calcsize(HEAD) + len(payload) + 4
                rows.append((name, record, offset, length, doc_id, len(ids) // code.dtype.itemsize))
                offset, record = offset + length, record + 1
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=INDEX)
        if out:
            out.close()

    text_key = F.xxhash64("text")
    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id", text_key).sortWithinPartitions("doc_id", text_key)
    return stored(ranged.mapInArrow(write, "file string, record long, offset long, length long, doc_id long, n_tokens long"), "token-index")


INDEX = pa.schema([("file", pa.string()), ("record", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()),
                   ("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def _record(data: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of one framed record, whose checksums must hold."""
    size, check = struct.unpack_from(HEAD, data)
    payload = data[struct.calcsize(HEAD):-4]
    if masked(data[:8]) != check or len(payload) != size or masked(payload) != struct.unpack("<I", data[-4:])[0]:
        raise ValueError("damaged record")
    doc_id, missing, width = struct.unpack_from(PAYLOAD_HEAD, payload)
    return None if missing else doc_id, np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(PAYLOAD_HEAD))


def _scan(index: DataFrame, folder: str, name: str, kind: DataType, make) -> DataFrame:
    """``index`` with one more column, made from lists of the token ids that are read from the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        current = source = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = []
                for file, offset, length in zip(*(part[c].to_pylist() for c in ("file", "offset", "length"))):
                    if file != current:
                        current, source = file, system.open_input_file(f"{root}/{file}")
                    ids.append(_record(source.read_at(length, offset))[1])
                yield pa.RecordBatch.from_arrays([*part.columns, make(ids)], [*part.schema.names, name])

    return index.mapInArrow(read, StructType([*index.schema.fields, StructField(name, kind)]))


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32), pa.int32()))


def _digests(ids: list[np.ndarray]) -> pa.Array:
    return pa.array([(len(x), zlib.crc32(x.astype("<u4").tobytes())) for x in ids],
                    pa.struct([("n", pa.int64()), ("crc32", pa.int64())]))


def record_digests(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every record, from the files themselves."""
    read = _scan(index, folder, "digest", StructType([StructField("n", LongType()), StructField("crc32", LongType())]), _digests)
    return read.select("doc_id", "start", F.col("digest.n").alias("n_tokens"), F.col("digest.crc32").alias("ids_crc32"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names, in any order: its columns and ``ids``, the token ids."""
    return _scan(index, folder, "ids", ArrayType(IntegerType()), _id_lists)


def token_starts(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: how many ids all records before it hold.

    Running totals are taken within each file, and files are few: their totals
    are one row each.
    """
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("file").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    return index.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(files, "file").withColumn(
        "start", F.col("start") + F.col("_before")).drop("_before")


def tokenize_corpus(docs: DataFrame, tokenizer: str, folder: str | None = None) -> tuple[DataFrame, str]:
    """Write record files (to a new shared folder if none is given) and return their index with starts, and the folder."""
    folder = folder or scratch_path(docs.sparkSession, "token-records")
    return token_starts(write_records(docs, tokenizer, folder)), folder
