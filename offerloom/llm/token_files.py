"""Token ids of documents in binary files that can be read in parts.

A file is a series of zstandard frames, each compressed on its own and with
its own checksum, followed by a seek table in the public seekable format: a
skippable frame that lists the compressed size, full size and checksum of
every frame.  All frames but the last hold the same number of bytes, so the
ids of a document are found and decompressed without reading the rest.

Ids are little-endian unsigned 32-bit integers.  An index table tells for
each document its file, where its ids start there and in the whole corpus,
and how many they are.
"""

from __future__ import annotations

import hashlib
import string
import struct
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerloom.llm.groups import checkpointed
from offerloom.llm.rows import ROWS_AT_ONCE, add_computed
from offerloom.llm.storage import create, opened

ID_BYTES = 4
FRAME_BYTES = 1 << 20
#: Magic numbers of a skippable frame and of the seek table in it.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
#: Words remembered with their ids, about 200 bytes each, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_BYTES = 300_000, 64
PUNCTUATION = string.punctuation.encode()
INDEX = "doc_id long, file string, part int, start_in_file long, n_tokens long"


def lasting(name: str) -> dict:
    """A dictionary that lasts as long as the Python process; Spark reuses one for many tasks."""
    return vars(sys.modules.setdefault(f"lasting {name}", types.ModuleType(name)))


class WordIds(dict):
    """Packed ids of words, encoded when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.encode, self.of_letters = tokenizer.encode, tokenizer.model.tokenize
        self.small = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("A") == "a"
        self.added = [t.content.encode().lower() for t in tokenizer.get_added_tokens_decoder().values()]
        before = tokenizer.pre_tokenizer
        self.whole = before is None or before.pre_tokenize_str("abc") == [("abc", (0, 3))]

    def whole_text(self, text: str) -> bytes:
        found = self.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if stem and stem != word and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem) :]]
        elif self.whole and word.isalpha() and (word.islower() or not self.small):
            found = self.of_letters(word.decode())  # plain letters need no other step
            ids = struct.pack(f"<{len(found)}I", *[t.id for t in found])
        else:
            ids = self.whole_text(word.decode())
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_BYTES:
            self[word] = ids
        return ids


def word_encoder(tokenizer_json: str) -> Callable[[list[str | None]], list[bytes]]:
    """Encoder for tokenizers of words: those that drop white space and never
    join a letter or digit with punctuation after it.

    No token then spans such a place, so a text is encoded word by word.
    Punctuation that ends a word is looked up apart, case is dropped first if
    the tokenizer drops it, and ids are remembered for later texts and tasks.
    Added tokens such as ``<|endoftext|>`` are found before words are, so a text
    that holds one, in any case, is encoded as a whole.
    """
    from tokenizers import Tokenizer

    kept = lasting(hashlib.sha256(tokenizer_json.encode()).hexdigest())
    if "ids" not in kept:
        kept["ids"] = WordIds(Tokenizer.from_str(tokenizer_json))
    ids = kept["ids"]

    def encode(texts: list[str | None]) -> list[bytes]:
        made = []
        for text in texts:
            data = (text or "").encode()
            lowered = data.lower()
            if any(token in lowered for token in ids.added):
                made.append(ids.whole_text(text or ""))
            else:
                made.append(b"".join(map(ids.__getitem__, (lowered if ids.small else data).split())))
        return made

    return encode


def text_encoder(tokenizer_json: str) -> Callable[[list[str | None]], list[bytes]]:
    """Encoder for tokenizers whose tokens may hold white space."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(texts: list[str | None]) -> list[bytes]:
        made = (tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in made]

    return encode


class FrameWriter:
    """Cuts a stream of bytes into frames and ends it with their seek table."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes, self.waiting, self.table = stream, frame_bytes, bytearray(), []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)

    def write(self, data: bytes) -> None:
        self.waiting += data
        whole = len(self.waiting) - len(self.waiting) % self.frame_bytes
        for at in range(0, whole, self.frame_bytes):
            self._frame(bytes(self.waiting[at : at + self.frame_bytes]))
        del self.waiting[:whole]

    def _frame(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.stream.write(frame)
        self.table.append(struct.pack("<3I", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.waiting:
            self._frame(bytes(self.waiting))
        table = b"".join(self.table) + struct.pack("<IBI", len(self.table), WITH_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<2I", SKIPPABLE, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Reads byte ranges of a file of frames, decompressing only what they touch."""

    def __init__(self, file):
        self.file, self.held = file, (-1, b"")
        size = file.size()
        frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE or not flags & WITH_CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        self.table, at = [], 0
        for packed, full, check in struct.iter_unpack("<3I", file.read_at(12 * frames, size - 9 - 12 * frames)):
            self.table.append((at, packed, full, check))
            at += packed
        self.frame_bytes = self.table[0][2] if self.table else 1

    def _frame(self, number: int) -> bytes:
        if self.held[0] != number:
            at, packed, full, check = self.table[number]
            data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
                raise ValueError(f"frame {number} is damaged")
            self.held = (number, data)
        return self.held[1]

    def read(self, start: int, length: int) -> bytes:
        if not length:
            return b""
        first, last = start // self.frame_bytes, (start + length - 1) // self.frame_bytes
        data = b"".join(self._frame(k) for k in range(first, last + 1))
        return data[start - first * self.frame_bytes :][:length]


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, encoder=word_encoder) -> DataFrame:
    """Write the ids of all ``docs`` in ascending ``doc_id`` order; returns the index.

    ``end_id`` follows each document, so a null or empty text is that id alone.
    Rows without ``doc_id`` come first; rows with equal ``doc_id`` are ordered
    by a hash of their text.  The index has one row for each row of ``docs``
    with ``start``, the number of ids before it in the corpus.
    """
    end = struct.pack("<I", end_id)
    order = [F.col("doc_id").asc_nulls_first(), F.col("_text").asc()]
    dealt = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text"))
    dealt = dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, at = encoder(tokenizer_json), None, 0
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                if writer is None:
                    path, stream = create(folder, ".ids.zst")
                    writer = FrameWriter(stream)
                starts, counts = [], []
                for ids in encode(part.column(1).to_pylist()):
                    writer.write(ids + end)
                    starts.append(at)
                    counts.append(len(ids) // ID_BYTES + 1)
                    at += counts[-1]
                n, number = len(starts), TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([path] * n, pa.string()), pa.array([number] * n, pa.int32()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())],
                    names=["doc_id", "file", "part", "start_in_file", "n_tokens"],
                )
        if writer:
            writer.close()

    index = checkpointed(dealt.mapInArrow(run, INDEX))
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))  # one row for each file
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return index.join(F.broadcast(files), "part").withColumn("start", F.col("before") + F.col("start_in_file")).drop("part", "before")


def read_tokens(index: DataFrame, compute: Callable[[bytes], tuple], fields: str) -> DataFrame:
    """``index`` rows with columns computed from the ids that the files hold for them.

    Any selection of index rows will do; only the frames that hold their ids
    are decompressed, and each frame's checksum is checked.
    """

    def start():
        held: dict[str, FrameReader] = {}

        def run(files, starts, counts):
            made = []
            for path, at, n in zip(files, starts, counts):
                if path not in held:
                    held.clear()
                    held[path] = FrameReader(opened(path))
                made.append(compute(held[path].read(at * ID_BYTES, n * ID_BYTES)))
            return list(zip(*made))

        return run

    return add_computed(index, ["file", "start_in_file", "n_tokens"], start, fields)
