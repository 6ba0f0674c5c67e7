"""Token files: each document's ids compressed on its own against one shared zstandard dictionary.

Short documents compress badly alone; a dictionary trained on serialised ids
gives them the context they lack, and one document can still be read without
its neighbours. A file holds, in ascending document order:

====================  =======================================================
``TOKENS01``          8 bytes
dictionary hash       SHA-256 of the dictionary the frames need, 32 bytes
number of documents   unsigned 64-bit, as all numbers little-endian
document ids          signed 64-bit each
id counts             signed 64-bit each
frame offsets         signed 64-bit each, one more than documents, from the first frame's start
frames                a zstandard frame of unsigned 32-bit ids for each document
====================  =======================================================

The folder also holds the dictionary (``<hash>.dictionary``) and ``manifest``, a
Parquet table of the files. Names depend on the data's order alone, so a task
that runs again after a lost executor writes the same file again.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerval.llm.text import RecentResults, slices

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core already

MAGIC = b"TOKENS01"
FILE_BYTES = 16 << 20
DICTIONARY_BYTES = 110 << 10
SAMPLE_DOCUMENTS = 1_000  # about as many documents are sampled to train the dictionary
SAMPLE_IDS = 4_096  # and so many ids at most of each
#: A word before a mark, a line break, a space or the end; or all up to the next space.
PARTS = re.compile(r" ?[^\W_]+(?=[.,;:!?\n ]|$)| ?[^ ]+| ")
#: Letters below this one are letters in every version of Unicode in use, so all splitting patterns keep them together.
LATER_LETTERS = "\u0530"
NO_ID = -(1 << 63)  # stands for a null document id


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: printable ones as they are, the others from U+0100 on."""
    printable = {b for b in range(256) if chr(b).isprintable() and b not in b" \xa0\xad"}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class ByteEncoder:
    """The tokenizers library's ids of whole texts, asked once for each word and kept.

    Byte-level vocabularies never join a space to what comes before it, nor a
    mark to letters or digits, so a text in which white space only stands singly
    is encoded word by word, with the marks behind words on their own. A word of
    letters alone is one unit to the library's splitting pattern, so it goes
    straight to the library's merging model, which takes half the time.
    """

    def __init__(self, vocabulary: bytes, special: bool = True):
        """``special``: whether special tokens' strings inside a text become those tokens, as is the library's default."""
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = not special
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.known = RecentResults()

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        return (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _merged(self, word: str) -> bytes:
        """Ids of a word that the splitting pattern leaves whole."""
        shown = word.replace(" ", self.letters[32]) if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.merge(shown)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        whole = [i for i, text in enumerate(texts) if re.search(r"\s\s", text)]
        split = [PARTS.findall(text) for text in texts]
        for i in whole:
            split[i] = []
        new = self.known.missing({word for words in split for word in words})
        mixed = []
        for word in new:
            if word.lstrip(" ").isalpha() and max(word) < LATER_LETTERS:
                self.known[word] = self._merged(word)
            else:
                mixed.append(word)
        self.known.update(zip(mixed, self._encode(mixed)))
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            encoded[i] = ids
        return encoded


_encoders: dict[int, ByteEncoder] = {}


def _encoder(vocabulary: bytes) -> ByteEncoder:
    key = hash(vocabulary)
    return _encoders.get(key) or _encoders.setdefault(key, ByteEncoder(vocabulary))


def train_dictionary(docs: DataFrame, vocabulary: bytes, text: str, doc_id: str) -> bytes:
    """A dictionary from the ids of about ``SAMPLE_DOCUMENTS`` documents chosen by a hash of their id.

    Empty where the sample is too small to train on; frames then stand alone.
    """
    every = max(1, docs.count() // SAMPLE_DOCUMENTS)
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = _encoder(shipped.value).encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch({"ids": pa.array([x[: 4 * SAMPLE_IDS] for x in ids], pa.binary())})

    chosen = docs.where(F.pmod(F.xxhash64(doc_id), F.lit(every)) == 0).select(F.col(text).alias("text"))
    samples = [bytes(row.ids) for row in chosen.limit(4 * SAMPLE_DOCUMENTS).mapInArrow(sampled, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _file_bytes(dictionary_hash: bytes, ids: list[int], counts: list[int], frames: list[bytes]) -> bytes:
    offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames], dtype="<i8"))).astype("<i8")
    numbers = [np.array([len(ids)], "<u8"), np.array(ids, "<i8"), np.array(counts, "<i8"), offsets]
    return b"".join([MAGIC, dictionary_hash, *(n.tobytes() for n in numbers), *frames])


def write(docs: DataFrame, vocabulary: bytes, folder: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> str:
    """Encode every whole text, append ``end_id`` and write token files; returns their new folder under ``folder``.

    Null texts are empty: only the end id is stored. Rows with equal ids are
    all kept, and a null id comes first. Other columns are not stored.
    """
    spark = docs.sparkSession
    target = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"
    dictionary = train_dictionary(docs, vocabulary, text, doc_id)
    digest = hashlib.sha256(dictionary).digest()
    store, path = fs.FileSystem.from_uri(target)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)
    shipped = spark.sparkContext.broadcast((vocabulary, dictionary))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, dictionary = shipped.value
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        store, path = fs.FileSystem.from_uri(target)
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        ids, counts, frames, number = [], [], [], 0

        for batch in slices(batches, "text"):
            encoded = _encoder(vocabulary).encode([t or "" for t in batch.column("text").to_pylist()])
            for key, body in zip(batch.column("doc_id").fill_null(NO_ID).to_pylist(), encoded):
                ids.append(key)
                counts.append(len(body) // 4 + 1)
                frames.append(compressor.compress(body + end))
            if sum(map(len, frames)) >= FILE_BYTES:
                yield _stored(store, path, part, number, digest, ids, counts, frames)
                ids, counts, frames, number = [], [], [], number + 1
        if ids:
            yield _stored(store, path, part, number, digest, ids, counts, frames)

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(written, "file string, n_docs long, n_ids long").write.parquet(f"{target}/manifest")
    return target


def _stored(store: fs.FileSystem, path: str, part: int, number: int, digest: bytes, ids: list, counts: list, frames: list) -> pa.RecordBatch:
    """Write one file under a name of this attempt, move it into place, and describe it for the manifest."""
    name = f"{part:06d}-{number:06d}.tokens"
    attempt = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        out.write(_file_bytes(digest, ids, counts, frames))
    store.move(attempt, f"{path}/{name}")
    return pa.record_batch({"file": [name], "n_docs": pa.array([len(ids)], pa.int64()), "n_ids": pa.array([sum(counts)], pa.int64())})


def _index(head: bytes) -> tuple[bytes, int]:
    if head[:8] != MAGIC:
        raise ValueError("not a token file")
    return head[8:40], int(np.frombuffer(head[40:48], "<u8")[0])


def _dictionary(store: fs.FileSystem, path: str, digest: bytes) -> zstandard.ZstdDecompressor:
    with store.open_input_file(f"{path}/{digest.hex()}.dictionary") as file:
        content = file.read()
    if hashlib.sha256(content).digest() != digest:
        raise ValueError("the dictionary is not the one the token file was written with")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)


def read_document(folder: str, file: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, reading only the file's index and that document's frame; None if it isn't there."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{path}/{file}") as source:
        digest, n = _index(source.read(48))
        ids = np.frombuffer(source.read(8 * n), "<i8")
        source.read(8 * n)
        offsets = np.frombuffer(source.read(8 * (n + 1)), "<i8")
        at = int(np.searchsorted(ids, doc_id))
        if at == n or ids[at] != doc_id:
            return None
        source.seek(48 + 8 * (3 * n + 1) + int(offsets[at]))
        return np.frombuffer(_dictionary(store, path, digest).decompress(source.read(int(offsets[at + 1] - offsets[at]))), "<u4")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, start, n_tokens and ids_crc32, from the files alone.

    ``start`` counts the ids of all documents before it in file order;
    ``ids_crc32`` is the checksum of the document's ids as stored 32-bit numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        unpack = {}
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                view = memoryview(content.as_buffer())
                digest, n = _index(bytes(view[:48]))
                ids, counts, offsets = (np.frombuffer(view, "<i8", m, 48 + 8 * k * n) for k, m in ((0, n), (1, n), (2, n + 1)))
                frames = view[48 + 8 * (3 * n + 1) :]
                if digest not in unpack:
                    unpack[digest] = _dictionary(store, path, digest)
                sums, sizes = [], []
                for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                    body = unpack[digest].decompress(frames[a:b])
                    sums.append(zlib.crc32(body))
                    sizes.append(len(body) // 4)
                yield pa.record_batch({
                    "file": [file.rpartition("/")[2]] * n, "doc_id": pa.array(ids, mask=ids == NO_ID),
                    "before": np.cumsum(counts) - counts, "n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
                })

    manifest = spark.read.parquet(f"{folder}/manifest")
    # One short row per file: the running total over files is small whatever the corpus holds.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("file_start"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("path", "content")
    stored = files.mapInArrow(documents, "file string, doc_id long, before long, n_tokens long, ids_crc32 long")
    return stored.join(starts, "file").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
