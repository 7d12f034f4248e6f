"""Token ids of a corpus as one long array, with Elias-Fano coded document bounds.

The file format is a Parquet table of blocks, in ascending document order. Each
row holds a stretch of whole documents:

* ``shard``, ``block``: the place in the order; ``first``: ids before it in its shard
* ``n_ids``, ``n_docs``, ``n_unnamed``: ids, documents, and leading documents without an id
* ``ids``: the token ids, little-endian, 2 bytes each up to 65,536 ids in the vocabulary and else 4
* ``ends``: where each document ends, as an Elias-Fano coded sequence
* ``doc_ids``: the document ids less the first of them, coded alike; ``first_doc_id``

An Elias-Fano sequence of n values up to u takes about 2 + log2(u / n) bits a
value. The place of every 64th value is kept beside it, so one bound is found
without decoding the others.

Spark sorts, shards and writes the blocks, so the table can lie in any store
that Spark reads, and a lost task is simply run again.

Odd rows: a NULL or empty text has only the end id. Documents without an id
come first. Rows that share an id follow each other in the order of their texts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.deploy import ship_package

if TYPE_CHECKING:
    from tokenizers import Tokenizer

BLOCK_IDS = 1 << 20
SAMPLE = 64
BLOCKS = (
    "shard int, block int, first long, n_ids long, n_docs int, n_unnamed int, width int, "
    "ids binary, ends binary, first_doc_id long, doc_ids binary"
)


class SortedInts:
    """A non-decreasing sequence of unsigned 64-bit integers in Elias-Fano form."""

    def __init__(self, raw: bytes) -> None:
        self.n, self.low_bits, low_bytes, high_bytes = np.frombuffer(raw, "<u8", 4).tolist()
        self.low = np.frombuffer(raw, np.uint8, low_bytes, 32)
        self.high = np.frombuffer(raw, np.uint8, high_bytes, 32 + low_bytes)
        self.places = np.frombuffer(raw, "<u4", -1, 32 + low_bytes + high_bytes)

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        head = np.array([n, low_bits, len(low), len(high)], "<u8")
        return head.tobytes() + low.tobytes() + high.tobytes() + ones[::SAMPLE].astype("<u4").tobytes()

    def _low(self, first: int, last: int) -> np.ndarray:
        """The low bits of the values from ``first`` to before ``last``."""
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[a // 8 : -(-b // 8)], bitorder="little")[a % 8 : a % 8 + b - a]
        powers = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(last - first, self.low_bits).astype(np.uint64) * powers).sum(axis=1, dtype=np.uint64)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)) | self._low(0, self.n)

    def __getitem__(self, i: int) -> int:
        """Value ``i``, read from the nearest kept place before it."""
        at, left = int(self.places[i // SAMPLE]), i % SAMPLE
        byte, skip = at // 8, at % 8
        while True:
            bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")[skip:]
            ones = np.flatnonzero(bits)
            if len(ones) > left:
                one = byte * 8 + skip + int(ones[left])
                return (one - i) << self.low_bits | int(self._low(i, i + 1)[0])
            left, byte, skip = left - len(ones), byte + 64, 0


class WordIds:
    """Packs the token ids of texts and remembers those of words that follow a space.

    Byte-level tokenizers keep a space with the word after it, so a text can be
    cut before its spaces, and its ids are those of its words in turn. Only a
    space with white space on both sides can stand inside a token: texts with
    such a space are encoded whole. Arrow finds the distinct words of many texts
    and puts their ids together. New words are encoded as one text, where each
    token that begins with a space begins the next word.
    """

    limit = 250_000
    longest = 64  # longer words seldom come twice
    at_once = 5_000  # new words in one text: the tokenizer takes some 100 bytes a token
    blank = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
    inner_space = f"{blank} ({blank}|$)"
    blank_end = f"^({blank}|$)|{blank}$"

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.by_words = type(tokenizer.pre_tokenizer).__name__ == "ByteLevel" and tokenizer.normalizer is None
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.after_space = np.fromiter(((t or "").startswith("\u0120") for t in tokens), bool)
        self.clear()

    def clear(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def __call__(self, text: str) -> bytes:
        return self.pack_texts(pa.array([text]))[0]

    def pack_texts(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of every text; copies are encoded once, and NULL has none."""
        texts = texts.cast(pa.large_string()).fill_null("").dictionary_encode()
        packed = self._by_words(texts.dictionary) if self.by_words else self._whole(texts.dictionary.to_pylist())
        return [packed[i] for i in texts.indices.to_pylist()]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}").tobytes() for e in found]

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        uncut = pc.match_substring_regex(texts, self.inner_space)
        cut = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
        words, starts = cut.values.dictionary_encode(), cut.offsets.to_numpy()
        ids = self._look_up(words.dictionary).take(words.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)
        data = memoryview(ids.buffers()[2] or b"")
        heads = self._whole(pc.if_else(uncut, texts, cut.values.take(cut.offsets[:-1])).to_pylist())
        bounds = zip(places[starts[:-1] + 1].tolist(), places[starts[1:]].tolist(), strict=True)
        return [head + data[a:b] for head, (a, b) in zip(heads, bounds, strict=True)]

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        """The packed ids of each word with a space before it."""
        known = pc.index_in(distinct, self.words)
        new = distinct.filter(known.is_null())
        odd = pc.match_substring_regex(new, self.blank_end)
        plain, others = new.filter(pc.invert(odd)), new.filter(odd)
        parts = [self._joined(plain[i : i + self.at_once]) for i in range(0, len(plain), self.at_once)]
        parts.append(pa.array(self._whole([" " + w for w in others.to_pylist()]), pa.large_binary()))
        added = pc.index_in(distinct, pa.concat_arrays([plain, others]))
        words = pa.concat_arrays([self.words, plain, others])
        ids = pa.concat_arrays([self.ids, *parts])
        found = ids.take(pc.coalesce(known, pc.add(added, len(self.words))))
        if len(words) > self.limit:
            words, ids = distinct[: self.limit], found[: self.limit]
        short = pc.less_equal(pc.binary_length(words), self.longest)
        self.words, self.ids = words.filter(short), ids.filter(short)
        return found

    def _joined(self, words: pa.Array) -> pa.Array:
        """``_look_up`` for new words without white space at their ends."""
        together = pa.ListArray.from_arrays([0, len(words)], words)
        text = " " + pc.binary_join(together, pa.scalar(" ", words.type))[0].as_py()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, f"<u{self.width}")
        places = np.append(np.flatnonzero(self.after_space[ids]), len(ids)) * self.width
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(places), pa.py_buffer(ids)])


_ENCODERS: dict[int, tuple] = {}


def encoder(description: str) -> tuple:
    """(encode texts to packed ids, bytes per id, forget the words seen), kept for the life of the worker."""
    key = hash(description)
    if key not in _ENCODERS:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        ids = WordIds(Tokenizer.from_str(description))
        _ENCODERS[key] = (ids, ids.width, ids.clear)
    return _ENCODERS[key]


def token_blocks(docs: DataFrame, tokenizer_path: str, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """The documents (doc_id, text) as blocks of token ids, ready to be written."""
    spark = docs.sparkSession
    ship_package(spark)
    description = spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, width, forget = encoder(description.value)
        end = end_id.to_bytes(width, "little")
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        names, parts, sizes, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            known = [x for x in names if x is not None]
            steps = np.array(known, np.int64).view(np.uint64)
            values = {
                "shard": shard,
                "block": block,
                "first": first,
                "n_ids": held,
                "n_docs": len(names),
                "n_unnamed": len(names) - len(known),
                "width": width,
                "ids": b"".join(parts),
                "ends": SortedInts.pack(np.cumsum(sizes)),
                "first_doc_id": known[0] if known else None,
                "doc_ids": SortedInts.pack(steps - steps[:1] if len(steps) else steps),
            }
            return pa.RecordBatch.from_pylist([values], schema=BLOCK_SCHEMA)

        for batch in batches:
            for name, ids in zip(batch.column("doc_id").to_pylist(), encode.pack_texts(batch.column("text")), strict=True):
                names.append(name)
                parts += ids, end
                sizes.append(len(ids) // width + 1)
                held += sizes[-1]
                if held >= block_ids:
                    yield row()
                    block, first = block + 1, first + held
                    names, parts, sizes, held = [], [], [], 0
        if names:
            yield row()
        forget()  # the worker lives on and takes tasks of other jobs
        pa.default_memory_pool().release_unused()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id", "text").mapInArrow(block_rows, BLOCKS)


BLOCK_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("n_docs", pa.int32())]
    + [("n_unnamed", pa.int32()), ("width", pa.int32()), ("ids", pa.binary()), ("ends", pa.binary())]
    + [("first_doc_id", pa.int64()), ("doc_ids", pa.binary())]
)


def block_documents(block: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """The documents of one block: id, place of its first token in the block, token ids."""
    ids = np.frombuffer(block["ids"], f"<u{block['width']}")
    ends = SortedInts(block["ends"]).all().astype(np.int64).tolist()
    names: list = [None] * block["n_unnamed"]
    if block["first_doc_id"] is not None:
        steps = SortedInts(block["doc_ids"]).all()
        names += (steps + np.array([block["first_doc_id"]]).view(np.uint64)).view(np.int64).tolist()
    start = 0
    for name, end in zip(names, ends, strict=True):
        yield name, start, ids[start:end]
        start = end


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Reads a written token table back: each document's place, length and id checksum."""
    ship_package(spark)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                rows = [
                    (name, block["base"] + block["first"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for name, start, ids in block_documents(block)
                ]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per written partition
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    bases = F.broadcast(shards.select("shard", before.alias("base")))
    return blocks.join(bases, "shard").mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
