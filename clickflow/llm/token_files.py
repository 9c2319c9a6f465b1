"""Write texts as token ids in compressed files, and read them back.

A token table is a folder with two Parquet tables. ``blocks`` holds about a
quarter of a megabyte of documents a row, in order of their ids: each document is a
zstandard frame of its own, and an index of offsets lets a reader take one out
without touching the others. ``dictionary`` holds the dictionary that all frames
share, which is what makes short documents small; every block names its hash.
Spark's own writer commits the files, so lost executors leave no partial table.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from clickflow.llm.words import Memo, batches_of, worker_tool
from clickflow.operators.enrich import broadcast_if_bounded
from clickflow.session import ship_package

BLOCK_BYTES = 1 << 18
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 512, 20_000, 64 << 10
LEVEL = 3
# Texts are cut into words this many bytes at a time, which takes about ten times the memory.
CUT_BYTES = 2 << 20

# White space beyond ASCII's six characters, which are all told apart from words here.
OTHER_SPACE = "\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B)))
# Whether each byte is ASCII white space, and whether it is an ASCII letter.
SPACES, LETTERS = (np.isin(np.arange(0x100), list(kind.encode())) for kind in (whitespace, ascii_letters))

# The character that stands for each byte in the pieces of a byte-level tokenizer:
# printable ones for themselves, the others for those from U+0100 on, in order.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(0x100) if b not in PRINTABLE)}
SPACE_CHARACTER = chr(BYTE_CHARACTERS[0x20])
# Latin, Greek and Cyrillic letters lie below; newer scripts may be no letters to the tokenizer.
LETTERS_END = "\u0530"


class Encoder:
    """Turns texts into serialized token ids.

    With a byte-level BPE, a text's ids are those of its words one after the other.
    Texts are therefore cut into words many at a time, and each distinct word is looked
    up once; texts with special tokens or unusual white space go through whole, and so
    do those of other tokenizers."""

    def __init__(self, tokenizer: str, limit: int = 200_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known = Memo(self._word_ids, limit)
        split, model = self.tokenizer.pre_tokenizer, self.tokenizer.model
        by_word = (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
                   and self.tokenizer.normalizer is None and isinstance(model, BPE) and not model.dropout)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Finds the texts that go through whole; the empty pattern finds all.
        self.whole = "|".join([f"[{OTHER_SPACE}]", *special]) if by_word else ""
        self.merge = model.tokenize

    def _ids(self, text: str) -> bytes:
        # Without character offsets, which nobody asks for, this takes half the time.
        [found] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array(self.dtype.char, found.ids).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Ids of a word: letters go straight to the model, marks after them are looked up."""
        letters = word.rstrip(punctuation)
        if not (letters.removeprefix(" ").isalpha() and (letters.isascii() or max(letters) < LETTERS_END)):
            return self._ids(word)
        if len(letters) < len(word):
            return self.known[letters] + self.known[word[len(letters):]]
        characters = (word.replace(" ", SPACE_CHARACTER) if word.isascii()
                      else word.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        return array(self.dtype.char, [piece.id for piece in self.merge(characters)]).tobytes()

    def _by_word(self, texts: pa.LargeStringArray) -> list[bytes]:
        """Serialized ids of texts without special tokens and unusual white space."""
        words, first = cut_words(texts)
        if not len(words):
            return [b""] * len(texts)
        words = words.dictionary_encode()
        known = [self.known[word] for word in words.dictionary.to_numpy(zero_copy_only=False)]
        _, places, data = pa.array(known, pa.large_binary()).take(words.indices).buffers()
        places = np.frombuffer(places, np.int64)[first].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(places, places[1:])]

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Serialized ids of each text."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string())
        whole = pc.match_substring_regex(texts, self.whole)
        plain = texts.filter(pc.invert(whole))
        parts = np.flatnonzero(np.diff(np.cumsum(pc.binary_length(plain)) // CUT_BYTES, prepend=-1)).tolist()
        by_word = (ids for a, b in zip(parts, [*parts[1:], len(plain)]) for ids in self._by_word(plain[a:b]))
        return [self._ids(texts[i].as_py()) if alone else next(by_word) for i, alone in enumerate(whole.to_pylist())]


def cut_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of all texts in one array, and where those of each text begin and the last ones end.

    The cuts are some of those that a byte-level tokenizer makes: a word takes along one
    space before it, white space before that stays together, and marks and digits are
    parted from an ASCII letter before them."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, ends = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]
    space, letter = SPACES[data], LETTERS[data]
    cut = np.zeros(len(data) + 1, bool)
    # The last white space before a word, unless the text ends there; all but a space stand alone.
    cut[:-2] = space[:-1] & ~space[1:]
    cut[ends[1:] - 1] = False
    cut[1:] |= cut[:-1] & (data != ord(" "))
    cut[1:-1] |= (space[1:] & ~space[:-1]) | (letter[:-1] & ~letter[1:] & (data[1:] < 0x80))
    cut[ends] = True
    places = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
    return words, np.searchsorted(places, ends)


def _encoder(tokenizer: str) -> Encoder:
    return worker_tool(("encoder", hash(tokenizer)), lambda: Encoder(tokenizer))


def _train_dictionary(docs: DataFrame, encoder: Encoder, id_col: str, text_col: str) -> bytes:
    """A dictionary from SAMPLE_DOCS texts of up to SAMPLE_CHARS characters whose ids hash
    lowest; empty where the sample is too small to learn from.

    The hashes alone are put in order; only texts below the last one chosen are fetched."""
    draw = F.xxhash64(F.col(id_col))
    chosen = [r[0] for r in docs.select(draw.alias("draw")).orderBy("draw").limit(2 * SAMPLE_DOCS).collect()]
    sample = docs.where((draw <= max(chosen, default=0)) & (F.length(text_col) <= SAMPLE_CHARS))
    texts = [r[0] for r in sample.select(text_col).limit(SAMPLE_DOCS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, encoder.encode(texts)).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", sample: DataFrame | None = None) -> None:
    """Write the ids of every text, each closed by ``end_id``, as a token table at ``path``.

    ``tokenizer`` is the content of a tokenizer file. Documents are dealt to tasks
    by ranges of their ids, so the table's order is that of the ids (null first;
    rows that share an id are ordered by text). A null text is written as an empty
    one; other columns are not written. The dictionary is learnt from ``sample``
    (``docs`` unless given)."""
    spark = docs.sparkSession
    ship_package(spark)
    dictionary = _train_dictionary(docs if sample is None else sample, _encoder(tokenizer), id_col, text_col)
    name = hashlib.sha256(dictionary).hexdigest()[:16]
    kind = docs.schema[id_col].dataType.simpleString()
    # One task for an empty table, too, so that its files hold the columns.
    spark.createDataFrame([(name, dictionary)], "dictionary string, content binary").write.parquet(f"{path}/dictionary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer), TaskContext.get().partitionId()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        end = np.array([end_id], encoder.dtype).tobytes()
        ids, frames, sizes, first, number = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            columns = {"shard": pa.array([shard], pa.int32()), "block": pa.array([number], pa.int32()),
                       "start": pa.array([first], pa.int64()), "dictionary": pa.array([name]),
                       "width": pa.array([encoder.dtype.itemsize], pa.int32()),
                       "ids": pa.array([ids], pa.list_(id_type)), "n_tokens": pa.array([sizes], pa.list_(pa.int64())),
                       "offsets": pa.array([offsets], pa.list_(pa.int64())), "frames": pa.array([b"".join(frames)])}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            id_type = batch.column(0).type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = encoder.encode(part.column(1).fill_null(""))
                for doc_id, data in zip(part.column(0).to_pylist(), texts, strict=True):
                    data += end
                    ids.append(doc_id)
                    frames.append(press.compress(data))
                    sizes.append(len(data) // encoder.dtype.itemsize)
                if sum(map(len, frames)) >= BLOCK_BYTES:
                    yield block()
                    first, number = first + sum(sizes), number + 1
                    ids, frames, sizes = [], [], []
        if ids:
            yield block()

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    schema = (f"shard int, block int, start long, dictionary string, width int, ids array<{kind}>, "
              "n_tokens array<long>, offsets array<long>, frames binary")
    with batches_of(spark):
        ordered.mapInArrow(encode, schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of a token table: its id, ``start`` (tokens of all
    documents before it), ``n_tokens`` with the end token, and ``tokens``, the ids
    as little-endian unsigned 32-bit integers."""
    ship_package(spark)
    blocks = spark.read.parquet(f"{path}/blocks")
    [(name, dictionary)] = spark.read.parquet(f"{path}/dictionary").select("dictionary", "content").collect()
    dictionary = bytes(dictionary)
    # One row per writing task.
    shards = (blocks.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
              .groupBy("shard").agg(F.sum("n").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        # As the worker's tool, it takes the place of an encoder and the words that it knows.
        unpack = worker_tool(("decoder", name), lambda: zstandard.ZstdDecompressor(dict_data=shared))
        for batch in batches:
            for row in range(batch.num_rows):
                block = {k: batch.column(k)[row].as_py() for k in batch.schema.names if k != "ids"}
                if block["dictionary"] != name:
                    raise ValueError(f"a block needs dictionary {block['dictionary']}, the table has {name}")
                frames, offsets = block["frames"], block["offsets"]
                tokens = [np.frombuffer(unpack.decompress(frames[a:b]), f"<u{block['width']}").astype("<u4").tobytes()
                          for a, b in zip(offsets, offsets[1:])]
                sizes = np.array(block["n_tokens"], np.int64)
                starts = block["before"] + block["start"] + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(starts), pa.array(sizes), pa.array(tokens)],
                    [id_col, "start", "n_tokens", "tokens"])

    return blocks.join(broadcast_if_bounded(shards, shards.count()), "shard").mapInArrow(
        decode, f"`{id_col}` {kind}, start long, n_tokens long, tokens binary")
