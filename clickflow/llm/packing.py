"""Pack token sequences of documents into training sequences of one length.

Pieces are placed online by best fit: each goes to the open sequence that it fills
most. Open sequences are found through a bitset, one bit for each amount of free
space, so a placement takes a few integer operations. Their number is limited, and
the fullest closes first, since it has the least to gain. A task remembers its open
sequences only, whatever the number of pieces. Spark deals the pieces out in even
groups and brings the longest first.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm.token_files import BYTE_CHARACTERS
from clickflow.llm.words import Memo, worker_tool
from clickflow.session import ship_package, work_path

# How the tokenizer whose words are encoded one by one cuts a text.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for ASCII and lower-case Latin letters, which need no other normal form.
LATIN = "a-zß-öø-\u024f"
PLAIN_TEXT = re.compile(rf"[\t\n\r\x20-\x7e{LATIN}]*").fullmatch
PLAIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^\s0-9{LATIN}]+").findall

OPEN_SEQUENCES = 4096
# Pieces that are packed together. More leave fewer sequences partly empty at the end,
# fewer keep most sequences open until the small pieces come.
GROUP_PIECES = 10_000


class OpenSequences:
    """Sequences of ``length`` tokens that still take pieces, at most ``limit`` of them."""

    def __init__(self, length: int, limit: int = OPEN_SEQUENCES):
        self.length, self.limit = length, limit
        self.mask, self.by_space, self.open, self.made = 0, defaultdict(list), 0, 0

    def place(self, size: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece, and the piece's place in it."""
        fitting = self.mask >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.length, self.made
            self.made += 1
        if space > size:
            if self.open == self.limit:
                self._take((self.mask & -self.mask).bit_length() - 1)
            self.by_space[space - size].append(number)
            self.mask |= 1 << (space - size)
            self.open += 1
        return number, self.length - space

    def _take(self, space: int) -> int:
        """Remove an open sequence with this much free space."""
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.mask ^= 1 << space
        self.open -= 1
        return number


class WordEncoder:
    """Serialized token ids of texts.

    Where the tokenizer lower-cases texts and cuts them by WORD_PATTERN, white space is
    dropped and a word's ids do not depend on the words around it. Plain texts are then
    cut here, each distinct run of letters or marks is encoded once, and runs of letters
    go straight to the model. Other texts, and those of other tokenizers, go through whole."""

    def __init__(self, tokenizer: str):
        self.tokenizer, spec = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
        steps = (spec.get("normalizer") or {}).get("normalizers") or []
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or []
        self.by_word = ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
                        and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
                        and cuts[0]["pattern"] == {"Regex": WORD_PATTERN} and cuts[0]["behavior"] == "Removed"
                        and cuts[0]["invert"] and not cuts[1]["add_prefix_space"] and not cuts[1]["use_regex"])
        self.special = [t["content"] for t in spec.get("added_tokens") or ()]
        self.merge = self.tokenizer.model.tokenize
        self.runs, self.others = Memo(self._run, 400_000), Memo(self._text, 50_000)

    def _text(self, text: str) -> bytes:
        [found] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found.ids).tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of one match of WORD_PATTERN in plain lower-case text."""
        if not run.isalpha():
            return self._text(run)
        characters = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [piece.id for piece in self.merge(characters)]).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(token in text for token in self.special):
            return self._text(text)
        lower = text.lower()
        if PLAIN_TEXT(lower):
            return b"".join(map(self.runs.__getitem__, PLAIN_WORDS(lower)))
        return b"".join([b"".join(map(self.runs.__getitem__, PLAIN_WORDS(word))) if PLAIN_TEXT(word := part.lower())
                         else self.others[part] for part in text.replace("\n", " ").split(" ")])


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int,
                  with_tokens: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text and ``end_id``, cut every ``length`` tokens.

    One row per piece: the id, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` and with ``with_tokens`` the ids themselves, as
    little-endian unsigned 32-bit integers. See ``pack_documents`` for odd input."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    size = 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tool(("packing", hash(tokenizer)), lambda: WordEncoder(tokenizer))
        end, serial = np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, pieces = [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    data = encoder.encode(text or "") + end
                    for piece, start in enumerate(range(0, len(data), size)):
                        tokens = data[start:start + size]
                        rows.append(row)
                        pieces.append((piece, start // 4, len(tokens) // 4, crc32(tokens), serial, tokens if with_tokens else None))
                        serial += 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int32())), *map(pa.array, zip(*pieces))][:6 + with_tokens],
                    schema=pa.schema([pa.field(id_col, part.schema.field(0).type), ("piece", pa.int32()), ("start", pa.int64()),
                                      ("length", pa.int64()), ("ids_crc32", pa.int64()), ("serial", pa.int64()),
                                      ("tokens", pa.binary())][:6 + with_tokens]))

    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, serial long"
    return docs.select(id_col, text_col).mapInArrow(cut, schema + (", tokens binary" if with_tokens else ""))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, with_tokens: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of every document goes: ``sequence_id`` and ``offset``, beside the
    columns of ``cut_documents``. ``tokenizer`` is the content of a tokenizer file.

    A null or empty text is its end token alone. Repeated rows are packed one by one, rows
    with a null id too; other columns are ignored. Only texts of more than ``length`` tokens
    are cut. An empty table gives no rows. Sequence ids are unique, not consecutive."""
    spark = docs.sparkSession
    path = work_path(spark, "pieces")
    cut_documents(docs, tokenizer, end_id, length, with_tokens, id_col, text_col).write.parquet(path)
    pieces = spark.read.parquet(path)
    names = pieces.columns
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sequences = None, None
        for batch in batches:
            placed = []
            for of, size in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if of != group:
                    group, sequences = of, OpenSequences(length)
                number, offset = sequences.place(size)
                placed.append(((group << 32) + number, offset))
            ids, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                [*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # ``serial`` tells rows apart that are otherwise equal, so that they spread over groups.
    group = F.pmod(F.xxhash64(id_col, "piece", "ids_crc32", "serial"), F.lit(groups)).alias("group")
    return (pieces.select("*", group).repartition("group")
            .sortWithinPartitions("group", F.col("length").desc(), id_col, "piece", "ids_crc32", "serial")
            .mapInArrow(pack, f"{fields}, sequence_id long, offset long").drop("serial"))


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, ``sequence_id, tokens``, from pieces packed ``with_tokens``.
    A sequence has at most its length in pieces, so gathering them is bounded."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(pieces, F.lit(b""), lambda tokens, piece: F.concat(tokens, piece["tokens"]))
    return packed.groupBy("sequence_id").agg(joined.alias("tokens"))
