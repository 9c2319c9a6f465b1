"""Count the tokens of texts under a unigram vocabulary, without making the tokens.

Aho-Corasick finds every vocabulary piece in a stretch of text in one pass; a
Viterbi recursion over the places keeps only the best score and its number of
pieces. Ties go to the longer piece, as in the tokenizers library.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from clickflow.llm.words import Memo, by_batch, worker_tool

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return {model.id_to_piece(i): model.get_score(i) for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PieceCounter:
    """Counts the pieces of the best segmentation of a text.

    Spaces are written as the piece alphabet's space mark, with one more in front.
    A character without a piece of its own counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in vocabulary):
            raise ValueError("pieces must not reach from one word into the next")
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.chunks = Memo(self._count_chunk, 500_000)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; no piece spans a gap, so words are counted apart."""
        return sum(map(self.chunks.__getitem__, re.findall(" +[^ ]*", " " + text))) if text else 0

    def _count_chunk(self, chunk: str) -> int:
        chunk = chunk.replace(" ", SPACE)
        best, counts = [0.0] + [None] * len(chunk), [0] * (len(chunk) + 1)
        found: list[list[tuple[int, float]]] = [[] for _ in chunk]
        for last, piece in self.pieces.iter(chunk):
            found[last].append(piece)
        for end, pieces in enumerate(found, 1):
            single = False
            for length, score in sorted(pieces, reverse=True):
                single = single or length == 1
                total = best[end - length] + score
                if best[end] is None or total > best[end]:
                    best[end], counts[end] = total, counts[end - length] + 1
            if not single and (best[end] is None or best[end - 1] + self.unknown > best[end]):
                best[end] = best[end - 1] + self.unknown
                counts[end] = counts[end - 1] + len(chunk[end - 1].encode())
        return counts[-1]


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``n_tokens``. Null and empty texts have 0
    tokens; repeated rows give repeated results; other columns are ignored."""
    key = hash(frozenset(vocabulary.items()))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = worker_tool(("pieces", key), lambda: PieceCounter(vocabulary))
        counts = pa.array(map(counter.count, batch.column(1).to_pylist()), pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(0), counts], [id_col, "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return by_batch(docs.select(id_col, text_col), count, f"`{id_col}` {kind}, n_tokens long")
