"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Encoding a huge text in one call needs memory in proportion to it.  Here such
a text is cut into chunks that overlap.  Neighbouring chunks are spliced at a
place where both put a token boundary and where no encoding could join tokens:
byte-pair merges only build pieces of the vocabulary, so if no piece holds the
two characters beside the place, no merge ever crosses it.  If the overlap has
no such place, it is widened, up to the whole text.  Counts therefore equal
those of the whole text encoded at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space


class ChunkedCounter:
    """Counts the tokens of a text by a byte-pair sentencepiece model that leaves characters as they are."""

    def __init__(self, model: str, chunk: int = 1 << 17, overlap: int = 256):
        self.processor = m = sentencepiece.SentencePieceProcessor(model_file=model)
        self.chunk, self.overlap = chunk, overlap
        ordinary = (m.id_to_piece(i) for i in range(m.vocab_size())
                    if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i)))
        self.joined = {piece[i:i + 2] for piece in ordinary for i in range(len(piece) - 1)}

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        short = iter(self.processor.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk else self.count_long(t) for t in texts]

    def count_long(self, text: str) -> int:
        """Tokens of one text, a chunk at a time."""
        total, begin, counted = 0, 0, 0  # tokens so far, where the chunk begins, up to where tokens are counted
        starts = self._starts(text, 0, self.chunk + self.overlap)
        while begin + self.chunk < len(text):
            following, overlap = begin + self.chunk, self.overlap
            ahead = self._starts(text, following, following + self.chunk + overlap)
            while (splice := self._splice(text, starts, ahead, following, following + overlap)) is None:
                if following + overlap >= len(text):  # nothing to splice at: the chunk reaches the end
                    return total + sum(s >= counted for s in starts)
                overlap *= 4
                starts = self._starts(text, begin, following + overlap)
                ahead = self._starts(text, following, following + max(self.chunk, overlap) + self.overlap)
            total += sum(counted <= s < splice for s in starts)
            begin, counted, starts = following, splice, ahead
        return total + sum(s >= counted for s in starts)

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of ``text[begin:end]`` start in the text; a token of several makes one place repeat."""
        return [begin + a for a, _ in self.processor.encode_as_offset_mapping(text[begin:end])["offsets"]]

    def _splice(self, text: str, left: list[int], right: list[int], begin: int, end: int) -> int | None:
        """The first place after ``begin`` where both chunks start a token and no piece joins the characters beside it."""
        both = set(left) & set(right)
        for at in sorted(x for x in both if begin < x < end):
            if text[at - 1:at + 1].replace(" ", SPACE) not in self.joined:
                return at
        return None


def token_counts(docs: DataFrame, model: str, limit: int = 4096, chunk: int = 1 << 17, overlap: int = 256) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``docs`` has ``doc_id`` and ``text``; null texts count as empty, empty
    texts have no tokens, repeated rows are counted one by one.  No begin, end
    or other special tokens are added.  ``model`` is the path of a
    sentencepiece model on every executor.
    """
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = ChunkedCounter(model, chunk, overlap)
        for texts in batches:
            yield pd.Series(counter.counts(texts.tolist()), dtype="int64")

    text = F.coalesce("text", F.lit(""))
    tokens = F.pandas_udf(count, "long")(text)
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
