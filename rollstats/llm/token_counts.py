"""Token counts by byte-pair merging with a heap and a linked list."""

from __future__ import annotations

import os
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose counts a worker keeps; it starts anew when they are that many.
KEPT_WORDS = 1_000_000
#: Longer words are counted each time.
KEPT_LENGTH = 64


class PieceCounter(dict):
    """Counts the tokens of a sentencepiece BPE model without producing any.

    As a dictionary it maps a word, without the space before it, to its tokens.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = range(model.get_piece_size())
        #: Merges in order: the best score has the lowest rank.
        self.rank = {
            model.id_to_piece(k): -model.get_score(k)
            for k in pieces
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))
        }
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank):
            raise ValueError("words can be counted apart only if no piece goes on past a space")

    def __missing__(self, word: str) -> int:
        tokens = self.tokens(SPACE + word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = tokens
        return tokens

    def tokens(self, text: str) -> int:
        """Initial symbols less merges; a character outside the vocabulary counts its bytes.

        The heap holds adjacent pairs by rank, then position; the list tells
        each symbol's neighbours.  A pair that has changed since is passed over.
        """
        rank = self.rank.get
        symbols = list(text)
        end = len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        count = end
        heap = []
        for at in range(end - 1):
            pair = text[at : at + 2]
            if (found := rank(pair)) is not None:
                heap.append((found, at, pair))
        heapify(heap)
        while heap:
            _, at, pair = heappop(heap)
            right = after[at]
            if right == end or not symbols[at] or symbols[at] + symbols[right] != pair:
                continue
            symbols[at], symbols[right] = pair, ""
            count -= 1
            further = after[at] = after[right]
            if further < end:
                before[further] = at
                wider = pair + symbols[further]
                if (found := rank(wider)) is not None:
                    heappush(heap, (found, at, wider))
            left = before[at]
            if left >= 0:
                wider = symbols[left] + pair
                if (found := rank(wider)) is not None:
                    heappush(heap, (found, left, wider))
        for symbol in symbols:
            if len(symbol) == 1 and symbol not in self.rank:
                count += len(symbol.encode()) - 1
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; a space is put before it, as the model does."""
        if not text:
            return 0
        if SPACE in text:
            text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" not in words:
            return sum(map(self.__getitem__, words))
        # Runs of spaces belong to the word after them.
        total, spaces = 0, 0
        for word in words:
            spaces += 1
            if word:
                total += self[word] if spaces == 1 else self.tokens(SPACE * spaces + word)
                spaces = 0
        return total + (self.tokens(SPACE * spaces) if spaces else 0)


@cache
def _counter(model_file: str) -> PieceCounter:
    """A worker's counter for a model, kept from task to task."""
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each document's whole text.

    ``docs`` needs ``doc_id`` and ``text``.  ``model_file`` is a sentencepiece
    BPE model that every executor can open, by default ``piece_bpe_32k.model``
    in the folder that ``TOKENIZER_DIR`` names.  Counts are those of the model's
    own encoder without begin and end marks.  Nothing is shuffled.

    Each input row gives one output row; a null text is empty and has no
    tokens.  Other input columns are ignored.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def counted(texts: pa.Array) -> pa.Array:
        count = _counter(path).count
        return pa.array([count(text.as_py() or "") for text in texts], pa.int64())

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), F.arrow_udf(counted, "long")("text").alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
