"""Token counts of texts under a byte-pair vocabulary, without making token ids."""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from graphloom.llm.arrow_text import map_texts
from graphloom.llm.byte_bpe import byte_characters
from graphloom.llm.word_pieces import WORD_LEVEL, PieceMemory, character_classes, is_plain, splitter


def merges_made(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges byte-pair encoding makes in one piece.

    The symbols form a linked list and a heap holds the ranks of neighbours
    that can merge.  The lowest rank, leftmost first, is merged again and again;
    a heap entry whose symbols have changed since is passed over.
    """
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merged = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = after[left]
        if right == end or ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] += symbols[right]
        symbols[right] = ""
        merged += 1
        following = after[left] = after[right]
        if following < end:
            before[following] = left
            if (new := ranks.get((symbols[left], symbols[following]))) is not None:
                heapq.heappush(heap, (new, left))
        preceding = before[left]
        if preceding >= 0 and (new := ranks.get((symbols[preceding], symbols[left]))) is not None:
            heapq.heappush(heap, (new, preceding))
    return merged


@functools.lru_cache(maxsize=2)
def _piece_counts(vocabulary: str) -> PieceMemory:
    """Tokens per piece, kept by the Python worker from task to task."""
    model = json.loads(vocabulary)["model"]
    ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
    word_end = model["end_of_word_suffix"] or ""
    table = dict(enumerate(byte_characters()))

    def count(piece: str) -> int:
        symbols = list(piece.encode().decode("latin-1").translate(table))
        symbols[-1] += word_end
        return len(symbols) - merges_made(symbols, ranks)

    return PieceMemory(count)


def token_counter(vocabulary: str, classes: dict[str, str]) -> Callable[[str], int]:
    """The function that counts a text's tokens.

    ``vocabulary`` is a byte-pair tokenizer with word ends, in the JSON of the
    tokenizers library, that lowers case and drops white space.  Strings of its
    added tokens count as one token each, as in the library.
    """
    split, count_of = splitter(WORD_LEVEL, classes), _piece_counts(vocabulary)
    normalize = Tokenizer.from_str(vocabulary).normalizer.normalize_str
    added = [re.escape(t["content"]) for t in json.loads(vocabulary)["added_tokens"]]
    marks = re.compile("|".join(added) or r"(?!)")

    def count(text: str) -> int:
        # For plain text lower() does all that the vocabulary's own normalizer does.
        parts = marks.split(text)
        lowered = (part.lower() if is_plain(part) else normalize(part) for part in parts)
        return len(parts) - 1 + sum(sum(map(count_of.__getitem__, split(part))) for part in lowered)

    return count


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every row's whole text.

    ``n_bytes`` is the length in UTF-8 and ``over_limit`` tells whether the text
    has more than ``limit`` tokens.  NULL and empty texts have none.
    """
    classes = character_classes()

    def start():
        count = token_counter(vocabulary, classes)

        def columns(texts: list[str]) -> list:
            counts = [count(text) for text in texts]
            return [[len(text.encode()) for text in texts], counts, [n > limit for n in counts]]

        return columns

    return map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long, over_limit boolean", start)
