"""Byte-level byte-pair encoding of texts into token ids, and decoding."""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models

from graphloom.llm.arrow_text import list_array, map_texts, record_batch, row_slices
from graphloom.llm.word_pieces import BYTE_LEVEL, PieceMemory, character_classes, splitter

#: Pieces that a worker remembers, some 150 bytes each.
PIECES_KEPT = 1_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves and the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> str:
    """A tokenizers-library vocabulary, as JSON, that encodes as the ranks do.

    With ranks, any two neighbours merge whose joined bytes are a token, the
    lowest-ranked token first.  So every split of a token into two tokens
    becomes a merge, in order of the token's rank, and a piece that is a token
    itself is taken whole.
    """
    chars = byte_characters()
    spelled = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:cut]], spelled[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {spelled[token]: rank for token, rank in ranks.items()}
    return Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True)).to_str()


@functools.lru_cache(maxsize=2)
def piece_ids(vocabulary: str) -> PieceMemory:
    """Per piece, its token ids as little-endian 32-bit integers.

    Kept by the Python worker from task to task.
    """
    model = Tokenizer.from_str(vocabulary).model
    table = dict(enumerate(byte_characters()))

    def encode(piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(table)
        tokens = model.tokenize(spelled)
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    return PieceMemory(encode, limit=PIECES_KEPT)


@functools.lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> dict[int, bytes]:
    """The bytes of every token, from the reversed byte table."""
    byte_of = {char: b for b, char in enumerate(byte_characters())}
    tokens = json.loads(vocabulary)["model"]["vocab"]
    return {i: bytes(byte_of[c] for c in token) for token, i in tokens.items() if all(c in byte_of for c in token)}


def text_encoder(vocabulary: str, classes: dict[str, str]) -> Callable[[str], bytes]:
    """The function from a text to its token ids, as little-endian 32-bit integers.

    Strings of the vocabulary's added tokens are recognised inside a text, as
    the library does unless told otherwise.
    """
    split, ids_of = splitter(BYTE_LEVEL, classes), piece_ids(vocabulary)
    added = {t["content"]: np.array([t["id"]], dtype="<u4").tobytes() for t in json.loads(vocabulary)["added_tokens"]}

    def ordinary(text: str) -> bytes:
        return b"".join(map(ids_of.__getitem__, split(text)))

    if not added:
        return ordinary
    marks = re.compile("(" + "|".join(map(re.escape, added)) + ")")
    return lambda text: b"".join(added[part] if part in added else ordinary(part) for part in marks.split(text))


def token_starts(text: str, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Code-point position where each token starts.

    ``sizes`` holds the byte length per id.  A token that starts inside a
    character gets that character's position.
    """
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[np.cumsum(sizes[ids]) - sizes[ids]]


def _token_sizes(known: dict[int, bytes]) -> np.ndarray:
    """Byte length per token id."""
    sizes = np.zeros(max(known, default=0) + 1, dtype=np.int64)
    sizes[list(known)] = [len(b) for b in known.values()]
    return sizes


def encode_texts(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", with_starts: bool = False
) -> DataFrame:
    """Encode every whole text: ``(doc_id, n_tokens, token_ids[, token_starts])``.

    ``vocabulary`` is a byte-level tokenizer in the JSON of the tokenizers
    library, such as :func:`tokenizer_from_ranks` gives.  NULL and empty texts
    have no tokens.  Rows are neither moved nor merged, so repeated rows stay.
    """
    classes = character_classes()

    def start():
        ids_of = text_encoder(vocabulary, classes)
        sizes = _token_sizes(token_bytes(vocabulary))

        def encode(texts: list[str]) -> list:
            encoded = [ids_of(text) for text in texts]
            counts = [len(ids) // 4 for ids in encoded]
            columns = [counts, list_array(np.frombuffer(b"".join(encoded), dtype="<i4"), counts)]
            if with_starts:
                starts = [
                    token_starts(text, np.frombuffer(ids, dtype="<u4"), sizes).astype("<i4")
                    for text, ids in zip(texts, encoded)
                ]
                columns.append(list_array(np.concatenate([*starts, np.empty(0, "<i4")]), counts))
            return columns

        return encode

    fields = "n_tokens long, token_ids array<int>" + ", token_starts array<int>" * with_starts
    return map_texts(docs, id_col, text_col, fields, start)


def decode_tokens(
    encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids", to: str = "decoded"
) -> DataFrame:
    """Add the bytes that each row's token ids stand for, as binary column ``to``.

    Bytes are joined before anyone reads them as UTF-8, so characters that are
    split over several tokens come back whole.  NULL ids give no bytes; an id
    outside the vocabulary raises.
    """
    schema = StructType([*encoded.schema, StructField(to, BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = token_bytes(vocabulary).__getitem__
        for batch in batches:
            for part in row_slices(batch, pc.list_value_length(batch.column(ids_col)), 1_000_000):
                lists = part.column(ids_col)
                ids, ends = lists.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))
                texts = [b"".join(map(bytes_of, ids[a:b].tolist())) for a, b in zip([0, *ends], ends)]
                yield record_batch([*part.columns, texts], schema)

    return encoded.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again, and return what it takes to compare.

    ``(doc_id, n_tokens, ids_sha256, decoded_sha256, starts_sha256)``: digests
    of the decimal token ids joined by commas, of the bytes that they decode
    to, which are the text's, and of the character positions where the tokens
    start, joined like the ids.  One pass does it all, so no token leaves the
    task.  NULL texts count as empty; repeated rows stay.
    """
    classes = character_classes()

    def start():
        ids_of, known = text_encoder(vocabulary, classes), token_bytes(vocabulary)
        sizes = _token_sizes(known)
        joined = lambda numbers: hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()

        def digests(texts: list[str]) -> list:
            rows = []
            for text in texts:
                ids = np.frombuffer(ids_of(text), dtype="<u4")
                decoded = hashlib.sha256(b"".join(map(known.__getitem__, ids.tolist()))).hexdigest()
                rows.append((len(ids), joined(ids), decoded, joined(token_starts(text, ids, sizes))))
            return list(map(list, zip(*rows)))

        return digests

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string, starts_sha256 string"
    return map_texts(docs, id_col, text_col, fields, start)
