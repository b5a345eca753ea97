"""SentencePiece encoding and decoding with a Unigram search over a given vocabulary.

The best split of a text is the one whose pieces have the largest sum of log scores
(Viterbi).  Pieces are looked up in a double-array trie over UTF-8 bytes; a byte that no
piece covers becomes a byte piece, so every text can be encoded and decoded exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from floodlake.session import prepare, read_table

MARKER = "▁"  # stands for a space in the vocabulary's pieces
BYTE_PENALTY = 10.0
CACHED_CHUNKS = 250_000
# Chunks above this many bytes are cut before the search, found in blocks of PART_BYTES.
LONG_CHUNK, PART_BYTES = 256, 1 << 16
BLOCK_BYTES = 60_000


@dataclass
class Vocabulary:
    """Pieces as bytes by id, with the trie over them.

    Node ``n``'s child for byte ``b`` is ``m = base[n] + b`` if ``check[m] == n``.  ``piece``
    holds the id of the piece that ends at a node, or -1.
    """

    pieces: list[bytes]
    scores: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    longest: int


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trie's ``base``, ``check`` and ``piece`` arrays; node 0 is the root."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for text, number in pieces.items():
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    # Nodes with many children are placed first; the many with one child fill the gaps.
    starts = [0] * len(children)
    used = bytearray(2 * 256 + 2 * len(children) * 2)
    free, wide, start = 257, 0, 257
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
        codes = list(children[node])
        if len(codes) > 1:
            start = 257 if len(codes) != wide else start
            wide = len(codes)
            while any(used[start + c] for c in codes):
                start += 1
            starts[node] = start
        elif codes:
            while used[free]:
                free += 1
            starts[node] = free - codes[0]
        for code in codes:
            used[starts[node] + code] = 1
    base, check, piece = (np.full(len(used) + 256, v, np.int32) for v in (0, -1, -1))
    cells = [0] * len(children)
    for node, following in enumerate(children):
        base[cells[node]], piece[cells[node]] = starts[node], ends[node]
        for code, child in following.items():
            cells[child] = starts[node] + code
            check[cells[child]] = cells[node]
    return base, check, piece


def load_vocabulary(path: str, ranked: bool = True) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces.

    Models made by merging store each piece's rank as its score.  With ``ranked`` the rank
    is turned into a log probability by Zipf's law; otherwise scores are taken as stored.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    plain = {i: model.id_to_piece(i) for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    scores = np.array([model.get_score(i) for i in range(count)], np.float32)
    if ranked:
        scores = -np.log(np.maximum(0, -scores) + 10) - np.float32(np.log(np.log(count)))
    text = {i: p.replace(MARKER, " ").encode() for i, p in plain.items()}
    if any(b" " in p.lstrip(b" ") or b"\n" in p for p in text.values()):
        raise ValueError("pieces must have spaces only at their start, and no line ends")
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    pieces = [text.get(i, b"") for i in range(count)]
    for byte, number in enumerate(byte_ids):
        pieces[number] = bytes([byte])
    least = float(min(scores[i] for i in plain))
    trie = double_array({p: i for i, p in text.items()})
    return Vocabulary(pieces, scores, *trie, byte_ids, least - BYTE_PENALTY, max(map(len, text.values())))


def matches(vocabulary: Vocabulary, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place and length, the id and score of the piece that stands there."""
    ids = np.full((len(text), vocabulary.longest), -1, np.int32)
    scores = np.full((len(text), vocabulary.longest), -np.inf, np.float32)
    ids[:, 0], scores[:, 0] = vocabulary.byte_ids[text], vocabulary.byte_score
    places, nodes = np.arange(len(text)), np.zeros(len(text), np.int32)
    for length in range(vocabulary.longest):
        inside = places + length < len(text)
        places, nodes = places[inside], nodes[inside]
        following = vocabulary.base[nodes] + text[places + length]
        alive = (vocabulary.check[following] == nodes) & (vocabulary.base[nodes] > 0)
        places, nodes = places[alive], following[alive]
        ends = vocabulary.piece[nodes] >= 0
        found = vocabulary.piece[nodes[ends]]
        ids[places[ends], length], scores[places[ends], length] = found, vocabulary.scores[found]
    return ids, scores


def best_splits(vocabulary: Vocabulary, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all chunks in a row and their number per chunk, found place by place."""
    lengths = np.array([len(c) for c in chunks])
    widest, wide = int(lengths.max()), vocabulary.longest
    # A zero byte follows every chunk, so no piece runs over into the next one.
    text = np.frombuffer(b"".join(c.ljust(widest, b"\0") + b"\0" for c in chunks), np.uint8)
    ids, scores = (m.reshape(len(chunks), widest + 1, wide) for m in matches(vocabulary, text))
    best = np.full((len(chunks), widest + 1 + wide), -np.inf, np.float32)
    back = np.zeros((len(chunks), widest + 1 + wide), np.int32)
    best[:, 0] = 0
    for at in range(widest):
        reached, total = best[:, at + 1 : at + 1 + wide], best[:, at, None] + scores[:, at]
        better = total > reached
        reached[better] = total[better]
        back[:, at + 1 : at + 1 + wide][better] = np.broadcast_to(np.arange(1, wide + 1, dtype=np.int32), better.shape)[better]
    rows, ends, steps = np.arange(len(chunks)), lengths.copy(), []
    while len(rows):
        length = back[rows, ends]
        ends = ends - length
        steps.append((rows, ids[rows, ends, length - 1]))
        going = ends > 0
        rows, ends = rows[going], ends[going]
    owner, found = (np.concatenate([s[i] for s in reversed(steps)]) for i in (0, 1))
    return found[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(chunks))


def exact_parts(vocabulary: Vocabulary, chunk: bytes) -> list[bytes]:
    """The chunk cut wherever no piece reaches across, so that its best split is that of its parts.

    Texts without spaces are single chunks of any length; this keeps the search short.
    """
    text, reach = np.frombuffer(chunk, np.uint8), []
    for start in range(0, len(text), PART_BYTES):
        # Pieces that start in this block end at most one piece's length behind it.
        ids, _ = matches(vocabulary, text[start : start + PART_BYTES + vocabulary.longest])
        longest = vocabulary.longest - np.argmax(ids[:PART_BYTES, ::-1] >= 0, axis=1)
        reach.append(start + np.arange(len(longest)) + longest)
    ends = np.maximum.accumulate(np.concatenate(reach))
    cuts = np.flatnonzero(ends == np.arange(1, len(text) + 1)) + 1
    return [chunk[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)]


CHUNK = re.compile(rb"\n| *[^ \n]+| +")


class Encoder:
    """Encodes texts chunk by chunk and remembers the chunks it has seen.

    No piece has a space after another character, so the best split of a text is that of
    its chunks: a word with the spaces before it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        """``known`` numbers the chunks; chunk ``n`` has ``ids[starts[n] : starts[n + 1]]``."""
        self.known: dict[bytes, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids start and end."""
        if len(self.known) > CACHED_CHUNKS:
            self.forget()
        # Texts start with one space of their own, as in training.
        chunks = ((CHUNK.findall(b" " + t) if t else []) for t in texts)
        whole = lambda c: [c] if len(c) <= LONG_CHUNK else exact_parts(self.vocabulary, c)
        parts = [[part for c in found for part in whole(c)] for found in chunks]
        self.learn(sorted({c for p in parts for c in p if c not in self.known}, key=len))
        numbers = np.fromiter((self.known[c] for p in parts for c in p), np.int64)
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends[:-1], sizes)
        return self.ids[places], ends[np.cumsum([0, *map(len, parts)])]

    def learn(self, chunks: list[bytes]) -> None:
        ids, sizes, start = [self.ids], [], 0
        while start < len(chunks):
            end = start + 1
            while end < len(chunks) and (end + 1 - start) * (len(chunks[end]) + 1) <= BLOCK_BYTES:
                end += 1
            found, counts = best_splits(self.vocabulary, chunks[start:end])
            ids.append(found)
            sizes.append(counts)
            start = end
        if sizes:
            self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks)), strict=True))
            self.ids = np.concatenate(ids)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``pieces``, the ids that its whole text encodes to.

    A null text counts as empty and has no pieces; repeated rows each get their own result;
    other columns are not read.
    """
    shared = prepare(docs.sparkSession).sparkContext.broadcast(vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                ids, ends = encoder.encode([t or b"" for t in part.column(1).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], [id_col, "pieces"])

    rows = docs.select(F.col(id_col), F.encode(text_col, "UTF-8").alias("raw"))
    return rows.mapInArrow(encode, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, pieces array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, pieces_col: str = "pieces") -> DataFrame:
    """The input rows with ``decoded``, the text that their pieces stand for.

    Null pieces give an empty text; control pieces give nothing.
    """
    shared = prepare(encoded.sparkSession).sparkContext.broadcast(vocabulary)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.pieces
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(pieces_col))
            texts = [b"".join([pieces[i] for i in x.values.to_numpy()])[1:].decode("utf-8", "replace") if x.is_valid else "" for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("decoded", StringType())]))


def stored_vocabulary(model_path: str | None = None) -> Vocabulary:
    """The vocabulary of the SentencePiece model at ``model_path``.

    By default this is ``piece_bpe_32k.model`` in the folder of the environment variable
    TOKENIZER_DIR.
    """
    return load_vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """The documents' ids with their pieces and number of pieces."""
    encoded = encode_pieces(docs, stored_vocabulary(model_path))
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these decode to."""
    vocabulary = stored_vocabulary()
    encoded = encode_pieces(read_table(spark, sf_dir, "documents"), vocabulary)
    return decode_pieces(encoded, vocabulary).select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "decoded")
