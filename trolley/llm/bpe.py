"""Byte-level BPE with a published rank file.

Encoding runs a finite-state transducer over the bytes of each piece. It
rests on one property of BPE: a sequence of tokens is the encoding of its
bytes if and only if every two neighbours are the encoding of theirs. So the
last token is all the state there is, and arcs lead from it to every token
that fits behind it. The transducer is worked out while it runs: whether two
tokens have an arc is decided when they first meet and then remembered. One
path leads through a piece; it is found by following the longest token and
turning back, by a few tokens at most, where the bytes ahead rule it out.

Token ids are kept packed, four bytes each in little-endian order, as
training shards store them.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.shingles import span_hashes, text_chunks

#: How the vocabulary's authors cut texts into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Memories are emptied when full; they save time only.
MAX_ARCS = 600_000
MAX_PIECES = 400_000

_START = (1 << 17) - 1
_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 0
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class Transducer:
    """Encodes pieces of text; built from the bytes of a rank file (``base64 rank`` lines)."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.arcs: dict[int, bool] = {}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """BPE by definition: join the neighbours of lowest rank until none, or so few parts, are left."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(parts[k] + parts[k + 1], 1 << 60), k) for k in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """What the last merge of a token joined; ``None`` for a byte or a token that merging never makes."""
        if token not in self.halves:
            parts = self.merge(token, until=2)
            self.halves[token] = tuple(parts) if len(parts) == 2 and len(self.merge(token)) == 1 else None
        return self.halves[token]

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two tokens gives just these two.

        It does unless parts that touch across the border merge first. Going
        back in time, the younger of the two tokens at the border falls into
        its halves; the pair at the border then had until that merge to join.
        Among equal ranks the merge further left comes first.
        """
        if len(left) > 1 and self._halves(left) is None or len(right) > 1 and self._halves(right) is None:
            return False
        ranks, limit = self.ranks, 1 << 60
        while ranks.get(left + right, 1 << 60) >= limit:
            left_age = ranks[left] if len(left) > 1 else -1
            right_age = ranks[right] if len(right) > 1 else -1
            if left_age < 0 and right_age < 0:
                return True
            if right_age >= left_age:
                limit, right = right_age + 1, self._halves(right)[0]
            else:
                limit, left = left_age, self._halves(left)[1]
        return False

    def encode(self, piece: bytes) -> bytes:
        """The packed ids of one piece.

        The longest token that an arc leads to is tried first. A prefix has one
        encoding, so a position that once led nowhere never will.
        """
        ranks, arcs = self.ranks, self.arcs
        if piece in ranks:
            return struct.pack("<I", ranks[piece])
        size, longest = len(piece), self.longest
        ids, ends, dead = [_START], [0], set()
        at, end = 0, min(size, longest)
        while at < size:
            while end > at:
                token = ranks.get(piece[at:end])
                if token is not None and end not in dead:
                    key = ids[-1] << 17 | token
                    fits = arcs.get(key)
                    if fits is None:
                        if len(arcs) >= MAX_ARCS:
                            arcs.clear()
                        left = b"" if ids[-1] == _START else self.tokens[ids[-1]]
                        right = piece[at:end]
                        fits = arcs[key] = (self._fits(left, right) if left else
                                            len(right) == 1 or self._halves(right) is not None)
                    if fits:
                        break
                end -= 1
            if end > at:
                ids.append(token)
                ends.append(end)
                at, end = end, min(size, end + longest)
            else:
                dead.add(at)
                ids.pop()
                end = ends.pop() - 1
                at = ends[-1]
        return struct.pack(f"<{len(ids) - 1}I", *ids[1:])


class Codec:
    """Encodes and decodes whole texts, a block of them at a time."""

    def __init__(self, rank_file: bytes):
        self.transducer = Transducer(rank_file)
        self.pieces: dict[str, bytes] = {}
        tokens = self.transducer.tokens
        sizes = np.zeros(max(tokens) + 1, np.int64)
        sizes[list(tokens)] = [len(token) for token in tokens.values()]
        self.sizes, self.begins = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(tokens[k] for k in sorted(tokens)), np.uint8)
        kinds = {"L": _LETTER, "N": _NUMBER}
        self.kinds = np.fromiter((kinds.get(unicodedata.category(chr(p))[0], _OTHER) for p in range(0x110000)),
                                 dtype=np.uint8, count=0x110000)
        self.kinds[_WHITE_SPACE] = _SPACE

    def piece_starts(self, points: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Where the pieces of ``PIECES`` begin in code points of texts that begin at ``begins``."""
        kind = self.kinds[points]
        new_text = np.zeros(len(points) + 1, dtype=bool)
        new_text[begins] = new_text[-1] = True
        first, last = new_text[:-1], new_text[1:]
        space, blank = kind == _SPACE, points == 0x20
        changed, after_blank, before_word = first.copy(), np.zeros_like(first), np.zeros_like(first)
        changed[1:] |= kind[1:] != kind[:-1]
        after_blank[1:] = blank[:-1] & ~first[1:]
        before_word[:-1] = ~space[1:] & ~last[:-1]
        starts = changed & ~(after_blank & ~space) | space & before_word
        # 's 't 'm 'd 're 've 'll where an apostrophe begins a piece
        marks = np.flatnonzero(starts & (points == 0x27) & ~last)
        if len(marks):
            one = points[marks + 1]
            two = np.where(last[marks + 1], 0, points[np.minimum(marks + 2, len(points) - 1)])
            short = np.isin(one, [*map(ord, "stmd")])
            long = (two == ord("e")) & np.isin(one, [*map(ord, "rv")]) | (one == ord("l")) & (two == ord("l"))
            starts[marks[short | long] + 1] = False
            ends = np.concatenate([marks[short] + 2, marks[long] + 3])
            ends = ends[ends < len(points)]
            starts[ends[(kind[ends] == _LETTER)]] = True
        return np.flatnonzero(starts)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yields, block by block, the first row, all ids, and where each row's ids begin (with the end last)."""
        for row, data, offsets in text_chunks(texts):
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            block = data.tobytes().decode("utf-8")
            points = np.frombuffer(block.encode("utf-32-le"), dtype=np.uint32)
            if not len(points):
                yield row, np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
                continue
            starts = self.piece_starts(points, chars[:-1][chars[:-1] < len(points)])
            ends = np.append(starts[1:], len(points))
            keys, check = (span_hashes(points, starts, ends, salt) for salt in (1, 2))
            _, index, piece = np.unique(keys, return_index=True, return_inverse=True)
            if not np.array_equal(check, check[index][piece]):  # two pieces with one hash
                index = piece = np.arange(len(starts))
            packed = [self._piece(block[a:b]) for a, b in zip(starts[index].tolist(), ends[index].tolist())]
            sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            ids = _gather(np.frombuffer(b"".join(packed), "<u4"), (np.cumsum(sizes) - sizes)[piece], sizes[piece])
            yield row, ids, np.concatenate([[0], np.cumsum(sizes[piece])])[np.searchsorted(starts, chars)]

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) >= MAX_PIECES:
                self.pieces.clear()
            found = self.pieces[piece] = self.transducer.encode(piece.encode("utf-8"))
        return found

    def decode(self, ids: np.ndarray, step: int = 1 << 16) -> Iterator[str]:
        """The text of ids in parts; a character that two parts share comes with the later one."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for k in range(0, len(ids), step):
            part = ids[k:k + step]
            yield decoder.decode(_gather(self.bytes, self.begins[part], self.sizes[part]).tobytes())
        yield decoder.decode(b"", final=True)


def _gather(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of the spans of ``values`` that have these beginnings and sizes."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(begins - before, sizes) + np.arange(int(sizes.sum()))]


_codecs: dict[int, Codec] = {}


def _codec(rank_file) -> Codec:
    """This process's codec for a broadcast rank file, kept between tasks."""
    key = hash(rank_file.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(rank_file.value)
    return _codecs[key]


def _broadcast_ranks(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_path: str, text_col: str = "text",
                 keep: dict[str, Column] | None = None, decode: bool = False) -> DataFrame:
    """Encode each whole text; NULL counts as empty and gives no ids.

    Returns the columns of ``keep`` (new name to expression), ``token_ids``
    (packed) and, with ``decode``, ``decoded``: the text that the ids give back.
    Strings that look like special tokens are encoded as ordinary text. The
    rank file is read by the driver and broadcast; its vocabulary bounds it.
    """
    ranks = _broadcast_ranks(docs.sparkSession, rank_path)
    keep = keep or {}
    names = [*keep, "token_ids", *["decoded"] * decode]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            for row, ids, bounds in codec.encode(batch.column(batch.num_columns - 1)):
                spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                packed = pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())
                texts = [pa.array(["".join(codec.decode(ids[a:b])) for a, b in spans], pa.string())] if decode else []
                kept = batch.slice(row, len(spans)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, packed, *texts], names=names)

    rows = docs.select(*[c.alias(f"keep_{k}") for k, c in enumerate(keep.values())], F.col(text_col).alias("text"))
    schema = ", ".join([*(f"`{name}` {rows.schema[k].dataType.simpleString()}" for k, name in enumerate(keep)),
                        "token_ids binary", *["decoded string"] * decode])
    return rows.mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, rank_path: str, ids_col: str = "token_ids",
                  keep: dict[str, Column] | None = None) -> DataFrame:
    """Decode packed ids to ``text``; NULL gives the empty text."""
    ranks = _broadcast_ranks(encoded.sparkSession, rank_path)
    keep = keep or {}
    names = [*keep, "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            texts = ["".join(codec.decode(np.frombuffer(x.as_py() or b"", "<u4"))) for x in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=names)

    rows = encoded.select(*[c.alias(f"keep_{k}") for k, c in enumerate(keep.values())], F.col(ids_col).alias("ids"))
    schema = ", ".join([*(f"`{name}` {rows.schema[k].dataType.simpleString()}" for k, name in enumerate(keep)),
                        "text string"])
    return rows.mapInArrow(run, schema)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of the packed ids and of the decoded text."""
    encoded = encode_texts(docs, rank_path, keep={"doc_id": F.col("doc_id")}, decode=True)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Encode and decode every document; the rank file defaults to the one in ``$TOKENIZER_DIR``."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
