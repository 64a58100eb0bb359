"""Encode texts into subword pieces and decode them again, for vocabularies built by merging.

Each text is normalised and cut where no piece of the vocabulary can cross, which is
before every run of spaces. A segment's characters are merged by an agenda of adjacent
pairs: the pair whose merged piece scores best goes first, the leftmost of equals first.
Characters without a piece become byte pieces. Words repeat, so a worker remembers the
ids of short segments. Every newly met segment of a batch is also encoded by the
sentencepiece library, and a difference stops the job.
"""

from __future__ import annotations

import heapq
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.corpus import slices
from tracklens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
NEVER = float("inf")
NO_PAIR = 1 << 30
# Segments of up to SHORT characters are merged together, and remembered.
SHORT = 64
REMEMBERED = 500_000
# Bytes of text encoded at once: its segments and ids take many times as much memory.
AT_ONCE = 2 << 20


class PieceEncoder:
    """Agenda-based encoder for one serialised sentencepiece model of the merge type."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        pieces = [lib.id_to_piece(i) for i in range(lib.vocab_size())]
        self.ids = {p: i for i, p in enumerate(pieces)
                    if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.rank = {p: -lib.get_score(i) for p, i in self.ids.items()}.get
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(lib.is_byte(i) for i in self.byte_ids):
            raise ValueError("the vocabulary has no byte pieces for unknown characters")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("a piece of the vocabulary reaches over the end of a word")
        self.pieces = pieces
        # Numbers of single characters; one without a piece counts on from the end of the vocabulary.
        self.symbol = np.arange(len(pieces), len(pieces) + 0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        places = {score: n for n, score in enumerate(sorted({self.rank(p) for p in self.ids}))}
        pairs = sorted((self.ids[p[:k]] << 32 | self.ids[p[k:]], places[self.rank(p)], i)
                       for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        self.pair_keys, self.pair_scores, self.pair_pieces = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        self.segment = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.adds_space = lib.normalize("a").startswith(SPACE)
        self.known: dict[str, bytes] = {}

    def merge(self, segments: list[str]) -> list[bytes]:
        """Ids of normalised segments, as the bytes of 32-bit numbers."""
        short = [s for s in segments if len(s) <= SHORT]
        found = dict(zip(short, self._merge_short(short))) if short else {}
        return [found[s] if s in found else self._bytes(self._merge_long(s)) for s in segments]

    def _bytes(self, parts: list[str]) -> bytes:
        ids = ((self.ids[p],) if p in self.ids else (self.byte_ids[b] for b in p.encode()) for p in parts)
        return np.fromiter(itertools.chain.from_iterable(ids), np.int32).tobytes()

    def _merge_short(self, segments: list[str]) -> list[bytes]:
        """Merge the best pair of every segment in each round, for all segments at once."""
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        symbols = self.symbol[np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(segments)), lengths)
        score, merged = self._pairs(symbols, owner, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            place = np.arange(len(symbols))
            best = np.minimum.reduceat(score * len(symbols) + place, starts)
            at, open_ = best % len(symbols), best < NO_PAIR * len(symbols)
            kept = np.repeat(open_, np.diff(starts, append=len(symbols)))
            done.append((owner[~kept], symbols[~kept]))
            at = at[open_]
            symbols[at] = merged[at]
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            symbols, owner, score, merged = symbols[kept], owner[kept], score[kept], merged[kept]
            near = np.concatenate([at, at[at > 0] - 1])
            score[near], merged[near] = self._pairs(symbols, owner, near)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        owner, symbols = owner[order], symbols[order].astype(np.int32)
        ends = np.searchsorted(owner, np.arange(len(segments) + 1)) * 4
        flat = symbols.tobytes()
        out = [flat[i:j] for i, j in itertools.pairwise(ends.tolist())]
        for i in set(owner[symbols >= len(self.pieces)].tolist()):
            numbers = np.frombuffer(out[i], np.int32).tolist()
            out[i] = self._bytes([self.pieces[n] if n < len(self.pieces) else chr(n - len(self.pieces)) for n in numbers])
        return out

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and merged piece of the pairs that start at ``at``; ``NO_PAIR`` where the two don't merge."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        i = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        merges = (self.pair_keys[i] == key) & (owner[at] == owner[after]) & (after > at)
        return np.where(merges, self.pair_scores[i], NO_PAIR), self.pair_pieces[i]

    def _merge_long(self, segment: str) -> list[str]:
        """The agenda as a heap, for segments of any length."""
        parts: list[str | None] = list(segment)
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[float, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < n and (score := self.rank(pair := parts[left] + parts[right], NEVER)) < NEVER:
                heapq.heappush(agenda, (score, left, pair))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            if parts[i] is None or j >= n or parts[i] + parts[j] != piece:
                continue  # one of the two has been merged with something else since
            parts[i], parts[j] = piece, None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            propose(i, after[i])
            propose(before[i], i)
        return [part for part in parts if part is not None]

    def check(self, segments: list[str], ids: list[bytes]) -> None:
        """Compare with the library, which may add a space of its own: each segment follows a first word."""
        first = self.merge([self.library.normalize("a")])[0] if self.adds_space else b""
        after = self.library.encode(["a" * self.adds_space + s for s in segments], num_threads=1)
        own, other = b"".join(first + i for i in ids), np.fromiter(itertools.chain.from_iterable(after), np.int32)
        if own != other.tobytes():
            wrong = next(s for s, i, o in zip(segments, ids, after) if first + i != np.array(o, np.int32).tobytes())
            raise ValueError(f"the library gives other pieces for {wrong[:80]!r}")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        cut = [self.segment(t) for t in self.library.normalize(texts)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(itertools.chain.from_iterable(cut)).difference(self.known))
        ids = self.merge(new)
        self.check(new, ids)
        self.known.update(zip(new, ids))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, c)), np.int32) for c in cut]
        for s in new:
            if len(s) > SHORT:
                del self.known[s]
        return out


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, kept between tasks."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids array<int>, decoded string)`` for every row, in whole texts.

    ``model`` is the content of a sentencepiece model file. No begin or end ids are added.
    ``decoded`` is the library's text for the ids. A null text counts as empty: it has no
    ids and decodes to an empty text. Repeated rows stay, and other columns are not read.
    """
    kind = docs.schema[id_col].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for part in slices(batches, most=AT_ONCE):
            ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
            decoded = encoder.library.decode([i.tolist() for i in ids], num_threads=1)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = pa.array(np.concatenate(ids), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(decoded, pa.string())],
                names=[id_col, "ids", "decoded"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind.simpleString()}, ids array<int>, decoded string")


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """The model file ``name`` in ``folder``, by default the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count of every document, with digests of its ids and of the text they decode to."""
    pieces = encode_pieces(read_table(spark, data_dir, "documents"), read_model())
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
