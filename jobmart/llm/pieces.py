"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

An encoding is the best path through the lattice of pieces that cover the text: the largest
sum of weights, where a unigram model weighs each piece by its score, and a BPE model allows
(0) or forbids two neighbouring pieces, by whether merging the two gives just them. A piece
that lies over a cut is the state there. Each chunk gives the best weight from every state
at its start to every state at its end; these matrices combine associatively, and once the
states are settled, each chunk is traced back on its own.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobmart.llm.texts import map_texts
from jobmart.llm.tokens import Remembered, tokenizer_file

CHUNK = 1 << 15  # characters
DIRECT = 100  # characters of a word up to which trying all its merges is quicker than a lattice
SPACE = "▁"
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NEVER = float("-inf")
State = tuple[int, int]  # characters of the piece over a cut that lie before and after it


def _model_type(model: bytes) -> int:
    """trainer_spec.model_type of a serialized model: 1 unigram (default), 2 BPE."""

    def fields(data: bytes):
        at = 0

        def number() -> int:
            nonlocal at
            value = shift = 0
            while True:
                value |= (data[at] & 127) << shift
                shift, at = shift + 7, at + 1
                if data[at - 1] < 128:
                    return value

        while at < len(data):
            tag = number()
            if tag & 7 == 0:
                yield tag >> 3, number()
            else:
                size = {1: 8, 5: 4}.get(tag & 7) or number()
                yield tag >> 3, data[at : at + size]
                at += size

    return [1, *(kind for name, part in fields(model) if name == 2 for field, kind in fields(part) if field == 3)][-1]


class Pieces:
    """A SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        self.own = own = SentencePieceProcessor(model_proto=model)
        self.merging = _model_type(model) == 2
        count = own.get_piece_size()
        plain = [i for i in range(count) if not (own.is_control(i) or own.is_unknown(i) or own.is_unused(i) or own.is_byte(i))]
        self.ids = {own.id_to_piece(i): i for i in plain}
        self.scores = {p: own.get_score(i) for p, i in self.ids.items()}
        self.unknown = min(self.scores.values()) - 10
        self.bytes = {int(own.id_to_piece(i)[1:-1], 16): i for i in range(count) if own.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte fallback, so texts would not come back")
        self.longest = max(map(len, self.ids))
        self.begun = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.back = [own.id_to_piece(i).replace(SPACE, " ").encode() for i in range(count)]
        for value, i in self.bytes.items():
            self.back[i] = bytes([value])
        self.fits: dict[tuple[str, str], float] = {}
        self.segments = Remembered(self._segment)

    def _segment(self, text: str) -> bytes:
        """The ids of a word. Merges settle a short one directly; a long one takes the lattice."""
        direct = self.merging and len(text) <= DIRECT
        return self.packed(self.merged(text) if direct else self.path(text, 0, len(text)))

    def merged(self, text: str) -> list[str]:
        """The text's pieces after all merges, best score and then leftmost first."""
        parts, score = list(text), self.scores.get
        scores = [score(text[i : i + 2], NEVER) for i in range(len(text) - 1)]  # of each part merged with the next
        while scores and (best := max(scores)) != NEVER:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def weight(self, before: str, piece: str) -> float:
        if not self.merging:
            return self.scores.get(piece, self.unknown)
        if piece[0] == SPACE and before[-1:] != SPACE:
            before = ""
        found = self.fits.get((before, piece))
        if found is None:
            if len(self.fits) > 1_000_000:
                self.fits.clear()
            found = self.fits[before, piece] = 0.0 if self.merged(before + piece) == [before, piece][not before :] else NEVER
        return found

    def reach(self, text: str, start: int, stop: int, before: str = "") -> tuple[list[float], list[int]]:
        """For each place from start to stop, the best weight to it and where its last piece begins."""
        total, origin = [NEVER] * (stop - start + 1), [start] * (stop - start + 1)
        total[0] = 0.0
        for i in range(start, stop):
            so = total[i - start]
            if so == NEVER:
                continue
            if i > start:
                before = text[origin[i - start] : i]
            for j in range(i + 1, min(stop, i + self.longest) + 1):
                piece = text[i:j]
                if piece in self.ids or j == i + 1:
                    now = so + self.weight(before, piece)
                    if now > total[j - start]:
                        total[j - start], origin[j - start] = now, i
                if piece not in self.begun:
                    break
        return total, origin

    def path(self, text: str, start: int, stop: int, before: str = "") -> list[str]:
        _, origin = self.reach(text, start, stop, before)
        pieces = []
        while stop > start:
            pieces.append(text[origin[stop - start] : stop])
            stop = origin[stop - start]
        return pieces[::-1]

    def packed(self, pieces: list[str]) -> bytes:
        ids: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a normalised text; no piece spans the begin of a new word."""
        return np.frombuffer(b"".join(map(self.segments.__getitem__, _SEGMENT.findall(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.back.__getitem__, ids.tolist()))

    def chunks(self, length: int, size: int) -> list[tuple[int, int]]:
        """Where to cut a text: chunks of ``size``, the last one longer, so that no piece spans one."""
        starts = list(range(0, max(1, length - 2 * self.longest), max(size, 2 * self.longest)))
        return list(zip(starts, [*starts[1:], length], strict=True))

    def states(self, text: str, cut: int) -> list[State]:
        """The pieces that may lie over a cut: they begin before it and end there or later."""
        ends = range(cut, min(len(text), cut + self.longest) + 1)
        return [(cut - a, b - cut) for a in range(max(0, cut - self.longest), cut) for b in ends if text[a:b] in self.ids or b == a + 1]

    def breaks(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """The first and last place in a chunk where a word begins, which every path visits."""
        words = [m.start() for m in re.finditer(f"(?<!{SPACE}){SPACE}", text[max(0, start - 1) : stop])]
        words = [w for w in (x + max(0, start - 1) for x in words) if w >= max(start, 1)]
        return (words[0], words[-1]) if words else None

    def transfer(self, text: str, start: int, stop: int) -> list[tuple[int, int, int, int, float]]:
        """The chunk's matrix: state at its start, state at its end, best weight between them.

        What lies between the first and last word's begin is the same for all and left out.
        """
        entries = self.states(text, start) if start else [(0, 0)]
        exits, inner, rows = self.states(text, stop), self.breaks(text, start, stop), []

        def leave(total, origin, base, before):
            for a, b in exits:
                at = stop - a
                if at >= base and total[at - base] > NEVER:
                    last = text[origin[at - base] : at] if at > base else before
                    yield a, b, total[at - base] + self.weight(last, text[at : stop + b])

        tail = list(leave(*self.reach(text, inner[1], stop), inner[1], "")) if inner else []
        for a, b in entries:
            before = text[start - a : start + b]
            if inner:
                head = self.reach(text, start + b, inner[0], before)[0][-1] if start + b <= inner[0] else NEVER
                rows += [(a, b, c, d, head + w) for c, d, w in tail if head + w > NEVER]
            else:
                rows += [(a, b, *x) for x in leave(*self.reach(text, start + b, stop, before), start + b, before)]
        return rows

    def between(self, text: str, start: int, stop: int, entry: State, exit: State) -> np.ndarray:
        """The ids of the pieces that begin in a chunk, given the states at both ends."""
        at, last, before = start + entry[1], stop - exit[0], text[start - entry[0] : start + entry[1]]
        inner = self.breaks(text, start, stop)
        if inner and at <= inner[0] and inner[1] <= last:
            head, tail = self.path(text, at, inner[0], before), self.path(text, inner[1], last)
            middle = self.encode(text[inner[0] : inner[1]]).tobytes()
        else:
            head, tail, middle = self.path(text, at, last, before), [], b""
        return np.frombuffer(self.packed(head) + middle + self.packed([*tail, text[last : stop + exit[1]]]), np.int32)


def combine(first: dict, second: dict) -> dict:
    """The product of two matrices {(from, to): (weight, states between)}: best sums over the middle."""
    begins: dict[State, list] = {}
    for (a, b), x in second.items():
        begins.setdefault(a, []).append((b, x))
    best: dict = {}
    for (a, b), (weight, states) in first.items():
        for c, (more, others) in begins.get(b, ()):
            if (a, c) not in best or weight + more > best[a, c][0]:
                best[a, c] = weight + more, (states, b, others)
    return best


def settled(matrices: list[dict]) -> list[State]:
    """The state at every cut on the best path, from a tree of products."""
    level = [{k: (w, None) for k, w in m.items()} for m in matrices]
    while len(level) > 1:
        level = [combine(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    (begin, end), (_, tree) = max(level[0].items(), key=lambda x: x[1][0])
    states, open_ = [], [tree]
    while open_:
        node = open_.pop()
        if isinstance(node, tuple) and len(node) == 3:
            open_ += [node[2], ("state", node[1]), node[0]]
        elif node:
            states.append(node[1])
    return [begin, *states, end]


@lru_cache(1)
def pieces_of(model: bytes) -> Pieces:
    """One for each worker, which remembers its words from task to task."""
    return Pieces(model)


def encode(documents: DataFrame, model: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """Piece ids of whole texts, as the SentencePiece library gives them: doc_id, chunk, ids.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. ``model`` is the
    path of a model with byte fallback. A text longer than ``chunk`` characters has a row for
    each chunk, in order from 0, so no row or task holds a giant document's ids. Null and
    empty texts give one row without ids. An empty table gives an empty result.
    """
    with open(model or tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        held = documents.sparkSession.sparkContext.broadcast(file.read())
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    long = F.length("text") > chunk
    schema = "doc_id long, chunk int, ids array<int>"

    def whole(batch: pa.RecordBatch) -> dict:
        pieces = pieces_of(held.value)
        return {"doc_id": batch.column("doc_id"), "chunk": np.zeros(len(batch), np.int32), "ids": [pieces.encode(pieces.own.normalize(t)) for t in batch.column("text").to_pylist()]}

    def cut(batch: pa.RecordBatch):
        pieces = pieces_of(held.value)
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            text = pieces.own.normalize(text)
            margin = 2 * pieces.longest
            for k, (at, end) in enumerate(pieces.chunks(len(text), chunk)):
                low = max(0, at - margin)
                yield {"doc_id": [doc], "chunk": [k], "text": [text[low : end + margin]], "start": [at - low], "stop": [end - low]}

    chunks = map_texts(texts.where(long), cut, "doc_id long, chunk int, text string, start int, stop int")

    def matrix(batch: pa.RecordBatch) -> dict:
        pieces = pieces_of(held.value)
        rows = [pieces.transfer(r["text"], r["start"], r["stop"]) for r in batch.to_pylist()]
        return {"doc_id": batch.column("doc_id"), "chunk": batch.column("chunk"), "states": [[s for r in m for s in r[:4]] for m in rows], "weights": [[r[4] for r in m] for m in rows]}

    def settle(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["chunk"])
        matrices = [{((a, b), (c, d)): w for (a, b, c, d), w in zip(np.reshape(r["states"], (-1, 4)).tolist(), r["weights"], strict=True)} for r in rows]
        found = settled(matrices)
        ends = [[*a, *b] for a, b in zip(found[:-1], found[1:], strict=True)]
        return pa.table({"doc_id": table["doc_id"], "chunk": pa.array([r["chunk"] for r in rows], pa.int32()), "ends": pa.array(ends, pa.list_(pa.int32()))})

    matrices = map_texts(chunks, matrix, "doc_id long, chunk int, states array<int>, weights array<double>")
    ends = matrices.groupBy("doc_id").applyInArrow(settle, "doc_id long, chunk int, ends array<int>")

    def trace(batch: pa.RecordBatch) -> dict:
        pieces = pieces_of(held.value)
        ids = [pieces.between(r["text"], r["start"], r["stop"], tuple(r["ends"][:2]), tuple(r["ends"][2:])) for r in batch.to_pylist()]
        return {"doc_id": batch.column("doc_id"), "chunk": batch.column("chunk"), "ids": ids}

    return map_texts(texts.where(~long), whole, schema).union(map_texts(chunks.join(ends, ["doc_id", "chunk"]), trace, schema))


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """The text of each row of ids, next to them: doc_id, chunk, ids, text.

    A document's chunks in order, end to end, are its text as the model normalises it.
    """
    with open(model or tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        held = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        pieces = pieces_of(held.value)
        lead = pieces.own.normalize("a") != "a"
        for batch in batches:
            offsets = batch.column("ids").offsets.to_numpy()
            values = batch.column("ids").values.to_numpy()
            texts = [pieces.decode(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            first = batch.column("chunk").to_numpy() == 0
            texts = [(t[1:] if f and lead and t[:1] == b" " else t).decode("utf-8", "replace") for t, f in zip(texts, first, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.select("doc_id", "chunk", "ids").mapInArrow(run, "doc_id long, chunk int, ids array<int>, text string")
