"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes.

A chunk of a text, cut where either tokenizer surely has a token's end, is a fragment: an
open start up to the first end that both share, closed groups, and an open rest. Two
neighbours combine into one fragment, and what lies between them closes into groups. This is
associative, so a very long text is a tree of fragments that many tasks reduce.

How often two ids are linked in the whole collection is counted in dictionaries, each for the
texts of one task; only these meet in shuffles, never the links of single texts.
"""

from __future__ import annotations

import os
import re
import secrets
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobmart.llm.components import stored
from jobmart.llm.texts import map_texts, text_slices
from jobmart.llm.tokens import tokenizer_file

CHUNK = 1 << 16  # characters
FAN = 32  # fragments that one step combines
REMEMBERED = 500_000  # words of a worker, about
MEASURED = 1 << 19  # bytes of text whose words and links are in memory together; they take many times as much
SLICE_LINKS = 8_000_000  # links that share a dictionary
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MARK = "▁"

Group = tuple[list[int], list[int]]
ROWS = (
    "slice long, doc_id long, place int, after boolean, n_a long, n_b long, n_groups long, groups string, "
    "codes array<int>, times array<int>, pairs array<long>"
)
FRAGMENTS = "doc_id long, first int, block int, lag int, closes boolean, start_a array<int>, start_b array<int>, end_a array<int>, end_b array<int>, seam string"


class Fragment(NamedTuple):
    """Tokens of a run of text before the first end that both tokenizers share, and after the last.

    ``lag`` is how many bytes later the first tokenizer's tokens begin. Without a shared end
    all tokens are in ``start`` and ``closes`` is false.
    """

    lag: int
    start: Group
    closes: bool
    end: Group


class Numbered(dict):
    """A number for each key, from 0 in the order in which they are first asked for."""

    def __missing__(self, key: int) -> int:
        at = self[key] = len(self)
        return at


class Words:
    """Both tokenizers, and the tokens, groups and links of words met before."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        normal = [p for i, p in enumerate(pieces) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        if self.a.normalizer or any(MARK in p.lstrip(MARK) or "\n" in p for p in normal):
            raise ValueError("words can't be encoded apart with these tokenizers")
        tokens = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.a_size = [len(t) for t in tokens]
        self.b_size = [1 if self.b.is_byte(i) else len(p.replace(MARK, " ").encode()) for i, p in enumerate(pieces)]
        self.names = [str(i) for i in range(max(len(tokens), len(pieces)))]
        self.a_pairs = {t[i : i + 2] for t in tokens for i in range(len(t) - 1)}
        self.b_pairs = {p[i : i + 2] for p in normal for i in range(len(p) - 1)}
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in visible]
        self.letter = {x: chr(x) for x in visible} | {x: chr(256 + i) for i, x in enumerate(hidden)}
        # White space that some piece joins to a word doesn't end one.
        joined = "".join(sorted({c for p in normal if len(p) > 1 for c in re.findall(f"[{WHITE}]", p)}))
        more = f"(?:[{re.escape(joined)}][{WHITE}]*[^{WHITE}]*)*" if joined else ""
        self.words = re.compile(rf"\n(?=[^{WHITE}])|[{WHITE}]*[^{WHITE}]+{more}|[{WHITE}]+").findall
        self.begins = re.compile(rf"(?<=[^{WHITE}]) (?=[^{WHITE}])").search
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[bytes] = []
        self.codes = Numbered()
        self.sizes = np.zeros((1 << 12, 3), np.int64)  # first ids, second ids, groups
        self.first = np.zeros((1 << 12) + 1, np.int64)
        self.links = np.zeros(1 << 14, np.int32)

    def ids(self, text: str) -> Group:
        """The ids of a run of text; a line break keeps the second tokenizer from adding a space."""
        return self.a.encode(text, add_special_tokens=False).ids, self.b.encode("\n" + text)[2:]

    def split(self, tokens: Group, lag: int = 0) -> tuple[list[Group], Group]:
        """Groups between ends that both share, and what is open after the last."""
        (a, b), groups = tokens, []
        i = j = from_a = from_b = 0
        x, y = lag, 0
        while i < len(a) or j < len(b):
            if x <= y and i < len(a):
                x += self.a_size[a[i]]
                i += 1
            elif j < len(b) and y <= x:
                y += self.b_size[b[j]]
                j += 1
            else:
                break
            if x == y:
                groups.append((a[from_a:i], b[from_b:j]))
                from_a, from_b = i, j
        return groups, (a[from_a:], b[from_b:])

    def paired(self, a: list[int], b: list[int]) -> tuple[list[int], list[str]]:
        """The pairs of ids whose tokens share bytes, and the groups as text, of tokens without a rest."""
        links, groups, name = [], [], self.names
        i = j = from_a = from_b = 0
        x, y = self.a_size[a[0]], self.b_size[b[0]]
        while True:
            links.append(a[i] << 32 | b[j])
            if x < y:
                i += 1
                x += self.a_size[a[i]]
            elif y < x:
                j += 1
                y += self.b_size[b[j]]
            else:
                i, j = i + 1, j + 1
                groups.append(",".join([name[k] for k in a[from_a:i]]) + "|" + ",".join([name[k] for k in b[from_b:j]]))
                if i == len(a):
                    return links, groups
                from_a, from_b = i, j
                x += self.a_size[a[i]]
                y += self.b_size[b[j]]

    def coded(self, groups: list[Group]) -> list[int]:
        """The links of groups as places in the dictionary, which grows with new ones."""
        return [self.codes[pair] for a, b in groups for pair in self.paired(a, b)[0]]

    def learn(self, words: list[str]) -> None:
        """Keep the groups, sizes and links of new words."""
        found = zip(self.a.encode_batch_fast(words, add_special_tokens=False), self.b.encode(["\n" + w for w in words], num_threads=1), strict=True)
        at, sizes, ends, links = len(self.texts), [], [], []
        for word, (a, b) in zip(words, found, strict=True):
            first, second = a.ids, b[2:]
            pairs, groups = self.paired(first, second)
            self.known[word] = len(self.texts)
            self.texts.append(";".join(groups).encode())
            links += pairs
            sizes.append((len(first), len(second), len(groups)))
            ends.append(len(links))
        end, begin = len(self.texts), int(self.first[at])
        if end > len(self.sizes):
            self.sizes, self.first = np.resize(self.sizes, (2 * end, 3)), np.resize(self.first, 2 * end + 1)
        if begin + len(links) > len(self.links):
            self.links = np.resize(self.links, 2 * (begin + len(links)))
        self.sizes[at:end] = sizes
        self.first[at + 1 : end + 1] = begin + np.array(ends)
        self.links[begin : begin + len(links)] = list(map(self.codes.__getitem__, links))

    def faithful(self, text: str) -> bool:
        """Whether the second tokenizer's pieces give the text back."""
        return text != "" and MARK not in text and self.b.normalize(text) == MARK + text.replace(" ", MARK)

    def cut(self, text: str, near: int, chunk: int) -> Group:
        """Where to cut at ``near`` or later: a place for each tokenizer, the same one at a word's begin."""
        found = self.begins(text, near, near + chunk // 2)
        if found:
            return found.start(), found.start()
        return self._cut(text, near, self._apart_a), self._cut(text, near, self._apart_b)

    def _cut(self, text: str, at: int, apart) -> int:
        while at < len(text) and not apart(text[at - 1], text[at]):
            at += 1
        return at

    def _apart_a(self, before: str, after: str) -> bool:
        if re.match(f"[{WHITE}]", before) or after == "'":
            return False
        return self.letter[before.encode()[-1]] + self.letter[after.encode()[0]] not in self.a_pairs

    def _apart_b(self, before: str, after: str) -> bool:
        return (before + after).replace(" ", MARK) not in self.b_pairs


@lru_cache(1)
def words_of(definition: str, model: bytes) -> Words:
    """One for each worker, which remembers its words from task to task."""
    return Words(definition, model)


def written(groups: list[Group]) -> bytes:
    """``a1,a2|b1;a3|b2,b3``"""
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups).encode()


def read(text: str) -> list[Group]:
    """The groups that ``written`` gave."""
    return [tuple([int(x) for x in side.split(",") if x] for side in group.split("|")) for group in text.split(";") if group]


def combine(words: Words, x: Fragment, y: Fragment) -> tuple[Fragment, list[Group]]:
    """Two neighbours as one fragment, and the groups that closed between them."""
    left = x.end if x.closes else x.start
    groups, rest = words.split((left[0] + y.start[0], left[1] + y.start[1]), 0 if x.closes else x.lag)
    end = y.end if y.closes else rest
    if x.closes:
        return Fragment(x.lag, x.start, True, end), groups
    if groups:
        return Fragment(x.lag, groups[0], True, end), groups[1:]
    return Fragment(x.lag, rest, False, ([], [])), []


class Slice:
    """Rows of texts that share a dictionary, and in the end the dictionary's rows."""

    def __init__(self, words: Words):
        self.words, self.id, self.total = words, secrets.randbits(62), np.zeros(0, np.int64)

    def rows(self, doc_id, place, after, groups, sizes, links: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
        """One row a text; ``links`` are places in the dictionary, ``owner`` their texts."""
        size = len(self.words.codes)
        if size > len(self.total):
            self.total = np.append(self.total, np.zeros(size - len(self.total), np.int64))
        self.total += np.bincount(links, minlength=len(self.total))
        found, times = np.unique(owner * np.int64(1 << 32) + links, return_counts=True)
        first = np.searchsorted(found >> 32, np.arange(len(groups) + 1)).astype(np.int32)
        codes = pa.ListArray.from_arrays(first, pa.array((found & 0xFFFFFFFF).astype(np.int32)))
        n = len(groups)
        return pa.RecordBatch.from_arrays(
            [pa.array([self.id] * n, pa.int64()), doc_id, place, after, *[pa.array(sizes[:, k]) for k in range(3)], pa.array(groups, pa.string()),
             codes, pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32))), pa.nulls(n, pa.list_(pa.int64()))], schema=_rows_schema())

    def dictionary(self, part: int = 1 << 17) -> Iterator[pa.RecordBatch]:
        pairs, used = np.fromiter(self.words.codes, np.int64, len(self.words.codes)), np.flatnonzero(self.total)
        for at in range(0, len(used), part):
            codes = used[at : at + part]
            lists = [pa.array([x], pa.list_(kind)) for x, kind in ((codes, pa.int32()), (self.total[codes], pa.int32()), (pairs[codes], pa.int64()))]
            empty = [pa.nulls(1, f.type) for f in _rows_schema()]
            yield pa.RecordBatch.from_arrays([pa.array([self.id], pa.int64()), *empty[1:8], *lists], schema=_rows_schema())


@lru_cache(1)
def _rows_schema() -> pa.Schema:
    lists = [("codes", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64()))]
    return pa.schema([("slice", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("after", pa.bool_()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups")], ("groups", pa.string()), *lists])


def sliced(batches: Iterator[pa.RecordBatch], words: Words, measure) -> Iterator[pa.RecordBatch]:
    """``measure`` each part of the batches within slices of bounded size."""
    current = None
    for batch in batches:
        for part in text_slices(batch, most=MEASURED):
            if current and (current.total.sum() > SLICE_LINKS or len(words.texts) > REMEMBERED):
                yield from current.dictionary()
                current = None
                if len(words.texts) > REMEMBERED:
                    words.forget()
            current = current or Slice(words)
            yield measure(current, part)
    if current:
        yield from current.dictionary()


def measured(words: Words, current: Slice, texts: list[str], **keys) -> pa.RecordBatch:
    """Sizes, groups and links of texts that begin and end with words; empty ones have none."""
    cut = [words.words(t) for t in texts]
    if new := [w for w in dict.fromkeys(chain.from_iterable(cut)) if w not in words.known]:
        words.learn(new)
    at = np.fromiter(map(words.known.__getitem__, chain.from_iterable(cut)), np.int64)
    first = np.append(0, np.cumsum([len(ws) for ws in cut])).astype(np.int64)
    groups = [b";".join(map(words.texts.__getitem__, at[i:j].tolist())) for i, j in zip(first[:-1], first[1:], strict=True)]
    total = np.zeros((len(at) + 1, 3), np.int64)
    np.cumsum(words.sizes[at], axis=0, out=total[1:])
    n = words.first[at + 1] - words.first[at]
    ends = np.cumsum(n)
    links = words.links[np.repeat(words.first[at] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]
    owner = np.repeat(np.repeat(np.arange(len(texts)), np.diff(first)), n)
    if "place" not in keys:  # whole texts
        groups = [sha256(g).hexdigest() if g else "" for g in groups]
        keys |= {"place": pa.nulls(len(texts), pa.int32()), "after": pa.nulls(len(texts), pa.bool_())}
    return current.rows(keys["doc_id"], keys["place"], keys["after"], groups, total[first[1:]] - total[first[:-1]], links, owner)


def parsed(words: Words, current: Slice, rows: list[list[Group]], **keys) -> pa.RecordBatch:
    """The same for groups that are known already."""
    links = [words.coded(groups) for groups in rows]
    sizes = np.array([[sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g)] for g in rows], np.int64).reshape(-1, 3)
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in links])
    return current.rows(keys["doc_id"], keys["place"], keys["after"], [written(g) for g in rows], sizes, np.array([c for x in links for c in x], np.int64), owner)


def align(documents: DataFrame, byte_bpe: str | None = None, pieces: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """Each document's token groups and links: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. The first
    tokenizer, the file ``byte_bpe``, gets a space and the text; the second, ``pieces``, adds
    that space itself. Tokens that share bytes are linked. Count_sum adds up, over a document's
    links, how often their pair of ids is linked in all documents; n_best counts the links whose
    pair is the most frequent of their second id, ties included. Groups_sha256 is the digest of
    all groups as ``written`` gives them.

    Null and empty texts, and those whose pieces don't give the text back, have no tokens: zeros
    and an empty string. An empty table gives an empty result. Texts of more than ``chunk``
    characters are handled in chunks, by many tasks.
    """
    with open(byte_bpe or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(pieces or tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        held = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    long = F.length("text") > chunk

    def whole(batches):
        words = words_of(*held.value)

        def measure(current, part):
            found = [f" {t}" if words.faithful(t) else "" for t in part.column("text").to_pylist()]
            return measured(words, current, found, doc_id=part.column("doc_id"))

        return sliced(batches, words, measure)

    rows = stored(texts.where(~long).mapInArrow(whole, ROWS).union(_long_rows(texts.where(long), held, chunk)))
    return _with_counts(rows, held)


def _long_rows(texts: DataFrame, held, chunk: int) -> DataFrame:
    """The rows of long texts, several for each: those of its chunks and of what lies between."""

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        words = words_of(*held.value)
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if not words.faithful(text):
                yield {"doc_id": [doc], "place": [0], "text": [""], "other": [None], "lag": [0]}
                continue
            text, at, place = " " + text, (0, 0), 0
            while min(at) < len(text):
                near = max(*at, min(at) + chunk)
                end = words.cut(text, near, chunk) if near + chunk // 4 < len(text) else (len(text), len(text))
                a, b = text[at[0] : end[0]], text[at[1] : end[1]]
                low = min(at)
                lag = len(text[low : at[0]].encode()) - len(text[low : at[1]].encode())
                yield {"doc_id": [doc], "place": [place], "text": [a], "other": [None if at[0] == at[1] and end[0] == end[1] else b], "lag": [lag]}
                at, place = end, place + 1

    chunks = stored(map_texts(texts, cut, "doc_id long, place int, text string, other string, lag int").repartition("doc_id", "place"))

    def fragments(batch: pa.RecordBatch) -> dict:
        words, found = words_of(*held.value), []
        for r in batch.to_pylist():
            groups, rest = ([([], [])], ([], [])) if r["other"] is None else words.split((words.ids(r["text"])[0], words.ids(r["other"])[1]), r["lag"])
            found.append(Fragment(r["lag"], groups[0] if groups else rest, bool(groups), rest if groups else ([], [])))
        return _fragment_columns(batch.column("doc_id").to_pylist(), batch.column("place").to_pylist(), found)

    def closed(batches):
        words = words_of(*held.value)

        def measure(current, part):
            rows = part.to_pylist()
            keys = {"doc_id": part.column("doc_id"), "place": part.column("place"), "after": pa.array([True] * len(rows))}
            if all(r["other"] is None for r in rows):
                return measured(words, current, [r["text"] for r in rows], **keys)
            split = [words.split((words.ids(r["text"])[0], words.ids(r["text"] if r["other"] is None else r["other"])[1]), r["lag"])[0] for r in rows]
            return parsed(words, current, [g[r["other"] is not None :] for r, g in zip(rows, split, strict=True)], **keys)

        return sliced(batches, words, measure)

    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        words, group = words_of(*held.value), group.sort_values("first")
        seams, total = [], None
        for r in group.itertuples():
            one = Fragment(r.lag, (list(r.start_a), list(r.start_b)), r.closes, (list(r.end_a), list(r.end_b)))
            if total is None:
                total = one
                continue
            total, groups = combine(words, total, one)
            if groups:
                seams.append((r.first, written(groups).decode()))
        doc, first = group["doc_id"].iloc[0], group["first"].iloc[0]
        out = _fragment_columns([doc], [first], [total])
        out["block"] = [group["block"].iloc[0] // FAN]
        for at, text in seams:
            for name, value in {**dict.fromkeys(out), "doc_id": doc, "first": at, "seam": text}.items():
                out[name].append(value)
        return pd.DataFrame(out)

    level = stored(map_texts(chunks, fragments, FRAGMENTS))
    seams = []
    while (level.agg(F.max("block")).first()[0] or 0) > 0:
        step = stored(level.groupBy("doc_id", F.floor(F.col("block") / FAN)).applyInPandas(reduce, FRAGMENTS))
        level = step.where("seam is null")
        seams.append(step.where("seam is not null").select("doc_id", "first", "seam"))

    def begins(batch: pa.RecordBatch) -> dict:
        rows = batch.to_pylist()
        texts = [written([(r["start_a"], r["start_b"])]).decode() if r["start_a"] else None for r in rows]
        return {"doc_id": batch.column("doc_id"), "first": [0] * len(rows), "seam": texts}

    # A text's own begin is an end that both share, so what its fragment leaves open is a group.
    seams.append(map_texts(level, begins, "doc_id long, first int, seam string", "seam").where("seam is not null"))
    between = seams[0]
    for more in seams[1:]:
        between = between.union(more)

    def joined(batches):
        words = words_of(*held.value)

        def measure(current, part):
            keys = {"doc_id": part.column("doc_id"), "place": part.column("first"), "after": pa.array([False] * len(part))}
            return parsed(words, current, [read(t) for t in part.column("text").to_pylist()], **keys)

        return sliced(batches, words, measure)

    return chunks.mapInArrow(closed, ROWS).union(between.withColumnRenamed("seam", "text").mapInArrow(joined, ROWS))


def _fragment_columns(docs: list, firsts: list, found: list[Fragment]) -> dict:
    return {
        "doc_id": docs, "first": firsts, "block": list(firsts), "lag": [f.lag for f in found], "closes": [f.closes for f in found],
        "start_a": [f.start[0] for f in found], "start_b": [f.start[1] for f in found],
        "end_a": [f.end[0] for f in found], "end_b": [f.end[1] for f in found], "seam": [None] * len(found),
    }


def _with_counts(rows: DataFrame, held) -> DataFrame:
    """Sums of the links' counts in all documents, from the dictionaries of all slices."""
    entries = rows.where("doc_id is null").select("slice", F.explode(F.arrays_zip("codes", "times", "pairs")).alias("e")).select("slice", "e.*").toDF("slice", "code", "times", "pair")
    counts = entries.groupBy("pair").agg(F.sum("times").alias("count"))
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    # A second id meets at most as many others as the first tokenizer has.
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(second)))
    known = entries.join(counts, "pair").select("slice", "code", "count", "best")

    def sums(texts: pa.Table, known: pa.Table) -> pa.Table:
        size = int(np.max(known["code"].to_numpy(), initial=-1)) + 1
        count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        count[known["code"].to_numpy()], best[known["code"].to_numpy()] = known["count"].to_numpy(), known["best"].to_numpy()
        codes, times = texts["codes"].combine_chunks(), texts["times"].combine_chunks()
        first, code, n = codes.offsets.to_numpy(), codes.values.to_numpy(), times.values.to_numpy().astype(np.int64)
        values = {"n_links": n, "n_best": n * best[code], "count_sum": n * count[code]}
        for name, value in values.items():
            total = np.append(0, np.cumsum(value))
            texts = texts.append_column(name, pa.array(total[first[1:]] - total[first[:-1]]))
        return texts.select(["doc_id", "place", "after", "groups", *NUMBERS])

    texts = rows.where("doc_id is not null").drop("pairs")
    kinds = "doc_id long, place int, after boolean, groups string, " + ", ".join(f"{c} long" for c in NUMBERS)
    found = stored(texts.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(sums, kinds))
    whole = found.where("place is null").select("doc_id", *NUMBERS, F.col("groups").alias("groups_sha256"))
    parts = found.where("place is not null")
    long = parts.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in NUMBERS])
    in_order = parts.where("groups <> ''").select("doc_id", "place", "after", "groups").repartition("doc_id").sortWithinPartitions("doc_id", "place", "after")
    digests = in_order.mapInArrow(_digests, "digest_of long, groups_sha256 string")
    long = long.join(digests, F.col("doc_id") == F.col("digest_of"), "left").select("doc_id", *NUMBERS, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    return whole.union(long)


NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each document's groups, whose parts come in order, one after another."""
    doc = running = None
    names = ["digest_of", "groups_sha256"]
    for batch in batches:
        done: list[tuple[int, str]] = []
        for now, text in zip(batch.column("doc_id").to_pylist(), batch.column("groups").to_pylist(), strict=True):
            if now == doc:
                running.update(b";" + text.encode())
            else:
                if running:
                    done.append((doc, running.hexdigest()))
                doc, running = now, sha256(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in done], pa.int64()), pa.array([h for _, h in done], pa.string())], names=names)
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([doc], pa.int64()), pa.array([running.hexdigest()])], names=names)
