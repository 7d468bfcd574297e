"""Byte-level BPE over columns of texts: splitting, merging and decoding.

Texts are split into pieces (a word with its leading space, a run of digits, of
symbols or of white space) with array operations over whole batches. BPE never
merges across pieces, so each distinct piece is encoded once per worker and its
ids are copied to every place where it stands. ``MergeEncoder`` merges pieces
here, by rank; ``LibraryEncoder`` asks the ``tokenizers`` library.

Results: a null or empty text has no ids. A special token's string inside a text
is that special token, as the library reads it. Texts of any length are encoded
whole.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from strata.llm.words import range_hashes

LETTER, NUMBER, SPACE = 1, 2, 3
#: Code points of text handled together, and pieces remembered by each worker; both only bound memory.
CHUNK_CHARS = 2_000_000
REMEMBERED_PIECES = 700_000
#: Endings that split off after an apostrophe: one letter, then two letters.
ENDINGS = ("stmd", ("re", "ve", "ll"))


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class, as the library's patterns see it, and random 64-bit value of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))  # there are none beyond
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run, _ in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            kinds[ord(run[0]):ord(run[-1]) + 1] = kind
    values = np.random.default_rng(11).integers(1, 2**63, 0x110000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return kinds, values


def piece_starts(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Mark where a piece starts. ``begins`` marks the first character of every text."""
    kinds = _character_tables()[0][codes]
    start = begins.copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~begins[1:])  # the white space right before a word
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    quote = np.flatnonzero((codes == 39) & start)
    after = [np.append(codes, [0] * 3)[quote + k] for k in (1, 2)]
    ended = np.append(begins, [True] * 3)
    one = np.isin(after[0], [ord(c) for c in ENDINGS[0]]) & ~ended[quote + 1]
    two = np.zeros(len(quote), bool)
    for a, b in ENDINGS[1]:
        two |= (after[0] == ord(a)) & (after[1] == ord(b))
    two &= ~ended[quote + 1] & ~ended[quote + 2]
    start[quote[one | two] + 1] = False
    for found, length in ((one, 2), (two, 3)):
        at = quote[found] + length
        start[at[at < len(start)]] = True
    return start


class PieceEncoder:
    """Encode texts piece by piece, remembering the ids of pieces seen before."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[list[int]]], specials: list[str]):
        self.encode_pieces = encode_pieces
        self.specials = specials
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.first, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.pool, self.used = np.zeros(1 << 18, np.uint32), 0

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        encoded = self.encode_pieces(pieces)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(counts.sum()))
        n = len(self.known)
        while n + len(pieces) > len(self.first):
            self.first, self.count = np.resize(self.first, 2 * len(self.first)), np.resize(self.count, 2 * len(self.count))
        while self.used + len(flat) > len(self.pool):
            self.pool = np.resize(self.pool, 2 * len(self.pool))
        self.pool[self.used:self.used + len(flat)] = flat
        self.first[n:n + len(pieces)] = self.used + np.cumsum(counts) - counts
        self.count[n:n + len(pieces)] = counts
        self.used += len(flat)
        self.known.update(zip(hashes, range(n, n + len(hashes)), strict=True))

    def _split_specials(self, text: str) -> list[str]:
        """The text cut around special tokens, which come back as parts of their own."""
        parts = [text]
        for special in self.specials:
            cut: list[str] = []
            for part in parts:
                if part in self.specials:
                    cut.append(part)
                    continue
                for k, piece in enumerate(part.split(special)):
                    cut += [special] * (k > 0) + [piece] * bool(piece)
            parts = cut
        return parts

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        parts, owner, whole = [], [], []
        for k, text in enumerate(texts):
            if text:
                cut = self._split_specials(text) if any(s in text for s in self.specials) else [text]
                parts += cut
                owner += [k] * len(cut)
                whole += [p in self.specials for p in cut] if len(cut) > 1 else [text in self.specials]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        joined = "".join(parts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths)
        begins = np.zeros(len(codes), bool)
        begins[ends - lengths] = True
        start = piece_starts(codes, begins)
        for k in np.flatnonzero(whole):
            start[ends[k] - lengths[k] + 1:ends[k]] = False
        at = np.flatnonzero(start)
        until = np.append(at[1:], len(codes))
        hashes, first, place = np.unique(range_hashes(_character_tables()[1][codes], at, until),
                                         return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        if missing := [k for k, h in enumerate(keys) if h not in self.known]:
            spans = zip(at[first[missing]].tolist(), until[first[missing]].tolist(), strict=True)
            self._learn([keys[k] for k in missing], [joined[a:b] for a, b in spans])
        entry = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[place]
        counts = self.count[entry]
        done = np.cumsum(counts)
        ids = self.pool[np.repeat(self.first[entry] - done + counts, counts) + np.arange(done[-1])]
        by_text = np.zeros(len(texts), np.int64)
        np.add.at(by_text, np.asarray(owner)[np.searchsorted(ends, at, side="right")], counts)
        return ids, by_text


@cache
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Merger:
    """BPE merges by rank, and the bytes of every id, from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.byte_ids = [vocab[c] for c in byte_characters()]
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        value = {c: b for b, c in enumerate(byte_characters())}
        self.strings = [b""] * (1 + max([*vocab.values(), *self.specials.values()]))
        for token, i in vocab.items():
            self.strings[i] = bytes(value[c] for c in token)
        for token, i in self.specials.items():
            self.strings[i] = token.encode()

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece: always join the adjacent pair of the lowest rank, leftmost first.

        Symbols form a doubly linked list over their first positions. The queue
        may hold pairs that a merge has since changed; they are recognised by
        their ids and skipped.
        """
        if piece in self.specials:
            return [self.specials[piece]]
        ids = [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")]
        n, ranks = len(ids), self.ranks
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(*found, k, ids[k], ids[k + 1]) for k in range(n - 1) if (found := ranks.get((ids[k], ids[k + 1])))]
        heapq.heapify(queue)
        while queue:
            _, joined, k, left, right = heapq.heappop(queue)
            other = after[k]
            if ids[k] != left or other >= n or ids[other] != right:
                continue
            ids[k], ids[other] = joined, -1
            after[k] = follow = after[other]
            if follow < n:
                before[follow] = k
                if found := ranks.get((joined, ids[follow])):
                    heapq.heappush(queue, (*found, k, joined, ids[follow]))
            if (lead := before[k]) >= 0 and (found := ranks.get((ids[lead], joined))):
                heapq.heappush(queue, (*found, lead, ids[lead], joined))
        return [i for i in ids if i >= 0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids: their vocabulary strings in a row. Broken UTF-8 shows as U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def merger(path: str) -> Merger:
    return Merger(path)


@cache
def MergeEncoder(path: str) -> PieceEncoder:
    """Encode with the merge queue of this module."""
    own = merger(path)
    return PieceEncoder(lambda pieces: [own.merge(p) for p in pieces], list(own.specials))


@cache
def LibraryEncoder(path: str) -> PieceEncoder:
    """Encode with the ``tokenizers`` library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return PieceEncoder(lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)],
                        specials)


def text_chunks(keys: pa.Array, texts: pa.Array, most: int = CHUNK_CHARS) -> Iterator[tuple[list, list]]:
    """Keys and texts in runs of about ``most`` bytes; a longer text comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        base = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, base + most, side="right")))
        yield keys[begin:end].to_pylist(), texts[begin:end].to_pylist()
        begin = end


def per_text(documents: DataFrame, schema: str, encoder: Callable[[str], PieceEncoder], path: str,
             rows: Callable[[list, list[np.ndarray]], dict[str, list]], key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Encode every text and make rows of ``schema`` from runs of (keys, id arrays)."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for batch in batches:
            for keys, texts in text_chunks(batch.column(0), batch.column(1)):
                ids, counts = own.encode(texts)
                made = rows(keys, np.split(ids, np.cumsum(counts)[:-1]))
                yield pa.RecordBatch.from_pydict(made, schema=fields)

    return documents.select(key, text).mapInArrow(run, schema)


def round_trips(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text by merge rank and decode it again: ``(key, ids, decoded)``, ids as little-endian uint32."""
    def rows(keys: list, encoded: list[np.ndarray]) -> dict[str, list]:
        own = merger(tokenizer)
        return {key: keys, "ids": [i.astype("<u4").tobytes() for i in encoded], "decoded": [own.decode(i) for i in encoded]}

    kind = documents.schema[key].dataType.simpleString()
    return per_text(documents, f"{key} {kind}, ids binary, decoded string", MergeEncoder, tokenizer, rows, key, text)
