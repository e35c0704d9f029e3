"""Exact encoding and decoding with SentencePiece models of the merge type, by backtracking.

Such a model merges the two neighbouring symbols whose union scores highest,
over and over.  The outcome is the one row of pieces that covers the text and in
which merging any two neighbours' characters again gives back the same two
pieces.  So no merge queue over the text is needed: the longest piece is tried
first at each place, a shorter one if it does not go with the piece before, and
where none is left the piece before is taken back and the place marked as failed.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Characters and ids handled at once.
SLICE = 1 << 20
# Results remembered in a worker; runs of more characters than the second number are not.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 40

codecs.register_error("pitlake-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class Memory(dict):
    """Results of a function by argument; of many, those asked for lately.

    When it is full, all results step back, and each returns when it is asked for.
    """

    def __init__(self, compute: Callable, fit: Callable = lambda key: True):
        super().__init__()
        self.compute, self.fit, self.before = compute, fit, {}

    def __missing__(self, key):
        found = self.before[key] if key in self.before else self.compute(key)
        if self.fit(key):
            if len(self) >= REMEMBERED:
                self.before = dict(self)
                self.clear()
            self[key] = found
        return found


class PieceModel:
    """A merge-type model with byte fallback.

    ``proto`` is the content of the model file.  The SentencePiece library reads
    it and applies its normalization rules; encoding and decoding happen here.
    """

    def __init__(self, proto: bytes):
        reader = SentencePieceProcessor(model_proto=proto)
        ids = range(len(reader))
        special = {i for i in ids if reader.is_control(i) or reader.is_unknown(i)}
        as_byte = {i for i in ids if reader.is_byte(i)}
        self.normalize = reader.normalize
        self.packed = [np.array([i], "<u4").tobytes() for i in ids]
        self.begin, self.end = self.packed[reader.bos_id()], self.packed[reader.eos_id()]
        self.names = [reader.id_to_piece(i) for i in ids]
        self.ids = {self.names[i]: i for i in ids if i not in special and i not in as_byte}
        self.scores = {name: reader.get_score(i) for name, i in self.ids.items()}
        joined = {c for name in self.ids if len(name) > 1 for c in name}
        if len(as_byte) != 256 or any(s != int(s) for s in self.scores.values()) or not joined <= self.ids.keys():
            raise ValueError("the model must be of the merge type, with byte fallback")
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in self.ids) or reader.normalize("a  a") != f"{SPACE}a{SPACE}{SPACE}a":
            raise ValueError("the model must keep white space and put it before words")
        self.bytes = [name.replace(SPACE, " ").encode() for name in self.names]
        self.fallback = [b""] * 256
        for i in as_byte:
            self.bytes[i] = bytes([int(self.names[i][1:-1], 16)])
            self.fallback[self.bytes[i][0]] = self.packed[i]
        for i in special:
            self.bytes[i] = " ⁇ ".encode() if reader.is_unknown(i) else b""
        self.silent = np.array([reader.is_control(i) for i in ids], np.intp)
        # No merge joins a character to a space after it, or crosses a character that stands in no longer piece.
        # Where no piece holds both letters and other marks, none crosses from one to the other either.
        kinds = [{c for c in joined - {SPACE} if c.isalpha()}, {c for c in joined - {SPACE} if not c.isalpha()}]
        if any(not kinds[0].isdisjoint(name) and not kinds[1].isdisjoint(name) for name in self.ids):
            kinds = [joined - {SPACE}]
        own = ["".join(map(re.escape, sorted(k))) for k in kinds if k]
        self.runs = re.compile("|".join([*(f"{SPACE}*[{k}]+" for k in own), f"{SPACE}+", f"[^{SPACE}{''.join(own)}]+"]))
        self.joined = joined
        self.reach = max(map(len, self.ids))
        self.sizes = [len(name) for name in self.names]
        self.matcher = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.matcher.add_word(name, i)
        self.matcher.make_automaton()
        self.edges, self.shorter = Memory(self._edges), Memory(self._shorter)
        self.fits = Memory(self._fits)
        self.word_ids = Memory(lambda word: self._encode_part(SPACE + word), lambda word: len(word) <= REMEMBERED_LENGTH)
        self.run_ids = Memory(self._encode_any, lambda run: len(run) <= REMEMBERED_LENGTH)

    def _edges(self, i: int) -> tuple[list[str], list[str]] | None:
        """Symbols that the first and the last character belong to while merging makes piece ``i``.

        None if merging its characters ends with something else.
        """
        piece = self.names[i]
        parts, first, last = list(piece), [piece[0]], [piece[-1]]
        while len(parts) > 1:
            unions = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            k = max(range(len(unions)), key=unions.__getitem__)
            if unions[k] == -np.inf:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if k == 0:
                first.append(parts[0])
            if k == len(parts) - 1:
                last.append(parts[-1])
        return first, last

    def _shorter(self, i: int) -> int:
        """The longest other piece that piece ``i`` starts with; -1 if there is none."""
        piece = self.names[i]
        return next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), -1)

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging the characters of both pieces again leaves the same two pieces.

        Only symbols at the seam matter: both sides grow by their own merges, the
        higher score first and the left one on a tie, unless a merge across comes
        before.  -1 on the left stands for the start of the run.
        """
        left, right = pair
        if left < 0 or self.edges[right] is None:
            return self.edges[right] is not None
        ours, theirs = self.edges[left][1], self.edges[right][0]
        i = j = 0
        while True:
            own = self.scores[ours[i + 1]] if i + 1 < len(ours) else -np.inf
            other = self.scores[theirs[j + 1]] if j + 1 < len(theirs) else -np.inf
            across = self.scores.get(ours[i] + theirs[j])
            if across is not None and across > own and across >= other:
                return False
            if own == other == -np.inf:
                return True
            if own >= other:
                i += 1
            else:
                j += 1

    def _encode_run(self, run: str) -> bytes:
        """Ids of a run of characters that all are pieces and occur in longer ones."""
        longest, sizes, fits, shorter, reach = self.matcher.iter_long, self.sizes, self.fits, self.shorter, self.reach
        taken, at, last, failed = [], 0, -1, bytearray(len(run) // 8 + 1)
        piece = next(longest(run[:reach]))[1]
        while True:
            if piece < 0:
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= sizes[piece]
                last = taken[-1] if taken else -1
                piece = shorter[piece]
                continue
            end = at + sizes[piece]
            if fits[last, piece] and not failed[end >> 3] >> (end & 7) & 1:
                taken.append(piece)
                if end == len(run):
                    return b"".join(map(self.packed.__getitem__, taken))
                at, last = end, piece
                piece = next(longest(run[at : at + reach]))[1]
            else:
                piece = shorter[piece]

    def _encode_any(self, run: str) -> bytes:
        if run[-1] in self.joined:
            return self._encode_run(run)
        return b"".join([self.packed[self.ids[c]] if c in self.ids else b"".join([self.fallback[b] for b in c.encode()]) for c in run])

    def _encode_part(self, part: str) -> bytes:
        return b"".join(map(self.run_ids.__getitem__, self.runs.findall(part)))

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text, without begin and end, in parts."""
        text, start = self.normalize(text), 0
        seam = re.compile(f"(?<=[^{SPACE}]){SPACE}")
        while start < len(text):
            cut = seam.search(text, start + SLICE)
            stop = cut.start() if cut else len(text)
            part, start = text[start:stop], stop
            if part[0] != SPACE or SPACE * 2 in part:
                yield self._encode_part(part)
            else:
                yield b"".join(map(self.word_ids.__getitem__, part[1:].split(SPACE)))

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; begin and end leave nothing, nor does the space before the first word."""
        text = []
        for part in np.split(ids, np.flatnonzero(self.silent[ids])):  # begin and end part bytes from each other
            data = b"".join([b"".join(map(self.bytes.__getitem__, part[k : k + SLICE].tolist())) for k in range(0, len(part), SLICE)])
            if data and not text and self.names[part[self.silent[part[0]]]].startswith(SPACE):
                text.append("")
                data = data[1:]
            if data:
                text.append(data.decode("utf-8", "pitlake-each-byte"))
        return "".join(text)


@cache
def load(proto: bytes) -> PieceModel:
    """The model, built once in each Python worker."""
    return PieceModel(proto)


def encode_texts(spark: SparkSession, docs: DataFrame, model_file: str, column: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of ``text``, begin and end included, in a binary column.

    Ids are little-endian unsigned 32-bit integers, as training loaders read them.
    A null or empty text has just begin and end.  A column that already has the
    new one's name is replaced.  ``model_file`` is read here, and its content,
    whose size the vocabulary bounds, goes to the executors.
    """
    with open(model_file, "rb") as f:
        proto = spark.sparkContext.broadcast(f.read())

    def encode(texts: pa.Array) -> pa.Array:
        model = load(proto.value)
        return pa.array([b"".join([model.begin, *model.encode(t.as_py() or ""), model.end]) for t in texts], pa.binary())

    return docs.withColumn(column, F.arrow_udf(encode, "binary")(F.col("text")))


def decode_texts(spark: SparkSession, tokens: DataFrame, model_file: str, column: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with the text of its binary id column; null ids give null."""
    with open(model_file, "rb") as f:
        proto = spark.sparkContext.broadcast(f.read())

    def decode(ids: pa.Array) -> pa.Array:
        model = load(proto.value)
        return pa.array([None if i.as_py() is None else model.decode(np.frombuffer(i.as_py(), "<u4")) for i in ids], pa.string())

    return tokens.withColumn(text, F.arrow_udf(decode, "string")(F.col(column)))
