"""Sampled SentencePiece segmentations: distinct, whole-text, with inclusion scores.

All ways to cut a text into vocabulary pieces form a lattice.  A piece's weight
falls with its rank in the vocabulary.  To draw ``k`` different segmentations with
probabilities as if sampled one by one without replacement, every segmentation gets
Gumbel noise on its log-probability and the ``k`` greatest are taken.  An A* search
finds those without listing the lattice: the best of a region is drawn, the region
is split by where a segmentation first departs from it, and each part has a bound
that is exactly the greatest value inside.

No piece reaches from a word over the space or line break after it, so the lattice of
a text is a chain of its words' lattices, each with all the spaces before the word.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Generator
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.common import append_columns, ranges, read_table, tokenizer_bytes
from storepulse.llm.token_counts import SPACE_MARK, check_word_bounded

SAMPLES = 2
# A piece of rank r weighs (r + 10) ** -SHARPNESS.  At 1 pieces are as frequent as words of that rank
# are in natural text (Zipf's law); greater values stay closer to the likeliest cut.
SHARPNESS = 1.0
UNKNOWN_RANK = 64_000
# Text whose words are solved together, and whose results are held at once.  A task takes up to 90 times
# as much memory, and larger parts are no faster.
CHUNK_BYTES = 1 << 20
# Places so near the end of their word are solved for all words at once.
NEAR_END = 64
# A run of spaces with the word after it, or a line break with what follows up to a space.
UNIT = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}\n]*|\n[^{SPACE_MARK}\n]*")
# No text holds this half of a character.
BORDER = "\ud800"

# A way to cut a word: its steps, numbered from the word's first step, and its probability.
Cut = tuple[tuple[int, ...], float]


class Cuts(NamedTuple):
    """Cuts of words in a row: their steps, where each word's steps begin, and log-probabilities."""

    steps: np.ndarray
    bounds: np.ndarray
    log_p: np.ndarray

    def part(self, first: int, last: int) -> Cuts:
        bounds = self.bounds[first : last + 1]
        return Cuts(self.steps[bounds[0] : bounds[-1]], bounds - bounds[0], self.log_p[first:last])

    def replaced(self, at: int, steps: np.ndarray, log_p: float, rest: Cuts) -> Cuts:
        """The same cuts before word ``at``, another one there, and ``rest`` after it."""
        begin = self.bounds[at]
        return Cuts(
            np.concatenate([self.steps[:begin], steps, rest.steps]),
            np.concatenate([self.bounds[: at + 1], rest.bounds + begin + len(steps)]),
            np.concatenate([self.log_p[:at], [log_p], rest.log_p]),
        )


def chances(seeds: np.ndarray, n: int) -> np.ndarray:
    """The ``n``-th random number from 0 to 1 of each seed (SplitMix64)."""
    x = seeds + np.uint64((n + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


class Vocabulary:
    """The pieces of a tokenizer as a character tree in sorted arrays."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes: dict[int, int] = {}
        self.text: list[bytes] = []
        tree: dict[tuple[int, int], int] = {}
        piece, weight = [-1], [0.0]
        for i in range(sp.get_piece_size()):
            name = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(name[1:-1], 16)] = i
                self.text.append(bytes([int(name[1:-1], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i):
                self.text.append(b"")
            else:
                self.text.append(name.replace(SPACE_MARK, " ").encode())
                node = 0
                for c in map(ord, name):
                    node = tree.setdefault((node, c), len(piece))
                    if node == len(piece):
                        piece.append(-1)
                        weight.append(0.0)
                piece[node], weight[node] = i, -sharpness * math.log(max(0.0, -sp.get_score(i)) + 10)
        self.unknown = -sharpness * math.log(UNKNOWN_RANK)
        self.piece, self.weight = np.array(piece, np.int32), np.array(weight)
        self.pack(tree)

    def pack(self, tree: dict[tuple[int, int], int]) -> None:
        """Lay the tree's edges into one table: those of a node at its offset plus their character's number."""
        known = np.array(sorted({c for _, c in tree}))
        self.number = np.full(0x110000, len(known), np.int32)
        self.number[known] = np.arange(len(known))
        below: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for (node, c), after in tree.items():
            below[node].append((self.number[c], after))
        size = 1 << (4 * max(len(tree), len(known))).bit_length()
        self.offset, self.owner, self.after = np.zeros(len(self.piece), np.int32), np.full(size, -1, np.int32), np.zeros(size, np.int32)
        rng, offset = np.random.default_rng(0), 0
        for node, edges in sorted(below.items(), key=lambda x: -len(x[1])):
            numbers, after = np.array(edges).T
            while (self.owner[at := (numbers + offset) % size] >= 0).any():
                offset = int(rng.integers(size))
            self.offset[node], self.owner[at], self.after[at] = offset, node, after

    def spell(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids, with each character that has none (a negative number) written as its bytes."""
        return self.spell_all([pieces])[0]

    def spell_all(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        pieces, ends = np.concatenate(rows), np.cumsum([len(row) for row in rows])
        odd = np.flatnonzero(pieces < 0)
        if len(odd):
            kinds, kind = np.unique(pieces[odd], return_inverse=True)
            spelt = [[self.bytes[b] for b in chr(-1 - p).encode("utf-8", "replace")] for p in kinds.tolist()]
            size, flat = np.array(list(map(len, spelt))), np.array([i for part in spelt for i in part], np.int32)
            sizes = np.ones(len(pieces), np.int64)
            sizes[odd] = size[kind]
            after, first = np.concatenate([[0], np.cumsum(sizes)]), np.cumsum(size) - size
            pieces, ends = np.repeat(pieces, sizes), after[ends]
            pieces[ranges(after[odd], after[odd + 1])] = flat[ranges(first[kind], first[kind] + size[kind])]
        return np.split(pieces, ends[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation; the space that encoding puts first is taken off."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


class WordLattices:
    """The lattices of many words, solved together.

    A step leads from a place in a word over one piece.  ``share`` is its probability
    among all cuts of the rest of the word, given the place that it starts from.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        codes = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        size = np.fromiter(map(len, words), np.int64, len(words))
        # One place more than characters: the end of each word.
        self.start = np.concatenate([[0], np.cumsum(size + 1)])
        left = np.repeat(self.start[1:] - 1, size + 1) - np.arange(len(codes))
        self.find_steps(codes, left, vocabulary)
        self.solve(left)

    def find_steps(self, codes: np.ndarray, left: np.ndarray, v: Vocabulary) -> None:
        """All pieces that fit at each place, in the order of places and lengths."""
        at, length, found = np.flatnonzero(left).astype(np.int32), 0, []
        single = left == 0
        node, numbers, size = np.zeros(len(at), np.int32), v.number[codes], np.zeros(len(codes), np.int32)
        while len(at):
            slot = (v.offset[node] + numbers[at + length]) & (len(v.owner) - 1)
            fits = np.flatnonzero(v.owner[slot] == node)
            at, node, length = at[fits], v.after[slot[fits]], length + 1
            piece = v.piece[node]
            whole = np.flatnonzero(piece >= 0)
            found.append((at[whole], length, piece[whole], v.weight[node[whole]]))
            size[at[whole]] += 1
            if length == 1:
                single[at[whole]] = True
                odd = np.flatnonzero(~single)
                found.append((odd, 1, (-1 - codes[odd]).astype(np.int32), v.unknown))
                size[odd] += 1
            more = np.flatnonzero(left[at] > length)
            at, node = at[more], node[more]
        self.first = np.concatenate([[0], np.cumsum(size)])
        free, n = self.first[:-1].copy(), self.first[-1]
        self.end, self.piece, self.weight = np.empty(n, np.int32), np.empty(n, np.int32), np.empty(n)
        for begin, length, piece, weight in found:
            step = free[begin]
            self.end[step], self.piece[step], self.weight[step] = begin + length, piece, weight
            free[begin] += 1

    def solve(self, left: np.ndarray) -> None:
        """From each place to its word's end the log-sum over all cuts, and from it each step's share."""
        self.behind = np.zeros(len(left))
        near = np.flatnonzero((left > 0) & (left <= NEAR_END))
        near = near[np.argsort(left[near].astype(np.int16), kind="stable")]
        for at in np.split(near, np.flatnonzero(np.diff(left[near])) + 1) if len(near) else []:
            steps = ranges(self.first[at], self.first[at + 1])
            size = self.first[at + 1] - self.first[at]
            begin = np.cumsum(size) - size
            value = self.weight[steps] + self.behind[self.end[steps]]
            most = np.maximum.reduceat(value, begin)
            self.behind[at] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, size)), begin))
        for at in np.flatnonzero(left > NEAR_END)[::-1].tolist():
            steps = slice(self.first[at], self.first[at + 1])
            self.behind[at] = np.logaddexp.reduce(self.weight[steps] + self.behind[self.end[steps]])
        self.share = np.exp(self.weight + self.behind[self.end] - np.repeat(self.behind, np.diff(self.first)))

    @cached_property
    def likeliest(self) -> Cuts:
        """The best cut of each word."""
        top, choice = [0.0] * (len(self.first) - 1), [0] * (len(self.first) - 1)
        first, end, weight = self.first.tolist(), self.end.tolist(), self.weight.tolist()
        for at in range(len(top) - 1, -1, -1):
            if first[at] < first[at + 1]:
                top[at], choice[at] = max(((weight[i] + top[end[i]], i) for i in range(first[at], first[at + 1])), key=lambda x: x[0])
        steps, bounds = [], [0]
        for at, stop in zip(self.start[:-1].tolist(), (self.start[1:] - 1).tolist(), strict=True):
            while at < stop:
                steps.append(choice[at])
                at = end[choice[at]]
            bounds.append(len(steps))
        begin = self.start[:-1]
        return Cuts(np.array(steps, np.int64), np.array(bounds), np.minimum(0.0, np.array(top)[begin] - self.behind[begin]))

    @property
    def chance(self) -> np.ndarray:
        """The probability of each word's best cut."""
        return np.exp(self.likeliest.log_p)

    def draw_all(self, words: np.ndarray, seeds: np.ndarray) -> Cuts:
        """A random cut of each word in a row, fixed by its seed; all words take a step at a time."""
        at, stop = self.start[words], self.start[words + 1] - 1
        who, rounds = np.flatnonzero(at < stop), []
        log_p, size = -self.behind[at], np.zeros(len(words), np.int64)
        at = at[who]
        while len(who):
            # From the longest piece, mostly the likeliest, to shorter ones.
            first, step = self.first[at], self.first[at + 1] - 1
            mark, share = chances(seeds[who], len(rounds)), self.share[step]
            down = np.flatnonzero((mark >= share) & (step > first))
            while len(down):
                mark[down] -= self.share[step[down]]
                step[down] -= 1
                down = down[(step[down] > first[down]) & (mark[down] >= self.share[step[down]])]
            rounds.append((who, step))
            log_p[who] += self.weight[step]
            size[who] += 1
            at = self.end[step]
            more = at < stop[who]
            who, at = who[more], at[more]
        bounds = np.concatenate([[0], np.cumsum(size)])
        steps = np.empty(bounds[-1], np.int64)
        for n, (who, step) in enumerate(rounds):
            steps[bounds[who] + n] = step
        return Cuts(steps, bounds, np.minimum(0.0, log_p))

    def draw(self, word: int, taken: list[Cut], rng: np.random.Generator) -> Cut:
        """A random cut of a word that is none of those ``taken``.

        Going along the word, each step is weighed by the cuts behind it, less the
        taken ones, so nothing is drawn in vain.
        """
        begin, n = int(self.start[word]), int(self.start[word + 1] - self.start[word]) - 1
        first = self.first[begin : begin + n + 1]
        ends, share = (x[first[0] : first[-1]].tolist() for x in (self.end, self.share))
        first = (first - first[0]).tolist()
        at, p, path, live = 0, 1.0, [], taken
        while at < n:
            low, high = first[at], first[at + 1]
            free = share[low:high]
            for steps, q in live:
                i = steps[len(path)] - low
                # Rounding must not bring a taken cut back.
                free[i] = rest if (rest := free[i] - q / p) > 1e-9 * share[low + i] else 0.0
            if live and not any(free):
                used = {steps[len(path)] - low for steps, _ in live}
                free = [float(i not in used) for i in range(high - low)]
                free = free if any(free) else share[low:high]
            mark, k = rng.random() * sum(free), 0
            while mark >= free[k] and k < high - low - 1:
                mark -= free[k]
                k += 1
            if live:
                live = [t for t in live if t[0][len(path)] == low + k]
            path.append(low + k)
            at, p = ends[low + k] - begin, p * share[low + k]
        return tuple(path), p

    def pieces(self, words: np.ndarray, own: dict[int, Cut]) -> np.ndarray:
        """The pieces of words in a row: the best cut of each, but for places with one of their ``own``."""
        best = self.likeliest
        steps = [
            np.array(own[i][0], np.int64) + self.first[self.start[w]] if i in own else best.steps[best.bounds[w] : best.bounds[w + 1]]
            for i, w in enumerate(words.tolist())
        ]
        return self.piece[np.concatenate([np.zeros(0, np.int64), *steps])]


def split_words(text: str | None) -> list[str]:
    """The parts of a text that pieces never reach over, with the space that encoding puts first."""
    if not text:
        return []
    text = SPACE_MARK + text.replace(" ", SPACE_MARK)
    if 2 * SPACE_MARK in text:
        return UNIT.findall(text)
    return text.replace(SPACE_MARK, BORDER + SPACE_MARK).replace("\n", BORDER + "\n").split(BORDER)[1:]


def log_rest(p: np.ndarray) -> np.ndarray:
    """log(1 - p), with -inf where nothing but rounding is left."""
    return np.log(np.where(p < 1 - 1e-12, 1 - p, 0))


def sample(
    words: np.ndarray, lattices: WordLattices, k: int, rng: np.random.Generator
) -> Generator[tuple[np.ndarray, np.ndarray], Cuts, list[tuple[np.ndarray, float, float]]]:
    """Up to ``k`` distinct segmentations of words in a row: (pieces, log-probability, inclusion score).

    The inclusion score is the probability that the segmentation is among the
    sample, given the greatest value left out.  Yields the words, with a seed each,
    that need a new cut, so that those of many texts are drawn together.
    """

    def fresh(start: int) -> tuple[np.ndarray, np.ndarray]:
        return words[start:], rng.bit_generator.random_raw(len(words) - start)

    cuts = yield fresh(0)
    value, at, taken = float(rng.gumbel()), -1, []
    drawn, open_regions = [], []
    while True:
        # Parts of the region: equal up to a word, another cut there, anything after.
        p, before = np.exp(cuts.log_p), np.concatenate([[0.0], np.cumsum(cuts.log_p)])
        drawn.append((cuts, float(before[-1]), value))
        with np.errstate(divide="ignore"):
            mass = before[:-1] + log_rest(p)
            if at >= 0:
                mass[:at] = -np.inf
                mass[at] = before[at] + log_rest(np.array(p[at] + sum(t[1] for t in taken)))
            # Gumbel values of the parts, none above the region's own.
            bound = mass - np.log(np.exp(np.minimum(mass - value, 700)) + rng.exponential(size=len(mass)))
        open_regions.append((bound, cuts, at, taken))
        tops = [float(b.max(initial=-np.inf)) for b, *_ in open_regions]
        value = max(tops)
        if len(drawn) == k or value == -np.inf:
            break
        bound, base, base_at, base_taken = open_regions[tops.index(value)]
        at = int(bound.argmax())
        bound[at] = -np.inf
        origin = lattices.first[lattices.start[words[at]]]
        last = (base.steps[base.bounds[at] : base.bounds[at + 1]] - origin).tolist()
        taken = [*(base_taken if at == base_at else []), (tuple(last), math.exp(base.log_p[at]))]
        steps, chance = lattices.draw(words[at], taken, rng)
        rest = yield fresh(at + 1)
        cuts = base.replaced(at, np.array(steps) + origin, math.log(chance), rest)
    return [(lattices.piece[c.steps], log_p, -math.expm1(-math.exp(min(log_p - value, 700)))) for c, log_p, _ in drawn]


def sample_texts(
    texts: list[str | None], seeds: list[list[int]], vocabulary: Vocabulary, k: int
) -> list[list[tuple[np.ndarray, float, float]]]:
    """Segmentations of several texts as piece ids, log-probabilities and inclusion scores."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    rows = [np.array(list(map(numbers.__getitem__, split_words(t))), np.int64) for t in texts]
    lattices = WordLattices(list(numbers), vocabulary)
    found: list[list[tuple[np.ndarray, float, float]]] = [[] for _ in texts]
    waiting = []
    for i, (words, seed) in enumerate(zip(rows, seeds, strict=True)):
        work = sample(words, lattices, k, np.random.Generator(np.random.PCG64(seed)))
        waiting.append((i, work, next(work)))
    while waiting:
        cuts = lattices.draw_all(*(np.concatenate(x) for x in zip(*(asked for *_, asked in waiting), strict=True)))
        begin, still = 0, []
        for i, work, (words, _) in waiting:
            end = begin + len(words)
            try:
                still.append((i, work, work.send(cuts.part(begin, end))))
            except StopIteration as done:
                found[i] = done.value
            begin = end
        waiting = still
    spelt = iter(vocabulary.spell_all([pieces for row in found for pieces, *_ in row]) if found else [])
    return [[(next(spelt), log_p, score) for _, log_p, score in row] for row in found]


SEGMENTATION = T.StructType([
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("log_prob", T.DoubleType()),
    T.StructField("inclusion", T.DoubleType()),
])
RESULT = T.StructType([T.StructField("segmentations", T.ArrayType(SEGMENTATION)), T.StructField("decoded", T.StringType())])
ARROW_RESULT = pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("inclusion", pa.float64())])


def segment(
    docs: DataFrame, model: bytes, key_col: str = "doc_id", text_col: str = "text", k: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Append ``segmentations``, up to ``k`` distinct ones of each whole text, and ``decoded``.

    The row's key and ``seed`` fix the draw, so a task that runs again gives the
    same.  ``decoded`` is the first one put back together and equals the text
    (word marks written as such in a text come back as spaces).  A null or empty
    text has a single, empty segmentation.
    """
    check_word_bounded(model)
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    def start():
        vocabulary = shared.value

        def work(keys: pa.Array, texts: pa.Array) -> list[pa.Array]:
            seeds = [[seed, zlib.crc32(str(key).encode())] for key in keys.to_pylist()]
            found = sample_texts(texts.to_pylist(), seeds, vocabulary, k)
            ids, log_probs, scores = zip(*(s for row in found for s in row), strict=True)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))
            rows = pa.StructArray.from_arrays([lists, pa.array(log_probs), pa.array(scores)], fields=list(ARROW_RESULT))
            row_ends = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            return [pa.ListArray.from_arrays(row_ends, rows), pa.array([vocabulary.decode(row[0][0]) for row in found], pa.string())]

        return work

    return append_columns(docs, [key_col, text_col], RESULT, start, CHUNK_BYTES)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of each document, and whether decoding gives its text back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    same = F.col("decoded") == F.replace(F.coalesce("text", F.lit("")), F.lit(SPACE_MARK), F.lit(" "))
    return segment(docs, tokenizer_bytes()).select("doc_id", "segmentations", same.alias("round_trip"))
