"""Sample distinct SentencePiece segmentations of texts without replacement.

The lattice of a text holds every way to cut it into pieces of the vocabulary.
Each segmentation's log probability is perturbed with Gumbel noise; the k with
the highest perturbed values are k draws without replacement.  They are found
by an A* search that never lists the lattice: the space left after a draw is
split by the first piece that differs, the highest perturbed value within each
part is drawn directly (a truncated Gumbel, which serves as an exact bound), and
the best part is opened next.

Pieces do not cross spaces, so the lattice falls apart into words: each distinct
word of a batch is prepared once, and all texts of a batch are searched together
with array operations.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..tables import Tables

SEGMENTS = "doc_id long, draw int, ids array<int>, log_prob double, inclusion double"
SAMPLES = 2
MODEL_NAME = "piece_bpe_32k.model"
BATCH_CHARS = 1 << 20
SPACE = "▁"
# Noise lifts a part by less than NOISE_REACH, so parts whose log probability is
# below FAR are looked at only if no other part reaches FAR + NOISE_REACH.
FAR, NOISE_REACH = -80.0, 38.0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STRIDES = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_SLOT_BITS = 21
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: well-spread 64-bit values from counters."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(seeds: np.ndarray, *counters) -> np.ndarray:
    """Uniform numbers strictly between 0 and 1, a pure function of the seeds and counters."""
    x = seeds
    for counter, factor in zip(counters, _STRIDES):
        x = x + np.asarray(counter).astype(np.uint64) * factor
    x = _mix(x)
    return ((x >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53


class Vocabulary:
    """Pieces of a model with log probabilities, and a hashed tree of their prefixes.

    A BPE model ranks its pieces instead of giving probabilities, so a piece of
    rank r gets Zipf's share 1 / (r + 1), normalised.  A character without a
    piece is spelled with the model's byte pieces.  A prefix that is no piece
    itself has the log probability minus infinity.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(n) if model.is_byte(i)}
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.spellings = pa.array([values.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(self.pieces)], pa.large_binary())
        usual = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                             or model.is_unused(i) or SPACE in self.pieces[i][1:])]
        total = np.log((1.0 / np.arange(1, n + 1)).sum())
        self.floor = -np.log(n + 1) - total
        scores = np.array([model.get_score(i) for i in usual])
        order = np.argsort(-scores, kind="stable")
        logs = np.empty(len(usual))
        logs[order] = -np.log(np.arange(len(usual)) + 1.0) - total
        self.longest = max(len(self.pieces[i]) for i in usual)
        nodes: dict[int, tuple[int, float]] = {}
        for i, log in zip(usual, logs.tolist()):
            *prefixes, key = self._keys(self.pieces[i])
            for prefix in prefixes:
                nodes.setdefault(prefix, (-1, -np.inf))
            nodes[key] = (i, log)
        keys = np.array(list(nodes), dtype=np.uint64)
        at = np.argsort(keys)
        self.keys = keys[at]
        self.ids = np.array([i for i, _ in nodes.values()], dtype=np.int32)[at]
        self.logs = np.array([log for _, log in nodes.values()])[at]
        # The first node of every slot; nodes of one slot are neighbours.
        slots = (self.keys >> _SLOT_SHIFT).astype(np.int64)
        filled, first, sizes = np.unique(slots, return_index=True, return_counts=True)
        self.slots = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
        self.slots[filled] = first
        self.fullest = int(sizes.max())

    @staticmethod
    def _keys(piece: str) -> list[int]:
        """Hashes of all prefixes, the piece itself last."""
        key, keys = 0, []
        for c in piece:
            key = (key + ord(c) + 1) * int(_FACTOR) % (1 << 64)
            keys.append(key)
        return keys

    @classmethod
    def _key(cls, piece: str) -> int:
        return cls._keys(piece)[-1]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are nodes, and the nodes."""
        node = self.slots[keys >> _SLOT_SHIFT]
        maybe = np.flatnonzero(node >= 0)
        node, wanted = node[maybe], keys[maybe]
        for _ in range(self.fullest - 1):
            other = np.flatnonzero(self.keys[node] < wanted)
            node[other] = np.minimum(node[other] + 1, len(self.keys) - 1)
        found = self.keys[node] == wanted
        return maybe[found], node[found]

    def spell(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode("utf-8", "replace")]

    def decode(self, segmentations: pa.ListArray) -> list[str | None]:
        """The texts of segmentations; null stays null."""
        spelled = self.spellings.take(segmentations.flatten())
        if not len(spelled):
            return ["" if known else None for known in segmentations.is_valid().to_pylist()]
        _, ends, data = spelled.buffers()
        counts = segmentations.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.frombuffer(ends, np.int64)[np.append(0, np.cumsum(counts))].tolist()
        data = memoryview(data)
        return [str(data[a:b], "utf-8", "replace")[1:] if known else None
                for a, b, known in zip(cuts, cuts[1:], segmentations.is_valid().to_pylist())]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


class Lattice:
    """The pieces that start at every position of the given words, and how likely each is.

    The pieces of a position stand side by side, the longest first: they are the
    likeliest, so a draw rarely looks further than the first.
    """

    def __init__(self, words: list[str], vocab: Vocabulary):
        self.text = "".join([SPACE + w for w in words])
        self.width = vocab.longest
        codes = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        n = len(codes)
        own = codes == ord(SPACE)  # one that stands in the text itself is spelled, as it means no space there
        own[self.starts] = False
        codes[own] = 0x110000
        left = np.repeat(self.ends, sizes) - np.arange(n)
        self.counts = np.zeros(n, dtype=np.int64)
        found = []
        key, at = np.zeros(n, dtype=np.uint64), np.arange(n)
        for size in range(1, self.width + 1):
            key = (key + codes[at + size - 1] + np.uint64(1)) * _FACTOR
            on, node = vocab.find(key)
            piece = vocab.ids[node] >= 0
            places, ids, logs = at[on[piece]], vocab.ids[node[piece]], vocab.logs[node[piece]]
            if size == 1:
                spelled = np.ones(n, dtype=bool)
                spelled[places] = False
                spelled = np.flatnonzero(spelled)
                length = np.where(codes[spelled] < 128, 1, np.where(codes[spelled] < 2048, 2, 3))
                places = np.concatenate([places, spelled])
                ids = np.concatenate([ids, np.full(len(spelled), -1, dtype=np.int32)])
                logs = np.concatenate([logs, vocab.floor * length])
            found.append((places, self.counts[places], ids, logs))
            self.counts[places] += 1
            on = on[left[at[on]] > size]
            key, at = key[on], at[on]
        # Positions nearest to their word's end come first.
        order = np.argsort(left.astype(np.int16) if n and left.max() < 1 << 15 else left, kind="stable")
        stops = np.cumsum(self.counts[order])
        self.first = np.empty(n, dtype=np.int64)
        self.first[order] = stops - self.counts[order]
        total = int(stops[-1]) if n else 0
        self.ids, self.sizes = np.empty(total, dtype=np.int32), np.empty(total, dtype=np.int64)
        self.shares, onward = np.empty(total), np.empty(total, dtype=np.int64)
        for size, (places, rank, ids, logs) in enumerate(found, 1):
            spot = self.first[places] + self.counts[places] - 1 - rank
            self.ids[spot], self.sizes[spot], self.shares[spot] = ids, size, logs
            onward[spot] = np.where(left[places] == size, n, places + size)
        # Total weight of all ways from a position to its word's end.
        rest = np.zeros(n + 1)
        levels = np.cumsum(np.bincount(left)) if n else np.zeros(1, dtype=np.int64)
        for a, b in zip(levels.tolist(), levels[1:].tolist()):
            if a == b:
                continue
            rows = order[a:b]
            begin, counts = self.first[rows], self.counts[rows]
            part = slice(int(begin[0]), int(stops[b - 1]))
            ways = self.shares[part] + rest[onward[part]]
            begin = begin - begin[0]
            top = np.maximum.reduceat(ways, begin)
            weights = np.exp(ways - np.repeat(top, counts))
            total = np.add.reduceat(weights, begin)
            rest[rows] = top + np.log(total)
            self.shares[part] = weights / np.repeat(total, counts)

    def _side_by_side(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For a few positions: a row each with its pieces, their length bits and shares (0 where there is none)."""
        rank = np.arange(self.width)
        there = rank < self.counts[at][:, None]
        piece = np.where(there, self.first[at][:, None] + rank, self.first[at][:, None])
        return piece, np.int64(1) << (self.sizes[piece] - 1), np.where(there, self.shares[piece], 0.0)

    def share_of(self, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Joint share of the pieces whose lengths are set as bits in ``lengths``."""
        _, bits, shares = self._side_by_side(at)
        return np.where(bits & lengths[:, None], shares, 0.0).sum(axis=1)

    def _pick(self, at: np.ndarray, barred: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Draw a piece for a few positions, none of a barred length."""
        piece, bits, shares = self._side_by_side(at)
        free = np.where(bits & barred[:, None], 0.0, shares)
        heap = np.cumsum(free, axis=1)
        pick = np.minimum((heap <= (chance * heap[:, -1])[:, None]).sum(axis=1), self.width - 1)
        rows = np.arange(len(at))
        pick = np.where(free[rows, pick] > 0, pick, free.argmax(axis=1))  # rounding led past the last piece
        return piece[rows, pick]

    def walk(self, words: np.ndarray, at: np.ndarray, barred: np.ndarray, draw) -> dict[str, np.ndarray]:
        """Draw pieces from each position to its word's end.

        ``barred`` has a bit for every piece length that the first step may not
        take.  Returns the pieces in word order: index into ``words``, position
        and piece.
        """
        index, ends = np.arange(len(words)), self.ends[words]
        steps = np.zeros(len(words), dtype=np.int64)
        taken, step = [], 0
        while len(index):
            chance = draw(index, step)
            piece = self.first[at]
            share = self.shares[piece]
            past = np.flatnonzero(chance >= share)
            spare, share, tried = chance[past], share[past], 1
            while len(past):
                more = self.counts[at[past]] > tried
                if not more.all():  # rounding led past the last piece
                    lost = past[~more]
                    piece[lost] = self._pick(at[lost], np.zeros(len(lost), dtype=np.int64), chance[lost])
                    past, spare, share = past[more], spare[more], share[more]
                piece[past] += 1
                spare = spare - share
                share = self.shares[piece[past]]
                on = spare >= share
                past, spare, share, tried = past[on], spare[on], share[on], tried + 1
            if step == 0 and len(special := np.flatnonzero(barred)):
                piece[special] = self._pick(at[special], barred[special], chance[special])
            taken.append((index, at, piece))
            steps[index] += 1
            at = at + self.sizes[piece]
            on = np.flatnonzero(at < ends)
            index, at, ends, step = index[on], at[on], ends[on], step + 1
        begin = np.cumsum(steps) - steps
        found = {"index": np.repeat(np.arange(len(words)), steps)}
        found["at"], found["piece"] = np.empty((2, len(found["index"])), dtype=np.int64)
        for step, (index, at, piece) in enumerate(taken):
            spot = begin[index] + step
            found["at"][spot], found["piece"][spot] = at, piece
        return found


def _bound(location: np.ndarray, ceiling: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Highest perturbed value of a part with total log probability ``location``, known to lie below ``ceiling``."""
    with np.errstate(over="ignore", divide="ignore"):
        return location - np.log(np.exp(location - ceiling) - np.log(noise))


def sample(texts: list[str], seeds: np.ndarray, vocab: Vocabulary, k: int):
    """Draw up to ``k`` distinct segmentations of each text.

    Yields, draw by draw, the rows drawn, their pieces (flat ids and offsets),
    log probabilities and perturbed values; last, the perturbed value of the
    best segmentation not drawn (minus infinity if none is left).
    """
    split = [t.split(" ") if t else [] for t in texts]
    counts = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    known: dict[str, int] = {}
    words = np.array([known.setdefault(w, len(known)) for row in split for w in row], dtype=np.int64)
    lattice = Lattice(list(known), vocab)
    first = np.cumsum(counts) - counts
    last = first + counts
    owner = np.repeat(np.arange(len(texts)), counts)
    ceiling = -np.log(-np.log(_uniform(seeds, 11)))
    draws: list[dict] = []
    rows = np.arange(len(texts))
    begin, where = first, np.zeros(len(texts), dtype=np.int64)
    barred, parent = np.zeros(len(texts), dtype=np.int64), None
    for number in range(k):
        # Words to draw anew: from the word that differs to the end of each text.
        sizes = last[rows] - begin
        starts = np.cumsum(sizes) - sizes
        fresh = np.arange(sizes.sum()) - np.repeat(starts - begin, sizes)
        at = lattice.starts[words[fresh]]
        bars = np.zeros(len(fresh), dtype=np.int64)
        if parent is not None:
            at[starts], bars[starts] = where, barred
        seed = seeds[owner[fresh]]
        place = fresh - first[owner[fresh]]
        new = lattice.walk(words[fresh], at, bars, lambda i, s: _uniform(seed[i], place[i], s, number))
        tokens = {"word": fresh[new["index"]], "at": new["at"], "piece": new["piece"], "share": lattice.shares[new["piece"]],
                  "barred": np.int64(1) << (lattice.sizes[new["piece"]] - 1), "fresh": np.ones(len(new["at"]), dtype=bool)}
        if parent is not None:
            # The piece that differs may take none of the lengths drawn there before.
            opening = np.searchsorted(tokens["word"], begin)
            tokens["barred"][opening] |= barred
            tokens = {c: np.concatenate([parent[c], tokens[c]]) for c in tokens}
            order = np.argsort(tokens["word"], kind="stable")
            tokens = {c: v[order] for c, v in tokens.items()}
        offsets = np.searchsorted(tokens["word"], np.stack([first, last]))
        logs = np.log(tokens["share"])
        sums = np.concatenate([[0.0], np.cumsum(logs)])
        text_of = owner[tokens["word"]]
        # Parts of the remaining space: equal up to a piece, different there.
        before = sums[:-1] - sums[offsets[0]][text_of]

        def bounds(at, tokens=tokens, before=before, text_of=text_of, ceiling=ceiling, number=number):
            share = tokens["share"][at]
            several = np.flatnonzero(tokens["barred"][at] & (tokens["barred"][at] - 1))
            share[several] = lattice.share_of(tokens["at"][at[several]], tokens["barred"][at[several]])
            with np.errstate(divide="ignore"):
                location = before[at] + np.log(np.maximum(1 - share, 0) * (share < 1 - 1e-15))
            within = tokens["at"][at] - lattice.starts[words[tokens["word"][at]]]
            noise = _uniform(seeds[text_of[at]], tokens["word"][at] - first[text_of[at]], within, 29 + number)
            return _bound(location, ceiling[text_of[at]], noise)

        bound = np.full(len(text_of), -np.inf)
        near = before > FAR
        at = np.flatnonzero(tokens["fresh"] & near)
        bound[at] = bounds(at)
        far = (np.flatnonzero(tokens["fresh"] & ~near), bounds)
        drawn = {**tokens, "bound": bound, "offsets": offsets, "far": far}
        draws.append(drawn)
        lengths = offsets[1][rows] - offsets[0][rows]
        yield (rows, _piece_ids(lattice, vocab, tokens), lengths, sums[offsets[1]][rows] - sums[offsets[0]][rows], ceiling[rows])
        # The best part of each text over all draws so far is opened next.
        best, source, piece = _best_parts(draws, owner, len(texts))
        if any((best[owner[d["word"][d["far"][0]]]] < FAR + NOISE_REACH).any() for d in draws):
            for d in draws:
                at, bounds_of = d["far"]
                d["bound"][at], d["far"] = bounds_of(at), (at[:0], bounds_of)
            best, source, piece = _best_parts(draws, owner, len(texts))
        rows = np.flatnonzero(np.isfinite(best))
        ceiling = best
        if number == k - 1 or not len(rows):
            break
        begin, where, barred = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        kept = []
        for s, d in enumerate(draws):
            mine = np.flatnonzero(source[rows] == s)
            spots = piece[rows[mine]]
            begin[mine], where[mine], barred[mine] = d["word"][spots], d["at"][spots], d["barred"][spots]
            d["bound"][spots] = -np.inf
            until = np.zeros(len(texts), dtype=np.int64)
            until[rows[mine]] = spots
            kept.append(np.arange(len(d["at"])) < until[owner[d["word"]]])
        parent = {c: np.concatenate([d[c][m] for d, m in zip(draws, kept)]) for c in ("word", "at", "piece", "share", "barred", "fresh")}
        parent["fresh"][:] = False
        order = np.argsort(parent["word"], kind="stable")
        parent = {c: v[order] for c, v in parent.items()}
    yield ceiling


def _best_parts(draws: list[dict], owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the highest bound over all parts, the draw it belongs to and the piece that differs there."""
    best, source, piece = np.full(n, -np.inf), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for s, d in enumerate(draws):
        a, b = d["offsets"]
        some = np.flatnonzero(b > a)
        if not len(some):
            continue
        top = np.maximum.reduceat(d["bound"], a[some])
        spot = np.flatnonzero(d["bound"] == np.repeat(top, (b - a)[some]))
        spot = spot[np.unique(owner[d["word"][spot]], return_index=True)[1]]
        better = top > best[some]
        best[some[better]], source[some[better]], piece[some[better]] = top[better], s, spot[better]
    return best, source, piece


def _piece_ids(lattice: Lattice, vocab: Vocabulary, tokens: dict) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the drawn pieces, and how many ids each piece takes (a spelled character: one a byte)."""
    ids = lattice.ids[tokens["piece"]]
    counts = np.ones(len(ids), dtype=np.int64)
    spelled = np.flatnonzero(ids < 0)
    if len(spelled):
        spellings = [vocab.spell(c) for c in map(lattice.text.__getitem__, tokens["at"][spelled])]
        counts[spelled] = [len(s) for s in spellings]
        flat = np.repeat(ids, counts)
        starts = (np.cumsum(counts) - counts)[spelled]
        for start, spelling in zip(starts, spellings):
            flat[start:start + len(spelling)] = spelling
        ids = flat
    return ids, counts


def segment(docs: DataFrame, model_file: str, k: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct segmentations of every text, the highest perturbed value first.

    Returns ``doc_id``, ``draw`` (from 1), ``ids`` (piece ids), ``log_prob`` of
    the segmentation and ``inclusion``, the probability that it is drawn given
    the best one left out (1 if none is left).  Draws depend on ``seed`` and
    ``doc_id`` only, not on partitions or batches.  A text with fewer
    segmentations gives fewer rows; a null or empty one has a single, empty
    segmentation.  Repeated rows give equal rows.  ``decode`` gives every text
    back exactly.
    """
    return _texts(docs).mapInArrow(_segmenting(model_file, k, seed), SEGMENTS)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _segmenting(model_file: str, k: int, seed: int):
    def run(batches):
        vocab = vocabulary(model_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            keys = np.array([x or 0 for x in batch.column(0).to_pylist()], dtype=np.int64).view(np.uint64)
            sizes = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
                if len(part):
                    yield from _rows(batch.column(0).take(pa.array(part)), [texts[i] for i in part],
                                     _mix(keys[part] + np.uint64(seed)), vocab, k)

    return run


def _rows(doc_ids: pa.Array, texts: list[str], seeds: np.ndarray, vocab: Vocabulary, k: int):
    *draws, rest = sample(texts, seeds, vocab, k)
    for number, (rows, (ids, counts), lengths, logs, _) in enumerate(draws, 1):
        ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(lengths)])]
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(logs - rest[rows]))
        yield pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(rows)), pa.array(np.full(len(rows), number, dtype=np.int32)),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())), pa.array(logs),
             pa.array(inclusion)], ["doc_id", "draw", "ids", "log_prob", "inclusion"])


def decode(segments: DataFrame, model_file: str) -> DataFrame:
    """``segments`` with the ``text`` that the piece ``ids`` spell."""
    return segments.mapInArrow(_decoding(model_file), StructType([*segments.schema, StructField("text", StringType())]))


def _decoding(model_file: str):
    def run(batches):
        vocab = vocabulary(model_file)
        for batch in batches:
            texts = pa.array(vocab.decode(batch.column("ids")), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return run


def document_segmentations(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Distinct sampled segmentations of all documents, each with a digest of the text it decodes to.

    One Python worker does both, so the vocabulary is in memory once per task.
    """
    model_file = model_file or default_model()
    draw, spell = _segmenting(model_file, SAMPLES, 0), _decoding(model_file)
    decoded = _texts(Tables(spark, tables_dir).documents).mapInArrow(lambda batches: spell(draw(batches)), f"{SEGMENTS}, text string")
    return decoded.withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")
