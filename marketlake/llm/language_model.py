"""A hidden Markov language model over a whole corpus.

Hidden states give words, each word with a probability of its own in each state,
so the probability of a text is exact. The first rounds of training find the
states by classes of words: each frequent word is one of its own, all others share
classes by their hash. A last round finds how often each state gives each word.
What it finds is held for frequent words and joined to the texts for all others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stored import stored
from marketlake.llm.sums import summed
from marketlake.llm.text import Words, mixed, small_batches
from marketlake.session import workspace

STATES = 8
ROUNDS = 5
#: Frequent words with a class of their own, and classes of all others.
OWN_CLASSES, SHARED_CLASSES = 2000, 48
#: Words whose counts every task holds; the counts of the rest are joined.
HELD_WORDS = 1 << 18
SMOOTHING = 0.1
#: Steps of the expected counts that tasks send.
GRAIN = 1 / 1024
#: Tokens of a stretch that training looks at in one piece.
STRETCH = 256
#: The token after a text's last word.
END = np.uint64(0x454E44)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, A-Z as a-z and an end after each text, and their bounds."""
    words = Words(column, lower=True)
    ends = words.bounds[1:]
    return np.insert(words.hashes(), ends, END), words.bounds + np.arange(len(words.bounds))


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token occurs, by its hash."""
    def counted(batches):
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]

        def batch_of(words, counts):
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

        for batch in small_batches(batches, "text"):
            found = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            words, at = np.unique(np.concatenate([held[0], found[0]]), return_inverse=True)
            held = [words, np.bincount(at, np.concatenate([held[1], found[1]]), len(words)).astype(np.int64)]
            if len(words) > 1 << 20:
                yield batch_of(*held)
                held = [words[:0], held[1][:0]]
        yield batch_of(*held)

    return texts.mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, at most ``HELD_WORDS``, and their counts, most frequent first."""
    step = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(step.alias("level")).count().orderBy(F.desc("level")).collect()
    least, words = None, 0
    for row in levels:  # a few hundred at most
        words += row["count"]
        if words > HELD_WORDS:
            break
        least = row["level"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = counts.where(step >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)


class Lexicon:
    """Finds the classes and the counts of tokens."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts, self.rank = words[order], counts[order], order

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's code, and its count or 0 if this lexicon doesn't hold it.

        A held word's code is its rank; others have ``HELD_WORDS`` or more, by their shared class.
        """
        shared = (HELD_WORDS + _shared(found)).astype(np.uint32)
        if not len(self.words):
            return shared, np.zeros(len(found), np.int64)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        held = self.words[at] == found
        return np.where(held, self.rank[at], shared).astype(np.uint32), np.where(held, self.counts[at], 0)

    def classes(self) -> np.ndarray:
        """The class of each code."""
        out = np.zeros(HELD_WORDS + SHARED_CLASSES, np.uint16)
        out[self.rank] = np.where(self.rank < OWN_CLASSES, self.rank, OWN_CLASSES + _shared(self.words))
        out[HELD_WORDS:] = OWN_CLASSES + np.arange(SHARED_CLASSES)
        return out


def _shared(words: np.ndarray) -> np.ndarray:
    return (mixed(words) % np.uint64(SHARED_CLASSES)).astype(np.int64)


def _steps(classes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences side by side: the order by falling length, all first tokens, all second and so on, and how many each."""
    lengths = np.array([len(c) for c in classes])
    order = np.argsort(-lengths, kind="stable")
    place = np.concatenate([np.arange(n) for n in lengths[order]])
    flat = np.concatenate([classes[i] for i in order])
    return order, flat[np.argsort(place, kind="stable")], np.bincount(place)


def forward(start, moves, gives, classes: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each sequence, by the scaled forward recursion."""
    order, flat, active = _steps(classes)
    total = np.zeros(len(classes))
    state, done = np.broadcast_to(start, (len(classes), STATES)), 0
    for t, n in enumerate(active):
        state = (state[:n] @ moves if t else state[:n]) * gives[flat[done:done + n]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state = state / scale[:, None]
        done += n
    out = np.empty(len(classes))
    out[order] = total
    return out


def expected_counts(start, moves, gives, classes: list[np.ndarray]) -> np.ndarray:
    """Expected first states, moves and given classes of the sequences (Baum-Welch)."""
    _, flat, active = _steps(classes)
    ends = np.cumsum(active)
    emitted = gives[flat]
    states, scales = np.empty_like(emitted), np.empty(len(flat))
    before = np.broadcast_to(start, (active[0], STATES))
    for t, (n, end) in enumerate(zip(active, ends)):
        now = (before[:n] @ moves if t else before[:n]) * emitted[end - n:end]
        scales[end - n:end] = now.sum(axis=1)
        before = states[end - n:end] = now / scales[end - n:end, None]
    moved = np.zeros((STATES, STATES))
    after = np.ones((active[-1], STATES))
    for t in range(len(active) - 1, 0, -1):
        n, end = active[t], ends[t]
        ahead = emitted[end - n:end] * after / scales[end - n:end, None]
        first = end - n - active[t - 1]
        moved += states[first:first + n].T @ ahead
        states[end - n:end] *= after
        after = np.vstack([ahead @ moves.T, np.ones((active[t - 1] - n, STATES))])
    states[:active[0]] *= after
    given = np.stack([np.bincount(flat, states[:, s], len(gives)) for s in range(STATES)], axis=1)
    return np.concatenate([states[:active[0]].sum(axis=0), (moved * moves).ravel(), given.ravel()])


def _sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint32) for value in batch.column("codes")]


def _with_rare(codes: list[np.ndarray], rare: pa.Array, words: np.ndarray) -> list[np.ndarray]:
    """The texts' codes, those of words that are not held replaced by ``HELD_WORDS`` and their place in ``words``.

    ``words`` is sorted; a word that it lacks gets the place after its last.
    """
    flat = np.concatenate([*codes, np.zeros(0, np.uint32)])
    found = rare.flatten().to_numpy().view(np.uint64)
    at = np.searchsorted(words, found)
    known = at < len(words)
    known[known] = words[at[known]] == found[known]
    flat[flat >= HELD_WORDS] = HELD_WORDS + np.where(known, at, len(words))
    return np.split(flat, np.cumsum([len(c) for c in codes])[:-1])


def word_states(texts: DataFrame, lexicon: Lexicon, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``(word, n, s0, s1, ...)``: how often each word occurs, and how often each state is expected to give it.

    Tasks round the latter to ``GRAIN``, as most states give a word next to never.
    """
    start, moves, gives = model
    names = [f"s{i}" for i in range(STATES)]
    by_rank = np.zeros(HELD_WORDS, np.uint64)
    by_rank[lexicon.rank] = lexicon.words
    held_gives = gives[lexicon.classes()[:HELD_WORDS]]

    def found(batches):
        def batch_of(words, given):
            # A word's expected counts add up to its occurrences.
            times = np.rint(given.sum(axis=1)).astype(np.int64)
            rounded = (np.rint(given / GRAIN) * GRAIN).astype(np.float32)
            return pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(times), *(pa.array(rounded[:, i]) for i in range(STATES))],
                names=["word", "n", *names])

        held = np.zeros((HELD_WORDS, STATES))
        for batch in batches:
            words = np.unique(batch.column("rare").flatten().to_numpy().view(np.uint64))
            table = np.concatenate([held_gives, gives[OWN_CLASSES + _shared(words)]])
            total = np.zeros((len(table), STATES))
            codes = _with_rare(_sequences(batch), batch.column("rare"), words)
            parts = [c[i:i + STRETCH] for c in codes for i in range(0, len(c), STRETCH)]
            for i in range(0, len(parts), 2000):
                total += expected_counts(start, moves, table, parts[i:i + 2000])[STATES + STATES**2:].reshape(-1, STATES)
            held += total[:HELD_WORDS]
            yield batch_of(words, total[HELD_WORDS:])
        seen = held.sum(axis=1) > 0
        yield batch_of(by_rank[seen], held[seen])

    kinds = ", ".join(f"{name} float" for name in names)
    return (texts.select("codes", "rare").mapInArrow(found, f"word bigint, n bigint, {kinds}")
            .groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(name).cast("float").alias(name) for name in names]))


def train(sequences: DataFrame, class_of: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and class probabilities after a few rounds over all sequences.

    Long texts are trained on in stretches, all of which count; tasks send sums.
    """
    n = len(shares)
    draw = np.random.Generator(np.random.PCG64(5))
    start = np.full(STATES, 1 / STATES)
    # States that last, each with words of its own, soon part languages and topics.
    moves = np.full((STATES, STATES), 0.05 / (STATES - 1))
    np.fill_diagonal(moves, 0.95)
    gives = shares[:, None] * draw.exponential(size=(n, STATES))
    gives /= gives.sum(axis=0)
    for _ in range(ROUNDS):
        def part(batches, model=(start, moves, gives)):
            total = np.zeros(STATES + STATES**2 + n * STATES)
            for batch in batches:
                parts = [class_of[c[i:i + STRETCH]] for c in _sequences(batch) for i in range(0, len(c), STRETCH)]
                for i in range(0, len(parts), 2000):
                    total += expected_counts(*model, parts[i:i + 2000])
            return total

        found = summed(sequences, part) + np.zeros(STATES + STATES**2 + n * STATES)
        first, moved, given = np.split(found, [STATES, STATES + STATES**2])
        start = (first + 1) / (first + 1).sum()
        moves = moved.reshape(STATES, STATES) + 1
        moves /= moves.sum(axis=1, keepdims=True)
        gives = given.reshape(n, STATES) + STATES * shares[:, None]
        gives /= gives.sum(axis=0)
    return start, moves, gives


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model learnt from those where ``learn`` holds.

    Returns per row of ``docs``: ``key``, ``learnt`` (whether it was learnt from),
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (by word counts alone, smoothed) and ``score``
    (by the hidden Markov model). A missing text is scored as an empty one, which
    has an end only. Rows may repeat a key. With nothing to learn from, all tokens
    are unknown.
    """
    workspace(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learnt"), F.col(text).alias("text"))
    counts = stored(word_counts(rows.where("learnt").select("text")), "word-counts")
    size, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    words, held = _frequent(counts)
    lexicon = Lexicon(words, held)
    kind = docs.schema[key].dataType.simpleString()

    def coded(batches):
        for batch in small_batches(batches, "text"):
            found, bounds = tokens(batch.column("text"))
            codes, known = lexicon.look_up(found)
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            log = np.where(known > 0, np.log10(known + SMOOTHING), 0)
            sums = [np.bincount(row, x, len(batch)) for x in (log, known > 0)]
            rare = known == 0
            spots = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[rare], minlength=len(batch)))]).astype(np.int32))
            data = [codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("learnt"), pa.array(np.diff(bounds)), pa.array(data, pa.binary()),
                 pa.array(sums[0]), pa.array(sums[1].astype(np.int64)),
                 pa.ListArray.from_arrays(spots, pa.array(found[rare].view(np.int64)))],
                names=["key", "learnt", "n_tokens", "codes", "log", "n_known", "rare"])

    texts = rows.mapInArrow(coded, f"key {kind}, learnt boolean, n_tokens bigint, codes binary, log double, "
                                   "n_known bigint, rare array<bigint>")
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "coded-texts")

    class_of = lexicon.classes()
    mass = _class_mass(counts, lexicon, class_of)
    learnt = texts.where("learnt")
    model = train(learnt.select("codes"), class_of, mass / mass.sum())
    start, moves, _ = model
    names = [f"s{i}" for i in range(STATES)]
    given = stored(word_states(learnt, lexicon, model), "word-states")
    by_state = np.array([x or 0.0 for x in given.agg(*[F.sum(name) for name in names]).first()])
    # An unseen word, and what smoothing adds to each word, falls to the states by their share of all tokens.
    added = SMOOTHING * (by_state + 1) / (by_state + 1).sum()
    whole = by_state + added * (size + 1)
    held_given = np.zeros((HELD_WORDS, STATES))
    if len(words):
        frequent = given.where(F.col("n") >= int(held.min())).toPandas()
        codes, known = lexicon.look_up(frequent["word"].to_numpy(np.int64).view(np.uint64))
        held_given[codes[known > 0]] = frequent[names].to_numpy(np.float64)[known > 0]
    held_gives = (held_given + added) / whole

    # Words that are not held: what is known of them comes by a join.
    rare = (texts.select("row", F.explode(F.array_distinct("rare")).alias("word")).join(given, "word")
            .groupBy("row").agg(F.collect_list(F.struct("word", "n", *names)).alias("found")))

    def scored(batches):
        for batch in batches:
            found = batch.column("found").flatten()
            words, first = np.unique(found.field("word").to_numpy().view(np.uint64), return_index=True)
            rare_given = np.stack([found.field(name).to_numpy()[first] for name in names], axis=1)
            codes = _with_rare(_sequences(batch), batch.column("rare"), words)
            gives = np.concatenate([held_gives, (rare_given + added) / whole, [added / whole]])
            times = np.append(found.field("n").to_numpy()[first], 0)
            own = [c[c >= HELD_WORDS] - HELD_WORDS for c in codes]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(forward(start, moves, gives, codes)),
                 pa.array([float(np.log10(times[c] + SMOOTHING).sum()) for c in own]),
                 pa.array([int((times[c] > 0).sum()) for c in own])], names=[*carried, "score", "rare_log", "rare_known"])

    carried = ["key", "learnt", "n_tokens", "log", "n_known"]
    found = (texts.join(rare, "row", "left")
             .withColumn("found", F.coalesce("found", F.array().cast(rare.schema["found"].dataType)))
             .mapInArrow(scored, f"key {kind}, learnt boolean, n_tokens bigint, log double, n_known bigint, "
                                 "score double, rare_log double, rare_known bigint"))
    base = math.log10(total + SMOOTHING * (size + 1))
    return found.select(
        F.col("key").alias(key), "learnt", "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log") + F.col("rare_log") - F.col("n_tokens") * base).alias("base_score"), "score")


def _class_mass(counts: DataFrame, lexicon: Lexicon, class_of: np.ndarray) -> np.ndarray:
    """The smoothed count of each class; a shared one has an unseen word besides its own."""
    def part(batches):
        total = np.zeros(OWN_CLASSES + SHARED_CLASSES)
        for batch in batches:
            codes, _ = lexicon.look_up(batch.column("word").to_numpy().view(np.uint64))
            total += np.bincount(class_of[codes], batch.column("n").to_numpy() + SMOOTHING, len(total))
        return total

    return summed(counts, part) + np.full(OWN_CLASSES + SHARED_CLASSES, SMOOTHING)
