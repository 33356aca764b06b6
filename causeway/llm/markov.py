"""Language-model scores of texts by a hidden Markov model.

Latent states emit symbols: each very frequent word is one, and all others fall into classes by their last letters, in
which a word has its smoothed share of the counts. So the model is a proper distribution over all word sequences,
unseen words included, while its tables stay small. Baum-Welch counts are summed over all training documents in
Spark; the scaled forward recursion then gives the exact likelihood of every whole text.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causeway.llm.shingles import normal_words
from causeway.llm.steps import scan, utf8, written

STATES = 8
PASSES = 6
CLASSES = 256
# A word is a symbol of its own from this share of all tokens on, so there are at most so many of them.
SYMBOL_SHARE = 1 / 2_000
# Counts of words from this share on are sent to all tasks; those of rarer words are joined.
SHARED_SHARE = 1 / 500_000
END = CLASSES  # the symbol of a text's end; classes are 0 to CLASSES - 1, frequent words come after it
PIECE = 128  # tokens that one training sequence has at most
_MAX_COUNTED = 500_000
_SMOOTHING = 0.05


def word_class(word: bytes) -> int:
    return (word[-1] * 31 + (word[-2] if len(word) > 1 else 0) * 7) % CLASSES


class Vocabulary(NamedTuple):
    """Counts of the training tokens. ``words`` has the place of each shared word in ``counts`` and ``symbols``."""

    tokens: int
    distinct: int
    ends: int
    words: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray
    class_sizes: np.ndarray  # smoothed counts by class, with one unseen word
    n_symbols: int


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of each word in ``text`` (binary): word, class, n."""

    def rows_of(batches):
        counts: Counter = Counter()

        def out():
            return {"word": list(counts), "class": list(map(word_class, counts)), "n": list(counts.values())}

        for batch in batches:
            for text in batch["text"]:
                counts.update(normal_words(text))
                if len(counts) > _MAX_COUNTED:
                    yield out()
                    counts.clear()
        yield out()

    return scan(texts.select("text"), rows_of, "word binary, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens = total.n + documents
    shared = counts.where(F.col("n") >= max(1.0, tokens * SHARED_SHARE)).select("word", "class", "n")
    rows = sorted((-r.n, bytes(r.word), r["class"]) for r in shared.toLocalIterator())
    numbers = np.array([-n for n, _, _ in rows], np.int64)
    own = int((numbers >= max(1.0, tokens * SYMBOL_SHARE)).sum())
    symbols = np.array([END + 1 + i if i < own else c for i, (_, _, c) in enumerate(rows)], np.uint16)
    sizes = np.ones(CLASSES)
    for r in counts.groupBy("class").agg(F.sum(F.col("n") + 1).alias("size")).collect():
        sizes[r["class"]] += r.size if isinstance(r.size, int) else r["size"]
    for (n, _, c) in rows[:own]:
        sizes[c] -= 1 - n
    return Vocabulary(tokens, total.v + (documents > 0), documents, {w: i for i, (_, w, _) in enumerate(rows)}, numbers, symbols, sizes, END + 1 + own)


def encode(texts: DataFrame, known: Vocabulary) -> DataFrame:
    """Texts as symbols, with what the shared counts say about them, and their rarer words with numbers of occurrences.

    Adds n_tokens, n_known, log_counts (log10 of count + 1 over all tokens), log_shares (the same over words without a
    symbol of their own, less their class sizes), symbols (binary, unsigned 16-bit) and rare; drops text.
    """

    def rows_of(batches):
        logs = np.append(np.log10(known.counts + 1.0), 0.0)  # the last place is for rare words
        symbols = np.append(known.symbols, 0).astype(np.uint16)
        sizes = np.append(np.log10(known.class_sizes), np.zeros(known.n_symbols - CLASSES))
        find, end = known.words.get, np.array([END], np.uint16)
        for batch in batches:
            out: dict = {k: [] for k in ("n_tokens", "n_known", "log_counts", "log_shares", "symbols", "rare")}
            for text in batch["text"]:
                words = normal_words(text)
                at = np.fromiter((find(w, -1) for w in words), np.int64, len(words))
                own, unknown = symbols[at], np.flatnonzero(at < 0)
                rare = [words[i] for i in unknown]
                own[unknown] = [word_class(w) for w in rare]
                values = logs[at]
                in_class = own < CLASSES
                out["n_tokens"].append(len(words) + 1)
                out["n_known"].append(len(words) - len(rare) + (known.ends > 0))
                out["log_counts"].append(float(values.sum() + np.log10(known.ends + 1.0)))
                out["log_shares"].append(float(values[in_class].sum() - sizes[own].sum()))
                out["symbols"].append(np.concatenate([own, end]).tobytes())
                out["rare"].append([{"word": w, "n": n} for w, n in Counter(rare).items()])
            del batch["text"]
            yield batch | out

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    made = "n_tokens long, n_known long, log_counts double, log_shares double, symbols binary, rare array<struct<word: binary, n: long>>"
    return scan(texts, rows_of, f"{kept}, {made}")


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # by symbol and state


def first_model(symbols: int, states: int = STATES) -> Model:
    draw = np.random.default_rng(17)
    emit = draw.dirichlet(np.full(symbols, 2.0), states).T
    move = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(move, 0.9)
    return Model(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit)


def _by_length(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences as columns, the longest first; how many are still going at each step; their order."""
    sizes = np.array([len(s) for s in sequences])
    order = np.argsort(-sizes, kind="stable")
    table = np.zeros((sizes.max(), len(sequences)), np.uint16)
    for column, i in enumerate(order):
        table[: sizes[i], column] = sequences[i]
    return table, np.searchsorted(-sizes[order], -np.arange(len(table)), side="left"), order


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each sequence by the scaled forward recursion."""
    table, going, order = _by_length(sequences)
    total = np.zeros(len(sequences))
    state = np.tile(model.start, (len(sequences), 1))
    for t, n in enumerate(going):
        state = (state[:n] @ model.move if t else state) * model.emit[table[t, :n]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(sequences))
    out[order] = total
    return out


def expected_counts(model: Model, sequences: list[np.ndarray]) -> Model:
    """Baum-Welch counts of starts, moves and emissions, summed over the sequences."""
    start, move, emit = (x.astype(np.float32) for x in model)
    table, going, _ = _by_length(sequences)
    steps, states = len(table), len(start)
    forward = np.zeros((steps, len(sequences), states), np.float32)
    emitted, scale = emit[table], np.ones((steps, len(sequences), 1), np.float32)
    for t, n in enumerate(going):
        now = np.multiply(forward[t - 1, :n] @ move if t else start, emitted[t, :n], out=forward[t, :n])
        scale[t, :n, 0] = now.sum(axis=1)
        now /= scale[t, :n]
    moved = np.zeros((states, states))
    later = np.ones((len(sequences), states), np.float32)
    for t in range(steps - 2, -1, -1):
        n = going[t + 1]
        ahead = emitted[t + 1, :n] * later[:n]
        ahead /= scale[t + 1, :n]
        moved += forward[t, :n].T @ ahead
        forward[t + 1, :n] *= later[:n]
        later[:n] = ahead @ move.T
    forward[0] *= later
    flat = table.ravel()
    seen = np.column_stack([np.bincount(flat, forward[:, :, s].ravel(), len(emit)) for s in range(states)])
    return Model(forward[0].sum(axis=0, dtype=float), moved * model.move, seen)


def train(encoded: DataFrame, symbols: int, states: int = STATES, passes: int = PASSES) -> Model:
    """Baum-Welch over all rows of ``encoded``; each pass sums its counts by symbol in Spark."""
    model = first_model(symbols, states)
    columns = [f"s{i}" for i in range(states)]
    schema = "row int, " + ", ".join(f"{c} double" for c in columns)
    for _ in range(passes):
        rows = scan(encoded.select("symbols"), _count_rows(model, columns), schema)
        sums = rows.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).collect()
        counts = np.zeros((1 + states + symbols, states))
        for r in sums:
            counts[r.row] = r[1:]
        start, move, emit = counts[0] + 1, counts[1 : 1 + states] + _SMOOTHING, counts[1 + states :] + _SMOOTHING
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def _count_rows(model: Model, columns: list[str]):
    def rows_of(batches):
        total, waiting = np.zeros((1 + len(model.start) + len(model.emit), len(model.start))), []

        def add():
            counts = expected_counts(model, waiting)
            total[0] += counts.start
            total[1 : 1 + len(model.start)] += counts.move
            total[1 + len(model.start) :] += counts.emit
            waiting.clear()

        for batch in batches:
            for blob in batch["symbols"]:
                own = np.frombuffer(blob, np.uint16)
                for at in range(0, len(own), PIECE):
                    waiting.append(own[at : at + PIECE])
                    if len(waiting) == 1024:
                        add()
        if waiting:
            add()
        used = np.flatnonzero(total.any(axis=1))
        yield {"row": used.tolist()} | {c: total[used, i].tolist() for i, c in enumerate(columns)}

    return rows_of


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of every whole text by models learned from those that are not held out.

    ``docs`` has doc_id, text and held_out. Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by single-word counts, with one added to each) and score
    (log10 probability by the hidden Markov model). A null text is empty and scores as its end alone. Each row gives
    one row, repeated and null ids too. Without training texts every word is unseen.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("held_out", F.lit(False)).alias("held_out"), utf8("text").alias("text"))
    learned = texts.where("not held_out")
    counts = written(word_counts(learned), "word-counts")
    known = vocabulary(counts, learned.count())
    encoded = written(encode(texts.withColumn("row", F.monotonically_increasing_id()), known), "encoded")
    model = train(encoded.where("not held_out"), known.n_symbols)

    rare = encoded.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", "rare.n")
    joined = rare.join(counts.select("word", F.col("n").alias("count")), "word", "left")
    from_rare = joined.groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("logs"),
    )

    def rows_of(batches):
        for batch in batches:
            sequences = [np.frombuffer(blob, np.uint16) for blob in batch.pop("symbols")]
            parts = [log_likelihoods(model, sequences[i : i + 2048]) for i in range(0, len(sequences), 2048)]
            yield batch | {"likelihood": np.concatenate(parts).tolist() if parts else []}

    columns = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, log_shares double"
    scored = scan(encoded.select("row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "log_shares", "symbols"), rows_of, f"{columns}, likelihood double")
    logs = F.coalesce("logs", F.lit(0.0))
    base = float(np.log10(known.tokens + known.distinct + 1))
    return scored.join(from_rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + logs - F.col("n_tokens") * F.lit(base)).alias("base_score"),
        (F.col("likelihood") + F.col("log_shares") + logs).alias("score"),
    )
