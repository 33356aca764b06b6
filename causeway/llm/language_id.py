"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions, gives every byte position a probability for each language,
and a document gets the mean over all its positions. It is small, is trained in NumPy by backpropagation through
time on a bounded sample of labelled snippets, and is sent to the executors as a few arrays.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causeway.llm.steps import scan, utf8

WINDOW_BYTES = 128
HIDDEN = 8
PAD = 256  # an input that leaves the state as it is
SNIPPETS_PER_LANGUAGE = 600
SAMPLE_SLOTS = 64
UNKNOWN = "und"
_SLAB = 2048


class ByteNetwork:
    """Weights of one direction each under ``f`` and ``b``, and the shared output layer."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights: dict[str, np.ndarray] = {"out_b": np.zeros(len(languages), np.float32)}
        for side in "fb":
            self.weights[f"{side}_gates"] = draw.normal(0, 0.3, (PAD + 1, 2 * hidden)).astype(np.float32)
            self.weights[f"{side}_new"] = draw.normal(0, 0.3, (PAD + 1, hidden)).astype(np.float32)
            self.weights[f"{side}_gates_h"] = draw.normal(0, 0.3, (hidden, 2 * hidden)).astype(np.float32)
            self.weights[f"{side}_new_h"] = draw.normal(0, 0.3, (hidden, hidden)).astype(np.float32)
            self.weights[f"{side}_out"] = draw.normal(0, 0.3, (hidden, len(languages))).astype(np.float32)
            self._hold(side)

    def _hold(self, side: str) -> None:
        self.weights[f"{side}_gates"][PAD, : self.hidden] = 40.0  # the update gate stays at "keep"

    def _states(self, side: str, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of the positions (time, batch, hidden)."""
        w, size = self.weights, self.hidden
        gates_x, new_x, gates_h, new_h = (w[f"{side}_{k}"] for k in ("gates", "new", "gates_h", "new_h"))
        steps, batch = codes.shape
        states = np.empty((steps, batch, size), np.float32)
        h = np.zeros((batch, size), np.float32)
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            gates = gates_x[codes[t]]
            gates += h @ gates_h
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            keep, reset = gates[:, :size], gates[:, size:]
            inner = h @ new_h
            new = reset * inner
            new += new_x[codes[t]]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((t, h, keep, reset, inner, new))
            h = np.subtract(h, new, out=states[t])
            h *= keep
            h += new
        return states

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of every position: (time, batch, languages)."""
        w = self.weights
        scores = self._states("f", codes) @ w["f_out"]
        scores += self._states("b", codes) @ w["b_out"]
        scores += w["out_b"]
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
        w, size = self.weights, self.hidden
        traces: dict[str, list] = {"f": [], "b": []}
        states = {side: self._states(side, codes, traces[side]) for side in "fb"}
        scores = states["f"] @ w["f_out"] + states["b"] @ w["b_out"] + w["out_b"]
        scores -= scores.max(axis=2, keepdims=True)
        probs = np.exp(scores)
        probs /= probs.sum(axis=2, keepdims=True)
        real = (codes != PAD).astype(np.float32)
        right = np.take_along_axis(probs, np.broadcast_to(labels[None, :, None], (*codes.shape, 1)), 2)[..., 0]
        loss = float(-(np.log(right + 1e-9) * real).sum() / real.sum())
        probs -= np.eye(len(self.languages), dtype=np.float32)[labels]
        probs *= (real / real.sum())[..., None]
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out_b"] = probs.sum(axis=(0, 1))
        for side in "fb":
            grads[f"{side}_out"] = np.tensordot(states[side], probs, ([0, 1], [0, 1]))
            from_out = probs @ w[f"{side}_out"].T
            later = np.zeros((codes.shape[1], size), np.float32)
            for t, before, keep, reset, inner, new in reversed(traces[side]):
                later = later + from_out[t]
                d_new = later * (1 - keep) * (1 - new * new)
                d_inner = d_new * reset
                d_gates = np.hstack([later * (before - new) * keep * (1 - keep), d_new * inner * reset * (1 - reset)])
                np.add.at(grads[f"{side}_new"], codes[t], d_new)
                np.add.at(grads[f"{side}_gates"], codes[t], d_gates)
                grads[f"{side}_new_h"] += before.T @ d_inner
                grads[f"{side}_gates_h"] += before.T @ d_gates
                later = later * keep + d_inner @ w[f"{side}_new_h"].T + d_gates @ w[f"{side}_gates_h"].T
        return loss, grads

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 14, batch: int = 200, rate: float = 0.02) -> float:
        """Adam over shuffled batches; returns the last batch's loss."""
        draw = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, loss = 0, float("nan")
        for epoch in range(epochs):
            order = draw.permutation(codes.shape[1])
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                loss, grads = self.gradients(codes[:, own], labels[own])
                step += 1
                now = rate * (1 - epoch / epochs)
                for k, g in grads.items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                for side in "fb":
                    self._hold(side)
        return loss

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all positions of each whole text (which must not be empty)."""
        sizes = np.array([len(t) for t in texts])
        windows = -(-sizes // WINDOW_BYTES)
        codes = np.full(int(windows.sum()) * WINDOW_BYTES, PAD, np.int16)
        at = np.r_[0, np.cumsum(windows)] * WINDOW_BYTES
        for start, text in zip(at, texts):
            codes[start : start + len(text)] = np.frombuffer(text, np.uint8)
        codes = codes.reshape(-1, WINDOW_BYTES)
        sums = np.empty((len(codes), len(self.languages)))
        for first in range(0, len(codes), _SLAB):
            slab = np.ascontiguousarray(codes[first : first + _SLAB].T)
            probs = self.probabilities(slab)
            if (slab[-1] == PAD).any():
                probs *= (slab != PAD)[..., None]
            sums[first : first + _SLAB] = probs.sum(axis=0)
        return np.add.reduceat(sums, at[:-1] // WINDOW_BYTES, axis=0) / sizes[:, None]


def has_letter(column: str = "text") -> Column:
    return F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))


def train(labelled: DataFrame, snippets: int = SNIPPETS_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit the network on texts with a language (columns doc_id, text, lang).

    The sample is bounded: from at most ``snippets`` texts of each language, in the order of a hash of text and id, one
    snippet of at most a window each, from anywhere in the text. None if there is nothing to learn from.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter())
    order = F.xxhash64("doc_id", "text", F.lit("sample"))
    start = 1 + F.pmod(F.xxhash64("doc_id", "text", F.lit("start")), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1)))
    text = F.substring("text", start.cast("int"), F.lit(WINDOW_BYTES)).alias("text")
    chosen = usable.select("lang", order.alias("order"), text, F.pmod(F.spark_partition_id(), F.lit(SAMPLE_SLOTS)).alias("slot"))
    for group in (("lang", "slot"), ("lang",)):  # first in slots, so that no task gets a frequent language from all partitions
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order", "text"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= snippets)
    rows = sorted((r.lang, r.place, r.text.encode()[:WINDOW_BYTES]) for r in chosen.collect())
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    codes = np.full((WINDOW_BYTES, len(rows)), PAD, np.int16)
    for i, (_, _, text) in enumerate(rows):
        codes[: len(text), i] = np.frombuffer(text, np.uint8)
    network = ByteNetwork(languages)
    network.fit(codes, np.array([languages.index(r[0]) for r in rows]))
    return network


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Adds lang_pred and score (the mean probability of that language over all bytes of the text).

    A text that is null or has no letter is ``und`` with score 0, as is every text if the network is None. Each row
    gives one row, with the columns it had; columns named lang_pred or score are replaced.
    """
    languages = network.languages if network else []
    weights = network.weights if network else {}

    def rows_of(batches):
        own = ByteNetwork(languages)
        own.weights = weights
        for batch in batches:
            texts, letters = batch["_utf8"], batch["_letters"]
            read = [i for i, ok in enumerate(letters) if ok and languages]
            names, scores = [UNKNOWN] * len(letters), [0.0] * len(letters)
            if read:
                probs = own.documents([texts[i] for i in read])
                for i, best, p in zip(read, probs.argmax(axis=1), probs.max(axis=1)):
                    names[i], scores[i] = languages[best], min(1.0, float(p))
            yield {k: v for k, v in batch.items() if k[0] != "_"} | {"lang_pred": names, "score": scores}

    kept = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return scan(kept.withColumns({"_utf8": utf8("text"), "_letters": has_letter()}), rows_of, f"{schema}, lang_pred string, score double")
