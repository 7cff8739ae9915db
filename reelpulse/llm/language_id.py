"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of 64 bytes, forwards and backwards, and
gives every byte position a probability for each language. A document's
probabilities are the mean over all its positions, so the whole text counts.
It is trained by backpropagation through time on a bounded sample of labelled
documents and has about 13,000 weights, which travel with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.textbytes import Chunk, chunks

HIDDEN = 8
WINDOW = 64
PAD = 256
SAMPLE_PER_LANGUAGE = 600
PLACES = 16
UNKNOWN = "und"
_CHUNK = 1 << 17


@dataclass
class Network:
    """Weights by direction (0 forwards, 1 backwards) and gate (0 update, 1 reset, 2 candidate)."""

    languages: list[str]
    inputs: np.ndarray  # direction, gate, byte or PAD, HIDDEN
    states: np.ndarray  # direction, gate, HIDDEN, HIDDEN
    outputs: np.ndarray  # direction, HIDDEN, languages
    output_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.output_bias]

    @staticmethod
    def new(languages: list[str], rng: np.random.Generator) -> Network:
        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return Network(languages, draw(2, 3, PAD + 1, HIDDEN, scale=0.3), draw(2, 3, HIDDEN, HIDDEN, scale=HIDDEN ** -0.5),
                       draw(2, HIDDEN, len(languages), scale=0.3), np.zeros(len(languages), np.float32))

    def forward(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Probabilities (position, window, language) for ``windows`` (position, window) of bytes.

        ``trace`` receives what backpropagation needs. Without it the steps
        reuse their arrays, which takes much less time.
        """
        length, count = windows.shape
        kind = self.inputs.dtype
        hidden = np.empty((2, length, count, HIDDEN), kind)
        half = kind.type(0.5)

        def arrays() -> list[np.ndarray]:
            return [np.empty((*n, count, HIDDEN), kind) for n in ((2,), (2,), (), (), ())]

        gates, part, inner, new, scaled = arrays()
        for d in (0, 1):
            # The logistic function of v is (1 + tanh(v / 2)) / 2.
            gate_inputs, gate_states = half * self.inputs[d, :2], half * self.states[d, :2]
            h = np.zeros((count, HIDDEN), kind)
            for t in range(length) if d == 0 else range(length - 1, -1, -1):
                if trace is not None:
                    gates, part, inner, new, scaled = arrays()
                for k in (0, 1):
                    gate_inputs[k].take(windows[t], axis=0, out=gates[k], mode="clip")
                    np.matmul(h, gate_states[k], out=part[k])
                gates += part
                np.tanh(gates, out=gates)
                gates *= half
                gates += half
                np.matmul(h, self.states[d, 2], out=inner)
                self.inputs[d, 2].take(windows[t], axis=0, out=new, mode="clip")
                new += np.multiply(gates[1], inner, out=scaled)
                np.tanh(new, out=new)
                if trace is not None:
                    trace.append((t, h, gates[0], gates[1], inner, new))
                after = hidden[d, t]
                np.subtract(h, new, out=after)
                after *= gates[0]
                after += new
                h = after
        flat = hidden.reshape(2, -1, HIDDEN)
        logits = flat[0] @ self.outputs[0]
        logits += flat[1] @ self.outputs[1]
        logits += self.output_bias
        np.clip(logits, -40, 40, out=logits)
        np.exp(logits, out=logits)
        logits /= (logits @ np.ones(logits.shape[1], logits.dtype))[:, None]
        if trace is not None:
            trace.append(hidden)
        return logits.reshape(length, count, -1)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy over all positions that aren't padding."""
        trace: list = []
        error = self.forward(windows, trace)
        error[:, np.arange(len(labels)), labels] -= 1
        error *= (windows != PAD)[:, :, None] / max(1, (windows != PAD).sum())
        hidden = trace.pop().reshape(2, -1, HIDDEN)
        flat = error.reshape(-1, error.shape[2])
        by_inputs, by_states, by_outputs, by_bias = out = [np.zeros_like(w) for w in self.weights()]
        by_bias += flat.sum(axis=0)
        for d in (1, 0):
            by_outputs[d] = hidden[d].T @ flat
            back = (flat @ self.outputs[d].T).reshape(*windows.shape, HIDDEN)
            carried = np.zeros((len(labels), HIDDEN), self.inputs.dtype)
            for _ in range(len(windows)):
                t, h, update, reset, inner, new = trace.pop()
                carried = carried + back[t]
                by_new = carried * (1 - update) * (1 - new * new)
                by_update = carried * (h - new) * update * (1 - update)
                by_reset = by_new * inner * reset * (1 - reset)
                carried = carried * update
                for k, (by_input, by_state) in enumerate(((by_update, by_update), (by_reset, by_reset), (by_new, by_new * reset))):
                    np.add.at(by_inputs[d, k], windows[t], by_input)
                    by_states[d, k] += h.T @ by_state
                    carried += by_state @ self.states[d, k].T
        return out


def fit(texts: list[bytes], labels: list[str], steps: int = 500, batch: int = 192, rate: float = 0.02, seed: int = 5) -> Network:
    """Train on random windows of labelled texts, each language equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = Network.new(languages, rng)
    by_language = [[t for t, own in zip(texts, labels, strict=True) if own == language and t] for language in languages]
    usable = [i for i, own in enumerate(by_language) if own]
    first, second = ([np.zeros_like(w) for w in network.weights()] for _ in range(2))
    for step in range(1, steps + 1 if len(usable) > 1 else 1):
        wanted = rng.choice(usable, batch)
        windows = np.full((batch, WINDOW), PAD, dtype=np.int64)
        for row, language in enumerate(wanted):
            text = by_language[language][rng.integers(len(by_language[language]))]
            start = rng.integers(max(1, len(text) - WINDOW + 1))
            own = text[start:start + (WINDOW if row % 4 else rng.integers(4, WINDOW))]  # short texts and ends of texts
            windows[row, :len(own)] = np.frombuffer(own, np.uint8)
        pace = rate * (1 - step / (steps + 1))
        for w, g, m, v in zip(network.weights(), network.gradients(np.ascontiguousarray(windows.T), wanted), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def _document_means(network: Network, chunk: Chunk) -> np.ndarray:
    """Mean probabilities over all bytes of each document; 0 for empty ones."""
    sizes = np.diff(chunk.offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(chunk)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = chunk.offsets[:-1][owner] + within * WINDOW
    out = np.zeros((len(chunk), len(network.languages)))
    for low in range(0, len(starts), _CHUNK // WINDOW):
        own = slice(low, low + _CHUNK // WINDOW)
        at = starts[own] + np.arange(WINDOW)[:, None]
        inside = at < chunk.offsets[1:][owner[own]]
        windows = np.where(inside, chunk.data[np.minimum(at, len(chunk.data) - 1)], PAD)
        sums = np.einsum("tnc,tn->nc", network.forward(windows), inside.astype(np.float32))
        np.add.at(out, owner[own], sums)
    return out / np.maximum(sizes, 1)[:, None]


def identify(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Return ``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    A null text or one without any letter is ``und`` with a score of 0, as is
    every text if the network knows no language. Columns of ``docs`` with these
    names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "_letters")]
    source = docs.select(*columns, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema), "lang_pred string", "score double"])
    at = columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(len(columns)).to_numpy(zero_copy_only=False) & bool(network.languages)
            names = np.full(len(known), UNKNOWN, dtype=object)
            scores = np.zeros(len(known))
            for chunk in chunks(batch.column(at), _CHUNK) if network.languages else ():
                own = slice(chunk.first, chunk.first + len(chunk))
                means = _document_means(network, chunk)
                names[own] = np.array(network.languages, dtype=object)[means.argmax(axis=1)]
                scores[own] = np.clip(means.max(axis=1), 0, 1)
            names[~known], scores[~known] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*columns, "lang_pred", "score"])

    return source.mapInArrow(run, schema)


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, places: int = PLACES, key: str = "doc_id", text: str = "text",
          lang: str = "lang") -> Network:
    """Fit a network on about ``per_language`` documents of each language, chosen by a hash of the key.

    Training reads windows of 64 bytes. They come from ``places`` places that a
    hash draws from each whole text, so what is gathered stays small however
    long the texts are. Rows without text or language are passed over.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = labelled.groupBy(lang).count().collect()
    if not sizes:
        return Network.new([], np.random.default_rng(0))
    shares = F.create_map(*(F.lit(x) for r in sizes for x in (r[0], min(1.0, per_language / r[1]))))
    draw = F.pmod(F.xxhash64(F.lit(3), key), F.lit(1 << 30)) / float(1 << 30)
    width = 2 * WINDOW
    last = F.greatest(F.length(text) - width, F.lit(0)) + 1
    cut = F.transform(F.sequence(F.lit(1), F.lit(places)), lambda k: F.substring(text, (F.pmod(F.xxhash64(k, key), last) + 1).cast("int"), F.lit(width)))
    sample = labelled.where(draw < F.try_element_at(shares, F.col(lang))).select(F.col(lang).alias("lang"), F.explode(cut).alias("text"))
    rows = sorted(sample.collect())
    return fit([r.text.encode() for r in rows], [r.lang for r in rows])


def in_fold(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether the CRC-32 of the key as text, modulo ``folds``, is ``fold``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_held_out(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Learn from all labelled documents outside one fold and predict the language of every document."""
    network = train(docs.where(~in_fold(folds, held_out)))
    return identify(docs.select("doc_id", "text"), network).select("doc_id", in_fold(folds, held_out).alias("held_out"), "lang_pred", "score")
