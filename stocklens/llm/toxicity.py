"""Toxic texts found by a bidirectional gated recurrent network with attention pooling.

A word enters the network as the sum of its own embedding and the mean
embedding of its character n-grams, so unseen forms of a word still count.
The network reads overlapping windows that cover the whole text, attention
weighs the words of a window, and the windows' results are pooled towards the
most toxic one. It is trained with numpy on a bounded sample of labelled
texts' windows, which Spark tasks draw, and scores all texts in Spark tasks.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STEP = 40, 30
WORD_ROWS, GRAM_ROWS = 1 << 15, 1 << 16
#: Bytes of the character n-grams, with a blank at each end of a word.
GRAMS = (4, 6)
EMBEDDING, HIDDEN = 12, 10
#: Labelled texts of each class that are used for training at most.
TOXIC_TEXTS, CLEAN_TEXTS = 1000, 2000
#: Windows of a text that training may see, and the bytes of the longest such window.
TRAINING_WINDOWS, TRAINING_BYTES = 64, 2000
#: Steps of training, the texts of each, and the windows drawn from a text.
STEPS, TEXTS_AT_ONCE, WINDOWS_OF_A_TEXT = 240, 48, 8
LEARNING_RATE = 0.02
#: How strongly a text's pooled result follows its most toxic window.
SHARPNESS = 3.0
WINDOWS_AT_ONCE = 4096
#: ASCII punctuation but hyphens becomes blank.
PLAIN = bytes(32 if chr(b) in ".,;:!?|\"'()[]{}*#$%&/<>=+~^`\\" else b for b in range(256))

Parameters = dict[str, np.ndarray]


def new_parameters(seed: int = 7, kind: type = np.float32) -> Parameters:
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(kind)
    gates = {f"{name}_{way}": value for way in ("ahead", "back") for name, value in {
        "input": normal(EMBEDDING, 3 * HIDDEN, scale=0.3),
        "state": normal(HIDDEN, 3 * HIDDEN, scale=0.3),
        "bias": np.zeros(3 * HIDDEN, kind),
    }.items()}
    return gates | {
        "words": normal(WORD_ROWS, EMBEDDING, scale=0.1),
        "grams": normal(GRAM_ROWS, EMBEDDING, scale=0.1),
        "attention": normal(2 * HIDDEN, scale=0.3),
        "output": normal(2 * HIDDEN, scale=0.3),
        "offset": np.full(1, -2, kind),
    }


# --- texts to windows of words ------------------------------------------------


def add_rows(target: np.ndarray, numbers: np.ndarray, values: np.ndarray) -> None:
    """Adds each row of ``values`` to the row of ``target`` with its number; numbers may repeat."""
    if len(numbers):
        order = np.argsort(numbers, kind="stable")
        numbers = numbers[order]
        first = np.flatnonzero(np.diff(numbers, prepend=-1))
        target[numbers[first]] += np.add.reduceat(values[order], first)


class Vocabulary:
    """Distinct words of some texts with the rows of their embeddings."""

    def __init__(self, words: list[bytes]) -> None:
        import xxhash

        self.rows = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words)) % WORD_ROWS
        data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
        blank = data == 32
        blanks = np.cumsum(blank)
        owners, rows = [], []
        for size in GRAMS:
            at = np.arange(max(len(data) - size + 1, 0))
            whole = at[blanks[at + size - 2] == blanks[at]]
            code = np.zeros(len(whole), np.uint64)
            for i in range(size):
                code = (code ^ data[whole + i]) * np.uint64(0x100000001B3)
            owners.append(blanks[whole] - 1)
            rows.append((code >> np.uint64(24)).astype(np.int64) % GRAM_ROWS)
        order = np.argsort(np.concatenate(owners), kind="stable")
        self.owners, self.gram_rows = np.concatenate(owners)[order], np.concatenate(rows)[order]
        self.present, self.first, counts = np.unique(self.owners, return_index=True, return_counts=True)
        self.counts = counts[:, None]

    def vectors(self, p: Parameters) -> np.ndarray:
        """A row for each word, and a last one of zeros for padding."""
        vectors = np.concatenate([p["words"][self.rows], np.zeros_like(p["words"][:1])])
        if len(self.present):
            vectors[self.present] += np.add.reduceat(p["grams"][self.gram_rows], self.first) / self.counts
        return vectors

    def add_gradients(self, slope: np.ndarray, slopes: Parameters) -> None:
        add_rows(slopes["words"], self.rows, slope[:-1])
        share = np.zeros_like(slope)
        share[self.present] = slope[self.present] / self.counts
        add_rows(slopes["grams"], self.gram_rows, share[self.owners])


def text_words(text: str) -> list[bytes]:
    """Lower-case words, which end at white space and punctuation."""
    return text.lower().encode().translate(PLAIN).split()


def window_counts(sequences: list[list[bytes]]) -> list[int]:
    """How many overlapping windows cover each sequence of words; at least one."""
    return [max(1, -(-(len(words) - WINDOW + STEP) // STEP)) for words in sequences]


def text_windows(sequences: list[list[bytes]]) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The sequences' vocabulary, windows of word numbers, and the first window of each sequence.

    Padding has the number after the last word. An empty sequence has one
    window of padding.
    """
    numbers = {word: i for i, word in enumerate(dict.fromkeys(itertools.chain.from_iterable(sequences)))}
    pad = len(numbers)
    counts = window_counts(sequences)
    firsts = np.concatenate([[0], np.cumsum(counts)])[:-1].astype(np.int64)
    windows = np.full((sum(counts), WINDOW), pad, np.int64)
    for words, first, count in zip(sequences, firsts.tolist(), counts):
        padded = np.full((count - 1) * STEP + WINDOW, pad, np.int64)
        padded[: len(words)] = list(map(numbers.__getitem__, words))
        windows[first : first + count] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]
    return Vocabulary(list(numbers)), windows, firsts


def training_windows(text: str) -> list[bytes]:
    """The words of the windows that training may see: all, or a random choice from a longer text.

    Windows of more than ``TRAINING_BYTES`` hold hardly any real words and are left out.
    """
    words = text_words(text)
    windows = [b" ".join(words[STEP * i : STEP * i + WINDOW]) for i in range(window_counts([words])[0])]
    usable = [window for window in windows if len(window) <= TRAINING_BYTES]
    if len(usable) <= TRAINING_WINDOWS:
        return usable
    chosen = np.random.default_rng(zlib.crc32(usable[0])).choice(len(usable), TRAINING_WINDOWS, replace=False)
    return [usable[i] for i in sorted(chosen)]


# --- the network --------------------------------------------------------------


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, state_weights: np.ndarray, real: np.ndarray, kept: list | None = None) -> np.ndarray:
    """Hidden states after each step; ``inputs`` is steps x windows x gates, ``real`` marks words."""
    steps, windows, _ = inputs.shape
    states = np.zeros((steps + 1, windows, HIDDEN), inputs.dtype)
    for t in range(steps):
        before = states[t]
        recurrent = before @ state_weights
        gates = _sigmoid(inputs[t, :, : 2 * HIDDEN] + recurrent[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(inputs[t, :, 2 * HIDDEN :] + reset * recurrent[:, 2 * HIDDEN :])
        update = np.where(real[t][:, None], update, 1)
        states[t + 1] = new + update * (before - new)
        if kept is not None:
            kept.append((update, reset, new, recurrent[:, 2 * HIDDEN :]))
    return states


def _read_slopes(slope: np.ndarray, states: np.ndarray, kept: list, state_weights: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the gate inputs and of the state weights, from those of the states."""
    inputs = np.zeros((*slope.shape[:2], 3 * HIDDEN), slope.dtype)
    weights, later = np.zeros_like(state_weights), np.zeros_like(slope[0])
    for t in range(len(slope) - 1, -1, -1):
        later = later + slope[t]
        update, reset, new, recurrent = kept[t]
        from_new = later * (1 - update) * (1 - new * new)
        from_update = np.where(real[t][:, None], later * (states[t] - new) * update * (1 - update), 0)
        from_reset = from_new * recurrent * reset * (1 - reset)
        inputs[t] = np.concatenate([from_update, from_reset, from_new], axis=1)
        through = np.concatenate([from_update, from_reset, from_new * reset], axis=1)
        weights += states[t].T @ through
        later = later * update + through @ state_weights.T
    return inputs, weights


def window_results(p: Parameters, vectors: np.ndarray, windows: np.ndarray, kept: dict | None = None) -> np.ndarray:
    """The network's result for each window, as log odds; ``kept`` receives what training needs."""
    steps = np.ascontiguousarray(windows.T)
    real = steps < len(vectors) - 1
    both, traces = [], {}
    for way, turn in (("ahead", slice(None)), ("back", slice(None, None, -1))):
        projected = vectors @ p[f"input_{way}"] + p[f"bias_{way}"]
        traces[way] = [] if kept is not None else None
        states = _read(projected[steps[turn]], p[f"state_{way}"], real[turn], traces[way])
        both.append(states[1:][turn])
        if kept is not None:
            kept[way] = states, traces[way]
    states = np.concatenate(both, axis=2)
    focus = np.where(real, states @ p["attention"], -30)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = (states * focus[:, :, None]).sum(axis=0)
    if kept is not None:
        kept |= {"both": states, "focus": focus, "pooled": pooled, "real": real, "steps": steps}
    return pooled @ p["output"] + p["offset"][0]


def pool_windows(results: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's result, and the weight of every window in it."""
    texts = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(results))))
    weights = np.exp(SHARPNESS * (results - np.maximum.reduceat(results, firsts)[texts]))
    weights /= np.add.reduceat(weights, firsts)[texts]
    return np.add.reduceat(weights * results, firsts), weights


def loss_slopes(p: Parameters, vocabulary: Vocabulary, windows: np.ndarray, firsts: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> tuple[float, Parameters]:
    """The weighted log loss over texts and its slopes, with the windows' pooling weights held fixed."""
    kept: dict = {}
    vectors = vocabulary.vectors(p)
    results = window_results(p, vectors, windows, kept)
    result, weights = pool_windows(results, firsts)
    score = _sigmoid(result)
    loss = -(importance * np.log(np.where(toxic, score, 1 - score) + 1e-9)).sum() / importance.sum()
    texts = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(results))))
    slope = ((importance * (score - toxic) / importance.sum())[texts] * weights).astype(results.dtype)

    slopes = {name: np.zeros_like(value) for name, value in p.items()}
    slopes["offset"][0], slopes["output"] = slope.sum(), kept["pooled"].T @ slope
    states, focus = kept["both"], kept["focus"]
    pooled = slope[:, None] * p["output"]
    reach = (states * pooled).sum(axis=2)
    on_focus = np.where(kept["real"], focus * (reach - (focus * reach).sum(axis=0)), 0)
    slopes["attention"] = np.einsum("tbh,tb->h", states, on_focus)
    on_states = focus[:, :, None] * pooled + on_focus[:, :, None] * p["attention"]
    on_vectors = np.zeros_like(vectors)
    for way, turn, half in (("ahead", slice(None), slice(None, HIDDEN)), ("back", slice(None, None, -1), slice(HIDDEN, None))):
        own, trace = kept[way]
        gates, slopes[f"state_{way}"] = _read_slopes(on_states[turn][:, :, half], own, trace, p[f"state_{way}"], kept["real"][turn])
        projected = np.zeros((len(vectors), 3 * HIDDEN), vectors.dtype)
        add_rows(projected, kept["steps"][turn].ravel(), gates.reshape(-1, 3 * HIDDEN))
        projected[-1] = 0
        slopes[f"bias_{way}"] = projected.sum(axis=0)
        slopes[f"input_{way}"] = vectors.T @ projected
        on_vectors += projected @ p[f"input_{way}"].T
    vocabulary.add_gradients(on_vectors, slopes)
    return float(loss), slopes


def train(texts: list[list[bytes]], toxic: np.ndarray, clean_importance: float = 1.0, seed: int = 7) -> Parameters:
    """Fits the network to labelled texts' windows by Adam, which moves only embeddings of words that occur.

    Every time a text takes part, some of its windows are drawn anew.
    ``clean_importance`` is the weight of a clean text against a toxic one.
    """
    p = new_parameters(seed)
    rng = np.random.default_rng(seed)
    mean = {name: np.zeros_like(value) for name, value in p.items()}
    square = {name: np.zeros_like(value) for name, value in p.items()}
    order: list[int] = []
    for step in range(1, STEPS + 1):
        rate = LEARNING_RATE * (1 - step / (STEPS + 1))
        if not order:
            order = rng.permutation(len(texts)).tolist()
        own, order = order[:TEXTS_AT_ONCE], order[TEXTS_AT_ONCE:]
        drawn = [rng.permutation(len(texts[i]))[:WINDOWS_OF_A_TEXT] for i in own]
        vocabulary, windows, _ = text_windows([texts[i][w].split() for i, chosen in zip(own, drawn) for w in chosen])
        firsts = np.concatenate([[0], np.cumsum([len(chosen) for chosen in drawn])[:-1]]).astype(np.int64)
        importance = np.where(toxic[own], 1.0, clean_importance)
        _, slopes = loss_slopes(p, vocabulary, windows, firsts, toxic[own], importance)
        for name, slope in slopes.items():
            rows = slope.any(axis=1) if name in ("words", "grams") else ...
            slope = slope[rows]
            mean[name][rows] += 0.1 * (slope - mean[name][rows])
            square[name][rows] += 0.01 * (slope * slope - square[name][rows])
            p[name][rows] -= rate * (mean[name][rows] / (1 - 0.9**step)) / (np.sqrt(square[name][rows] / (1 - 0.99**step)) + 1e-6)
    return p


def text_scores(p: Parameters, texts: list[str]) -> np.ndarray:
    """The probability that each whole text is toxic."""
    vocabulary, windows, firsts = text_windows([text_words(text) for text in texts])
    vectors = vocabulary.vectors(p)
    results = [window_results(p, vectors, windows[i : i + WINDOWS_AT_ONCE]) for i in range(0, len(windows), WINDOWS_AT_ONCE)]
    return _sigmoid(pool_windows(np.concatenate(results).astype(np.float64), firsts)[0])


# --- Spark --------------------------------------------------------------------


def train_on(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Parameters:
    """A network fitted to at most ``TOXIC_TEXTS`` toxic and ``CLEAN_TEXTS`` clean labelled documents.

    The sample takes the ids with the smallest hashes of each class; both
    classes keep their real proportion through weights. Of each text, at most
    ``TRAINING_WINDOWS`` windows reach the driver. Null labels, ids and texts
    are left out, and of rows with one id and label all but one. Without any labelled text the network is untrained and
    calls every text clean.
    """
    known = labels.filter(F.col(toxic).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(toxic).cast("int").alias("toxic")).filter("id is not null").distinct()
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("id")
    chosen = known.filter("toxic = 1").orderBy(order).limit(TOXIC_TEXTS).unionByName(known.filter("toxic = 0").orderBy(order).limit(CLEAN_TEXTS))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).filter("text is not null")
    rows = _drawn_windows(texts.join(F.broadcast(chosen), "id")).orderBy(order, "toxic").toArrow()
    if not rows.num_rows:
        return new_parameters() | {"output": np.zeros(2 * HIDDEN, np.float32)}
    is_toxic = rows["toxic"].to_numpy() == 1
    taken = max(1, is_toxic.sum()), (~is_toxic).sum()
    importance = (sizes.get(0, 0) / max(1, taken[1])) / max(1e-9, sizes.get(1, 1) / taken[0])
    return train(rows["windows"].to_pylist(), is_toxic, importance)


def _drawn_windows(texts: DataFrame) -> DataFrame:
    """``(id, toxic, windows)`` of texts with usable windows.

    Texts without any are dropped after grouping: a filter on the function's
    result would run it twice, in twice as many Python workers.
    """
    windows = F.arrow_udf(lambda column: pa.array([training_windows(t.as_py()) or None for t in column], pa.list_(pa.binary())), "array<binary>")
    drawn = texts.select("id", "toxic", windows("text").alias("windows"))
    return drawn.groupBy("id", "toxic").agg(F.min("windows").alias("windows")).filter("windows is not null")


def score_toxicity(docs: DataFrame, parameters: Parameters, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(document, score)``: every row as a struct of its columns, with its probability of being toxic.

    Whole texts are scored; a null text counts as empty.
    """
    network = docs.sparkSession.sparkContext.broadcast(parameters)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(text_scores(network.value, part) for part in _portions(texts))]))

    return docs.select(F.struct(*docs.columns).alias("document"), score(F.coalesce(F.col(text), F.lit(""))).alias("score"))


def _portions(texts: pa.Array, size: int = 1 << 18) -> Iterator[list[str]]:
    """Texts of about ``size`` characters together."""
    held, characters = [], 0
    for text in texts:
        held.append(text.as_py())
        characters += len(held[-1])
        if characters >= size:
            yield held
            held, characters = [], 0
    if held:
        yield held
