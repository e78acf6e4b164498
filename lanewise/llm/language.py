"""Language identification with a convolutional network over bytes, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise.llm.words import slices, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Windows of text to learn from for each language, at most; each is from another document.
TRAIN_WINDOWS = 2000
#: Parts of each language from which the same number of windows is drawn.
PARTS = 16
EPOCHS = 8
UNKNOWN = "und"


@dataclass
class Network:
    """Byte embeddings, one bank of filters for each width, max pooling over the window, softmax."""

    languages: list[str]
    embed: np.ndarray
    filters: list[np.ndarray]  # (width, EMBEDDING, FILTERS)
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def tables(self) -> list[tuple[int, int, np.ndarray]]:
        """(filter bank, offset, response to two bytes in a row): sums of these are the convolutions."""
        made = []
        for bank, (width, w) in enumerate(zip(WIDTHS, self.filters)):
            one = [self.embed @ w[j] for j in range(width)]
            for j in range(0, width - 1, 2):
                made.append((bank, j, (one[j][:, None] + one[j + 1][None]).reshape(65536, FILTERS)))
            if width % 2:
                made.append((bank, width - 1, one[-1]))
        return made

    def predict(self, windows: np.ndarray, tables: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
        """Probabilities of each language for each window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for a in range(0, len(windows), 64):
            x = windows[a:a + 64]
            pair = x[:, :-1].astype(np.int32) << 8 | x[:, 1:]
            pooled = []
            for bank, width in enumerate(WIDTHS):
                n, total = WINDOW - width + 1, 0
                for _, j, table in (t for t in tables if t[0] == bank):
                    total = total + table.take((pair if len(table) == 65536 else x)[:, j:j + n], axis=0)
                pooled.append(total.max(axis=1))
            out[a:a + 64] = softmax(np.maximum(np.hstack(pooled) + self.bias, 0) @ self.out + self.out_bias)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text in windows of WINDOW bytes, the last filled up with zeros, and the text of each."""
    many = -(-np.diff(offsets) // WINDOW)
    doc = np.repeat(np.arange(len(many)), many)
    start = offsets[doc] + WINDOW * (np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many))
    at = start[:, None] + np.arange(WINDOW)
    inside = at < offsets[doc + 1][:, None]
    return np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))], 0).astype(np.uint8) if len(doc) else np.zeros((0, WINDOW), np.uint8), doc


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 0) -> Network:
    """Fit the network by Adam on windows (n, WINDOW) of bytes; every language has the same weight."""
    rng = np.random.default_rng(seed)
    k = len(languages)
    weights = [rng.normal(0, 0.5, (256, EMBEDDING)), *(rng.normal(0, 1 / np.sqrt(w * EMBEDDING), (w * EMBEDDING, FILTERS)) for w in WIDTHS),
               np.zeros(FILTERS * len(WIDTHS)), rng.normal(0, 0.1, (FILTERS * len(WIDTHS), k)), np.zeros(k)]
    weights = [w.astype(np.float32) for w in weights]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    share = len(labels) / np.maximum(np.bincount(labels, minlength=k), 1) / k
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 128):
            rows = order[at:at + 128]
            x, y = windows[rows], labels[rows]
            embed, *filters, bias, out, out_bias = weights
            e = embed[x]
            pooled, places = [], []
            for width, w in zip(WIDTHS, filters):
                n = WINDOW - width + 1
                z = sum(e[:, j:j + n] @ w[j * EMBEDDING:(j + 1) * EMBEDDING] for j in range(width))
                places.append(z.argmax(axis=1))
                pooled.append(np.take_along_axis(z, places[-1][:, None], 1)[:, 0])
            hidden = np.hstack(pooled) + bias
            active = np.maximum(hidden, 0)
            error = softmax(active @ out + out_bias)
            error[np.arange(len(y)), y] -= 1
            error *= share[y][:, None] / len(y)
            back = (error @ out.T) * (hidden > 0)
            d_embed = np.zeros_like(embed)
            d_filters = []
            for b, (width, w) in enumerate(zip(WIDTHS, filters)):
                g = back[:, b * FILTERS:(b + 1) * FILTERS]
                seen = x[np.arange(len(y))[:, None, None], places[b][:, :, None] + np.arange(width)]
                patch = embed[seen].reshape(len(y), FILTERS, width * EMBEDDING)
                d_filters.append(np.einsum("bfw,bf->wf", patch, g))
                np.add.at(d_embed, seen, (g[:, :, None] * w.T).reshape(len(y), FILTERS, width, EMBEDDING))
            grads = [d_embed, *d_filters, back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for i, g in enumerate(grads):
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.001 * (g * g - second[i])
                weights[i] = (weights[i] - 0.005 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    embed, *filters, bias, out, out_bias = weights
    return Network(languages, embed, [w.reshape(-1, EMBEDDING, FILTERS) for w in filters], bias, out, out_bias)


def fit(labelled: DataFrame, per_language: int = TRAIN_WINDOWS) -> Network | None:
    """Learn from ``labelled`` (doc_id, text, lang): one window of at most ``per_language`` documents of each language.

    The documents and the place of the window follow from a hash of doc_id. None if nothing is labelled.
    """
    room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit(1)), room) + 1).cast("int")
    rows = labelled.filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'") \
        .select("lang", F.xxhash64("doc_id").alias("order"), F.substring("text", start, F.lit(WINDOW)).alias("text"))
    # an equal number from each part of the hash range, so that no task gets a whole language
    nth = F.row_number().over(Window.partitionBy("lang", F.pmod("order", F.lit(PARTS))).orderBy("order", "text"))
    rows = rows.withColumn("nth", nth).filter(F.col("nth") <= max(1, per_language // PARTS)).orderBy("lang", "order", "text").collect()
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    raw = [r["text"].encode()[:WINDOW].ljust(WINDOW, b"\0") for r in rows]
    return train(np.frombuffer(b"".join(raw), np.uint8).reshape(-1, WINDOW), np.array([languages.index(r["lang"]) for r in rows]), languages)


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with lang_pred and score: the likeliest language over all windows of the whole text.

    The score is its mean probability. A text that is null or has no letter, and every text where there was nothing to learn
    from, is ``und`` with score 0. Only ``text`` is read; the other columns pass through, except old ones named
    lang_pred or score.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.tables() if network else []
        letter = np.zeros(256, bool)
        letter[[*range(65, 91), *range(97, 123)]] = True
        for batch in (s for b in batches for s in slices(b)):
            data, offsets = utf8(batch.column("text"))
            seen = np.concatenate([[0], np.cumsum(letter[data])])[offsets]
            known = np.diff(seen) > 0
            for i in np.flatnonzero(~known & (np.diff(offsets) > 0)):
                known[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode())
            best, score = np.zeros(len(known), np.int64), np.zeros(len(known))
            if network:
                windows, doc = windows_of(data, offsets)
                p = network.predict(windows, tables)
                total = np.stack([np.bincount(doc, c, len(known)) for c in p.T], axis=1)
                best = total.argmax(axis=1)
                score = np.minimum(total.max(axis=1) / np.maximum(np.bincount(doc, minlength=len(known)), 1), 1)
            known &= network is not None
            names = [network.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], names=schema.names)

    return docs.mapInArrow(run, schema)


def held_out() -> Column:
    """A fifth of the documents, by checksum of the id, is never learnt from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the document was kept out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = fit(docs.filter(~held_out()).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), network).drop("text")
