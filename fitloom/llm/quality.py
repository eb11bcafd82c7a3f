"""Score text quality by comparing compressed sizes under dictionaries trained on good and bad text.

Each text has two views, each with its own pair of Zstandard dictionaries: the raw text, which
captures vocabulary, and its word shape, which captures language-independent style. Both are
compressed in short blocks, because on long inputs the compressor adapts to the text itself and the
dictionary stops mattering. Logistic regression maps the size differences to a probability.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    pandas_udf,
    row_number,
    xxhash64,
)

from fitloom.llm.corpus import prepare_documents, text_or_empty
from fitloom.llm.tasks import map_rows, stored

BAD, GOOD = 0, 1
COMPRESSION_LEVEL = 3
RIDGE = 0.1
NEWTON_STEPS = 30

ECHO = b"\x01"
LOWERCASE_BYTES = ascii_lowercase.encode() + bytes(range(128, 256))
SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    LOWERCASE_BYTES + (ascii_uppercase + digits).encode(),
    b"a" * len(LOWERCASE_BYTES) + b"A" * len(ascii_uppercase) + b"0" * len(digits),
)


def shape(content: bytes) -> bytes:
    """Return the word shape: ``a`` per lowercase or non-ASCII run, ``A`` per capital and ``0`` per digit run.

    A word that repeats the previous word is replaced by a running counter byte. Repetitive text
    then compresses poorly on its own, but well with a dictionary trained on similar text.
    """
    words = content.split(b" ")
    marked = b" ".join(
        [
            ECHO if word == previous else word
            for previous, word in zip([None, *words], words)
        ]
    )
    classes = np.frombuffer(marked.translate(SHAPE_TRANSLATION_TABLE), np.uint8)
    keep_mask = np.ones(len(classes), bool)
    keep_mask[1:] = (classes[1:] != classes[:-1]) | (
        (classes[1:] != ord("a")) & (classes[1:] != ord("0"))
    )
    classes = classes[keep_mask]
    repeat_indices = (classes == ord(ECHO)).nonzero()[0]
    classes[repeat_indices] = 128 + np.arange(len(repeat_indices)) % 128
    return classes.tobytes()


@dataclass(frozen=True)
class CompressionView:
    render: Callable[[bytes], bytes]
    block_bytes: int
    dictionary_bytes: int

    def blocks(self, content: bytes) -> list[bytes]:
        """Render the text and split it into blocks of nearly equal size."""
        rendered = self.render(content)
        size = len(rendered)
        count = -(-size // self.block_bytes)
        return [
            rendered[block * size // count : (block + 1) * size // count]
            for block in range(count)
        ]

    def train(self, contents: Sequence[bytes]) -> bytes:
        """Train a dictionary, falling back to the concatenated samples if there are too few to train on."""
        samples = [block for content in contents for block in self.blocks(content)]
        try:
            trained = zstandard.train_dictionary(
                self.dictionary_bytes, samples, k=256, d=8, level=COMPRESSION_LEVEL
            )
        except zstandard.ZstdError:
            return b"".join(samples)
        return trained.as_bytes()


VIEWS = (
    CompressionView(bytes, block_bytes=512, dictionary_bytes=2**18),
    CompressionView(shape, block_bytes=64, dictionary_bytes=2**16),
)

# One [bad, good] pair of dictionaries per view.
Dictionaries = list[list[bytes]]


class _CompressionScorer:
    """Computes compression features using compressors initialised once per task."""

    def __init__(self, dictionaries: Dictionaries):
        settings = {
            "level": COMPRESSION_LEVEL,
            "write_content_size": False,
            "write_dict_id": False,
        }
        self._pairs = [
            [
                zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(data), **settings
                )
                for data in pair
            ]
            for pair in dictionaries
        ]

    def margins(self, content: bytes) -> list[float]:
        """Return the good dictionary's saving per input byte for each view, then an inverse-length feature.

        Lengths are smoothed by adding one block, so very short texts never count as strong evidence.
        """
        margins = []
        for view, pair in zip(VIEWS, self._pairs):
            blocks = view.blocks(content)
            bad_size, good_size = (
                sum(map(len, map(compressor.compress, blocks))) for compressor in pair
            )
            smoothed_size = sum(map(len, blocks)) + view.block_bytes
            margins.append((bad_size - good_size) / smoothed_size)
        return [*margins, view.block_bytes / smoothed_size]


@dataclass(frozen=True)
class QualityModel:
    """Fitted dictionaries and margin weights. Under a megabyte regardless of training set size."""

    dictionaries: Dictionaries
    weights: list[float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good. ``text`` must not be null."""
        dictionaries = self.dictionaries
        weights = np.array(self.weights)
        intercept = self.intercept

        @pandas_udf("double")
        def predict_quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            scorer = _CompressionScorer(dictionaries)
            for contents in batches:
                margins = np.array(
                    [scorer.margins(content) for content in contents]
                ).reshape(-1, len(weights))
                yield pd.Series(_sigmoid((margins * weights).sum(axis=1) + intercept))

        return predict_quality(text.cast("binary"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_dictionary_input: int = 8 * 2**20,
) -> QualityModel:
    """Fit a quality model on ``labels`` (``doc_id``, and ``quality`` 1 for good or 0 for bad).

    Samples at most ``max_examples`` documents per class by id hash. Every second document is used
    to train the dictionaries, up to ``max_dictionary_input`` bytes per class. The rest calibrate
    the score, weighted to match the class distribution of all labels.

    Labels that are null, invalid, conflicting or have no matching document are ignored.
    With one class only, every text is scored as that class; with no labels, every score is 0.5.
    """
    valid = labels.where(col("quality").isin(BAD, GOOD)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    bounds = valid.groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("highest")
    )
    labelled = stored(
        bounds.where("label = highest").select(
            "doc_id", "label", xxhash64("doc_id").alias("draw")
        )
    )
    class_sizes = dict(labelled.groupBy("label").count().collect())
    bad, good = (
        labelled.where(col("label") == label).orderBy("draw").limit(max_examples)
        for label in (BAD, GOOD)
    )

    contents = docs.select(
        "doc_id", text_or_empty("text").cast("binary").alias("content")
    )
    by_id = contents.join(broadcast(bad.union(good)), "doc_id").groupBy("label", "draw")
    # Deduplicate before splitting to prevent leakage between the dictionary training and calibration sets.
    sample = (
        by_id.agg(F.max("content").alias("content"))
        .groupBy("label", "content")
        .agg(F.min("draw").alias("draw"))
    )
    sample = stored(sample.withColumn("bytes", octet_length("content")))

    window = Window.partitionBy("label").orderBy("draw")
    is_candidate = (row_number().over(window) % 2 == 0) & (
        col("bytes") <= max_dictionary_input
    )
    sizes = sample.select(
        "label", "draw", "bytes", is_candidate.alias("offered")
    ).where("offered")
    training = sizes.withColumn("so_far", F.sum("bytes").over(window)).where(
        col("so_far") <= max_dictionary_input
    )
    training_keys = broadcast(training.select("draw"))
    examples = sorted(
        sample.join(training_keys, "draw").select("draw", "label", "content").collect()
    )
    texts_by_class = [
        [bytes(row.content) for row in examples if row.label == label]
        for label in (BAD, GOOD)
    ]
    dictionaries = [[view.train(texts) for texts in texts_by_class] for view in VIEWS]

    def compute_margins(rows: Iterator[tuple]) -> Iterator[tuple]:
        scorer = _CompressionScorer(dictionaries)
        return ((label, scorer.margins(content)) for label, content in rows)

    calibration = sample.join(training_keys, "draw", "left_anti").select(
        "label", "content"
    )
    labelled_margins = sorted(
        map_rows(
            calibration, compute_margins, "label int, margins array<double>"
        ).collect()
    )
    return QualityModel(dictionaries, *_calibrate(labelled_margins, class_sizes))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, based only on its text.

    Null text is scored as an empty string. Duplicate rows and rows with a null id are preserved.
    Other columns are ignored, and empty input returns no rows.
    """
    return prepare_documents(docs).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return docs.where(model.score(text_or_empty("text")) >= threshold)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(
    labelled_margins: Sequence[tuple], class_sizes: dict[int, int]
) -> tuple[list[float], float]:
    """Fit Platt scaling to ``(label, margins)`` rows using Newton's method.

    L2 regularisation keeps the weights finite when the classes are separable.
    """
    labels = np.array([label for label, _ in labelled_margins], int)
    if len(set(labels)) < 2:
        odds = (class_sizes.get(GOOD, 0) + 0.5) / (class_sizes.get(BAD, 0) + 0.5)
        return [0.0] * (len(VIEWS) + 1), float(np.log(odds))

    margins = np.array([values for _, values in labelled_margins])
    mean = margins.mean(axis=0)
    scale = np.maximum(margins.std(axis=0), 1e-6)
    features = np.column_stack([(margins - mean) / scale, np.ones(len(labels))])
    sample_weights = (
        np.array([class_sizes[BAD], class_sizes[GOOD]]) / np.bincount(labels)
    )[labels]
    sample_weights /= sample_weights.mean()
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + RIDGE * weights
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    coefficients = weights[:-1] / scale
    return coefficients.tolist(), float(weights[-1] - coefficients @ mean)
