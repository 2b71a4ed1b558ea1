"""Scoring the quality of documents with a byte-level convolutional network."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from macroseries.llm.batches import map_texts, to_utf8_bytes
from macroseries.llm.byte_cnn import ByteNetwork, fit
from macroseries.warehouse.scratch import temporary_working_dir, write_through

MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Bounds on the random sample that the network is fitted to, and the length of the fit.

    The sample holds at most ``max_rows`` whole texts of up to ``max_text_bytes`` each, and
    ``max_bytes`` in all. Scoring has no such bounds.
    """

    max_rows: int = 8000
    max_bytes: int = 32 * 2**20
    max_text_bytes: int = 2**18
    steps: int = 300
    seed: int = 0


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Fit a network to the texts of a bounded sample of ``labels`` (``doc_id``, ``label``).

    Labels other than 0 and 1, labels without a document and documents with contradicting labels
    are left out. Repeated rows count once. If the sample lacks one of the labels, the network
    gives every text the smoothed share of label 1, which is 0.5 for an empty sample. The fit runs
    in a task, so only the weights come back to the caller.
    """
    with temporary_working_dir(docs.sparkSession) as folder:
        sample = sample_training_data(docs, labels, training, folder).coalesce(1)
        [(weights,)] = sample.mapInArrow(
            partial(_fit_partition, training), "weights binary"
        ).collect()
    return ByteNetwork.from_bytes(weights)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig, inside: str
) -> DataFrame:
    """The examples within the bounds: ``text`` as bytes, ``label``, and their random ``draw``."""
    seed = lit(training.seed)
    drawn = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(seed, "doc_id"), "doc_id")
        .limit(training.max_rows)
    )
    examples = (
        docs.selectExpr("doc_id", "binary(coalesce(text, '')) AS text")
        .join(broadcast(drawn), "doc_id")
        .filter(octet_length("text") <= training.max_text_bytes)
        .select("text", "label", xxhash64(seed, "doc_id", "text").alias("draw"))
        .distinct()
    )
    examples = write_through(examples, inside)
    sizes = examples.selectExpr("draw", "octet_length(text) AS size")
    sizes = sizes.orderBy("draw").take(training.max_rows + 1)
    totals = list(accumulate(row.size for row in sizes[: training.max_rows]))
    left_out = sizes[bisect_right(totals, training.max_bytes) :]
    return examples.filter(col("draw") < left_out[0].draw) if left_out else examples


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability of label 1 given the whole text and nothing else.

    A null text scores as the empty one. Each row is scored where it is read, without a shuffle.
    """
    return docs.withColumn("score", _predict_score(network))


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, pass_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """The rows whose score reaches ``pass_score``, unchanged."""
    return docs.filter(_predict_score(network) >= pass_score)


def _predict_score(network: ByteNetwork) -> Column:
    return map_texts(
        lambda texts: pa.array(network.probabilities(to_utf8_bytes(texts))), "double"
    )


def _fit_partition(
    training: TrainingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = sorted(
        (row for batch in batches for row in batch.to_pylist()), key=itemgetter("draw")
    )
    texts = [row["text"] for row in rows]
    labels = [row["label"] for row in rows]
    network = fit(texts, labels, training.steps, training.seed)
    yield pa.record_batch({"weights": [network.to_bytes()]})
