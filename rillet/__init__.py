"""Online naive Bayes, token counts and mini-batch k-means on Spark tables and streams."""

from rillet.errors import (
    ConcurrentWriteError,
    InvalidStartError,
    StreamStoppedError,
    TooLargeError,
    TrainerBusyError,
    UntrainedModelError,
)
from rillet.ml.kmeans import KMeans, KMeansModel
from rillet.ml.naive_bayes import NaiveBayes, NaiveBayesModel
from rillet.operators.centers import Centers
from rillet.operators.tokens import TokenCounts
from rillet.session import build_session
from rillet.sources.inbox import Inbox
from rillet.sources.replay import replay
from rillet.sources.stream import Stream
from rillet.storage.versioned import VersionedTable
from rillet.streaming.batches import MicroBatch, fan_out, run_to_end, start_sink
from rillet.streaming.bayes import NaiveBayesTrainer
from rillet.streaming.kmeans import KMeansTrainer, train_on_timer
from rillet.streaming.shared import SharedModel
from rillet.streaming.tokens import TokenCountTrainer

__all__ = [
    "Centers",
    "ConcurrentWriteError",
    "Inbox",
    "InvalidStartError",
    "KMeans",
    "KMeansModel",
    "KMeansTrainer",
    "MicroBatch",
    "NaiveBayes",
    "NaiveBayesModel",
    "NaiveBayesTrainer",
    "SharedModel",
    "Stream",
    "StreamStoppedError",
    "TokenCountTrainer",
    "TokenCounts",
    "TooLargeError",
    "TrainerBusyError",
    "UntrainedModelError",
    "VersionedTable",
    "build_session",
    "fan_out",
    "replay",
    "run_to_end",
    "start_sink",
    "train_on_timer",
]
