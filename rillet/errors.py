"""Errors that callers may want to catch."""


class UntrainedModelError(RuntimeError):
    """A model was used for scoring before being trained on any valid row."""


class InvalidStartError(ValueError):
    """The initial k-means centers are missing or invalid."""


class TooLargeError(RuntimeError):
    """Data that must fit in memory, such as the list of classes, exceeds its size limit."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to a table first. Nothing was changed; the write can be retried."""


class TrainerBusyError(RuntimeError):
    """A model is already being trained by another stream."""


class StreamStoppedError(RuntimeError):
    """A stream was stopped before the end of its input. On restart, it resumes from that point."""
