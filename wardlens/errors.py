"""Exceptions that fail a job with an actionable error message."""


class StudyError(Exception):
    """Base class for this package's exceptions."""


class MissingInput(StudyError):
    """A required file, column, saved model or upstream stage output is missing."""


class UnusableData(StudyError):
    """The input exists but is unsuitable for the job, such as a training set with only one class."""
