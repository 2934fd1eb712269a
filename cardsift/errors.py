"""Application exceptions, which a scheduler can distinguish from cluster failures."""


class CardsiftError(Exception):
    """Base class for all cardsift exceptions."""


class UsageError(CardsiftError):
    """A command is missing a required argument."""


class SourceError(CardsiftError, ValueError):
    """A source does not exist, is empty or is missing required columns."""


class RejectedRowsError(CardsiftError, ValueError):
    """Rows failed validation in a job that does not allow rejected rows."""


class TargetError(CardsiftError):
    """A target cannot be reached or written in the requested mode."""


class ScriptError(CardsiftError):
    """A statement in a SQL script failed."""
