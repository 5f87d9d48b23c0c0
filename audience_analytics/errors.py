"""Errors raised by checks that stop a query or a load."""


class MasterDataError(RuntimeError):
    """The subscriber or catalogue master repeats a key or lacks a required field."""


class MissingDeliveryError(RuntimeError):
    """A requested delivery day has no rows in either log."""


class QualityGateError(RuntimeError):
    """The publication gate failed; the previous gold stays published."""


class LoadInterrupted(RuntimeError):
    """Raised by a progress hook to stop a load partway (used to rehearse restarts)."""
