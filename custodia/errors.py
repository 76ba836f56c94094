"""Errors raised by governed reads and policy definitions."""


class AccessDeniedError(PermissionError):
    """A principal may not read an object, or the object does not exist.

    Both cases raise the same error so that a denied caller cannot tell a
    missing object from a protected one.
    """

    def __init__(self, principal: str, layer: str, obj: str):
        super().__init__(f"access denied: {principal!r} may not read {layer}.{obj}")
        self.principal = principal
        self.layer = layer
        self.object = obj


class PolicyDefinitionError(ValueError):
    """A row policy definition cannot be applied to its table."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


class QueryRefusedError(ValueError):
    """A text is no plain SELECT over the warehouse's tables and views."""
