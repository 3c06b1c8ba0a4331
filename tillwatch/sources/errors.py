"""Exceptions for invalid job inputs and output locations."""


class InputError(ValueError):
    """An input is missing, empty or malformed, or lacks a required column."""


class OccupiedOutputError(FileExistsError):
    """The output location contains data other than this library's previous output."""
