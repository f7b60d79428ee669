"""Exceptions that fail a job. Bad data is quarantined and reported instead of raising."""


class ConfigError(ValueError):
    """A required config file or session setting is missing or invalid."""


class ParameterError(ValueError):
    """A job parameter, such as a date, filter, flow or column, is invalid."""
