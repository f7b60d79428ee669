"""Fault injection helpers that crash a job after it writes its data but before it commits."""

from unittest import mock

from switchboard.storage import Location


class SimulatedCrash(Exception):
    pass


def crash_on_commit():
    return mock.patch.object(Location, "create", side_effect=SimulatedCrash)
