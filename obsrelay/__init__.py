"""Standardise sensor readings and deliver them as SensorThings observations, on Spark.

The package reads raw reading envelopes (JSON request bodies) or typed reading
tables, validates them, derives the SensorThings catalogue (Things, Sensors,
ObservedProperties, Datastreams), routes every reading to its datastream through
an append-only registry, and sends observation bodies to a server, keeping one
receipt per request.  Everything is expressed as DataFrame transformations so
that Catalyst plans it; only the request sinks run Python on executors.
"""

from obsrelay.config import Connector

__all__ = ["Connector"]
