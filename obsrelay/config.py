"""Connector options shared by every job.

All the texts that end up in entity bodies (names, descriptions, URL prefixes)
are options here rather than constants in the code, so a deployment can brand
them without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Connector:
    """Names, defaults and server endpoints of one connector deployment."""

    name: str = "SensorThings Connector"
    project: str = "SensorThings Testbed"
    thing_description: str = "Demo asset for a wastewater cleaning digital twin testbed"
    sensor_label: str = "testbed connector"
    default_thing_name: str = "Wastewater Treatment Demo"
    default_quality: str = "good"
    sensor_metadata_prefix: str = "https://example.org/sensors/"
    property_definition_prefix: str = "https://example.org/observed-properties/"
    unmapped_message: str = "No datastream mapping available for this sensor."
    base_url: str | None = None
    things_path: str = "/Things"
    sensors_path: str = "/Sensors"
    observed_properties_path: str = "/ObservedProperties"
    datastreams_path: str = "/Datastreams"
    observations_path: str = "/Observations"
    # Requests that one sending task has open at once, and how long their receipts may wait to be written.
    in_flight: int = 1
    commit_seconds: float = 5.0

    @property
    def mode(self) -> str:
        """'live' when a server is configured, else 'preview'."""
        return "live" if self.server_root else "preview"

    @property
    def server_root(self) -> str | None:
        if self.base_url is None:
            return None
        root = self.base_url.rstrip("/")
        return root or None

    def endpoint(self, path: str) -> str | None:
        root = self.server_root
        return None if root is None else root + path

    @property
    def observations_endpoint(self) -> str | None:
        return self.endpoint(self.observations_path)

    def endpoint_for(self, kind: str) -> str | None:
        """Endpoint URL for an entity kind as used in receipts and the response log."""
        paths = {
            "thing": self.things_path,
            "sensor": self.sensors_path,
            "observed_property": self.observed_properties_path,
            "datastream": self.datastreams_path,
            "observation": self.observations_path,
        }
        return self.endpoint(paths[kind])

    def with_server(self, base_url: str | None) -> "Connector":
        return replace(self, base_url=base_url)
