"""Declared schemas and readers for the tables logpulse works on."""

from logpulse.sources.schemas import (ANOMALY_SCHEMA, ENTRY_SCHEMA, ENVELOPE_SCHEMA,
                                      INCIDENT_SCHEMA, LOG_SCHEMA)
from logpulse.sources.tables import (read_anomalies, read_entries, read_envelopes,
                                     read_incidents, read_logs)

__all__ = ["ANOMALY_SCHEMA", "ENTRY_SCHEMA", "ENVELOPE_SCHEMA", "INCIDENT_SCHEMA",
           "LOG_SCHEMA", "read_anomalies", "read_entries", "read_envelopes",
           "read_incidents", "read_logs"]
