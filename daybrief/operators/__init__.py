"""DataFrame transformations. Event logs are expected in the schema produced by ``sources.tables.to_event_log``."""
