"""Reporting periods and cutoffs for the standard queries. The jobs take them as arguments."""

from datetime import datetime, timezone

REPORTING_YEAR = 2024

# Features and models use only data from before this timestamp; the following week is held out.
CUTOFF = datetime(2024, 2, 19, tzinfo=timezone.utc)

# Messages before this timestamp are the backlog when ingestion starts from the latest offsets.
INGESTION_START = datetime(2024, 3, 1, tzinfo=timezone.utc)

# Ingestion pauses at this timestamp so its table can be backfilled and compacted.
MAINTENANCE_STOP = datetime(2024, 3, 6, tzinfo=timezone.utc)
