"""Constants shared with the segment editor application and the downstream services."""

from datetime import datetime, timezone

# Segment statuses. A run processes RUNNABLE_STATUSES; the first two mean "not built yet".
PENDING = "pending"
PENDING_ERROR = "pending_error"
ERROR = "error"
UPDATED = "updated"
PROCESSING = "processing"
FIRST_BUILD_STATUSES = (PENDING, PENDING_ERROR)
RUNNABLE_STATUSES = (PENDING, PENDING_ERROR, ERROR, UPDATED)

# A tenant's status once its run has ended.
STOPPED = "stopped"

# Segments by this author are maintained elsewhere and never refreshed.
EXEMPT_AUTHOR = "superAdmin"

# Actions a run can apply to a segment.
REFRESH = "refresh"
CLEAR = "clear"

# Tag set on membership rows written by a refresh.
WRITER_TAG = "segment_refresh"

# The only retryable warehouse error, and the delay in seconds before each attempt.
SNAPSHOT_CONFLICT = "statement failed to acquire a valid snapshot"
SNAPSHOT_RETRY_DELAYS = (0, 30, 30)

# The feeds of a run, in delivery order, and the operation each maps to.
ADDED = "added"
REMOVED = "removed"
JOURNEY = "journey"
INSERT = "insert-segment"
REMOVE = "remove-segment"
FEED_OPERATIONS = {ADDED: INSERT, REMOVED: REMOVE, JOURNEY: JOURNEY}
CACHE_OPERATIONS = (INSERT, REMOVE)
OPERATIONS = (INSERT, REMOVE, JOURNEY)

# Downstream service limits: ids per batch, and per-attempt delays and timeout in seconds.
CACHE_BATCH_SIZE = 5000
JOURNEY_BATCH_SIZE = 8000
CACHE_RETRY_DELAYS = (0, 30, 60)
ATTEMPT_TIMEOUT = 60

# Cache service URL, formatted with host, tenant and operation.
CACHE_URL_TEMPLATE = "https://%s/nonprofit/%s/segments/cache-sync/%s"

# Defaults that make jobs on exported tables reproducible and safe to run.
DEFAULT_RUN_AT = datetime(2024, 2, 1, tzinfo=timezone.utc)
DEFAULT_CACHE_HOST = "cache.example"
