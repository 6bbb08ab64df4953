"""DataFrame-to-DataFrame building blocks used by the table builders and queries."""

from citystar.operators.dimensions import apply_corrections, attach_by_name, shared_points
from citystar.operators.graph import connected_components
from citystar.operators.ids import assign_positions, extend_positions, key_positions
from citystar.operators.quality import (
    QualityError,
    check_not_empty,
    check_not_null,
    check_overlap,
    check_unique,
    combine,
    gate,
)
from citystar.operators.relational import (
    first_failing,
    first_landing,
    groups_with_more_than,
    matched_flag,
    repeated_key_count,
    stored_copy,
)

__all__ = [
    "apply_corrections", "attach_by_name", "shared_points", "connected_components",
    "assign_positions", "extend_positions", "key_positions", "QualityError", "check_not_empty",
    "check_not_null", "check_overlap", "check_unique", "combine", "gate",
    "first_failing", "first_landing", "groups_with_more_than", "matched_flag", "repeated_key_count", "stored_copy",
]
