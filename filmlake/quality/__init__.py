"""Data quality jobs for the raw sources, the deliveries and the stored documents."""

from filmlake.quality.documents import check_documents
from filmlake.quality.drift import delivery_drift
from filmlake.quality.sources import (
    check_columns,
    check_foreign_keys,
    check_primary_keys,
)
from filmlake.quality.stores import reconcile_stores
from filmlake.quality.values import check_conflicts, check_rating_scale, cleaning_losses

__all__ = [
    "check_columns",
    "check_conflicts",
    "check_documents",
    "check_foreign_keys",
    "check_primary_keys",
    "check_rating_scale",
    "cleaning_losses",
    "delivery_drift",
    "reconcile_stores",
]
