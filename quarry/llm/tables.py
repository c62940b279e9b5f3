"""Intermediate tables in the cluster's shared folder."""

from quarry.sources.tables import stored

__all__ = ["stored"]
