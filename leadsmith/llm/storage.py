"""Intermediate tables in the folder that all machines of a cluster share."""

from leadsmith.storage import shared_path, stored

__all__ = ["shared_path", "stored"]
