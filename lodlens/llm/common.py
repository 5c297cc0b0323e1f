"""Helpers shared by the text operators."""

from __future__ import annotations

from lodlens.session import stored

__all__ = ["stored"]
