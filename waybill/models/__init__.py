"""Predictive models on the delivery data.

Each job trains on records before a cutoff date and predicts the rest. It writes the ``model``, the
``predictions`` and a per-run ``quality`` record to its target directory.
"""

from datetime import date

DEFAULT_CUTOFF = date(2024, 7, 1)
