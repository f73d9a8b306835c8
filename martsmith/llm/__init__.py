"""Training data preparation for language models: filtering, deduplication, archiving, mixing and tokenization."""

import sys

from martsmith.operators import steps
from martsmith.operators.tasks import register_pickle_by_value

__all__ = ["steps"]

register_pickle_by_value(sys.modules[__name__])
