"""Turning a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``.

- Filters: ``quality``, ``urls``, ``toxicity``, ``secret_scan`` and ``decontamination``.
- Deduplication: ``exact_dedup``, ``line_dedup``, ``near_dedup`` and ``substring_dedup``.
- Output: ``packing``, ``token_files``, ``alignment`` and ``manifest``.

``queries`` applies them to a folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
