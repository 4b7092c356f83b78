"""Training corpus preparation: filtering, deduplication, counting, packing and archiving.

Documents are rows with an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and
``source``. Pages are rows with a ``page_id``, a ``url`` and ``html``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
