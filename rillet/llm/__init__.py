"""Text corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Document operators read only the ``doc_id`` (integer) and ``text`` columns, so additional columns
may have any name. The rest of the library does not depend on this subpackage.

Code that runs in tasks is pickled by value, so executors need its dependencies but not this
package. Such code must therefore not call the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
